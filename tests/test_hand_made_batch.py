"""One small batch through every stage: screening, load, marts, report, checks."""

from __future__ import annotations

import datetime as dt
import uuid

import batch_fixture as fx
import pytest

from weatherloom.operators import responses
from weatherloom.plans import models


def test_screening_outcomes(spark):
    got = {r["response_id"]: (r["outcome"], r["reason"]) for r in responses.classify_responses(fx.responses(spark)).collect()}
    assert sorted(rid for rid, (o, _) in got.items() if o == "accepted") == [1, 2, 3, 4, 5, 6, 7, 8]
    assert got[9] == ("api_error", "quota")
    assert got[10] == ("malformed", "malformed JSON")
    assert got[11] == ("api_error", None)

"""Keyed HTTP source: one GET per key, run on executors, failures kept as rows.

The keys DataFrame is spread over ``concurrency`` partitions and each task
requests its keys one after another, so ``concurrency`` bounds the number of
requests in flight against the API's quota.  A transport error, an HTTP error
or an odd body never stops the other keys; each attempt becomes one row.

Fetching has side effects (quota, clock), so the caller must write the result
once and read the files back instead of recomputing the DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "key STRING, status_code INT, body STRING, error STRING, fetched_at TIMESTAMP_NTZ"

# A transport takes (url, params, timeout) and returns (status_code, body text).
Transport = Callable[[str, dict, float], tuple[int, str]]


def urllib_transport() -> Transport:
    """The default transport, on the standard library.

    Built as a closure so that it ships to the executors by value.  An HTTP
    error answer raises an exception carrying ``status_code`` and ``body``.
    """

    class HttpStatusError(Exception):
        def __init__(self, status_code: int, body: str, message: str):
            super().__init__(message)
            self.status_code = status_code
            self.body = body

    def send(url: str, params: dict, timeout: float) -> tuple[int, str]:
        import urllib.error
        import urllib.parse
        import urllib.request

        full = f"{url}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(full, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace")
            raise HttpStatusError(err.code, body, f"{err.code} Client Error for url: {full}") from None

    return send


def fetch(
    keys: DataFrame,
    url: str,
    api_key: str | None,
    transport: Transport | None = None,
    timeout: float = 10.0,
    concurrency: int = 8,
    key_col: str = "key",
) -> DataFrame:
    """One request per key with ``access_key`` and ``query`` parameters.

    A missing API key fails before any request is sent.  Returns
    (key, status_code, body, error, fetched_at); ``error`` never contains the
    access key.
    """
    if not api_key:
        raise ValueError("an API access key is required before any request is sent")
    send = transport or urllib_transport()
    spread = keys.select(F.col(key_col).cast("string").alias("key")).repartition(concurrency)
    return spread.mapInPandas(_request_each_key(url, api_key, send, timeout), schema=FETCH_SCHEMA)


def _request_each_key(url: str, api_key: str, send: Transport, timeout: float):
    """The per-partition request loop, built as a closure so that it ships to
    the executors by value and needs nothing but the standard library there.

    A transport signals an HTTP error by raising an exception that carries
    ``status_code`` and ``body``; any other exception means no response.
    """

    def request_partition(batches):
        import re
        from datetime import datetime, timezone

        import pandas as pd

        def redact(text):
            return None if text is None else re.sub(r"access_key=[^&\s)]*", "access_key=REDACTED", text)

        for batch in batches:
            rows = []
            for key in batch["key"]:
                fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                status, body, error = None, None, None
                try:
                    status, body = send(url, {"access_key": api_key, "query": key}, timeout)
                except Exception as err:
                    status = getattr(err, "status_code", None)
                    body = getattr(err, "body", None)
                    error = f"{err}" if status is not None else f"{type(err).__name__}: {err}"
                rows.append((key, status, body, redact(error), fetched_at))
            frame = pd.DataFrame(rows, columns=["key", "status_code", "body", "error", "fetched_at"])
            yield frame.astype({"status_code": "Int32"})

    return request_partition

"""Texts and token ids are not shuffled to meet small results about them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from weatherloom.llm import mixing, packing, stages

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def no_planned_broadcasts(spark):
    """Small tables are joined as large ones would be."""
    before = spark.conf.get(BROADCAST_SETTING)
    spark.conf.set(BROADCAST_SETTING, "-1")
    yield
    spark.conf.set(BROADCAST_SETTING, before)


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts of 0 to 996 words in four sources; ids that repeat, and nulls."""
    n = F.col("id")
    return spark.range(0, 2000, 1, 3).select(
        F.when(n % 50 != 7, n - n % 3).alias("doc_id"),
        F.when(n % 90 != 5, F.repeat(F.lit("word "), (n * 7919 % 997).cast("int"))).alias("text"),
        F.when(n % 4 != 3, F.concat(F.lit("s"), n % 4)).alias("source"),
        n.alias("row_number"),
    )


def test_mixing_leaves_texts_in_place(spark, documents, no_planned_broadcasts, monkeypatch, capsys):
    monkeypatch.setattr(mixing, "LIST_SIZE", 128)
    mixed = stages.mix_sources(spark, documents, "")
    capsys.readouterr()
    mixed.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    sizes = mixing.document_sizes(documents)
    copies = {(r["doc_id"], r["source"], r["size"]): r["copies"] for r in mixing.choose_copies(sizes).collect()}
    keys = documents.select("row_number", "doc_id", "source", mixing.word_count(mixing.whole_text()).alias("size"))
    expected = Counter({r["row_number"]: copies[tuple(r)[1:]] for r in keys.collect()})
    assert Counter(r["row_number"] for r in mixed.select("row_number").collect()) == +expected


def test_packing_moves_only_the_ids_of_underfull_sequences(spark, documents, monkeypatch):
    met, pack = [], packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces, *more: met.append(pieces.count()) or pack(pieces, *more))
    monkeypatch.setattr(packing, "BYTES_PER_GROUP", 500_000)
    packed = stages.pack_sequences(spark, documents, "")
    rows = packed.withColumn("n_bytes", F.length("ids")).drop("ids").collect()
    assert 0 < sum(met) < 0.1 * len(rows)
    cut = packing.cut(documents)
    assert packed.drop("sequence_id", "offset").exceptAll(cut).count() == 0 and len(rows) == cut.count()
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row["sequence_id"], row["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0) and row["n_bytes"] == 4 * row["length"]
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= packing.SEQUENCE_LENGTH
    assert len(ends) <= 1.02 * sum(ends.values()) / packing.SEQUENCE_LENGTH + 1

"""How much text a task holds in Python workers at a time."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weatherloom.llm import near_duplicates, packing, stages, substrings
from weatherloom.llm.tokens import vocabulary_path, word_encoder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def largest_batch(texts) -> int:
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    return texts.mapInArrow(measure, "size long").agg(F.max("size")).first()[0]


@pytest.mark.parametrize("operator", [near_duplicates.duplicate_classes, substrings.remove_repeats])
def test_long_texts_reach_workers_in_small_batches(spark, operator):
    spark.conf.unset(BATCH_SETTING)
    few = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    assert operator(few).count() == 2
    long_texts = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    assert largest_batch(long_texts) < 5_000_000


def stored_plans(module, monkeypatch, capsys) -> dict[str, str]:
    """Fills with the plan of every intermediate table that ``module`` writes from now on."""
    plans, stored = {}, module.stored

    def explained(df, name):
        capsys.readouterr()
        df.explain()
        plans[name] = capsys.readouterr().out
        return stored(df, name)

    monkeypatch.setattr(module, "stored", explained)
    return plans


def test_anchors_are_found_with_one_python_worker_per_task(spark, monkeypatch, capsys):
    plans = stored_plans(substrings, monkeypatch, capsys)
    substrings.remove_repeats(spark.createDataFrame([(1, "a few words")], "doc_id long, text string"))
    assert plans["anchors"].count("MapInArrow") == 1


def test_sequences_are_filled_with_one_python_worker_per_task(spark, monkeypatch, capsys):
    plans = stored_plans(packing, monkeypatch, capsys)
    packed = stages.pack_sequences(spark, spark.createDataFrame([(1, "a few words")], "doc_id long, text string"), "")
    assert packed.count() == 1
    assert max(plan.count("MapInArrow") for plan in plans.values()) == 1


def test_idle_workers_remember_no_words(spark):
    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(word_encoder(vocabulary_path()))])], names=["n"])

    documents = spark.range(0, 8, 1, 4).select(F.col("id").alias("doc_id"), F.lit("a few words").alias("text"))
    assert packing.cut(documents).count() == 8
    # enough tasks to meet every idle worker
    assert spark.range(0, 64, 1, 64).mapInArrow(remembered, "n long").agg(F.max("n")).first()[0] == 0

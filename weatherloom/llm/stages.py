"""The operators as pipeline stages: documents in, documents out.

Every stage works on all documents it is given and keeps their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.llm import mixing, near_duplicates, packing, pii, quality
from weatherloom.llm.texts import one_of_each, stored, whole_text


def _as_rows(documents: DataFrame) -> DataFrame:
    """The documents as one column ``row``, so that no column name can clash with those of a stage."""
    return documents.select(F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"))


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the voting rules together judge to be good."""
    measured = _as_rows(documents).withColumn("measured", quality.measures("row.text"))
    votes = stored(measured.select("measured"), "stage-votes")
    model = quality.fit_corpus(votes, "measured")
    passed = ~quality.base_failed("measured") & (model.probability(F.col("measured.votes")) >= 0.5)
    return measured.where(passed).select("row.*")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id.

    Where rows of a class share that id, one of them stays.  Documents are
    chosen by key, and only those whose key repeats are shuffled whole.
    """
    classes = near_duplicates.duplicate_classes(documents)
    first = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    kept = stored(first.select(F.xxhash64("first.doc_id", "first.node").alias("key")), "kept-documents")
    key = F.xxhash64(F.col("row.doc_id").cast("long"), F.xxhash64(whole_text("row.text")))
    return one_of_each(_as_rows(documents).withColumn("key", key).join(kept, "key", "left_semi"), "key").select("row.*")


def generalise_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced by their kind.

    ``n_chars``, where the documents have it, follows the new text.
    """
    found = pii.find_personal_data(_as_rows(documents).withColumn("text", F.col("row.text")))
    cleaned = found.select("row", pii.without_spans().alias("text"))
    renewed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*(renewed.get(name, F.col(f"row.`{name}`")).alias(name) for name in documents.columns))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(documents)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents and their places in training sequences."""
    pieces = packing.cut(documents)
    return packing.pack_with_ids(pieces).select(*pieces.columns, "sequence_id", "offset")

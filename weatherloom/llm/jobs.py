"""The operators applied to the tables of a folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.llm import (
    filter_audit,
    html,
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    search,
    sketches,
    substrings,
    toxicity,
    urls,
)
from weatherloom.llm.texts import read_table, stored, whole_text


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and the keep-or-drop verdict for every document."""
    documents = read_table(spark, folder, "documents")
    measured = stored(documents.select("doc_id", quality.measures("text").alias("measured")), "quality-votes")
    judged = quality.judge(measured, quality.fit_corpus(measured))
    counts = [F.col(f"measured.{name}") for name in quality.COUNTS]
    return judged.select("doc_id", *counts, "base_failed", "kept", "probability")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed by weight."""
    documents = read_table(spark, folder, "documents")
    chosen = mixing.choose_copies(mixing.document_sizes(documents))
    rows = chosen.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n_rows"))))
    return rows.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    pieces = packing.cut(read_table(spark, folder, "documents"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and the allow-or-block verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return urls.judge_urls(pages, html="html").select("page_id", "host", "path", "rule", "verdict", "url")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how they react to an edit.

    The edit replaces the last half of a text by the start of the next
    document.  Its fingerprint should stay closer than that of the next
    document itself.  Where a ``doc_id`` repeats, the next document is the
    smallest text under the next id.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", whole_text().alias("text"))
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = sketches.with_next_document(documents).select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        "sketch",
        F.col("next.sketch").alias("next_sketch"),
        F.concat(F.left("text", n_chars - half), F.left("next.text", half)).alias("edited"),
    )
    both = sketches.with_sketch(edited, "edited", "edited_sketch")
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        sketches.as_text("sketch").alias("fingerprint"),
        sketches.as_text("edited_sketch").alias("edited_fingerprint"),
        sketches.likeness("sketch", "edited_sketch").alias("near_edited"),
        sketches.likeness("sketch", "next_sketch").alias("near_next"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    documents = read_table(spark, folder, "documents")
    return near_duplicates.duplicate_classes(documents).select("doc_id", "class_id")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat in the corpus."""
    cleaned = substrings.remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in every document, and how much of each kind."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents)

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.PATTERNS), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels.

    The remaining fifth is marked ``held_out``, so that the scores can be
    measured on texts the model has not seen.
    """
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that score highest for every benchmark item."""
    return search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, for each order in which they can run."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return filter_audit.audit(filter_audit.failure_sets(documents, labels))

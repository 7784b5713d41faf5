"""Words, whole texts and intermediate tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.session import scratch_path

# A word is a run of characters other than the ASCII blanks; Unicode spaces belong to words.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARACTERS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.filter(F.split(text, BLANKS), lambda word: word != "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts the lineage like ``checkpoint()``, survives lost executors, and gives
    the planner the real size, so a later join broadcasts only what is small.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_of_each(rows: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``; only rows whose value repeats are shuffled whole."""
    repeated = stored(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").select(key), "repeated-keys")
    several = rows.join(repeated, key, "left_semi").dropDuplicates([key])
    return rows.join(repeated, key, "left_anti").union(several)

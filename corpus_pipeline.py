"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, documents, folder)`` and returns the documents it
keeps, with the columns of the documents table; the last returns the packed
pieces.  ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherloom.llm import stages
from weatherloom.llm.texts import read_table, stored

STAGES = [
    ("quality", stages.keep_good),
    ("near_duplicates", stages.keep_one_of_each),
    ("personal_data", stages.generalise_personal_data),
    ("mixing", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    documents = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), f"pipeline-{name}")
    return documents

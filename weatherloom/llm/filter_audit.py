"""What each text filter removes, alone, after others, and on average over all orders.

Filters overlap: what one removes, another would have removed too.  Every
document is reduced to the set of filters it fails.  The counts of these sets
answer for any order of the filters what each step removes, so all orders
cost no more than one.

Four filters look at one text.  The fifth, repeats, needs the others: a
document fails it when the table holds the same text under a smaller
``doc_id``, removed or not.  A left-semi join on hash, SHA-256 digest (which
stands for the exact text) and smaller id finds it.  The joined side keeps only
the first document of each text, so a text with very many copies costs one
comparison per copy.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.llm.texts import stored, whole_text

FILTERS = "ABCDE"
SHORT, MONOTONOUS, SHOUTING, SYMBOLS, REPEATED = (1 << place for place in range(5))
GOOD, TOXIC = 1 << 5, 1 << 6  # labels travel as two more bits

SPREAD = 16

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"


def failures_of(text: str) -> int:
    """The filters that a text fails by itself, as bits."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    failed = SHORT if len(words) < MIN_WORDS else 0
    if 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words):
        failed |= MONOTONOUS
    if 100 * (len(data) - len(data.translate(None, _CAPITALS))) > MAX_CAPITALS_PERCENT * len(text):
        failed |= SHOUTING
    if len(data) > len(data.translate(None, _SYMBOLS)):
        failed |= SYMBOLS
    return failed


@F.pandas_udf(T.IntegerType())
def text_failures(texts: pd.Series) -> pd.Series:
    return texts.map(failures_of).astype("int32")


def repeated_documents(measured: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose whole text stands under a smaller id.

    ``measured`` has the ``hash`` and ``digest`` of each text.  The SHA-256
    digest stands for the exact text, so no text is moved.  Copies of one text
    are spread over ``SPREAD`` keys, each of which gets the first document.
    """
    text = ["hash", "digest"]
    first = measured.groupBy(*text).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spread = first.select(*text, "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt")).alias("other")
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")
    one = measured.select(*text, "doc_id", salt.alias("salt")).alias("one")
    same = [F.col(f"one.{key}") == F.col(f"other.{key}") for key in (*text, "salt")]
    return one.join(spread, [*same, F.col("other.first") < F.col("one.doc_id")], "left_semi").select("doc_id")


def failure_sets(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part and set of failed filters: the documents, and those labelled good and toxic.

    A part is a value of ``source``, null read as empty.  A null text counts
    as empty.  Documents without a label count as neither good nor toxic.
    Rows that share a ``doc_id`` share their failures and labels.
    """
    text = whole_text()
    part = F.coalesce("source", F.lit("")).alias("part")
    measured = stored(
        documents.select(
            "doc_id", part, F.xxhash64(text).alias("hash"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("bits")
        ),
        "filter-failures",
    )
    good = F.when(F.col("quality") == 1, GOOD).otherwise(0)
    toxic = F.when(F.col("toxic") == 1, TOXIC).otherwise(0)
    found = [
        measured.where("bits > 0").select("doc_id", "bits"),
        repeated_documents(measured).select("doc_id", F.lit(REPEATED).alias("bits")),
        labels.select("doc_id", good.bitwiseOR(toxic).alias("bits")),
    ]
    by_document = reduce(DataFrame.unionByName, found).groupBy("doc_id").agg(F.bit_or("bits").alias("bits"))
    marked = measured.select("doc_id", "part").join(by_document, "doc_id", "left")
    bits = F.coalesce("bits", F.lit(0))
    return marked.groupBy("part", bits.bitwiseAND(GOOD - 1).alias("failed")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(bits.bitwiseAND(GOOD) > 0).alias("good"),
        F.count_if(bits.bitwiseAND(TOXIC) > 0).alias("toxic"),
    )


def _steps() -> Column:
    """Every step of every order: its filter, and the filters before it, as bits."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, start=1):
            bit = 1 << FILTERS.index(letter)
            steps.append(f"{''.join(order)} {step} {bit} {before}")
            before |= bit
    return F.split(F.lit(",".join(steps)), ",")


def audit(sets: DataFrame) -> DataFrame:
    """Replay every order of the filters on the counts of ``failure_sets``; one row per part, order and step."""
    by_part = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("sets"))
    step = F.split("step", " ")
    replayed = by_part.select("part", "sets", F.explode(_steps()).alias("step")).select(
        "part", "sets", step[0].alias("filter_order"), *[step[n].cast("int").alias(name) for n, name in ((1, "step"), (2, "own"), (3, "before"))]
    )
    own, before = F.col("own"), F.col("before")

    def total(which, count="documents") -> Column:
        def add(so_far: Column, one: Column) -> Column:
            return so_far + F.when(which(one["failed"]), one[count]).otherwise(0)

        return F.aggregate("sets", F.lit(0).cast("long"), add)

    def reached(failed: Column) -> Column:
        return failed.bitwiseAND(before) == 0

    def fails(failed: Column) -> Column:
        return failed.bitwiseAND(own) > 0

    # Of the filters that a document fails, each comes first in equally many orders.
    n_orders = len(list(permutations(FILTERS)))

    def first_in_orders(so_far: Column, one: Column) -> Column:
        share = F.lit(n_orders) / F.bit_count(one["failed"])
        return so_far + F.when(fails(one["failed"]), one["documents"] * share.cast("long")).otherwise(0)

    return replayed.select(
        "part",
        "filter_order",
        "step",
        total(lambda failed: reached(failed) & ~fails(failed)).alias("kept"),
        total(lambda failed: reached(failed) & fails(failed)).alias("removed"),
        total(lambda failed: ~reached(failed) & fails(failed)).alias("redundant"),
        total(lambda failed: failed == own).alias("unique_fails"),
        total(lambda failed: reached(failed) & fails(failed), "good").alias("good_lost"),
        total(lambda failed: reached(failed) & fails(failed), "toxic").alias("toxic_lost"),
        F.aggregate("sets", F.lit(0).cast("long"), first_in_orders).alias("shapley"),
    )

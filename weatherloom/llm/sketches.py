"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range.
Unlike a fixed number of minima it grows with the text, so sketches merge by
union and tell how much of a short text lies in a very long one.  The smallest
hash is always kept, so that no text with words has an empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.texts import whole_text, words

SHINGLE_WORDS = 5
KEPT_FRACTION = 1 / 8


def with_sketch(texts: DataFrame, text: str, name: str, fraction: float = KEPT_FRACTION) -> DataFrame:
    """Add the sorted hashes of column ``text``'s sketch as ``name``.

    A text of fewer than five words is one shingle; one without words has an
    empty sketch.  Null reads as empty.
    """
    limit = int(-(2**63) + fraction * 2**64)
    hashed = texts.withColumn("_words", F.transform(words(whole_text(text)), lambda word: F.xxhash64(word)))
    n_shingles = F.greatest(F.size("_words") - (SHINGLE_WORDS - 1), F.least(F.size("_words"), F.lit(1)))

    def shingle(first: Column, at: Column) -> Column:
        return F.xxhash64(first, *(F.get("_words", at + step) for step in range(1, SHINGLE_WORDS)))

    shingled = hashed.withColumn("_shingles", F.slice(F.transform("_words", shingle), F.lit(1), n_shingles))
    least = F.filter(F.array(F.array_min("_shingles")), lambda one: one.isNotNull())
    below = F.filter("_shingles", lambda one: one < limit)
    kept = F.array_sort(F.array_distinct(F.when(F.size(below) > 0, below).otherwise(least)))
    return shingled.withColumn(name, kept).drop("_words", "_shingles")


def merged(one: Column, other: Column) -> Column:
    """The sketch of two texts taken together."""
    return F.array_sort(F.array_union(one, other))


def likeness(one: str, other: str) -> Column:
    """Estimated share of common shingles among all shingles of both texts, 0 to 1."""
    common = F.size(F.array_intersect(one, other))
    total = F.size(one) + F.size(other) - common
    return F.when(total == 0, 1.0).otherwise(common / total)


def containment(part: str, whole: str) -> Column:
    """Estimated share of ``part``'s shingles that lie in ``whole``, 0 to 1."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(sketch: str) -> Column:
    """The hashes in hexadecimal, one after the other."""
    return F.array_join(F.transform(sketch, lambda one: F.lpad(F.hex(one), 16, "0")), "")


def _id_ranges(documents: DataFrame) -> tuple[list[int], int | None]:
    """First ids of ranges with about as many documents each, and the first id of all (null before any other).

    There are a few ranges per shuffle partition, so their number follows the
    width of the shuffle, not the corpus.
    """
    n_ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [part / n_ranges for part in range(1, n_ranges)]
    found = documents.agg(
        F.min(F.struct("doc_id")).alias("least"), F.percentile_approx("doc_id", shares, max(10_000, 10 * n_ranges)).alias("starts")
    ).first()
    first_id = found["least"]["doc_id"] if found["least"] else None
    return sorted(set(found["starts"] or ()) - {first_id}), first_id


def with_next_document(documents: DataFrame) -> DataFrame:
    """``doc_id, text, sketch`` and ``next``, the ``text`` and ``sketch`` under the next larger ``doc_id``.

    The first id follows the last.  Where an id repeats, its smallest text is
    the next one.  Every text is shuffled once, to the range of its id; the
    first document of a range also goes to the range before it.
    """
    starts, first_id = _id_ranges(documents)
    known = F.array(*map(F.lit, starts)).cast("array<long>")
    halvings = F.array(*(F.lit(2**power) for power in reversed(range(len(starts).bit_length() or 1))))

    def narrow(at: Column, step: Column) -> Column:  # binary search for the number of starts up to the id
        return F.when(F.get(known, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at)

    def place(id_range: Column, visits: bool) -> Column:
        return F.struct(id_range.cast("int").alias("id_range"), F.lit(visits).alias("visits"))

    ranged = documents.withColumn("_range", F.aggregate(halvings, F.lit(0), narrow))
    starts_range = F.get(known, F.greatest(F.col("_range") - 1, F.lit(0))) == F.col("doc_id")
    places = F.array(
        place(F.col("_range"), False),
        F.when(starts_range, place(F.col("_range") - 1, True)),
        F.when(F.col("doc_id").eqNullSafe(F.lit(first_id)), place(F.lit(len(starts)), True)),
    )
    dealt = ranged.select("doc_id", "text", F.explode(F.filter(places, lambda one: one.isNotNull())).alias("at"))
    sketched = with_sketch(dealt.select("doc_id", "text", "at.*").repartition("id_range"), "text", "sketch")

    from_last = Window.partitionBy("id_range").orderBy(F.desc("visits"), F.desc_nulls_last("doc_id"), F.desc("text"))
    own_id = F.struct("visits", "doc_id")
    ends_id = ~F.lead(own_id).over(from_last).eqNullSafe(own_id)
    smallest = F.when(F.col("_ends_id"), F.struct("text", "sketch"))
    larger = from_last.rowsBetween(Window.unboundedPreceding, -1)
    following = F.last(smallest, ignorenulls=True).over(larger)
    linked = sketched.withColumn("_ends_id", ends_id).withColumn("next", following)
    return linked.where("not visits").select("doc_id", "text", "sketch", "next")

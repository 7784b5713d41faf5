"""Mixing sources to target weights by pivotal rounding.

Each source gets a share of all words by weight, and so every document of a
source an expected number of copies.  Whole copies are sure; the fractional
rest is rounded by pivotal sampling: two documents exchange probability, words
for words, until one of them is decided, and the undecided one meets the next.
The one document left at the end is rounded to the nearer side.  The words a
source contributes thus stay at their target up to half a document, while the
others keep their expected number of copies.

The exchange runs as a reduction tree.  Documents are dealt to small groups
within their source; each group leaves at most one undecided document, and
those meet again one level up.  No group grows with the corpus, so a source
with a third of all rows is as parallel as the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.texts import stored, whole_text, word_count

GROUP_SIZE = 64
MOST_COPIES = 3
# So many neighbouring documents share one list of copies; a power of two, so that no list spans two partitions.
LIST_SIZE = 8192
# Lists sent to every task whatever the planner would choose: two bytes a document, 80 MB in all.
LISTS_TO_SEND = 5000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = MOST_COPIES) -> DataFrame:
    """One row per source: ``source_size``, ``weight`` and ``target`` in words.

    Sources in code-point order, null last, take the weights in turn.  All
    words are shared by weight; a target stops at ``most`` times its source's
    size and the excess goes to the others by weight.  That settles at one
    level of words per weight, found over the sources in the order in which
    they reach their limit.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights)) + 1)
    limits = per_source.withColumn("weight", weight).withColumn("most_words", most * F.col("source_size"))
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("most_words") / F.col("weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("source_size").over(everything)
    level_if_next_is_free = (total - F.coalesce(F.sum("most_words").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    )
    levels = limits.withColumn("level", level_if_next_is_free).withColumn(
        "free", F.col("most_words") >= F.col("level") * F.col("weight")
    )
    level = F.min(F.when(F.col("free"), F.struct(F.col("most_words") / F.col("weight"), "source", "level"))).over(
        everything
    )["level"]
    target = F.least(F.col("most_words"), F.coalesce(level * F.col("weight"), F.col("most_words")))
    return levels.select("source", "source_size", "n_documents", "weight", target.cast("double").alias("target"))


def _uniform(*parts: Column) -> Column:
    """A repeatable draw from [0, 1) for these values."""
    return F.pmod(F.xxhash64(*parts), F.lit(2**53)) / F.lit(float(2**53))


def _meet(state: Column, unit: Column) -> Column:
    """Let the undecided document of ``state`` exchange probability with ``unit``."""
    held = state["held"]
    up_held, up_unit = (1 - held["part"]) * held["mass"], unit["part"] * unit["mass"]
    down_held, down_unit = held["part"] * held["mass"], (1 - unit["part"]) * unit["mass"]
    up, down = F.least(up_held, up_unit), F.least(down_held, down_unit)
    rises = unit["draw"] * (up + down) < down
    held_decided = F.when(rises, up_held <= up_unit).otherwise(down_held <= down_unit)
    moved = F.when(rises, up).otherwise(-down)
    held_part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), held["part"] + moved / held["mass"]))
    unit_part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), unit["part"] - moved / unit["mass"]))
    settled = F.when(held_decided, held.withField("part", F.when(rises, 1.0).otherwise(0.0))).otherwise(
        unit.withField("part", F.when(rises, 0.0).otherwise(1.0))
    )
    remaining = F.when(held_decided, unit.withField("part", unit_part)).otherwise(held.withField("part", held_part))
    return F.when(held.isNull(), F.struct(unit.alias("held"), state["settled"].alias("settled"))).otherwise(
        F.struct(remaining.alias("held"), F.concat(state["settled"], F.array(settled)).alias("settled"))
    )


def _reduce_groups(undecided: DataFrame, level: int) -> DataFrame:
    """One level of the tree: each (source, group) keeps at most one undecided document.

    Large documents meet first, so the one left undecided is mostly small.
    """
    unit = F.struct((-F.col("mass")).alias("rank"), "draw", "doc_id", "size", "n_rows", "mass", "part")
    unit_type = "struct<rank:double,draw:double,doc_id:bigint,size:bigint,n_rows:bigint,mass:double,part:double>"
    start = F.expr(
        f"named_struct('held', cast(null as {unit_type}), 'settled', cast(array() as array<{unit_type}>))"
    )
    met = undecided.groupBy("source", "bucket").agg(
        F.aggregate(F.array_sort(F.collect_list(unit)), start, _meet).alias("state")
    )
    outcome = F.concat(
        F.transform("state.settled", lambda one: F.struct(one.alias("unit"), F.lit(True).alias("decided"))),
        F.array(F.struct(F.col("state.held").alias("unit"), F.lit(False).alias("decided"))),
    )
    return met.select("source", "bucket", F.explode(outcome).alias("outcome")).select(
        "source",
        F.floor(F.col("bucket") / GROUP_SIZE).alias("bucket"),
        "outcome.decided",
        "outcome.unit.doc_id",
        "outcome.unit.size",
        "outcome.unit.n_rows",
        "outcome.unit.mass",
        "outcome.unit.part",
        _uniform(F.col("outcome.unit.doc_id"), F.lit(level)).alias("draw"),
    )


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every document (null text: 0)."""
    return documents.select("doc_id", "source", word_count(whole_text()).alias("size"))


def choose_copies(
    sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES, seed: int = 17
) -> DataFrame:
    """How many copies of each document the mix takes.

    ``sizes`` has ``doc_id`` (long), ``source`` and ``size``.  Returns one row
    per distinct (doc_id, source, size) with ``n_rows``, the number of input
    rows it stands for, ``source_size``, ``target`` and ``copies``.  Repeated
    rows are decided together.  Documents without words get no copies beyond
    the sure ones.  The same input and seed give the same mix.
    """
    sizes = stored(sizes.select("doc_id", "source", "size"), "mix-sizes")
    targets = stored(source_targets(sizes, weights, most), "mix-targets")
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")).alias("u")
    rate = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    plan = targets.select(
        F.col("source").alias("planned"),
        F.floor(rate).alias("sure"),
        (rate - F.floor(rate)).alias("part"),
        F.ceil(F.col("n_documents") / GROUP_SIZE).alias("n_buckets"),
    )
    dealt = units.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select(
        "source",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.col("n_buckets")).alias("bucket"),
        (F.col("part") * F.col("size") == 0).alias("decided"),
        "doc_id",
        "size",
        "n_rows",
        (F.col("size") * F.col("n_rows")).cast("double").alias("mass"),
        F.when(F.col("size") > 0, F.col("part")).otherwise(0.0).alias("part"),
        _uniform(F.col("doc_id"), F.lit(-seed)).alias("draw"),
    )
    buckets = targets.agg(F.max(F.ceil(F.col("n_documents") / GROUP_SIZE))).first()[0] or 1
    rounds = [dealt]
    level = 0
    while True:
        latest = stored(_reduce_groups(rounds[-1].where(~F.col("decided")), level), "mix-round")
        rounds.append(latest)
        if buckets <= 1:
            break
        buckets = -(-buckets // GROUP_SIZE)
        level += 1
    settled = [one.where("decided") for one in rounds]
    last = rounds[-1].where(~F.col("decided")).withColumn("part", (F.col("part") >= 0.5).cast("double"))
    decided = reduce(DataFrame.unionByName, [*settled, last])
    known = targets.select(
        F.col("source").alias("planned"), "source_size", "target", F.floor(rate).alias("sure")
    )
    return decided.join(known, F.col("source").eqNullSafe(F.col("planned"))).select(
        "doc_id",
        "source",
        "size",
        "n_rows",
        "source_size",
        "target",
        (F.col("sure") + F.col("part").cast("long")).alias("copies"),
    )


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, all columns kept.

    Texts are not shuffled.  The documents are written once with their
    positions, and the tasks that read them back get the copies of all
    documents as lists in that order.
    """
    # The documents travel as one column, so their other names cannot clash with these.
    rows = stored(
        documents.select(
            F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row"),
            word_count(whole_text()).alias("size"),
            F.monotonically_increasing_id().alias("position"),
        ),
        "mix-documents",
    )
    sizes = rows.select("row.doc_id", "row.source", "size", "position")
    chosen = stored(choose_copies(sizes, weights, most).select("doc_id", "source", "size", "copies"), "mix-copies")
    same = reduce(Column.__and__, (sizes[name].eqNullSafe(chosen[name]) for name in ("doc_id", "source", "size")))
    in_order = F.array_sort(F.collect_list(F.struct("position", F.col("copies").cast("short").alias("copies"))))
    listed = F.expr(f"position div {LIST_SIZE}").alias("list")
    lists = stored(sizes.join(chosen, same).groupBy(listed).agg(in_order["copies"].alias("copies")), "mix-lists")
    if lists.count() <= LISTS_TO_SEND:
        lists = F.broadcast(lists)
    copies = F.get("copies", (F.col("position") % LIST_SIZE).cast("int"))
    taken = rows.withColumn("list", listed).join(lists, "list").select("row", copies.alias("copies")).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")

"""Near-duplicate documents by ProbMinHash, banding and verification.

Every five-word shingle of a text, weighted by how often it occurs, sends out
a Poisson process of arrivals; each arrival lands in one of the signature's
registers, and the earliest arrival of a register stays.  A shingle stops as
soon as its arrivals come later than all registers.  Two texts agree in a
register with their probability Jaccard similarity.

Texts that agree in all registers of a band meet in a bucket.  A bucket never
lists its pairs: its members are compared with a leader, and those that are not
similar to it meet again in smaller buckets.  Texts of one bucket that this
leaves in different groups go through an exact search by shared rare shingles.
Only pairs whose exact shingle sets have a Jaccard similarity of 0.8 or more
become links.  Equal texts are one node throughout, so large groups of copies
cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.hashing import blocks, mix, window_hashes, word_hashes
from weatherloom.llm.texts import one_of_each, stored, whole_text
from weatherloom.session import limit_python_batches

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 25, 5
COUNTERS = 1 << 18
ENTRIES_PER_SALT = 2000


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts and the text each belongs to.

    A text of one to four words is one shingle; a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    text_of_word = np.repeat(np.arange(len(texts)), counts)
    windows = window_hashes(hashes, SHINGLE_WORDS)
    whole = text_of_word[: len(windows)] == text_of_word[SHINGLE_WORDS - 1 :]
    found, owners = [windows[whole]], [text_of_word[: len(windows)][whole]]
    ends = np.cumsum(counts)
    for text in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        found.append(window_hashes(hashes[ends[text] - counts[text] : ends[text]], int(counts[text])))
        owners.append(np.array([text]))
    return np.concatenate(found), np.concatenate(owners)


def signatures(shingle: np.ndarray, text: np.ndarray, n_texts: int, n_registers: int = BANDS * ROWS) -> np.ndarray:
    """One row of registers per text; texts without shingles keep zeros."""
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    first = np.flatnonzero(np.append(True, (np.diff(shingle) != 0) | (np.diff(text) != 0))) if len(text) else order
    occurrences = np.diff(np.append(first, len(text)))
    shingle, text = shingle[first], text[first]
    rate = 1 + np.log(occurrences)
    earliest = np.full(n_texts * n_registers, np.inf)
    registers = np.zeros(n_texts * n_registers, dtype=np.int32)
    time = np.zeros(len(text))
    arrival = 0
    while len(text):
        drawn = (mix(shingle, 2 * arrival + 1) >> np.uint64(11)).astype(np.float64)
        time = time - np.log((drawn + 1) / 2**53) / rate
        landed = mix(shingle, 2 * arrival + 2)
        register = text * n_registers + (landed % np.uint64(n_registers)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        registers[register[won]] = (shingle[won] & np.uint64(0x7FFFFFFF)).astype(np.int32)
        early = time < earliest.reshape(n_texts, n_registers).max(axis=1)[text]
        shingle, text, time, rate = shingle[early], text[early], time[early], rate[early]
        arrival += 1
    return registers.reshape(n_texts, n_registers)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for texts in blocks(value.as_py() for value in batch["text"]):
            shingle, text = shingles(texts)
            rows = signatures(shingle, text, len(texts))
            lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, BANDS * ROWS, dtype=np.int32), rows.ravel())
            has_words = pa.array(np.bincount(text, minlength=len(texts)) > 0)
            kept = batch.slice(start, len(texts))
            start += len(texts)
            yield pa.RecordBatch.from_arrays(
                [kept["doc_id"], kept["node"], has_words, lists], names=["doc_id", "node", "has_words", "registers"]
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of each text in 32-bit hashes.

    Two sets of n shingles then seem to share about n / 2 ** 32 of them by
    chance, too few to move a similarity, at half the size.
    """
    for batch in batches:
        start = 0
        for texts in blocks(value.as_py() for value in batch["text"]):
            shingle, text = shingles(texts)
            short = (shingle >> np.uint64(32)).astype(np.uint32)
            sets = [np.unique(part).view(np.int32) for part in np.split(*_by_text(short, text, len(texts)))]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            nodes = batch["node"].slice(start, len(texts))
            start += len(texts)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(sets))
            yield pa.RecordBatch.from_arrays([nodes, pa.array(np.diff(ends)), lists], names=["node", "n", "shingles"])


def _by_text(shingle: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(text, kind="stable")
    return shingle[order], np.searchsorted(text[order], np.arange(1, n_texts))


def _jaccard(one: str, other: str) -> Column:
    common = F.size(F.array_intersect(one, other))
    return common / (F.size(one) + F.size(other) - common)


def similar_pairs(texts: DataFrame, signed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links ``a, b`` between different texts that are similar enough.

    ``texts`` has ``row, node, text`` (bytes), ``signed`` one row of ``node,
    row, registers`` per different text with words; ``row`` names one carrier
    of the text.

    At first every text is compared with one leader, the smallest it meets in
    any bucket, which settles large groups of near copies.  Then only texts
    that a bucket's leading group has not taken in are compared with a member
    of that group.  A text that one such member takes in has settled all its
    buckets led by that group.  Those that differ go on to narrower buckets
    until no bucket is left.  A text may be similar to another member than the one it
    was compared with, so ``pairs_apart`` then searches all buckets that still
    hold several groups.
    """

    def register(position: Column) -> Column:
        return F.get("registers", position % (BANDS * ROWS))

    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.struct(
            band.alias("band"), F.xxhash64(band, *(register(band * ROWS + row) for row in range(ROWS))).alias("bucket")
        ),
    )
    entries = signed.select("node", F.explode(bands).alias("entry")).select("node", "entry.*")
    leaders = entries.groupBy("band", "bucket").agg(F.min("node").alias("leader"), F.max("node").alias("last"))
    shared = stored(leaders.where("leader < last").drop("last"), "shared-buckets")
    members = stored(entries.join(shared, ["band", "bucket"]), "bucket-members")
    involved = members.select("node").distinct().join(signed.select("node", "row"), "node").select("row")
    candidates = one_of_each(texts.join(stored(involved, "candidates"), "row", "left_semi"), "row")
    sets = stored(
        candidates.select("node", "text").mapInArrow(_shingle_sets, "node long, n int, shingles array<int>"), "shingle-sets"
    )
    set_sizes = sets.select("node", "n")

    def similar(pairs: DataFrame, leaders: DataFrame) -> DataFrame:
        """The links among ``pairs``, which carry the ``shingles`` of their node; ``leaders`` lists their leaders."""
        leader_sets = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("leader_shingles"))
        compared = pairs.join(leader_sets.join(leaders.distinct(), "leader", "left_semi"), "leader")
        return stored(compared.where(_jaccard("shingles", "leader_shingles") >= similarity).drop("shingles", "leader_shingles"), "links")

    def taken_in(met: DataFrame) -> DataFrame:
        """The links among ``node, leader, leading_group``, where a text meets a few leaders.

        A text's leaders travel as a list, so that its set is fetched once.
        Sets of very different size cannot be similar; only the others are shipped.
        """
        listed = F.collect_set(F.struct("leader", "leading_group")).alias("leaders")
        sized = met.groupBy("node").agg(listed).join(set_sizes, "node").select("node", "n", F.inline("leaders"))
        alike = F.least("n", "leader_n") >= F.greatest("n", "leader_n") * similarity - 1e-6
        possible = sized.join(set_sizes.toDF("leader", "leader_n"), "leader").where(alike)
        possible = stored(possible.groupBy("node").agg(listed), "possible-pairs")
        pairs = possible.join(sets.select("node", "shingles"), "node").select("node", "shingles", F.inline("leaders"))
        return similar(pairs, possible.select(F.explode("leaders.leader").alias("leader")))

    closest = members.groupBy("node").agg(F.min("leader").alias("leader")).where("leader < node")
    links = [taken_in(closest.withColumn("leading_group", F.col("leader"))).select("node", "leader")]
    groups = links[0].select("node", F.col("leader").alias("group"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"))
    grouped = (
        members.drop("leader")
        .join(groups, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
        .join(sizes, "group", "left")
        .withColumn("size", F.coalesce("size", F.lit(0)))
    )
    grouped = stored(grouped, "grouped-members")
    step = ROWS
    while True:
        chosen = F.max(F.struct("size", "group", F.xxhash64("node", "band").alias("draw"), "node")).alias("leading")
        mixed = grouped.groupBy("band", "bucket").agg(chosen, F.min("group").alias("least"), F.max("group").alias("most"))
        mixed = mixed.where("least < most").select(
            "band", "bucket", F.col("leading.group").alias("leading_group"), F.col("leading.node").alias("leader")
        )
        apart = stored(grouped.join(mixed, ["band", "bucket"]).where("group != leading_group"), "bucket-members")
        if apart.isEmpty():
            break
        joined = taken_in(apart.select("node", "leader", "leading_group"))
        links.append(joined.select("node", "leader"))
        remaining = apart.join(joined, ["node", "leading_group"], "left_anti")
        buckets = F.collect_list(F.struct("band", "bucket")).alias("buckets")
        remaining = stored(remaining.groupBy("node", "group", "size").agg(buckets), "bucket-members")
        grouped = remaining.join(signed, "node").select("node", "group", "size", "registers", F.inline("buckets")).select(
            "node",
            "group",
            "size",
            "band",
            F.xxhash64("bucket", *(register(F.col("band") * ROWS + step + more) for more in (0, 1))).alias("bucket"),
        )
        step += 2

    def found() -> DataFrame:
        both = reduce(DataFrame.union, links)
        return both.select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct()

    rooted = members.drop("leader").join(connected(found()), "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = stored(rooted, "rooted-members")
    several = rooted.groupBy("band", "bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"))
    several = several.where("least < most").select("band", "bucket")
    apart = stored(rooted.join(several, ["band", "bucket"], "left_semi").select("node", "root").distinct(), "texts-apart")
    pairs = stored(pairs_apart(sets.join(apart, "node"), similarity), "possible-pairs")
    links.append(similar(pairs.join(sets.select("node", "shingles"), "node"), pairs.select("leader")).select("node", "leader"))
    return found()


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        counts += np.bincount(batch["shingles"].flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])


def pairs_apart(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every pair ``node, leader`` with different ``root`` that can be similar enough.

    ``sets`` has ``node, root, shingles``.  All sets are sorted alike, rare
    shingles first.  The first shingle that two similar sets share then stands
    near the start of both, so only the starts are joined.  How often a shingle
    occurs is counted roughly; that affects the number of pairs to compare, but
    loses none.

    Under a shingle, members of its largest group are never paired with each
    other, and a shingle with many members is spread over several keys.
    """
    counted = sets.select("shingles").mapInArrow(_count_shingles, "counter long, n long")
    totals = counted.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(COUNTERS, dtype=np.int64)
    frequency[totals["counter"].to_numpy()] = totals["n"].to_numpy()

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, root, shingles in zip(batch["node"], batch["root"], batch["shingles"]):
                values = shingles.values.to_numpy()
                often = frequency[values & (COUNTERS - 1)]
                size = len(values)
                # a little generous, so that rounding never shortens a start
                place = np.lexsort((values, often))[: int(size * (1 - similarity) + 1e-6) + 1]
                shared = np.flatnonzero(often[place] > 1)
                columns = [np.full(len(shared), v) for v in (node.as_py(), root.as_py(), size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (*columns, size - shared, values[place[shared]].astype(np.int64))], names=names
                )

    names = ["node", "root", "size", "left", "shingle"]
    entries = stored(sets.select("node", "root", "shingles").mapInArrow(starts, ", ".join(f"{n} long" for n in names)), "set-starts")
    groups = entries.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = groups.groupBy("shingle").agg(
        F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("n_groups"), F.sum("n").alias("n")
    )
    salts = F.ceil(F.col("n") / ENTRIES_PER_SALT).alias("salts")
    mixed = entries.join(largest.where("n_groups > 1").select("shingle", "largest", salts), "shingle")
    others = mixed.withColumn("salt", F.pmod(F.xxhash64("node"), "salts")).select(
        "shingle", "salt", *(F.col(name).alias(f"other_{name}") for name in names[:4])
    )
    outside = mixed.where("root != largest").withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)))
    common = (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6
    possible = (F.col("root") != F.col("other_root")) & (F.least("left", "other_left") >= common)
    pairs = outside.join(others, ["shingle", "salt"]).where(possible)
    return pairs.select(F.greatest("node", "other_node").alias("node"), F.least("node", "other_node").alias("leader")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a > b``); the root is the smallest node of its component.

    Nodes are tied to their smallest neighbour in alternating directions until
    every component is a star around its root.
    """
    links = stored(links.select("a", "b"), "component-links")
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        smallest = both.groupBy("a").agg(F.min("b").alias("least"))
        outward = (
            both.join(smallest, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        nearest = outward.groupBy("a").agg(F.min("b").alias("least"))
        inward = outward.join(nearest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(inward.union(nearest).distinct(), "component-links")
        latest = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if latest == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = latest


def duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, node, class_id`` for every row of ``documents`` (``doc_id, text``).

    ``node`` identifies the text, ``class_id`` is the smallest ``doc_id`` of
    the texts linked to each other.  Null reads as empty, and empty texts are
    copies of each other.
    """
    limit_python_batches(documents.sparkSession)
    text = whole_text()
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("node"), text.cast("binary").alias("text"))
    row = F.xxhash64("doc_id", "node").alias("row")
    schema = "doc_id long, node long, has_words boolean, registers array<int>"
    signed = stored(texts.mapInArrow(_sign, schema), "signatures")
    different = stored(
        signed.where("has_words").groupBy("node").agg(F.min(row).alias("row"), F.first("registers").alias("registers")),
        "different-texts",
    )
    roots = connected(similar_pairs(texts.select(row, "node", "text"), different, similarity))
    rooted = signed.select("doc_id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = stored(rooted, "rooted")
    classes = rooted.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return rooted.join(classes, "root").select("doc_id", "node", "class_id")

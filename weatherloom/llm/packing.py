"""Packing tokenised documents into training sequences by hierarchical best fit.

Every task packs the pieces it holds by best fit, largest first.  Sequences
that are nearly full are finished.  The others travel on as single items to a
smaller number of tasks, which pack them again, until one task is left or a
round no longer joins any.  A task never holds more than a fixed number of
items, and only underfull sequences are shuffled.  Token ids can travel with
their pieces; those of nearly full sequences then never leave their task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.texts import stored
from weatherloom.llm.tokens import vocabulary_path, word_encoder
from weatherloom.session import limit_python_batches

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
ITEMS_PER_GROUP = 250_000
# With token ids, a task holds about this much at a time and hands on so many sequences at once.
BYTES_PER_GROUP = 16 * 2**20
SEQUENCES_PER_BATCH = 1024


def cut(documents: DataFrame, capacity: int = SEQUENCE_LENGTH, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut documents longer than a sequence.

    Returns ``doc_id, piece, start, length, ids``: all pieces but the first
    hold ``capacity`` tokens; ``ids`` are little-endian unsigned 32-bit
    integers.  Every document ends with the end token, so an empty or null
    text is one piece of one token.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary_path(tokenizer_folder))
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                size = len(ids) // 4
                bounds = [0, *range((size - 1) % capacity + 1, size + 1, capacity)]
                rows += [
                    (doc_id, piece, start, stop - start, ids[4 * start : 4 * stop])
                    for piece, (start, stop) in enumerate(zip(bounds, bounds[1:]))
                ]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow_types)], names=names)
        encoder.clear()  # the worker process outlives the task

    names = ["doc_id", "piece", "start", "length", "ids"]
    arrow_types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, schema)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that takes it."""
    bins = np.empty(len(sizes), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for exactly r
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, n_bins
            n_bins += 1
        bins[item] = chosen
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def _pack_group(items: pa.Table, capacity: int) -> pa.RecordBatch:
    """Merge items (lists of members with a total size) into bins of the same form."""
    bins = best_fit(items["size"].to_numpy(), capacity)
    order = np.argsort(bins, kind="stable")
    lists = items["members"].combine_chunks().take(pa.array(order))
    members = lists.flatten()
    per_item = lists.value_lengths().to_numpy()
    owner = np.repeat(bins[order], per_item)
    lengths = members.field("length").to_numpy()
    starts = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1, [len(owner)]])
    before = np.cumsum(lengths) - lengths
    offsets = before - np.repeat(before[starts[:-1]], np.diff(starts))
    placed = pa.StructArray.from_arrays(
        [members.field("piece"), members.field("length"), pa.array(offsets)], names=["piece", "length", "offset"]
    )
    sizes = np.add.reduceat(lengths, starts[:-1])
    filled = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), placed)
    return pa.RecordBatch.from_arrays([pa.array(sizes), filled], names=["size", "members"])


def _nearly_full(capacity: int) -> Column:
    return F.col("size") >= capacity - capacity // 64


def _single_items(pieces: DataFrame) -> DataFrame:
    """Every piece as an item of its own: ``size`` and ``members``."""
    row = [F.col(name) for name in pieces.columns if name != "length"]
    length = F.col("length").cast("long")
    alone = F.struct(F.struct(*row).alias("piece"), length.alias("length"), F.lit(0).cast("long").alias("offset"))
    return pieces.select(length.alias("size"), F.array(alone).alias("members"))


def _merge_items(items: DataFrame, capacity: int, most_bytes: float = math.inf) -> DataFrame:
    """Every task merges the items it holds, a limited number of items and bytes at a time."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held, n_bytes = [], 0, 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n_held += batch.num_rows
                n_bytes += batch.nbytes
            if n_held >= ITEMS_PER_GROUP or n_bytes >= most_bytes:
                yield from parts(_pack_group(pa.Table.from_batches(held), capacity))
                held, n_held, n_bytes = [], 0, 0
        if held:
            yield from parts(_pack_group(pa.Table.from_batches(held), capacity))

    def parts(filled: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first in range(0, filled.num_rows, SEQUENCES_PER_BATCH):
            yield filled.slice(first, SEQUENCES_PER_BATCH)

    return items.mapInArrow(merge, items.schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every row of ``pieces`` in a sequence.

    ``pieces`` has ``length`` (1 to ``capacity``) and any other columns, which
    pass through.  Adds ``sequence_id`` and ``offset``; the pieces of a
    sequence follow each other without gaps.  Equal rows are packed singly.
    """
    items = _single_items(pieces)
    nearly_full = _nearly_full(capacity)
    finished = []
    n_left = None
    while True:
        packed = stored(_merge_items(items, capacity), "packed")
        n_underfull = packed.where(~nearly_full).count()
        groups = -(-n_underfull // ITEMS_PER_GROUP)
        if n_underfull == 0 or n_left == 1 or (n_left and n_underfull > 0.9 * last):
            finished.append(packed)
            break
        finished.append(packed.where(nearly_full))
        items = packed.where(~nearly_full).repartition(groups)
        n_left, last = groups, n_underfull
    sequences = reduce(DataFrame.unionByName, finished).withColumn("sequence_id", F.monotonically_increasing_id())
    placed = sequences.select("sequence_id", F.explode("members").alias("member"))
    return placed.select("member.piece.*", "member.length", "sequence_id", "member.offset")


def pack_with_ids(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Like ``pack``, for pieces that carry their token ids or other large columns.

    Tasks fill sequences from the pieces they hold.  What stays underfull is
    packed further by size alone, and only its contents are joined to their
    places afterwards.  The pieces are written first, so that no task needs one
    Python worker to make them and another to pack them.
    """
    limit_python_batches(pieces.sparkSession)
    merged = _merge_items(_single_items(stored(pieces, "pieces")), capacity, BYTES_PER_GROUP)
    filled = stored(merged.withColumn("part", F.monotonically_increasing_id()), "filled-sequences")
    underfull = filled.where(~_nearly_full(capacity))
    places = pack(underfull.select("part", F.col("size").alias("length")), capacity).drop("length")
    # Even ids for sequences filled at once, odd ones for those joined from several tasks.
    complete = filled.where(_nearly_full(capacity)).select(
        "members", (2 * F.col("part")).alias("sequence_id"), F.lit(0).cast("long").alias("before")
    )
    joined = underfull.join(stored(places, "part-places"), "part").select(
        "members", (2 * F.col("sequence_id") + 1).alias("sequence_id"), F.col("offset").alias("before")
    )
    placed = complete.union(joined).select("sequence_id", "before", F.explode("members").alias("member"))
    return placed.select(
        "member.piece.*", "member.length", "sequence_id", (F.col("before") + F.col("member.offset")).alias("offset")
    )

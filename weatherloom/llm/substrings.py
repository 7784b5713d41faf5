"""Removal of passages that repeat anywhere in the corpus.

Every window of 35 words has a Rabin-Karp hash, and a window that occurs
twice, in one document or in two, is removed word by word.  Counting all
windows of a corpus would move several times its size, so three exact steps
narrow them down first:

1. A window's anchor is the smallest hash among its eight-word parts.  Equal
   windows have equal anchors, and neighbouring windows mostly share one, so
   Spark counts a small number of anchors.  A window whose anchor occurs once
   cannot repeat.
2. The neighbouring windows under a repeated anchor form a run.  Runs that
   occur twice as a whole repeat entirely; copied passages end here, however
   often they were copied.
3. Single windows are counted only once per different run.

Repeated windows merge into the longest possible removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.hashing import blocks, mix, window_hashes, word_hashes
from weatherloom.llm.texts import stored, whole_text
from weatherloom.session import limit_python_batches

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    lowest, size = values, 1
    while 2 * size <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(lowest[:n], lowest[width - size : width - size + n])


def read_windows(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, anchor, text number and first word of every window of the texts."""
    hashes, counts = word_hashes(texts)
    if len(hashes) < size:
        empty = np.empty(0, np.int64)
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty
    part = min(ANCHOR_WORDS, size)
    windows = window_hashes(hashes, size)
    anchors = _smallest(window_hashes(hashes, part, salt=1), size - part + 1)
    text = np.repeat(np.arange(len(texts)), counts)
    first_words = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)[: len(windows)]
    inside = text[: len(windows)] == text[size - 1 :]
    return windows[inside], anchors[inside], text[: len(windows)][inside], first_words[inside]


def _run_starts(anchors: np.ndarray, text: np.ndarray) -> np.ndarray:
    changes = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    return np.flatnonzero(np.append(np.ones(min(1, len(anchors)), bool), changes))


def repeated_windows(documents: DataFrame, packed: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Where repeated windows lie: ``row, intervals`` for documents that have any.

    ``documents`` has ``row`` (a number for each different row) and ``text``
    (bytes), ``packed`` the same rows with the text compressed, for shuffles.
    Anchors are read from the plain text, so that no task needs a second
    Python worker.  An interval is its first word and its number of windows.
    """

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, start = batch["row"].to_numpy(), 0
            for texts in blocks(value.as_py() for value in batch["text"]):
                windows, anchors, text, _ = read_windows(texts, size)
                runs = _run_starts(anchors, text)
                within = windows ^ mix(text.astype(np.uint64), 7)
                order = np.argsort(within)
                again = order[1:][within[order][1:] == within[order][:-1]]
                repeating = runs[np.unique(np.searchsorted(runs, again, side="right") - 1)]
                chosen = np.concatenate([runs, repeating])  # a repeat within a text counts by itself
                owners = rows[start : start + len(texts)][text[chosen]]
                start += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(owners), pa.array(anchors[chosen].view(np.int64))], names=["row", "anchor"]
                )

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, start = batch["row"].to_numpy(), 0
            for texts in blocks(map(_unpack, batch["packed"])):
                windows, anchors, text, first_words = read_windows(texts, size)
                shared = batch["anchors"].slice(start, len(texts)).flatten().to_numpy().view(np.uint64)
                kept = np.isin(anchors, shared)
                runs = np.flatnonzero(kept[(starts := _run_starts(anchors, text))])
                lengths = np.diff(np.append(starts, len(windows)))[runs]
                kept_starts = starts[runs]
                windows = windows[kept]
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                whole = np.add.reduceat(mix(windows, 3), ends[:-1]) if len(runs) else windows
                columns = [
                    pa.array(rows[start : start + len(texts)][text[kept_starts]]),
                    pa.array(first_words[kept_starts].astype(np.int32)),
                    pa.array(lengths.astype(np.int32)),
                    pa.array(mix(whole ^ lengths.astype(np.uint64)).view(np.int64)),
                    pa.ListArray.from_arrays(ends, windows.view(np.int64)),
                ]
                start += len(texts)
                yield pa.RecordBatch.from_arrays(columns, names=["row", "first", "n", "run", "windows"])

    anchors = stored(documents.mapInArrow(find_anchors, "row long, anchor long"), "anchors")
    shared = anchors.groupBy("anchor").count().where("count > 1").select("anchor")
    by_row = anchors.join(shared, "anchor", "left_semi").groupBy("row").agg(F.collect_set("anchor").alias("anchors"))
    with_anchors = packed.join(stored(by_row, "shared-anchors"), "row").select("row", "packed", "anchors")
    runs = stored(
        with_anchors.mapInArrow(find_runs, "row long, first int, n int, run long, windows array<long>"), "runs"
    )
    different = runs.groupBy("run").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "first")).alias("at"), F.first("windows").alias("windows")
    )
    copied = different.where("copies > 1").select("run")
    whole_runs = runs.select("row", "first", "n", "run").join(copied, "run", "left_semi").select("row", "first", "n")
    twice = different.select(F.explode("windows").alias("window")).groupBy("window").count().where("count > 1")
    alone = different.where("copies = 1").select("at", F.posexplode("windows").alias("step", "window"))
    single = alone.join(twice, "window", "left_semi").select(
        "at.row", (F.col("at.first") + F.col("step")).alias("first"), F.lit(1).alias("n")
    )
    found = whole_runs.unionByName(single)
    return stored(found.groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("intervals")), "intervals")


def _unpack(value: pa.Scalar) -> bytes:
    return zstandard.decompress(value.as_py())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = pa.array([compressor.compress(text.as_py()) for text in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], packed], names=["doc_id", "row", "packed"])


def remove_repeats(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``documents`` (``doc_id, text``).

    ``kept`` holds the words outside repeated windows, joined by one space.
    Windows are judged on the input, so all copies of a passage go.  A null
    text has no words; texts shorter than a window stay whole.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for packed, intervals in zip(batch["packed"], batch["intervals"]):
                words = _unpack(packed).split()
                n_words = len(words)
                if intervals.is_valid:
                    change = np.zeros(n_words + 1, dtype=np.int64)
                    firsts = intervals.values.field("first").to_numpy()
                    np.add.at(change, firsts, 1)
                    np.add.at(change, firsts + intervals.values.field("n").to_numpy() + size - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((n_words, n_words - len(words), b" ".join(words)))
            n_words, n_removed, kept = zip(*rows) if rows else ([], [], [])
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            names = ["doc_id", "n_words", "n_removed", "kept"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(kept, pa.binary()).cast(pa.string())], names=names)

    limit_python_batches(documents.sparkSession)
    text = whole_text()
    rows = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("doc_id", text).alias("row"), text.cast("binary").alias("text")
    )
    packed = rows.mapInArrow(_pack, "doc_id long, row long, packed binary")  # texts travel compressed
    judged = packed.join(repeated_windows(rows, packed, size), "row", "left").select("doc_id", "packed", "intervals")
    return judged.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")

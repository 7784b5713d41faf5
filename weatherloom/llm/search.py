"""The best documents for every query, by a tree of documents and branch-and-bound.

Only terms of the queries matter, so each document shrinks to the query terms
it holds, written down once.  Tasks then arrange their documents in trees:
terms go by frequency, rarest first, and documents with the same beginning
share a path.  Every subtree knows the largest count of each of its terms and
its smallest length factor, which together bound the score of any document
below.  A query descends into the most promising subtree first and skips every
subtree that cannot reach its tenth-best score so far.

The result is exact, ties included: a subtree is skipped only when its bound is
below that score, never when it equals it.

Scores are whole numbers.  With N documents that have a term, L terms in all,
n terms in a document, and df documents that hold a term:

    w = floor(1000 * ln((2N + 2) / (2df + 1)))
    m = 10 + (90 * n * N) div L
    score = sum of w * ((10^9 * tf) div (1000 * tf + 8 * m)) over the query's terms
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.llm.texts import stored, whole_text

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased.
_KEPT = [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
_TO_TERMS = bytes(ord(chr(b).lower()) if b < 0x80 and k else b if k else 0x20 for b, k in enumerate(_KEPT))

VECTORS = "doc_id BIGINT, n BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
FOUND = "item BIGINT, doc_id BIGINT, score BIGINT"
TREE_DOCUMENTS = 20_000  # documents of one tree, which bounds the memory of a task
LEAF_DOCUMENTS = 64
SMALL_NODE = 20_000  # entries; larger nodes are read by the terms of the query only


def terms_of(text: str) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_TERMS).split()


def term_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: how many terms it has, and which terms of the vocabulary how often."""

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, starts, terms, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                held = Counter(filter(vocabulary.__contains__, found))
                lengths.append(len(found))
                terms.extend(map(vocabulary.__getitem__, held))
                counts.extend(held.values())
                starts.append(len(terms))
            offsets = pa.array(starts, pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (terms, counts)]
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    return documents.select("doc_id", whole_text().alias("text")).mapInArrow(restrict, VECTORS)


@dataclass
class Node:
    """A subtree: for each term, the children that hold it and the most it can add to their scores per weight."""

    term: np.ndarray  # ascending
    child: np.ndarray
    impact: np.ndarray
    n_children: int
    below: list[Node] | np.ndarray  # subtrees, or the rows of documents

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """By child: the most that any document below can score; for a document, its score.

        ``terms`` are the query's, ``weights`` belong to all terms and are 0 for others.
        """
        child, added = self.child, weights[self.term] * self.impact if len(self.term) <= SMALL_NODE else None
        if added is None:
            firsts, lasts = np.searchsorted(self.term, terms), np.searchsorted(self.term, terms, "right")
            entries = np.concatenate([np.arange(a, b) for a, b in zip(firsts, lasts)] or [np.arange(0)])
            child, added = child[entries], weights[self.term[entries]] * self.impact[entries]
        # Sums stay far below 2 ** 53, so doubles hold them exactly.
        return np.bincount(child, added, self.n_children).astype(np.int64)


class DocumentTree:
    """A tree over term vectors, given as flat arrays: ``terms`` are ranks by frequency, rarest first."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, counts: np.ndarray, factors: np.ndarray, n_terms: int):
        row = np.repeat(np.arange(len(factors)), np.diff(starts))
        order = np.lexsort((terms, row))
        self.terms, self.counts = terms[order], counts[order]
        self.starts, self.factors, self.n_terms = starts, factors, n_terms
        paths = [self.terms[a:b].astype(">u4").tobytes() for a, b in zip(starts, starts[1:])]
        self.paths = paths
        held = [row for row in range(len(paths)) if paths[row]]
        self.root = self._node(np.array(sorted(held, key=paths.__getitem__), np.int64), 0)

    def _node(self, rows: np.ndarray, depth: int) -> Node:
        """The subtree of sorted documents that share their first ``depth`` terms."""
        groups = [np.array([row]) for row in rows]
        below: list[Node] | np.ndarray = rows
        if len(rows) > LEAF_DOCUMENTS and self.paths[rows[0]] != self.paths[rows[-1]]:
            step = slice(4 * depth, 4 * depth + 4)
            keys = [self.paths[row][step] for row in rows]
            cuts = [place for place in range(1, len(rows)) if keys[place] != keys[place - 1]]
            groups = np.split(rows, cuts)
            below = [self._node(group, depth + 1) for group in groups]
        sizes = self.starts[rows + 1] - self.starts[rows]
        entries = np.repeat(self.starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        group_of = np.repeat(np.repeat(np.arange(len(groups)), [len(group) for group in groups]), sizes)
        # One entry per term and child, with the largest count and the smallest length factor below it.
        key = self.terms[entries].astype(np.int64) * len(groups) + group_of
        order = np.argsort(key, kind="stable")
        key = key[order]
        heads = np.flatnonzero(np.diff(key, prepend=-1))
        most = np.maximum.reduceat(self.counts[entries][order], heads).astype(np.int64) if len(key) else key
        least = np.array([self.factors[group].min() for group in groups], np.int64)
        term, child = np.divmod(key[heads], max(len(groups), 1))
        impact = 10**9 * most // (1000 * most + 8 * least[child]) if len(key) else key
        return Node(term, child, impact, len(groups), below)

    def search(self, terms: list[int], weights: list[int], ids: np.ndarray, top: int) -> list[tuple[int, int, int]]:
        """The best documents as (-score, id, row), best first, equal scores by id."""
        best: list[tuple[int, int, int]] = []
        asked = np.array(terms, np.int64)
        weight = np.zeros(self.n_terms, np.int64)
        weight[asked] = weights

        def descend(node: Node) -> None:
            nonlocal best
            bounds = node.bounds(asked, weight)
            if isinstance(node.below, np.ndarray):
                enough = -best[-1][0] if len(best) == top else 1
                places = np.flatnonzero(bounds >= enough)
                rows = node.below[places]
                chosen = np.lexsort((ids[rows], -bounds[places]))[:top]
                found = zip((-bounds[places][chosen]).tolist(), ids[rows[chosen]].tolist(), rows[chosen].tolist())
                best = heapq.nsmallest(top, [*best, *found])
                return
            hopeful = np.flatnonzero(bounds > 0)
            for place in hopeful[np.argsort(-bounds[hopeful], kind="stable")]:
                if len(best) == top and bounds[place] < -best[-1][0]:
                    break
                descend(node.below[place])

        descend(self.root)
        return best


def _search_trees(vectors: DataFrame, queries: list[tuple[int, list[int], list[int]]], rank: np.ndarray, n_docs: int, n_all: int, top: int) -> DataFrame:
    """The best ``top`` documents of every tree for every query (number, term ranks, weights)."""

    def best_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        lists = [table.column(name).combine_chunks() for name in ("terms", "counts")]
        sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        terms, counts = (values.flatten().to_numpy(zero_copy_only=False) for values in lists)
        factors = 10 + 90 * table.column("n").to_numpy() * n_docs // max(n_all, 1)
        tree = DocumentTree(starts, rank[terms], counts, factors, len(rank))
        ids = table.column("doc_id").fill_null(2**63 - 1).to_numpy()
        found = [(item, row, -score) for item, *query in queries for score, _, row in tree.search(*query, ids, top)]
        items, rows, scores = zip(*found) if found else ((), (), ())
        doc_ids = table.column("doc_id").combine_chunks().take(pa.array(rows, pa.int64()))
        columns = [pa.array(items, pa.int64()), doc_ids, pa.array(scores, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["item", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if held and sum(map(len, held)) + len(batch) > TREE_DOCUMENTS:
                yield best_of(held)
                held = []
            held.append(batch)
        if held:
            yield best_of(held)

    return vectors.mapInArrow(search, FOUND)


def best_documents(documents: DataFrame, items: DataFrame, top: int = 10, block: int = 2_000) -> DataFrame:
    """For every item the ``top`` highest-scoring documents: item_id, rank, doc_id, score.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Null texts have no terms.  Rows of
    one item count as one query with all their terms.  Documents without a
    term of the item are left out, so an item can have fewer than ``top``
    results or none.  Repeated rows of a document are ranked one by one.

    Items are the given queries.  They are taken in blocks of ``block``, and
    only one block's terms are in memory at a time; documents never leave the
    executors whole.
    """
    queries = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), "\n").alias("text")).orderBy("item_id")
    results, waiting = [], []
    for row in queries.toLocalIterator():
        waiting.append((row["item_id"], set(terms_of(row["text"]))))
        if len(waiting) == block:
            results.append(_search_block(documents, waiting, top))
            waiting = []
    if waiting or not results:
        results.append(_search_block(documents, waiting, top))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _search_block(documents: DataFrame, items: list[tuple[int | None, set[bytes]]], top: int) -> DataFrame:
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*(terms for _, terms in items))))}
    vectors = stored(term_vectors(documents, vocabulary), "search-vectors")
    total = vectors.where("n > 0").agg(F.count("n").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    rank = np.empty(len(vocabulary), np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(vocabulary))
    weight = [math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * n + 1))) for n in held.tolist()]
    queries = []
    for number, (_, terms) in enumerate(items):
        known = [vocabulary[term] for term in terms if held[vocabulary[term]]]
        queries.append((number, rank[known].tolist() if known else [], [weight[term] for term in known]))
    found = _search_trees(vectors, queries, rank, total["docs"], total["terms"], top)
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = documents.sparkSession.createDataFrame([(n, item) for n, (item, _) in enumerate(items)], "item BIGINT, item_id BIGINT")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

"""Toxicity, the filter audit and the ranked search on small made-up rows, against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import numpy as np
import pytest

from weatherloom.llm import filter_audit, jobs, search, toxicity
from weatherloom.llm.filter_audit_sql import FILTER_AUDIT_SQL

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"


def _prose(draw: random.Random, n_words: int) -> str:
    return " ".join("".join(draw.choices("aeionrst", k=draw.randint(2, 6))) for _ in range(n_words))


# --- toxicity. The insults are nonsense words made up for the test. ---


def _score(*kinds: str) -> float:
    return toxicity.clause_score([(kind, float(kind == toxicity.INSULT)) for kind in kinds])


def test_clauses_weigh_whom_an_insult_meets():
    i, y, n, r, t, o = (getattr(toxicity, name) for name in ("INSULT", "TARGET", "NEGATION", "REPORT", "THREAT", "OTHER"))
    assert _score(o, o) == 0 and _score(i) == 1
    assert _score(y, o, i) == _score(i, o, y) == 3.0
    assert _score(i, i) > 2 * _score(i)
    assert _score(y, n, i) == pytest.approx(0.2) and _score(n, o, o, o, i) == 1
    assert _score(y, r, o, i) == pytest.approx(0.4)
    assert _score(t) == 0 and _score(t, y) == 8 and _score(n, t, y) == 0 and _score(r, t, y) == 0


@pytest.fixture(scope="module")
def labelled(spark):
    draw = random.Random(11)
    rows, labels = [], []
    for doc_id in range(400):
        words = _prose(draw, draw.randint(5, 200)).split()
        toxic = doc_id % 4 == 0
        for _ in range(max(2, len(words) // 20) * toxic):
            words.insert(draw.randrange(len(words)), "zugblok" + draw.choice(["", "en", "ish", "ka"]))
        rows.append((doc_id, " ".join(words), "s"))
        labels.append((doc_id, None, int(toxic)))
    rows += [(900, None, None), (901, "", "s"), (902, "zugblok " * 50_000, "s"), (903, rows[0][1], "s"), (903, rows[0][1], "s")]
    labels += [(900, 1, None), (903, 0, 1)]
    return spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)


def test_inflected_insults_are_learned_and_found_in_unseen_texts(labelled):
    documents, labels = labelled
    model = toxicity.fit(documents, labels.where("doc_id % 5 <> 0"))
    scored = documents.withColumn("score", model.score(documents.text)).collect()
    assert len(scored) == documents.count() and all(0 <= row["score"] <= 1 for row in scored)
    unseen = [row for row in scored if row["doc_id"] < 400 and row["doc_id"] % 5 == 0]
    right = sum((row["score"] >= 0.5) == (row["doc_id"] % 4 == 0) for row in unseen)
    assert right >= 0.95 * len(unseen)
    by_id = {row["doc_id"]: row["score"] for row in scored}
    assert by_id[900] == by_id[901] < 0.5 < by_id[902] and by_id[903] == by_id[0]


def test_without_labels_nothing_is_toxic(labelled):
    documents, labels = labelled
    for few in (labels.limit(0), labels.where("toxic = 0")):
        scores = documents.select(toxicity.fit(documents, few).score(documents.text).alias("s")).where("s > 0.5")
        assert scores.count() == 0
    empty = documents.limit(0)
    assert empty.select(toxicity.fit(empty, labels).score(empty.text)).count() == 0


def test_held_out_scores_separate_the_labels(spark, data_dir):
    scored = jobs.score_toxicity(spark, f"{data_dir}/sf0.1").where("held_out")
    found = scored.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").groupBy("toxic", "predicted").count()
    counts = {(row["toxic"], row["predicted"]): row["count"] for row in found.collect()}
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]


# --- filter audit ---


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_audit_matches_reference_sql(spark, data_dir, scale):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{name}.parquet')")
    expected = con.execute(FILTER_AUDIT_SQL).fetchall()
    assert sorted(map(tuple, jobs.audit_filters(spark, f"{data_dir}/{scale}").collect())) == sorted(expected)


def test_each_order_is_replayed_document_by_document(spark):
    draw = random.Random(3)
    long = _prose(draw, 60)
    texts = [None, "", "", long, long, long.upper(), long + " #", "same " * 60, "SAME# " * 60, "SAME# " * 60, long, "short #"]
    rows = [(doc_id, text, draw.choice([None, "", "a"])) for doc_id, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    labels = [(doc_id, draw.choice([0, 1, None]), draw.choice([0, 1])) for doc_id in range(0, len(rows), 2)]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(filter_audit.failure_sets(documents, spark.createDataFrame(labels, LABELS))).collect()}

    fails = {}
    for doc_id, text, _ in rows:
        own = filter_audit.failures_of(text or "")
        repeated = any((other or "") == (text or "") for other in texts[:doc_id])
        fails[doc_id] = {letter for place, letter in enumerate("ABCDE") if own & (1 << place)} | ({"E"} if repeated else set())
    marks = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    expected, shapley = {}, Counter()
    for part in ("", "a"):
        for order in map("".join, permutations("ABCDE")):
            left = [doc_id for doc_id, _, source in rows if (source or "") == part]
            everyone = list(left)
            for step, letter in enumerate(order, start=1):
                gone = [d for d in left if letter in fails[d]]
                left = [d for d in left if letter not in fails[d]]
                failing = [d for d in everyone if letter in fails[d]]
                lost = [sum(marks.get(d, (False, False))[k] for d in gone) for k in (0, 1)]
                expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(len(fails[d]) == 1 for d in failing), *lost)
                shapley[part, letter] += len(gone)
    assert got == {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in expected.items()}
    nothing = filter_audit.failure_sets(documents.limit(0), spark.createDataFrame([], LABELS))
    assert filter_audit.audit(nothing).count() == 0


# --- search ---

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _ranked(texts: dict[int, str | None], items: dict[int, str], top: int):
    lower = str.maketrans({letter: letter.lower() for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def count(text):
        return Counter(TERM.findall((text or "").translate(lower)))

    held = {doc_id: count(text) for doc_id, text in texts.items()}
    n_docs, n_all = sum(map(bool, held.values())), sum(c.total() for c in held.values())
    df = Counter(term for c in held.values() for term in c)
    for item, text in items.items():
        scores = []
        for doc_id, counts in held.items():
            m = 10 + 90 * counts.total() * n_docs // n_all
            parts = [(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))), counts[t]) for t in count(text) if counts[t]]
            score = sum(w * (10**9 * tf // (1000 * tf + 8 * m)) for w, tf in parts)
            if score:
                scores.append((-score, doc_id))
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], start=1))


@pytest.mark.parametrize("block", [2, 2000])
def test_search_finds_what_scoring_every_document_finds(spark, block):
    draw = random.Random(17)
    vocabulary = ["Ärger", "ÄRGER", "x1", "the", "a"] + _prose(draw, 40).split()
    weights = [1 / (place + 1) for place in range(len(vocabulary))]
    texts = {n: draw.choice([" ", "-", "\n"]).join(draw.choices(vocabulary, weights, k=draw.randint(0, 60))) for n in range(600)}
    # A large group of copies, whose equal scores go by id, and odd texts.
    texts |= {n: texts[7] for n in range(600, 900)} | {900: None, 901: "", 902: "THE the " * 20_000, 903: "...", 904: "\x7f\x00"}
    items = {n: " ".join(draw.choices(vocabulary, k=draw.randint(1, 12))) for n in range(5)} | {7: texts[7], 8: "unknown", 9: ""}
    documents = spark.createDataFrame([(n, t, 1) for n, t in texts.items()], "doc_id long, text string, rank int").repartition(3)
    asked = spark.createDataFrame([(n, t, "x") for n, t in items.items()], "item_id long, text string, doc_id string")
    found = search.best_documents(documents, asked, top=10, block=block)
    assert sorted(map(tuple, found.collect())) == sorted(_ranked(texts, items, 10))


def test_search_without_documents_or_items(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "A"), (1, "b"), (2, None)], "item_id long, text string")
    assert search.best_documents(documents.limit(0), items).count() == 0
    assert search.best_documents(documents, items.limit(0)).count() == 0
    assert [(r["rank"], r["doc_id"]) for r in search.best_documents(documents, items).orderBy("rank").collect()] == [(1, 1), (2, 1), (3, None)]


def test_subtrees_that_cannot_win_are_skipped():
    draw = np.random.Generator(np.random.PCG64(5))
    sizes = draw.integers(1, 12, 5000)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    terms = np.concatenate([np.sort(draw.choice(300, size, replace=False)) for size in sizes])
    tree = search.DocumentTree(starts, terms, np.ones(len(terms), np.int64), np.full(5000, 100), 300)
    visited = []
    bounds = search.Node.bounds
    search.Node.bounds = lambda node, *query: visited.append(node) or bounds(node, *query)
    try:
        best = tree.search([1, 2, 250], [9000, 8000, 10], np.arange(5000), 10)
    finally:
        search.Node.bounds = bounds
    assert len(best) == 10 and len(visited) < tree.root.n_children / 3

"""Toxicity scores from a weighted grammar of attacks.

A word alone does not make a text toxic: it matters whom it is aimed at, and
whether it is denied or reported.  Five small transducers look at each clause
one after the other, and each rewrites what the one before it wrote:

1. insults: an insult right after another one is a stronger insult;
2. threats: a threat with someone to aim at becomes an attack;
3. negation: an insult or threat soon after "not" is denied;
4. reported speech: after "she said ..." it is a quotation;
5. targets: an insult in a clause that addresses someone is aimed.

They are composed into one machine, which reads every clause that holds an
insult or a threat.  What it writes weighs the strength of the word.

Which words insult is learned.  Stems that stand in far more toxic than clean
texts form the lexicon, so inflected forms and other languages need no list.
A logistic model turns the clause scores of a text into a probability.  Both
are fitted on a bounded sample of labelled texts; scoring reads every text
whole, in one pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.texts import stored, whole_text

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:,()\n]+")
STEM_LENGTHS = range(4, 8)
WORD_END = "$"

# What the machine reads and writes.
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = "o", "i", "t", "y", "n", "r", "."
STRONG, DENIED, QUOTED, AIMED, ATTACK = "I", "d", "q", "A", "T"

# Function words of English, German, French and Spanish.
TARGETS = "you your yours yourself u ur dich dir euch vous toi tu te usted ustedes vosotros".split()
NEGATIONS = "not no never isn aren wasn don nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called calls wrote claimed sagte nannte schrieb disait disent écrit dijo llamó escribió".split()
THREATS = "kill murder hurt strangle stab shoot töten umbringen tuer tuerai matar mataré".split()
CLASSES = {
    word: kind
    for kind, listed in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS))
    for word in listed
}

# Factors on the strength of the word that was read; points for a whole clause.
FACTORS = {INSULT: 1.0, STRONG: 1.25, DENIED: 0.2, QUOTED: 0.4}
POINTS = {AIMED: 2.0, ATTACK: 8.0}


@dataclass(frozen=True)
class Transducer:
    """Reads one symbol at a time and writes one for it; unlisted steps copy the symbol and keep the state."""

    arcs: dict[tuple[object, str], tuple[object, str]]
    start: object = 0

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one writes."""
        symbols = [OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END]
        start = (self.start, other.start)
        arcs, waiting, seen = {}, [start], {start}
        while waiting:
            state = waiting.pop()
            for symbol in symbols:
                mine, written = self.step(state[0], symbol)
                theirs, result = other.step(state[1], written)
                arcs[state, symbol] = (mine, theirs), result
                if (mine, theirs) not in seen:
                    seen.add((mine, theirs))
                    waiting.append((mine, theirs))
        return Transducer(arcs, start)


def _insults() -> Transducer:
    after_insult = {(1, symbol): (0, symbol) for symbol in (OTHER, THREAT, TARGET, NEGATION, REPORT, END)}
    return Transducer({(0, INSULT): (1, INSULT), (1, INSULT): (1, STRONG)} | after_insult)


def _negation(reach: int = 3) -> Transducer:
    """``reach`` words after a negation lie in its scope."""
    arcs: dict = {}
    for left in range(reach + 1):
        arcs[left, NEGATION] = (reach, NEGATION)
        arcs[left, END] = (0, END)
        if left:
            arcs |= {(left, symbol): (left - 1, symbol) for symbol in (OTHER, TARGET, REPORT)}
            arcs |= {(left, symbol): (left - 1, DENIED) for symbol in (INSULT, STRONG, THREAT)}
    return Transducer(arcs)


def _reported_speech() -> Transducer:
    quoted = {(1, symbol): (1, QUOTED) for symbol in (INSULT, STRONG, THREAT)}
    return Transducer({(0, REPORT): (1, REPORT), (1, END): (0, END)} | quoted)


def _both_in_clause(first: Iterable[str], second: str, result: str) -> Transducer:
    """Writes ``result`` at the end of a clause that held one of ``first`` and also ``second``."""
    arcs: dict = {(state, END): (0, END) for state in (1, 2)} | {(3, END): (0, result)}
    for state in range(4):
        arcs |= {(state, symbol): (state | 1, symbol) for symbol in first}
        arcs[state, second] = (state | 2, second)
    return Transducer(arcs)


# Negation and quotation come before the two that look at whole clauses, so a
# denied or quoted word is nobody's attack.
GRAMMAR = reduce(
    Transducer.then,
    [
        _insults(),
        _negation(),
        _reported_speech(),
        _both_in_clause([THREAT], TARGET, ATTACK),
        _both_in_clause([INSULT, STRONG], TARGET, AIMED),
    ],
)


def clause_score(words: list[tuple[str, float]]) -> float:
    """Score of one clause, given as the class and strength of each word."""
    state, score = GRAMMAR.start, 0.0
    for kind, strength in [*words, (END, 0.0)]:
        state, written = GRAMMAR.step(state, kind)
        score += strength * FACTORS.get(written, 0.0) + POINTS.get(written, 0.0)
    return score


def stems(word: str) -> list[str]:
    """The beginnings of a word, and the word itself with an end mark."""
    return [word[:length] for length in STEM_LENGTHS if length < len(word)] + [word + WORD_END]


class Vocabulary(dict):
    """Class and strength of words, worked out when a word is first met."""

    MOST_WORDS = 500_000  # forgotten beyond this, to bound the memory of a task

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[str, float]:
        if len(self) >= self.MOST_WORDS:
            self.clear()
        strength = max(self.lexicon.get(stem, 0.0) for stem in stems(word))
        if not word[0].isalpha():
            found = (END, 0.0)
        elif strength:
            found = (INSULT, strength)
        else:
            found = (CLASSES.get(word, OTHER), 0.0)
        self[word] = found
        return found


N_FEATURES = 4


def features(text: str | None, vocabulary: Vocabulary) -> list[float]:
    """Clause scores of a text: in all, for its length, of the three worst clauses, and the share of hits."""
    read = [vocabulary[token] for token in TOKEN.findall((text or "").lower())]
    kinds = [kind for kind, _ in read]
    n_words = len(kinds) - kinds.count(END) + 20  # a very short text proves little
    if INSULT not in kinds and THREAT not in kinds:
        return [0.0] * N_FEATURES
    scores, start = [], 0
    for end in [place for place, kind in enumerate(kinds) if kind == END] + [len(kinds)]:
        clause = kinds[start:end]
        if INSULT in clause or THREAT in clause:
            scores.append(clause_score(read[start:end]))
        start = end + 1
    hits = kinds.count(INSULT) + kinds.count(THREAT)
    worst = sorted(scores, reverse=True)[:3]
    return [math.log1p(sum(scores)), sum(scores) / math.sqrt(n_words), sum(worst) / 3, 100 * hits / n_words]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 100) -> np.ndarray:
    """Weights of a logistic model, constant first, by Newton's method with halved steps."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.array([0.01] + [penalty] * (x.shape[1] - 1))

    def loss(weights: np.ndarray) -> float:
        margin = x @ weights
        return float(np.sum(np.logaddexp(0, margin) - y * margin) + ridge @ weights**2 / 2)

    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        change = np.linalg.solve(curvature, x.T @ (p - y) + ridge * weights)
        while np.abs(change).max() > 1e-9 and loss(weights - change) > loss(weights):
            change /= 2
        weights -= change
        if np.abs(change).max() <= 1e-9:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: dict[str, float] = field(repr=False)
    weights: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null is read as empty.  Equal texts get equal scores."""
        lexicon, weights = self.lexicon, np.array(self.weights)

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            vocabulary = Vocabulary(lexicon)
            rows = np.array([features(text, vocabulary) for text in texts]).reshape(-1, N_FEATURES)
            return pd.Series(1 / (1 + np.exp(-np.clip(weights[0] + rows @ weights[1:], -30, 30))))

        return scored(text)


def _stem_counts(texts: DataFrame, only: set[str] | None = None) -> DataFrame:
    """Per stem, fold and label: the number of texts that hold it (of the given stems only, if any)."""

    @F.pandas_udf("array<string>")
    def found(column: pd.Series) -> pd.Series:
        def stems_of(text: str) -> list[str]:
            words = {token for token in TOKEN.findall(text.lower()) if token[0].isalpha()}
            seen = {stem for word in words for stem in stems(word)}
            return sorted(seen if only is None else seen & only)

        return column.map(stems_of)

    return texts.select("fold", "toxic", F.explode(found("text")).alias("stem")).groupBy("stem", "fold", "toxic").count()


def _lexicon(counts: dict[tuple[str, int, int], int], totals: Counter, without: int | None, least: int, lift: float) -> dict[str, float]:
    """Log-odds of the stems that favour toxic texts, leaving one fold out."""
    held: Counter = Counter()
    for (stem, fold, toxic), n in counts.items():
        if fold != without:
            held[stem, toxic] += n
    n_texts = [sum(n for (fold, toxic), n in totals.items() if toxic == label and fold != without) for label in (0, 1)]
    lexicon = {}
    for stem, toxic in list(held):
        if toxic and held[stem, 1] >= least:
            odds = math.log((held[stem, 1] + 0.5) / (n_texts[1] + 1)) - math.log((held[stem, 0] + 1) / (n_texts[0] + 2))
            if odds > lift:
                lexicon[stem] = odds
    return lexicon


def fit(
    documents: DataFrame,
    labels: DataFrame,
    sample: int = 20_000,
    least: int = 8,
    lift: float = 1.5,
    folds: int = 4,
    store: Callable[[DataFrame, str], DataFrame] = stored,
) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled texts.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (1, 0 or null, which counts as unlabelled).  At most ``sample``
    labels are used, chosen by hash; this bounds everything that reaches the
    driver.  A stem needs ``least`` toxic texts and log-odds above ``lift``.
    The weights are fitted on texts whose fold the lexicon has not seen.
    Without labelled texts of both kinds every score is one half or less.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    # At most ``sample`` narrow rows are broadcast, so the texts stay in place.
    texts = documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    fold = F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int")
    texts = store(texts.select("text", "toxic", fold.alias("fold")), "toxicity-sample")

    totals = Counter({(r["fold"], r["toxic"]): r["count"] for r in texts.groupBy("fold", "toxic").count().collect()})
    in_toxic = _stem_counts(texts.where("toxic = 1")).groupBy("stem").agg(F.sum("count").alias("n")).where(F.col("n") >= least)
    candidates = {row["stem"] for row in in_toxic.select("stem").collect()}
    counts = {(r["stem"], r["fold"], r["toxic"]): r["count"] for r in _stem_counts(texts, candidates).collect()}
    unseen = {n: _lexicon(counts, totals, n, least, lift) for n in range(folds)}

    @F.pandas_udf("array<double>")
    def measured(column: pd.Series, fold: pd.Series) -> pd.Series:
        vocabularies = {n: Vocabulary(lexicon) for n, lexicon in unseen.items()}
        return pd.Series([features(text, vocabularies[n]) for text, n in zip(column, fold)])

    rows = texts.select("toxic", measured("text", "fold").alias("x")).collect()
    x = np.array([row["x"] for row in rows]).reshape(-1, N_FEATURES)
    y = np.array([row["toxic"] for row in rows], dtype=float)
    return ToxicityModel(_lexicon(counts, totals, None, least, lift), tuple(fit_logistic(x, y).tolist()))

"""Quality filtering by weak supervision.

Several rules look at a text and vote good, poor or abstain.  No rule is
trusted: expectation-maximisation over the votes of the whole corpus estimates
how each rule votes on good and on poor texts, and a document is kept when the
posterior probability that it is good reaches a threshold.

The votes of all documents reduce to counts of vote patterns (at most
3 ** number of rules), so the fit works on a small table of any corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.llm.texts import BLANK_CHARACTERS

SYMBOLS = "#*$%&|<>"
BARE_SYMBOLS = frozenset(symbol.encode() for symbol in "#*$%&|<>-=+/~_^@!?.:;,")
GOOD, POOR, ABSTAIN = "g", "p", "a"

# Rule: (measure, poor from, good up to); between the two the rule abstains.
RULES = {
    "symbols": ("symbols_per_word", 0.10, 0.02),
    "exclamations": ("exclamations_per_word", 0.10, 0.02),
    "shouting": ("upper_share", 0.25, 0.08),
    "repetition": ("repeat_share", 0.30, 0.10),
    "duplicate_lines": ("duplicate_line_share", 0.30, 0.05),
    "monotony": ("commonest_word_share", 0.25, 0.15),
    "odd_word_length": ("word_length_error", 4.0, 2.5),
    "bare_symbols": ("bare_symbol_share", 0.10, 0.01),
    "few_short_words": ("long_word_share", 0.90, 0.75),
}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES_SCHEMA = T.StructType([*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("votes", T.StringType())])


def _repeated_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = bytearray(len(words))
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered[start : start + 3] = b"\x01\x01\x01"
    return sum(covered)


def _vote(value: float, poor_from: float, good_to: float) -> str:
    return POOR if value >= poor_from else GOOD if value <= good_to else ABSTAIN


def measure_text(text: str | None) -> tuple[int, int, int, int, int, str]:
    """Counts of one text and the votes of all rules, in the order of ``RULES``."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, BLANK_CHARACTERS))
    n_symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(BLANK_CHARACTERS)]
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat_words = _repeated_words(words)
    if not n_words:
        return 0, word_chars, n_symbols, n_dup_lines, n_repeat_words, ABSTAIN * len(RULES)
    values = {
        "symbols_per_word": n_symbols / n_words,
        "exclamations_per_word": text.count("!") / n_words,
        "upper_share": sum(map(bytes.isupper, words)) / n_words,
        "repeat_share": n_repeat_words / n_words,
        "duplicate_line_share": n_dup_lines / len(lines),
        "commonest_word_share": Counter(words).most_common(1)[0][1] / n_words,
        "word_length_error": abs(word_chars / n_words - 5.5),
        "bare_symbol_share": sum(map(BARE_SYMBOLS.__contains__, words)) / n_words,
        "long_word_share": 1 - sum(len(word) < 4 and word not in BARE_SYMBOLS for word in words) / n_words,
    }
    votes = "".join(_vote(values[name], poor, good) for name, poor, good in RULES.values())
    return n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, votes


@F.pandas_udf(MEASURES_SCHEMA)
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(text) for text in texts], columns=MEASURES_SCHEMA.names)


def base_failed(measured: str) -> Column:
    """Too short, or more than half of the words stand in repeated three-word windows."""
    n_words, repeated = F.col(f"{measured}.n_words"), F.col(f"{measured}.n_repeat_words")
    return (n_words < 50) | (100 * repeated > 50 * n_words)


@dataclass(frozen=True)
class VoteModel:
    """Log-odds for good: one constant, and one weight per rule and vote."""

    prior: float
    weights: tuple[dict[str, float], ...]

    def probability(self, votes: Column) -> Column:
        """Posterior probability that a text with these votes is good."""
        odds = F.lit(self.prior)
        for position, weight in enumerate(self.weights, start=1):
            vote = F.substring(votes, position, 1)
            odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == POOR, weight[POOR]).otherwise(
                weight[ABSTAIN]
            )
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: dict[str, int], rounds: int = 100) -> VoteModel:
    """Estimate how each rule votes on good and on poor texts.

    Starts from the guess that one poor vote makes a text doubtful.  Every
    rule keeps the weight of a few imagined texts on which it was right, so a
    rule that never votes poor, or an empty corpus, still gives a usable model.
    """
    kinds = [GOOD, ABSTAIN, POOR]
    votes = np.array([[kinds.index(v) for v in pattern] for pattern in patterns], dtype=int).reshape(-1, len(RULES))
    counts = np.array(list(patterns.values()), dtype=float)
    imagined = np.array([[8.0, 1.0, 0.2], [4.0, 1.0, 4.0]])  # good texts, poor texts
    good = np.where((votes == 2).any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        belief = np.stack([good * counts, (1 - good) * counts])
        share = (belief.sum(axis=1) + 1) / (counts.sum() + 2)
        table = np.empty((2, len(RULES), 3))
        for kind in range(3):
            table[:, :, kind] = belief @ (votes == kind) + imagined[:, None, kind]
        table /= table.sum(axis=2, keepdims=True)
        odds = math.log(share[0] / share[1]) + sum(
            np.log(table[0, rule, votes[:, rule]] / table[1, rule, votes[:, rule]]) for rule in range(len(RULES))
        )
        updated = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.allclose(updated, good, atol=1e-9):
            break
        good = updated
    weights = tuple(
        {kind: float(np.log(table[0, rule, k] / table[1, rule, k])) for k, kind in enumerate(kinds)}
        for rule in range(len(RULES))
    )
    return VoteModel(float(math.log(share[0] / share[1])), weights)


def fit_corpus(measured: DataFrame, column: str = "measured") -> VoteModel:
    """Fit the model on the votes of every measured document."""
    patterns = measured.groupBy(F.col(f"{column}.votes").alias("votes")).count().collect()
    return fit_votes({row["votes"]: row["count"] for row in sorted(patterns)})


def judge(measured: DataFrame, model: VoteModel, threshold: float = 0.5, column: str = "measured") -> DataFrame:
    """Add ``base_failed``, ``probability`` and ``kept`` to measured documents.

    A null or empty text has no words, so it fails.  Equal texts get equal
    verdicts, and the other columns pass through.
    """
    return (
        measured.withColumn("base_failed", base_failed(column))
        .withColumn("probability", model.probability(F.col(f"{column}.votes")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= threshold))
    )

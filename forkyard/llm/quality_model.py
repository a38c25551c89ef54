"""Quality scores from a model that learns from weak labels.

Nobody has labelled the documents.  Some simple labellers vote good or bad, or
abstain, each looking at another side of a text.  How far each can be trusted is
estimated from how they agree, by expectation-maximisation over the votes of all
documents.  The resulting probabilities label a sample, on which a linear scorer of
hashed features is trained; it then scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.llm.arrow import slices, texts
from forkyard.llm.quality_rules import COMMON_WORDS
from forkyard.llm.sampling import sample_rows

GOOD, BAD, ABSTAINS = "g", "b", "-"
BUCKETS = 1 << 16
REMEMBERED = 500_000

_COMMON = frozenset(word for words in COMMON_WORDS.values() for word in words)
_SYMBOLS = "#*$%&|<>"
_SHAPES = ((re.compile(r"[^\W\d_]+"), "a"), (re.compile(r"\d+"), "0"))


def _vote(value: float, bad_below: float = -1.0, bad_above: float = 1e9, good_from: float = 1e9) -> str:
    if value < bad_below or value > bad_above:
        return BAD
    return GOOD if value >= good_from else ABSTAINS


def votes(text: str) -> str:
    """One letter for each labeller: good, bad or abstains.

    Two look for signs of running text, common words and words of letters alone.  The
    others only ever object: to symbols, few different words, words said twice, repeated
    lines and capitals.  Texts of under 20 words say too little for any of them.
    """
    words = text.split()
    size = len(words)
    if size < 20:
        return ABSTAINS * 7
    lines = [line for line in text.split("\n") if line.strip()]
    return "".join(
        (
            _vote(sum(map(_COMMON.__contains__, words)) / size, bad_below=0.05, good_from=0.12),
            _vote(sum(map(str.isalpha, words)) / size, bad_below=0.5, good_from=0.7),
            _vote(sum(map(text.count, _SYMBOLS)) / size, bad_above=0.1),
            _vote(len(set(words)) / min(size, 200), bad_below=0.3),
            _vote(sum(map(eq, words, words[1:])) / size, bad_above=0.1),
            _vote(len(set(lines)) / len(lines) if len(lines) > 3 else 1.0, bad_below=0.5),
            _vote(sum(map(str.isupper, words)) / size, bad_above=0.3),
        )
    )


def labeller_accuracies(patterns: dict[str, int], rounds: int = 50, least: float = 0.7) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and each labeller's accuracy by expectation-maximisation.

    ``patterns`` counts the documents with each combination of votes.  The accuracies
    are a row for each labeller: the share of good documents that it calls good and of
    bad ones that it calls bad, where it votes.  They never fall below ``least``: a
    labeller is taken to be right more often than not, so that documents which all call
    good stay good even if hardly any are bad.
    """
    size = len(next(iter(patterns)))
    accuracies, good = np.full((size, 2), 0.8), 0.8
    marks = np.array([[letter == GOOD for letter in p] for p in patterns]), np.array([[x == BAD for x in p] for p in patterns])
    counts = np.array(list(patterns.values()), float)
    for _ in range(rounds):
        share = posterior_good(list(patterns), good, accuracies)
        good = float(np.clip((counts @ share + 8) / (counts.sum() + 10), 0.01, 0.99))
        for side, weight in enumerate((counts * share, counts * (1 - share))):
            right, wrong = weight @ marks[side], weight @ marks[1 - side]
            accuracies[:, side] = np.clip((right + 8) / (right + wrong + 10), least, 0.99)
    return good, accuracies


def posterior_good(patterns: list[str], good: float, accuracies: np.ndarray) -> np.ndarray:
    """The probability of being good for each combination of votes."""
    of_good, of_bad = accuracies.T
    odds = np.full(len(patterns), np.log(good / (1 - good)))
    for i, pattern in enumerate(patterns):
        for letter, right_good, right_bad in zip(pattern, of_good, of_bad):
            if letter == GOOD:
                odds[i] += np.log(right_good / (1 - right_bad))
            elif letter == BAD:
                odds[i] += np.log((1 - right_good) / right_bad)
    return 1 / (1 + np.exp(-odds))


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def _shape(word: str) -> str:
    """The kinds of characters in a word: ``Don't!!`` is ``a'a!!``, and capitals alone are ``A``."""
    for pattern, kind in _SHAPES:
        word = pattern.sub("A" if kind == "a" and len(word) > 1 and word.isupper() else kind, word)
    return word[:8]


class _WordBuckets(dict):
    """The hashed features of a word: itself if it is common, and its shape."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = bucket = _bucket(f"word {word}" if word in _COMMON else f"shape {_shape(word)}")
        return bucket


def _features(text: str, voted: str, known: _WordBuckets) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and their values: the share of words of each kind, and each vote."""
    words = text.split()
    kinds, times = np.unique(np.fromiter(map(known.__getitem__, words), np.int64, len(words)), return_counts=True)
    cast = [_bucket(f"vote {i} {letter}") for i, letter in enumerate(voted)]
    return np.concatenate([kinds, cast]), np.concatenate([times / max(1, len(words)), np.full(len(cast), 0.5)])


def fit_scorer(labelled: list[tuple[str, float]], rounds: int = 200, rate: float = 0.3) -> np.ndarray:
    """Weights by bucket, the last one the bias, from texts and their probabilities of being good."""
    known = _WordBuckets()
    found = [_features(text, votes(text), known) for text, _ in labelled]
    weights, squares = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    if not found:
        return weights
    rows = np.repeat(np.arange(len(found)), [len(kinds) for kinds, _ in found])
    kinds, values = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    target = np.array([good for _, good in labelled])
    for _ in range(rounds):
        score = np.bincount(rows, weights[kinds] * values, len(found)) + weights[-1]
        error = target - 1 / (1 + np.exp(-score))
        gradient = np.bincount(kinds, error[rows] * values, BUCKETS + 1)
        gradient[-1] = error.sum()
        gradient -= 1e-4 * len(found) * weights
        squares += gradient**2
        weights += rate * gradient / np.sqrt(squares)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """The estimates and the trained scorer."""

    good: float
    accuracies: np.ndarray
    weights: np.ndarray


def fit_quality_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      sample: int = 8000) -> QualityModel:
    """Estimate the labellers on the votes of all documents and train the scorer on ``sample`` of them at most."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(map(votes, texts(batch.column(0)))), pa.string())], ["votes"])

    counts = rows.select("text").mapInArrow(vote, "votes string").groupBy("votes").count()
    patterns = {row["votes"]: row["count"] for row in counts.collect()}  # at most 3^7 combinations
    if not patterns:
        return QualityModel(0.5, np.full((7, 2), 0.8), np.zeros(BUCKETS + 1))
    good, accuracies = labeller_accuracies(patterns)
    chosen = sorted(row["text"] for row in sample_rows(rows, "id", sample).collect())
    shares = posterior_good([votes(text) for text in chosen], good, accuracies)
    return QualityModel(good, accuracies, fit_scorer(list(zip(chosen, shares))))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) for every whole text; other columns and rows stay.

    A null text is an empty one.  An existing column of that name is replaced.
    """
    rows = docs.drop("quality_score").withColumn("quality_score", F.lit(0.0))
    place, last = rows.columns.index(text_col), len(rows.columns) - 1
    weights = model.weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordBuckets()
        for batch in slices(batches):
            scores = []
            for text in texts(batch.column(place)):
                kinds, values = _features(text, votes(text), known)
                scores.append(1 / (1 + np.exp(-float(weights[kinds] @ values + weights[-1]))))
            columns = [*batch.columns[:last], pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return rows.mapInArrow(score, rows.schema)

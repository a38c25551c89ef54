"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled, words are not.  So the words that tell toxic documents from
clean ones are found first and label the words of a sample; on these sequences the
field learns what a toxic word looks like (the word, its beginnings) and how toxic
words follow each other.  Forward-backward then gives each word of each document its
probability of being toxic.  A document scores as its most toxic word does, and words
over one half are its offending spans.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.llm.arrow import slices, texts
from forkyard.llm.sampling import sample_rows

BUCKETS = 1 << 18
#: Words of a training sequence.
SEQUENCE = 48
#: Words whose scores a Python worker remembers.
REMEMBERED = 500_000

_INNER = re.compile(r"\w(?:.*\w)?", re.DOTALL)


def features(word: str) -> list[str]:
    """The word without marks around it, and its first four and five letters."""
    inner = _INNER.search(word)
    core = inner[0].lower() if inner else word
    return [f"={core}", f"4{core[:4]}", f"5{core[:5]}"]


def _buckets(word: str) -> list[int]:
    return [zlib.crc32(name.encode()) % BUCKETS for name in features(word)]


@dataclass(frozen=True)
class ToxicModel:
    """Weights of the field, all as log-odds of toxic against clean."""

    words: np.ndarray  #: by feature bucket
    start: float
    #: transition[a, b]: score of label b after label a
    transition: np.ndarray


def telling_features(toxic: list[set[str]], clean: list[set[str]], least: int = 2, purity: float = 0.995) -> set[str]:
    """Features that together explain the toxic documents (sets of words), each hardly found in clean ones.

    Takes the feature found in most documents that are not explained yet, again and
    again, so that words which toxic documents merely share are left out.  Of several,
    the one that most different words have says most.
    """
    variety = Counter(f for word in set().union(*toxic) for f in features(word))
    toxic, clean = ([{f for word in doc for f in features(word)} for doc in docs] for docs in (toxic, clean))
    found, elsewhere = Counter(f for doc in toxic for f in doc), Counter(f for doc in clean for f in doc)
    scale = max(1, len(toxic)) / max(1, len(clean))
    pure = {f for f, n in found.items() if n >= least and n >= purity * (n + scale * elsewhere[f])}
    left, telling = [doc & pure for doc in toxic], set()
    while True:
        gains = Counter(f for doc in left for f in doc)
        best = max(gains, key=lambda f: (gains[f], variety[f], f), default=None)
        if best is None or gains[best] < least:
            return telling
        telling.add(best)
        left = [doc for doc in left if best not in doc]


def _forward_backward(scores: np.ndarray, start: float, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of toxic words, and of label pairs, for equally long sequences (one a row)."""
    size, length = scores.shape
    emit = np.stack([np.zeros_like(scores), scores], axis=-1)
    before = np.empty((size, length, 2))
    after = np.zeros((size, length, 2))
    before[:, 0] = emit[:, 0] + [0.0, start]
    for t in range(1, length):
        before[:, t] = emit[:, t] + np.logaddexp(
            before[:, t - 1, :1] + transition[0], before[:, t - 1, 1:] + transition[1]
        )
    for t in range(length - 2, -1, -1):
        onward = emit[:, t + 1] + after[:, t + 1]
        after[:, t] = np.logaddexp(onward[:, :1] + transition[:, 0], onward[:, 1:] + transition[:, 1])
    total = np.logaddexp(before[:, -1, 0], before[:, -1, 1])[:, None]
    toxic = np.exp(before[:, :, 1] + after[:, :, 1] - total)
    pairs = np.exp(
        before[:, :-1, :, None] + transition + (emit + after)[:, 1:, None, :] - total[:, :, None, None]
    ).sum(axis=(0, 1))
    return toxic, pairs


def fit(documents: list[tuple[str, int]], rounds: int = 80, rate: float = 0.5, decay: float = 1e-5) -> ToxicModel:
    """Fit the field to texts with labels (1: toxic) by gradient ascent on the likelihood of their word labels."""
    known: dict[str, tuple[list[str], list[int]]] = {}  # shared by all places of a word

    def of(word: str) -> tuple[list[str], list[int]]:
        if word not in known:
            known[word] = features(word), _buckets(word)
        return known[word]

    split = {text: text.split() for text, _ in documents}
    seen = {label: [set(split[text]) for text in dict.fromkeys(t for t, of_text in documents if of_text == label)]
            for label in (0, 1)}
    telling = telling_features(seen[1], seen[0])

    rows, labels = [], []
    for number, (text, label) in enumerate(dict.fromkeys(documents)):
        words = split[text]
        for start in range(0, len(words), SEQUENCE):
            part = words[start : start + SEQUENCE]
            marks = [int(label == 1 and not telling.isdisjoint(of(word)[0])) for word in part]
            if any(marks) or (label == 0 and (start // SEQUENCE + number) % 4 == 0):
                rows.append([of(word)[1] for word in part] + [[BUCKETS] * 3] * (SEQUENCE - len(part)))
                labels.append(marks + [0] * (SEQUENCE - len(part)))
    weights, start, transition = np.zeros(BUCKETS + 1), -4.0, np.array([[0.0, -4.0], [0.0, -2.0]])
    if not telling:
        return ToxicModel(np.full(BUCKETS, -4.0, np.float32), start, transition)
    rows, labels = np.array(rows), np.array(labels)
    followed = np.array([[((labels[:, :-1] == a) & (labels[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    squares = np.full(BUCKETS + 1, 1e-8)
    moved = np.full((2, 2), 1e-8)
    for _ in range(rounds):
        toxic, pairs = _forward_backward(weights[rows].sum(axis=2), start, transition)
        error = np.repeat((labels - toxic)[:, :, None], 3, axis=2)
        gradient = np.bincount(rows.ravel(), error.ravel(), BUCKETS + 1) - decay * len(rows) * weights
        squares += gradient**2
        weights += rate * gradient / np.sqrt(squares)
        weights[BUCKETS] = -4.0  # padding is clean
        step = followed - pairs
        step[:, 0] = 0  # only differences between labels count
        moved += step**2
        transition = transition + rate * step / np.sqrt(moved)
    return ToxicModel(weights[:BUCKETS].astype(np.float32), start, transition)


class _WordScores(dict):
    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = score = float(self.weights[_buckets(word)].sum())
        return score


def toxic_words(sequences: list[np.ndarray], model: ToxicModel) -> list[np.ndarray]:
    """Each word's probability of being toxic, for sequences of word scores of any lengths.

    All sequences advance together, the longest first, in odds of toxic against clean.
    """
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    lengths = np.array([len(sequences[i]) for i in order])
    result = [np.zeros(len(s)) for s in sequences]
    if not len(lengths) or not lengths[0]:
        return result
    active = [int(n) for n in np.searchsorted(-lengths, -np.arange(lengths[0]), "left")]  # sequences longer than t
    first = np.concatenate([[0], np.cumsum(active)])
    # Word t of all sequences that have one lies at first[t]:first[t + 1].
    flat = np.concatenate([sequences[i] for i in order])
    place = np.concatenate([first[:n] + row for row, n in enumerate(lengths)])
    odds = np.empty(len(flat))
    odds[place] = np.exp(np.clip(flat, -40, 40))
    (stay, enter), (leave, remain) = np.exp(model.transition)
    ahead, behind = np.empty(len(flat)), np.ones(len(flat))
    ahead[: active[0]] = odds[: active[0]] * np.exp(model.start)
    for t in range(1, len(active)):
        last = ahead[first[t - 1] : first[t - 1] + active[t]]
        ahead[first[t] : first[t + 1]] = odds[first[t] : first[t + 1]] * (enter + remain * last) / (stay + leave * last)
    for t in range(len(active) - 2, -1, -1):
        onward = (odds[first[t + 1] : first[t + 2]]) * behind[first[t + 1] : first[t + 2]]
        behind[first[t] : first[t] + active[t + 1]] = (leave + remain * onward) / (stay + enter * onward)
    toxic = ahead * behind
    toxic = (toxic / (1 + toxic))[place]
    ends = np.cumsum(lengths)
    for i, end, n in zip(order, ends, lengths):
        result[i] = toxic[end - n : end]
    return result


def fit_on(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
           sample: int = 2000) -> ToxicModel:
    """Fit the field on at most ``sample`` toxic and as many clean documents of ``labelled``.

    Rows with a null text or label are left out.  Without toxic documents nothing is
    found toxic.
    """
    known = labelled.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")
    )
    rows = [row for label in (0, 1) for row in sample_rows(known.where(F.col("label") == label), "id", sample).collect()]
    return fit(sorted((row["text"], row["label"]) for row in rows))


def score_documents(docs: DataFrame, model: ToxicModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: the id column, ``score`` (0 to 1) and ``spans``.

    ``spans`` lists the offending words as ``start`` and ``end`` in characters.  A null
    or empty text scores 0.  Only texts enter the score.  Null and repeated ids keep
    their rows; other columns are not carried.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(model.words)
        for batch in slices(batches, 8 << 20):
            found = texts(batch.column(1))
            words = [text.split() for text in found]
            marks = toxic_words([np.fromiter(map(known.__getitem__, x), float, len(x)) for x in words], model)
            spans = []
            for text, toxic in zip(found, marks):
                hits = set(np.flatnonzero(toxic > 0.5).tolist())
                places = enumerate(re.finditer(r"[^\s\x1c-\x1f]+", text)) if hits else ()
                spans.append([{"start": m.start(), "end": m.end()} for i, m in places if i in hits])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([float(toxic.max(initial=0.0)) for toxic in marks], pa.float64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                names=["id", "score", "spans"],
            )

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    schema = T.StructType(
        [rows.schema["id"], T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))]
    )
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)

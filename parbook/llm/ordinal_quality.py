"""Ordinal text quality: a cumulative-link model on graded ratings.

One set of weights on hashed words and shapes of words gives each text a score; ordered
thresholds turn the score into the probability of reaching each grade. Grades share
their weights, so few ratings of one grade still profit from all others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parbook.llm.texts import Remembered, keyed_texts, map_texts

# Grades of a rated text, from worst to best.
ABUSIVE, POOR, GOOD = 0, 1, 2
GRADES = 3

SLOTS = 1 << 18
# Words that fewer training texts have say nothing.
LEAST_TEXTS = 8
SHARE_WEIGHT = 30.0
# At most so many rated texts train the model; they are taken by a hash of their key.
TRAINING_ROWS = 12_000
KEEP_PROBABILITY = 0.5

_LETTERS = re.compile(r"[^\W\d_]+")
# Shapes of a word: without letters; else small or capital, by the marks that follow the letters.
_ENDINGS = {"": 0, ".": 1, ",": 2}
_SHAPES = 11
_WIDTH = SLOTS + _SHAPES + 1  # hashed words, shapes, and words that repeat the one before


def _word_code(word: str) -> int:
    """The hashed word and its shape in one number."""
    letters = _LETTERS.search(word)
    if letters is None:
        return -1
    core = letters.group()
    rest = word[letters.end() :]
    shape = 1 + _ENDINGS.get(rest, 3 if len(rest) < 2 or rest[1].isalnum() else 4)
    return crc32(core.lower().encode()) % SLOTS * _SHAPES + shape + 5 * (len(core) > 1 and core.isupper())


_CODES = Remembered(_word_code, 300_000)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text: which words it has, and shares of word shapes and of repeats."""
    words = text.split()
    codes = np.fromiter(map(_CODES.__getitem__, words), np.int64, len(words))
    hashed = np.unique(codes[codes >= 0] // _SHAPES)
    shares = np.bincount(np.where(codes < 0, 0, codes % _SHAPES), minlength=_SHAPES + 1).astype(np.float32)
    shares[_SHAPES] = sum(map(eq, words, words[1:]))
    slots = np.concatenate([hashed, np.arange(SLOTS, _WIDTH)])
    values = np.concatenate([np.ones(len(hashed), np.float32), SHARE_WEIGHT * shares / max(len(words), 1)])
    return slots.astype(np.int32), values.astype(np.float32)


@dataclass
class OrdinalModel:
    """P(grade >= k) = sigmoid(score - thresholds[k - 1])."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, features: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Probabilities of reaching grades 1, 2, ... in that order, never increasing."""
        slots, values = features
        return _sigmoid(float(self.weights[slots] @ values) - self.thresholds)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    features: list[tuple[np.ndarray, np.ndarray]],
    grades: list[int],
    passes: int = 12,
    rate: float = 0.15,
    decay: float = 3e-2,
    seed: int = 1,
) -> OrdinalModel:
    """Fit weights and ordered thresholds by adaptive gradient steps on small batches."""
    weights, squares = np.zeros(_WIDTH), np.full(_WIDTH, 1e-2)
    thresholds = np.arange(GRADES - 1) - 2.0
    known = np.bincount(np.concatenate([slots for slots, _ in features]), minlength=_WIDTH) >= LEAST_TEXTS
    grade = np.asarray(grades)
    # Rare grades weigh as much in total as half of the most frequent one.
    counts = np.bincount(grade, minlength=GRADES).clip(1)
    importance = np.maximum(1.0, counts.max() / (2.0 * counts))[grade]
    random = np.random.default_rng(seed)
    for turn in range(passes):
        for batch in np.array_split(random.permutation(len(grade)), max(1, len(grade) // 32)):
            slots = np.concatenate([features[i][0] for i in batch])
            values = np.concatenate([features[i][1] for i in batch])
            row = np.repeat(np.arange(len(batch)), [len(features[i][0]) for i in batch])
            score = np.bincount(row, weights[slots] * values, len(batch))
            low = np.concatenate([[-np.inf], thresholds])[grade[batch]]
            high = np.concatenate([thresholds, [np.inf]])[grade[batch]]
            above_low = np.where(np.isinf(low), 1.0, _sigmoid(score - low))
            above_high = np.where(np.isinf(high), 0.0, _sigmoid(score - high))
            # d log(P(grade)) / d score, for P = above_low - above_high
            pull = (1 - above_low - above_high) * importance[batch]
            used, where = np.unique(slots, return_inverse=True)
            step = np.bincount(where, pull[row] * values, len(used)) / len(batch) - decay * weights[used]
            step *= known[used]
            squares[used] += step**2
            weights[used] += rate * step / np.sqrt(squares[used])
            chance = np.maximum(above_low - above_high, 1e-9)
            for k in range(GRADES - 1):
                at_low = (grade[batch] == k + 1) * above_low * (1 - above_low)
                at_high = (grade[batch] == k) * above_high * (1 - above_high)
                thresholds[k] += 0.1 / (1 + turn) * np.mean(importance[batch] * (at_high - at_low) / chance)
            thresholds.sort()
    return OrdinalModel(weights, thresholds)


def grade_of(labels: DataFrame) -> Column:
    """The grade of a rated text: abusive below poor below good; null where a rating is missing."""
    return (
        F.when(labels["toxic"] == 1, ABUSIVE)
        .when((labels["toxic"] == 0) & (labels["quality"] == 0), POOR)
        .when((labels["toxic"] == 0) & (labels["quality"] == 1), GOOD)
    )


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> OrdinalModel:
    """Fit the model on at most ``rows`` rated texts; without any, every text is held to be good."""
    rated = (
        labels.select(labels["doc_id"].alias("rated_id"), grade_of(labels).alias("grade"))
        .where("grade IS NOT NULL")
        .orderBy(F.xxhash64("rated_id"), "rated_id", "grade")
        .limit(rows)
    )
    texts = keyed_texts(documents)
    sample = texts.join(F.broadcast(rated), texts["doc_id"] == rated["rated_id"]).select(
        F.struct("doc_id", "grade").alias("doc_id"), "text"
    )

    def make():
        def features(found: list[bytes]) -> dict[str, object]:
            pairs = [text_features(text.decode()) for text in found]
            return {"slots": [s.tobytes() for s, _ in pairs], "amounts": [v.tobytes() for _, v in pairs]}

        return features

    found = map_texts(sample, make, "slots binary, amounts binary").collect()
    found.sort(key=lambda row: (row.doc_id.doc_id, row.doc_id.grade, row.slots))
    if not found:
        return OrdinalModel(np.zeros(_WIDTH), np.full(GRADES - 1, -30.0))
    return fit(
        [(np.frombuffer(r.slots, np.int32), np.frombuffer(r.amounts, np.float32)) for r in found],
        [r.doc_id.grade for r in found],
    )


def grade_documents(documents: DataFrame, labels: DataFrame, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """Expected grade of every whole text, and whether it is good enough to keep.

    Returns ``doc_id, expected_grade, p_not_abusive, p_good, keep``; ``keep`` holds where the
    probability of the best grade reaches ``keep_probability``. A null or empty text has no
    evidence against it and scores zero. Repeated rows are graded alike.
    """
    model = train(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def make():
        model = OrdinalModel(*shared.value)

        def grade(texts: list[bytes]) -> dict[str, object]:
            reach = np.array([model.reach(text_features(text.decode())) for text in texts])
            return {
                "expected_grade": reach.sum(axis=1),
                "p_not_abusive": reach[:, 0],
                "p_good": reach[:, -1],
                "keep": reach[:, -1] >= keep_probability,
            }

        return grade

    return map_texts(
        keyed_texts(documents), make, "expected_grade double, p_not_abusive double, p_good double, keep boolean"
    )

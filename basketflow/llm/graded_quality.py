"""Grades documents with an ordinal cumulative-link regression on hashed words.

One weight per hashed text feature is shared by all grades; ordered thresholds cut
the weighted sum into grades: P(grade >= k) = sigmoid(score - threshold_k). Grades of
the ratings are 0 for toxic, 1 for low quality and 2 for good text. A document stays
unless the highest grade is unlikely.

A null or empty text has no feature but its length class. Labels without a text, or
with a null, are left out; without any labelled text every document stays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.texts import ALPHANUMERIC, Words, documents_of, map_documents

FEATURE_BITS = 18
# The model is fitted on this many labelled documents at most, those with the lowest hash of their id.
TRAINING_ROWS = 12_000
GRADES = 3
STEM = 5
# A document stays from this chance of the highest grade on; below even odds, so that doubts let it stay.
LEAST_GOOD = 0.35
# Features found in fewer training documents keep the weight 0: they would only learn noise.
LEAST_SUPPORT = 10


def rating(quality: Column, toxic: Column) -> Column:
    """Grade of a labelled document: toxic 0, low quality 1, good 2; null if unknown."""
    return F.when(toxic == 1, 0).when(toxic.isNotNull() & (quality == 0), 1).when(toxic.isNotNull() & (quality == 1), 2)


def features(text: bytes) -> np.ndarray:
    """Distinct hashed words of a text and the classes of its length, case, marks and repetition."""
    words = Words(text.translate(ALPHANUMERIC).split())
    # A word counts through itself and through its first five bytes, so that its endings share a weight.
    stems = words.stretches(np.minimum(words.starts + STEM, words.ends)) + np.uint64(1)
    hashes = np.unique(np.concatenate((words.windows(1), stems)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    n, size = max(words.count, 1), max(len(text), 1)
    capitals = size - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = size - len(text.translate(None, b"!#$%&*<=>|~^_"))
    repeated = words.windows(2)
    same = 1 - len(np.unique(repeated)) / len(repeated) if len(repeated) else 0
    classes = (
        min(int(np.log2(n + 1)), 15),
        min(int(20 * capitals / size), 15),
        min(int(40 * marks / size), 15),
        min(int(16 * same), 15),
    )
    # Index 0 is every text's and the next 64 are the classes'; a hashed word there shares one, as any two words may.
    return np.unique(np.concatenate((hashes, [0], [1 + 16 * k + c for k, c in enumerate(classes)]))).astype(np.int32)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: float) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -60, 60)))


def fit(
    rows: list[np.ndarray], grades: np.ndarray, steps: int = 120, rate: float = 0.1, decay: float = 1e-4, pull: float = 0.3
) -> OrdinalModel:
    """Full-gradient Adam on the likelihood of the grades; common grades are weighted down by the root of their share."""
    support = np.bincount(np.concatenate(rows), minlength=1 << FEATURE_BITS)
    # Index 0 stays in each row, so that none is empty.
    rows = [np.append(r[(support[r] >= LEAST_SUPPORT) & (r > 0)], 0) for r in rows]
    index = np.concatenate(rows)
    starts = np.concatenate(([0], np.cumsum([len(r) for r in rows])[:-1]))
    lengths = np.array([len(r) for r in rows])
    share = np.bincount(grades, minlength=GRADES) / len(grades)
    importance = 1 / np.sqrt(share[grades])
    importance /= importance.sum()
    size = 1 << FEATURE_BITS
    # Parameters: the weights, the first threshold, and the logs of the steps between thresholds.
    params = np.concatenate((np.zeros(size), [-1.0], np.zeros(GRADES - 2)))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        score = np.add.reduceat(params[index], starts)
        gaps = np.exp(params[size + 1 :])
        thresholds = params[size] + np.concatenate(([0], np.cumsum(gaps)))
        tail = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -60, 60)))
        tail = np.hstack((np.ones((len(rows), 1)), tail, np.zeros((len(rows), 1))))
        slope = tail * (1 - tail)
        row = np.arange(len(rows))
        chance = np.maximum(tail[row, grades] - tail[row, grades + 1], 1e-12)
        lower, upper = slope[row, grades] / chance, slope[row, grades + 1] / chance
        by_score = -(lower - upper) * importance
        by_threshold = np.zeros(GRADES + 1)
        np.add.at(by_threshold, grades, lower * importance)
        np.add.at(by_threshold, grades + 1, -upper * importance)
        by_threshold = by_threshold[1:GRADES]
        gradient = np.concatenate((
            np.bincount(index, np.repeat(by_score, lengths), size) + decay * params[:size],
            [by_threshold.sum()],
            gaps * np.cumsum(by_threshold[::-1])[::-1][1:],
        ))
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        params -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        # A constant pull towards 0 leaves only telling features a weight; long texts would add up the others.
        params[:size] = np.sign(params[:size]) * np.maximum(np.abs(params[:size]) - rate * pull, 0)
    return OrdinalModel(params[:size].astype(np.float32), params[size] + np.concatenate(([0], np.cumsum(np.exp(params[size + 1 :])))))


def train(documents: DataFrame, labels: DataFrame, most_rows: int = TRAINING_ROWS) -> OrdinalModel | None:
    """Fits the model on a bounded sample of the labelled documents; None without any."""
    graded = labels.where("doc_id IS NOT NULL").select("doc_id", rating(F.col("quality"), F.col("toxic")).alias("grade"))
    chosen = graded.where("grade IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(most_rows)
    # At most ``most_rows`` ids, so the broadcast is bounded.
    rated = documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    rows = map_documents(rated, "features array<int>", lambda: lambda text: (features(text),), ("grade",)).toArrow()
    if not rows.num_rows:
        return None
    return fit([np.asarray(f.values) for f in rows["features"]], rows["grade"].to_numpy().astype(np.int64))


def grade_documents(documents: DataFrame, model: OrdinalModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Adds ``score``, the tail probabilities ``p_acceptable`` and ``p_good``, ``expected_grade`` and ``kept``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def open_task():
        fitted = shared.value

        def evaluate(text: bytes) -> tuple:
            if fitted is None:
                return None, None, None, None, True
            score = float(fitted.weights[features(text)].sum())
            tails = fitted.tails(score)
            return score, float(tails[0]), float(tails[-1]), float(tails.sum()), bool(tails[-1] >= LEAST_GOOD)

        return evaluate

    columns = "score double, p_acceptable double, p_good double, expected_grade double, kept boolean"
    return map_documents(documents, columns, open_task, keep)


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the model keeps, with their own columns."""
    names = documents.columns
    plain = documents.select(*[F.col(f"`{c}`").alias(f"document {c}") for c in names])
    graded = grade_documents(plain.withColumn("text", F.col("document text")), train(documents, labels), tuple(plain.columns))
    return graded.where("kept").select(*[F.col(f"document {c}").alias(c) for c in names])


def graded_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, tail probabilities and selection of every document, learnt from the labelled ones."""
    documents = documents_of(spark, folder)
    return grade_documents(documents, train(documents, documents_of(spark, folder, "labels")))

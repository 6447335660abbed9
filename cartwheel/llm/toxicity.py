"""Toxicity grades from a cumulative-link ordinal regression over words and word beginnings.

One weight vector gives a text its score, and ordered thresholds cut the score
into severity grades: P(grade > k) = sigmoid(score - threshold k). Features are
the words, and word beginnings, that graded texts of higher severity use more
often, so inflected forms count as well. A beginning that several words of a
text share is stronger evidence than one that a single word has by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents, stored, texts
from cartwheel.llm.words import slices
from cartwheel.session import table_path

WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 5, 6, 7)
MOST_WORDS = 3


def word_features(word: str) -> list[str]:
    """The word itself, and its beginnings marked with ``*``."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)]


def counted_features(words: Counter) -> set[str]:
    """Each feature once, and once more with another ``*`` for the second and third word that has it."""
    return {feature + "*" * k for feature, n in words.items() for k in range(min(n, MOST_WORDS))}


def text_features(text: str) -> set[str]:
    return counted_features(Counter(f for word in set(WORDS.findall(text.lower())) for f in word_features(word)))


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` by feature and the ordered ``thresholds`` between grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and threshold."""
        return 1 / (1 + np.exp(np.array(self.thresholds) - scores[:, None]))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, features: int, steps: int = 400, penalty: float = 3e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by gradient ascent (Adam) on the penalised likelihood.

    ``rows`` holds the feature numbers of each text, ``grades`` a grade from 0.
    Thresholds are a first value and positive steps, which keeps them in order.
    """
    levels = int(grades.max(initial=0))
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    flat = np.array([f for r in rows for f in r], np.int64)
    above = grades[:, None] > np.arange(levels)
    values = np.concatenate([np.zeros(features), [1.0], np.zeros(max(levels - 1, 0))])
    first, second = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, steps + 1):
        weights, gaps = values[:features], np.exp(values[features + 1 :])
        thresholds = values[features] + np.concatenate([[0], np.cumsum(gaps)])
        scores = np.bincount(owner, weights[flat], len(rows))
        # P(grade = k) = c[k] - c[k + 1] with c = P(grade >= k); its logarithm's slope runs through both.
        upper = 1 / (1 + np.exp(np.clip(thresholds[:levels] - scores[:, None], -30, 30)))
        c = np.concatenate([np.ones((len(rows), 1)), upper, np.zeros((len(rows), 1))], axis=1)
        at = np.arange(len(rows))
        likelihood = np.maximum(c[at, grades] - c[at, grades + 1], 1e-9)
        slope = c * (1 - c)
        by_level = np.zeros_like(upper)
        for k in range(levels):
            by_level[:, k] = slope[:, k + 1] * ((grades == k + 1).astype(float) - (grades == k)) / likelihood
        by_score = by_level.sum(axis=1)
        by_threshold = -by_level.sum(axis=0)
        gradient = np.concatenate([
            np.bincount(flat, by_score[owner], features) / len(rows) - penalty * weights,
            [by_threshold.sum() / len(rows)],
            gaps * by_threshold[::-1].cumsum()[::-1][1:] / len(rows),
        ])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        values = values + 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    thresholds = values[features] + np.concatenate([[0], np.cumsum(np.exp(values[features + 1 :]))])
    return values[:features], thresholds[:levels]


FEATURES_DDL = "doc_id long, grade int, features array<string>"


def train(graded: DataFrame, max_features: int = 5_000, min_texts: int = 2, min_lift: float = 3.0, min_evidence: float = 6.0) -> OrdinalModel:
    """Fit a model to ``doc_id, text, grade`` (an integer from 0; rows without one are left out).

    The features of all texts come together on the driver, so ``graded`` must be a
    sample of bounded size, as from :func:`graded_texts`. A feature must occur in
    ``min_texts`` texts above grade 0 and be ``min_lift`` times as frequent there
    as at grade 0. Its evidence, the number of those texts times the logarithm of
    that factor, must reach ``min_evidence``, which chance rarely does; the
    ``max_features`` with the most count. Rows of one document count once. Without
    texts above grade 0 every score is 0 and every grade too.
    """
    rows = graded.where("grade is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.greatest(F.col("grade"), F.lit(0)).cast("int").alias("grade"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = pa.array([sorted(text_features(t)) for t in batch["text"].to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["grade"], found], ["doc_id", "grade", "features"])

    found = rows.mapInArrow(features, FEATURES_DDL).groupBy("doc_id").agg(F.max(F.struct("grade", "features")).alias("row"))
    sample = stored(found.select("row.*"), "graded-texts")
    sizes = {bool(r["high"]): r["count"] for r in sample.groupBy((F.col("grade") > 0).alias("high")).count().collect()}
    if not sizes.get(True):
        return OrdinalModel({}, (30.0,))
    high = F.sum((F.col("grade") > 0).cast("int"))
    counts = sample.select("grade", F.explode("features").alias("feature")).groupBy("feature").agg(high.alias("high"), F.count("*").alias("n"))
    lift = (F.col("high") / sizes[True]) / ((F.col("n") - F.col("high") + 1) / (sizes.get(False, 0) + 1))
    clear = counts.where(F.col("high") >= min_texts).withColumn("lift", lift).withColumn("evidence", F.col("high") * F.log("lift"))
    clear = clear.where((F.col("lift") >= min_lift) & (F.col("evidence") >= min_evidence))
    names = [r["feature"] for r in clear.orderBy(F.desc("evidence"), "feature").limit(max_features).collect()]
    numbers = {name: k for k, name in enumerate(names)}
    texts_ = sample.select("grade", F.filter("features", lambda f: f.isin(names)).alias("features")).collect()
    grades = np.array([r["grade"] for r in texts_])
    weights, thresholds = fit_ordinal([[numbers[f] for f in r["features"]] for r in texts_], grades, len(names))
    return OrdinalModel(dict(zip(names, weights.tolist(), strict=True)), tuple(thresholds.tolist()))


def _severities(batches: Iterator[pa.Array], model: OrdinalModel) -> Iterator[np.ndarray]:
    """P(grade > k) for the texts of each batch."""
    counted = {feature.rstrip("*") + "*" * feature.endswith("*") for feature in model.weights}
    known: dict[str, tuple[tuple[str, list[str]], ...]] = {}  # the words of a token that have features in the model
    for batch in batches:
        scores = []
        for start in range(0, len(batch), 256):  # few texts are Python strings at a time
            for text in batch.slice(start, 256).to_pylist():
                words: dict[str, list[str]] = {}
                for token in set((text or "").lower().split()):
                    if token not in known:
                        if len(known) > 200_000:
                            known.clear()
                        found = ((w, [f for f in word_features(w) if f in counted]) for w in WORDS.findall(token))
                        known[token] = tuple((w, features) for w, features in found if features)
                    words.update(known[token])
                features = counted_features(Counter(f for own in words.values() for f in own))
                scores.append(sum(model.weights.get(f, 0.0) for f in sorted(features)))
        yield model.above(np.array(scores, float))


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``doc_id, severity, grade`` of every row: the expected grade, and the highest that is likelier reached than not.

    A null or empty text has the grade of a text without any known feature.
    Repeated rows are graded each time.
    """

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, read = [], lambda batch: ids.append(batch["doc_id"]) or batch["text"]
        for above in _severities(map(read, batches), model):
            columns = [ids.pop(), pa.array(above.sum(axis=1)), pa.array((above > 0.5).sum(axis=1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "grade"])

    return texts(docs).mapInArrow(graded, "doc_id long, severity double, grade int")


def without_toxic(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """The rows of ``docs`` that :func:`grade` puts at 0, with all their columns.

    Only texts go to Python, and a yes or no comes back for each.
    """

    def harmless(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for above in _severities(batches, model):
            yield pa.array(above[:, 0] <= 0.5)

    return docs.where(F.arrow_udf(harmless, "boolean")("text"))


def graded_texts(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> DataFrame:
    """``doc_id, text, grade`` of at most ``max_texts`` documents in ``labels`` (``doc_id, toxic, quality``).

    Labels only say toxic or not, so a toxic document's grade follows from its
    quality label: 2 where the text is otherwise good, and would be learned from,
    1 where it is not. Of several labels of a document the more severe one counts.
    Documents are chosen by a hash of their id before any text is read; those ids,
    ``max_texts`` at most, are sent to all tasks, so no other text is moved.
    """
    severity = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 1).otherwise(2)
    grades = labels.where("toxic is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(severity).alias("grade"))
    present = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    chosen = grades.join(present, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    return texts(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "grade")


def toxicity_model(docs: DataFrame, data_dir: str) -> OrdinalModel:
    """Model trained on those of ``docs`` that the labels table covers."""
    return train(graded_texts(docs, docs.sparkSession.read.parquet(table_path(data_dir, "labels"))))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected severity and grade; ``toxic`` from grade 1."""
    docs = documents(spark, data_dir)
    return grade(docs, toxicity_model(docs, data_dir)).withColumn("toxic", F.col("grade") > 0)

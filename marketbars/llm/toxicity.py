"""Grades how toxic documents are by cumulative-link ordinal regression.

A text's words and word stems give one severity value. Ordered thresholds cut it
into grades: all thresholds share the same weights. The result is the expected
grade, so a text between two grades gets a value between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketbars.llm.common import documents, table
from marketbars.llm.features import Sample, featured, sample_rows

N_FEATURES = 1 << 18
SAMPLE_ROWS = 24_000
N_GRADES = 4
REJECT = 0.5


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalRegression:
    """P(grade <= k) = sigmoid(threshold k - sum of the weights of a text's features)."""

    def __init__(self, n_features: int, n_grades: int):
        self.weight = np.zeros(n_features, np.float32)
        self.threshold = np.linspace(1.0, 3.0, n_grades - 1)

    def at_least(self, severity):
        """The likelihood of every grade from 1 up, or a higher one."""
        return _sigmoid(severity[:, None] - self.threshold)

    def fit(self, sample: Sample, grade, epochs=40, size=256, rate=0.3, sparsity=2e-4,
            n_used=1024, seed=1):
        """Minimise the negative log-likelihood by AdaGrad.

        Only the ``n_used`` features that tell toxic texts best from clean ones
        get a weight; others could only be learnt by heart.
        """
        random = np.random.default_rng(seed)
        grade = grade.astype(int)
        sample = sample.only(telling_features(sample, grade > 0, len(self.weight), n_used))
        seen, seen_threshold = np.full(self.weight.shape, 1e-3, np.float32), np.full(self.threshold.shape, 1e-3)
        for _ in range(epochs):
            for rows, place, entry in sample.batches(size, random):
                feature = sample.feature[entry]
                severity = np.bincount(place, self.weight[feature], len(rows))
                above = np.column_stack([np.ones(len(rows)), self.at_least(severity), np.zeros(len(rows))])
                y, at = grade[rows], np.arange(len(rows))
                low, high = above[at, y], above[at, y + 1]
                chance = np.maximum(low - high, 1e-9) * len(rows)
                slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
                slope = slope_high - slope_low
                used, back = np.unique(feature, return_inverse=True)
                grads = np.bincount(back, slope[place], len(used))
                seen[used] += grads**2
                step = rate / np.sqrt(seen[used])
                moved = self.weight[used] - step * grads
                self.weight[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * sparsity, 0)
                # A threshold moves against the severity.
                moves = np.zeros(len(self.threshold) + 2)
                np.add.at(moves, y, slope_low)
                np.add.at(moves, y + 1, -slope_high)
                moves = moves[1:-1]
                seen_threshold += moves**2
                self.threshold = np.maximum.accumulate(self.threshold - 0.1 * moves / np.sqrt(seen_threshold)
                                                       + np.arange(len(moves)) * 1e-6)
        return self


def telling_features(sample: Sample, toxic, n_features: int, n_used: int) -> np.ndarray:
    """Marks the features whose share of toxic texts differs most, in standard errors, from clean ones."""
    held = np.bincount(sample.feature, minlength=n_features)
    bad = np.bincount(sample.feature, np.repeat(toxic, np.diff(sample.bounds)), n_features)
    n, n_bad = max(sample.n, 1), toxic.sum()
    share = held / n
    error = np.sqrt(share * (1 - share) * (1 / (n_bad + 1) + 1 / (n - n_bad + 1))) + 1 / n
    score = np.abs(bad / (n_bad + 1) - (held - bad) / (n - n_bad + 1)) / error
    mark = np.zeros(n_features, bool)
    mark[np.argsort(-score, kind="stable")[:n_used]] = True
    return mark & (held > 1)


def severity_grades(sample: Sample, toxic, n_grades: int = N_GRADES) -> np.ndarray:
    """Grades from labels that only tell toxic from clean documents.

    Clean documents have grade 0. Toxic ones are ranked by how many distinct
    marker features they hold, those found almost only in toxic documents, and
    are split into equally large grades from 1 up.
    """
    bad = np.bincount(sample.feature, np.repeat(toxic, np.diff(sample.bounds)), N_FEATURES)
    every = np.bincount(sample.feature, minlength=N_FEATURES)
    marker = (bad >= 3) & (bad > 0.9 * every)
    held = np.add.reduceat(np.append(marker[sample.feature], 0), sample.bounds[:-1]) if sample.n else np.zeros(0)
    grade = np.zeros(sample.n, int)
    rank = np.argsort(np.argsort(held[toxic > 0], kind="stable"), kind="stable")
    grade[toxic > 0] = 1 + rank * (n_grades - 1) // max(1, len(rank))
    return grade


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> OrdinalRegression:
    """Learn from ``labels.toxic`` (0 or 1) of at most ``rows`` documents outside the held-out fifth."""
    sample = Sample(sample_rows(docs, labels, ["toxic"], rows), ["toxic"], N_FEATURES, counted=False)
    return OrdinalRegression(N_FEATURES, N_GRADES).fit(sample, severity_grades(sample, sample.columns["toxic"]))


def _graded(fitted: OrdinalRegression, batch):
    """For runs of a batch's texts: first row, end row, severity, grade and whether they are toxic."""
    for start, end, f in featured(batch, N_FEATURES):
        above = fitted.at_least(np.bincount(f.text, fitted.weight[f.feature], f.n))
        ones = np.ones((f.n, 1))
        likely = np.hstack([ones, above]) - np.hstack([above, 0 * ones])
        empty = np.bincount(f.text, minlength=f.n) == 0
        yield (start, end, np.where(empty, 0.0, above.sum(1)), np.where(empty, 0, likely.argmax(1)),
               (above[:, 0] >= REJECT) & ~empty)


def grade_toxicity(docs: DataFrame, model: OrdinalRegression) -> DataFrame:
    """doc_id, severity (the expected grade from 0), grade (the likeliest) and toxic.

    A text is toxic when a grade above 0 is likelier than not. Null and empty
    texts have no features and are clean. Repeated rows get equal grades.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for start, end, severity, grade, toxic in _graded(shared.value, batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(severity), pa.array(grade, pa.int32()),
                     pa.array(toxic)], names=["doc_id", "severity", "grade", "toxic"])

    return documents(docs).mapInArrow(score, "doc_id long, severity double, grade int, toxic boolean")


def without_toxic(docs: DataFrame, model: OrdinalRegression) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            texts = pa.RecordBatch.from_arrays([batch["text"].fill_null("")] * 2, names=["doc_id", "text"])
            toxic = [part[-1] for part in _graded(shared.value, texts)]
            yield batch.filter(pa.array(~np.concatenate(toxic))) if toxic else batch

    return docs.mapInArrow(keep, docs.schema)


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected toxicity grade."""
    docs = table(spark, folder, "documents")
    return grade_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))

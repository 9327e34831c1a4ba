"""Scores document quality with a factorisation machine.

Its inputs are hashed words, statistics of the text's structure and numeric
metadata. Every input has a weight and a short vector; the products of all pairs
of vectors add the interactions. Half of (square of the sum minus sum of the
squares) gives these in time linear in the number of inputs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.common import held_out, table
from marketbars.llm.features import STATISTICS, Sample, featured, sample_rows

N_FEATURES = 1 << 16
SAMPLE_ROWS = 16_000
ACCEPT = 0.3


class FactorisationMachine:
    """The weights: ``bias``, ``weight`` (n) and ``factor`` (n, rank).

    The last inputs are dense: the statistics and the metadata.
    """

    def __init__(self, n_words: int, n_dense: int, rank: int = 4, seed: int = 0):
        random = np.random.default_rng(seed)
        self.n_words, self.bias = n_words, 0.0
        self.mean, self.spread = np.zeros(n_dense, np.float32), np.ones(n_dense, np.float32)
        self.weight = np.zeros(n_words + n_dense, np.float32)
        self.factor = random.normal(0, 0.02, (n_words + n_dense, rank)).astype(np.float32)

    def standard(self, dense):
        """Dense inputs in units of their spread in the sample."""
        return np.clip((dense - self.mean) / self.spread, -5, 5)

    def parts(self, place, feature, value, dense):
        """Scores of the rows, and the sums of their vectors."""
        n, dense = len(dense), self.standard(dense)
        weight, factor = self.weight, self.factor
        vectors = factor[feature] * value[:, None]
        own = factor[self.n_words:]
        total, squares = dense @ own, (dense**2) @ (own**2)
        for k in range(factor.shape[1]):
            total[:, k] += np.bincount(place, vectors[:, k], n)
            squares[:, k] += np.bincount(place, vectors[:, k] ** 2, n)
        linear = np.bincount(place, weight[feature] * value, n) + dense @ weight[self.n_words:]
        return self.bias + linear + 0.5 * (total**2 - squares).sum(1), total

    def fit(self, sample: Sample, dense, target, epochs=12, size=64, rate=0.05, shrink=1e-5, seed=1):
        """Minimise the logistic loss by AdaGrad over mini-batches, both labels weighing the same."""
        random = np.random.default_rng(seed)
        value = _values(sample.count, np.repeat(np.arange(sample.n), np.diff(sample.bounds)), sample.n)
        share = np.clip(target.mean(), 0.01, 0.99) if len(target) else 0.5
        if len(dense):
            self.mean, self.spread = dense.mean(0), dense.std(0) + 1e-3
        self.bias = float(np.log(share / (1 - share)))
        seen = np.full(self.weight.shape, 1e-4, np.float32)
        seen_factor = np.full(self.factor.shape, 1e-4, np.float32)
        for _ in range(epochs):
            for rows, place, entry in sample.batches(size, random):
                feature, x, d = sample.feature[entry], value[entry], self.standard(dense[rows])
                score, total = self.parts(place, feature, x, dense[rows])
                slope = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - target[rows]) / len(rows)).astype(np.float32)
                self.bias -= rate * float(slope.sum())
                # The words of the batch, each once.
                used, at = np.unique(feature, return_inverse=True)
                step = slope[place] * x
                grads = np.bincount(at, step, len(used))
                vectors = self.factor[feature]
                columns = [np.bincount(at, step * (total[place, k] - vectors[:, k] * x), len(used))
                           for k in range(vectors.shape[1])]
                own = self.factor[self.n_words:]
                used = np.concatenate([used, np.arange(self.n_words, len(self.weight))])
                grads = np.concatenate([grads, slope @ d]) + shrink * self.weight[used]
                both = np.vstack([np.column_stack(columns), (slope[:, None] * d).T @ total - ((slope @ d**2)[:, None] * own)])
                both += shrink * self.factor[used]
                seen[used] += grads**2
                seen_factor[used] += both**2
                self.weight[used] -= rate * grads / np.sqrt(seen[used])
                self.factor[used] -= rate * both / np.sqrt(seen_factor[used])
        return self


def _values(count, text, n):
    """Dampened counts, scaled so that each text's values have a length of one."""
    value = 1 + np.log(count)
    norm = np.sqrt(np.bincount(text, value**2, n))
    return (value / norm[text]).astype(np.float32)


def _dense(statistics, metadata):
    """Statistics and dampened metadata; missing metadata counts as zero."""
    columns = [np.log1p(np.maximum(np.nan_to_num(np.asarray(m, np.float64)), 0)) / 10 for m in metadata]
    return np.column_stack([statistics, *columns]).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, metadata=("n_chars",), rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Learn from ``labels.quality`` (0 or 1) of at most ``rows`` documents outside the held-out fifth.

    Without labelled documents the machine scores every text 0.5.
    """
    sample = Sample(sample_rows(docs, labels, ["quality"], rows), ["quality"], N_FEATURES, metadata, stems=())
    machine = FactorisationMachine(N_FEATURES, len(STATISTICS) + len(metadata))
    return machine.fit(sample, _dense(sample.statistics, [sample.columns[m] for m in metadata]),
                       sample.columns["quality"])


def score_quality(docs: DataFrame, machine: FactorisationMachine, metadata=("n_chars",)) -> DataFrame:
    """doc_id and score, the likelihood from 0 to 1 that a document is good.

    Null and empty texts are scored by their statistics and metadata alone.
    Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches):
        model = shared.value
        for batch in batches:
            for start, end, f in featured(batch, N_FEATURES, ()):
                dense = _dense(f.statistics, [batch.column(2 + i).slice(start, end - start).to_numpy(
                    zero_copy_only=False) for i in range(len(metadata))])
                raw, _ = model.parts(f.text, f.feature, _values(f.count, f.text, f.n), dense)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))],
                    names=["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       *(F.col(m).cast("double").alias(m) for m in metadata))
    return rows.mapInArrow(score, "doc_id long, score double")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    docs = table(spark, folder, "documents")
    machine = fit_quality(docs, table(spark, folder, "labels"))
    return score_quality(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))

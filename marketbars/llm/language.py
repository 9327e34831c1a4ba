"""Tells the language of documents by their nearest centroid.

A text is a normalised TF-IDF vector of hashed letter n-grams. Every language
has several centroids, since its texts differ in kind; the text takes the
language of the centroid with the largest cosine. A text farther from it than
nearly all texts that the language was learnt from is marked as not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.llm.common import documents, held_out, mix, slices, table, text_bytes

N_GRAMS = 1 << 12
SAMPLE_ROWS = 4000
ROWS_PER_LANGUAGE = 1000
CENTROIDS = 6
UNDETERMINED = "und"
SLICE_BYTES = 2 << 20

# Lower-cased letters; bytes above 127 belong to letters outside A-Z, all others separate words.
_LETTER = np.zeros(256, np.uint64)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:] = np.arange(27, 155)


def gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every text, how often it has each hashed n-gram of one to three letters."""
    letters = np.concatenate([_LETTER[data], np.zeros(2, np.uint64)])
    n = len(data)
    # No n-gram reaches into the next text.
    second, third = letters[1:n + 1].copy(), letters[2:n + 2].copy()
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second[last] = 0
    third[last] = 0
    third[np.maximum(last - 1, 0)] = 0
    text = np.repeat(np.arange(len(offsets) - 1) * N_GRAMS, np.diff(offsets))
    counts = np.zeros((len(offsets) - 1) * N_GRAMS)
    first = letters[:n]
    for gram in (first, first << np.uint64(8) | second, first << np.uint64(16) | second << np.uint64(8) | third):
        place = (mix(gram + np.uint64(1)) & np.uint64(N_GRAMS - 1)).astype(np.int64)
        counts += np.bincount(text + place, first > 0, len(counts))
    return counts.reshape(-1, N_GRAMS).astype(np.float32)


@dataclass
class NearestCentroid:
    """Unit centroids, the language and least accepted cosine of each, and the n-grams' weights."""

    centroid: np.ndarray
    language: list[str]
    accepted: np.ndarray
    weight: np.ndarray

    def vectors(self, counts):
        return _unit(np.log1p(counts) * self.weight)

    def nearest(self, counts):
        """The nearest centroid of each text and its cosine."""
        cosine = self.vectors(counts) @ self.centroid.T
        at = cosine.argmax(1)
        return at, np.clip(cosine[np.arange(len(at)), at], 0, 1)


def _unit(rows):
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _clusters(rows, k, turns=12):
    """Spherical k-means; it starts from rows that lie far from each other."""
    centre = _unit(rows.mean(0, keepdims=True))
    while len(centre) < min(k, len(rows)):
        far = (rows @ centre.T).max(1).argmin()
        centre = np.vstack([centre, rows[far:far + 1]])
    for _ in range(turns):
        own = (rows @ centre.T).argmax(1)
        centre = _unit(np.vstack([rows[own == i].mean(0) if (own == i).any() else centre[i]
                                  for i in range(len(centre))]))
    return centre


def fit_languages(docs: DataFrame, rows: int = SAMPLE_ROWS, per_language: int = ROWS_PER_LANGUAGE) -> NearestCentroid:
    """Learn from the text and lang of documents outside the held-out fifth.

    At most ``rows`` documents, and ``per_language`` of one language, are used;
    a hash of their id chooses them. Rows without a lang or text are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).orderBy("place", "lang").limit(rows).drop("place"))

    def count(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for start, end in slices(offsets, SLICE_BYTES):
                with np.errstate(over="ignore"):
                    counts = gram_counts(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), batch.column(2).slice(start, end - start),
                     pa.array([np.minimum(row, 65535).astype(np.uint16).tobytes() for row in counts], pa.binary())],
                    names=["doc_id", "lang", "counts"])

    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "lang")
              .mapInArrow(count, "doc_id long, lang string, counts binary").toArrow())
    sample = sample.take(pa.array(np.argsort(sample["doc_id"].to_numpy(), kind="stable")))
    counts = np.frombuffer(b"".join(sample["counts"].to_pylist()), np.uint16).reshape(-1, N_GRAMS)
    lang = np.array(sample["lang"].to_pylist(), object)
    weight = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 0.1
    model = NearestCentroid(np.zeros((0, N_GRAMS), np.float32), [], np.zeros(0), weight)
    found = []
    for name in sorted(set(lang)):
        rows_ = model.vectors(counts[lang == name].astype(np.float32))
        centre = _clusters(rows_, CENTROIDS)
        cosine = rows_ @ centre.T
        own = cosine.argmax(1)
        for i in range(len(centre)):
            near = cosine[own == i, i]
            found.append((centre[i], name, np.quantile(near, 0.01) * 0.9 if len(near) else 1.0))
    if found:
        model.centroid = np.vstack([c for c, _, _ in found]).astype(np.float32)
        model.language = [name for _, name, _ in found]
        model.accepted = np.array([a for _, _, a in found])
    return model


def identify_languages(docs: DataFrame, model: NearestCentroid) -> DataFrame:
    """doc_id, lang (of the nearest centroid), score (the cosine) and accepted.

    Null texts and texts without letters get lang ``und`` and score 0, and so
    does every text if no language was learnt. Repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        fitted = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for start, end in slices(offsets, SLICE_BYTES):
                part, bounds = data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
                latin = np.concatenate(([0], np.cumsum((_LETTER[part] > 0) & (part < 128))))
                known = (latin[bounds[1:]] > latin[bounds[:-1]]) & bool(fitted.language)
                if fitted.language:
                    for i in np.flatnonzero(~known):
                        known[i] = any(map(str.isalpha, batch.column(1)[start + int(i)].as_py()))
                lang, score, accepted = np.full(len(known), UNDETERMINED, object), np.zeros(len(known)), known.copy()
                if known.any():
                    with np.errstate(over="ignore"):
                        at, cosine = fitted.nearest(gram_counts(part, bounds))
                    lang[known] = np.array(fitted.language, object)[at[known]]
                    score[known] = cosine[known]
                    accepted &= cosine >= fitted.accepted[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(lang, pa.string()), pa.array(score),
                     pa.array(accepted)], names=["doc_id", "lang", "score", "accepted"])

    return documents(docs).mapInArrow(identify, "doc_id long, lang string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; ``accepted`` tells whether it lies near enough to be trusted."""
    docs = table(spark, folder, "documents")
    return identify_languages(docs, fit_languages(docs)).select(
        "doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")

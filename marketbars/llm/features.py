"""Sparse word features and structure statistics of texts, and bounded samples to learn from."""

from __future__ import annotations

from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import held_out, slices, text_bytes
from marketbars.llm.hashing import TextHashes

SLICE_BYTES = 2 << 20
STEM_BYTES = (4, 5)
STATISTICS = ("length", "word_length", "distinct", "upper", "digit", "mark", "other", "line", "repeat")

_CLASS = np.zeros(256, np.uint8)  # 1 upper-case letter, 2 digit, 3 sentence mark, 4 other mark
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[np.frombuffer(b".,;:!?'\"()-", np.uint8)] = 3
_CLASS[np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)] = 4


class Features:
    """Features of consecutive texts: sorted (text, feature, count) entries and statistics.

    Words count by their hash, and so do their first bytes, since inflected
    words share a stem. ``n_features`` is a power of two.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, n_features: int, stems=STEM_BYTES):
        hashes = TextHashes(data, offsets)
        starts, ends, bounds = hashes.word_bounds()
        self.n = len(offsets) - 1
        text = np.repeat(np.arange(self.n), np.diff(bounds))
        keys = [hashes.ranges(starts, ends)]
        keys += [hashes.ranges(starts, np.minimum(ends, starts + k)) + np.uint64(k) for k in stems]
        places = [k & np.uint64(n_features - 1) for k in keys]
        entry = np.sort(np.concatenate([text.astype(np.uint64) * np.uint64(n_features) + p for p in places]))
        first = np.flatnonzero(np.concatenate(([True], entry[1:] != entry[:-1]))) if len(entry) else np.zeros(0, int)
        self.count = np.diff(np.append(first, len(entry)))
        self.text, self.feature = np.divmod(entry[first].astype(np.int64), n_features)
        self.statistics = self._statistics(data, offsets, starts, ends, text, keys[0], bounds)

    def _statistics(self, data, offsets, starts, ends, text, words, bounds):
        n, size = self.n, np.maximum(np.diff(offsets), 1)
        n_words = np.maximum(np.diff(bounds), 1)
        # Repeats of a text's previous word, and its distinct words.
        same = np.zeros(len(words))
        same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
        own = np.bincount(self.text, minlength=n) / n_words
        kinds = np.concatenate(([0], np.cumsum(_CLASS[data] == 1))), *(
            np.concatenate(([0], np.cumsum(x))) for x in (
                _CLASS[data] == 2, _CLASS[data] == 3, _CLASS[data] == 4, data == 10))
        shares = [(k[offsets[1:]] - k[offsets[:-1]]) / size for k in kinds]
        return np.column_stack([
            np.log1p(np.diff(offsets)) / 10,
            np.bincount(text, ends - starts, n) / n_words / 10, own / 3, *shares[:4], 10 * shares[4],
            np.bincount(text, same, n) / n_words]).astype(np.float32)


def featured(batch, n_features: int, stems=STEM_BYTES):
    """For runs of an Arrow batch's texts (its second column): first row, end row, Features."""
    data, offsets = text_bytes(batch.column(1))
    for start, end in slices(offsets, SLICE_BYTES):
        with np.errstate(over="ignore"):
            yield start, end, Features(data[offsets[start]:offsets[end]],
                                       offsets[start:end + 1] - offsets[start], n_features, stems)


def sample_rows(docs: DataFrame, labels: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """At most ``limit`` labelled documents outside the held-out fifth, chosen by a hash of their id."""
    chosen = (labels.where(~held_out()).dropna(subset=["doc_id", *columns]).select("doc_id", *columns)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        *(c for c in docs.columns if c == "n_chars"))
            .join(F.broadcast(chosen), "doc_id"))


class Sample:
    """Features of a bounded sample, gathered on the driver to fit a model.

    Without ``counted``, only their presence is gathered, and ``count`` is None.
    """

    def __init__(self, rows: DataFrame, columns: list[str], n_features: int, extra=(), stems=STEM_BYTES, counted=True):
        def extract(batches):
            for batch in batches:
                for start, end, f in featured(batch, n_features, stems):
                    cut = np.searchsorted(f.text, np.arange(f.n + 1))
                    feature, count = f.feature.astype(np.int32), f.count.astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(start, end - start).cast(pa.int64()),
                        pa.array([feature[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]),
                        pa.array([count[a:b].tobytes() if counted else b"" for a, b in zip(cut[:-1], cut[1:], strict=True)]),
                        pa.array([row.tobytes() for row in f.statistics]),
                        *(batch.column(2 + i).slice(start, end - start).cast(pa.float64())
                          for i in range(len(columns) + len(extra)))],
                        names=["doc_id", "feature", "count", "statistics", *columns, *extra])

        schema = ", ".join(["doc_id long, feature binary, count binary, statistics binary",
                            *(f"{c} double" for c in (*columns, *extra))])
        got = rows.select("doc_id", "text", *columns, *extra).mapInArrow(extract, schema).toArrow()
        got = got.take(pa.array(np.argsort(got["doc_id"].to_numpy(), kind="stable")))
        self.n = len(got)
        # Views of the gathered columns, which hold most of the driver's memory here.
        data, offsets = text_bytes(got["feature"].combine_chunks())
        self.bounds, self.feature = offsets // 4, data.view(np.int32)
        self.count = text_bytes(got["count"].combine_chunks())[0].view(np.int32) if counted else None
        self.statistics = text_bytes(got["statistics"].combine_chunks())[0].view(np.float32).reshape(self.n, len(STATISTICS))
        self.columns = {c: got[c].to_numpy() for c in (*columns, *extra)}

    def only(self, features: np.ndarray) -> Sample:
        """The same texts with the marked features alone."""
        kept = features[self.feature]
        less = copy(self)
        less.bounds = np.concatenate(([0], np.cumsum(kept)))[self.bounds]
        less.feature = self.feature[kept]
        less.count = None if self.count is None else self.count[kept]
        return less

    def batches(self, size: int, random: np.random.Generator):
        """Random mini-batches: the rows, each entry's place among them, and the entries."""
        order = random.permutation(self.n)
        for start in range(0, self.n, size):
            rows = order[start:start + size]
            lengths = self.bounds[rows + 1] - self.bounds[rows]
            place = np.repeat(np.arange(len(rows)), lengths)
            entry = np.arange(lengths.sum()) + np.repeat(self.bounds[rows] - np.cumsum(lengths) + lengths, lengths)
            yield rows, place, entry

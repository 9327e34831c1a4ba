"""Finds passages of benchmark items in documents, small edits included.

Items are cut into overlapping fragments, long and short ones. The short ones lie
so close that every passage of PASSAGE bytes holds a whole one, wherever it
starts. A copy of a fragment with at most k edits shares a known least number of
q-grams with it, and these lie on nearby diagonals (document place minus fragment
place). So shared q-grams are counted in overlapping bands of diagonals; bands
that reach this number are verified by a banded alignment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.common import documents, mix, slices, table, text_bytes
from marketbars.llm.hashing import LOWER, SPACE

Q = 16
PASSAGE = 75
FRAGMENT = 100
SHORT = 50
CUTS = ((FRAGMENT, FRAGMENT // 2), (SHORT, PASSAGE - SHORT + 1))
EDIT_PERCENT = 5
BLOCK_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
_FOLD = np.where(SPACE, np.uint8(32), LOWER).astype(np.uint8)
_MARKS = 1 << 22


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every run of Q = 16 bytes."""
    key = data.astype(np.uint64) + np.uint64(1)
    for width, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xD6E8FEB86659FD93), (4, 0xE7037ED1A0B428DB), (8, 0xA0761D6478BD642F)):
        if len(key) <= width:
            return np.zeros(0, np.uint64)
        key = (key[:-width] ^ (key[:-width] >> np.uint64(31))) * np.uint64(factor) + key[width:]
    return mix(key)


@dataclass
class Fragments:
    """The distinct fragments of benchmark items, who holds each, and where its q-grams occur."""

    items: list[list[int]]
    text: list[bytes]
    gram: np.ndarray
    fragment: np.ndarray
    place: np.ndarray
    mark: np.ndarray

    @classmethod
    def of(cls, items, texts) -> Fragments:
        """Texts of fewer than Q bytes are left out: chance alone could match them."""
        owners: dict[bytes, list[int]] = {}
        for item, text in zip(items, texts, strict=True):
            data = _FOLD[np.frombuffer((text or "").strip().encode(), np.uint8)].tobytes()
            spans = {(start, min(start + size, len(data))) for size, step in CUTS
                     for start in (*range(0, max(1, len(data) - size), step), max(0, len(data) - size))}
            for start, end in sorted(spans) if len(data) >= Q else ():
                held = owners.setdefault(data[start:end], [])
                if not held or held[-1] != item:
                    held.append(item)
        cut = list(owners)
        with np.errstate(over="ignore"):
            grams = [gram_hashes(np.frombuffer(c, np.uint8)) for c in cut]
        gram = np.concatenate([np.zeros(0, np.uint64), *grams])
        fragment = np.repeat(np.arange(len(cut)), [len(g) for g in grams])
        place = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])
        order = np.argsort(gram, kind="stable")
        mark = np.zeros(_MARKS, bool)
        mark[gram & np.uint64(_MARKS - 1)] = True
        return cls(list(owners.values()), cut, gram[order], fragment[order], place[order], mark)

    def budget(self, fragment: int) -> int:
        """Edits allowed: the given share, as long as the copy must still share a q-gram."""
        size = len(self.text[fragment])
        return min(size * EDIT_PERCENT // 100, (size - Q) // Q)

    def find(self, data: np.ndarray, offsets: np.ndarray):
        """Copies in consecutive texts: text, fragment, start, end and edits of each."""
        folded = _FOLD[data]
        gram = gram_hashes(folded)
        at = np.flatnonzero(self.mark[gram & np.uint64(_MARKS - 1)])
        low = np.searchsorted(self.gram, gram[at])
        count = np.searchsorted(self.gram, gram[at], "right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + Q <= offsets[text + 1]
        at, entry, text = at[inside], entry[inside], text[inside]
        if not len(at):
            return
        fragment = self.fragment[entry]
        budgets = np.array([self.budget(i) for i in range(len(self.text))])
        sizes = np.array([len(t) for t in self.text])
        diagonal = at - self.place[entry] + FRAGMENT
        width = 2 * (budgets[fragment] + 1)
        found, known = set(), {}  # texts that repeat themselves are aligned once
        for shift in (0, 1):
            band = (diagonal + shift * width // 2) // width
            key = np.stack([text, fragment, band, self.place[entry]])
            key = np.unique(key, axis=1)[:3]  # a q-gram of the fragment counts once in a band
            bands, shared = np.unique(key, axis=1, return_counts=True)
            needed = sizes - Q + 1 - Q * budgets
            for t, f, b in bands[:, shared >= needed[bands[1]]].T.tolist():
                if any((t, f, b + d, s) in found for d in (-1, 0, 1) for s in (0, 1)):
                    continue
                w, k = 2 * (int(budgets[f]) + 1), int(budgets[f])
                first = b * w - shift * w // 2 - FRAGMENT
                start, end = max(int(offsets[t]), first - k), min(int(offsets[t + 1]), first + w + int(sizes[f]) + k)
                window = folded[start:end].tobytes()
                if (f, window) not in known:
                    known[f, window] = align(self.text[f], window, k)
                match = known[f, window]
                if match:
                    found.add((t, f, b, shift))
                    base = start - int(offsets[t])
                    yield t, f, base + match[0], base + match[1], match[2]


def align(pattern: bytes, text: bytes, budget: int):
    """The best place of ``pattern`` in ``text`` with at most ``budget`` edits: start, end, edits; or None."""
    at = text.find(pattern)
    if at >= 0:
        return at, at + len(pattern), 0
    letters = np.frombuffer(text, np.uint8)
    places = np.arange(len(text) + 1)
    cost, start = np.zeros(len(text) + 1, int), places.copy()
    for row, letter in enumerate(pattern, 1):
        kept = cost[:-1] + (letters != letter)
        other = cost[1:] + 1
        new = np.concatenate(([row], np.minimum(kept, other)))
        origin = np.concatenate(([0], np.where(kept <= other, start[:-1], start[1:])))
        # Letters of the text that the pattern lacks: the least cost so far, plus the distance.
        best = np.minimum.accumulate((new - places) * (len(text) + 1) + places)
        source = best % (len(text) + 1)
        cost, start = new[source] + places - source, origin[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(start[end]), end, int(cost[end])


LEAKS = "doc_id long, item_id long, start int, end int, edits int"


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every found copy: doc_id, item_id, its byte range in the text (start, end) and edits.

    Any PASSAGE bytes of an item in a row count, and so does a whole item of Q bytes
    or more. Letters A-Z match a-z, and any white space matches any other. A copy
    has at most 5 edits in 100 bytes. The benchmark is a query set: it goes to the
    executors in blocks of a fixed size, each for one pass over the documents.
    Null or empty texts and items match nothing; repeated rows repeat their copies.
    """
    found = None
    for fragments in _blocks(benchmark):
        more = documents(docs).mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast(fragments)), LEAKS)
        found = more if found is None else found.union(more)
    return found


def _blocks(benchmark: DataFrame):
    """The benchmark's fragments, in blocks of about BLOCK_BYTES of text."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    for block in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        yield Fragments.of(part["item_id"].to_pylist(), part["text"].to_pylist())


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts hold no copy of a benchmark passage, with all their columns."""
    for fragments in _blocks(benchmark):
        docs = docs.mapInArrow(_keeper(docs.sparkSession.sparkContext.broadcast(fragments)), docs.schema)
    return docs


def _keeper(shared):
    def keep(batches):
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            data, offsets = text_bytes(batch["text"].fill_null(""))
            for start, end in slices(offsets, SLICE_BYTES):
                with np.errstate(over="ignore"):
                    for text, *_ in shared.value.find(data[offsets[start]:offsets[end]],
                                                      offsets[start:end + 1] - offsets[start]):
                        clean[start + text] = False
            yield batch.filter(pa.array(clean))
    return keep


def _finder(shared):
    def find(batches):
        fragments = shared.value
        for batch in batches:
            ids = batch.column(0).to_pylist()
            data, offsets = text_bytes(batch.column(1))
            for start, end in slices(offsets, SLICE_BYTES):
                with np.errstate(over="ignore"):
                    rows = [(text, item, *rest) for text, fragment, *rest in fragments.find(
                        data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start])
                        for item in fragments.items[fragment]]
                if rows:
                    text, item, low, high, edits = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids[start + t] for t in text], pa.int64()), pa.array(item, pa.int64()),
                         *(pa.array(x, pa.int32()) for x in (low, high, edits))],
                        names=["doc_id", "item_id", "start", "end", "edits"])
    return find


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark passages, with the items and the range they cover."""
    found = leaked_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.groupBy("doc_id", "item_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("edits").alias("edits"))

"""Removes passages that an earlier document holds too, by a depth-limited radix sort.

Only the first WINDOW bytes of a suffix matter: suffixes that are equal so far
are exactly the repeated windows. So the sort needs a few passes, each of which
keeps only the groups that can still repeat in two documents:

1. Neighbouring suffixes are dealt by the least hash among the short byte runs
   that all their windows hold. Equal windows always meet in one group.
2. In a group, stretches of text that are equal as a whole repeat with all their
   windows.
3. Only where a group holds different stretches are single windows compared.

A pass moves packed arrays of hashes and places, never texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.common import documents, mix, slices, stored, table, text_bytes
from marketbars.llm.hashing import TextHashes

WINDOW = 50
RUN = 20
BUCKET_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
FILTER_KEYS = 1 << 21
REPEATED, MIXED = 1, 2


class Stretches:
    """Stretches of neighbouring windows of consecutive texts that share their least hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.hashes = TextHashes(data, offsets, lower=False)
        starts = np.arange(max(0, len(data) - RUN + 1))
        least = self.hashes.ranges(starts, starts + RUN)
        width, wanted = 1, WINDOW - RUN + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
            width += step
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
        valid = np.arange(len(least)) + WINDOW <= offsets[1:][text]
        change = np.ones(len(least), bool)
        change[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
        first = np.flatnonzero(change)
        last = np.append(first[1:], len(least)) - 1
        kept = valid[first]
        self.first, self.last, self.text = first[kept], last[kept], text[first[kept]]
        self.least = least[self.first]


def _dealt(bucket, docs, **values):
    """One row for each bucket: the documents, how many entries each has, and the entries' values."""
    order = np.argsort(bucket, kind="stable")
    bucket, docs = bucket[order], docs[order]
    values = {name: v[order] for name, v in values.items()}
    cuts = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)] if len(bucket) else [0]
    rows = {name: [] for name in ("bucket", "docs", "counts", *values)}
    for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
        first = np.concatenate(([0], np.flatnonzero(np.diff(docs[lo:hi])) + 1))
        rows["bucket"].append(int(bucket[lo]))
        rows["docs"].append(docs[lo:hi][first].tobytes())
        rows["counts"].append(np.diff(np.append(first, hi - lo)).astype(np.int32).tobytes())
        for name, value in values.items():
            rows[name].append(value[lo:hi].tobytes())
    return pa.RecordBatch.from_pydict(
        {name: pa.array(v, pa.int32() if name == "bucket" else pa.binary()) for name, v in rows.items()})


def _gathered(group: pa.Table, **kinds):
    """The documents and values of all entries of a bucket."""
    read = {name: np.frombuffer(b"".join(group[name].to_pylist()), kind)
            for name, kind in {"docs": np.int64, "counts": np.int32, **kinds}.items()}
    return np.repeat(read.pop("docs"), read.pop("counts")), *read.values()


def _halves(place):
    """Places as two short arrays, of which the upper one compresses to almost nothing."""
    return {"low": (place & 0xFFFF).astype(np.uint16), "high": (place >> 16).astype(np.uint16)}


def _by_document(docs, place, state, n_buckets):
    order = np.lexsort((place, docs))
    docs = docs[order]
    bucket = (mix(docs.astype(np.uint64)) % np.uint64(n_buckets)).astype(np.int32)
    return pa.Table.from_batches([_dealt(bucket, docs, place=place[order].astype(np.int32), state=state[order])])


_FOUND = "bucket int, docs binary, counts binary, place binary, state binary"


def _lists(found: DataFrame, name: str) -> DataFrame:
    """doc_id with its sorted places and their states, as packed arrays."""
    def collect(group):
        docs, place, state = _gathered(group, place=np.int32, state=np.uint8)
        order = np.lexsort((place, docs))
        docs, place, state = docs[order], place[order], state[order]
        cut = [0, *(np.flatnonzero(np.diff(docs)) + 1).tolist(), len(docs)] if len(docs) else [0]
        spans = list(zip(cut[:-1], cut[1:], strict=True))
        return pa.table({"doc_id": pa.array([int(docs[a]) for a, _ in spans], pa.int64()),
                         "place": pa.array([place[a:b].tobytes() for a, b in spans], pa.binary()),
                         "state": pa.array([state[a:b].tobytes() for a, b in spans], pa.binary())})

    return stored(found.groupBy("bucket").applyInArrow(collect, "doc_id long, place binary, state binary"), name)


def _repeated_stretches(source: DataFrame, n_buckets: int) -> DataFrame:
    """Stretches that an earlier document holds (REPEATED) or may hold in part (MIXED)."""
    def deal(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            data, offsets = text_bytes(batch.column(1))
            for start, end in slices(offsets, SLICE_BYTES):
                bounds = offsets[start:end + 1] - offsets[start]
                with np.errstate(over="ignore"):
                    s = Stretches(data[offsets[start]:offsets[end]], bounds)
                    whole = s.hashes.ranges(s.first, s.last + WINDOW) + (s.last - s.first).astype(np.uint64)
                yield _dealt((s.least % np.uint64(n_buckets)).astype(np.int32), ids[start:end][s.text],
                             least=(s.least >> np.uint64(32)).astype(np.uint32),
                             whole=whole.astype(np.uint32), more=(whole >> np.uint64(48)).astype(np.uint16),
                             **_halves(s.first - bounds[s.text]))

    def compare(group):
        docs, least, whole, more, low, high = _gathered(
            group, least=np.uint32, whole=np.uint32, more=np.uint16, low=np.uint16, high=np.uint16)
        key = (more.astype(np.uint64) << np.uint64(48) | whole.astype(np.uint64) << np.uint64(16)
               | (least & np.uint32(0xFFFF)).astype(np.uint64))
        order = np.lexsort((docs, key))
        new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
        kind = np.cumsum(new) - 1
        first = order[np.flatnonzero(new)[kind]]  # the smallest document with the stretch
        later = docs[order] > docs[first]
        state = np.zeros(len(docs), np.uint8)
        state[order[later]] = REPEATED
        # One stretch of each kind, by group: do groups hold several kinds and documents?
        kinds = order[new]
        by_group = np.argsort(least[kinds], kind="stable")
        kinds = kinds[by_group]
        at = np.flatnonzero(np.concatenate(([True], least[kinds][1:] != least[kinds][:-1])))
        size = np.diff(np.append(at, len(kinds)))
        mixed = np.minimum.reduceat(docs[kinds], at) < np.maximum.reduceat(docs[kinds], at)
        compared = np.zeros(len(kinds), bool)
        compared[by_group] = np.repeat((size > 1) & mixed, size)
        # The smallest document may hold the stretch more than once.
        state[order[compared[kind] & ~later]] = MIXED
        kept = np.flatnonzero(state)
        place = low[kept].astype(np.int64) | high[kept].astype(np.int64) << 16
        return _by_document(docs[kept], place, state[kept], n_buckets)

    found = (source.mapInArrow(deal, "bucket int, docs binary, counts binary, least binary, whole binary, "
                                     "more binary, low binary, high binary")
             .groupBy("bucket").applyInArrow(compare, _FOUND))
    return _lists(found, "stretches")


def _with_lists(source: DataFrame, *lists: DataFrame) -> DataFrame:
    """The documents that have a list, with all of them; most other texts are not moved."""
    key = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_KEYS)).alias("key")
    ids = lists[0].select("doc_id")
    for more in lists[1:]:
        ids = ids.union(more.select("doc_id"))
    near = source.withColumn("key", key).join(F.broadcast(ids.select(key).distinct()), "key", "left_semi").drop("key")
    for i, found in enumerate(lists):
        near = near.join(found.select("doc_id", F.col("place").alias(f"place{i}"), F.col("state").alias(f"state{i}")),
                         "doc_id", "left")
    return near


def _repeated_windows(source: DataFrame, stretches: DataFrame, n_buckets: int) -> DataFrame:
    """Single windows of MIXED stretches that an earlier document holds."""
    def deal(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            data, offsets = text_bytes(batch["text"])
            for start, end in slices(offsets, SLICE_BYTES):
                bounds = offsets[start:end + 1] - offsets[start]
                with np.errstate(over="ignore"):
                    s = Stretches(data[offsets[start]:offsets[end]], bounds)
                    chosen = _states(s, bounds, batch["place0"].slice(start, end - start),
                                     batch["state0"].slice(start, end - start)) == MIXED
                    first, size = s.first[chosen], (s.last - s.first + 1)[chosen]
                    place = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                    text = np.repeat(s.text[chosen], size)
                    key = s.hashes.ranges(place, place + WINDOW)
                yield _dealt((key % np.uint64(n_buckets)).astype(np.int32), ids[start:end][text], key=key,
                             **_halves(place - bounds[text]))

    def compare(group):
        docs, key, low, high = _gathered(group, key=np.uint64, low=np.uint16, high=np.uint16)
        order = np.lexsort((docs, key))
        new = np.concatenate(([True], key[order][1:] != key[order][:-1]))
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        kept = np.sort(order[docs[order] > docs[first]])
        place = low[kept].astype(np.int64) | high[kept].astype(np.int64) << 16
        return _by_document(docs[kept], place, np.full(len(kept), REPEATED, np.uint8), n_buckets)

    mixed = stretches.where(F.expr(f"instr(hex(state), '{MIXED:02x}') > 0"))
    found = (_with_lists(source, mixed).where("place0 IS NOT NULL")
             .mapInArrow(deal, "bucket int, docs binary, counts binary, key binary, low binary, high binary")
             .groupBy("bucket").applyInArrow(compare, _FOUND))
    return _lists(found, "windows")


def _states(s: Stretches, bounds, places, states):
    """The state of every stretch, from the lists of its document."""
    state = np.zeros(len(s.first), np.uint8)
    for i, (place, value) in enumerate(zip(places, states, strict=True)):
        if place.is_valid:
            at = np.searchsorted(s.first, np.frombuffer(place.as_py(), np.int32) + bounds[i])
            state[at] = np.frombuffer(value.as_py(), np.uint8)
    return state


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that an earlier document's windows cover.

    A byte goes if a string of WINDOW bytes around it also starts in a document
    with a smaller doc_id. All strings are judged on the input. Columns: doc_id,
    n_bytes, spans (the removed byte ranges, start and end) and kept (the bytes
    left, which may split a character). Null texts count as empty, and rows
    without a doc_id are left out. Rows that repeat a doc_id must repeat its text.
    """
    source = documents(docs).where("doc_id IS NOT NULL")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 << max(4, (int(size) // BUCKET_BYTES).bit_length())
    stretches = _repeated_stretches(source, n_buckets)
    windows = _repeated_windows(source, stretches, n_buckets)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for start, end in slices(offsets, SLICE_BYTES):
                bounds = offsets[start:end + 1] - offsets[start]
                part = data[offsets[start]:offsets[end]]
                rows = batch.slice(start, end - start)
                with np.errstate(over="ignore"):
                    s = Stretches(part, bounds)
                whole = _states(s, bounds, rows["place0"], rows["state0"]) == REPEATED
                single = [np.frombuffer(p.as_py(), np.int32) + bounds[i]
                          for i, p in enumerate(rows["place1"]) if p.is_valid]
                first = np.concatenate([s.first[whole], *single]).astype(np.int64)
                last = np.concatenate([s.last[whole], *single]).astype(np.int64) + WINDOW
                cover = np.cumsum(np.bincount(first, minlength=len(part) + 1) - np.bincount(last, minlength=len(part) + 1)) > 0
                spans, kept = [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    gone = np.diff(np.concatenate(([0], cover[a:b].view(np.int8), [0])))
                    spans.append([{"start": x, "end": y} for x, y in zip(
                        np.flatnonzero(gone > 0).tolist(), np.flatnonzero(gone < 0).tolist(), strict=True)])
                    kept.append(part[a:b][~cover[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(np.diff(bounds)), pa.array(spans, span), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"])

    found = _with_lists(source, stretches, windows)
    touched = found.where("place0 IS NOT NULL OR place1 IS NOT NULL").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    ids = stretches.select("doc_id").union(windows.select("doc_id")).distinct()
    key = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_KEYS)).alias("key")
    whole = F.struct("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                     F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
                     F.col("text").cast("binary").alias("kept"))
    far = source.withColumn("key", key).join(F.broadcast(ids.select(key).distinct()), "key", "left_anti")
    missed = found.where("place0 IS NULL AND place1 IS NULL")
    return touched.union(far.select(whole.alias("r")).select("r.*")).union(missed.select(whole.alias("r")).select("r.*"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold already, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

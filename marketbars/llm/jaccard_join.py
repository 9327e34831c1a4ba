"""Links documents whose sets of word shingles are similar, exactly and without all pairs.

Shingles are ordered from rare to frequent. Two similar documents then share
tokens early in that order, so only short prefixes are joined. Where a prefix
holds frequent tokens, it is lengthened and correspondingly more shared tokens
are asked for before a pair is verified.

1. Every document's shingle hashes are dealt to buckets by hash, in packed
   arrays. A bucket finds how many documents hold each token and sends the
   shared ones back. A document that shares too few can have no partner.
2. Equal sets become one, and tokens are counted again. For each prefix token, the document with the largest
   shared part is the hub; hubs are compared with all holders of their tokens.
3. What is still in another component than its token's hub is compared with all
   holders, so no link between components is missed. Bitmaps of the tokens rule
   out most of these pairs as they meet; they can't tell two similar sets apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.common import documents, mix, slices, stored, table, text_bytes
from marketbars.llm.components import connected_components
from marketbars.llm.hashing import TextHashes

WIDTH = 5
THRESHOLD_PERCENT = 80
BUCKET_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
VERIFY_COST = 4
SKETCH = [f"s{i}" for i in range(16)]  # 1,024 bits: whether an odd number of a document's tokens fell on each

def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH):
    """The sorted distinct shingle hashes of every text, one array each.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer than ``width`` words has its whole sequence as one shingle,
    and a text without words has none.
    """
    words, bounds = TextHashes(data, offsets).words()
    factor = np.uint64(0x9E3779B97F4A7C15)
    joined = words[:max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        joined = joined * factor + words[k:len(words) - width + 1 + k]
    joined = mix(joined)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= width:
            keys = np.sort(joined[start:end - width + 1])
            yield keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
        elif end > start:
            key = np.uint64(end - start)
            for one in words[start:end]:
                key = mix(key * factor + one)
            yield np.array([key], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def _shingled(batch, width):
    """Slices of a batch: the documents' ids and their shingle sets."""
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    data, offsets = text_bytes(batch.column(1))
    for start, end in slices(offsets, SLICE_BYTES):
        part = data[offsets[start]:offsets[end]]
        with np.errstate(over="ignore"):
            yield ids[start:end], list(shingle_sets(part, offsets[start:end + 1] - offsets[start], width))


def shingle_counts(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """doc_id and n_shingles, the size of the document's set."""
    def count(batches):
        for batch in batches:
            for ids, sets in _shingled(batch, width):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64())],
                    names=["doc_id", "n_shingles"])

    return documents(docs).mapInArrow(count, "doc_id long, n_shingles long")


_PACKED = "bucket int, docs binary, sizes binary, counts binary, keys binary, held binary"


def _dealt(bucket, docs, sizes, keys, held):
    """Rows of _PACKED: entries sorted by bucket, a document's entries side by side."""
    order = np.argsort(bucket, kind="stable")
    bucket, docs, sizes, keys, held = (x[order] for x in (bucket, docs, sizes, keys, held))
    change = np.flatnonzero(np.diff(bucket)) + 1
    rows = []
    for lo, hi in zip([0, *change.tolist()], [*change.tolist(), len(bucket)], strict=True):
        if hi > lo:
            first = np.concatenate(([0], np.flatnonzero(np.diff(docs[lo:hi])) + 1))
            counts = np.diff(np.append(first, hi - lo)).astype(np.int32)
            rows.append((int(bucket[lo]), docs[lo:hi][first].tobytes(), sizes[lo:hi][first].tobytes(),
                         counts.tobytes(), keys[lo:hi].tobytes(), held[lo:hi].tobytes()))
    types = [pa.int32()] + [pa.binary()] * 5
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return [pa.array(c, t) for c, t in zip(columns, types, strict=True)]


def _gathered(group: pa.Table):
    """The entries of a bucket: document, set size, key and holders."""
    whole = [np.frombuffer(b"".join(group[name].to_pylist()), kind) for name, kind in (
        ("docs", np.int64), ("sizes", np.int32), ("counts", np.int32), ("keys", np.uint64), ("held", np.int32))]
    docs, sizes, counts, keys, held = whole
    return np.repeat(docs, counts), np.repeat(sizes, counts), keys, held


def _needed(n, percent):
    """The least number of common shingles with any similar set."""
    return -(-n * percent // 100)


def shared_prefixes(source: DataFrame, n_buckets: int, width: int = WIDTH,
                    percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """The documents that can have a partner, with their shared tokens from rare to frequent.

    ``source`` has texts, or the sets that an earlier call returned.

    Columns: doc_id, n (set size), tokens (those that other documents hold too),
    prefix (how many of them to join on), matches (how many a pair must share) and SKETCH.
    """
    def packed(ids, sizes, counts, keys):
        return pa.RecordBatch.from_arrays(_dealt(
            (keys % np.uint64(n_buckets)).astype(np.int32), np.repeat(ids, counts),
            np.repeat(sizes, counts), keys, np.zeros(len(keys), np.int32)), names=_names)

    def deal(batches):
        for batch in batches:
            for ids, sets in _shingled(batch, width):
                counts = np.array([len(s) for s in sets], np.int32)
                yield packed(ids, counts, counts, np.concatenate(sets))

    def deal_sets(batches):
        for batch in batches:
            tokens = batch["tokens"]
            yield packed(batch["doc_id"].to_numpy(), batch["n"].to_numpy(), np.diff(tokens.offsets.to_numpy()),
                         tokens.flatten().to_numpy().view(np.uint64))

    def count_holders(group):
        docs_, sizes, keys, _ = _gathered(group)
        order = np.argsort(keys)
        near = keys[order]
        first = np.flatnonzero(np.concatenate(([True], near[1:] != near[:-1])))
        held = np.diff(np.append(first, len(keys)))
        held = np.repeat(held, held).astype(np.int32)
        kept = order[held > 1]
        # Documents side by side again, for their run lengths.
        by_doc = np.argsort(docs_[kept], kind="stable")
        held, kept = held[held > 1][by_doc], kept[by_doc]
        keys = keys[kept]
        target = (mix(docs_[kept].astype(np.uint64)) % np.uint64(n_buckets)).astype(np.int32)
        return pa.Table.from_arrays(_dealt(target, docs_[kept], sizes[kept], keys, held), names=_names)

    def choose_prefixes(group):
        docs_, sizes, keys, held = _gathered(group)
        order = np.lexsort((keys, held, docs_))
        docs_, sizes, keys, held = docs_[order], sizes[order], keys[order], held[order]
        cut = np.concatenate(([0], np.flatnonzero(np.diff(docs_)) + 1, [len(docs_)])) if len(docs_) else [0]
        rows = []
        for lo, hi in zip(cut[:-1], cut[1:], strict=True):
            n, spare = int(sizes[lo]), int(hi - lo) - _needed(int(sizes[lo]), percent)
            if spare < 0:
                continue
            cost = np.cumsum(held[lo:hi].astype(np.float64))
            # With m matches asked for, at most cost / m documents are verified.
            options = range(1, min(4, hi - lo - spare) + 1)
            matches = min(options, key=lambda m: cost[spare + m - 1] * (1 + VERIFY_COST / m))
            odd = np.bincount((keys[lo:hi] % np.uint64(64 * len(SKETCH))).astype(int), minlength=64 * len(SKETCH)) & 1
            rows.append((int(docs_[lo]), n, keys[lo:hi].view(np.int64), spare + matches, matches,
                         *np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()))
        types = (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int32(), pa.int32(), *[pa.int64()] * len(SKETCH))
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                    names=["doc_id", "n", "tokens", "prefix", "matches", *SKETCH])

    return (source.mapInArrow(deal if "text" in source.columns else deal_sets, _PACKED)
            .groupBy("bucket").applyInArrow(count_holders, _PACKED)
            .groupBy("bucket").applyInArrow(
                choose_prefixes, ", ".join(["doc_id long, n int, tokens array<long>, prefix int, matches int",
                                            *(f"{c} long" for c in SKETCH)])))


_names = ["bucket", "docs", "sizes", "counts", "keys", "held"]


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("t_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("t_b"))
    common = F.size(F.array_intersect("t_a", "t_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def _candidates(left: DataFrame, right: DataFrame, percent: int, *more) -> DataFrame:
    """Pairs that share enough prefix tokens and whose sizes allow the similarity.

    A pair may come up as (x, y) by one token and as (y, x) by another; both count together.
    """
    left = left.select("token", *(F.col(c).alias(f"{c}_a") for c in left.columns if c != "token"))
    right = right.select("token", *(F.col(c).alias(f"{c}_b") for c in right.columns if c != "token"))
    # A similar pair has at least so many common tokens, so its first few lie early in both sets.
    common = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent) - F.lit(1e-9))
    early = common - F.least("matches_a", "matches_b")
    # Tokens that just one of both has: those that nobody shares, and at least one for each different bit.
    different = (F.col("n_a") - F.col("shared_a") + F.col("n_b") - F.col("shared_b")
                 + sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in SKETCH))
    joined = left.join(right, "token").where(
        (F.col("doc_a") != F.col("doc_b"))
        & (F.col("shared_a") - F.col("place_a") > early) & (F.col("shared_b") - F.col("place_b") > early)
        & (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        & (different <= (F.col("n_a") + F.col("n_b")) * (100 - percent) / (100 + percent) + 1e-9))
    for condition in more:
        joined = joined.where(condition)
    return (joined.groupBy(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b"))
            .agg(F.count("*").alias("common"), F.first(F.least("matches_a", "matches_b")).alias("matches"))
            .where("common >= matches").select("a", "b"))


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Every linked document with its component: columns node and component.

    Two documents link when the common part of their shingle sets is at least
    ``percent`` per cent of the union; a component is named by its smallest
    doc_id. Documents without links, words or text have no row. Rows that repeat
    a doc_id must repeat its text. Links between equal sets are not expanded.
    """
    source = documents(docs).where("doc_id IS NOT NULL")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = 1 << max(4, (int(size) // BUCKET_BYTES).bit_length())
    found = stored(shared_prefixes(source, n_buckets, width, percent), "shared_prefixes")
    # Equal sets: all their tokens are shared, so equal arrays of full length.
    keyed = found.withColumn("same", F.when(F.size("tokens") == F.col("n"), F.sha2(
        F.array_join(F.array_sort("tokens"), ",").cast("binary"), 256)).otherwise(F.col("doc_id").cast("string")))
    members = stored(keyed.select("doc_id", "same"), "members")
    first = members.groupBy("same").agg(F.min("doc_id").alias("first"))
    copies = members.join(first, "same").where("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    # Holders are counted anew, now that copies no longer make a token look shared.
    distinct = found.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    sets = stored(shared_prefixes(distinct.dropDuplicates(["doc_id"]), n_buckets, width, percent), "sets")
    holders = stored(sets.select(
        F.posexplode(F.slice("tokens", F.lit(1), F.col("prefix"))).alias("place", "token"), F.col("doc_id").alias("doc"),
        "n", F.size("tokens").alias("shared"), "matches", *SKETCH), "holders")
    central = F.struct(F.col("shared") / F.col("n"), F.col("n"), -F.col("doc"))
    hub = stored(holders.groupBy("token").agg(F.max_by("doc", central).alias("hub"), F.count("*").alias("held"))
                 .where("held > 1").drop("held"), "hubs")
    central = holders.join(hub, "token").where("doc <> hub").select(
        F.least("doc", "hub").alias("a"), F.greatest("doc", "hub").alias("b")).distinct()
    links = stored(_verified(central, sets, percent), "links")
    known = connected_components(links)
    placed = stored(holders.join(known.withColumnRenamed("node", "doc"), "doc", "left")
                    .withColumn("component", F.coalesce("component", "doc")), "placed")
    center = placed.join(hub, "token").where("doc = hub").select("token", F.col("component").alias("center"))
    placed = placed.join(center, "token").withColumn("apart", F.col("component") != F.col("center"))
    late = _verified(_candidates(
        placed.where("apart"), placed, percent, F.col("component_a") != F.col("component_b"),
        ~F.col("apart_b") | (F.col("doc_a") < F.col("doc_b"))), sets, percent)
    return connected_components(links.union(late).union(copies))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its set size and the component of documents it is linked with."""
    docs = table(spark, folder, "documents")
    found = similar_documents(docs).withColumnRenamed("node", "doc_id")
    return (shingle_counts(docs).join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))

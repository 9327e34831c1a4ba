"""Packs tokenized documents into as few fixed-length training sequences as it can.

The documents are tokenized once, where they are read. Only the pieces' lengths
then move: groups of a few thousand pieces are packed side by side, and the
pieces of sequences that stayed underfull are dealt into fewer groups and packed
again. In a group, best fit gives a first packing. A local search then empties
its emptiest sequences: it moves a piece out, or exchanges one piece or two for
a smaller one elsewhere. Each step raises the sum of squared fills.
"""

from __future__ import annotations

import re
import sys
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketbars.llm.common import documents, stored, table, tokenizer_path

CAPACITY = 2048
END_OF_TEXT = 0
GROUP_PIECES = 4096
CACHED_WORDS = 100_000

END_MARK = "<|endoftext|>"  # the one token that has an id of its own beside the learnt ones

_ADJACENT_SPACE = re.compile(r"\s\s")


class _Words(dict):
    """Token ids of words as little-endian bytes; a word begins with the space before it.

    A single space between two other characters always begins a new token in
    this family of vocabularies, so a text's ids are those of its words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.encode = _encoder(path)

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        if _ADJACENT_SPACE.search(text) or text[-1:].isspace() or END_MARK in text:
            return self.encode(text)
        first, *rest = text.split(" ")
        return (self.encode(first) if first else b"") + b"".join(map(self.__getitem__, rest))


def _encoder(path: str):
    """A function from text to packed token ids, for a tokenizer file of either library."""
    if path.endswith(".tiktoken"):
        import base64

        import tiktoken

        pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                   r"|\s+(?!\S)|\s+")
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks,
                                     special_tokens={END_MARK: len(ranks)})

        def encode(text):
            return encoding.encode(text, allowed_special="all") if END_MARK in text else encoding.encode_ordinary(text)
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)

        def encode(text):
            return tokenizer.encode(text, add_special_tokens=False).ids

    def packed(text):
        ids = array("I", encode(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    return packed


@lru_cache(maxsize=1)
def _words(path: str) -> _Words:
    return _Words(path)


PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType())])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 end_of_text: int = END_OF_TEXT) -> DataFrame:
    """The pieces of every document: doc_id, piece, start, length and ids.

    A document is its text's token ids and one closing ``end_of_text``; ``ids``
    holds them as little-endian unsigned 32-bit integers. Only documents longer
    than ``capacity`` are cut: into pieces of that length, of which the first
    takes the remainder. A null or empty text gives one piece of one token.
    Repeated rows give repeated pieces.
    """
    close = np.array([end_of_text], "<u4").tobytes()

    def tokenize(batches):
        words = _words(tokenizer)
        for batch in batches:
            rows, size = ([], [], [], [], []), 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.text(text.as_py()) + close
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    for column, value in zip(rows, (doc_id, piece, start, end - start,
                                                    ids[4 * start:4 * end]), strict=True):
                        column.append(value)
                size += len(ids)
                if size > 16 << 20:
                    yield _record_batch(rows)
                    rows, size = ([], [], [], [], []), 0
            if rows[0]:
                yield _record_batch(rows)
        words.clear()  # the worker goes on to other work

    return documents(docs).mapInArrow(tokenize, PIECES)


def _record_batch(rows) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, types, strict=True)],
                                      names=PIECES.names)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for every size: the fullest one that has room, largest sizes first."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n_bins = 0, 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, n_bins = capacity, n_bins, n_bins + 1
        bins[i] = at
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def empty_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int, patience: int = 6) -> np.ndarray:
    """Local search: empty the emptiest bins into the room that the others have left.

    It ends when that room could not take the emptiest bin's content, or after
    ``patience`` bins in a row could not be emptied; those keep their content.
    """
    bins, kept = bins.copy(), set()
    fill = np.bincount(bins, sizes).astype(np.int64)
    while len(kept) < patience:
        underfull = np.flatnonzero((fill > 0) & (fill < capacity))
        left = [b for b in underfull.tolist() if b not in kept]
        if not left:
            break
        victim = min(left, key=fill.__getitem__)
        if (capacity - fill[underfull]).sum() - (capacity - fill[victim]) < fill[victim]:
            break
        trial, filled = bins.copy(), fill.copy()
        if _drain(victim, sizes, trial, filled, capacity):
            bins, fill = trial, filled
            kept.clear()
        else:
            kept.add(victim)
    return bins


def _drain(victim: int, sizes, bins, fill, capacity) -> bool:
    """Move tokens out of one bin, each time as many as an exchange can; True once it is empty."""
    open_bin = (fill > 0) & (fill < capacity)
    open_bin[victim] = False
    hosts = np.flatnonzero(open_bin[bins])
    while fill[victim] > 0:
        own = np.flatnonzero(bins == victim)
        room = capacity - fill
        targets = np.flatnonzero(open_bin & (room > 0))
        if not len(targets):
            return False
        # Move one piece to where it leaves the least room.
        size = int(sizes[own].max())
        fits = targets[room[targets] >= size]
        if len(fits):
            to = fits[np.argmin(room[fits])]
            item = own[np.argmax(sizes[own])]
            bins[item] = to
            fill[to] += size
            fill[victim] -= size
            hosts = np.append(hosts, item)
            continue
        # Else exchange one piece, or two, for a smaller one elsewhere.
        best, chosen = 0, None
        own = own[np.argsort(-sizes[own], kind="stable")][:12]
        offers = [(i,) for i in own] + [(i, j) for k, i in enumerate(own) for j in own[k + 1:]]
        for offer in offers:
            gain = int(sizes[list(offer)].sum()) - sizes[hosts]
            gain = np.where(gain <= room[bins[hosts]], gain, 0)
            if len(gain) and gain.max() > best:
                best, chosen = int(gain.max()), (offer, int(hosts[np.argmax(gain)]))
        if not chosen:
            small = own[-1]
            fits = targets[room[targets] >= sizes[small]]
            if not len(fits):
                return False
            to = fits[np.argmin(room[fits])]
            bins[small] = to
            fill[to] += sizes[small]
            fill[victim] -= sizes[small]
            hosts = np.append(hosts, small)
            continue
        offer, out = chosen
        to = bins[out]
        bins[list(offer)] = to
        bins[out] = victim
        fill[to] += best
        fill[victim] -= best
        hosts = np.append(hosts[hosts != out], offer)
    return True


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
         rounds: int = 3) -> DataFrame:
    """Place every row of ``pieces`` by its ``length``, from 1 to ``capacity``, in a sequence.

    Adds sequence_id and offset (existing columns of these names are replaced);
    other columns stay. The rows of a sequence lie side by side from offset 0.
    Equal or repeated rows are separate pieces. An empty table gives an empty one.
    """
    rest = pieces.drop("sequence_id", "offset")
    columns = rest.columns
    rest = stored(rest.withColumn("_slot", F.monotonically_increasing_id()), "packing")
    schema = T.StructType(rest.schema.fields + [
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("_full", T.BooleanType())])
    done, base = [], 0
    for turn in range(rounds):
        n = rest.count()
        n_groups = -(-n // group_pieces) or 1
        placed = stored(
            rest.withColumn("_group", F.pmod(F.xxhash64("_slot", F.lit(turn)), F.lit(n_groups)))
            .groupBy("_group").applyInArrow(_group_packer(schema, capacity, base), schema),
            "packed")
        base += n_groups
        if n_groups == 1 or turn == rounds - 1:
            done.append(placed)
            break
        done.append(placed.where("_full"))
        rest = placed.where("NOT _full").select(*columns, "_slot")
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    return packed.select(*columns, "sequence_id", "offset")


def _group_packer(schema, capacity, base):
    names = [f.name for f in schema.fields]

    def pack_group(key, group):
        order = np.argsort(group["_slot"].to_numpy())
        group = group.take(pa.array(order))
        sizes = group["length"].to_numpy().astype(np.int64)
        bins = empty_bins(sizes, best_fit(sizes, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        bins, sizes = bins[order], sizes[order]
        before = np.cumsum(sizes) - sizes
        first = np.searchsorted(bins, bins)
        offset = before - before[first]
        full = np.bincount(bins, sizes)[bins] == capacity
        sequence = ((base + key[0].as_py()) << 24) + bins
        group = group.drop_columns(["_group"]).take(pa.array(order))
        for name, values in (("sequence_id", sequence), ("offset", offset), ("_full", full)):
            group = group.append_column(name, pa.array(values))
        return group.select(names)

    return pack_group


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces, their place in the packed sequences and a checksum of their ids."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_path())
    return pack(pieces.select("doc_id", "piece", "start", "length",
                              F.crc32("ids").alias("ids_crc32")))

"""Finds stretches of text that repeat themselves over and over, and keeps each once.

A run is a stretch of words with period q: words q apart are equal, at least two
periods fit in, and it can't be extended. Every run holds a Lyndon root, the least
rotation of its period, which is the longest Lyndon word from its place on by one
of the two orders of words. So each word gives two candidates. How far one extends
to both sides follows from the longest common extension (LCE) of two places: the
depth at which their leaves part in a suffix tree of the text, or of its reversal.

Both trees are only built over stretches of words that occur in repeated word
sequences, as every run does; most texts have none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import documents, mix, slices, text_bytes
from marketbars.llm.hashing import TextHashes

LEAST_WORDS = 12
SLICE_BYTES = 2 << 20


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of positive numbers, with constant-time LCE.

    An Euler tour visits the leaves in order. Where two leaves part is the
    shallowest point of the tour between them, found by a table of minima.
    """

    def __init__(self, symbols: list[int]):
        self.text = [*symbols, 0]  # the closing 0 is less than all others and ends every suffix in a leaf
        self._build()
        self.order, depth = self.tour()
        self.rank = np.empty(len(depth), np.int64)
        self.rank[self.order] = np.arange(len(depth))
        self.minima = [np.array(depth, np.int32)]
        while (step := 1 << (len(self.minima) - 1)) * 2 <= len(depth):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def _build(self):
        text, endless = self.text, len(self.text) + 1
        begin, length, link, below = [0], [0], [0], [{}]  # below a leaf: the number of its suffix
        self.begin, self.length, self.below = begin, length, below
        node = depth = leaves = 0  # the active point lies `depth` symbols below `node`
        for i, symbol in enumerate(text):
            depth += 1
            unlinked = 0
            while depth:
                start = text[i - depth + 1]
                child = below[node].get(start)
                while child and depth > length[child]:
                    depth -= length[child]
                    node, start = child, text[i - depth + 1]
                    child = below[node].get(start)
                if child:
                    place = begin[child] + depth - 1
                    if text[place] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = len(begin)
                    begin.append(begin[child])
                    length.append(depth - 1)
                    link.append(0)
                    below.append({text[place]: child})
                    below[node][start] = parent
                    begin[child] = place
                    if length[child] < endless:
                        length[child] -= depth - 1
                    if unlinked:
                        link[unlinked] = parent
                    unlinked = parent
                else:
                    parent = node
                    if unlinked:
                        link[unlinked] = node
                    unlinked = 0
                below[parent][symbol] = len(begin)
                begin.append(i)
                length.append(endless)
                link.append(0)
                below.append(leaves)
                leaves += 1
                if node:
                    node = link[node]
                else:
                    depth -= 1

    def tour(self, reverse: bool = False) -> tuple[list[int], list[int]]:
        """The suffixes from the least on, and how deep each parts from the one before it.

        With ``reverse``, by the reversed order of symbols; the closing 0 stays the least.
        """
        below, length = self.below, self.length
        order, depths, least = [], [], 0
        rest = [(0, 0)]
        while rest:
            node, above = rest.pop()
            if above < least:
                least = above
            inner = below[node]
            if type(inner) is int:
                order.append(inner)
                depths.append(least)
                least = len(self.text)
            else:
                above += length[node]
                # The last one pushed is visited first.
                symbols = sorted(inner, reverse=not reverse)
                if reverse and symbols[0] == 0:
                    symbols.append(symbols.pop(0))
                for symbol in symbols:
                    rest.append((inner[symbol], above))
        return order, depths

    def lce(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols from each two different places on."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out


def lyndon_ends(order: list[int]) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next lesser suffix."""
    rank = [0] * len(order)
    for i, suffix in enumerate(order):
        rank[suffix] = i
    ends, waiting = [len(order) - 1] * len(order), []
    for place, own in enumerate(rank):
        while waiting and rank[waiting[-1]] > own:
            ends[waiting.pop()] = place
        waiting.append(place)
    return np.array(ends[:-1], np.int64)


def runs_of(symbols: list[int], least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of at least ``least`` symbols and two periods: rows of start, length and period.

    They stand by start, then period, which is the smallest one of the run.
    """
    n = len(symbols)
    tree, mirrored = SuffixTree(symbols), SuffixTree(symbols[::-1])
    place = np.tile(np.arange(n), 2)
    end = np.concatenate([lyndon_ends(tree.order), lyndon_ends(tree.tour(reverse=True)[0])])
    period = end - place
    fits = (end < n) & (2 * period <= n)
    place, end, period = place[fits], end[fits], period[fits]
    after = tree.lce(place, end)
    before = np.zeros(len(place), np.int64)
    inner = place > 0
    before[inner] = mirrored.lce(n - place[inner], n - end[inner])
    found = np.column_stack([place - before, before + period + after, period])
    found = found[found[:, 1] >= np.maximum(least, 2 * period)]
    found = np.unique(found[:, [0, 2, 1]], axis=0)
    return found[:, [0, 2, 1]]


def repeating_stretches(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS):
    """Stretches (text, first word, end word) that can hold runs, of texts given as word hashes.

    A run of ``least`` words and two periods repeats each sequence of ``least // 2``
    words one period later, and these sequences cover it. Words outside such repeats
    are cut out, then repeats are looked for within the stretches that are left.
    """
    size, n = max(1, least // 2), len(words)
    if n < least:
        return []
    gram = words[:n - size + 1].copy()
    for k in range(1, size):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + words[k:n - size + 1 + k]
    starts, ends = bounds[:-1], bounds[1:]
    while True:
        wide = ends - starts >= least
        starts, ends = starts[wide], ends[wide]
        if not len(starts):
            return []
        counts = ends - starts - size + 1
        stretch = np.repeat(np.arange(len(starts)), counts)
        at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        key = mix(gram[at] + mix(stretch.astype(np.uint64) + np.uint64(1)))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        # Words covered by repeats: marks at their beginnings and ends, added up.
        marks = np.bincount(at[again], minlength=n + 1) - np.bincount(at[again] + size, minlength=n + 1)
        covered = np.zeros(n + 2, bool)
        covered[1:] = np.cumsum(marks) > 0
        edge = covered[1:] != covered[:-1]
        edge[bounds[bounds < n]] |= covered[1:][bounds[bounds < n]] & covered[:-1][bounds[bounds < n]]
        new_starts = np.flatnonzero(edge & covered[1:])
        new_ends = np.flatnonzero(edge & covered[:-1])
        if len(new_starts) == len(starts) and (new_ends - new_starts).sum() == (ends - starts).sum():
            text = np.searchsorted(bounds, starts, "right") - 1
            return list(zip(text.tolist(), (starts - bounds[text]).tolist(), (ends - bounds[text]).tolist(), strict=True))
        starts, ends = new_starts, new_ends


def _runs_and_rest(words: list[bytes], stretches, least: int) -> tuple[list[tuple], bytes]:
    """The runs of a text, and its words without those after the first period of a run."""
    found, dropped = [], np.zeros(len(words) + 1, np.int64)
    for first, end in stretches:
        known: dict[bytes, int] = {}
        symbols = [known.setdefault(word, len(known) + 1) for word in words[first:end]]
        for start, length, period in runs_of(symbols, least).tolist():
            found.append((first + start, length, period))
            dropped[first + start + period] += 1
            dropped[first + start + length] -= 1
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()
    return found, b" ".join([words[i] for i in kept])


def without_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """doc_id, n_words, runs and text of every document: each run is cut down to its first period.

    ``runs`` holds start (number of the first word, from 0), length and period in
    words, by start and then period. Words are what ASCII white space separates; in
    ``text`` one space stands between them. A null text counts as empty, and
    repeated rows give repeated results.
    """
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def search(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for start, end in slices(offsets, SLICE_BYTES):
                own = offsets[start:end + 1] - offsets[start]
                part = data[offsets[start]:offsets[end]]
                with np.errstate(over="ignore"):
                    hashes, bounds = TextHashes(part, own, lower=False).words()
                    by_text: dict[int, list] = {}
                    for text, first, last in repeating_stretches(hashes, bounds, least):
                        by_text.setdefault(text, []).append((first, last))
                runs, texts, raw = [], [], part.tobytes()
                for i, (a, b) in enumerate(zip(own[:-1].tolist(), own[1:].tolist(), strict=True)):
                    words = raw[a:b].split()
                    found, text = _runs_and_rest(words, by_text[i], least) if i in by_text else ([], b" ".join(words))
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                    texts.append(text.decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(runs, kind), pa.array(texts, pa.string())], names=["doc_id", "n_words", "runs", "text"])

    return documents(docs).mapInArrow(
        search, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one, and digests of all runs and of the text left.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

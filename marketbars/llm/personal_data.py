"""Finds personal data in texts: fixed patterns, completed by a skip-chain random field.

The patterns give sure spans. The field labels the other words that could belong
to personal data, those with a digit or an at sign. Neighbouring words share a
potential, and so do words of one document that repeat each other up to
punctuation, or end in the same nine digits, however far apart. Loopy message
passing makes their labels agree: a number that the patterns find once is then
also found where it is written differently.

The field learns from the patterns' spans with their labels hidden. Each is written
twice more without its usual punctuation: once as it is, and once with other letters
and digits, which is no personal data. Only the link to the span tells them apart.
"""

from __future__ import annotations

import re
from string import ascii_lowercase
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm.common import documents, table

KINDS = ("email", "ip", "card", "phone")
N_FEATURES = 1 << 12
SAMPLE_ROWS = 4000
CERTAIN = 0.6

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
# Up to six groups of digits with single spaces between them count as one word.
_WORD = re.compile(r"(?<!\S)(?:[+(]*+[0-9][0-9()./-]*+(?: [(]?[0-9][0-9()./-]*+){1,5}(?=[,;:!?]?(?!\S))"
                   r"|[^\s0-9@]*+[0-9@]\S*)")
_OTHER = re.compile(r"[^0-9a-z@]+")
_JOINERS = ("-", "/", "_", "")
_CHANGED = str.maketrans("0123456789" + ascii_lowercase, "3456789012" + ascii_lowercase[3:] + ascii_lowercase[:3])


def _emails(text):
    """Leftmost matches, found from their at signs: a long word is read once."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield start, end
        at = text.find("@", match.end() if match else at + 1)


def _luhn(digits: str) -> bool:
    twice = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in twice)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """The sure spans (kind number, start, end), by kind and start, in code points."""
    if not _ANY.search(text):
        return []
    spans = [(0, start, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            spans.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                spans.append((3, *match.span()))
    return spans


def _key(word: str) -> str:
    """What equal or similar words have in common; empty for words too short to tell."""
    digits = re.sub(r"[^0-9]+", "", word)
    if len(digits) >= 9 and "@" not in word:
        return digits[-9:]
    key = _OTHER.sub(".", word).strip(".")
    return key if len(key) > 3 else ""


class Words:
    """The pattern spans of one text and its other words that may be personal data, as nodes of the field.

    ``label`` is 0 for the other words. ``same`` is the node before that has the same key.
    """

    def __init__(self, text: str, spans):
        found = []
        for start, end, kind in sorted((s, e, k) for k, s, e in spans):
            if found and start < found[-1][1]:
                found[-1] = (found[-1][0], max(end, found[-1][1]), found[-1][2])
            else:
                found.append((start, end, kind + 1))
        nodes, at = list(found), 0
        for start, end, _ in [*found, (len(text), None, 0)]:
            # A word that runs into a span belongs to it.
            nodes += [(*m.span(), 0) for m in _WORD.finditer(text, at, start) if m.end() < start or end is None]
            at = end
        nodes.sort()
        n = len(nodes)
        self.spans = [(start, end) for start, end, _ in nodes]
        self.label = np.array([label for _, _, label in nodes], np.int8)
        self.feature = np.zeros((n, 3), np.int32)
        self.near, self.same = np.full(n, -1, np.int32), np.full(n, -1, np.int32)
        last: dict[str, int] = {}
        for i, (start, end) in enumerate(self.spans):
            word = text[start:end].lower()
            shape = re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "9", word))
            brief = re.sub(r"(.)\1+", r"\1", shape)
            for k, name in enumerate((shape, "~" + brief, f"#{shape.count('9')}")):
                self.feature[i, k] = crc32(name.encode("utf-8", "replace")) % N_FEATURES
            if i and start - self.spans[i - 1][1] <= 1:
                self.near[i] = i - 1
            if key := _key(word):
                self.same[i] = last.get(key, -1)
                last[key] = i


def training_words(text: str) -> tuple[Words, np.ndarray]:
    """The nodes of a text with every pattern span written twice more, and which of them to learn from.

    Those are the rewritten spans, labelled as the patterns label the original, their
    changed copies, and the words that share no key with a span. Spans themselves are always
    known, and what a word that repeats one really is, the patterns can't say.
    """
    spans = pattern_spans(text)
    known = {_key(text[start:end].lower()) for _, start, end in spans}
    whole, rewritten = text, []
    for i, (kind, start, end) in enumerate(spans):
        # Without any punctuation only long numbers keep their key.
        joiner = _JOINERS[(start + i) % (4 if KINDS[kind] in ("card", "phone") else 3)]
        word = re.sub(r"[^0-9A-Za-z@]+", joiner, text[start:end]).strip("-/_")
        rewritten.append((kind, len(whole) + 2, len(whole) + 2 + len(word)))
        # Two line ends keep them from being neighbours.
        whole += f"\n\n{word}\n\n{word.lower().translate(_CHANGED)}"
    words = Words(whole, spans + rewritten)
    learn = [start >= len(text) if label else _key(whole[start:end].lower()) not in known
             for (start, end), label in zip(words.spans, words.label, strict=True)]
    return words, np.array(learn, bool)


class SkipChainField:
    """Weights of labels by feature and by neighbouring label, and of the agreement of repeated words."""

    def __init__(self):
        n = len(KINDS) + 1
        self.own, self.near, self.same = np.zeros((N_FEATURES, n)), np.zeros((n, n)), np.zeros((n, n))

    def fit(self, feature, near, same, label, learn, turns=400, rate=0.3, shrink=1e-3):
        """Maximise the pseudo-likelihood of the words to ``learn``: each one's label given those around it."""
        n = learn.sum()
        if not n:
            self.own[:, 0] = 1
            return self
        one = np.eye(self.near.shape[0])[label]
        links = [(self.near, *_ends(near)), (self.same, *_ends(same))]
        state = [np.full(w.shape, 1e-6) for w in (self.own, self.near, self.same)]
        for _ in range(turns):
            score = self.own[feature].sum(1)
            for weight, a, b in links:
                np.add.at(score, b, one[a] @ weight)
                np.add.at(score, a, one[b] @ weight.T)
            slope = (one - _softmax(score)) * learn[:, None] / n
            grads = [np.zeros(self.own.shape)]
            np.add.at(grads[0], feature, slope[:, None, :])
            grads += [one[a].T @ slope[b] + slope[a].T @ one[b] for _, a, b in links]
            # All kinds share one weight of agreement, so rare kinds profit from common ones.
            grads[2] = np.eye(len(grads[2])) * np.trace(grads[2])
            for weight, grad, seen in zip((self.own, self.near, self.same), grads, state, strict=True):
                grad = grad - shrink * weight / n
                seen += grad**2
                weight += rate * grad / np.sqrt(seen)
        return self

    def marginals(self, feature, near, same, known, turns=8):
        """The likelihood of every label of every word; ``known`` labels (above 0) are given."""
        own = self.own[feature].sum(1)
        own[known > 0] = np.where(np.eye(own.shape[1])[known[known > 0]] > 0, 0, -50)
        edges = [(self.near, *_ends(near)), (self.same, *_ends(same))]
        source = np.concatenate([x for _, a, b in edges for x in (a, b)])
        target = np.concatenate([x for _, a, b in edges for x in (b, a)])
        weight = np.concatenate([np.broadcast_to(w, (len(a), *w.shape)) for e, a, _ in edges for w in (e, e.T)])
        half = [len(a) for _, a, _ in edges]
        back = np.concatenate([np.arange(half[0]) + half[0], np.arange(half[0]),
                               np.arange(half[1]) + 2 * half[0] + half[1], np.arange(half[1]) + 2 * half[0]])
        message = np.zeros((len(source), own.shape[1]))
        for _ in range(turns if len(source) else 0):
            belief = own.copy()
            np.add.at(belief, target, message)
            cavity = belief[source] - message[back]
            new = np.logaddexp.reduce(cavity[:, :, None] + weight, axis=1)
            message = 0.5 * message + 0.5 * (new - new.max(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, message)
        return _softmax(belief)


def _ends(link):
    at = np.flatnonzero(link >= 0)
    return link[at], at


def _softmax(score):
    score = np.exp(score - score.max(1, keepdims=True))
    return score / score.sum(1, keepdims=True)


def _joined(words: list[Words]):
    """The nodes of several texts as one field without links between them."""
    before = np.cumsum([0] + [len(w.spans) for w in words])
    shift = [np.where(link >= 0, link + base, -1) for name in ("near", "same")
             for link, base in ((getattr(w, name), b) for w, b in zip(words, before, strict=False))]
    feature = np.concatenate([np.zeros((0, 3), np.int32), *(w.feature for w in words)])
    empty = np.zeros(0, int)
    return (feature, np.concatenate([empty, *shift[:len(words)]]), np.concatenate([empty, *shift[len(words):]]),
            np.concatenate([np.zeros(0, np.int8), *(w.label for w in words)]), before)


def fit_field(docs: DataFrame, rows: int = SAMPLE_ROWS) -> SkipChainField:
    """Learn from the patterns' spans in at most ``rows`` documents, chosen by a hash of their id."""
    chosen = (documents(docs).where(F.col("text").rlike("[0-9@]")).select("doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).distinct())

    def nodes(batches):
        for batch in batches:
            words = [training_words(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(
                pa.array([getattr(w, name).tobytes() for w, _ in words], pa.binary())
                for name in ("feature", "near", "same", "label")), pa.array([x.tobytes() for _, x in words], pa.binary())],
                names=["doc_id", "feature", "near", "same", "label", "learn"])

    got = (documents(docs).join(F.broadcast(chosen), "doc_id")
           .mapInArrow(nodes, "doc_id long, feature binary, near binary, same binary, label binary, learn binary").toArrow())
    words, learn = [], [np.zeros(0, bool)]
    for row in got.sort_by("doc_id").drop_columns(["doc_id"]).to_pylist():
        word = Words("", [])
        word.feature = np.frombuffer(row["feature"], np.int32).reshape(-1, 3)
        word.near, word.same = np.frombuffer(row["near"], np.int32), np.frombuffer(row["same"], np.int32)
        word.label = np.frombuffer(row["label"], np.int8)
        word.spans = [None] * len(word.label)
        words.append(word)
        learn.append(np.frombuffer(row["learn"], bool))
    return SkipChainField().fit(*_joined(words)[:4], np.concatenate(learn))


def personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """doc_id, base and spans: the patterns' spans and all spans of every document.

    A span is a struct of kind, start and end in code points, the end exclusive;
    they are ordered by kind and start. The field only adds spans that touch none
    of the patterns'. Null and empty texts have none. Repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches):
        for batch in batches:
            texts = batch.column(1)
            base = [pattern_spans(text.as_py()) for text in texts]
            every = [list(spans) for spans in base]
            rows = [i for i, text in enumerate(texts) if _ANY.search(text.as_py())]
            words = [Words(texts[i].as_py(), base[i]) for i in rows]
            *field_, before = _joined(words)
            if len(field_[0]):
                chance = shared.value.marginals(*field_)
                label = np.where(chance.max(1) >= CERTAIN, chance.argmax(1), 0)
                label[field_[3] > 0] = 0
                for i, word, start in zip(rows, words, before, strict=False):
                    every[i] += _runs(word, label[start:start + len(word.spans)])
            named = [[[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(spans)] for spans in x]
                     for x in (base, every)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, span) for x in named)],
                                             names=["doc_id", "base", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    return documents(docs).mapInArrow(find, f"doc_id long, base {kind}, spans {kind}")


def _runs(word: Words, label):
    """Neighbouring words of one label make one span."""
    found = []
    for i in np.flatnonzero(label):
        start, end = word.spans[i]
        if found and word.near[i] >= 0 and found[-1][0] == label[i] - 1 and found[-1][2] == word.spans[i - 1][1]:
            found[-1] = (found[-1][0], found[-1][1], end)
        else:
            found.append((int(label[i]) - 1, start, end))
    return found


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the patterns' spans of every document, their digest, and all spans as text."""
    docs = table(spark, folder, "documents")
    found = personal_data(docs, fit_field(docs))

    def joined(column):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))

"""Periodic runs against a search of every period from its definition."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm import periodic_runs


def plain_runs(words, least):
    """Every stretch that no neighbour extends, with its smallest period."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, 2 * period) and not any(
                    words[start:start + length - p] == words[start + p:start + length] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_text(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=60), st.integers(2, 12))
def test_runs_equal_the_plain_search(symbols, least):
    assert [tuple(r) for r in periodic_runs.runs_of(symbols, least).tolist()] == plain_runs(symbols, least)


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(5)
    made = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "a b c d e f g " * 2, "no repeats in this text at all"]
    for _ in range(120):
        words = [choose.choice("abcdefgh") * choose.randint(1, 2) for _ in range(choose.randint(1, 80))]
        at, period = choose.randrange(len(words)), choose.randint(1, 15)
        again = words[at:at + period] * choose.randint(1, 5)
        made.append(choose.choice([" ", "\n", " \r\n"]).join(words[:at] + again + words[at:]))
    return made + made[5:7]


def test_documents_equal_the_plain_search(spark, texts):
    docs = spark.createDataFrame([(i % 125, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periodic_runs.without_periodic_runs(docs).collect()
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words, 12)
        want.append((i % 125, len(words), runs, plain_text(words, runs)))
    assert sorted((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got) == sorted(want)
    assert sum(bool(w[2]) for w in want) > 50


def test_neighbouring_texts_and_long_ones(spark):
    # Equal neighbours are no run across documents; a text of 400,000 words is one run.
    docs = spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f g h"), (3, "x y z w " * 100_000)],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in periodic_runs.run_digests(periodic_runs.without_periodic_runs(docs)).collect()}
    assert got[1].n_runs == got[2].n_runs == 0 and got[1].start is None
    assert got[3][1:6] == (1, 0, 400_000, 4, 100_000_000)
    assert periodic_runs.run_digests(periodic_runs.without_periodic_runs(docs.where("false"))).count() == 0

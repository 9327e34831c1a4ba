"""Every document operator against a plain version of its result, on rows that include odd ones."""

import hashlib
import os
import re
from itertools import combinations

import numpy as np
import pytest
from texts import prose

import corpus_pipeline
from marketbars.llm import (
    decontamination, jaccard_join, language, packing, personal_data, quality, repeated_text,
    toxicity,
)
from marketbars.llm.common import held_out, tokenizer_path


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def components(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_packing_round_trip(odd_docs, no_docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer_path()), "byte_bpe_50k.json"))
    placed = packing.pack(packing.token_pieces(odd_docs, tokenizer_path())).collect()
    for doc_id, text in texts(odd_docs).items():
        pieces = sorted((r for r in placed if r.doc_id == doc_id), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert all(r.length == 2048 for r in pieces[1:])
    for sequence in {r.sequence_id for r in placed}:
        at = 0
        for r in sorted((r for r in placed if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert packing.pack(packing.token_pieces(no_docs, tokenizer_path())).count() == 0


def test_marks_in_texts_have_their_own_id(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(tokenizer_path()), "byte_bpe_50k.json"))
    marked = ["<|endoftext|>", "one <|endoftext|> two<|endoftext|>\n", "a<|endoftext|><|endoftext|> b", "<|endoftext"]
    docs = spark.createDataFrame(list(enumerate(marked)), "doc_id long, text string")
    for r in packing.token_pieces(docs, tokenizer_path()).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == [*tokenizer.encode(marked[r.doc_id], add_special_tokens=False).ids, 0]


def test_pipeline_stages(spark, small, odd_docs, no_docs):
    # Each stage takes odd rows and columns whose names occur inside, and keeps the columns.
    docs = odd_docs.selectExpr("*", "1 AS places", "2 AS row", "3 AS key", "4 AS hash", "5 AS a", "6 AS token")
    texts_before = texts(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns, name
        assert {1, 2, 3, 7, 9, 11} <= {r.doc_id for r in kept.collect()}, name
        assert stage(spark, docs.where("false"), small).count() == 0, name
    packed = {r.doc_id for r in corpus_pipeline.run(spark, small).select("doc_id").distinct().collect()}
    every = {r.doc_id for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id").collect()}
    assert packed < every and len(packed) > len(every) / 2 and texts_before[4]


def test_pipeline_result_holds_the_tokens(spark, odd_docs):
    def rows(df):
        return sorted((r.doc_id, r.piece, r.length, bytes(r.ids)) for r in df.collect())

    docs = odd_docs.union(odd_docs.where("doc_id = 7"))  # a repeated row
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert {"sequence_id", "offset"} <= set(packed.columns)
    assert rows(packed) == rows(packing.token_pieces(docs, tokenizer_path()))


def test_local_search_fills_bins():
    sizes = np.random.default_rng(0).integers(200, 1400, 600)
    first = packing.best_fit(sizes, 2048)
    better = packing.empty_bins(sizes, first, 2048)
    assert np.bincount(better, sizes).max() <= 2048
    assert len(set(better)) <= len(set(first))
    assert len(set(better)) <= -(-sizes.sum() // 2048) + 2


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_jaccard_join_equals_all_pairs(spark, odd_docs, no_docs):
    # A group of near copies of one text, each with other edits, whose links form chains.
    words = prose(9, 150).split()
    rows = [(100 + i, " ".join(f"w{i}" if (k * 7 + i * 3) % 150 < i % 9 else w for k, w in enumerate(words)))
            for i in range(40)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {i: shingles(t) for i, t in texts(docs).items()}
    linked = [(a, b) for a, b in combinations(sets, 2)
              if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = components(sets, linked)
    found = {r.node: r.component for r in jaccard_join.similar_documents(docs).collect()}
    assert {i: found.get(i, i) for i in sets} == want
    assert {r.doc_id: r.n_shingles for r in jaccard_join.shingle_counts(docs).collect()} == {
        i: len(s) for i, s in sets.items()}
    assert jaccard_join.similar_documents(no_docs).count() == 0


def test_jaccard_join_links_chains_with_several_hubs(spark):
    # Each text shares most words with the next one; the ids make different texts the hubs of their words.
    rows = [(i, " ".join(f"w{k}" for k in range(3 * at, 3 * at + 42))) for i, at in enumerate([6, 0, 1, 5, 7, 4, 3, 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.node: r.component for r in jaccard_join.similar_documents(docs, width=1).collect()}
    assert found == dict.fromkeys(range(8), 0)


def test_repeated_windows_equal_a_direct_search(odd_docs, no_docs):
    check_repeats(odd_docs)
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_passages_go_wherever_a_document_repeats_itself(spark):
    rows = []
    for i in range(0, 60, 2):
        passage = prose(700 + i, 30)[:69]
        block = f"{prose(800 + i, 20)} {passage} {prose(900 + i, 20)} "
        rows += [(i, f"{prose(1000 + i, 20)} {passage} {prose(1100 + i, 20)}"), (i + 1, block + block)]
    check_repeats(spark.createDataFrame(rows, "doc_id long, text string"))


def check_repeats(docs):
    """Compares the bytes that go with those that a search of all windows finds."""
    data = {i: t.encode() for i, t in texts(docs).items()}
    first = {}
    for i, b in sorted(data.items()):
        for p in range(len(b) - 49):
            first.setdefault(b[p:p + 50], i)
    for r in repeated_text.remove_repeats(docs).collect():
        gone = bytearray(len(data[r.doc_id]))
        for p in range(len(gone) - 49):
            if first[data[r.doc_id][p:p + 50]] < r.doc_id:
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(x for x, g in zip(data[r.doc_id], gone, strict=True) if not g)
        assert hashlib.sha256(bytes(r.kept)).digest() == hashlib.sha256(kept).digest()
        assert sum(s.end - s.start for s in r.spans) == sum(gone)


def test_leaks_with_edits(spark, odd_docs, no_docs):
    item = prose(50, 40)
    edited = item[:60] + "#" + item[61:150] + item[151:]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(
        [(200, f"{prose(51, 50)} {item.upper()} {prose(52, 50)}"), (201, f"{prose(53, 50)}\n{edited}"), (202, prose(54, 90))],
        "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    found = decontamination.leaked_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200, 1), (201, 1)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {*range(12), 202}
    assert decontamination.without_leaks(odd_docs, benchmark.where("false")).count() == 12
    assert decontamination.leaked_passages(no_docs, benchmark).count() == 0


def test_items_with_one_template_are_searched_once(spark):
    template = prose(64, 25)
    benchmark = spark.createDataFrame([(i, f"{template} {prose(5000 + i, 12)}") for i in range(50)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{template}\n" * 40), (2, prose(65, 300))], "doc_id long, text string")
    found = decontamination.leaked_passages(docs, benchmark).select("doc_id", "item_id").distinct().collect()
    assert {r.doc_id for r in found} == {1} and len(found) == 50


def test_quotes_leak_wherever_they_start(spark):
    item = prose(60, 40)
    size = 75
    docs = spark.createDataFrame(
        [(at, f"{prose(2000 + at, 20)} {item[at:at + size]} {prose(3000 + at, 20)}") for at in range(len(item) - size + 1)],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert decontamination.without_leaks(docs, benchmark).count() == 0


def test_personal_data_patterns_and_repeats(spark, odd_docs, no_docs):
    # Invented addresses and numbers.
    text = "a@b@c.example.com, 10.0.0.256 10.0.0.25 and 4111 1111 1111 1111 or +1 (555) 010-9999 a@b.co_x@d.com"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(300, text)], "doc_id long, text string"))
    found = {r.doc_id: r for r in personal_data.personal_data(docs, personal_data.fit_field(docs)).collect()}
    assert len(found) == 13
    assert [(s.kind, text[s.start:s.end]) for s in found[300].base] == [
        ("email", "b@c.example.com"), ("email", "a@b.co"), ("email", "_x@d.com"), ("ip", "10.0.0.25"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(set(r.base) <= set(r.spans) for r in found.values())
    assert personal_data.personal_data(no_docs, personal_data.SkipChainField()).count() == 0


def test_personal_data_is_found_through_its_twin(spark):
    # Invented addresses and numbers.
    def text(i):
        phone, email = f"+1 (555) {i:03}-{i * 37 % 10000:04}", f"ann.{i}@mail{i}.example.com"
        ip, card = f"10.{i % 200}.7.{i % 250}", "4111 1111 1111 1111"
        return (f"Order {i * 7919} of {i} parts, room 12. Call {phone} or write to {email} from {ip}, paid by {card}."
                f" Item {10 ** 10 + i * 31337} costs 1,{i:03} and was seen {i % 9} times.")

    learnt = spark.createDataFrame([(i, text(i)) for i in range(150)], "doc_id long, text string")
    field = personal_data.fit_field(learnt)
    twins = {"+44 20 7946 0958": "442079460958", "bob.q@site.example.org": "bob.q@site,example,org",
             "192.0.2.17": "192-0-2-17", "5500 0000 0000 0004": "5500/0000/0000/0004"}
    far = " and so on" * 50
    rows = [(n, f"{known} first.{far} Later {twin} again.") for n, (known, twin) in enumerate(twins.items())]
    rows += [(n + 10, f"Nothing first.{far} Later {twin} again.") for n, twin in enumerate(twins.values())]
    found = {r.doc_id: r for r in personal_data.personal_data(
        spark.createDataFrame(rows, "doc_id long, text string"), field).collect()}
    texts_of = dict(rows)
    for n, twin in enumerate(twins.values()):
        added = [s for s in found[n].spans if s not in found[n].base]
        assert [(s.kind, texts_of[n][s.start:s.end]) for s in added] == [(found[n].base[0].kind, twin)]
        assert not found[n + 10].spans


def test_toxic_documents_are_caught(spark):
    # Made up for the test: three of these words make a document toxic.
    bad = ["blarg", "snorfle", "grumpf", "zwack", "quibber", "drelk", "morfin", "skrant"]
    rows = []
    for i in range(900):
        words = prose(6000 + i, 60).split()
        if i % 3 == 0:
            for k in range(3):
                words[7 * k + i % 7] = bad[(i // 3 * (k + 1) + k) % len(bad)]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"))
    unseen = toxicity.grade_toxicity(docs.drop("toxic"), model).join(docs.where(held_out()).select("doc_id"), "doc_id").collect()
    assert len(unseen) > 100
    assert np.mean([r.toxic for r in unseen if r.doc_id % 3 == 0]) > 0.8
    assert np.mean([r.toxic for r in unseen if r.doc_id % 3]) < 0.02


@pytest.fixture(scope="module")
def tables(spark, medium):
    return spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")


def test_models_on_held_out_documents(spark, medium, tables, odd_docs, no_docs):
    docs, labels = tables
    label = {r.doc_id: r for r in labels.collect()}
    lang = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = [r for r in language.document_languages(spark, medium).collect() if r.held_out]
    assert np.mean([r.lang_pred == lang[r.doc_id] for r in found]) > 0.95
    found = [r for r in quality.scored_documents(spark, medium).collect() if r.held_out and r.doc_id in label]
    assert np.mean([r.predicted == label[r.doc_id].quality for r in found]) > 0.9
    model = toxicity.fit_toxicity(docs, labels)
    clean = [r for r in toxicity.grade_toxicity(docs, model).collect() if r.doc_id in label and not label[r.doc_id].toxic]
    assert np.mean([r.toxic for r in clean]) < 0.02
    assert toxicity.without_toxic(odd_docs, model).columns == odd_docs.columns
    assert toxicity.without_toxic(no_docs, model).count() == 0
    learnt = language.fit_languages(docs)
    assert {r.doc_id for r in language.identify_languages(odd_docs, learnt).collect() if r.lang == "und"} == {0, 1, 2}
    machine = quality.fit_quality(docs, labels)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd_docs, machine).collect())

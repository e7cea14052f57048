"""Tokenizing, token alignment and ranked search against the libraries and plain Python versions. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from chamberflux.llm import lexical_search, sentence_pieces, token_alignment
from chamberflux.llm.lexical_search import rank_documents
from chamberflux.llm.sentence_pieces import decode_pieces, default_model, encode_pieces
from chamberflux.llm.token_alignment import align_tokens, count_links, default_pair, link_tokens, score_links

SCHEMA = "doc_id long, text string, terms string, `a.b` int, piece_ids int, rank string"
PARTS = ["a", "b", "e", "t", "in", "the", " ", "  ", " " * 17, "\t", "\n", "é", "①", "中文", "x" * 5, "0", "\r", "Ł", "ing", " the", "\0", "<s>", "▁"]


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    made = ["".join(chance.choice(PARTS) for _ in range(chance.randint(0, 30))) for _ in range(300)]
    return [None, "", " ", "<|endoftext|> end", "x" * 40_000, "".join(chance.choice("abcdefgh") for _ in range(20_000)), *made, made[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=default_model())


def test_piece_ids_equal_those_of_the_library(docs, texts, library):
    encoded = encode_pieces(docs)
    rows = {row.doc_id: row for row in encoded.collect()}
    assert sorted(encoded.columns) == sorted(docs.columns)
    for i, text in enumerate(texts):
        assert rows[i].piece_ids == library.encode(text or "", add_bos=True, add_eos=True), text
    packed = {row.doc_id: np.frombuffer(row.piece_ids, "<u4").tolist() for row in encode_pieces(docs, packed=True).collect()}
    assert packed == {i: row.piece_ids for i, row in rows.items()}
    for source in (encoded, encode_pieces(docs, packed=True)):
        assert {r.doc_id: r.decoded for r in decode_pieces(source).collect()} == {i: library.decode(r.piece_ids) for i, r in rows.items()}


def test_any_piece_ids_are_decoded(spark, library):
    chance = random.Random(4)
    ids = [[chance.choice([0, chance.randint(3, 258), chance.randint(259, 31_999)]) for _ in range(chance.randint(0, 6))] for _ in range(2000)]
    model = sentence_pieces.load_model(default_model())
    found = model.decode(np.array([i for row in ids for i in row]), np.array([len(row) for row in ids])).to_pylist()
    assert found == [library.decode(row) for row in ids]
    nothing = decode_pieces(spark.createDataFrame([(1, None)], "doc_id long, piece_ids array<int>"))
    assert nothing.first().decoded == ""


def test_long_texts_are_encoded_in_parts(monkeypatch, texts, library):
    from chamberflux.llm import pieces

    monkeypatch.setattr(pieces, "PART_CHARACTERS", 50)
    model = sentence_pieces.SentencePieces(default_model())
    joined = " ".join(text or "" for text in texts)
    assert model.encode_texts([joined])[0].tolist() == library.encode(joined)


def plain_alignment(text, pair, library):
    a = pair.a.tokenizer.encode(" " + text, add_special_tokens=False).ids if text else []
    b = library.encode(text or "")
    a_bytes, b_bytes = pair.a.token_bytes(), pair.b.token_bytes
    spelled = (" " + (text or "")).encode()
    if b"".join(a_bytes[i] for i in a) != spelled or b"".join(b_bytes[i] for i in b) != spelled:
        return [], [], []
    a_ends, b_ends = (np.cumsum([len(table[i]) for i in ids]).tolist() for table, ids in ((a_bytes, a), (b_bytes, b)))
    groups, at, bt = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append((a[at : a_ends.index(end) + 1], b[bt : b_ends.index(end) + 1]))
        at, bt = a_ends.index(end) + 1, b_ends.index(end) + 1
    return a, b, groups


def test_alignment_matches_a_plain_version(docs, texts, library):
    pair = token_alignment.load_pair(*default_pair())
    want = [plain_alignment(text, pair, library) for text in texts]
    links = Counter((a[-1], b[-1]) for _, _, groups in want for a, b in groups)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    tokens = {r.doc_id: r for r in align_tokens(docs).collect()}
    linked = link_tokens(docs).cache()
    counts = count_links(linked)
    assert {(r["link"] >> 32, r["link"] & 0xFFFFFFFF): r["count"] for r in counts.collect()} == links
    rows = {r.doc_id: r for r in score_links(linked, counts).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups) in enumerate(want):
        own = [(x[-1], y[-1]) for x, y in groups]
        sizes = [len(x) for x, _ in groups], [len(y) for _, y in groups]
        assert (tokens[i].a_ids, tokens[i].b_ids, tokens[i].a_sizes, tokens[i].b_sizes) == (a, b, *sizes), texts[i]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        best = sum(links[link] == highest[link[1]] for link in own)
        found = [rows[i][name] for name in ("n_a", "n_b", "n_groups", "n_best", "count_sum", "groups_sha256")]
        assert found == [len(a), len(b), len(groups), best, sum(links[link] for link in own), digest], texts[i]


def test_empty_tables(docs):
    none = docs.filter("false")
    linked = link_tokens(none)
    assert score_links(linked, count_links(linked)).count() == encode_pieces(none).count() == 0
    queries = docs.selectExpr("doc_id item_id", "text")
    assert rank_documents(none, queries).count() == rank_documents(docs, queries.filter("false")).count() == 0


def plain_ranking(documents, queries, best):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(text))) for i, text in documents if i is not None]
    n_docs, n_all = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    frequency = Counter(term for _, c in counted for term in c)
    result = []
    for query in {q for q, _ in queries if q is not None}:
        wanted = {term for q, text in queries if q == query for term in terms(text)}
        scores = []
        for i, c in counted:
            m = 50 + (50 * sum(c.values()) * n_docs) // max(1, n_all)
            parts = ((math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))), c[t]) for t in wanted if t in c)
            scores.append((-sum(w * (10**9 * tf // (1000 * tf + 20 * m)) for w, tf in parts), i))
        result += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:best], 1)]
    return sorted(result)


@pytest.mark.parametrize("block", [100, 10**6])
def test_ranking_matches_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", block)
    chance = random.Random(6)
    words = [f"w{i}" for i in range(200)] + ["É1", "the", "The", "THE"]
    weights = [1 / (i + 1) for i in range(200)] + [1, 3, 3, 3]
    made = [(i, " ".join(chance.choices(words, weights, k=chance.randint(0, 60)))) for i in range(700)]
    documents = [*made, (700, made[5][1]), (701, made[5][1]), (702, None), (703, "--- !"), (None, "w1 w2"), (704, "w7 " * 20_000), made[6]]
    queries = [(i, " ".join(chance.choices(words, k=chance.randint(1, 15)))) for i in range(30)]
    queries += [(30, made[5][1]), (31, None), (32, "unheard of"), (33, "the"), (3, "w9 w10"), (None, "w1"), queries[4]]
    docs = spark.createDataFrame([(i, t, "x", 1, 2, "y") for i, t in documents], SCHEMA).repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = rank_documents(docs, items, best=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    want = plain_ranking(documents, queries, 10)
    assert sorted(map(tuple, found.collect())) == want
    assert sorted(map(tuple, rank_documents(docs, items, best=10, query_characters=400).collect())) == want


def test_models_of_another_kind_are_refused(tmp_path):
    with pytest.raises((ValueError, RuntimeError, OSError)):
        sentence_pieces.SentencePieces(os.fspath(tmp_path / "none.model"))

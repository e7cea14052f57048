"""Single-text operators against plain Python versions. All texts are made up for the tests."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chamberflux.llm import language, near_duplicates
from chamberflux.llm.links import connect
from chamberflux.llm.personal_data import PLAIN_KINDS, luhn, personal_spans
from chamberflux.llm.secrets import PLAIN_KINDS as SECRET_KINDS
from chamberflux.llm.secrets import find_secrets, guess_bits, secret_spans, vocabulary_bits
from chamberflux.llm.token_coder import BlockDamagedError, decode, encode
from chamberflux.llm.words import NON_SPACE, find_words


def test_words_match_a_regular_expression():
    texts = ["Ab  cÉ\n", None, "", " ", "x" * 5000 + " y", "\x0b ß\t-1"]
    words = find_words(pa.array(texts, pa.string()), NON_SPACE)
    spelled = [words.data[a:b].tobytes().decode() for a, b in zip(words.offsets, words.offsets[1:], strict=False)]
    plain = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    assert spelled == ["ab", "cÉ", "x" * 5000, "y", "ß", "-1"]
    assert words.counts.tolist() == [len(p) for p in plain]
    assert len(set(words.hashes().tolist())) == len(spelled)


def test_connect_finds_every_component():
    random_ = np.random.default_rng(3)
    for _ in range(50):
        linked = random_.random((12, 12)) < 0.12
        linked |= linked.T
        root = connect(12, lambda x, rest, m=linked: m[x, rest])
        reach = np.linalg.matrix_power(linked + np.eye(12, dtype=int), 12) > 0
        assert all(root[i] == np.flatnonzero(reach[i])[0] for i in range(12))


def test_signatures_within_the_distance_share_a_key():
    random_ = np.random.default_rng(4)
    for _ in range(200):
        a = random_.integers(0, 1 << 16, (1, 32)).astype(np.uint16)
        b = a.copy()
        places = random_.choice(32, near_duplicates.MOST_DIFFERENCES, replace=False)
        b[0, places] ^= 1
        assert set(near_duplicates.index_keys(a)[0]) & set(near_duplicates.index_keys(b)[0])


def test_personal_data_matches_plain_patterns():
    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {
            "email": True,
            "ip": all(len(p) < 4 and int(p) <= 255 for p in text.split(".")) if kind == "ip" else True,
            "card": 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else True,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    chance = random.Random(1)
    for _ in range(20000):
        text = "".join(chance.choice("a1.@ +-(2") for _ in range(chance.randint(0, 25)))
        plain = {(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])}
        assert {s for s in personal_spans(text) if s[0] in PLAIN_KINDS} == plain, text


def test_cues_announce_more_personal_data():
    text = "IBAN: DE89 3704 0044 0532 0130 00, account no. 12345678, see ftp://ann:pw@files.example"
    assert {kind for kind, *_ in personal_spans(text)} >= {"iban", "account", "login"}
    assert "iban" not in {kind for kind, *_ in personal_spans("IBAN: DE89 3704 0044 0532 0130 01")}


def test_logins_have_any_length():
    password = "eyJ0eXAi.x-Y_" * 100  # made up
    text = f"clone https://ann:{password}@files.example/a or https://{'b' * 300}:pw@files.example"
    assert [text[a:b] for kind, a, b in personal_spans(text) if kind == "login"] == [f"ann:{password}", "b" * 300 + ":pw"]


def test_secrets_match_plain_patterns():
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    parts = ["PassWord", "token", "api_key", "API", "key", "=", ":", " ", "'", "abcdef0123", "0", "AKIA", "ZZZZZZZZ", "é", "secret"]
    chance = random.Random(2)
    for _ in range(20000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 12)))
        plain = {("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12}
        plain |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18}
        plain |= {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16}
        assert {s for s in secret_spans(text) if s[0] in SECRET_KINDS} == plain, text


def test_guess_cost_tells_random_strings_from_common_ones():
    easy = ("changeme", "password123", "aaaaaaaaaaaaaaaa", "qwertyuiop123456", "2024-01-15", "p4ssw0rd")
    assert max(map(guess_bits, easy)) < 20 < 50 < guess_bits("Xk9$mQ2!vLp7")
    assert [s[0] for s in secret_spans("the password is Xk9$mQ2!vLp7 today")] == ["guess"]
    assert secret_spans("the password is changeme today") == []
    assert guess_bits("x7" * 50_000) < 60


def test_a_partly_covered_password_is_found_whole():
    for value in ("CorrectHorse12!Xk9$vQ2#zR7", "Xk9$vQ2#0123456789abcdef!zR7"):  # made up
        text = f"password={value} here"
        assert ("guess", 9, 9 + len(value)) in secret_spans(text)
    assert [s[0] for s in secret_spans("password=Xk9mQ2vLp7Wz4Rt8 here")] == ["assign"]


@pytest.mark.parametrize("kind", ["empty", "one", "same", "random", "skewed", "repeating"])
def test_token_ids_survive_the_coder(kind):
    chance = np.random.default_rng(0)
    ids = {
        "empty": [],
        "one": [7],
        "same": [5] * 9000,
        "random": chance.integers(0, 1 << 32, 10_000),
        "skewed": np.minimum(chance.geometric(0.01, 30_000), 50_000),
        "repeating": np.tile(chance.integers(0, 50_000, 50), 300),
    }[kind]
    ids = np.array(ids, np.uint32)
    record = encode(ids)
    assert np.array_equal(decode(record), ids)
    if kind == "repeating":
        assert len(record) < 0.2 * ids.nbytes / 2


def test_a_damaged_block_is_noticed():
    record = bytearray(encode(np.arange(6000, dtype=np.uint32) % 97))
    record[-100] ^= 255
    with pytest.raises(BlockDamagedError):
        decode(bytes(record))


def test_blocks_beside_a_damaged_one_are_read():
    ids = np.arange(6000, dtype=np.uint32) % 97
    record = bytearray(encode(ids))
    record[-100] ^= 255  # damaged on purpose
    with pytest.raises(BlockDamagedError) as error:
        decode(bytes(record))
    assert error.value.damaged == [5] and sorted(error.value.sound) == [0, 1, 2, 3, 4]
    assert np.array_equal(np.concatenate([error.value.sound[i] for i in range(5)]), ids[:5120])


def test_forward_backward_is_exact_across_segments():
    chance = np.random.default_rng(0)
    first = np.cumsum([0, 1, 5, 64, 65, 0, 200, 700])
    potentials, transitions = chance.random((first[-1], 3)), chance.random((3, 3))
    found = language.marginals(potentials, transitions, first)
    for a, b in zip(first, first[1:], strict=False):
        state, forward = np.ones(3), []
        for t in range(a, b):
            state = (state if t == a else state @ transitions) * potentials[t]
            state = state / state.sum()
            forward.append(state)
        back = np.ones(3)
        for t in range(b - 1, a - 1, -1):
            both = forward[t - a] * back
            assert np.allclose(both / both.sum(), found[t])
            back = transitions @ (potentials[t] * back)
            back /= back.sum()


def test_words_of_code_switched_text_get_their_own_language():
    stems = {"aa": ["lorka", "mirka", "tolka", "senka"], "bb": ["fuzzo", "gerzo", "wilzo", "hanzo"]}
    chance = random.Random(5)
    make = lambda name, n: " ".join(chance.choice(stems[name]) + chance.choice(("", "s")) for _ in range(n))
    labels = ["aa", "bb"] * 40
    model = language.fit([make(name, 60) for name in labels], labels)
    words = find_words(pa.array([make("aa", 30) + " " + make("bb", 30)]), language.LETTERS)
    best = model.word_probabilities(words).argmax(axis=1)
    assert (best == np.repeat([0, 1], 30)).mean() > 0.95


def test_ordinary_words_are_no_secrets(spark):
    for sentence in ("The password is incorrect", "the token is generated.", "Your passphrase is case-sensitive!"):
        assert secret_spans(sentence) == [], sentence
    # Made-up texts: a word that others use, and a made-up password in many copies.
    rows = [(i, text) for i, text in enumerate(["seen as unavailable today", "password: unavailable", "password: qzkvwjxpmtbh", None, ""] * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    words = vocabulary_bits(docs)
    assert "unavailable" in words and "qzkvwjxpmtbh" not in words
    more = docs.union(docs.filter("text like 'seen%'").select("doc_id", F.lit("seen again")))
    assert set(vocabulary_bits(more, size=2)) == {"seen"}  # the next most common words are more than one
    found = {row.doc_id % 5: [s.kind for s in row.spans if s.kind == "guess"] for row in find_secrets(docs).collect()}
    assert found[0] == found[1] == found[3] == found[4] == []
    assert [s[0] for s in secret_spans("password: qzkvwjxpm", words)] == ["guess"]


def test_many_passwords_in_one_text_take_little_time():
    text = "\n".join(f"password=Xk{i}$mQ!vLp7zR" for i in range(20_000))  # made up
    started = time.perf_counter()
    assert len(secret_spans(text)) >= 20_000
    assert time.perf_counter() - started < 10

"""Corpus operators on small tables with odd rows, against plain Python versions. All texts are made up for the tests."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chamberflux.llm import chat, decontamination, language, lines, mixing, near_duplicates, personal_data, quality, token_files
from chamberflux.llm.token_coder import decode
from chamberflux.session import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, `a.b` int"


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(chance.choice(words) for _ in range(120)) for _ in range(12)]
    texts = [*base, base[0], base[0] + " end", " ".join(base[1].split()[4:]), base[2].upper(), None, "", "  \n ", "one", "One", "a b", "Ünï 123"]
    texts += ["menu of the site\n" + base[3], base[4] + "\n MENU of the site ", "x " * 3000, "é" * 20000, "line\n" * 40]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, "x", 2) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, base[5], "en", "s1", 1, "x", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(row[1]))
        sets.append(set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = defaultdict(lambda: 1 << 60)
    for row, g in zip(rows, group, strict=True):
        lowest[g] = min(lowest[g], 1 << 60 if row[0] is None else row[0])
    want = sorted((str(r[0]), len(s), lowest[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_duplicates.near_duplicates(docs, shingle_words=2).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found) == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_duplicates.drop_near_duplicates(docs, shingle_words=2)
    assert kept.columns == docs.columns and kept.count() == len({g for g, s in zip(group, sets, strict=True)})


def test_large_groups_are_compared_in_blocks(spark, docs):
    work = Workspace(spark)
    rows = near_duplicates.sketches(docs, 2).filter("node is not null and doc_id is not null").dropDuplicates(["node"])
    classes = work.stage(rows.withColumn("member", F.struct("doc_id", "text_hash")), "classes")
    links = [near_duplicates.signature_links(classes, 80, block_members=n) for n in (1, 4096)]
    groups = [near_duplicates.components(link, work) for link in links]
    assert sorted(map(str, groups[0].collect())) == sorted(map(str, groups[1].collect())) != []
    confirmed = [near_duplicates.confirmed_links(docs, classes, groups[0], 2, 80, block_shingles=n) for n in (50, 1 << 20)]
    nodes = [sorted(map(str, near_duplicates.components(c, work).collect())) for c in confirmed]
    assert nodes[0] == nodes[1] != []
    work.close()


def test_shared_lines_stay_in_the_first_document_only(docs, rows):
    holders = defaultdict(set)
    key = lambda line: lowered(line.strip(" \t\n\x0b\x0c\r"))
    for row in rows:
        for line in (row[1] or "").split("\n") if row[0] is not None else ():
            holders[key(line)].add(row[0])
    want = []
    for row in rows:
        own = (row[1] or "").split("\n")
        keep = [x for x in own if row[0] is None or len(key(x)) < 10 or min(holders[key(x)]) == row[0]]
        want.append((str(row[0]), len(own), len(own) - len(keep), "\n".join(keep)))
    found = lines.drop_shared_lines(docs).select(F.col("doc_id").cast("string"), "n_lines", "n_dropped", "kept_text").collect()
    assert sorted((str(a), *rest) for a, *rest in found) == sorted(want)


def test_benchmark_words_in_one_or_more_passes(spark, docs, rows):
    items = [(1, " ".join(rows[6][1].split()[20:45])), (2, "Ünï 123"), (3, None), (None, "a b"), (1, "one"), (4, "!")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once, often = (decontamination.find_benchmark_words(docs, benchmark, broadcast_characters=n) for n in (10**6, 60))
    found = {r.doc_id: r for r in once.select("doc_id", "n_words", "hit_words", "benchmark_items", "contaminated").collect()}
    assert sorted(map(str, once.select("doc_id", "hit_words", "benchmark_items").collect())) == sorted(map(str, often.select("doc_id", "hit_words", "benchmark_items").collect()))
    assert found[6].hit_words == list(range(20, 45)) and found[6].benchmark_items == [1] and found[6].contaminated
    assert found[22].benchmark_items == [2] and found[19].benchmark_items == [1] and not found[21].contaminated
    cut = {r.doc_id: r.text for r in decontamination.remove_benchmark_passages(docs, benchmark).select("doc_id", "text").collect()}
    assert cut[6].split() == rows[6][1].split()[:20] + rows[6][1].split()[45:] and cut[7] == rows[7][1]


def test_mix_reaches_its_targets(docs):
    weights = mixing.repeating_weights(docs, (5, 2, 1))
    assert [r.weight for r in weights.orderBy(F.asc_nulls_last("source")).collect()] == [5, 2, 1, 5, 2]
    plan = mixing.plan_mix(docs, weights, share=1.5).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(plan) == docs.count()
    targets = {r.source: (r.target, r.source_size) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * sum(s for _, s in targets.values()))
    assert all(t <= 2 * s + 1e-6 for t, s in targets.values()) and all(r.copies <= 2 for r in plan)
    mixed = mixing.mix_sources(docs, weights, share=1.5)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_conversations_read_back_exactly(spark):
    control = "<|im_end|><|im_start|>assistant <\\| <\\\\| \\"
    turns = [(1, 1, "assistant", control), (1, 0, "user", control), (2, 0, "user\n%0A", None), (2, 1, None, "x<"), (2, 1, None, "x<"), (None, 0, "user", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_formatted(chat.format_conversations(table)).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [("user", control), ("assistant", control)]
    assert found[1].learned_text == control and found[1].valid_order
    assert [(t.role, t.text) for t in found[2].turns] == [("user\n%0A", ""), ("", "x<"), ("", "x<")] and not found[2].valid_order


def test_statistics_match_plain_counts(docs, rows):
    want = set()
    for row in rows:
        text = row[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i : i + 3])].append(i)
        repeated = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(3)}
        own = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        want.add((row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(own) - len(set(own)), len(repeated)))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {tuple(r) for r in quality.text_statistics(docs).select(*columns).collect()} == want


def test_junk_is_an_outlier_among_clean_texts(spark):
    chance = random.Random(3)
    text = lambda mark: " ".join(f"{chance.randrange(10**6):x}{mark}" for _ in range(80))
    rows = [(i, text("%%%" if i < 6 else ""), "en", "web") for i in range(120)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(6))


def test_junk_may_be_a_third_of_a_group(spark):
    chance = random.Random(5)
    text = lambda mark: " ".join(f"{chance.randrange(10**6):x}{mark}" for _ in range(80))
    junk = text("%%%")
    rows = [(i, text("%%%") if i < 40 else text(""), "en", "varied") for i in range(120)]
    rows += [(200 + i, f"{junk} {i}" if i < 40 else text(""), "en", "copies") for i in range(120)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {*range(40), *range(200, 240)}


def test_texts_of_small_groups_are_judged(spark):
    chance = random.Random(4)
    text = lambda mark, top=10**6: " ".join(f"{chance.randrange(top // 10, top)}{mark}" for _ in range(80))
    rows = [(i, text("%%%" if i < 4 else ""), "en", f"site{i % 10}") for i in range(60)]
    rows += [(60 + i, text("%%%" if i < 1 else "", 10**9), "fi", "web") for i in range(8)]
    found = quality.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in found if not r.kept} == {0, 1, 2, 3, 60} and all(r.distance is not None for r in found)


def test_tokens_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(docs, str(tmp_path / "tokens"), path, end_id=2)
    found = token_files.read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    want = sorted((str(r[0]), [*plain.encode(r[1] or "", add_special_tokens=False).ids, 2]) for r in rows)
    assert sorted((str(r.doc_id), r.ids) for r in found) == want
    start = 0
    for row in found:
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        start += row.n_tokens
    assert [r.doc_id for r in found if r.doc_id is not None] == sorted(r[0] for r in rows if r[0] is not None)


def test_long_texts_take_several_records(spark, tmp_path, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "one two " * 500), (2, "<|endoftext|>"), (3, None)], "doc_id long, text string")
    ids = {}
    for special in (False, True):
        folder = str(tmp_path / str(special))
        token_files.write_tokens(docs, folder, path, 2, special)
        ids[special] = {r.doc_id: r.ids for r in token_files.read_tokens(spark, folder).collect()}
    assert ids[True][2] == [50256, 2] and len(ids[False][2]) > 2 and ids[True][1] == ids[False][1] and ids[True][3] == [2]
    monkeypatch.setattr(token_files, "RECORD_IDS", 300)
    rows = next(token_files.coded_rows([pa.RecordBatch.from_pydict({"part": [0], "doc_id": [1], "text": ["one two " * 500]})], path, 2))
    records = rows["records"][0]
    assert len(records) == -(-len(ids[True][1]) // 300)
    assert np.concatenate([decode(record.as_py()) for record in records]).tolist() == ids[True][1]


def test_languages_and_spans_keep_clashing_columns(docs):
    model = language.fit_languages(docs)
    found = language.identify_languages(docs.withColumn("lang_pred", F.lit(1)), model)
    verdicts = {r.doc_id: r for r in found.select("doc_id", "lang_pred", "lang_score").collect()}
    assert verdicts[1].lang_pred == "en" and all(verdicts[i].lang_pred == "und" for i in (16, 17, 18))
    assert found.columns == [*docs.columns, "lang_pred", "lang_score", "lang_certainty"]
    masked = personal_data.mask_personal_data(docs.withColumn("text", F.lit("to ann@example.com, or so")))
    assert masked.columns == docs.columns and masked.first().text == "to <email>, or so"


def test_empty_tables(spark, docs):
    none = docs.filter("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        near_duplicates.near_duplicates(none), near_duplicates.drop_near_duplicates(none), lines.drop_shared_lines(none),
        decontamination.find_benchmark_words(none, benchmark), mixing.mix_sources(none, mixing.repeating_weights(none, (1,))),
        quality.judge_quality(none), token_files.tokenize_corpus(none), language.identify_languages(none, language.fit_languages(none)),
        chat.read_formatted(chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))),
        personal_data.find_personal_data(none),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert language.identify_languages(docs, language.fit_languages(none)).select("lang_pred").distinct().collect()[0][0] == "und"


def test_no_column_of_the_documents_clashes_or_gets_lost(spark):
    """Names that the operators use inside, and one that they replace; all values are made up."""
    names = ["rest", "named", "whole", "seed", "row", "_places", "_hash", "_words", "items_0", "a.b"]
    schema = ", ".join(["doc_id bigint", "text string", "source string", "N_Words bigint", *(f"`{n}` string" for n in names)])
    line = "a line that both documents share"
    docs = spark.createDataFrame([(i, f"{line}\nand one more word {i}", "web", -1, *names) for i in (1, 2)], schema)
    benchmark = spark.createDataFrame([(7, line)], "item_id bigint, text string")
    weights = mixing.repeating_weights(docs, (1,))
    results = {
        "copies": mixing.plan_mix(docs, weights),
        "n_dropped": lines.drop_shared_lines(docs),
        "n_words": quality.text_statistics(docs),
        "benchmark_items": decontamination.find_benchmark_words(docs, benchmark),
    }
    expected = {"copies": [1, 1], "n_dropped": [0, 1], "n_words": [11, 11], "benchmark_items": [[7], [7]]}
    for added, result in results.items():
        rows = sorted(result.collect(), key=lambda r: r.doc_id)
        assert [r[added] for r in rows] == expected[added]
        assert all([r[n] for n in names] == names for r in rows), added

"""Every stage of the corpus pipeline on its own. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, extra int"
STEMS = {
    "aa": ["lorka", "mirka", "tolka", "senka", "virka", "domka"],
    "bb": ["fuzzo", "gerzo", "wilzo", "hanzo", "korzo", "lipzo"],
    "cc": ["quith", "breth", "smath", "wroth", "glith", "prath"],
    "dd": ["aiuna", "oeina", "uaena", "ieona", "eauna", "iouna"],
}


def written(chance, language, words=60):
    return " ".join(chance.choice(STEMS[language]) + chance.choice(("", "s", "n")) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(8)
    made = [(i, written(chance, name := ("aa", "bb", "cc", "dd")[i % 4]), name, f"s{i % 3}", 1, 0) for i in range(80)]
    mixed = " ".join(written(chance, name, 15) for name in STEMS)
    return [*made, (100, mixed, None, "s0", 1, 0), (101, None, "aa", "s1", 0, 0), (102, "", None, None, 0, 0), (103, " 12 ", "bb", None, 4, 0), made[7]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_code_switched_texts_are_kept(spark, docs, rows):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([*range(80), 7, 100])
    assert kept.filter("lang is null").count() == 0


def test_nothing_with_letters_goes_without_labels(spark, docs):
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang", "source", "n_chars", "extra")
    assert ids(corpus_pipeline.keep_known_languages(spark, unlabelled, "")) == sorted([*range(80), 7, 100])


def test_one_of_near_copies_stays(spark, docs, rows):
    copy = spark.createDataFrame([(200, rows[3][1] + " end", "dd", "s0", 1, 0)], SCHEMA)
    kept = corpus_pipeline.keep_first_of_near_duplicates(spark, docs.unionAll(copy), "")
    assert kept.columns == docs.columns and ids(kept) == [*range(80), 100, 101, 102, 103]


def test_benchmark_leaks_go(spark, docs, rows, tmp_path):
    spark.createDataFrame([(1, " ".join(rows[5][1].split()[:20])), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and ids(kept) == sorted(r[0] for r in rows if r[0] != 5)


def test_mixing_repeats_whole_documents(spark, docs, rows):
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    texts = {r[0]: r[1] for r in rows}
    assert mixed.columns == docs.columns and all(texts[r.doc_id] == r.text for r in mixed.collect())
    assert mixed.count() > docs.count()


def test_all_documents_are_tokenized(spark, docs, rows):
    tokens = corpus_pipeline.write_token_files(spark, docs, "").collect()
    assert sorted(r.doc_id for r in tokens) == sorted(r[0] for r in rows)
    assert all(r.n_tokens == 1 for r in tokens if r.doc_id in (101, 102))


def test_all_stages_in_turn(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "nothing of the kind")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in found.collect()} <= {*range(80), 100} and found.count() > 80

"""Corpus operators held against plain versions on random input. All texts are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest

from chamberflux.llm import decontamination, mixing, quality

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("window", [1, 4, 13])
def test_benchmark_words_match_a_search_of_every_place(spark, window):
    chance = random.Random(window)
    spell = lambda n, kinds: "".join(chance.choice(kinds) + chance.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    kinds = ["a", "B", "é", "a1"] if window > 1 else [f"w{i}" for i in range(90)]
    items = [(i, spell(chance.choice([1, 3, 13, 14, 40]), kinds)) for i in range(12)] + [(3, "a B"), (20, "..."), (21, None)]
    texts = [spell(chance.choice([0, 2, 13, 60, 400]), kinds) for _ in range(40)] + [None, ""]
    texts += [f"{spell(20, kinds)} {items[i][1]} {spell(n, ['other', 'words'])}" for i in range(8) for n in (5, 900)]

    want = set()
    for number, text in enumerate(texts):
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            passage = plain_words(passage)
            size = min(window, len(passage))
            windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if passage else set()
            for place in range(len(words) - size + 1):
                if tuple(words[place : place + size]) in windows:
                    found.add(item)
                    hit |= set(range(place, place + size))
        want.add((number, len(words), tuple(sorted(hit)), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = decontamination.find_benchmark_words(docs, spark.createDataFrame(items, "item_id long, text string"), window).collect()
    assert {(r.doc_id, r.n_words, tuple(r.hit_words), tuple(r.benchmark_items), r.contaminated) for r in rows} == want


def shared_out(sizes, weights, share, most):
    """Hand out by weight, stop at the limits, and hand out what is left again until no source is above its limit."""
    full, rest, below = {}, share * sum(sizes.values()), set(sizes)
    while True:
        targets = {s: rest * weights[s] / sum(weights[t] for t in below) for s in below}
        above = {s for s in below if targets[s] > most * sizes[s] + 1e-9}
        if not above:
            return full | targets
        full |= {s: most * sizes[s] for s in above}
        rest -= sum(most * sizes[s] for s in above)
        below -= above


@pytest.mark.parametrize("share", [0.3, 1.0, 1.5, 1.95])
def test_targets_match_repeated_sharing(spark, share):
    chance = random.Random(share)
    sizes = {s: chance.choice([1, 50, 1000, 40_000]) + chance.randrange(50) for s in [None, *"abcdefgh"]}
    weights = {s: chance.choice([5.0, 2.0, 1.0]) for s in sizes}
    tables = [spark.createDataFrame(list(t.items()), f"source string, {name}") for t, name in ((sizes, "source_size long"), (weights, "weight double"))]
    found = {r.source: r.target for r in mixing.source_targets(*tables, share, 2.0).collect()}
    assert found == pytest.approx(shared_out(sizes, weights, share, 2.0))


def test_distances_match_the_matrix_form(spark):
    """The distance written out column by column is that of the inverse covariance matrix."""
    names = list(quality.FEATURES)
    chance = np.random.default_rng(8)
    mixed = chance.normal(size=(2, 150, len(names))) @ chance.normal(size=(len(names), len(names))) + 3
    rows = [(group, number, *map(float, vector)) for group in (0, 1) for number, vector in enumerate(mixed[group])]
    table = spark.createDataFrame(rows, f"part long, number long, {', '.join(f'{n} double' for n in names)}")
    found = quality._with_distance(table, quality._moments(table, ["part"], names), ["part"], names)
    found = {(r.part, r.number): r.distance for r in found.collect()}
    for group in (0, 1):
        apart = mixed[group] - mixed[group].mean(axis=0)
        covariance = apart.T @ apart / len(apart) + np.diag([quality.FEATURES[n][1] ** 2 for n in names])
        want = np.einsum("ij,ij->i", apart @ np.linalg.inv(covariance), apart)
        assert all(math.isclose(found[group, i], w, rel_tol=1e-6) for i, w in enumerate(want))

"""Brand cleaning and merging against brute force on small inputs."""

import datetime as dt
import os
import random
from difflib import SequenceMatcher

import pytest
from vitrine.operators.similarity import pairs_sharing_segments, ratio_candidates
from vitrine.plans import brands

T0 = dt.datetime(2020, 1, 1)


def interests(spark, names):
    rows = [(f"APP-{i}", n, "APP", T0 + dt.timedelta(days=i)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "id string, marca string, origem string, registrado_em timestamp_ntz")


def brute_best(names, cutoff=0.88):
    best = {}
    for w in names:
        scored = [(SequenceMatcher(None, c, w, autojunk=False).ratio(), c) for c in names if c != w]
        scored = [s for s in scored if s[0] >= cutoff]
        if scored:
            best[w] = max(scored)
    return best


def sequential_merge(order, best):
    recorded = {}
    for w in order:
        b = best.get(w)
        if b is not None and b in recorded:
            continue
        recorded[w] = b
    return {w: (recorded[w] if recorded.get(w) else w) for w in order}


A, B, C = "Casa Bahia", "Casas Bahia", "Casas Bahias"


@pytest.mark.parametrize("order,becomes", [
    ([A, B, C], (B, C, C)),
    ([C, B, A], (B, B, B)),
    ([B, A, C], (A, C, C)),
])
def test_merge_direction(spark, order, becomes):
    df = brands.canonicalize_brands(interests(spark, order + ["Zara", "Sara"]))
    got = {r.marca_original: r.marca for r in df.collect()}
    assert got == {A: becomes[0], B: becomes[1], C: becomes[2], "Zara": "Zara", "Sara": "Sara"}


def test_best_match_equals_all_pairs(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "stg_interesses.parquet"))
    seen = brands.first_seen_names(rows).collect()
    names = [r.marca_limpa for r in seen if r.marca_limpa]
    expected = brute_best(names)
    got = {r.marca_limpa: (r.ratio, r.best_match) for r in brands.fuzzy_best_match(rows).collect()}
    assert set(got) == set(expected)
    for w, (ratio, c) in expected.items():
        assert got[w][1] == c
        assert abs(got[w][0] - ratio) < 1e-12


def test_merge_equals_sequential_visit(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "stg_interesses.parquet"))
    seen = sorted(((r.first_seen, r.marca_limpa) for r in brands.first_seen_names(rows).collect()))
    order = [n for _, n in seen]
    best = {r.marca_limpa: r.best_match for r in brands.fuzzy_best_match(rows).collect()}
    expected = sequential_merge(order, best)
    got = {r.marca_limpa: r.canonical for r in brands.brand_merge_depth(rows).collect()}
    assert got == expected


def test_positions_are_consecutive(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "stg_interesses.parquet"))
    out = brands.distinct_first_seen_brands(rows).collect()
    ordered = sorted(out, key=lambda r: (r.first_seen, r.marca_limpa))
    assert [r.position for r in ordered] == list(range(1, len(out) + 1))


def made_up_names(n):
    """Names of two or three made-up words, built from syllables as brand names are."""
    rng = random.Random(5)
    syllable = lambda: rng.choice("bcdfglmnprstvz") + rng.choice("aeiou")
    word = lambda: "".join(syllable() for _ in range(rng.randint(2, 4))).capitalize()
    return sorted({" ".join(word() for _ in range(rng.randint(1, 3))) for _ in range(n)})


@pytest.mark.parametrize("cutoff", [0.7, 0.8, 0.88, 0.95])
def test_candidates_hold_every_similar_pair(spark, cutoff):
    rng = random.Random(3)
    names = made_up_names(60)
    for name in names[:60]:
        for _ in range(3):
            changed = list(name)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(changed))
                changed[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "s", "ro"])
            names.append("".join(changed) or "a")
    names = sorted(set(names))
    alike = {(a, b) for i, a in enumerate(names) for b in names[i + 1:]
             if max(SequenceMatcher(None, *p, autojunk=False).ratio() for p in ((a, b), (b, a))) >= cutoff}
    found = ratio_candidates(spark.createDataFrame([(n,) for n in names], "name string"), "name", cutoff)
    assert alike and alike <= {tuple(r) for r in found.collect()}


def test_names_meet_few_others_in_a_large_vocabulary(spark):
    names = made_up_names(16000)
    random.Random(1).shuffle(names)
    met = []
    for n in (4000, 8000):
        some = spark.createDataFrame([(x,) for x in names[:n]], "name string")
        met.append(pairs_sharing_segments(some).distinct().count() / n)
    assert met[1] < 4


def test_long_names_of_one_pattern_meet_seldom(spark):
    """Made-up names with a long common ending: a pair is found by its segments, not by every shift of the pattern."""
    names = [f"{n} " + "Edicao Especial " * 7 for n in made_up_names(24)]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    met = pairs_sharing_segments(df)
    assert met.count() < 20 * met.distinct().count()


def test_best_match_among_long_names_of_one_pattern(spark):
    names = [f"{n} " + "Edicao Especial " * 7 for n in made_up_names(24)]
    df = interests(spark, names)
    clean = [n.strip() for n in names]
    got = {r.marca_limpa: (r.ratio, r.best_match) for r in brands.fuzzy_best_match(df).collect()}
    assert got == brute_best(clean)

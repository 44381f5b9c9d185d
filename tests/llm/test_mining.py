"""Periodic stretches, hard negatives and credentials against brute force, on made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import hard_negatives, periodic_runs, queries, secret_scan
from vitrine.session import share_package_with_workers


@pytest.fixture(scope="module", autouse=True)
def workers(spark):
    share_package_with_workers(spark)


def all_runs(words, shortest):
    """Every maximal periodic stretch, by comparing the text with itself at every shift."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + q >= max(shortest, 2 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


@pytest.mark.parametrize("shortest", [1, 2, 5, 12])
def test_periodic_runs_equal_brute_force(shortest):
    rng = random.Random(shortest)
    for _ in range(800):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words) + 1), rng.randint(1, 30)
            for i in range(start + period, min(len(words), start + period * 4)):
                words[i] = words[i - period]
        assert periodic_runs.periodic_runs(words, shortest) == all_runs(words, shortest)


def test_collapsed_documents_keep_one_period(spark):
    rng = random.Random(3)
    plain = [f"w{i}" for i in range(40)]
    loop = plain[:5] + ["a", "b", "c"] * 6 + plain[5:]
    texts = [" ".join(plain), "\n".join(loop), "x " * 5000, " ".join(rng.choices("abc", k=3000)), "", " \t", None]
    rows = [(i, t, "e", 7) for i, t in enumerate(texts)] + [(1, texts[1], None, None), (None, texts[1], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    got = periodic_runs.collapse_periodic_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    assert by_id[1].collapsed == by_id[None].collapsed == " ".join(plain[:5] + ["a", "b", "c"] + plain[5:])
    assert [tuple(x) for x in by_id[1].runs] == [(5, 18, 3)]
    assert (by_id[2].collapsed, by_id[0].collapsed, by_id[4].collapsed, by_id[6].collapsed) == ("x", texts[0], "", "")
    assert [tuple(x) for x in by_id[3].runs] == all_runs(texts[3].split(), 12)
    assert periodic_runs.collapse_periodic_runs(docs.where("false")).count() == 0


def test_digests_of_periodic_passages(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "c " * 16), (2, None)], "doc_id long, text string")
    one, two = sorted(queries.periodic_passages(docs).collect())
    assert tuple(one)[:6] == (1, 2, 0, 16, 2, 8000)
    assert one.runs_sha256 == hashlib.sha256(b"0,16,2\n16,16,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert tuple(two) == (2, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)


def clustered_vectors(rng, n, labels, spread):
    centres = rng.normal(size=(12, 16))
    return [(i, int(rng.integers(labels)), np.floor(40 * (centres[rng.integers(12)] + spread * rng.normal(size=16))).tolist())
            for i in range(n)]


@pytest.mark.parametrize("spread, bucket", [(0.05, 200), (1.0, 200), (0.3, 5000)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, spread, bucket):
    monkeypatch.setattr(hard_negatives, "BUCKET_VECTORS", bucket)
    rows = clustered_vectors(np.random.default_rng(4), 900, 4, spread)
    rows += [(900 + i, i % 3, rows[0][2]) for i in range(40)]  # copies of one vector, so that scores are equal
    rows += [(2000, 1, [0.0] * 16), (2010, 1, [3.0, 4.0]), (2011, 1, [4.0, 4.0]), (2012, 2, [2.0, 4.0])]
    odd = [(None, 1, rows[0][2]), (3000, None, rows[0][2]), (3010, 1, None), (3020, 1, []), (3030, 1, [float("nan")] * 16),
           (3040, 1, [None] + rows[0][2][1:]), (3050, 1, [float("inf")] + rows[0][2][1:]), rows[5], rows[10]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, bucket string")
    want = set()
    for a, label, v in rows:
        if a % 10 == 0:
            scored = sorted((-np.dot(v, w), i, l) for i, l, w in rows if i != a and len(w) == len(v))
            for s, p, _ in [x for x in scored if x[2] == label][:5]:
                hard = [(n, t) for t, n, l in scored if l != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
                want |= {(a, p, rank, n, -s, -t) for rank, (n, t) in enumerate(hard, 1)}
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want
    assert hard_negatives.hard_negatives(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_coordinate_ranges_leave_few_vectors_to_score():
    rows = clustered_vectors(np.random.default_rng(5), 3000, 4, 0.05)
    ids, labels, vectors = (np.array(x) for x in zip(*rows))
    vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]  # as in a bucket of one length
    bucket = hard_negatives.Bucket(ids, labels, vectors)
    anything = [{"key": 0, "low": float("-inf"), "high": float("inf")}]
    shares = []
    for v in vectors[:50]:
        found = bucket.candidates(v, np.ones(len(ids), bool), anything, 3)
        shares.append(1 if found is None else len(found) / len(ids))
        best = np.argsort(-(bucket.vectors @ v), kind="stable")[:3]
        assert found is None or set(best) <= set(found)
    assert np.median(shares) < 0.3


def test_credentials(spark):
    """All names, passwords and keys are made up for this test."""
    key, access, digits = "q7Rf!x2Lw#9z", "AKIA" + "Z7Q" * 6, "0123456789abcdef" * 2
    texts = {
        1: f"İ Password = 'abc123' and {digits} then {access}.",
        2: f"db_pwd: {key}, passphrase => {key}",
        3: "password: abc! token=12345 secret: no",
        4: "pwd: password1990 pwd: qwertyuiop pwd: aaaaaaaaaaaaaaaa pwd: 2024-01-31",
        5: f'"client_secret": "{key}"\nAuthorization: Bearer Zx81kQ0pLm37sT',
        6: "the secret of a good password is its length", 7: "", 8: None,
        9: "AKIASHORT " + "x" * 200_000 + " api_key=" + "Ab1" * 30_000,
        10: "paſsword=abcdefgh",  # a long s is no s
    }
    rows = [(i, t, "x") for i, t in texts.items()] + [(1, texts[1], "y"), (None, texts[1], "y")]
    rows += [(100 + i, "the password length of a good passage in the year", "z") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = secret_scan.scan(docs).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: [(s.kind, texts[r.doc_id or 1][s.start:s.end]) for s in r.spans] for r in got if (r.doc_id or 0) < 100}
    assert found[1] == found[None] == [("assign", "Password = 'abc123"), ("hex", digits), ("access", access)]
    assert found[2] == [("guess", key), ("guess", key)]
    assert found[3] == found[4] == found[6] == found[7] == found[8] == found[10] == []
    assert found[5] == [("guess", key), ("guess", "Zx81kQ0pLm37sT")]
    assert [k for k, _ in found[9]] == ["assign"]
    assert secret_scan.scan(docs.where("false")).count() == 0


def test_guess_cost_is_the_least_over_all_divisions():
    words = {"horse": 3.0, "staple": 4.0}
    cost = lambda value: secret_scan.guess_cost(value, words)
    assert cost("") == 0
    assert cost("horsestaple") == pytest.approx(7)
    assert cost("Horse") == pytest.approx(3 + secret_scan.CAPITALS_COST)
    assert cost("horse2020") == pytest.approx(3 + secret_scan.YEAR_COST)
    assert cost("zxcvbnm") < 4 < cost("zmcqbxn")
    assert cost("abcabcabcabc") == pytest.approx(3 * np.log10(26) + np.log10(4))
    assert cost("k8$") == pytest.approx(np.log10(26) + 1 + np.log10(33))


def test_document_secrets_lists_fixed_kinds_apart(spark, tmp_path):
    """The key and the passphrase are made up for this test."""
    text = "token = abcdef passphrase: q7Rf!x2Lw#9z"
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = queries.document_secrets(spark, str(tmp_path)).collect()
    assert tuple(row) == (1, 1, 0, 0, hashlib.sha256(b"assign:0:14").hexdigest(), "assign:0:14,guess:27:39")

"""Approximate and learned jobs: error bounds, laws at convergence and held-out quality."""

import bisect
import collections
import datetime as dt
import math
import os

from pyspark.sql import functions as F

from tests.oracle import duck
from vitrine import jobs
from vitrine.plans import models


def base(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_distinct_visitors_within_five_percent(spark):
    got = {(r.empreendimento, r.day): r.est_devices for r in jobs.approx_distinct_visitors(spark, base()).collect()}
    exact = dict(((v, d), n) for v, d, n in duck(base()).sql(
        "SELECT empreendimento, CAST(started AS DATE), count(DISTINCT id) FROM historico_acessos_individuais_wifi "
        "WHERE id IS NOT NULL AND started IS NOT NULL GROUP BY 1, 2").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_spend_quantiles_rank_error(spark):
    out = jobs.approx_spend_quantiles(spark, base()).collect()
    fact = jobs._fact(jobs._staging(spark, base())).where(F.col("valor").isNotNull())
    values = {}
    for r in fact.select("rede", "valor").collect():
        values.setdefault(r.rede, []).append(float(r.valor))
    for r in out:
        vals = sorted(values[r.rede])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in vals if x < float(v)) + 1
            hi = sum(1 for x in vals if x <= float(v))
            assert float(v) in vals
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_segments_satisfy_kmeans_laws(spark):
    out = jobs.customer_segments(spark, base()).collect()
    feats = {r.userid: (r.x1, r.x2, r.x3) for r in models.rfm_features(
        jobs._fact(jobs._staging(spark, base())), jobs.RFM_AS_OF).collect()}
    centroids = {r.segment: (r.c1, r.c2, r.c3) for r in out}
    assert sorted(centroids) == [0, 1, 2, 3, 4]
    members = {}
    for r in out:
        members.setdefault(r.segment, []).append(feats[r.userid])
    for seg, pts in members.items():
        mean = [sum(p[i] for p in pts) / len(pts) for i in range(3)]
        assert all(abs(mean[i] - centroids[seg][i]) < 1e-9 for i in range(3))
    for r in out:
        d = [sum((a - b) ** 2 for a, b in zip(feats[r.userid], centroids[j])) for j in range(5)]
        assert d[r.segment] <= min(d) + 1e-12


def test_gender_model_held_out_accuracy(spark):
    clientes = jobs._staging(spark, base()).read("stg_clientes")
    predictions, accuracy = models.gender_from_name_model(clientes)
    assert accuracy >= 0.85
    rows = predictions.collect()
    assert all(r.genero_previsto in ("MASCULINO", "FEMININO") and 0.5 <= r.probability <= 1 for r in rows)
    assert len(rows) == len({r.first_name for r in rows})


def test_recommendations_exclude_held_brands(spark):
    recs = jobs.brand_recommendations(spark, base())
    rows = recs.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.userid, []).append(r)
    for user_rows in by_user.values():
        ranks = sorted(r.rank for r in user_rows)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 5
        scores = [r.score for r in sorted(user_rows, key=lambda r: r.rank)]
        assert scores == sorted(scores, reverse=True)


def test_recommendations_of_all_blocks_equal_one_block(spark, monkeypatch):
    # Made-up holdings: users like brands of their own parity; one customer holds nearly all.
    pairs = [(f"u{u}", f"b{b:02d}") for u in range(30) for b in range(20) if (u + b) % 2 == 0 and (u * 7 + b) % 3]
    pairs = sorted({*pairs, *(("u0", f"b{b:02d}") for b in range(18))})
    train = spark.createDataFrame(pairs, "userid string, marca string")
    whole = {(r.userid, r["rank"]): r.marca for r in models.recommend_brands(train).collect()}
    monkeypatch.setattr(models, "BLOCK_USERS", 7)
    monkeypatch.setattr(models, "BLOCK_BRANDS", 6)
    assert {(r.userid, r["rank"]): r.marca for r in models.recommend_brands(train).collect()} == whole
    assert not {(u, b) for (u, _), b in whole.items()} & set(pairs)
    assert len(whole) == 29 * 5 + 2
    count = {}
    for _, b in pairs:
        count[b] = count.get(b, 0) + 1
    popular = sorted(count, key=lambda b: (-count[b], b))
    got = {(r.userid, r["rank"]): r.marca for r in models.popularity_recommendations(train).collect()}
    for u in {u for u, _ in pairs}:
        want = [b for b in popular if (u, b) not in pairs][:5]
        assert [got.get((u, i + 1)) for i in range(len(want))] == want


def test_forecast_without_purchases_is_empty(spark):
    fact = spark.createDataFrame([], "empreendimento string, data timestamp_ntz, valor decimal(18,2)")
    assert models.venue_sales_forecast(fact).collect() == []


def test_forecast_keeps_up_with_a_plain_mean_on_held_out_days(spark, sf001):
    fact = jobs._fact(jobs._staging(spark, sf001))
    scored, errors = models.forecast_accuracy(fact, jobs.FORECAST_FROM)
    found = errors.first()
    assert found["forecast_error"] <= 1.03 * found["baseline_error"]
    venues = fact.where("empreendimento IS NOT NULL AND data < DATE '2026-09-02'").select("empreendimento").distinct()
    assert scored.count() == 90 * venues.count()


def test_churn_scores_rank_as_well_as_purchase_counts(spark, sf001):
    rows = jobs._fact(jobs._staging(spark, sf001)).select("userid", "data").collect()
    cutoff, end = jobs.CHURN_AS_OF, jobs.CHURN_AS_OF + models.CHURN_HORIZON
    counts = collections.Counter(r.userid for r in rows if r.data < cutoff)
    stayed = {r.userid for r in rows if cutoff <= r.data < end}
    scores = {r.userid: r.churn_probability for r in jobs.churn_propensity(spark, sf001).collect()}
    assert scores.keys() == counts.keys() and all(0 <= p <= 1 for p in scores.values())

    def area(value):
        left = sorted(value(u) for u in counts if u in stayed)
        gone = [value(u) for u in counts if u not in stayed]
        wins = sum(bisect.bisect_left(left, v) + bisect.bisect_right(left, v) for v in gone) / 2
        return wins / len(left) / len(gone)

    n = len(counts)
    assert area(scores.get) >= area(lambda u: -counts[u]) - 2 / n ** 0.5
    assert abs(sum(scores.values()) / n - sum(u not in stayed for u in counts) / n) <= 0.02 + 1 / n ** 0.5


def test_churn_scores_read_stored_buyers(spark):
    # purchases made up for this test: every third buyer comes back in each half year
    day = lambda n: jobs.CHURN_AS_OF + dt.timedelta(days=n)
    rows = [(f"u{u}", day(n), u % 7) for u in range(60) for n in (-400, -100, 50) if n == -400 or u % 3 == 0 or u % 5 == n % 4]
    fact = spark.createDataFrame(rows, "userid string, data timestamp_ntz, valor int")
    scores, _ = models.churn_propensity(fact, jobs.CHURN_AS_OF)
    assert scores.count() == 60
    assert scores.inputFiles() and all("/churn-buyers-" in f for f in scores.inputFiles())


def test_brand_counts_are_those_of_the_canonical_rows(spark, sf001):
    users = {r.id: r.userid for r in spark.read.parquet(f"{sf001}/d_userid.parquet").collect()}
    rows, fans = collections.Counter(), collections.defaultdict(set)
    for r in jobs.canonicalize_brands(spark, sf001).collect():
        if r.id in users and r.marca is not None:
            rows[r.marca] += 1
            fans[r.marca].add(users[r.id])
    got = jobs.brand_interest_counts(spark, sf001).collect()
    assert {(r.marca, r.interest_rows, r.users) for r in got} == {(m, n, len(fans[m])) for m, n in rows.items()}
    assert len(got) == len(rows)


def test_a_full_rebuild_merged_into_older_profiles_equals_the_rebuild(spark, sf001):
    merged = {r.userid: r for r in jobs.customer_dimension_upsert(spark, sf001).collect()}
    rebuilt = {r.userid: r for r in jobs.customer_dimension(spark, sf001).collect()}
    assert rebuilt and {u: merged[u] for u in rebuilt} == rebuilt

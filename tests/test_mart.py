"""Publishing: reruns, restarts, reloads, samples and merges."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.operators.registry import upsert
from vitrine.plans import mart
from vitrine.sources.store import TableStore


def fresh_dir():
    return tempfile.mkdtemp(prefix="vitrine-test-")


def _row(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


def contents(spark, root):
    store = TableStore(spark, root)
    return {name: sorted(map(_row, store.read(name).collect()), key=str) for name in mart.MART_TABLES}


@pytest.fixture(scope="module")
def inputs(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return jobs._inputs(spark, base)


@pytest.fixture(scope="module")
def uninterrupted(spark, inputs):
    root = fresh_dir()
    mart.refresh(spark, inputs, root, dt.date(2027, 1, 1))
    return root, contents(spark, root)


def test_rerun_publishes_same_contents(spark, inputs, uninterrupted):
    root, first = uninterrupted
    mart.refresh(spark, inputs, root, dt.date(2027, 1, 1))
    assert contents(spark, root) == first
    reg = TableStore(spark, root).read("d_userid")
    assert reg.count() == reg.select("id").distinct().count()


def test_facts_use_the_extended_registry(spark, inputs, uninterrupted):
    _, first = uninterrupted
    registered = {r[1] for r in first["d_userid"]}
    assert all(row[1] in registered for row in first["f_transacoes"])


@pytest.mark.parametrize("stop_after", [1, 2, 4, 7])
def test_restart_equals_uninterrupted(spark, inputs, uninterrupted, stop_after):
    _, expected = uninterrupted
    root = fresh_dir()
    with pytest.raises(InterruptedError):
        mart.refresh(spark, inputs, root, dt.date(2027, 1, 1), on_published=jobs.StopAfter(stop_after))
    mart.refresh(spark, inputs, root, dt.date(2027, 1, 1))
    assert contents(spark, root) == expected


def test_restart_job_reports_counts(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = fresh_dir()
    got = {r.table_name: r.rows for r in jobs.restart_refresh(spark, base, destination=root).collect()}
    assert set(got) == set(mart.MART_TABLES)
    again = {r.table_name: r.rows for r in jobs.restart_refresh(spark, base, destination=root).collect()}
    assert again == got


def test_reload_keeps_definition_and_never_doubles(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    src = spark.read.parquet(os.path.join(base, "stg_cadastros.parquet"))
    out = jobs.reload_mart_table(spark, base, destination=fresh_dir())
    assert out.schema == src.schema
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)


def test_upsert_semantics(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    assert sorted(map(tuple, upsert(target, updates, ["k"]).collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_sampled_refresh_is_separate_and_repeatable(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = fresh_dir()
    out = {r.table_name: (r.eligible, r.sampled) for r in
           jobs.sampled_test_refresh(spark, base, destination=root, n=500).collect()}
    assert out["stg_clientes"][1] == 500 and out["stg_cadastros"][1] == min(500, out["stg_cadastros"][0])
    tx = spark.read.parquet(os.path.join(base, "stg_transacoes.parquet"))
    assert out["stg_transacoes"][0] == tx.where(F.col("data") >= F.lit(dt.datetime(2017, 1, 1))).count()
    assert TableStore(spark, root).exists("d_clientes")
    a = mart.sample_rows(spark.read.parquet(os.path.join(base, "stg_clientes.parquet")), 50, 3).collect()
    b = mart.sample_rows(spark.read.parquet(os.path.join(base, "stg_clientes.parquet")), 50, 3).collect()
    assert a == b


def test_incremental_merge_is_idempotent(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    s = jobs._staging(spark, base)
    raw, contratos, registry = s.read("stg_transacoes"), s.read("d_contratos"), s.read("d_userid")
    inc = raw.where(F.col("carregado_em") >= F.lit(jobs.INCREMENT_FROM))
    merged = jobs.incremental_transaction_merge(spark, base, destination=fresh_dir())
    twice = mart.incremental_merge(merged, inc, contratos, registry)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    keys = merged.select(F.coalesce("transacaoid", F.lit("<null>")).alias("k"))
    assert merged.count() == keys.distinct().count()


def test_registry_snapshot_rerun_adds_nothing(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    root = fresh_dir()
    first = sorted(map(tuple, jobs.assign_user_ids(spark, base, destination=root).collect()))
    second = sorted(map(tuple, jobs.assign_user_ids(spark, base, destination=root).collect()))
    assert first == second
    assert len(TableStore(spark, root).versions("d_userid")) == 2
    prior = {r.id: r.userid for r in spark.read.parquet(os.path.join(base, "d_userid.parquet")).collect()}
    assert all(dict(first)[k] == v for k, v in prior.items())


def test_uncommitted_version_stays_invisible(spark):
    root = fresh_dir()
    store = TableStore(spark, root)
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    store.publish("t", first)
    # a write that stopped before its commit marker: files exist, no marker
    spark.createDataFrame([(2, "b")], "k int, v string").write.parquet(store.path_of("t", store.next_version("t")))
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]
    store.publish("t", spark.createDataFrame([(3, "c")], "k int, v string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(3, "c")]
    assert len(store.versions("t")) == 2


def test_newer_profiles_replace_older_ones_whole(spark):
    """Made-up customers: one updated with less detail, one untouched, one new."""
    row = lambda id, cpf, phone, year: (id, cpf, "Ana Lima", "1990-01-01", None, f"{id}@x.com", phone, None,
                                        dt.datetime(year, 3, 1))
    schema = ("id string, cpf string, nome string, nascimento string, genero string, email string, telefone string, "
              "cep string, atualizado timestamp_ntz")
    older = spark.createDataFrame([row("a", "1", "11987654321", 2024), row("b", "2", "11987654322", 2024)], schema)
    newer = spark.createDataFrame([row("a", "9", None, 2026), row("c", "3", None, 2026)], schema)
    seed = spark.createDataFrame([("a", "kept")], "id string, userid string")
    lexicon = spark.createDataFrame([("ana", "female")], "first_name string, gender string")
    store = TableStore(spark, fresh_dir())
    published = jobs._publish_profiles(store, older, seed, lexicon, jobs.AGE_AS_OF).collect()
    merge = lambda: {r.cpf: r for r in jobs._publish_profiles(store, newer, seed, lexicon, jobs.AGE_AS_OF, merge=True).collect()}
    merged = merge()
    assert len(published) == 2 and set(merged) == {"9", "2", "3"}
    assert merged["9"].userid == "kept" and merged["9"].telefone is None
    assert merged["2"] == next(r for r in published if r.cpf == "2")
    assert merge() == merged

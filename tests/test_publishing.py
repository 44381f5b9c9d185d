"""Publishing survives single-table jobs, crashes, changed inputs and failed rewrites."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine import jobs
from vitrine.plans import mart
from vitrine.sources.store import TableStore


def contents(spark, root):
    store = TableStore(spark, root)
    return {t: sorted(map(str, store.read(t).collect())) for t in mart.MART_TABLES}


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def clean(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("clean"))
    jobs.refresh_mart(spark, small, root)
    return contents(spark, root)


def test_refresh_replaces_tables_published_on_their_own(spark, small, clean, tmp_path):
    root = str(tmp_path)
    jobs.refresh_mart(spark, small, root)
    store = TableStore(spark, root)
    store.publish("f_transacoes", store.read("f_transacoes").limit(3))
    store.publish("f_transacoes", store.read("f_transacoes").limit(2))
    jobs.refresh_mart(spark, small, root)
    assert contents(spark, root) == clean


def test_refresh_after_a_crash_takes_new_data(spark, small, clean, tmp_path):
    root = str(tmp_path)
    inputs = jobs._inputs(spark, small)
    older = {**inputs, "stg_transacoes": inputs["stg_transacoes"].where(F.year("data") < 2020)}
    with pytest.raises(InterruptedError):
        mart.refresh(spark, older, root, jobs.AGE_AS_OF, on_published=jobs.StopAfter(2))
    jobs.refresh_mart(spark, small, root)
    assert contents(spark, root) == clean


def test_failed_rewrite_leaves_the_committed_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish("t", spark.createDataFrame([(1, "a")], "k int, v string"), version="000000000001")
    broken = spark.range(3).select(F.raise_error(F.lit("made up failure")).alias("k"), F.lit("b").alias("v"))
    with pytest.raises(Exception, match="made up failure"):
        store.publish("t", broken, version="000000000001", keep_definition=False)
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]
    store.publish("t", spark.createDataFrame([(2, "b")], "k int, v string"), version="000000000001")
    assert store.versions("t") == ["000000000001"]
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "b")]


def test_sample_does_not_depend_on_the_file_split(spark, small):
    rows = spark.read.parquet(os.path.join(small, "stg_interesses.parquet"))
    samples = [sorted(map(str, mart.sample_rows(df, 50, 3).collect())) for df in (rows, rows.repartition(13))]
    assert samples[0] == samples[1] and len(samples[0]) == 50


# Numbers made up for this test: country code with a valid number, and one that its plan does not allow.
NUMBERS = {
    "+1 415 555 0002": True, "+1 115 555 0002": False, "+351 912 345 678": True, "+351 812 345 678": False,
    "+34 612 345 678": True, "+34 112 345 678": False, "+33 6 12 34 56 78": True, "+33 06 12 34 56 78": False,
    "+44 7712 345678": True, "+44 0712 345678": False, "+49 30 1234567": True, "+49 0 30": False,
    "+54 9 11 2345 6789": True, "+54 8 11 2345 6789": False, "+56 9 1234 5678": True, "+56 0 1234 5678": False,
    "+57 301 234 5678": True, "+57 901 234 5678": False, "+598 94 123 456": True, "+598 54 123 456": False,
    "+81 90 1234 5678": True, "+81 00 1234 5678": False, "+55 11 98765-4321": True, "+55 10 98765-4321": False,
}

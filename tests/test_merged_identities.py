"""Merging userids of one person in the registry and all published tables."""

import datetime as dt
import os

import pytest

from tests.oracle import assert_same
from vitrine.plans import mart
from vitrine.sources.store import TableStore


def test_replacements_are_followed_over_several_merges(spark, tmp_path):
    """CPFs and userids are made up for this test."""
    store, day = TableStore(spark, str(tmp_path)), dt.date(2026, 1, 1)
    store.publish(mart.REGISTRY_TABLE, spark.createDataFrame([("1", "d"), ("2", "c"), ("3", "b"), ("4", "e")], "id string, userid string"))
    records = lambda *rows: spark.createDataFrame(rows, "id string, cpf string")
    first = records(("1", "123.456.789-09"), ("2", "12345678909"), ("3", "00000000000"), ("4", "00000000000"), ("3", None))
    assert {tuple(r) for r in mart.merge_split_identities(store, first, day).collect()} == {("d", "c")}
    second = first.union(records(("1", "98765432100"), ("3", "987654321 00")))
    assert {tuple(r) for r in mart.merge_split_identities(store, second, day).collect()} == {("c", "b")}
    assert {tuple(r) for r in store.read(mart.REPLACED_TABLE).collect()} == {("d", "b"), ("c", "b")}
    assert {tuple(r) for r in store.read(mart.REGISTRY_TABLE).collect()} == {("1", "b"), ("2", "b"), ("3", "b"), ("4", "e")}

"""Erasing customers who decline the terms from all tables and later refreshes."""

import collections
import datetime as dt
import os
from vitrine.plans import mart


def test_latest_answer_decides(spark):
    day = lambda d: d and dt.datetime(2026, 1, d)
    rows = [("a", day(1), False), ("a", day(2), True), ("b", day(1), True), ("b", day(2), False), ("c", day(1), True), ("c", day(1), False),
            ("d", None, False), ("e", day(1), None), ("f", day(1), False), ("f", day(2), None)]
    signups = spark.createDataFrame(rows, "userid string, cadastro timestamp_ntz, aceite_termos boolean")
    assert {r.userid for r in mart.declined_terms(signups).collect()} == {"b", "c", "f"}

"""Operators on small hand-built rows, odd rows included, against direct computations."""

import datetime as dt
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from vitrine import presets
from vitrine.functions.bands import age_band, age_years, parse_birth_date, value_band, value_band_order
from vitrine.operators.chains import chain_depth
from vitrine.operators import fill
from vitrine.session import materialize
from vitrine.operators.fill import group_fill, group_fill_single_window
from vitrine.operators.ranking import global_position, global_rank
from vitrine.operators.survivors import keep_first
from vitrine.plans import customers, facts

T = dt.datetime(2020, 1, 1)


def python_fill(rows, key_idx, col_idx, order_key):
    """Next later known value in the group, else the latest earlier one; null keys untouched."""
    out = [list(r) for r in rows]
    groups = {}
    for i, r in enumerate(rows):
        if r[key_idx] is not None:
            groups.setdefault(r[key_idx], []).append(i)
    for idx in groups.values():
        idx.sort(key=lambda i: order_key(rows[i]))
        for pos, i in enumerate(idx):
            if rows[i][col_idx] is None:
                later = [rows[j][col_idx] for j in idx[pos + 1:] if rows[j][col_idx] is not None]
                earlier = [rows[j][col_idx] for j in idx[:pos] if rows[j][col_idx] is not None]
                out[i][col_idx] = later[0] if later else (earlier[-1] if earlier else None)
    return [tuple(r) for r in out]


def _nulls_last(v):
    return (v is None, v if v is not None else 0)


ORDER = [("ts", True), ("id", True), ("v", True)]


def test_fill_example(spark):
    rows = [("k", T + dt.timedelta(days=i), f"r{i}", v) for i, v in enumerate([None, "A", None, "B", None])]
    rows.append((None, T, "x", None))
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id string, v string")
    got = {r.id: r.v for r in group_fill(df, "key", ["v"], ORDER).collect()}
    assert [got[f"r{i}"] for i in range(5)] == ["A", "A", "B", "B", "B"]
    assert got["x"] is None


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fill_matches_python_on_hot_keys_and_null_times(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        ts = None if rnd.random() < 0.15 else T + dt.timedelta(days=rnd.randint(0, 30), hours=rnd.randint(0, 3))
        v = None if rnd.random() < 0.6 else rnd.choice("PQRST")
        rows.append((key, ts, f"id{rnd.randint(0, 120):03d}", v))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id string, v string")

    def order_key(r):
        return (_nulls_last(r[1]), _nulls_last(r[2]), _nulls_last(r[3]))

    expected = sorted(python_fill(rows, 0, 3, order_key), key=str)
    for out in (group_fill(df, "key", ["v"], ORDER), group_fill_single_window(df, "key", ["v"], ORDER)):
        assert sorted((tuple(r) for r in out.collect()), key=str) == expected


def test_a_bulk_load_with_one_key_and_time_is_filled_by_many_tasks(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(fill, "materialize", lambda df, label: stored.append(materialize(df, label)) or stored[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [("hot", T, f"r{i:05d}", f"v{i}" if i % 997 == 5 else None) for i in range(4000)] + [("hot", T, "same", None)] * 4000
        df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id string, v string")
        got = group_fill(df, "key", ["v"], ORDER).collect()
        per_range = [r["count"] for r in stored[0].groupBy("__range").count().collect()]
        earlier = {r.id: r["__near_v"] for r in fill.carry_known(df, "key", ["v"], ORDER).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_range) > 4 and max(per_range) < 3000
    known = [i for i in range(4000) if i % 997 == 5]
    want = {f"r{i:05d}": f"v{next((k for k in known if k >= i), known[-1])}" for i in range(4000)}
    assert {r.id: r.v for r in got} == {**want, "same": f"v{known[-1]}"} and len(got) == len(rows)
    assert earlier["r00005"] is None and earlier["r00006"] == "v5" and earlier["same"] == f"v{known[-1]}"


def test_only_frequent_keys_are_dealt_into_ranges(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(fill, "materialize", lambda df, label: stored.append(materialize(df, label)) or stored[-1])
    small = [(f"k{i % 200}", T, f"r{i:03d}", "v" if i < 200 else None) for i in range(400)] + [(None, T, "none", None)] * 100
    schema = "key string, ts timestamp_ntz, id string, v string"
    got = group_fill(spark.createDataFrame(small, schema), "key", ["v"], ORDER).collect()
    assert sorted((r.id, r.v) for r in got if r.key) == [(f"r{i:03d}", "v") for i in range(400)] and len(got) == 500
    assert stored == []
    placeholder = [("000", T, f"p{i}", "w" if i == 3 else None) for i in range(50)]
    got = group_fill(spark.createDataFrame(small + placeholder, schema), "key", ["v"], ORDER).collect()
    assert [r.v for r in got if r.key == "000"] == ["w"] * 50 and len(got) == 550
    assert stored[0].count() == 50


def test_keep_first_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5), ("a", 3)], "k string, v int")
    got = sorted((tuple(r) for r in keep_first(df, ["k"], [("v", True)]).collect()), key=str)
    assert got == sorted([(None, 1), ("a", 3)], key=str)


def test_country_codes_are_no_prefixes_of_others():
    codes = [*presets.PHONE_PLANS, presets.BR_COUNTRY_CODE]
    assert len(codes) == len(set(codes)) > 200
    assert [(a, b) for a in codes for b in codes if a != b and b.startswith(a)] == []


def test_age_band_examples(spark):
    cases = [("2006-01-05", "18 a 29"), ("2006-01-06", "< 18"), ("2030-01-01", "< 18"), ("1990-02-30", "desconhecido"),
             ("bad", "desconhecido"), ("", "desconhecido"), ("05/01/2006", "desconhecido"), (None, "desconhecido"),
             ("1600-01-01", "desconhecido"), ("1950-01-01", "70+")]
    df = spark.createDataFrame(cases, "d string, want string")
    out = df.select(age_band(age_years(parse_birth_date(F.col("d")), dt.date(2024, 1, 1))).alias("b"))
    assert [r.b for r in out.collect()] == [w for _, w in cases]


def test_value_band_examples(spark):
    cases = [(-5.0, 1), (99.99, 1), (100.0, 2), (300.0, 2), (300.01, 3), (500.0, 3), (750.0, 4), (1000.0, 5),
             (1000.01, 6), (None, 0), (float("nan"), 0)]
    df = spark.createDataFrame(cases, "v double, want int")
    band = value_band(F.col("v"), check_nan=True)
    got = [r.o for r in df.select(value_band_order(band).alias("o")).collect()]
    assert got == [w for _, w in cases]


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()[:20]


CLIENT_SCHEMA = ("id string, cpf string, nome string, email string, nascimento string, genero string, "
                 "telefone string, cep string, atualizado timestamp_ntz")


def golden_clients(spark):
    # made-up customer records for the test
    rows = [
        ("CRM-1", "11111111111", "Ana Souza", "ana@gmai.com", "1990-05-10", None, "(11) 98765-4321", "01310100",
         dt.datetime(2020, 1, 1)),
        ("APP-3", "11111111111", None, None, None, "FEMININO", None, "04538132", dt.datetime(2021, 3, 1)),
        ("WIFI-7", None, "Ana Souza", "ana@gmai.com", None, None, None, None, dt.datetime(2023, 6, 1)),
        ("CRM-2", None, "Thiago Lima", "t@hotmial.com", "2006-01-05", "FEMININO", "123", None, dt.datetime(2022, 1, 1)),
        ("APP-4", None, None, "x@yahool.com", "bad", "OUTRO", None, None, dt.datetime(2022, 2, 1)),
        ("CRM-5", None, "Sem Contato", None, None, None, None, None, dt.datetime(2022, 3, 1)),
        ("CRM-6", "22222222222", "Kelly Junior", None, "1950-01-01", None, None, None, dt.datetime(2016, 1, 1)),
    ]
    return spark.createDataFrame(rows, CLIENT_SCHEMA)


def lexicon(spark):
    return spark.createDataFrame([("Ana", "female"), ("Maria", "female"), ("Pedro", "male")],
                                 "first_name string, gender string")


def empty_registry(spark):
    return spark.createDataFrame([], "id string, userid string")


def test_golden_customers(spark):
    clientes = golden_clients(spark)
    registry = customers.assign_user_ids(clientes, empty_registry(spark))
    reg = {r.id: r.userid for r in registry.collect()}
    assert set(reg) == {"CRM-1", "APP-3", "WIFI-7", "CRM-2", "APP-4", "CRM-6"}
    dim = customers.customer_dimension(clientes, registry, lexicon(spark), dt.date(2024, 1, 1))
    got = {r.userid: r for r in dim.collect()}
    assert set(got) == {h("11111111111"), h("APP-4"), h("t@hotmial.comThiago Lima")}
    ana = got[h("11111111111")]
    assert (ana.cpf, ana.nome, ana.nascimento, ana.genero, ana.email, ana.telefone, ana.cep, ana.faixa_etaria,
            ana.atualizado) == ("11111111111", "Ana Souza", dt.date(1990, 5, 10), "FEMININO", "ana@gmail.com",
                                "5511987654321", "04538132", "30 a 39", dt.datetime(2023, 6, 1))
    app4 = got[h("APP-4")]
    assert (app4.genero, app4.email, app4.nascimento, app4.faixa_etaria) == ("NÃO INFORMADO", "x@yahoo.com", None,
                                                                           "desconhecido")
    thiago = got[h("t@hotmial.comThiago Lima")]
    assert (thiago.genero, thiago.email, thiago.telefone, thiago.faixa_etaria) == ("MASCULINO", "t@hotmail.com",
                                                                                   None, "18 a 29")
    assert h("12345678909") == "7ec94663084bd506d4f0"


def test_sticky_ids_on_second_run(spark):
    first = customers.assign_user_ids(golden_clients(spark), empty_registry(spark)).collect()
    registry = spark.createDataFrame(first, "id string, userid string")
    # made-up customer records for the test
    changed = golden_clients(spark).withColumn(
        "cpf", F.when(F.col("id") == "CRM-2", F.lit("33333333333")).otherwise(F.col("cpf")))
    extra = spark.createDataFrame([("APP-9", "33333333333", "Outro Nome", None, None, None, None, None,
                                    dt.datetime(2023, 1, 1))], CLIENT_SCHEMA)
    second = {r.id: r.userid for r in customers.assign_user_ids(changed.unionByName(extra), registry).collect()}
    assert second["CRM-2"] == h("t@hotmial.comThiago Lima")
    assert second["APP-9"] == h("33333333333")
    assert {r.id: r.userid for r in first} == {k: v for k, v in second.items() if k != "APP-9"}
    rerun = customers.assign_user_ids(changed.unionByName(extra),
                                      spark.createDataFrame(list(second.items()), "id string, userid string"))
    assert rerun.count() == len(second)


def test_transaction_rules_on_hand_built_rows(spark):
    registry = customers.assign_user_ids(golden_clients(spark), empty_registry(spark))
    contratos = spark.createDataFrame([("M1", "C1", "Alfa", None, None), ("M1", "C1", "Beta", None, None),
                                       ("M1", None, "Quiosque", None, None)],
                                      "ue string, contrato string, rede string, categoria string, ramo string")
    d = dt.datetime
    rows = [("T1", "CRM-1", d(2017, 1, 1), 100.0, "M1", "C1"), ("T2", "WIFI-7", d(2020, 1, 1), None, "M1", None),
            ("T3", "CRM-6", d(2020, 1, 1), 1000.01, "M2", "C9"), ("T4", "CRM-5", d(2020, 1, 1), 50.0, "M1", "C1"),
            ("T5", "CRM-1", d(2016, 12, 31), 50.0, "M1", "C1"), (None, "CRM-1", d(2020, 1, 1), 10.0, "M2", "C9"),
            (None, "CRM-2", d(2020, 1, 2), 20.0, "M2", "C9")]
    t = spark.createDataFrame(rows, "transacaoid string, id string, data timestamp_ntz, valor double, "
                                    "empreendimento string, contrato string").select(
        "transacaoid", "id", F.lit("L1").alias("loja"), F.lit("PDV").alias("origem"), "empreendimento", "contrato",
        F.lit(None).cast("string").alias("campanhaid"), "data", F.col("valor").cast("decimal(18,2)").alias("valor"))
    got = {r.transacaoid: r for r in facts.transaction_fact(t, contratos, registry).collect()}
    assert set(got) == {"T1", "T2", "T3", None}
    assert (got["T1"].rede, got["T1"].ordem_faixa_valor) == ("Alfa", 2)
    assert (got["T2"].rede, got["T2"].ordem_faixa_valor) == ("Quiosque", 0)
    assert (got["T3"].rede, got["T3"].ordem_faixa_valor) == (None, 6)
    assert (float(got[None].valor), got[None].ordem_faixa_valor) == (10.0, 1)


def test_global_rank_and_position(spark):
    rnd = random.Random(5)
    vals = [rnd.randint(0, 30) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int")
    ranks = {r.i: r.rank for r in global_rank(df, [("v", True)], "rank", partitions=7).collect()}
    assert all(ranks[i] == 1 + sum(1 for w in vals if w < v) for i, v in enumerate(vals))
    pos = sorted(r.position for r in global_position(df, [("v", True), ("i", True)], partitions=5).collect())
    assert pos == list(range(1, 501))


def test_chain_depth(spark):
    links = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("d", "c"), ("e", None), ("f", "e")],
                                  "node string, parent string")
    got = {r.node: r.depth for r in chain_depth(links).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 0, "f": 1}


def union_find_components(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm_cpf(c):
        if c is None:
            return None
        d = c.replace(".", "").replace("-", "").replace(" ", "")
        return d if len(d) == 11 and d.isdigit() and len(set(d)) > 1 else None

    def norm_email(e):
        if e is None:
            return None
        e = e.strip().lower()
        return e if e and "@" in e else None

    owner = {}
    for rid, cpf, email in rows:
        find(rid)
        for key in (("c", norm_cpf(cpf)), ("e", norm_email(email))):
            if key[1] is None:
                continue
            if key in owner:
                a, b = find(owner[key]), find(rid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[key] = rid
    members = {}
    for x in parent:
        members.setdefault(find(x), []).append(x)
    return {x: (min(members[find(x)]), len(members[find(x)])) for x in parent}


def test_rekey_keeps_every_row_of_a_hot_id(spark):
    from vitrine.operators.rekey import attach_user_id, rekey
    rows = [("CRM-0", i) for i in range(3000)] + [(f"APP-{i % 50}", i) for i in range(500)] + [(None, 1)]
    df = spark.createDataFrame(rows, "id string, n int")
    registry = spark.createDataFrame([("CRM-0", "u0")] + [(f"APP-{i}", f"u{i + 1}") for i in range(40)],
                                     "id string, userid string")
    got = sorted(map(tuple, rekey(df, registry).collect()))
    want = sorted((n, "u0" if i == "CRM-0" else f"u{int(i[4:]) + 1}") for i, n in rows
                  if i is not None and (i == "CRM-0" or int(i[4:]) < 40))
    assert got == want
    assert attach_user_id(df, registry).count() == len(rows)


def test_purchases_of_a_frequent_id_are_dealt_over_tasks(spark):
    purchases = spark.range(4000).select(
        F.concat(F.lit("T"), "id").alias("transacaoid"), F.when(F.col("id") % 2 == 0, "CRM-0").otherwise(F.concat(F.lit("APP-"), "id")).alias("id"),
        F.lit(T).cast("timestamp_ntz").alias("data"), F.lit(5).cast("decimal(18,2)").alias("valor"),
        *[F.lit("x").alias(c) for c in ("loja", "origem", "empreendimento", "contrato", "campanhaid")])
    registry = purchases.select("id").distinct().withColumn("userid", F.concat(F.lit("u"), "id"))
    contracts = spark.createDataFrame([("x", "x", "r", "c", "b")], "ue string, contrato string, rede string, categoria string, ramo string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = facts.enriched_purchases(purchases, contracts.hint("broadcast"), registry).select("transacaoid", "userid")
        tasks = rows.groupBy(F.spark_partition_id().alias("task")).count().collect()
        users = dict(rows.groupBy("userid").count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in tasks) == 4000 and max(r["count"] for r in tasks) < 1200
    assert len(users) == 2001 and users["uCRM-0"] == 2000

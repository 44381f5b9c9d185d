"""Streams over feeds of several files equal the batch computations of the same rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.oracle import assert_same
from vitrine import jobs
from vitrine.plans import facts, reports
from vitrine.streaming.wifi import merge_segments, wifi_visits_batch


def feed(spark, base, loads):
    """Write each DataFrame of ``loads`` as its own file(s) of a folder table, in order."""
    root = tempfile.mkdtemp(prefix="vitrine-feed-")
    for name in ("d_contratos", "d_userid", "lexico_nomes"):
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def write_loads(root, table, loads):
    for df in loads:
        df.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{table}.parquet"))


def purchases_with_late_resends(spark, base):
    raw = spark.read.parquet(os.path.join(base, "stg_transacoes.parquet"))
    # made-up late re-sends: the same ids loaded again later with another amount
    resent = raw.where(F.col("transacaoid").endswith("7")).select(
        *[F.col(c) for c in raw.columns if c not in ("valor", "carregado_em")],
        (F.col("valor") + 1).cast("decimal(18,2)").alias("valor"),
        (F.col("carregado_em") + F.expr("INTERVAL 400 DAYS")).alias("carregado_em")).select(*raw.columns)
    rows = raw.unionByName(resent)
    year = F.year("carregado_em")
    return rows, [rows.where(year <= 2019), rows.where((year > 2019) & (year <= 2023)), rows.where(year > 2023)]


def first_arrival_batch(rows, contratos, registry):
    from vitrine.operators.contracts import enrich_contracts
    from vitrine.operators.rekey import rekey
    from vitrine.operators.survivors import keep_first
    cols = ["transacaoid", "id", "loja", "data", "origem", "valor", "empreendimento", "contrato", "campanhaid",
            "carregado_em"]
    e = enrich_contracts(rekey(facts.purchases_since(rows).select(*cols), registry), contratos)
    first = keep_first(e, ["transacaoid"], [("carregado_em", True)] + facts.FACT_ORDER)
    return facts.with_value_bands(first).select(*facts.FACT_COLUMNS)


def test_stream_fact_keeps_first_arrival(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows, loads = purchases_with_late_resends(spark, base)
    root = feed(spark, base, loads)
    dest = tempfile.mkdtemp()
    write_loads(root, "stg_transacoes", loads[:2])
    jobs.stream_transaction_fact(spark, root, destination=dest)
    write_loads(root, "stg_transacoes", loads[2:])
    got = jobs.stream_transaction_fact(spark, root, destination=dest)
    s = jobs._staging(spark, base)
    expected = first_arrival_batch(rows, s.read("d_contratos"), s.read("d_userid"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_stream_hourly_counts_every_row_once_across_restarts(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows, loads = purchases_with_late_resends(spark, base)
    root = feed(spark, base, loads)
    write_loads(root, "stg_transacoes", loads[:2])
    dest = tempfile.mkdtemp()
    jobs.stream_venue_sales_hourly(spark, root, destination=dest)
    write_loads(root, "stg_transacoes", loads[2:])
    got = jobs.stream_venue_sales_hourly(spark, root, destination=dest)
    expected = reports.venue_sales_hourly(rows)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_stream_late_arrivals_matches_sql(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = jobs.stream_late_arrivals(spark, base, destination=tempfile.mkdtemp())
    assert_same(got, base, reports.LATE_ARRIVALS_SQL)


def test_stream_visits_equal_batch_islands(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sessions = spark.read.parquet(os.path.join(base, "historico_acessos_individuais_wifi.parquet"))
    parts = [sessions.where(F.pmod(F.hash("started", "closed"), F.lit(3)) == i) for i in range(3)]
    root = feed(spark, base, parts)
    dest = tempfile.mkdtemp()
    write_loads(root, "historico_acessos_individuais_wifi", parts[:1])
    jobs.stream_wifi_visits(spark, root, destination=dest)
    write_loads(root, "historico_acessos_individuais_wifi", parts[1:])
    got = jobs.stream_wifi_visits(spark, root, destination=dest)
    expected = wifi_visits_batch(sessions)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_visit_gap_is_strict(spark):
    t = dt.datetime(2024, 1, 1)
    m = dt.timedelta(minutes=1)

    def visits(starts):
        rows = [(1, "M1", s, s, 1) for s in starts]
        df = spark.createDataFrame(rows, "id bigint, empreendimento string, first timestamp_ntz, "
                                         "last timestamp_ntz, sessions bigint")
        return sorted((r.visit_start, r.visit_end, r.sessions) for r in merge_segments(df).collect())

    assert visits([t + 87 * m, t, t + 29 * m, t + 58 * m]) == [(t, t + 117 * m, 4)]
    assert visits([t, t + 30 * m]) == [(t, t + 30 * m, 1), (t + 30 * m, t + 60 * m, 1)]


def test_stream_registration_is_sticky(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    clientes = spark.read.parquet(os.path.join(base, "stg_clientes.parquet"))
    parts = [clientes.where(F.year("atualizado") <= 2018), clientes.where(~(F.year("atualizado") <= 2018)
                                                                          | F.col("atualizado").isNull())]
    root = feed(spark, base, parts)
    write_loads(root, "stg_clientes", parts)
    got = {r.id: r.userid for r in jobs.stream_new_user_registration(spark, root, destination=tempfile.mkdtemp()).collect()}
    prior = {r.id: r.userid for r in spark.read.parquet(os.path.join(base, "d_userid.parquet")).collect()}
    assert all(got[k] == v for k, v in prior.items())
    batch = {r.id for r in jobs.assign_user_ids(spark, base).collect()}
    assert set(got) == batch


def test_registration_stores_only_new_entries(spark):
    from vitrine.plans import customers
    from vitrine.streaming.registration import RegistrationSink
    # customers made up for this test
    day = dt.datetime(2024, 1, 1)
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'atualizado' else 'string'}" for c in customers.CUSTOMER_COLUMNS)
    record = lambda i: (f"CRM-{i}", None, f"Nome {i}", None, None, f"n{i}@example.com", None, None, day)
    load = lambda ids: spark.createDataFrame([record(i) for i in ids], schema)
    sink = RegistrationSink(spark, tempfile.mkdtemp(), spark.createDataFrame([("CRM-0", "u0")], "id string, userid string"),
                            whole_every=3)
    seen = {"CRM-0": "u0"}
    for batch, ids in enumerate([range(0, 4), range(3, 6), range(5, 9), range(8, 10)]):
        sink(load(ids), batch)
        added = {r.id: r.userid for r in sink.store.read("d_userid_novos").collect()}
        assert set(added) == {f"CRM-{i}" for i in ids} - set(seen)
        seen.update(added)
        assert sorted(map(tuple, sink.registry().collect())) == sorted(seen.items())
    assert sink.store.versions("d_userid") == [f"{2:012d}"]


def test_registration_from_related_history_equals_full_recompute(spark):
    from vitrine.plans import customers
    from vitrine.streaming.registration import RegistrationSink
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    clientes = spark.read.parquet(os.path.join(base, "stg_clientes.parquet")).select(*customers.CUSTOMER_COLUMNS)
    initial = spark.read.parquet(os.path.join(base, "d_userid.parquet"))
    first = clientes.where(F.pmod(F.xxhash64("id", "atualizado"), F.lit(2)) == 0)
    second = clientes.subtract(first).unionByName(first.limit(5))
    sink = RegistrationSink(spark, tempfile.mkdtemp(), initial)
    sink(first, 0)
    sink(second, 1)
    after_first = customers.assign_user_ids(first, initial)
    expected = customers.assign_user_ids(first.unionByName(second), after_first)
    assert sorted(map(tuple, sink.registry().collect())) == sorted(map(tuple, expected.collect()))


# columns of small tables made up for the tests of backlogs
BACKLOG = {
    "stg_clientes": ["concat('CRM-', id) AS id", "string(null) AS cpf", "concat('Nome ', id) AS nome", "string(null) AS nascimento",
                     "string(null) AS genero", "concat(id, '@example.com') AS email", "string(null) AS telefone",
                     "string(null) AS cep", "timestamp_ntz'2024-01-01 00:00:00' AS atualizado"],
    "stg_transacoes": ["concat('T', id % 20) AS transacaoid", "'CRM-1' AS id", "'L' AS loja", "'app' AS origem", "'V' AS empreendimento",
                       "'C' AS contrato", "string(null) AS campanhaid", "timestamp_ntz'2024-01-01 10:00:00' AS data",
                       "decimal(5) AS valor", "timestamp_ntz'2024-01-03 00:00:00' AS carregado_em"],
    "historico_acessos_individuais_wifi": ["id % 10 AS id", "'V' AS empreendimento", "timestamp_ntz'2024-01-01 10:00:00' AS started",
                                           "timestamp_ntz'2024-01-01 11:00:00' AS closed"],
    "d_userid": ["concat('CRM-', id) AS id", "concat('u', id) AS userid"],
    "d_contratos": ["'V' AS ue", "'C' AS contrato", "'R' AS rede", "'K' AS categoria", "'B' AS ramo"],
}


def batches_of_a_backlog(spark, table, job):
    """Batches that ``job`` takes for 30 rows that wait in six files, and the rows it returns."""
    base, dest = tempfile.mkdtemp(), tempfile.mkdtemp()
    spark.range(30).selectExpr(*BACKLOG[table]).repartition(6).write.parquet(f"{base}/{table}.parquet")
    for name, rows in (("d_userid", 3), ("d_contratos", 1)):
        spark.range(rows).selectExpr(*BACKLOG[name]).write.parquet(f"{base}/{name}.parquet")
    rows = job(spark, base, destination=dest).collect()
    return len([n for n in os.listdir(f"{dest}/_checkpoint/commits") if n.isdigit()]), rows


def test_backlog_of_customers_is_one_batch(spark):
    batches, rows = batches_of_a_backlog(spark, "stg_clientes", jobs.stream_new_user_registration)
    assert (batches, len({r.id for r in rows}), len(rows)) == (1, 30, 30)


def test_backlog_of_purchases_is_one_batch_of_the_fact(spark):
    batches, rows = batches_of_a_backlog(spark, "stg_transacoes", jobs.stream_transaction_fact)
    assert (batches, len({r.transacaoid for r in rows}), len(rows)) == (1, 20, 20)


def test_backlog_of_purchases_is_one_batch_of_hourly_sales(spark):
    batches, rows = batches_of_a_backlog(spark, "stg_transacoes", jobs.stream_venue_sales_hourly)
    assert (batches, [r.transactions for r in rows]) == (1, [30])


def test_backlog_of_purchases_is_one_batch_of_late_loads(spark):
    batches, rows = batches_of_a_backlog(spark, "stg_transacoes", jobs.stream_late_arrivals)
    assert (batches, len(rows)) == (1, 1)


def test_backlog_of_connections_is_one_batch_of_visits(spark):
    batches, rows = batches_of_a_backlog(spark, "historico_acessos_individuais_wifi", jobs.stream_wifi_visits)
    assert (batches, sorted(r.sessions for r in rows)) == (1, [3] * 10)

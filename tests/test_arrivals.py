"""Registration in order of arrival: batches and restarts make no difference."""

import datetime as dt
import hashlib
import random

import pytest

from vitrine import jobs
from vitrine.streaming.arrivals import ArrivalRegistry
from vitrine.plans.customers import CUSTOMER_COLUMNS

SCHEMA = "id string, cpf string, nome string, nascimento string, genero string, email string, telefone string, cep string, atualizado timestamp_ntz"
T = dt.datetime(2026, 1, 1)


def arrivals(seed):
    """Made-up records in record order: repeated ids, shared emails and names, missing values, equal times."""
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        time = None if rng.random() < 0.1 else T + dt.timedelta(hours=rng.randint(0, 20))
        rows.append((f"r{rng.randint(0, 120):03d}", rng.choice([None, None, "1", "2", "3"]), rng.choice([None, "ana", "bia"]), None, None,
                     rng.choice([None, "x@a", "y@a", "z@a"]), None, None, time))
    rows += rows[:20]
    last = lambda v: (v is None, v or "")
    return sorted(rows, key=lambda r: ((r[8] is None, r[8] or T), *map(last, r[:8])))


def one_by_one(rows, registry):
    """The registry after each record is looked at by itself."""
    registry, cpfs = dict(registry), {}
    for r in rows:
        id_, cpf, nome, email = r[0], r[1], r[2], r[5]
        key = email + nome if email is not None and nome is not None else None
        found = cpf or cpfs.get(key)
        if id_ not in registry and (found or email is not None):
            registry[id_] = hashlib.sha256((found or key or id_).encode()).hexdigest()[:20]
        if cpf and key:
            cpfs[key] = cpf
    return registry


@pytest.mark.parametrize("seed, cuts", [(1, []), (2, [1, 70, 71, 200]), (3, [100, 200])])
def test_batches_do_not_matter(spark, tmp_path, seed, cuts):
    rows, initial = arrivals(seed), {"r001": "kept", "other": "kept too"}
    sink = ArrivalRegistry(spark, str(tmp_path), spark.createDataFrame(list(initial.items()), "id string, userid string"))
    for log in (sink.pairs, sink.cpfs):
        log.fold_every = 2
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        batch = spark.createDataFrame(rows[a:b], SCHEMA).repartition(3)
        sink(batch, i)
        if i % 2:
            sink(batch, i)  # repeated after a failure
    got = [tuple(r) for r in sink.registry().collect()]
    assert len(got) == len(dict(got)) and dict(got) == one_by_one(rows, initial)


def test_a_restarted_stream_goes_on_where_it_stopped(spark, tmp_path):
    rows, feed = arrivals(4), str(tmp_path / "feed")
    initial = spark.createDataFrame([("r002", "kept")], "id string, userid string")
    for a, b in ((0, 150), (150, 320)):
        spark.createDataFrame(rows[a:b], SCHEMA).repartition(2).write.mode("append").parquet(f"{feed}/stg_clientes.parquet")
        registry = jobs.register_arrivals(spark, feed, str(tmp_path / "out"), initial)
    want = one_by_one(rows, {"r002": "kept"})
    assert dict(tuple(r) for r in registry.collect()) == want
    assert {tuple(r) for r in jobs.register_arrivals(spark, feed, str(tmp_path / "out"), initial).collect()} == set(want.items())
    assert CUSTOMER_COLUMNS == [f.split()[0] for f in SCHEMA.split(", ")]

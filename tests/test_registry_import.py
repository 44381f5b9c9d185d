"""Importing a registry kept as one JSON object, read by many tasks."""

import json
import random

import pytest

from vitrine.plans import mart
from vitrine.sources.json_members import DamagedFile, read_members
from vitrine.sources.store import TableStore


@pytest.fixture()
def small_blocks(spark):
    """Files are split every few hundred bytes, so that texts and escapes cross the blocks' edges."""
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def made_up_pairs(n=1500, seed=1):
    rng = random.Random(seed)
    text = lambda: "".join(rng.choices(['"', "\\", "a", "ã", "😀", ",", ":", "{", "}", " ", "\n", "\u2028", "/"], k=rng.randint(0, 12)))
    return [(text(), text()) for _ in range(n)]


@pytest.mark.parametrize("ascii_only", [True, False])
def test_members_equal_a_plain_reading(spark, small_blocks, tmp_path, ascii_only):
    pairs = made_up_pairs()
    dump = lambda x: json.dumps(x, ensure_ascii=ascii_only)
    path = tmp_path / "registry.json"
    path.write_text(" {" + ",".join(f"{dump(k)}:{' ' * (i % 3)}{dump(v)}\n"[:None if i % 5 else -1]
                                    for i, (k, v) in enumerate(pairs)) + "}\n", encoding="utf-8")
    got = [tuple(r) for r in read_members(spark, str(path)).collect()]
    assert len(got) == len(dict(pairs)) and dict(got) == json.loads(path.read_text(encoding="utf-8")) == dict(pairs)


def test_damaged_files_raise_and_leave_the_registry(spark, tmp_path):
    store, path = TableStore(spark, str(tmp_path / "mart")), tmp_path / "registry.json"
    assert mart.import_registry(store, str(path)).count() == 0  # missing
    path.write_text('{"a": "1", "b\\u00e3 \\"": "2"}')
    want = {("a", "1"), ('bã "', "2")}
    assert {tuple(r) for r in mart.import_registry(store, str(path)).collect()} == want
    version = store.current_version(mart.REGISTRY_TABLE)
    mart.import_registry(store, str(path))
    assert store.current_version(mart.REGISTRY_TABLE) == version
    whole = '{"a": "1", "c": "3"}'
    for text in [*(whole[:i] for i in range(0, len(whole), 3)), '{"a": 1}', '{"a": null, "c": "3"}', '["a"]', whole + "x",
                 '{"a": "1",}', '{"a" "1"}', '{"a": {"b": "c"}}', '{,"a": "1"}', whole + whole]:
        path.write_text(text)
        with pytest.raises(DamagedFile):
            mart.import_registry(store, str(path))
    for text in ('{"z": "\\x"}', '{"z": "a\nb"}'):
        path.write_text(text)
        with pytest.raises(Exception, match="(?i)malformed|control"):
            mart.import_registry(store, str(path))
    assert {tuple(r) for r in mart.previous_registry(store, None).collect()} == want
    path.write_text('{"a": "9", "d": "4", "d": "5"}')  # registered ids keep their userid
    assert {tuple(r) for r in mart.import_registry(store, str(path)).collect()} == want | {("d", "5")}
    path.write_text(" { } ")
    assert read_members(spark, str(path)).count() == 0

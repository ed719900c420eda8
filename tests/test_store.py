"""The versioned table store: commits, parts and stops before a commit."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from tallyhouse.sources.store import TableStore

SCHEMA = "k bigint, t timestamp_ntz, part string"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_parts_are_replaced_and_empty_parts_dropped(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"), fresh=True)
    d = dt.datetime
    store.write_parts("t", rows(spark, [(1, d(2024, 1, 5), "a"), (2, d(2024, 2, 5), "b")]),
                      "part", ["a", "b"], run_key="r1", track="t")
    m = store.manifest("t")
    assert m.rows == 2 and m.max_value == d(2024, 2, 5)
    # Rewrite part a only; part b keeps its folder.
    store.write_parts("t", rows(spark, [(3, d(2024, 1, 9), "a")]), "part", ["a"],
                      run_key="r2", track="t")
    schema = "k bigint, t timestamp_ntz"
    assert sorted(r.k for r in store.read("t", spark.createDataFrame([], schema).schema)
                  .collect()) == [2, 3]
    # Touching b with no rows drops it.
    store.write_parts("t", rows(spark, []), "part", ["b"], run_key="r3", track="t")
    assert [p.part for p in store.manifest("t").parts] == ["a"]


def test_a_stop_before_commit_leaves_the_previous_version(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root, fresh=True)
    df = spark.createDataFrame([(1,)], "k bigint")
    store.write_whole("t", df, run_key="first")

    def stop(names):
        raise RuntimeError("stop")

    store.before_commit = stop
    with pytest.raises(RuntimeError):
        store.write_whole("t", spark.createDataFrame([(2,), (3,)], "k bigint"), run_key="second")
    reopened = TableStore(spark, root)
    assert reopened.manifest("t").run_key == "first"
    assert [r.k for r in reopened.read("t", df.schema).collect()] == [1]


def test_rows_outside_touched_parts_are_rejected(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"), fresh=True)
    with pytest.raises(ValueError):
        store.write_parts("t", rows(spark, [(1, None, "x")]), "part", ["a"], run_key="r")
    assert store.manifest("t").version == 0
    assert store.read("t", rows(spark, []).drop("part").schema).where(F.lit(True)).count() == 0


def test_a_transaction_commits_tables_together_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = TableStore(spark, root, fresh=True)
    one = spark.createDataFrame([(1,)], "k bigint")
    with store.transaction():
        store.write_whole("a", one, run_key="r1")
        store.write_whole("b", one, run_key="r1")
    with pytest.raises(RuntimeError):
        with store.transaction():
            store.write_whole("a", spark.createDataFrame([(2,)], "k bigint"), run_key="r2")
            raise RuntimeError("stop mid-run")
    reopened = TableStore(spark, root)
    assert reopened.manifest("a").run_key == "r1" and reopened.manifest("b").run_key == "r1"
    assert store.manifest("a").run_key == "r1"

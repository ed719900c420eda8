"""Operator properties checked against brute force or exact round trips."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.money import discounted_price
from tallyhouse.functions.text import (FORBIDDEN_CHARACTERS, FORBIDDEN_KEYWORDS, forbidden_pattern,
                                       regex_position, trim_text)
from tallyhouse.functions.time import wall_clock_to_utc
from tallyhouse.operators.aggregate import top_k_ranked
from tallyhouse.operators.identity import identity_keys
from tallyhouse.operators.quality import check_unique
from tallyhouse.operators.sketches import approx_distinct, group_quantiles

# Made-up note texts, including odd ones: astral characters, accents, tabs.
NOTES = ["a + b", "DrOp", "Walter", "reunion", "0.15", "promoção", "select", "D'Avila", "a -- b",
         "", None, "\U0001F600 x;y", "ÁLTER", "inſert", "prefix\tmerge", "Union all", "x|y",
         "\U0001F600\U0001F600 update", "no match at all"]


def brute_position(text):
    """First 1-based code-point index where a forbidden character or keyword starts.

    Keywords match in any ASCII letter case only; accented or other look-alike
    letters never fold into them.
    """
    if text is None:
        return None
    for i, ch in enumerate(text):
        if ch in FORBIDDEN_CHARACTERS:
            return i + 1
        for word in FORBIDDEN_KEYWORDS:
            piece = text[i:i + len(word)]
            if piece.isascii() and piece.lower() == word:
                return i + 1
    return 0


def test_regex_position_matches_brute_force(spark):
    df = spark.createDataFrame([(n,) for n in NOTES], "note string")
    got = [r.p for r in df.select(regex_position("note", forbidden_pattern()).alias("p")).collect()]
    assert got == [brute_position(n) for n in NOTES]
    assert re.compile(forbidden_pattern())


def test_trim_keeps_tabs_and_case(spark):
    df = spark.createDataFrame([("  A\t ",), ("\tb ",), ("   ",), (None,)], "s string")
    assert [r.t for r in df.select(trim_text("s").alias("t")).collect()] == ["A\t", "\tb", "", None]


def test_discounted_price_is_exact_and_unclamped(spark):
    df = spark.createDataFrame([(Decimal("100.00"), 0.12345), (Decimal("10.00"), 1.2),
                                (Decimal("10.00"), None), (Decimal("33.33"), -0.05)],
                               "p decimal(18,2), r double")
    got = [r.u for r in df.select(discounted_price("p", "r").alias("u")).collect()]
    assert got == [Decimal("87.650000"), Decimal("-2.000000"), None, Decimal("34.996500")]


def test_wall_clock_to_utc_adds_three_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 22, 0),)], "t timestamp_ntz")
    assert df.select(wall_clock_to_utc("t").alias("u")).first().u == dt.datetime(2025, 1, 1, 1, 0)


def test_identity_keys_are_contiguous_at_any_partition_count(spark):
    base = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("src"))
    results = []
    for parts in (1, 3, 8):
        keyed = identity_keys(base.repartition(parts), "key", 500, ["src"])
        results.append(sorted((r.src, r.key) for r in keyed.collect()))
    assert results[0] == results[1] == results[2]
    assert [k for _, k in results[0]] == list(range(501, 1501))


def test_top_k_breaks_ties_by_key_then_name_nulls_last(spark):
    df = spark.createDataFrame([(None, "x", 5), (2, None, 5), (2, "b", 5), (1, "z", 1)],
                               "id bigint, name string, v int")
    got = [(r.id, r.name, r["rank"]) for r in top_k_ranked(df, "v", 3, ["id", "name"])
           .orderBy("rank").collect()]
    assert got == [(2, "b", 1), (2, None, 2), (None, "x", 3)]


def test_unique_check_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k bigint")
    assert [(r.value, r.n) for r in check_unique(df, "k").collect()] == [(1, 2)]


def test_quantile_ranks_are_within_one_percent(spark):
    values = [(i % 3, float(v)) for i, v in enumerate(range(10_000))]
    df = spark.createDataFrame(values, "g int, v double")
    out = group_quantiles(df, ["g"], "v", [0.5, 0.9, 0.99]).collect()
    by_group = {}
    for g, v in values:
        by_group.setdefault(g, []).append(v)
    for r in out:
        data = sorted(by_group[r.g])
        rank = data.index(r.v) + 1
        assert abs(rank - r.q * len(data)) <= 0.01 * len(data)


def test_line_total(spark):
    from tallyhouse.functions.money import line_total
    df = spark.createDataFrame([(3, Decimal("1.335"))], "q int, p decimal(18,3)")
    assert df.select(line_total("q", "p").alias("t")).first().t == Decimal("4.02")


def test_distinct_estimates_are_close(spark):
    rows = spark.range(0, 200_000).select((F.col("id") % 2).alias("g"), (F.col("id") % 50_000).alias("x"))
    for r in approx_distinct(rows, ["g"], "x").collect():
        assert abs(r["count"] - 25_000) < 0.05 * 25_000


def test_matrix_cells_of_more_than_ten_thousand_columns(spark):
    from tallyhouse.operators.aggregate import all_cells, column_values
    names = spark.range(10_500).select(F.concat(F.lit("n"), "id").alias("name"))
    sales = spark.createDataFrame([("a", "n7", 2), ("a", "n7", 3), (None, "n10499", 1), ("b", "other", 9)],
                                  "seller string, name string, v long")
    cells = all_cells(sales, "seller", "name", column_values(names, "name"), "v")
    assert cells.count() == 3 * 10_500
    assert {tuple(r) for r in cells.where("v <> 0").select("seller", "name", "v").collect()} == {
        (None, "n10499", 1), ("a", "n7", 5)}


def test_latest_rows_join_can_be_split_at_a_hot_key(spark):
    from tallyhouse.operators.incremental import latest_per_key
    rows = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c"), (None, 3, "d"), (None, 1, "e")],
                                 "k long, version long, v string")
    assert sorted(r.v for r in latest_per_key(rows, "k", "version").collect()) == ["b", "b", "c", "d"]

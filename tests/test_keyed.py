import pytest
from pyspark.sql import functions as F

from quarry.operators import aggregate, ordering
from quarry.plans import keyed
from quarry.sources.tables import integer_range, values_table


def test_sum_by_key_small_input(spark):
    df = values_table(spark, [(7, 10), (5, -4), (7, 1), (7, 0), (5, 6), (9, 8)], "key int, value int", partitions=3)
    assert {(r[0], r[1]) for r in aggregate.sum_by_key(df, "key", "value").collect()} == {(7, 11), (5, 2), (9, 8)}


def test_sum_by_key_wide_values_and_null_groups(spark):
    big = 2**31 - 1
    df = values_table(spark, [("a", big), ("a", big), (None, 5), (None, None), ("b", None)], "key string, value int")
    got = {r[0]: r[1] for r in aggregate.sum_by_key(df, "key", "value").collect()}
    assert got == {"a": 2 * big, None: 5, "b": 0}


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_tree_sum_range_and_empty(spark, depth):
    assert aggregate.tree_sum(integer_range(spark, -3, 100, 7), "value", depth=depth).first()[0] == 5044
    empty = spark.createDataFrame([], "value int")
    assert aggregate.tree_sum(empty, "value", depth=depth).first()[0] == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_tree_sum_agrees_with_sum_by_key(spark, data_root, dataset):
    root = f"{data_root}/{dataset}"
    per_key = keyed.sum_by_key(spark, root).agg(F.sum("total")).first()[0]
    assert keyed.tree_sum(spark, root).first()[0] == per_key


def test_sort_small_shuffled_input(spark):
    rows = [("Zug", 4), ("apple", 9), ("ape", 1), ("bear", 5), ("oak", 2), ("éclair", 7)]
    rows.sort(key=lambda r: r[0].encode())
    df = values_table(spark, list(reversed(rows)), "key string, value int", partitions=2)
    out = ordering.sort_by_key(df, "key", 4)
    assert out.rdd.getNumPartitions() == 4
    assert [(r["key"], r["value"]) for r in out.orderBy("position").collect()] == rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sort_by_key_total_order(spark, data_root, dataset):
    out = keyed.sort_by_key(spark, f"{data_root}/{dataset}")
    assert out.rdd.getNumPartitions() == 4
    rows = out.collect()
    n = len(rows)
    assert sorted(r["position"] for r in rows) == list(range(1, n + 1))
    keys = [r["key"] for r in sorted(rows, key=lambda r: r["position"])]
    expect = sorted(keys, key=lambda k: (k is not None, (k or "").encode("utf-8")))
    assert keys == expect
    # Each partition holds a contiguous key range.
    parts = out.select(F.spark_partition_id().alias("p"), "position").groupBy("p").agg(F.min("position").alias("lo"), F.max("position").alias("hi")).orderBy("p").collect()
    assert all(a["hi"] < b["lo"] for a, b in zip(parts, parts[1:]))
    src = spark.read.parquet(f"{data_root}/{dataset}/keyed_pairs.parquet")
    assert out.select("pair_id", "key", "value").exceptAll(src.select("pair_id", "key", "value")).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(spark, odd, parts):
    from quarry.plans import access_logs

    pairs = spark.read.parquet(f"{odd}/keyed_pairs.parquet")
    base = aggregate.sum_by_key(pairs, "key", "value")
    moved = aggregate.sum_by_key(pairs.repartition(parts), "key", "value")
    assert base.exceptAll(moved).count() == 0 and moved.exceptAll(base).count() == 0
    assert aggregate.tree_sum(pairs.repartition(parts), "value", depth=2, fanout=2).first()[0] == aggregate.tree_sum(pairs, "value", depth=1).first()[0]
    lines = spark.read.parquet(f"{odd}/access_lines.parquet")
    a = access_logs.rollup(lines)
    b = access_logs.rollup(lines.repartition(parts))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_fold_with_different_steps(spark, parts):
    # Within a partition the count of even values, between partitions their sum; -1 where nothing was counted.
    rows = [("a", n) for n in range(100)] + [(None, 2), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(parts)
    even = F.count(F.when(F.col("v") % 2 == 0, 1))
    largest = aggregate.Fold(F.lit(-1), F.max("v"), F.max)
    folds = {"even": aggregate.Fold(F.lit(0), even, F.sum), "largest": largest}
    assert set(map(tuple, aggregate.fold_by_key(df, "k", folds).collect())) == {("a", 50, 99), (None, 1, 2), ("b", 0, -1)}
    for depth in (1, 2, 3):
        assert tuple(aggregate.tree_fold(df, folds, depth, fanout=2).first()) == (51, 99)
    assert tuple(aggregate.tree_fold(df.limit(0), folds).first()) == (0, -1)


def test_standardize_close_large_values(spark):
    top = 2**31 - 1
    df = spark.createDataFrame([("a", top), ("a", top - 1), ("a", top - 2), ("b", 7), ("c", None)], "k string, v int")
    got = {(r["k"], r["v"]): (r["mean"], r["stddev"], r["zscore"]) for r in keyed.standardize(df, "k", "v").collect()}
    assert got[("a", top)] == (top - 1, 1, 1) and got[("b", 7)] == (7, None, None) and got[("c", None)] == (None, None, None)


def test_row_counts_tell_microseconds_apart(spark):
    rows = spark.sql(
        """SELECT * FROM VALUES (1, TIMESTAMP '2026-03-01 00:00:00.000001', 0.0D), (1, TIMESTAMP '2026-03-01 00:00:00.000002', 0.0D),
        (2, NULL, 0.0D), (2, NULL, -0.0D) AS t(id, at, x)"""
    )
    assert tuple(keyed.row_counts(rows, "t", "id").first()) == ("t", 4, 2, 1)

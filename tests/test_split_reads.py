"""Range-split reads and copies: every row exactly once, in parts of equal size."""

import pytest
from pyspark.sql import functions as F

from transitlake.plans.positions import copy_positions_table
from transitlake.sources.jdbc import copy_table, key_cuts, range_predicates, read_positions_split, read_summary
from transitlake.streaming.lake import new_lake


@pytest.mark.parametrize("parts", [1, 2, 7, 50])
def test_every_row_once(spark, parts):
    ids = [None, -5, 0, 1, 2, 3, 10, 11, 12, 99, 100]
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, tag string")
    got = sorted(r.tag for r in read_positions_split(df, parts).collect())
    assert got == sorted(str(i) for i in ids)


def test_predicates_cover_the_key_space():
    preds = range_predicates("id", [25, 50, 75])
    assert preds == ["id < 25 OR id IS NULL", "id >= 25 AND id < 50", "id >= 50 AND id < 75", "id >= 75"]
    assert range_predicates("id", []) == ["1 = 1"]


def test_no_rows_and_only_null_keys_are_one_read(spark):
    empty = spark.createDataFrame([], "id long")
    assert key_cuts(empty, "id", 16) == [] and read_positions_split(empty, 16).count() == 0
    assert read_positions_split(spark.createDataFrame([(None,), (None,)], "id long"), 16).count() == 2


@pytest.mark.parametrize("key", ["id", "id * id * id", "if(id < 15000, id, id + 4000000000000)", "-exp(id / 800.0)"], ids=["even", "thinning", "gap", "crowded"])
def test_parts_are_even_however_keys_are_spread(spark, key):
    rows = spark.range(20_000).select(F.expr(f"cast({key} as bigint)").alias("id")).distinct()
    n, parts = rows.count(), 16
    sizes = [r["row_count"] for r in read_summary(rows, key_cuts(rows, "id", parts)).collect()]
    assert sum(sizes) == n and len(sizes) == parts
    assert all(abs(s - n / parts) <= 0.1 * n / parts + 1 for s in sizes)


def test_second_copy_replaces_the_first(spark):
    lake = new_lake(spark, "copied")
    rows = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id long, tag string")
    for source in (rows, rows, rows.limit(1)):
        table = copy_table(spark, source, lake, "positions")
        assert sorted(map(str, spark.table(table).collect())) == sorted(map(str, source.collect()))


def test_job_reads_ranges_in_order(spark, sf001):
    parts = copy_positions_table(spark, sf001).orderBy("part_no").collect()
    n = spark.read.parquet(f"{sf001}/map_positions.parquet").count()
    assert [p["part_no"] for p in parts] == list(range(1, 17)) and sum(p["row_count"] for p in parts) == n
    assert all(a["last_id"] < b["first_id"] for a, b in zip(parts, parts[1:]))
    assert all(abs(p["row_count"] - n / 16) <= 0.1 * n / 16 + 1 for p in parts)

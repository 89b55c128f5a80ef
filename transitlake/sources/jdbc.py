"""Reading and copying the map database's point table in parallel ranges of its key.

The ranges are cut at quantiles of the key, so each read gets about as many
rows however the keys are spread.  The same cuts drive both readers: Spark's
JDBC source against the relational database (geometry selected as EWKT text),
and a Parquet copy of the table, where each range is a filter pushed to the
scan.  The first range is open below (and takes null keys), the last open
above, so no row is lost at range edges or read twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import run_id
from transitlake.streaming.lake import Lake

POSITION_COLUMNS = ["id", "vehicle_id", "timestamp", "speed", "route_id", "azimuth"]


def key_cuts(rows: DataFrame, column: str, parts: int) -> list[int]:
    """Keys that cut ``rows`` into ``parts`` ranges of nearly equal size, fewer if there are fewer keys.

    Each cut is off by at most 1% of a range's rows.  Keys are measured from
    the least one in double precision, so keys spread over more than 2**53 are
    cut less evenly.
    """
    least = rows.agg(F.min(column)).first()[0]
    if least is None or parts < 2:
        return []
    shares = [i / parts for i in range(1, parts)]
    found = rows.agg(F.percentile_approx(F.col(column) - F.lit(least), shares, 100 * parts)).first()[0]
    return sorted({least + c for c in found} - {least})


def range_predicates(column: str, cuts: list[int]) -> list[str]:
    """SQL predicates for the ranges between ``cuts``, as a JDBC read takes them."""
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def part_number(column: str, cuts: list[int]) -> Column:
    """The range that a key lies in, from 1."""
    return sum((F.coalesce(F.col(column) >= c, F.lit(False)).cast("int") for c in cuts), F.lit(1))


def jdbc_key_cuts(spark: SparkSession, url: str, table: str, parts: int, properties: dict | None = None) -> list[int]:
    """The same cuts, computed by the database."""
    shares = ", ".join(str(i / parts) for i in range(1, parts))
    cuts = f"(SELECT DISTINCT unnest(percentile_disc(ARRAY[{shares}]::float8[]) WITHIN GROUP (ORDER BY id)) AS cut FROM {table}) c"
    return sorted(int(r["cut"]) for r in spark.read.jdbc(url, cuts, properties=properties or {}).collect() if r["cut"] is not None)


def read_positions_jdbc(spark: SparkSession, url: str, table: str, parts: int, properties: dict | None = None) -> DataFrame:
    """The positions table over JDBC, ``parts`` id ranges read in parallel, geometry as EWKT."""
    props = properties or {}
    query = f"(SELECT {', '.join(POSITION_COLUMNS)}, ST_AsEWKT(geometry) AS geometry FROM {table}) p"
    cuts = jdbc_key_cuts(spark, url, table, parts, props)
    return spark.read.jdbc(url, query, predicates=range_predicates("id", cuts), properties=props)


def read_ranges(positions: DataFrame, cuts: list[int]) -> DataFrame:
    """The same reads over a Parquet copy of the table: one pushed-down filter per range."""
    return reduce(DataFrame.unionByName, [positions.where(p) for p in range_predicates("id", cuts)])


def read_positions_split(positions: DataFrame, parts: int) -> DataFrame:
    """A Parquet copy of the table read in ``parts`` ranges of id."""
    return read_ranges(positions, key_cuts(positions, "id", parts))


def _content(rows: DataFrame) -> tuple:
    """Number and order-free digest of the rows."""
    digest = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in rows.columns]).cast("decimal(38,0)")
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(digest)).first())


def copy_table(spark: SparkSession, source: DataFrame, lake: Lake, name: str) -> str:
    """Copy ``source`` into the lake's table ``name``, replacing an earlier copy; returns the table's name.

    The copy is written beside the earlier one and compared with the source.
    Only if they are equal does the table, a view, change over to it, in one
    step.  A source that changes meanwhile fails the comparison.
    """
    folder = lake.path(f"{name}_{run_id()}")
    source.write.mode("errorifexists").parquet(folder)
    if _content(spark.read.parquet(folder)) != _content(source):
        raise RuntimeError(f"the copy in {folder} differs from its source; {lake.table(name)} is as it was")
    spark.sql(f"CREATE OR REPLACE VIEW {lake.table(name)} AS SELECT * FROM parquet.`{folder}`")
    return lake.table(name)


def read_summary(copied: DataFrame, cuts: list[int]) -> DataFrame:
    """(part_no, first_id, last_id, row_count) of each range read that found rows."""
    return copied.groupBy(part_number("id", cuts).alias("part_no")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("row_count")
    )

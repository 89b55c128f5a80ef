"""Jobs over the silver table as a table: versions, history, as-of reads, layout, SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import versions as V
from transitlake.operators.observations import service_dates
from transitlake.plans.observations import silver
from transitlake.schema import SILVER_COLUMNS
from transitlake.session import new_run_dir
from transitlake.sources.tables import write_partitioned

AS_OF_VERSION = 1440

# The statement ad_hoc_sql runs when none is given: observations and mean speed per route.
DEFAULT_STATEMENT = """
SELECT transport, route, count(*) AS observations, avg(speed) AS mean_speed
FROM gps_data GROUP BY transport, route
"""


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table's versions with commit time and rows added."""
    return V.list_snapshots(silver(spark, data_dir))


LIST_SNAPSHOTS_SQL = """
SELECT batch_id, max(committed_at) AS committed_at, count(*) AS added_rows FROM silver_gps GROUP BY batch_id
"""


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table's versions in order, each with its parent."""
    return V.table_history(silver(spark, data_dir))


TABLE_HISTORY_SQL = """
SELECT batch_id, committed_at, lag(batch_id) OVER (ORDER BY batch_id) AS parent_id
FROM (SELECT batch_id, max(committed_at) AS committed_at FROM silver_gps GROUP BY batch_id)
"""


def read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table as it was right after version 1440 was committed."""
    return V.read_as_of(silver(spark, data_dir), AS_OF_VERSION)


READ_AS_OF_SQL = f"SELECT * FROM silver_gps WHERE batch_id <= {AS_OF_VERSION}"


def write_silver_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written with one folder per UTC service date, read back."""
    path = new_run_dir(spark, "silver_by_date")
    write_partitioned(service_dates(silver(spark, data_dir)), path, ["service_date"], ["message_id", "line_no"])
    return spark.read.parquet(path)


WRITE_SILVER_PARTITIONED_SQL = """
SELECT *, CAST(timezone('UTC', timestamp) AS DATE) AS service_date FROM silver_gps
"""


def run_sql(spark: SparkSession, silver_rows: DataFrame, statement: str, args: dict | None = None) -> DataFrame:
    """Run a user's SQL with silver's 18 feed columns registered as the view ``gps_data``."""
    silver_rows.select(*SILVER_COLUMNS).createOrReplaceTempView("gps_data")
    return spark.sql(statement, args)


def ad_hoc_sql(spark: SparkSession, data_dir: str, statement: str = DEFAULT_STATEMENT) -> DataFrame:
    """A user's SQL statement over silver registered as the view gps_data."""
    return run_sql(spark, silver(spark, data_dir), statement)


AD_HOC_SQL_SQL = DEFAULT_STATEMENT.replace("gps_data", "silver_gps")

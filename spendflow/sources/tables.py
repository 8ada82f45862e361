"""Reading the application and warehouse tables, and locating the lake.

Input tables are Parquet, one folder or file per table under a data root. Each
read goes through :func:`conform`, so the jobs always see the declared column
types and order, whatever the writer's physical types were.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendflow.schemas import ARCHIVE_SCHEMA, BILL_SCHEMA, DAILY_SCHEMA, LINE_SCHEMA, conform

TABLE_SCHEMAS: dict[str, StructType] = {
    "bills": BILL_SCHEMA,
    "bill_archive": ARCHIVE_SCHEMA,
    "record_items": LINE_SCHEMA,
    "outcome_daily": DAILY_SCHEMA,
}


def table_path(data_root: str, name: str) -> str:
    """Location of a named input table under a data root."""
    return f"{data_root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    """Read one of the named input tables with its declared schema."""
    df = spark.read.parquet(table_path(data_root, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_bills(spark: SparkSession, data_root: str) -> DataFrame:
    """The application's bill table."""
    return read_input(spark, data_root, "bills")


def read_archive(spark: SparkSession, data_root: str) -> DataFrame:
    """The kept raw extracts of past runs, with their ``run_id``."""
    return read_input(spark, data_root, "bill_archive")


def read_record_items(spark: SparkSession, data_root: str) -> DataFrame:
    """The warehouse line-item table."""
    return read_input(spark, data_root, "record_items")


def read_outcome_daily(spark: SparkSession, data_root: str) -> DataFrame:
    """The warehouse daily spend table."""
    return read_input(spark, data_root, "outcome_daily")


def lake_root(spark: SparkSession) -> str:
    """Shared folder for the jobs' raw, stage and warehouse outputs.

    It is the cluster's ``spark.checkpoint.dir``, which must name storage every
    executor can reach. The library never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage for the lake")
    return root.rstrip("/")


def new_run_id(at: datetime | None = None) -> str:
    """A run id: the run's start as ``yyyyMMddTHHmmss`` plus a short unique suffix.

    The time part sorts runs; the suffix keeps two runs started in the same
    second apart. There is no colon, which a Parquet folder name cannot hold.
    """
    at = at or datetime.now(timezone.utc)
    return f"{at.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def new_workspace(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job under the lake root."""
    base = (root or lake_root(spark)).rstrip("/")
    return f"{base}/spendflow/{job}/{new_run_id()}"

"""Job entry points over an input folder, writing into the session's lake.

Each call gets a fresh workspace under the lake root (the cluster's
``spark.checkpoint.dir``), so runs never overwrite one another, and returns the
job's output read back from what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendflow.plans import jobs
from spendflow.schemas import LINE_SCHEMA
from spendflow.sources.catalog import read_catalog_table
from spendflow.sources.tables import new_workspace, read_archive, read_bills, table_path
from spendflow.operators.lines import bill_lines, staged_lines


def extract_changed_bills(spark: SparkSession, data_root: str) -> DataFrame:
    """Extract bills changed since the warehouse item table's mark into a new raw folder."""
    work = new_workspace(spark, "extract_changed_bills")
    raw, _ = jobs.extract_changed_bills(
        spark, read_bills(spark, data_root), table_path(data_root, "record_items"), f"{work}/raw"
    )
    return raw


def archive_run(spark: SparkSession, data_root: str) -> DataFrame:
    """Extract changed bills, archive them raw, and append text-dated lines to a catalog table."""
    work = new_workspace(spark, "archive_run")
    name = f"archive_items_{uuid.uuid4().hex[:12]}"
    return jobs.archive_run(
        spark,
        read_bills(spark, data_root),
        table_path(data_root, "record_items"),
        f"{work}/archive",
        name,
        table_location=f"{work}/tables/{name}",
    )


def monthly_backfill(spark: SparkSession, data_root: str) -> DataFrame:
    """Rebuild an empty warehouse by running the nightly job once per month of changes."""
    work = new_workspace(spark, "monthly_backfill")
    warehouse = jobs.Warehouse(items=f"{work}/warehouse/record_items", daily=f"{work}/warehouse/outcome_daily")
    return jobs.monthly_backfill(spark, read_bills(spark, data_root), warehouse, work)


def append_catalog_table(spark: SparkSession, data_root: str) -> DataFrame:
    """Append the archive's staged lines to a new catalog table twice; the table after both runs."""
    work = new_workspace(spark, "append_catalog_table")
    name = f"staged_items_{uuid.uuid4().hex[:12]}"
    lines = staged_lines(read_archive(spark, data_root))
    for _ in range(2):
        jobs.append_table(spark, lines, name, LINE_SCHEMA, location=f"{work}/tables/{name}")
    return read_catalog_table(spark, name, LINE_SCHEMA)


def write_items_by_month(spark: SparkSession, data_root: str) -> DataFrame:
    """Write bill lines partitioned by receipt month and read them back with ``month``."""
    work = new_workspace(spark, "write_items_by_month")
    path = jobs.write_lines_by_month(bill_lines(read_bills(spark, data_root)), f"{work}/lines_by_month")
    return jobs.read_lines_by_month(spark, path)


def quarantine_bills(spark: SparkSession, data_root: str) -> DataFrame:
    """Write bills that cannot load cleanly to a quarantine table and stage the lines of the rest."""
    work = new_workspace(spark, "quarantine_bills")
    bad, _ = jobs.quarantine_run(spark, read_bills(spark, data_root), f"{work}/quarantine", f"{work}/stage/lines")
    return bad

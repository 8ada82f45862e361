"""Parquet stages and append-only warehouse tables.

Stages are plain Parquet folders, one per run and stage, written once
(``errorifexists``) so a second run can never overwrite the first.

A warehouse table is a folder of Parquet files. Every append publishes one
load as a sub-folder ``load-<id>``: the rows are first written to a hidden
staging folder and then renamed into place, so a load is visible all at once
or not at all, and the set of ``load-*`` folders is the table's log of loads.
Tables are read with ``recursiveFileLookup`` so base files and loads read as
one table with the declared schema.

A change to rows already in a table publishes a ``snapshot-<n>`` folder the same
way. It holds all rows after the change and lists the loads these include;
readers take the newest snapshot and the loads published since.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendflow.schemas import conform
from spendflow.sources import fs

LOAD_PREFIX = "load-"
STAGING_DIR = "_staging"
SNAPSHOT_PREFIX = "snapshot-"
INCLUDED_DIR = "_loads"


def write_stage(df: DataFrame, path: str) -> str:
    """Save a stage's result as Parquet; fails if the folder already exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def read_stage(spark: SparkSession, *paths: str, schema: StructType | None = None) -> DataFrame:
    """Read stage folders as one table, taking the union of their file schemas.

    Columns missing from some files read as NULL there. With ``schema`` the
    result is conformed to that declared column order and types.
    """
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return conform(df, schema) if schema is not None else df


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read an append-only table, base files and all published loads, with its schema.

    A missing table reads as empty.
    """
    if not fs.exists(spark, table):
        return spark.createDataFrame([], schema)
    paths = _current(spark, table) or [table]
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)
    return conform(df, schema)


def _current(spark: SparkSession, table: str) -> list[str]:
    """The newest snapshot and the loads since; nothing for a table that was never changed."""
    snapshots = _snapshots(spark, table)
    if not snapshots:
        return []
    newest = f"{table.rstrip('/')}/{snapshots[-1]}"
    included = set(fs.list_names(spark, f"{newest}/{INCLUDED_DIR}"))
    return [newest, *[load_path(table, i) for i in loaded_ids(spark, table) if i not in included]]


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Files and folders of a table that hold earlier states only and that no reader needs any more.

    They are safe to delete once no running job reads the table, except for the names of
    loads: an emptied ``load-`` folder must stay, since it shows that the load was made.
    """
    current = _current(spark, table)
    everything = [f"{table.rstrip('/')}/{name}" for name in fs.list_names(spark, table)]
    return [path for path in everything if current and path not in current]


def _snapshots(spark: SparkSession, table: str) -> list[str]:
    return [n for n in fs.list_names(spark, table) if n.startswith(SNAPSHOT_PREFIX)]


def change_table(
    spark: SparkSession, table: str, schema: StructType, change: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace a table's rows by ``change`` of them, all at once; returns the table after it.

    Loads published while the change is worked out stay in the table as they
    are. Of two changes made at the same time the later one fails.
    """
    number = len(_snapshots(spark, table)) + 1
    loads, rows = None, None
    while loads != loaded_ids(spark, table):  # a load came in while the files were listed
        loads = loaded_ids(spark, table)
        rows = read_table(spark, table, schema)
    name = f"{SNAPSHOT_PREFIX}{number:08d}"
    staging = f"{table.rstrip('/')}/{STAGING_DIR}/{name}-{uuid.uuid4().hex[:8]}"
    conform(change(rows), schema).write.mode("errorifexists").parquet(staging)
    for load_id in loads:
        fs.mkdirs(spark, f"{staging}/{INCLUDED_DIR}/{load_id}")
    if not publish(spark, staging, f"{table.rstrip('/')}/{name}"):
        raise RuntimeError(f"{table} was changed by another job at the same time")
    return read_table(spark, table, schema)


def create_table(spark: SparkSession, df: DataFrame, table: str, schema: StructType) -> str:
    """Create a table folder holding ``df`` as its base rows; fails if it exists."""
    conform(df, schema).write.mode("errorifexists").parquet(table)
    return table


def loaded_ids(spark: SparkSession, table: str) -> list[str]:
    """Ids of the loads published into a table, in ascending order."""
    return [n[len(LOAD_PREFIX) :] for n in fs.list_names(spark, table) if n.startswith(LOAD_PREFIX)]


def load_path(table: str, load_id: str) -> str:
    """Folder of one published load."""
    return f"{table.rstrip('/')}/{LOAD_PREFIX}{load_id}"


def append_load(spark: SparkSession, df: DataFrame, table: str, load_id: str, schema: StructType) -> bool:
    """Append ``df`` to a table as load ``load_id``, all or nothing.

    Existing rows are never rewritten. Returns False, and writes nothing
    visible, when a load with that id was already published, so repeating a
    load after a stop cannot add it twice.
    """
    target = load_path(table, load_id)
    if fs.exists(spark, target):
        return False
    staging = f"{table.rstrip('/')}/{STAGING_DIR}/{load_id}-{uuid.uuid4().hex[:8]}"
    conform(df, schema).write.mode("errorifexists").parquet(staging)
    return publish(spark, staging, target)


def publish(spark: SparkSession, staging: str, target: str) -> bool:
    """Move a fully written staging folder into its table; False if the target exists."""
    return fs.rename(spark, staging, target)

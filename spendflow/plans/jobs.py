"""The warehouse jobs: incremental extract, nightly loads, catch-up and backfill.

Every job reads its inputs once, materialises each lake zone (raw extract,
staged lines, staged daily rows) as Parquet in a folder of its own run, and
publishes warehouse appends atomically (see :mod:`spendflow.sources.lake`).
Only the high-water mark, run ids and a few booleans reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spendflow.functions.dates import utc_day
from spendflow.operators.filters import drop_placeholder_dates
from spendflow.operators.incremental import extract_changed, instants, mark_value
from spendflow.operators.lines import run_time, staged_lines
from spendflow.operators.outcome import daily_outcome
from spendflow.schemas import (
    DAILY_SCHEMA,
    MONTH_LINE_SCHEMA,
    LINE_SCHEMA,
    RAW_SCHEMA,
    TEXT_DATE_LINE_SCHEMA,
    conform,
)
from spendflow.sources import fs
from spendflow.sources.catalog import append_table
from spendflow.operators.warehouse import latest_bill_versions, retract_deleted, upsert_lines
from spendflow.sources.lake import append_load, change_table, load_path, loaded_ids, read_stage, read_table, write_stage
from spendflow.sources.tables import new_run_id

# Runs of a backfill that are staged at the same time.
MONTHS_AT_ONCE = 4


@dataclass(frozen=True)
class Warehouse:
    """Locations of the two warehouse tables."""

    items: str
    daily: str


@dataclass(frozen=True)
class RunResult:
    """What one run wrote: its id and the folders of its lake zones."""

    run_id: str
    raw: str
    lines: str
    daily: str | None = None


def read_mark(spark: SparkSession, items_table: str) -> datetime | None:
    """The newest ``updated_at`` already in the item table; None when it is missing or empty.

    A table that exists but cannot be read raises, so a broken target is
    never mistaken for an empty one.
    """
    return mark_value(read_table(spark, items_table, LINE_SCHEMA))


def extract_to_raw(
    spark: SparkSession, bills: DataFrame, mark: datetime | None, raw_root: str, run_id: str, at: datetime
) -> tuple[DataFrame, str]:
    """Write the eligible bills changed after ``mark`` to the run's raw folder and read them back.

    The raw folder keeps the 17 bill columns unchanged (money as double,
    times as timestamps) plus ``extract_timestamp``. Later stages read this
    folder, so the application table is scanned once per run.
    """
    path = _fresh(spark, f"{raw_root.rstrip('/')}/run_id={run_id}")
    write_stage(conform(extract_changed(bills, mark, at), RAW_SCHEMA), path)
    return read_stage(spark, path, schema=RAW_SCHEMA), path


def extract_changed_bills(
    spark: SparkSession, bills: DataFrame, items_table: str, raw_root: str, at: datetime | None = None
) -> tuple[DataFrame, str]:
    """Incremental extract: bills changed since the item table's mark, kept in a new raw folder."""
    at = at or run_time()
    return extract_to_raw(spark, bills, read_mark(spark, items_table), raw_root, new_run_id(at), at)


def _fresh(spark: SparkSession, path: str) -> str:
    """``path``, or a sibling with a unique suffix when an earlier attempt already wrote it."""
    return path if not fs.exists(spark, path) else f"{path}-retry-{new_run_id()}"


def _stage_lines(spark: SparkSession, raw: DataFrame, path: str, at: datetime, **options) -> DataFrame:
    write_stage(staged_lines(raw, at, **options), path)
    return read_stage(spark, path)


def _stage_run(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    lake: str,
    at: datetime,
    run_id: str,
    mark: datetime | None,
) -> tuple[DataFrame, RunResult]:
    """One nightly run from a known mark, up to its appends; ``daily`` is None when there is nothing to append."""
    stage_lines_path = _fresh(spark, f"{lake}/stage/lines/run_id={run_id}")
    stage_daily_path = _fresh(spark, f"{lake}/stage/daily/run_id={run_id}")
    if run_id in loaded_ids(spark, warehouse.items):
        lines = read_table(spark, load_path(warehouse.items, run_id), LINE_SCHEMA)
        raw_path = f"{lake}/raw/run_id={run_id}"
    else:
        raw, raw_path = extract_to_raw(spark, source, mark, f"{lake}/raw", run_id, at)
        lines = _stage_lines(spark, raw, stage_lines_path, at)
    if mark_value(lines) is None:
        return lines, RunResult(run_id, raw_path, stage_lines_path)
    if run_id not in loaded_ids(spark, warehouse.daily):
        write_stage(daily_outcome(lines, at), stage_daily_path)
    return lines, RunResult(run_id, raw_path, stage_lines_path, stage_daily_path)


def _append_run(spark: SparkSession, warehouse: Warehouse, lines: DataFrame, run: RunResult) -> None:
    """Append what a run staged to both warehouse tables, lines first."""
    if run.daily is None:
        return
    append_load(spark, lines, warehouse.items, run.run_id, LINE_SCHEMA)
    if run.run_id not in loaded_ids(spark, warehouse.daily):
        append_load(spark, read_stage(spark, run.daily), warehouse.daily, run.run_id, DAILY_SCHEMA)


def finish_stopped_runs(spark: SparkSession, warehouse: Warehouse, lake: str) -> None:
    """Append the staged daily rows of runs that stopped after their lines were appended.

    Daily rows are staged before either append, so they are complete whenever
    the run's lines are in the item table.
    """
    waiting = set(loaded_ids(spark, warehouse.items)) - set(loaded_ids(spark, warehouse.daily))
    stage = f"{lake.rstrip('/')}/stage/daily"
    for name in fs.list_names(spark, stage):
        run_id = name.removeprefix("run_id=").partition("-retry-")[0]
        if run_id in waiting and fs.exists(spark, f"{stage}/{name}/_SUCCESS"):
            append_load(spark, read_stage(spark, f"{stage}/{name}"), warehouse.daily, run_id, DAILY_SCHEMA)
            waiting.discard(run_id)


def warehouse_run(
    spark: SparkSession,
    bills: DataFrame,
    warehouse: Warehouse,
    lake: str,
    at: datetime | None = None,
    run_id: str | None = None,
) -> tuple[DataFrame, RunResult]:
    """The nightly job: mark, extract, raw archive, lines, daily spend, then both appends.

    Returns the run's lines. Appends never rewrite earlier rows: an edited
    bill's new lines sit beside its old ones and a store-day may get one row
    per run. A run that finds nothing new appends nothing, so running again
    without source changes is harmless. Re-running a run id that already
    published its lines only completes what is missing.
    """
    at = at or run_time()
    run_id = run_id or new_run_id(at)
    finish_stopped_runs(spark, warehouse, lake)
    mark = read_mark(spark, warehouse.items)
    lines, result = _stage_run(spark, bills, warehouse, lake.rstrip("/"), at, run_id, mark)
    _append_run(spark, warehouse, lines, result)
    return lines, result


def archive_run(
    spark: SparkSession,
    bills: DataFrame,
    items_table: str,
    archive_root: str,
    catalog_table: str,
    table_location: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """The second job: extract, archive raw in the fixed 18-column schema, append text-dated lines.

    Lines keep the repaired date text rather than a date, and a missing or
    JSON-null unit is ``none``. They are appended to a catalog table with the
    declared schema, which is created when missing.
    """
    at = at or run_time()
    raw, _ = extract_to_raw(spark, bills, read_mark(spark, items_table), archive_root, new_run_id(at), at)
    lines = conform(staged_lines(raw, at, missing_unit="none", parse_dates=False), TEXT_DATE_LINE_SCHEMA)
    append_table(spark, lines, catalog_table, TEXT_DATE_LINE_SCHEMA, location=table_location)
    return lines


def staged_items_transform(
    spark: SparkSession, raw_paths: list[str], stage_path: str, at: datetime | None = None
) -> DataFrame:
    """Lines of past raw runs, read with the union of their schemas, written to a new stage folder.

    Rows are taken as already extracted; each archived row, repeats and all
    versions included, gives its own lines with its own extract time.
    """
    raw = read_stage(spark, *raw_paths, schema=RAW_SCHEMA)
    return _stage_lines(spark, raw, stage_path, at or run_time())


def append_staged(spark: SparkSession, staged: DataFrame, table: str, schema, load_id: str | None = None) -> DataFrame:
    """Append staged rows to a warehouse table as one load and return the table after it."""
    append_load(spark, staged, table, load_id or new_run_id(), schema)
    return read_table(spark, table, schema)


def catch_up_archived_runs(spark: SparkSession, archive: DataFrame, items_table: str, lake: str) -> DataFrame:
    """Load every archived run the item table has not loaded yet, in ``run_id`` order.

    All pending runs are turned into lines by one job, partitioned by run on
    disk; each run is then published into the table by an atomic folder
    rename, which is also the log entry. Stopped anywhere and started again,
    the job skips published runs, so every run is loaded exactly once and
    never half visible. Returns the item table at the end.
    """
    runs = [r["run_id"] for r in archive.select("run_id").distinct().orderBy("run_id").collect()]
    done = set(loaded_ids(spark, items_table))
    pending = [r for r in runs if r not in done]
    if pending:
        staging = f"{lake.rstrip('/')}/stage/catch_up/{new_run_id()}"
        todo = archive.where(F.col("run_id").isin(pending))
        staged_lines(todo, run_time(), carry=("run_id",)).write.partitionBy("run_id").parquet(staging)
        for run_id in pending:
            part = f"{staging}/run_id={run_id}"
            target = load_path(items_table, run_id)
            if fs.exists(spark, part):
                fs.rename(spark, part, target)
            else:
                fs.mkdirs(spark, target)
    return read_table(spark, items_table, LINE_SCHEMA)


def next_month(start: datetime) -> datetime:
    """First instant (UTC) of the month after ``start``'s."""
    return datetime(start.year + start.month // 12, start.month % 12 + 1, 1, tzinfo=timezone.utc)


def month_starts(first: datetime, last: datetime) -> list[datetime]:
    """First instants (UTC) of every calendar month from ``first``'s to ``last``'s."""
    start = datetime(first.year, first.month, 1, tzinfo=timezone.utc)
    out = []
    while start <= last:
        out.append(start)
        start = next_month(start)
    return out


def monthly_backfill(spark: SparkSession, bills: DataFrame, warehouse: Warehouse, lake: str) -> DataFrame:
    """Rebuild the warehouse by running the nightly job once per calendar month of changes.

    Run ``m`` sees the bills changed before month ``m`` ends and extracts
    those after the mark left by run ``m - 1``. The application table is
    scanned once: eligible bills past the starting mark are staged
    partitioned by month of change, and each run reads only the partitions
    from its mark's month to its own. The mark of every run (the newest change
    that gives lines before its month) is known from one pass over these, so a few
    runs are staged at a time; their appends are made one by one, oldest month first.
    A restarted backfill completes the run that was stopped and goes on after
    the mark it left. Every run has an id of its own, so changes made later in
    a month that was loaded before are loaded too. Returns the item table at
    the end.
    """
    lake = lake.rstrip("/")
    finish_stopped_runs(spark, warehouse, lake)
    mark = read_mark(spark, warehouse.items)
    at = run_time()
    staged = f"{lake}/stage/backfill_source/{new_run_id(at)}"
    extract_changed(bills, mark, at).withColumn("month", F.date_format(utc_day("updated_at"), "yyyyMM")).write.partitionBy(
        "month"
    ).parquet(staged)
    pending = spark.read.schema(StructType(RAW_SCHEMA.fields + [StructField("month", StringType())])).parquet(staged)
    oldest, newest = instants(pending, F.min("updated_at"), F.max("updated_at"))
    if oldest is None or newest is None:
        return read_table(spark, warehouse.items, LINE_SCHEMA)
    months = month_starts(oldest, newest)
    changed = F.col("updated_at")
    loaded = instants(drop_placeholder_dates(pending), *[F.max(F.when(changed < F.lit(start), changed)) for start in months])

    def stage(start: datetime, before: datetime | None) -> tuple[DataFrame, RunResult]:
        run_mark = before or mark
        first_month = (run_mark or start).strftime("%Y%m")
        source = pending.where(
            (F.col("month") >= first_month) & (F.col("month") <= start.strftime("%Y%m"))
            & (changed < F.lit(next_month(start)))
        ).drop("month", "extract_timestamp")
        run_id = f"{start.strftime('month-%Y%m')}-{new_run_id()}"
        return _stage_run(spark, source, warehouse, lake, run_time(), run_id, run_mark)

    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        # Wrapped month by month, since each thread needs job properties of its own.
        runs = [pool.submit(inheritable_thread_target(spark)(stage), *month) for month in zip(months, loaded)]
        try:
            for run in runs:
                _append_run(spark, warehouse, *run.result())
        finally:
            pool.shutdown(cancel_futures=True)
    return read_table(spark, warehouse.items, LINE_SCHEMA)


def upsert_bill_items(spark: SparkSession, archive: DataFrame, items_table: str, lake: str) -> DataFrame:
    """Replace each archived bill's lines by those of its newest version, in one atomic change.

    The new lines are staged first, since both their bill ids and their rows
    are needed. Returns the item table after the change.
    """
    at = run_time()
    source = _stage_lines(spark, latest_bill_versions(archive), f"{lake.rstrip('/')}/stage/upsert/{new_run_id(at)}", at)
    return change_table(spark, items_table, LINE_SCHEMA, lambda items: upsert_lines(items, source))


def retract_deleted_bills(spark: SparkSession, bills: DataFrame, items_table: str) -> DataFrame:
    """Remove the lines of soft-deleted bills in one atomic change; the item table after it."""
    return change_table(spark, items_table, LINE_SCHEMA, lambda items: retract_deleted(items, bills))


def write_lines_by_month(lines: DataFrame, path: str) -> str:
    """Write lines partitioned by receipt month (NULL dates in a partition of their own).

    One folder per month lets a month be read or replaced alone. Rows are first gathered
    by month, large months over several tasks, so a month gets few files.
    """
    by_month = lines.withColumn("month", F.trunc("date", "month")).hint("rebalance", "month")
    by_month.write.mode("errorifexists").partitionBy("month").parquet(path)
    return path


def read_lines_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned line folder back, with ``month`` as a date column."""
    return conform(spark.read.parquet(path), MONTH_LINE_SCHEMA)


def quarantine_run(
    spark: SparkSession, bills: DataFrame, quarantine_table: str, stage_path: str, at: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Set aside eligible bills that cannot load cleanly and stage the lines of the rest.

    Failing bills are appended, with the first reason each fails, to the
    quarantine table as one load; passing bills go on to line expansion.
    Returns (quarantined rows, staged lines).
    """
    from spendflow.operators.profiles import split_quarantine
    from spendflow.schemas import QUARANTINE_SCHEMA

    at = at or run_time()
    bad, good = split_quarantine(bills)
    append_load(spark, bad, quarantine_table, new_run_id(at), QUARANTINE_SCHEMA)
    lines = _stage_lines(spark, good.where(F.col("updated_at").isNotNull()), stage_path, at)
    return read_table(spark, quarantine_table, QUARANTINE_SCHEMA), lines

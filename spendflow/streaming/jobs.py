"""Structured Streaming versions of the bill jobs.

Bills (or archived raw rows) land as Parquet files in a folder; each job reads
that folder as a stream and writes every micro-batch with ``foreachBatch``.
Outputs are keyed by the batch id: a batch replayed after a restart finds its
load already published and writes nothing, so each row is written exactly
once across stops. Tables that must be updated in place (one row per
store-day, one version per bill) are kept as numbered versions; a batch
publishes a complete new version atomically and readers take the newest.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from spendflow.functions.dates import bill_date
from spendflow.operators.filters import eligible_condition
from spendflow.operators.lines import bill_lines, run_time, staged_lines
from spendflow.operators.outcome import daily_outcome, pivot_spend, row_total
from spendflow.operators.filters import spend_lines
from spendflow.schemas import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, BILL_SCHEMA, DAILY_COLUMNS, LINE_SCHEMA, RAW_COLUMNS
from spendflow.sources import fs
from spendflow.sources.lake import append_load, read_table

LATE_AFTER_DAYS = 30
VERSION_PREFIX = "version-"


def read_landing(spark: SparkSession, folder: str, schema: StructType = BILL_SCHEMA, files_per_batch: int = 1):
    """A stream over the Parquet files landing in ``folder``, a few files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _evaluated_once(handler):
    """A batch handler whose batch of running totals is worked out whole and once, however often it is read.

    Without this, each use of the batch would read and write the state store again, and a
    replayed batch that is not read would leave the store without that batch's state.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.count()
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return handle


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Process everything available now, then stop; a restart resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream's checkpoint keeps across restarts; another checkpoint is another stream."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _batch_load(table: str, schema: StructType, checkpoint: str):
    """A batch handler appending each micro-batch of a stream to ``table`` as a load of its own, once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = stream_id(batch.sparkSession, checkpoint)
        append_load(batch.sparkSession, batch, table, f"{stream}-batch-{batch_id:08d}", schema)

    return handle


def stream_bill_items(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Bill lines produced continuously as bills land; the same rows as the batch job."""
    lines = bill_lines(read_landing(spark, landing, files_per_batch=files_per_batch))
    _run(lines.select(*[f.name for f in LINE_SCHEMA.fields]), _batch_load(table, LINE_SCHEMA, checkpoint), checkpoint)
    return read_table(spark, table, LINE_SCHEMA)


def stream_raw_archive(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Every eligible bill change archived raw with the time its batch was processed."""
    from spendflow.schemas import RAW_SCHEMA

    def handle(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("extract_timestamp", F.lit(run_time()).cast("timestamp"))
        append_load(batch.sparkSession, stamped.select(*RAW_COLUMNS), table, f"{stream_id(batch.sparkSession, checkpoint)}-batch-{batch_id:08d}", RAW_SCHEMA)

    picked = read_landing(spark, landing, files_per_batch=files_per_batch).where(eligible_condition() & F.col("updated_at").isNotNull())
    _run(picked, handle, checkpoint)
    return read_table(spark, table, RAW_SCHEMA)


def latest_version_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest published version of a versioned table."""
    names = [n for n in fs.list_names(spark, table) if n.startswith(VERSION_PREFIX)]
    return f"{table.rstrip('/')}/{names[-1]}" if names else None


def read_versioned(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest version of a versioned table (empty when none is published)."""
    path = latest_version_path(spark, table)
    return read_table(spark, path, schema) if path else spark.createDataFrame([], schema)


def _publish_version(spark: SparkSession, df: DataFrame, table: str, batch: str, schema: StructType) -> None:
    """Write a complete new version for a batch and publish it atomically; replays are no-ops.

    ``batch`` names the stream and its batch, so other streams into the table are never taken for replays.
    """
    versions = [n for n in fs.list_names(spark, table) if n.startswith(VERSION_PREFIX)]
    if any(n.endswith(f"-{batch}") for n in versions):
        return
    newest = int(versions[-1].removeprefix(VERSION_PREFIX).split("-")[0]) if versions else 0
    name = f"{VERSION_PREFIX}{newest + 1:08d}-{batch}"
    staging = f"{table.rstrip('/')}/_staging/{name}-{run_time().strftime('%H%M%S%f')}"
    df.select(*[f.name for f in schema.fields]).write.parquet(staging)
    fs.rename(spark, staging, f"{table.rstrip('/')}/{name}")


def stream_daily_outcome(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Daily spend per store-day kept up to date: one row per store-day, replaced when it changes.

    The sums live in Spark's state store; each batch receives the new totals of
    the store-days it touched and publishes a new version of the table in
    which those rows replace their previous values.
    """
    daily_columns = [c for c in DAILY_COLUMNS if c != "process_timestamp"]
    sums = row_total(pivot_spend(spend_lines(bill_lines(read_landing(spark, landing, files_per_batch=files_per_batch)))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        changed = batch.select(*daily_columns).withColumn("process_timestamp", F.lit(run_time()).cast("timestamp"))
        current = read_versioned(s, table, _daily_schema())
        both = current.withColumn("_new", F.lit(False)).unionByName(changed.withColumn("_new", F.lit(True)))
        values = [F.max_by(c, "_new").alias(c) for c in DAILY_COLUMNS if c not in ("store_id", "date")]
        newest = both.groupBy("store_id", "date").agg(*values)
        _publish_version(s, newest, table, f"{stream_id(s, checkpoint)}-{batch_id}", _daily_schema())

    _run(sums, _evaluated_once(handle), checkpoint, output_mode="update")
    return read_versioned(spark, table, _daily_schema())


def _daily_schema() -> StructType:
    from spendflow.schemas import DAILY_SCHEMA

    return DAILY_SCHEMA


def stream_item_upsert(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Apply archived bill versions as they stream in; each bill keeps only its newest version's lines.

    The newest version per bill is a streaming ``max`` kept in the state store,
    ordered by ``updated_at`` then ``extract_timestamp``; older versions never
    win, whatever order they arrive in. Each batch replaces the lines of the
    bills whose newest version it saw in one atomic new table version.
    """
    rest = [c for c in ARCHIVE_COLUMNS if c not in ("id", "updated_at", "extract_timestamp")]
    archive = read_landing(spark, landing, ARCHIVE_SCHEMA, files_per_batch)
    newest = archive.groupBy("id").agg(F.max(F.struct("updated_at", "extract_timestamp", *rest)).alias("_v"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        versions = batch.select("id", *[F.col(f"_v.{c}").alias(c) for c in ["updated_at", "extract_timestamp", *rest]])
        lines = staged_lines(versions.select(*ARCHIVE_COLUMNS))
        current = read_versioned(s, table, LINE_SCHEMA)
        kept = current.join(versions.select(F.col("id").alias("bill_id")), "bill_id", "left_anti")
        _publish_version(s, kept.unionByName(lines.select(*kept.columns)), table, f"{stream_id(s, checkpoint)}-{batch_id}", LINE_SCHEMA)

    _run(newest, handle, checkpoint, output_mode="update")
    return read_versioned(spark, table, LINE_SCHEMA)


def stream_late_bills(
    spark: SparkSession, landing: str, side_table: str, daily_table: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Split streamed eligible bills by lateness against their own arrival day.

    A bill is late when its receipt day is more than 30 days before the UTC
    day of its ``updated_at``. Late bills go to a side table, which is returned;
    on-time bills add to the daily spend, a versioned table with one row per
    store-day. Bills whose receipt day cannot be parsed go to neither.
    """
    bills = read_landing(spark, landing, files_per_batch=files_per_batch).where(eligible_condition() & F.col("updated_at").isNotNull())
    dated = bills.withColumn("bill_date", bill_date("date"))
    late = F.col("bill_date") < F.date_sub(F.to_date("updated_at"), LATE_AFTER_DAYS)
    side_schema = StructType([BILL_SCHEMA["id"], BILL_SCHEMA["store_id"], StructField("bill_date", DateType()), BILL_SCHEMA["updated_at"]])
    spend = [c for c in DAILY_COLUMNS if c not in ("store_id", "date", "process_timestamp")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch = batch.where(F.col("bill_date").isNotNull())
        load = f"{stream_id(s, checkpoint)}-batch-{batch_id:08d}"
        append_load(s, batch.where(late).select("id", "store_id", "bill_date", "updated_at"), side_table, load, side_schema)
        added = daily_outcome(bill_lines(batch.where(~late).drop("bill_date")))
        both = read_versioned(s, daily_table, _daily_schema()).unionByName(added)
        totals = both.groupBy("store_id", "date").agg(*[F.sum(c).alias(c) for c in spend], F.max("process_timestamp").alias("process_timestamp"))
        _publish_version(s, totals, daily_table, load, _daily_schema())

    _run(dated, handle, checkpoint)
    return read_table(spark, side_table, side_schema)


HOURLY_COUNTS = ["changes", "eligible", "deletes"]
HOURLY_SCHEMA = StructType([StructField(c, TimestampType()) for c in ("window_start", "window_end")] + [StructField(c, LongType()) for c in HOURLY_COUNTS])


def stream_hourly_changes(
    spark: SparkSession, landing: str, table: str, checkpoint: str, delay_hours: int = 1, files_per_batch: int = 1
) -> DataFrame:
    """Bill changes per UTC hour of ``updated_at``, each window written once after it closes.

    Every batch keeps its counts per hour in a table beside ``table``. A window
    closes when the batches before had reached ``delay_hours`` past its end; the
    end of the input closes all others. Nothing is dropped: changes that arrive
    after their window was written are what :func:`late_changes` returns.
    """
    counts = f"{table.rstrip('/')}-counts"

    def close(s: SparkSession, load: str, until: Column) -> None:
        done = read_table(s, table, HOURLY_SCHEMA).select("window_start")
        ready = _added(read_table(s, counts, HOURLY_SCHEMA)).where(until)
        append_load(s, ready.join(done, "window_start", "left_anti"), table, load, HOURLY_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        load = f"{stream_id(s, checkpoint)}-batch-{batch_id:08d}"
        reached = read_table(s, counts, HOURLY_SCHEMA).agg(F.unix_micros(F.max("window_start"))).first()[0]
        append_load(s, _hourly(batch), counts, load, HOURLY_SCHEMA)
        if reached is not None:
            close(s, load, F.unix_micros("window_end") <= reached - delay_hours * 3_600_000_000)

    query = _run(
        read_landing(spark, landing, files_per_batch=files_per_batch).where(F.col("updated_at").isNotNull()), handle, checkpoint
    )
    close(spark, f"{stream_id(spark, checkpoint)}-end-{query.runId}", F.lit(True))
    return read_table(spark, table, HOURLY_SCHEMA)


def late_changes(spark: SparkSession, table: str) -> DataFrame:
    """Changes per window that arrived after :func:`stream_hourly_changes` had written it."""
    written = read_table(spark, table, HOURLY_SCHEMA).select("window_start", "window_end", *[(-F.col(c)).alias(c) for c in HOURLY_COUNTS])
    return _added(read_table(spark, f"{table.rstrip('/')}-counts", HOURLY_SCHEMA).unionByName(written)).where("changes > 0")


def _added(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end").agg(*[F.sum(c).alias(c) for c in HOURLY_COUNTS])


def _hourly(bills: DataFrame) -> DataFrame:
    return (
        bills.groupBy(F.window("updated_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.count(F.when(eligible_condition(), 1)).alias("eligible"),
            F.count(F.when(F.col("deleted_at").isNotNull(), 1)).alias("deletes"),
        )
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "changes", "eligible", "deletes")
    )

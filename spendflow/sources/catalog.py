"""Appending to catalog tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendflow.schemas import conform


def append_table(
    spark: SparkSession, df: DataFrame, name: str, schema: StructType, fmt: str = "parquet", location: str | None = None
) -> None:
    """Append ``df`` to catalog table ``name``, creating it with ``schema`` when missing.

    The rows are conformed to the declared column order and types first, and
    written with ``insertInto`` so existing files are never rewritten.
    """
    if not spark.catalog.tableExists(name):
        options = {"path": location} if location else {}
        spark.catalog.createTable(name, source=fmt, schema=schema, **options)
    conform(df, schema).write.insertInto(name)


def read_catalog_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """A catalog table in its declared column order and types."""
    return conform(spark.table(name), schema)

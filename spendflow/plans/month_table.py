"""Bill lines in a catalog table with one partition per receipt month.

Replacing a month writes its new files to a folder of their own and then points the
month's partition there. Readers see the old month or the new one, never a part, and
no file of another month is touched. The old files are left for the lake's clean-up.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendflow.operators.lines import bill_lines
from spendflow.plans.jobs import write_lines_by_month
from spendflow.schemas import LINE_COLUMNS, MONTH_LINE_SCHEMA
from spendflow.sources.lake import write_stage


def create_month_table(spark: SparkSession, lines: DataFrame, name: str, path: str) -> None:
    """Write lines by receipt month and list the folder as catalog table ``name``."""
    write_lines_by_month(lines, path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in MONTH_LINE_SCHEMA.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (month) LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")


def rewrite_items_month(spark: SparkSession, bills: DataFrame, name: str, month: date, path: str) -> DataFrame:
    """Replace one month of the table by the bills' lines dated in it; the table afterwards.

    ``path`` is a new folder for the month's files. A month without lines ends empty.
    """
    start = month.replace(day=1)
    lines = bill_lines(bills).where(F.trunc("date", "month") == F.lit(start))
    write_stage(lines.select(*LINE_COLUMNS), path)
    partition = f"PARTITION (month = DATE'{start}')"
    if spark.sql(f"SHOW PARTITIONS {name} {partition}").isEmpty():
        spark.sql(f"ALTER TABLE {name} ADD {partition} LOCATION '{path}'")
    else:
        spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{path}'")
    return spark.table(name)

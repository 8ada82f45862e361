"""Per-group top-k and exact medians that hold up when one group has most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows of each group by ``order``, numbered 1..k in ``rank_col``.

    Spark cuts each task's rows to ``k`` per group before the shuffle, so a hot
    group sends at most ``k`` rows per task to the final ranking.
    """
    ranking = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(ranking)).where(F.col(rank_col) <= k)


def value_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Number of ``rows`` for each value of each group; NULL counts as a value."""
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("rows"))


def exact_median(counts: DataFrame, group_cols: list[str], value_col: str, out_col: str = "median") -> DataFrame:
    """Exact median per group from ``value_counts``: the middle value, or the mean of the two middle values.

    Values are first counted in narrow cells of equal relative width. Only the
    cells that hold a middle value are then sorted by value, so a hot group with
    many different values is never sorted in one task. NULL values are ignored;
    groups without values are absent.
    """
    cell = F.round(F.signum(value_col) * F.log1p(F.abs(value_col) * 1000), 3)
    known = counts.where(F.col(value_col).isNotNull()).withColumn("_cell", cell)
    group = Window.partitionBy(*group_cols)
    # Places of the two middle values, counted from 1; the same place for an odd number of rows.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1

    cells = known.groupBy(*group_cols, "_cell").agg(F.sum("rows").alias("_n"))
    cells = cells.withColumns({"_upto": F.sum("_n").over(group.orderBy("_cell")), "_all": F.sum("_n").over(group)})
    middle = cells.where((F.col("_upto") >= low) & (F.col("_upto") - F.col("_n") < high))

    keys = [*group_cols, "_cell"]
    middle = middle.select(*[F.col(c).alias(f"_mid_{c}") for c in keys], (F.col("_upto") - F.col("_n")).alias("_before"), "_all")
    near = known.join(middle, [F.col(c).eqNullSafe(F.col(f"_mid_{c}")) for c in keys])
    place = F.col("_before") + F.sum("rows").over(Window.partitionBy(*keys).orderBy(value_col))
    found = near.withColumn("_place", place).where((F.col("_place") >= low) & (F.col("_place") - F.col("rows") < high))
    return found.groupBy(*group_cols).agg(F.avg(value_col).alias(out_col))

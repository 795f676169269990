"""First row per key, top-k rankings, running totals and exact percentiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, isnull, row_number, struct, when


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in ascending `order`, nulls last. Other columns break ties.

    Implemented as an aggregation, so duplicates are reduced map-side before the shuffle.
    """
    sort_key = [part for col in order for part in (isnull(col), col)]
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min(struct(struct(*sort_key).alias("_order"), *value_cols)).alias(
        "_first"
    )
    return (
        df.groupBy(*keys).agg(first_row).select(*keys, "_first.*").select(*df.columns)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their 1-based `rank`.

    Spark pushes the filter down as a limit that each task applies before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def top(df: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """Return the global top `k` rows with a leading `rank`. Only those are ranked in one task."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    weight: Column,
) -> DataFrame:
    """Add the `running_total` of `weight` within each group, and the `group_total`.

    Rows are ordered by `bucket`, then by `order`. Each bucket of a group is sorted separately; only
    bucket subtotals are accumulated across the whole group. Group keys and buckets must not be
    null.
    """
    bucketed = df.withColumn("_band", bucket)
    keys = [*group_cols, "_band"]
    running_window = Window.partitionBy(*group_cols).orderBy("_band")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*keys)
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *keys,
            (F.sum("_subtotal").over(running_window) - F.col("_subtotal")).alias(
                "_offset"
            ),
            F.sum("_subtotal").over(group_window).alias("group_total"),
        )
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn("running_total", F.sum(weight).over(bucket_window))
        .join(offsets, keys)
        .withColumn("running_total", F.col("running_total") + F.col("_offset"))
        .drop("_band", "_offset")
    )


def exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    frequency_col: str,
    percentiles: Mapping[str, int],
    bucket_width: int = 65_536,
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, one column per entry in `percentiles`.

    `histogram` holds the frequency of each integer value. Unlike Spark's `percentile`, this never
    holds a group's values in memory.
    """
    bucket = floor(F.col(value_col) / bucket_width)
    totals = with_running_total(
        histogram, group_cols, bucket, [value_col], F.col(frequency_col)
    )

    def compute_percentile(percent: int) -> Column:
        reaches_rank = F.col("running_total") * 100 >= F.col("group_total") * percent
        return F.min(when(reaches_rank, F.col(value_col)))

    return totals.groupBy(*group_cols).agg(
        *(
            compute_percentile(percent).alias(name)
            for name, percent in percentiles.items()
        )
    )

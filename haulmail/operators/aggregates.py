"""Aggregations that pre-aggregate by value to shrink large groups before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    posexplode_outer,
    struct,
    when,
)

from haulmail.functions.ratios import percent

RowSpec = Mapping[str, Column | str | int]


def distribution(rows: DataFrame, value_col: str, count_col: str) -> DataFrame:
    """Return the frequency and percentage (``share_pct``) of each value in a column of counts.

    The bins are collected into a single row to compute the total. That row stays small: counts
    that sum to n have at most about sqrt(2n) distinct values.
    """
    return (
        rows.groupBy(value_col)
        .agg(count("*").alias(count_col))
        .agg(
            collect_list(struct(value_col, count_col)).alias("bins"),
            F.sum(count_col).alias("total"),
        )
        .select(inline("bins"), "total")
        .select(
            value_col,
            count_col,
            percent(col(count_col), col("total")).alias("share_pct"),
        )
    )


def median_and_sums(
    rows: DataFrame, keys: Sequence[str], value_col: str, /, **sums: Column
) -> DataFrame:
    """Per key, compute the ``count`` and ``median`` of non-null `value_col` and sum each of `sums`.

    The median is exact and computed from a histogram, so the work per key is bounded by the range
    of the integers in `value_col` rather than by the row count.
    """
    histogram = rows.groupBy(*keys, value_col).agg(
        count(value_col).alias("count"),
        *[F.sum(expr).alias(name) for name, expr in sums.items()],
    )
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_through": F.sum("count").over(running_window),
            "_all": F.sum("count").over(full_window),
        }
    )
    lower_median = F.min(when(col("_through") * 2 >= col("_all"), col(value_col)))
    upper_median = F.min(when(col("_through") * 2 > col("_all"), col(value_col)))
    return cumulative.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias("median"),
        *[F.sum(name).alias(name) for name in ("count", *sums)],
    )


def aggregate_summary_rows(rows: DataFrame, specs: Sequence[RowSpec]) -> DataFrame:
    """Aggregate `rows` in a single pass into one row per spec, even if the input is empty.

    A spec maps each column name to a constant or to an aggregate over `rows`.
    """
    return rows.agg(_specs_to_array(specs).alias("rows")).select(inline("rows"))


def add_placeholder_rows(rows: DataFrame, specs: Sequence[RowSpec]) -> DataFrame:
    """Add a row per spec, null in all other columns, so that its group appears even if empty."""
    placeholders = rows.sparkSession.range(0, 1, numPartitions=1).select(
        inline(_specs_to_array(specs))
    )
    return rows.unionByName(placeholders, allowMissingColumns=True)


def explode_with_lead_flag(
    rows: DataFrame, array_col: Column | str, output_col: str
) -> DataFrame:
    """Explode an array into one row per element, or one row with null if it has no elements.

    ``is_lead`` is true for exactly one output row per input row, so a single aggregation can count
    both the input rows and their elements.
    """
    exploded = rows.select(
        "*", posexplode_outer(array_col).alias("is_lead", output_col)
    )
    return exploded.withColumn("is_lead", coalesce("is_lead", lit(0)) == 0)


def _specs_to_array(specs: Sequence[RowSpec]) -> Column:
    return array(
        *[
            struct(*[lit(value).alias(name) for name, value in spec.items()])
            for spec in specs
        ]
    )

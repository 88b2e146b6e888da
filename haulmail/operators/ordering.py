"""Order-dependent operators that avoid sorting all of a key's rows in a single task.

First/last selection and top-k reduce each partition before the shuffle. Running aggregates and
as-of joins range-partition the rows and carry one summary row per key between partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    max_by,
    min_by,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from haulmail.sources.workspace import materialize

Order = Sequence[Column | str]


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the row with the smallest `order` values for each key. Nulls sort first."""
    return _select_per_key(rows, keys, order, min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the row with the largest `order` values for each key. Nulls sort first."""
    return _select_per_key(rows, keys, order, max_by)


def _select_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, agg_func: Callable
) -> DataFrame:
    payload_cols = [column for column in rows.columns if column not in keys]
    selected_row = agg_func(struct(*payload_cols), struct(*order)).alias("_row")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "_row.*")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `rank_col`.

    For a `limit` of up to 1,000, Spark prunes every input partition to that many rows per key
    before the shuffle (``WindowGroupLimit`` in the plan), so a hot key is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def top_rows(rows: DataFrame, order: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the first `limit` rows overall in ascending `order`, numbered from 1 in `rank_col`.

    Negate a numeric column to sort it in descending order.
    """
    entry = struct(struct(*order).alias("order"), struct(*rows.columns).alias("row"))
    return (
        rows.select(entry.alias("entry"))
        .orderBy("entry.order")
        .limit(limit)
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select(posexplode("entries.row"))
        .select((col("pos") + 1).alias(rank_col), "col.*")
    )


class RunningAggregate(NamedTuple):
    """A running aggregate: ``F.sum``, ``F.min`` or ``F.max`` of a value."""

    combine: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add aggregates over each key's rows up to and including the current one.

    Equivalent to a window from unbounded preceding to the current row, except that a hot key is
    spread across tasks in proportion to its size. The range partitions are materialized because
    their boundaries are sampled and both passes must see the same ones.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    values = materialize(partitioned, "slices").withColumns(
        {name: aggregate.value for name, aggregate in aggregates.items()}
    )
    agg_exprs = {
        name: aggregate.combine(name) for name, aggregate in aggregates.items()
    }

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggregates = (
        values.groupBy(*keys, "_slice")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .select(
            *keys,
            "_slice",
            *[
                expr.over(preceding_window).alias(name)
                for name, expr in agg_exprs.items()
            ],
            (F.row_number().over(key_window) > 1).alias("_carried"),
        )
        .where("_carried")
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(desc_nulls_last("_carried"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        values.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .where(col("_carried").isNull())
        .drop("_slice", "_carried")
    )


def join_next(
    rows: DataFrame, candidates: DataFrame, keys: Sequence[str], time: str, into: str
) -> DataFrame:
    """As-of join each row to the earliest candidate with the same key at or after the row's time.

    Args:
        rows: The left side of the join.
        candidates: The right side, with `keys`, `time` and payload columns. Ties go to the
            smallest payload values, compared from left to right.
        keys: The join keys, non-null in both DataFrames.
        time: The time column, non-null in both DataFrames.
        into: Name of the new column: a struct of the candidate's time and payload columns, or
            null if there is no match.
    """
    return _asof_join(rows, candidates, keys, time, into, desc(time), F.min)


def join_previous(
    rows: DataFrame, candidates: DataFrame, keys: Sequence[str], time: str, into: str
) -> DataFrame:
    """As-of join each row to the latest candidate with the same key at or before the row's time.

    Takes the same arguments as `join_next`, but ties go to the largest payload values.
    """
    return _asof_join(rows, candidates, keys, time, into, asc(time), F.max)


def _asof_join(
    rows: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time: str,
    into: str,
    time_order: Column,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Union both sides and find each row's nearest candidate with a running aggregate over time."""
    candidate_cols = [
        column for column in candidates.columns if column not in (*keys, time)
    ]
    row_cols = [column for column in rows.columns if column not in (*keys, time)]
    timeline = rows.select(*keys, time, struct(*row_cols).alias("_row")).unionByName(
        candidates.select(
            *keys, time, struct(time, *candidate_cols).alias("_candidate")
        ),
        allowMissingColumns=True,
    )
    # On equal timestamps, candidates sort first because their `_row` is null.
    order = [time_order, "_row", "_candidate"]
    with_nearest = with_running_aggregates(
        timeline, keys, order, **{into: RunningAggregate(agg_func, col("_candidate"))}
    )
    return with_nearest.where(col("_row").isNotNull()).select(
        *keys, time, "_row.*", into
    )

"""Joins that handle skewed keys.

None of them uses a broadcast hint. Spark broadcasts a side only if its file size or completed
shuffle size is below the session's threshold, and uses a shuffle join otherwise.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from haulmail.operators.aggregates import explode_with_lead_flag


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of `rows`.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle
    and nothing downstream depends on that partitioning. Aggregating the lookup by the join key
    just before the join, or aggregating by it afterwards, silently disables skew handling. Adding
    a hash of the keys to the join condition gives the join its own partitioning.

    The key columns must have the same types on both sides.
    """
    # The seed differs between lookups, so consecutive joins don't share a partitioning either.
    seed = zlib.crc32(" ".join(lookup.columns).encode())
    right_keys = {key: f"_{key}_there" for key in keys}
    hashes = [
        f"xxhash64({seed}, {', '.join(side)})" for side in (keys, right_keys.values())
    ]
    condition = " AND ".join(
        f"{left} = {right}" for left, right in [hashes, *right_keys.items()]
    )
    joined = rows.join(lookup.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_size: int = 256
) -> DataFrame:
    """Left join with salting, for keys that are hot on both sides and fan out to many rows.

    AQE detects skew from input sizes and would miss such a key. Each key's `right` rows are salted
    into blocks of about `block_size`, and each `left` row is replicated to every block of its key.
    """
    hot_keys = (
        right.groupBy(*keys)
        .agg(ceil(count("*") / block_size).alias("_blocks"))
        .where(col("_blocks") > 1)
    )
    num_blocks = coalesce("_blocks", lit(1))
    salted_right = lookup_join(right, hot_keys, keys).select(
        *right.columns,
        pmod(xxhash64(*right.columns), num_blocks).alias("_block"),
        lit(True).alias("_paired"),
    )
    replicated_left = lookup_join(left, hot_keys, keys).withColumn(
        "_block", explode(sequence(lit(0), num_blocks - 1))
    )
    return (
        lookup_join(replicated_left, salted_right, [*keys, "_block"])
        .where(col("_paired") | col("_blocks").isNull())
        .drop("_blocks", "_block", "_paired")
    )


def look_up_elements(
    rows: DataFrame,
    key: str,
    array_col: Column | str,
    lookup: DataFrame,
    output_col: str,
) -> DataFrame:
    """Look up every element of an array and add the matches to its row.

    Args:
        rows: One row per `key`.
        key: The column that uniquely identifies a row.
        array_col: The array of values to look up.
        lookup: The lookup table. Its first column is the join key and must be unique.
        output_col: Name of the new column: the matching rows of `lookup` as an array of structs
            in ascending order, empty if there are no matches.
    """
    join_key = lookup.columns[0]
    payload_cols = ", ".join(column for column in rows.columns if column != key)
    # Attach the payload to the first element only. This avoids rescanning `rows` to join it back.
    exploded = explode_with_lead_flag(rows, array_col, join_key).selectExpr(
        key, join_key, f"if(is_lead, struct({payload_cols}), null) AS _row"
    )
    return (
        lookup_join(
            exploded, lookup.selectExpr(join_key, "struct(*) AS _hit"), [join_key]
        )
        .groupBy(key)
        .agg(
            any_value("_row", ignoreNulls=True).alias("_row"),
            sort_array(collect_list("_hit")).alias(output_col),
        )
        .select(key, "_row.*", output_col)
    )

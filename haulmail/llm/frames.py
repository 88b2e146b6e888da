"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from haulmail.llm.blocks import column_named
from haulmail.sources.workspace import materialize

# Broadcast limit for rows with a few numeric columns: tens of megabytes as a hash table.
BROADCAST_ROWS = 500_000


def row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids.

    Keys sort by id, nulls last.
    """
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        isnull("doc_id").alias("lacks_id"), "doc_id", text_hash.alias("text_hash")
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo `num_folds` is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def broadcast_if_small(keys: DataFrame, name: str) -> DataFrame:
    """Materialize a narrow DataFrame, with a broadcast hint if it is within `BROADCAST_ROWS`.

    Broadcasting avoids shuffling the texts it is joined to. Larger inputs use a shuffle join.
    """
    materialized = materialize(keys, name)
    return (
        broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(row, doc)``: the `row_key` and a struct of all columns, avoiding name clashes."""
    doc_struct = struct(*map(column_named, docs.columns))
    return docs.select(row_key().alias("row"), doc_struct.alias("doc"))


def hash_sample(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Sample the `size` rows with the smallest hashes of `key`, regardless of input order."""
    # Filter out most rows first, or every partition sends `size` rows to the final top-k merge.
    fraction = (2 * size + 100) / max(rows.count(), 1)
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(1 << 53)
    return (
        rows.where(uniform_hash < fraction)
        .orderBy(uniform_hash, *rows.columns)
        .limit(size)
    )

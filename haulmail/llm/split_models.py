"""Scoring with language models that grow with the corpus and may not fit on a single machine.

Every task holds a bounded number of the model's most frequent entries in memory, which resolves
most lookups locally. The remaining lookups are joined with the full model table. Scores are
additive, so the result does not depend on the in-memory limit, and hot keys never reach the join.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from haulmail.llm.blocks import TextKernel, with_text_columns
from haulmail.llm.frames import unique_column_name
from haulmail.operators.joins import lookup_join
from haulmail.sources.workspace import materialize

MAX_IN_MEMORY_ENTRIES = 500_000


class SplitModel(Protocol):
    """The model interface required by `score_texts`.

    Attributes:
        schema: DDL schema of the columns that the model adds.
        kernel: Returns partial values of those columns from the in-memory entries, followed by the
            pending lookups (see `build_pending_lookups`).
        table: One row per ``key``, with the amounts each lookup adds to a subset of those columns.
    """

    schema: str
    kernel: TextKernel
    table: DataFrame


def score_texts(docs: DataFrame, *models: SplitModel) -> DataFrame:
    """Replace ``text`` with the output columns of all `models`, reading each full text once.

    Null text is treated as empty. Returns one row per input row, regardless of id, and overwrites
    existing columns with the same name as a model output. Texts are never shuffled.
    """
    row_id_col = unique_column_name(docs, "row_number")
    lookup_cols = [unique_column_name(docs, f"open_{i}") for i in range(len(models))]
    schema = ", ".join(
        f"{model.schema}, {lookup_col} array<struct<key: {dict(model.table.dtypes)['key']}, n: bigint>>"
        for model, lookup_col in zip(models, lookup_cols)
    )
    kernels = [model.kernel for model in models]
    partials = with_text_columns(
        docs, lambda texts: [c for k in kernels for c in k(texts)], schema
    )
    partials = materialize(
        partials.withColumn(row_id_col, monotonically_increasing_id()), "partial-scores"
    )

    scores = partials.drop(*lookup_cols)
    for model, lookup_col in zip(models, lookup_cols):
        value_cols = model.table.drop("key").columns
        matches = lookup_join(
            partials.select(row_id_col, inline(lookup_col)),
            model.table,
            ["key"],
            "inner",
        )
        sums = [F.sum(col("n") * col(column)).alias(column) for column in value_cols]
        scores = (
            scores.join(
                matches.groupBy(row_id_col).agg(struct(*sums).alias(lookup_col)),
                row_id_col,
                "left",
            )
            .withColumns(
                {c: col(c) + coalesce(col(lookup_col)[c], lit(0)) for c in value_cols}
            )
            .drop(lookup_col)
        )
    return scores.drop(row_id_col)


def collect_most_frequent(entries: DataFrame, limit: int) -> pa.Table:
    """Collect all rows whose ``count`` exceeds a threshold chosen to yield at most `limit` rows."""
    count_bucket = floor(8 * log2("count"))
    histogram = entries.groupBy(count_bucket.alias("level")).agg(count("*")).collect()
    threshold, total_rows = -1, 0
    for bucket, n_rows in sorted(histogram, reverse=True):
        total_rows += n_rows
        if total_rows > limit:
            threshold = bucket
            break
    return entries.where(count_bucket > threshold).toArrow()


def build_pending_lookups(
    text_indices: np.ndarray, keys: pa.Array | np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group `keys` by text index, returning one list of distinct keys and their counts per text."""
    lookups = pa.table({"owner": text_indices, "key": keys}).group_by(
        ["owner", "key"], use_threads=False
    )
    key_counts = lookups.aggregate([([], "count_all")]).sort_by("owner")
    offsets = np.searchsorted(key_counts["owner"].to_numpy(), np.arange(n_texts + 1))
    fields = [key_counts[name].combine_chunks() for name in ("key", "count_all")]
    entries = pa.StructArray.from_arrays(fields, ["key", "n"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

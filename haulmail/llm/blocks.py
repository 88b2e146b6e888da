"""Helpers for applying array kernels to a DataFrame's text column in size-bounded blocks."""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.types import StructType

from haulmail.llm.ragged import lengths_to_offsets

BLOCK_BYTES = 1 << 19
# A task flushes its partial counts to Spark once it has buffered this many distinct keys.
_KEYS_PER_TASK = 1 << 18

TextKernel = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]
KeyKernel = Callable[[pa.RecordBatch], Iterable[pa.Array | np.ndarray]]


def sanitized_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def get_block_texts(block: pa.RecordBatch, name: str = "text") -> pa.Array:
    """Return a block's text column with nulls replaced by empty strings."""
    return block[name].cast(pa.string()).fill_null("")


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into blocks of at most `block_bytes`. An oversized row gets its own block."""
    offsets, start = lengths_to_offsets(row_sizes), 0
    while start < len(batch):
        end_within_limit = (
            np.searchsorted(offsets, offsets[start] + block_bytes, side="right") - 1
        )
        end = max(end_within_limit, start + 1)
        yield batch.slice(start, end - start)
        start = end


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by text size. Individual texts are never split."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from split_batch(batch, row_sizes, block_bytes)


def iter_text_chunks(texts: pa.Array, separators: bytes) -> Iterator[pa.Array]:
    """Yield a block's texts unchanged, or in consecutive chunks if it holds a single long text.

    Each chunk ends before the first of the ASCII `separators` past `BLOCK_BYTES`. A kernel that
    never reads across separators can process text of any length with the memory of one block.
    """
    if len(texts) != 1:
        yield texts
        return
    data, start = memoryview(texts[0].as_buffer()), 0
    separator_pattern = re.compile(b"[%b]" % re.escape(separators))
    while match := separator_pattern.search(data, start + BLOCK_BYTES):
        yield pa.array([bytes(data[start : match.start()])], pa.string())
        start = match.start()
    yield pa.array([bytes(data[start:])], pa.string())


def with_text_columns(
    docs: DataFrame,
    kernel: TextKernel,
    schema: str,
    keep_text: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to the text column, without a shuffle.

    Rows map one-to-one, and the kernel receives null texts as empty strings. Input columns pass
    through unless a new column has the same name. ``text`` is dropped unless `keep_text` is set.
    """
    added_schema = StructType.fromDDL(schema)
    dropped_columns = {name.lower() for name in added_schema.names} | (
        set() if keep_text else {"text"}
    )
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in dropped_columns
    ]
    # Alias non-text columns by position, because `mapInArrow` does not support all column names.
    aliases = [
        "text" if name.lower() == "text" else f"_{i}"
        for i, name in enumerate(passthrough_columns)
    ]
    aliased_columns = [
        column_named(name).alias(alias)
        for name, alias in zip(passthrough_columns, aliases)
        if alias != "text"
    ]
    input_df = docs.select(sanitized_text(), *aliased_columns)
    output_schema = StructType(
        [*(input_df.schema[name] for name in aliases), *added_schema]
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            passthrough_arrays = block.select(aliases).columns
            yield pa.record_batch(
                [*passthrough_arrays, *kernel(get_block_texts(block))],
                names=output_schema.names,
            )

    return input_df.mapInArrow(apply_kernel, output_schema).toDF(
        *passthrough_columns, *added_schema.names
    )


def count_keys(docs: DataFrame, extract_keys: KeyKernel, key_type: str) -> DataFrame:
    """Return ``(key, count)`` for the keys that `extract_keys` produces across all blocks.

    Counts are pre-aggregated within each task, so frequent keys do not skew the shuffle.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for keys in chain.from_iterable(map(extract_keys, iter_text_blocks(batches))):
            buffer.append(pa.table(pc.value_counts(keys).flatten(), ["key", "count"]))
            if sum(map(len, buffer)) > 2 * _KEYS_PER_TASK:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _KEYS_PER_TASK:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    partial_counts = docs.mapInArrow(count_partition, f"key {key_type}, count bigint")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"key": sums["key"], "count": sums["count_sum"]})

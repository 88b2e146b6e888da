"""Parquet and CSV readers and writers, with a CSV dialect that round-trips losslessly.

Each output is a directory of part files written in parallel. Sort order is preserved when the
part files are read in filename order. Writers return the output read back as a DataFrame. They
fail if the path exists, unless `replace` is set and the path holds a previous output, which then
stays in place until the new one is complete.
"""

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from haulmail.sources.files import list_entry_names, exceeds_split_size, replacing
from haulmail.sources.large_csv import read_in_splits
from haulmail.sources.schemas import parse_schema

# RFC 4180: quotes are doubled, a null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
_CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Spreadsheet limits: characters per cell (with a safety margin) and rows excluding the header.
SPREADSHEET_MAX_CELL_LENGTH = 32_000
SPREADSHEET_MAX_ROWS = 1_048_575


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    replace: bool = False,
) -> DataFrame:
    """Write a DataFrame as Parquet."""
    with _output_path_context(rows.sparkSession, path, replace) as target:
        rows.write.parquet(target, partitionBy=list(partition_by))
    return read_parquet(path, like=rows)


def write_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Write Parquet with dynamic partition overwrite, affecting only the partitions in `rows`."""
    writer = rows.hint("rebalance", *partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return read_parquet(path, like=rows)


def write_csv(rows: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write a DataFrame as CSV with a header, serializing nested columns as JSON."""
    with _output_path_context(rows.sparkSession, path, replace) as target:
        _serialize_nested_columns(rows).write.options(**_CSV_DIALECT).csv(
            target, timestampFormat=_CSV_TIMESTAMP
        )
    return read_csv(rows.sparkSession, path, rows.schema, record_end="\n")


def write_spreadsheet(rows: DataFrame, path: str) -> DataFrame:
    """Like `write_csv`, but each part file has a UTF-8 BOM and fits the spreadsheet row limit."""
    serialized = _serialize_nested_columns(rows)
    first_column, *other_columns = serialized.columns
    # Each part file starts with the first column name, so prepend the BOM to that name.
    writer = serialized.toDF(BYTE_ORDER_MARK + first_column, *other_columns).write
    writer.options(**_CSV_DIALECT, maxRecordsPerFile=SPREADSHEET_MAX_ROWS)
    writer.csv(path, timestampFormat=_CSV_TIMESTAMP)
    return read_csv(rows.sparkSession, path, rows.schema, record_end="\n")


def write_by_suffix(rows: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write Parquet if `path` ends in ``.parquet``, otherwise CSV."""
    write = write_parquet if path.rstrip("/").endswith(".parquet") else write_csv
    return write(rows, path, replace=replace)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    *,
    splittable: bool = False,
    record_end: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory, failing if a header or value does not match `schema`.

    Nested columns are parsed from JSON. Without a schema, all columns are strings. `record_end` is
    the record delimiter; it defaults to the first line's ending and must be the same in all files.
    Line breaks within values are preserved. Large files are split across tasks, which takes two
    extra passes to find record boundaries. Set `splittable` to skip those passes if no value
    contains a line break.
    """
    options = {
        **_CSV_DIALECT,
        "enforceSchema": "false",
        "mode": "FAILFAST",
        # An empty field is always read as null. By default "" would be too, so use a null
        # sentinel that cannot match any real value.
        "nullValue": uuid.uuid4().hex,
    }
    if not splittable:
        options |= {
            "multiLine": "true",
            "lineSep": record_end or _detect_line_ending(spark, path),
        }
    schema = StructType() if schema is None else parse_schema(schema)
    nested_fields = _nested_fields(schema)
    csv_fields = [
        StructField(field.name, StringType()) if field in nested_fields else field
        for field in schema
    ]
    rows = spark.read.options(**options).csv(
        path, StructType(csv_fields) if csv_fields else None
    )
    if not splittable and exceeds_split_size(spark, path):
        # The union keeps the result in the caller's session.
        rows = rows.limit(0).union(read_in_splits(spark, path, rows.schema, options))
    json_options = {"mode": "FAILFAST"}
    return rows.withColumns(
        {
            field.name: from_json(f"`{field.name}`", field.dataType, json_options)
            for field in nested_fields
        }
    )


def read_parquet(path: str, like: DataFrame) -> DataFrame:
    """Read a possibly empty Parquet output using the schema and column order of `like`."""
    return (
        like.sparkSession.read.schema(like.schema)
        .parquet(path)
        .to(like.schema.toNullable())
    )


def _nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]


def _serialize_nested_columns(rows: DataFrame) -> DataFrame:
    names = [field.name for field in _nested_fields(rows.schema)]
    return rows.withColumns(
        {name: to_json(f"`{name}`", {"timeZone": "UTC"}) for name in names}
    )


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    line = spark.read.text(path, lineSep="\n").first()
    if line is None or "\r" not in line.value:
        return "\n"
    return "\r\n" if line.value.index("\r") == len(line.value) - 1 else "\r"


def _output_path_context(
    spark: SparkSession, path: str, replace: bool
) -> AbstractContextManager[str]:
    if not replace:
        return nullcontext(path)
    for name in list_entry_names(spark, path):
        if not name.startswith(("part-", "_SUCCESS", "_temporary")):
            raise FileExistsError(f"{path} is no earlier output: it holds {name}")
    return replacing(spark, path)

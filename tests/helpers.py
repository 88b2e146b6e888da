"""Helpers for building source tables and comparing results."""

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulmail.sources.schemas import SCHEMAS

NOON = datetime(2026, 2, 2, 12, tzinfo=UTC)
STAFF = "rep@internal.example"
CARRIER = "ops@haul.example"


def sample(scale):
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def event(event_id, hours=0.0, **columns):
    """Build a synthetic tracking request from staff to a carrier, sent `hours` after `NOON`."""
    sent_at = NOON + timedelta(hours=hours)
    return {
        "event_id": event_id,
        "conversation_id": "c1",
        "message_id": f"m{event_id}",
        "subject": "Where is the truck?",
        "sender": STAFF,
        "recipients": [CARRIER],
        "time_sent_utc": sent_at,
        "time_received_utc": sent_at,
        "classification": "Tracking",
        **columns,
    }


def reply(event_id, hours, **columns):
    """Build a synthetic carrier reply to an `event`."""
    return event(
        event_id, hours, **{"sender": CARRIER, "recipients": [STAFF], **columns}
    )


def make_shipment_tables(*loads):
    """Build shipment tables from ``(loadnumber, customer code, carrier code)`` tuples."""
    codes = sorted({code for _, *parties in loads for code in parties})
    return {
        "party_type": [(1, "Customers"), (2, "Carriers")],
        "party": [
            (n, code, code.lower(), 1 + (code[0] == "T"), 0)
            for n, code in enumerate(codes)
        ],
        "activity": [
            (load, -load, NOON - timedelta(days=1), 0) for load, _, _ in loads
        ],
        "customer_order": [(load, -load, 0) for load, _, _ in loads],
        "order_party": [
            (load, load, codes.index(customer), 0) for load, customer, _ in loads
        ],
        "load_book": [
            (load, carrier, False, True, "Van") for load, _, carrier in loads
        ],
    }


def to_arrow_table(rows, ddl):
    """Convert rows (dicts, or tuples in column order) to an Arrow table."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_parquet_file(folder, table, rows):
    """Add one Parquet file to a source table."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(to_arrow_table(rows, SCHEMAS[table]), table_dir / file_name)


def write_tables(folder, **tables):
    """Write all source tables and return their directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_rows(df):
    return df.toArrow().to_pylist()


def column(df, name):
    return sorted(row[name] for row in collect_rows(df))


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate an expression on `values` (column ``value``) and return results in input order."""
    df = spark.createDataFrame(
        to_arrow_table(enumerate(values), f"at int, value {data_type}")
    )
    results = collect_rows(df.select("at", expression.alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["at"])]


def assert_same_rows(result, expected):
    """Assert that the rows are equal as multisets.

    Checks column names, column order, types and values. Floats use a tolerance of 1e-9.
    """
    actual = sorted(
        result if isinstance(result, list) else collect_rows(result), key=_row_sort_key
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n got    {actual_row}\n wanted {expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row):
    return [str(value) for value in row.values() if not isinstance(value, float | list)]


def _values_match(actual, expected):
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected

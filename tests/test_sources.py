"""Tests for flat files, stored tables, warehouses and the shared workspace folder."""

import re
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import col, spark_partition_id, struct, xxhash64

from haulmail import CatalogWarehouse, FolderWarehouse, Settings
from haulmail.jobs.threads import tracking_messages
from haulmail.sources import flat_files, workspace
from haulmail.sources.schemas import SchemaMismatchError
from haulmail.sources.stored_tables import AppendOnlyTable, KeyedTable
from haulmail.streaming.monitors import stream_first_outreach
from tests.helpers import (
    to_arrow_table,
    assert_same_rows,
    column,
    event,
    reply,
    write_tables,
)

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def pairs(spark):
    return lambda **values: spark.createDataFrame(
        to_arrow_table(values.items(), KEY_VALUE_SCHEMA)
    )


def test_csv_round_trips_arbitrary_text(spark, tmp_path):
    # Fuzz with characters that commonly break CSV parsers.
    rng = Random(1)
    tokens = [*",\"\\\r\n\t #'=é🚚﻿", "\r\n", '""', "null", "a"]
    texts = [None, *("".join(rng.choices(tokens, k=n % 6)) for n in range(3_000))]
    timestamps = [None, datetime(2026, 3, 8, 5, 30, 0, 123_456, tzinfo=UTC)]
    rows = [(rng.choice(texts), rng.choice(timestamps), text) for text in texts] + [
        (None,) * 3
    ]
    table = to_arrow_table(rows, "first string, time timestamp, last string")
    stored_df = flat_files.write_csv(
        spark.createDataFrame(table), str(tmp_path / "out")
    )
    assert_same_rows(stored_df, table.to_pylist())


@pytest.mark.parametrize("end", ["\r\n", "\n", "\r"])
def test_csv_preserves_embedded_newlines_with_any_line_ending(spark, tmp_path, end):
    records = ["a,b", '"x\r\ny","z\r"', '"\n", padded ', ',""', '"\r",', ""]
    (tmp_path / "in.csv").write_bytes(end.join(records).encode())
    rows = flat_files.read_csv(
        spark, str(tmp_path / "in.csv"), "a string, b string"
    ).collect()
    assert rows == [("x\r\ny", "z\r"), ("\n", " padded "), (None, ""), ("\r", None)]


def test_csv_reads_lf_or_crlf_files_but_rejects_mixed_line_endings(spark, tmp_path):
    # Fuzz with characters that commonly break CSV parsers.
    rng = Random(2)
    for name, end in (("lf.csv", "\n"), ("crlf.csv", "\r\n")):
        texts = [
            "".join(rng.choices([*',"\r\n a', "\r\n"], k=n % 4)) for n in range(900)
        ]
        rows = [(rng.choice(texts), text) for text in texts]
        quoted = [
            ",".join('"' + text.replace('"', '""') + '"' for text in row)
            for row in rows
        ]
        (tmp_path / name).write_bytes(end.join(["a,b", *quoted, ""]).encode())
        assert flat_files.read_csv(spark, str(tmp_path / name), None).collect() == rows
    with pytest.raises(Exception, match="CSV header"):
        flat_files.read_csv(spark, str(tmp_path), "a string, b string").collect()


def test_splittable_csv_is_read_in_multiple_partitions(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    (tmp_path / "in.csv").write_text(
        "key,value\r\n" + "".join(f'"",{n}\r\n' for n in range(4000))
    )
    df = flat_files.read_csv(
        spark, str(tmp_path / "in.csv"), KEY_VALUE_SCHEMA, splittable=True
    )
    assert df.select(spark_partition_id()).distinct().count() > 3
    assert sorted(df.collect()) == [("", n) for n in range(4000)]


@pytest.mark.parametrize("end", ["\r\n", "\n", "\r"])
def test_large_csv_preserves_arbitrary_text_across_partitions(
    spark, configure, tmp_path, end
):
    # Fuzz with characters that commonly break CSV parsers.
    rng = Random(3)
    tokens = [*',"\\\r\n\t\0 #é🚚\ufeff\uffff', "\r\n", '""', '","', "a,b"]
    texts = ["".join(rng.choices(tokens, k=n % 7)) for n in range(300)]
    unquoted = ["", "a", "b", " ", "#", '5" pipe', ' "x', "x\uffffy", "\0"]
    long_texts = [end * 9_000, "x" * 9_000, f"a,b{end}" * 3_000]
    parsed_values = {'"' + text.replace('"', '""') + '"': text for text in texts}
    fields = [*parsed_values, *unquoted * 20]
    parsed_values |= {text: text or None for text in unquoted} | {
        f'"{text}"': text for text in long_texts
    }
    expected = []
    for name in ("one.csv", "two.csv"):
        records = [rng.choices(fields, k=2) for _ in range(2_000)]
        records += [[]] * 200 + [["a", f'"{text}"'] for text in long_texts]
        rng.shuffle(records)
        (tmp_path / name).write_bytes(
            end.join(["\ufeffa,B", *map(",".join, records)]).encode()
        )
        expected += [
            tuple(map(parsed_values.get, record)) for record in records if record
        ]
    (tmp_path / "empty.csv").touch()

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    df = flat_files.read_csv(spark, str(tmp_path), "a string, b string")
    configure({"spark.sql.files.maxPartitionBytes": "1g"})
    actual = df.select(struct("*"), spark_partition_id()).collect()
    assert (
        len({partition_id for _, partition_id in actual}) > 8
        and df.sparkSession is spark
    )
    assert Counter(row for row, _ in actual) == Counter(expected)


def test_large_csv_plan_has_low_per_line_overhead(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "in.csv").write_text("\n".join(["key,value", *['"a\nb",1'] * 300]))
    df = flat_files.read_csv(spark, str(tmp_path / "in.csv"), KEY_VALUE_SCHEMA)
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().optimizedPlan().toString())
    udf_inputs = set(re.findall(r"MapInArrow [^(]*\(([^)]*)\)", plan))
    assert udf_inputs == {"file, start, line", "line"}
    assert "_metadata" not in plan
    assert "CASE WHEN disguised THEN replace(" in plan


@pytest.mark.parametrize("end", ["\r\n", "\n"])
def test_csv_preserves_edge_case_records_with_multiple_splits_per_task(
    spark, configure, tmp_path, end
):
    # Synthetic records: nulls, an empty string, a blank line, and characters that need escaping.
    records = [
        ",",
        '"",1',
        "",
        f'"a{end}{end}b",2',
        "\0,3",
        '"\uffff\n",',
        "plain,4",
    ] * 100
    for name in ("one.csv", "two %20.csv"):
        (tmp_path / name).write_bytes(end.join(["key,value", *records]).encode())
    unsplit_rows = flat_files.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.maxPartitionNum": "3",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    split_rows = flat_files.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA).collect()
    assert len(unsplit_rows) == 1_200 and Counter(split_rows) == Counter(unsplit_rows)


@pytest.mark.parametrize(
    "first, last, fault",
    [
        ("value,key", "a,1", "CSV header"),
        ("key,value,more", "a,1", "CSV header"),
        ("key,value", "a,b", "MALFORMED"),
        ("key,value", "a,1,2", "MALFORMED"),
    ],
)
def test_large_csv_rejects_invalid_headers_and_malformed_records(
    spark, configure, tmp_path, first, last, fault
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "in.csv").write_text("\n".join([first, *['"a\nb",1'] * 300, last]))
    with pytest.raises(Exception, match=fault):
        flat_files.read_csv(spark, str(tmp_path / "in.csv"), KEY_VALUE_SCHEMA).collect()


@pytest.mark.parametrize("name", ["out.parquet", "out 100%.csv"])
def test_failed_overwrite_preserves_existing_output(pairs, tmp_path, name):
    existing_df = flat_files.write_by_suffix(
        pairs(a=1), str(tmp_path / name), replace=True
    )
    failing_df = pairs(b=2).repartition(2).where("assert_true(value < rand()) IS NULL")
    with pytest.raises(PySparkException):
        flat_files.write_by_suffix(failing_df, str(tmp_path / name), replace=True)
    assert column(existing_df, "key") == ["a"]


def test_overwrite_requires_replace_flag_and_rejects_non_output_folders(
    pairs, tmp_path
):
    path = str(tmp_path / "out.parquet")
    flat_files.write_by_suffix(pairs(a=1), path)
    with pytest.raises(AnalysisException, match="already exists"):
        flat_files.write_by_suffix(pairs(b=2), path)
    assert column(
        flat_files.write_by_suffix(pairs(b=2), path, replace=True), "key"
    ) == ["b"]
    with pytest.raises(FileExistsError):
        flat_files.write_by_suffix(pairs(c=3), str(tmp_path), replace=True)


def test_keyed_table_upsert_is_idempotent_per_batch(spark, pairs, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], most_folders=2
        )

    open_table().upsert("one", pairs(a=1, b=2, c=3))
    open_table().upsert("two", pairs(a=None, b=-1), delete_where=col("value") < 0)
    open_table().upsert("one", pairs(a=9))
    assert dict(open_table().read().collect()) == {"a": None, "c": 3}
    open_table().upsert("three", pairs(d=4))
    table = open_table()
    assert table.batches == ["one", "two", "three"]
    assert dict(table.read(matching=pairs(b=0, c=0, d=0)).collect()) == {"c": 3, "d": 4}
    assert all("snapshot" in path for path in table.read().inputFiles())


def test_small_batches_avoid_full_table_scans_and_rewrites(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], most_folders=3
    )
    table.upsert(
        "base", spark.range(0, 400_000, 1, 1).withColumn("value", xxhash64("id"))
    )
    base_size = sum(part.stat().st_size for part in tmp_path.rglob("part-*"))
    for n in range(9):
        table.upsert(
            str(n), spark.range(n, n + 1).withColumn("value", col("id")), n == 1
        )

    assert (
        sum(part.stat().st_size for part in tmp_path.rglob("part-*")) < 1.01 * base_size
    )
    assert len({part.parent for part in tmp_path.rglob("part-*")}) <= 5
    reopened = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    assert reopened.batches == ["base", *"012345678"]
    assert len(reopened.superseded_folders()) >= 8

    matched_df = reopened.read(matching=spark.range(3))
    assert sorted(matched_df.collect()) == [(0, 0), (2, 2)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 100_000


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, pairs, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append("one", pairs(a=1))
    table.append("two", pairs(b=2))
    next(tmp_path.glob("*-two/_SUCCESS")).unlink()
    table = AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert column(table.read(), "key") == ["a"]
    table.append("two", pairs(b=2))
    assert column(
        AppendOnlyTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read(), "key"
    ) == ["a", "b"]


def test_jobs_read_catalog_tables_with_schema_validation(spark, tmp_path):
    folder = write_tables(tmp_path, email_events=[event(1), reply(2, 1)])
    spark.sql("CREATE DATABASE mail")
    FolderWarehouse(spark, folder)["email_events"].write.saveAsTable(
        "mail.email_events"
    )
    spark.range(1).toDF("branchcode").write.saveAsTable("mail.dim_branch")
    warehouse = CatalogWarehouse(spark, "mail")
    assert column(tracking_messages(spark, warehouse), "direction") == [
        "inbound",
        "outbound",
    ]
    assert column(stream_first_outreach(spark, warehouse), "event_id") == [1]
    with pytest.raises(
        SchemaMismatchError, match="branchcode is bigint.*rollupbranchname is missing"
    ):
        warehouse["dim_branch"]


def test_intermediate_tables_are_materialized_in_shared_folder(spark, pairs):
    shared_dir = Path(workspace.shared_folder(spark).removeprefix("file:"))
    files = workspace.materialize(pairs(a=1), "pairs").inputFiles()
    assert files and all(str(shared_dir) in path for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "wrong",
    [
        {"end_date": datetime(2025, 1, 1).date()},
        {"own_domain": "a@b.example"},
        {"load_prefixes": ()},
        {"body_identifier_limit": -1},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)

"""Tests for the physical plan properties that jobs need to run at scale."""

import re

import pytest
from pyspark.sql.functions import count

from haulmail import FolderWarehouse, Settings
from haulmail.functions import bodies
from haulmail.jobs import (
    automation,
    enrichment,
    extracts,
    responses,
    routing,
    texts,
    threads,
)
from haulmail.operators.joins import lookup_join
from haulmail.operators.partitions import TEXT_PARTITIONS_SETTING
from haulmail.plans import saved
from haulmail.plans.extract import email_extract
from haulmail.plans.stages import Stages
from haulmail.sources.sql_files import (
    EMAIL_EXTRACT_SQL,
    run_sql_file,
    standard_parameters,
)
from haulmail.streaming import events
from tests.helpers import event, reply, sample, write_tables


@pytest.fixture(autouse=True)
def like_a_cluster(configure):
    """Mimic a cluster by disabling auto-broadcast joins and reading each table in many splits."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def get_initial_plan(df):
    return df._jdf.queryExecution().executedPlan().executedPlan()


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def find_nodes_with_column(plan, column_name):
    """Return the names of the physical plan nodes that output the given column."""
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    matches = [plan.nodeName()] if f"{column_name}#" in plan.output().toString() else []
    return matches + [
        node
        for child in children
        for node in find_nodes_with_column(child, column_name)
    ]


def find_email_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "email_events" in line
    ]


@pytest.mark.parametrize(
    "job",
    [responses.outreach_replies, routing.outreach_time_patterns, threads.filter_funnel],
)
def test_bodies_are_scanned_once_with_date_filter_pushdown(spark, job):
    plan = get_final_plan(job(spark, sample("sf0.01")))
    assert sum("email_text" in scan for scan in find_email_scans(plan)) == 1
    assert all(
        "GreaterThanOrEqual(time_sent_utc" in scan for scan in find_email_scans(plan)
    )
    assert not re.search("Broadcast|Cartesian", plan)


def test_subject_search_reads_two_columns(spark):
    (scan,) = find_email_scans(
        get_final_plan(texts.subject_identifiers(spark, sample("sf0.01")))
    )
    assert scan.endswith("ReadSchema: struct<event_id:bigint,subject:string>")


def test_subject_only_matching_prunes_body_column(spark):
    scans = find_email_scans(
        get_final_plan(enrichment.subject_only_enrichment(spark, sample("sf0.01")))
    )
    assert scans and not any("email_text" in scan for scan in scans)


def test_extract_shuffles_bodies_once(spark):
    warehouse = FolderWarehouse(spark, sample("sf0.01"))
    plan = get_final_plan(
        email_extract(warehouse["email_events"], warehouse["dim_date"], Settings())
    )
    post_join_plan = plan[: re.search(r"Join \[event_id", plan).start()]
    assert "Exchange" not in post_join_plan


def test_sql_extract_excludes_bodies_from_explode_and_shuffles_them_once(spark):
    warehouse = FolderWarehouse(spark, sample("sf0.01"))
    extract_df = run_sql_file(
        warehouse, EMAIL_EXTRACT_SQL, standard_parameters(Settings())
    )
    nodes = find_nodes_with_column(get_initial_plan(extract_df), "email_text")
    assert "Generate" not in nodes and nodes.count("Exchange") == 1


def test_matching_uses_fewer_than_26_shuffles_and_never_shuffles_bodies(spark):
    plan = get_initial_plan(Stages.open(spark, sample("sf0.001"), Settings()).matched())
    assert plan.toString().count("Exchange") < 26
    assert "Exchange" not in find_nodes_with_column(plan, "email_text")


def test_save_stages_does_not_materialize_or_reshuffle_matches(
    spark, tmp_path, monkeypatch
):
    plans, original_write = [], saved.write_parquet

    def write_and_capture_plan(df, path):
        plans.append(get_initial_plan(df))
        return original_write(df, path)

    monkeypatch.setattr(saved, "write_parquet", write_and_capture_plan)
    folder = write_tables(tmp_path / "in", email_events=[event(1), reply(2, 1)])
    saved.save_stages(Stages.open(spark, folder, Settings()), str(tmp_path / "saved"))
    nodes = find_nodes_with_column(plans[0], "matched_refnums")
    assert nodes and not re.search("Exchange|Scan", " ".join(nodes))
    assert find_nodes_with_column(plans[0], "recipient").count("Exchange") == 1


def test_texts_are_repartitioned_only_when_configured(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1g"})
    assert "RoundRobin" not in get_final_plan(
        texts.subject_identifiers(spark, sample("sf0.001"))
    )
    configure({TEXT_PARTITIONS_SETTING: "3"})
    assert "RoundRobin" in get_final_plan(
        texts.subject_identifiers(spark, sample("sf0.001"))
    )


def test_spreadsheet_export_cleans_each_body_once(spark, tmp_path, monkeypatch):
    cleaned_count = spark.sparkContext.accumulator(0)
    original_flatten = bodies._flatten

    def count_and_flatten(batch):
        cleaned_count.add(len(batch))
        return original_flatten(batch)

    monkeypatch.setattr(bodies, "_flatten", count_and_flatten)
    extracts.spreadsheet_export(
        spark, write_tables(tmp_path, email_events=[event(1), reply(2, 1)])
    )
    assert cleaned_count.value == 2


def test_ingest_shuffles_events_once_without_python_udfs(spark, monkeypatch):
    plans = []

    def run_and_capture_plan(_, writer):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        plans.append(query._jsq.explainInternal(False))

    monkeypatch.setattr(events, "run", run_and_capture_plan)
    events.stream_email_ingest(spark, sample("sf0.001"), writers=1)
    assert plans[0].count("Exchange") == 1 and not re.search("Arrow|Python", plans[0])


def test_jobs_needing_only_top_address_avoid_collect_list(spark):
    assert "collect_list" not in get_final_plan(
        automation.threshold_sweep(spark, sample("sf0.001"))
    )


def test_skew_join_optimization_applies_with_aggregated_lookup(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    skewed_df = spark.range(0, 400_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 997) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").agg(count("*").alias("size"))
    joined_df = lookup_join(skewed_df, counts_df, ["key"])
    assert "skew=true" in get_final_plan(joined_df.selectExpr("sum(id * size)"))

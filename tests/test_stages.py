"""Tests for materialized stages: shuffle behavior and equivalence with lazy evaluation."""

import pytest

from haulmail import Settings
from haulmail.jobs.automation import carrier_automation_candidates
from haulmail.jobs.responses import contact_response_rates, outreach_replies
from haulmail.plans import stages
from haulmail.plans.contacts import FIRST_OUTREACH_COLUMNS
from haulmail.plans.stages import Stages
from tests.helpers import (
    assert_same_rows,
    event,
    reply,
    collect_rows,
    make_shipment_tables,
    write_tables,
)
from tests.test_plans import get_initial_plan, find_nodes_with_column


@pytest.fixture(scope="module")
def untidy(tmp_path_factory):
    """Synthetic emails with null keys and text, duplicate IDs, and duplicates across threads."""
    first_subject = "Load 500000001"
    second_subject = "Load 500000002"
    events = [
        *[event(1, subject=first_subject)] * 2,
        event(
            2,
            message_id="m1",
            subject=first_subject,
            recipients=["desk@haul.example", None],
        ),
        event(3, 1, message_id="m1", subject=second_subject),
        reply(4, 2, subject=None),
        reply(
            4,
            3,
            message_id="same event",
            email_text=f"{first_subject} and {second_subject}",
        ),
        # The earlier duplicate is in a single-message thread; the later one is not.
        event(5, -2, conversation_id="alone", subject=first_subject),
        event(6, -1, conversation_id="c2", message_id="m5", subject=second_subject),
        reply(7, 1, conversation_id="c2", subject=""),
        event(8, -1, conversation_id="c2", message_id=None, subject=second_subject),
        event(9, conversation_id=None, subject=first_subject),
        reply(10, 1, conversation_id=None),
        event(11, conversation_id="c3", subject="Load 999999999"),
        reply(12, 1, conversation_id="c3", sender=""),
        event(13, conversation_id="unanswered", subject=first_subject),
    ]
    loads = make_shipment_tables((500000001, "C1", "T1"), (500000002, "C2", "T2"))
    return write_tables(tmp_path_factory.mktemp("untidy"), email_events=events, **loads)


@pytest.fixture
def stored_plans(configure, monkeypatch):
    """Capture each materialized table's query plan by name, with auto-broadcast disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = {}
    original_materialize = stages.materialize

    def capture_plan_and_materialize(df, name, *options):
        plans[name] = get_initial_plan(df)
        return original_materialize(df, name, *options)

    monkeypatch.setattr(stages, "materialize", capture_plan_and_materialize)
    return plans


def test_candidates_shuffle_only_required_columns(spark, untidy, stored_plans):
    carrier_automation_candidates(spark, untidy)
    plan = stored_plans["enriched"]
    assert tuple(plan.schema().fieldNames()) == FIRST_OUTREACH_COLUMNS
    assert find_nodes_with_column(plan, "external_recipients").count("Exchange") == 1
    for name in ("recipient", "extracted_ids_subject", "extracted_ids_body"):
        assert "Exchange" not in find_nodes_with_column(plan, name)


@pytest.mark.parametrize(
    "changes", [{}, {"multi_message_only": False}, {"internal_senders_only": True}]
)
def test_materialized_matches_equal_lazy_matches(spark, untidy, reports, changes):
    expected = collect_rows(Stages.open(spark, untidy, Settings(**changes)).matched())
    assert {"m1", "m5", None} <= {
        row["message_id"] for row in expected if row["match_count"]
    }
    assert_same_rows(
        Stages.open(spark, untidy, Settings(**changes)).enriched_in_full, expected
    )
    metrics = reports()["matching"]
    assert metrics["messages"] == len(expected)
    assert metrics["with_identifiers"] == sum(
        bool(m["extracted_identifiers"]) for m in expected
    )


def test_response_rates_deduplicate_messages_once(spark, untidy, stored_plans):
    downstream_plan = get_initial_plan(contact_response_rates(spark, untidy))
    plans = [plan.toString() for plan in (*stored_plans.values(), downstream_plan)]
    assert sum(plan.count("functions=[min_by(") for plan in plans) == 1
    assert "Exchange" not in find_nodes_with_column(downstream_plan, "recipient")


@pytest.mark.parametrize("changes", [{}, {"internal_senders_only": True}])
def test_materializing_messages_does_not_change_replies(spark, untidy, changes):
    expected = collect_rows(outreach_replies(spark, untidy, Settings(**changes)))
    assert {"m1", "m13", None} <= {row["message_id"] for row in expected}
    actual_df = outreach_replies(
        spark, untidy, Settings(**changes), store_messages=True
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("job", [carrier_automation_candidates, contact_response_rates])
def test_empty_event_log_can_be_materialized(spark, tmp_path, job):
    assert collect_rows(job(spark, write_tables(tmp_path))) == []

"""Tests comparing generic operators with brute force, with hot keys spread over many partitions."""

from collections import Counter, defaultdict
from itertools import permutations
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulmail.operators import neighbours
from haulmail.operators.aggregates import median_and_sums
from haulmail.operators.components import cluster_members
from haulmail.operators.joins import fan_out_join, look_up_elements
from haulmail.operators.ordering import (
    RunningAggregate,
    join_next,
    join_previous,
    with_running_aggregates,
)
from haulmail.sources.workspace import materialize
from tests.brute_force.rows import components
from tests.helpers import to_arrow_table


@pytest.fixture
def frame(spark, configure):
    """Return a DataFrame factory; disable partition coalescing and auto-broadcast to mimic a cluster."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return lambda rows, ddl: spark.createDataFrame(to_arrow_table(rows, ddl))


def generate_skewed_key(rng):
    return rng.choice([0, rng.randrange(40)])


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_running_aggregates_span_partitions(frame):
    rng = Random(1)
    rows = [
        (generate_skewed_key(rng), n, rng.choice([None, rng.randrange(999)]))
        for n in range(999)
    ]
    result = with_running_aggregates(
        frame(rows, "key int, n int, value int"),
        ["key"],
        ["n"],
        position=RunningAggregate(F.sum, lit(1)),
        lowest=RunningAggregate(F.min, col("value")),
    )
    seen, expected = defaultdict(list), Counter()
    for key, n, value in rows:
        seen[key].append(value)
        running_min = min((x for x in seen[key] if x is not None), default=None)
        expected[key, n, value, len(seen[key]), running_min] += 1
    assert collect_row_counts(result) == expected


@pytest.mark.parametrize(
    "join, sign, nearest", [(join_next, 1, min), (join_previous, -1, max)]
)
def test_as_of_joins_with_many_ties(frame, join, sign, nearest):
    rng = Random(2)
    rows = [(generate_skewed_key(rng), rng.randrange(30), n) for n in range(1_000)]
    candidates = [
        (generate_skewed_key(rng), rng.randrange(0, 30, 7), n) for n in range(100)
    ]
    result = join(
        frame(rows, "key int, time int, n int"),
        frame(candidates, "key int, time int, id int"),
        ["key"],
        "time",
        "found",
    )

    def find_nearest(key, time):
        eligible = [
            (ts, n) for k, ts, n in candidates if k == key and sign * (ts - time) >= 0
        ]
        return nearest(eligible, default=None)

    assert collect_row_counts(result) == Counter(
        (key, time, n, find_nearest(key, time)) for key, time, n in rows
    )


def test_fan_out_join_matches_left_join(frame):
    rng = Random(3)
    left_df = frame(
        [(generate_skewed_key(rng), n) for n in range(200)], "key int, n int"
    )
    right_df = frame(
        [(generate_skewed_key(rng), n % 50) for n in range(80)], "key int, partner int"
    )
    expected = collect_row_counts(left_df.join(right_df, "key", "left"))
    assert (
        collect_row_counts(fan_out_join(left_df, right_df, ["key"], block_size=2))
        == expected
    )


def test_element_lookup_preserves_all_rows(frame):
    df = frame(
        enumerate([["b", "x", "a"], [], None, [None]]), "id int, xs array<string>"
    )
    lookup_df = frame([("a", 10), ("b", None)], "x string, value int")
    result = look_up_elements(df, "id", "xs", lookup_df, "hits").orderBy("id").collect()
    assert [row.hits for row in result] == [[("a", 10), ("b", None)], [], [], []]
    assert [row.xs for row in result] == [["b", "x", "a"], [], None, [None]]


def test_medians_are_exact(frame):
    rng = Random(4)
    rows = [
        (generate_skewed_key(rng), rng.choice([None, rng.randrange(20)]))
        for _ in range(300)
    ]
    result = median_and_sums(
        frame(rows, "key int, value int"), ["key"], "value", rows=lit(1)
    )
    expected = Counter()
    for key, row_count in Counter(key for key, _ in rows).items():
        values = [
            value for row_key, value in rows if row_key == key and value is not None
        ]
        expected[key, median(values) if values else None, len(values), row_count] += 1
    assert collect_row_counts(result) == expected


def test_connected_components_handle_long_chains_and_large_groups(frame):
    rng = Random(5)
    groups = {f"chain{n}": {f"link{n}", f"link{n + 1}"} for n in range(1_500)}
    groups |= {f"star{n}": {"hub"} for n in range(800)}
    groups |= {
        str(n): {str(rng.randrange(900)) for _ in range(n % 3)} for n in range(600)
    }
    groups |= {"": {""}, "é": {""}}
    rows = [
        (member, group)
        for member, group_ids in groups.items()
        for group in group_ids or [None]
    ]
    expected = Counter(
        (member, min(component), len(component), group_count)
        for component in components(groups)
        for group_count in [len(set().union(*map(groups.get, component)))]
        for member in component
    )
    assert (
        collect_row_counts(
            cluster_members(frame(rows * 2, "member string, group string"))
        )
        == expected
    )


def test_neighbour_counts_and_propagated_scores_match_brute_force(frame):
    rng = Random(6)
    groups = [
        rng.sample(range(400), size) for size in [250, 150, 100, 70, 1, *[2, 3, 5] * 60]
    ]
    weights = defaultdict(Counter)
    for src, dst in (pair for group in groups for pair in permutations(group, 2)):
        weights[src][dst] += 1
    memberships = [(member, n) for n, group in enumerate(groups) for member in group]
    shared_df = neighbours.filter_shared_memberships(
        frame(memberships, "member int, group int")
    )
    shared_df = materialize(shared_df, "shared")
    neighbour_counts = dict(neighbours.count_neighbours(shared_df).collect())
    assert neighbour_counts == {member: len(edges) for member, edges in weights.items()}

    seed_scores = {member: float(member % 2) for member in range(0, 400, 5)}
    scores = {member: 0.5 for member in weights if member not in seed_scores}
    for _ in range(3):
        all_scores = scores | seed_scores
        scores = {
            member: sum(all_scores[dst] * weight for dst, weight in edges.items())
            / edges.total()
            for member, edges in weights.items()
            if member not in seed_scores
        }
    seeds_df = frame(seed_scores.items(), "member int, score double")
    propagated_df = neighbours.propagate_scores(shared_df, seeds_df, start=0.5, steps=3)
    assert dict(propagated_df.collect()) == pytest.approx(scores)


def test_large_overlapping_groups_avoid_quadratic_cost(spark):
    members_df = spark.range(100_000).selectExpr(
        "id - id DIV 50000 * 25000", "id DIV 50000"
    )
    shared_df = materialize(
        neighbours.filter_shared_memberships(members_df.toDF("member", "group")),
        "shared",
    )
    histogram_df = neighbours.count_neighbours(shared_df).groupBy("neighbours").count()
    assert dict(histogram_df.collect()) == {49_999: 50_000, 74_999: 25_000}

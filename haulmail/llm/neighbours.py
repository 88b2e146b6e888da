"""Approximate nearest neighbour search by inner product, using inverted lists and blockwise scans.

Queries are shuffled to the lists they probe. Scanning the nearest lists first gives each query a
score threshold, which the hypothesis tests in `dimension_scan` use to prune most candidates in the
remaining lists before reading all their dimension blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, lit, pmod, sequence

from haulmail.llm.dimension_scan import (
    PruningConfig,
    Matches,
    Vectors,
    inner_products,
    scan_list,
)
from haulmail.llm.frames import hash_sample
from haulmail.llm.ragged import Ragged
from haulmail.llm.vector_index import (
    IndexSpace,
    VectorIndex,
    pack_points,
    unpack_points,
    filter_valid_vectors,
)
from haulmail.operators.ordering import top_per_key
from haulmail.reporting import log_metrics
from haulmail.sources.workspace import materialize

DEFAULT_PRUNING_CONFIG = PruningConfig()
# Number of queries searched by brute force to tune the probe count or measure recall.
NUM_SAMPLE_QUERIES = 200

# Approximate cap on queries and on candidates per scan call, even for heavily skewed lists.
_GROUP_ROWS = 4096
_INITIAL_PROBE_FRACTION = 1 / 16
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    probes: int | None = None,
    test: PruningConfig = DEFAULT_PRUNING_CONFIG,
) -> DataFrame:
    """Return each query's approximate top `k` matches as ``(query_id, rank, vec_id, score)``.

    The score is the exact inner product of the original vectors. Ties go to the smaller id, and a
    query never matches its own id. Queries are filtered by `filter_valid_vectors`, and their other
    columns are ignored. The result is empty if there are no queries or no candidates.

    Args:
        index: Index of candidate vectors.
        queries: Any number of rows with ``vec_id`` and ``embedding`` columns.
        k: Number of matches per query. All candidates are returned if there are fewer.
        probes: Number of lists to probe per query. Defaults to `estimate_probes_for_recall`.
        test: Hypothesis test settings for pruning candidates during the scan.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(filter_valid_vectors(queries), "queries")
    list_sizes = _count_rows_per_list(index.rows, index.space)
    # Probing at least this many lists guarantees k vectors besides the query itself.
    min_probes = int(np.searchsorted(np.sort(list_sizes).cumsum(), k + 1)) + 1
    probes = min(
        max(probes or estimate_probes_for_recall(index, queries, k), min_probes),
        len(list_sizes),
    )
    log_metrics(
        "neighbour search",
        vectors=int(list_sizes.sum()),
        lists=len(list_sizes),
        probes=probes,
    )
    routed = materialize(
        _assign_probe_lists(queries, index.space, probes), "routed-queries"
    )

    def probe_lists(with_thresholds: DataFrame, offset: int, count: int) -> DataFrame:
        probe_rows = with_thresholds.withColumn(
            "list", explode(F.slice("lists", offset + 1, count))
        )
        return _scan(index, list_sizes, probe_rows.drop("lists"), k, test)

    initial_probes = math.ceil(probes * _INITIAL_PROBE_FRACTION)
    initial_matches = probe_lists(
        routed.withColumn("floor", lit(-math.inf)), 0, initial_probes
    )
    initial_matches = materialize(_select_top_k(initial_matches, k), "nearby-matches")
    thresholds = initial_matches.where(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    with_thresholds = routed.join(thresholds, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    return _select_top_k(
        initial_matches.drop("rank").unionByName(
            probe_lists(with_thresholds, initial_probes, probes - initial_probes)
        ),
        k,
    )


def estimate_probes_for_recall(
    index: VectorIndex, queries: DataFrame, k: int, recall: float = 0.97
) -> int:
    """Estimate the probe count needed to reach `recall`, using `NUM_SAMPLE_QUERIES` queries."""
    sample = hash_sample(
        filter_valid_vectors(queries), "vec_id", NUM_SAMPLE_QUERIES
    ).toArrow()
    ground_truth = broadcast(_exact_search(index, sample, k))
    neighbour_lists = (
        index.rows.join(ground_truth, "vec_id").select("query_id", "list").collect()
    )
    if not neighbour_lists:
        return 1
    space = index.space
    points = space.query_points(space.matrix(sample["embedding"]))
    list_ranks = np.argsort(space.nearest_lists(points, len(space.centres)), axis=1)
    ranks_by_query = dict(zip(sample["vec_id"].to_pylist(), list_ranks))
    required_probes = [
        ranks_by_query[query_id][list_id] + 1 for query_id, list_id in neighbour_lists
    ]
    return int(np.quantile(required_probes, recall, method="higher"))


def measure_recall(
    index: VectorIndex, queries: DataFrame, found: DataFrame, k: int
) -> float:
    """Measure recall@k of `found` on an independent sample of `NUM_SAMPLE_QUERIES` queries."""
    sample = hash_sample(
        filter_valid_vectors(queries), "vec_id", NUM_SAMPLE_QUERIES, seed=1
    ).toArrow()
    ground_truth = _exact_search(index, sample, k).select("query_id", "vec_id")
    joined = ground_truth.join(found, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(try_divide(count(rank), count(*)), 1)").first()[
        0
    ]


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_per_key(matches, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _count_rows_per_list(rows: DataFrame, space: IndexSpace) -> np.ndarray:
    counts = np.zeros(len(space.centres), np.int64)
    for list_id, count in rows.groupBy("list").count().collect():
        counts[list_id] = count
    return counts


def _assign_probe_lists(
    queries: DataFrame, space: IndexSpace, probes: int
) -> DataFrame:
    """Add each query's rotated ``point`` and the ``lists`` to probe, nearest first."""

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = space.query_points(space.matrix(batch["embedding"]))
            nearest = space.nearest_lists(points, probes).ravel()
            lists = Ragged(nearest, np.arange(len(batch) + 1) * probes).to_lists()
            yield batch.append_column("point", pack_points(points)).append_column(
                "lists", lists
            )

    return queries.mapInArrow(
        assign_lists, f"{queries.schema.toDDL()}, point binary, lists array<int>"
    )


def _scan(
    index: VectorIndex,
    list_sizes: np.ndarray,
    probe_rows: DataFrame,
    k: int,
    test: PruningConfig,
) -> DataFrame:
    """Cogroup and scan each list's queries and candidates, salting both to bound group size."""
    space = index.space
    num_query_groups, num_candidate_groups = (
        lit(np.ceil(counts / _GROUP_ROWS).astype(np.int32))[col("list")]
        for counts in (_count_rows_per_list(probe_rows, space), list_sizes)
    )

    def hash_salt(num_groups: Column) -> Column:
        return pmod(F.hash("vec_id"), num_groups)

    def explode_salts(num_groups: Column) -> Column:
        return explode(F.slice(sequence(lit(0), num_groups), 1, num_groups))

    def scan_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_vectors = _to_vectors(queries, space, test)
        candidate_vectors = _to_vectors(candidates, space, test)
        matches = scan_list(
            query_vectors,
            queries["floor"].to_numpy(),
            candidate_vectors,
            k,
            space.longest,
            test,
        )
        return _to_match_table(matches, query_vectors.ids)

    group_keys = ("list", "query_group", "member_group")
    probe_rows = probe_rows.select(
        "*",
        hash_salt(num_query_groups).alias(group_keys[1]),
        explode_salts(num_candidate_groups).alias(group_keys[2]),
    )
    candidates = index.rows.select(
        "*",
        explode_salts(num_query_groups).alias(group_keys[1]),
        hash_salt(num_candidate_groups).alias(group_keys[2]),
    )
    return (
        probe_rows.groupBy(*group_keys)
        .cogroup(candidates.groupBy(*group_keys))
        .applyInArrow(scan_group, _MATCH_SCHEMA)
    )


def _exact_search(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Run a brute-force `search` for a few queries, scoring all rows one batch at a time."""
    space = index.space
    query_ids = queries["vec_id"].to_numpy()
    query_matrix = space.matrix(queries["embedding"])
    tolerance = 1e-12 * space.longest * np.linalg.norm(query_matrix, axis=1)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = Matches.none()
        thresholds = np.full(len(query_matrix), -math.inf)
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            candidate_matrix = space.matrix(batch["embedding"])
            approx_scores = query_matrix @ candidate_matrix.T
            cutoffs = (
                np.maximum(
                    thresholds, np.sort(approx_scores, axis=1)[:, -k - 1 :][:, 0]
                )
                - tolerance
            )
            rows, columns = np.nonzero(
                (approx_scores >= cutoffs[:, None]) & (query_ids[:, None] != ids)
            )
            batch_matches = Matches(
                rows,
                ids[columns],
                inner_products(query_matrix, rows, candidate_matrix, columns),
            )
            top_matches = top_matches.best_with(batch_matches, k, thresholds)
        yield from _to_match_table(top_matches, query_ids).to_batches()

    return _select_top_k(
        index.rows.select("vec_id", "embedding").mapInArrow(
            search_partition, _MATCH_SCHEMA
        ),
        k,
    )


def _to_vectors(rows: pa.Table, space: IndexSpace, test: PruningConfig) -> Vectors:
    blocks = test.column_blocks(unpack_points(rows["point"]))
    return Vectors(rows["vec_id"].to_numpy(), space.matrix(rows["embedding"]), blocks)


def _to_match_table(found: Matches, query_ids: np.ndarray) -> pa.Table:
    return pa.table(
        {"query_id": query_ids[found.rows], "vec_id": found.ids, "score": found.scores}
    )

"""Exact Jaccard similarity self-join of shingle sets using a token-group matrix.

1. Partition documents by their smallest token, and put those that link to the same leader in a
   group of bounded size. This is the only text shuffle; large duplicate clusters span many tasks.
2. Use a subset of the matrix columns to bound each group's overlap with all other groups combined.
   This prunes most groups, and only the rest materialize their full token union.
3. If only connected components are needed, compare each group with a few likely matches. This
   connects large near-duplicate clusters at linear cost.
4. Merge groups that share a frequent token, so that even clusters just below the threshold are
   compared in blocks. Verify every pair of merged groups that shares a column, spans different
   components and passes the bounds, so no required link is missed.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from haulmail.llm import group_matrix, token_groups
from haulmail.llm.blocks import with_text_columns
from haulmail.llm.frames import broadcast_if_small, pack_keyed_rows, row_key
from haulmail.llm.group_matrix import CELLS_SCHEMA, ROW_SCHEMA
from haulmail.llm.token_groups import SETS_PER_GROUP, SimilarityRule
from haulmail.operators.components import connected_components
from haulmail.operators.joins import fan_out_join, lookup_join
from haulmail.operators.ordering import first_per_key, top_per_key
from haulmail.sources.workspace import materialize

DEFAULT_LINK_RULE = SimilarityRule()

_LIKELY_PARTNERS = 4
_EDGE_COLUMNS = ["one", "other"]
_SET_KEYS = ["smallest", "n_shingles", "checksum"]


class SimilarPairs(NamedTuple):
    """All similar pairs, with identical shingle sets collapsed to avoid redundant pairs.

    Attributes:
        copies: ``(doc_id, representative_id)`` for documents with the same set as a smaller id.
        links: ``(doc_id, other_id, overlap, jaccard)`` for the other documents, smaller id first.
    """

    copies: DataFrame
    links: DataFrame


def find_similar_components(
    docs: DataFrame, rule: SimilarityRule = DEFAULT_LINK_RULE
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for every row, based on its full text.

    The component id is the smallest id in the connected component, or null if all ids are null.
    A null or blank text has no shingles and forms a singleton component. Duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    labelled = _with_representatives(docs, rule)
    return labelled.selectExpr(
        "row.doc_id", "n_shingles", "representative.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = DEFAULT_LINK_RULE
) -> DataFrame:
    """Deduplicate to a single unchanged copy of the row with the smallest id in each component."""
    decisions = (
        _with_representatives(docs, rule)
        .groupBy("row", expr("row = representative AS stays"))
        .count()
        .where("NOT stays OR count > 1")
    )
    return _apply_dedup_decisions(docs, decisions.drop("count"))


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityRule = DEFAULT_LINK_RULE
) -> SimilarPairs:
    """Find all similar pairs of distinct sets. Large near-duplicate clusters produce many pairs.

    Null and blank texts are excluded, duplicate rows count once, and null ids sort last.
    """
    sets = materialize(
        _compute_set_keys(docs, rule).where("n_shingles > 0").drop("text"), "sets"
    )
    set_stats = sets.groupBy(*_SET_KEYS).agg(
        F.min("row").alias("first"), count("*").alias("rows")
    )
    duplicates = lookup_join(sets, set_stats.where("rows > 1"), _SET_KEYS, "inner")
    duplicates = materialize(duplicates.select("row", "first").distinct(), "copies")
    deduped = _apply_dedup_decisions(
        docs, duplicates.selectExpr("row", "row = first AS stays")
    )

    groups = _build_groups(deduped, rule)
    links = _find_all_links(groups, rule)
    members = groups.select("group", posexplode("members"))
    for side in _EDGE_COLUMNS:
        lookup = members.selectExpr(
            f"group * {SETS_PER_GROUP} + pos AS {side}", f"col AS {side}_doc"
        )
        links = lookup_join(links, lookup, [side], "inner")
    return SimilarPairs(
        duplicates.where("row != first").selectExpr(
            "row.doc_id", "first.doc_id AS representative_id"
        ),
        links.selectExpr(
            "least(one_doc.row, other_doc.row).doc_id AS doc_id",
            "greatest(one_doc.row, other_doc.row).doc_id AS other_id",
            "overlap",
            "overlap / (one_doc.n_shingles + other_doc.n_shingles - overlap) AS jaccard",
        ),
    )


def _apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep documents absent from `decisions`, plus one per ``row`` key where ``stays`` is true."""
    decisions = broadcast_if_small(decisions, "duplicates")
    rows = pack_keyed_rows(docs)
    duplicates = rows.join(decisions.where("stays"), "row", "semi")
    deduped = first_per_key(duplicates, ["row"], [to_json("doc")])
    return rows.join(decisions, "row", "anti").unionByName(deduped).select("doc.*")


def _with_representatives(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``(row, n_shingles, representative)``, using each component's minimum `row_key`."""
    groups = _build_groups(docs, rule)
    links = _find_spanning_links(groups, rule)
    components = connected_components(links).toDF("group", "component")

    min_row_key = array_min("members.row")
    linked = groups.select("group", min_row_key.alias("first")).join(
        components, "group"
    )
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("representative")
    )
    group_representatives = lookup_join(components, representatives, ["component"])
    return groups.join(group_representatives, "group", "left").select(
        inline("members"),
        coalesce("representative", min_row_key).alias("representative"),
    )


def _compute_set_keys(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    return with_text_columns(
        docs.select(row_key().alias("row"), "text"),
        partial(token_groups.sort_keys, rule),
        ", ".join(f"{name} bigint" for name in _SET_KEYS),
        keep_text=True,
    )


def _build_groups(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build ``(group, members, texts, allowance)``. A group's members all share one component."""
    sort_cols = (*_SET_KEYS, "row.doc_id")
    ordered = (
        _compute_set_keys(docs, rule)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    members = ordered.select(struct("row", "n_shingles").alias("member"), "text")
    groups = members.mapInArrow(
        partial(token_groups.form_groups, rule),
        f"members array<{members.dtypes[0][1]}>, texts array<string>, allowance bigint",
    )
    groups_with_ids = groups.withColumn("group", monotonically_increasing_id())
    return materialize(groups_with_ids, "groups", compression="zstd")


def _find_candidate_groups(groups: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each ``group`` that shares enough screened tokens to possibly link to another."""
    exclusive_token_counts = (
        groups.select("group", "texts")
        .mapInArrow(
            partial(token_groups.screened_cells, rule), "token bigint, group bigint"
        )
        .groupBy("token")
        .agg(F.min("group").alias("group"), count("*").alias("spread"))
        .where("spread = 1")
        .groupBy("group")
        .count()
    )
    groups_with_counts = groups.join(exclusive_token_counts, "group", "left")
    return groups_with_counts.where("coalesce(count, 0) <= allowance").select("group")


def _build_matrix(
    groups: DataFrame, group_ids: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Materialize the ``(group, sets)`` matrix rows for `group_ids`."""
    texts = groups.select("group", "texts").join(
        broadcast_if_small(group_ids, "chosen"), "group"
    )
    schema = f"group bigint, sets {ROW_SCHEMA}"
    return materialize(
        texts.mapInArrow(partial(group_matrix.matrix_rows, rule), schema), "matrix"
    )


def _build_shared_token_matrix(groups: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build ``(group, sets, cells)`` over shared tokens, dropping groups with no prefix token."""
    matrix = _build_matrix(groups, _find_candidate_groups(groups, rule), rule)
    cells = matrix.select("group", posexplode("sets.tokens").alias("place", "token"))
    frequencies = (
        cells.groupBy("token").agg(count("*").alias("spread")).where("spread > 1")
    )
    shared = (
        lookup_join(cells, frequencies, ["token"], "inner")
        .groupBy("group")
        .agg(collect_list(struct("place", "spread")).alias("shared"))
    )
    schema = f"group bigint, sets {ROW_SCHEMA}, cells {CELLS_SCHEMA}"
    rows = matrix.join(shared, "group").mapInArrow(
        partial(group_matrix.shared_rows, rule), schema
    )
    return materialize(rows.where("size(cells) > 0"), "shared-matrix")


def _find_spanning_links(groups: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return enough ``(one, other)`` links between groups to recover all connected components."""
    matrix = _build_shared_token_matrix(groups, rule)
    hub_pairs = _pair_with_hubs(matrix.select("group", inline("cells")))
    hub_links = _opened(hub_pairs, _with_labels(matrix, col("group")), rule)
    clustered = matrix.join(
        connected_components(hub_links).toDF("group", "component"), "group", "left"
    )
    merged = _merge_groups(_with_labels(clustered, coalesce("component", "group")))
    return hub_links.union(_opened(_find_remaining_pairs(merged), merged, rule))


def _find_all_links(groups: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``(one, other, overlap)`` for every pair of similar sets, identified by label."""
    map_args = (
        partial(group_matrix.all_links, rule),
        "one bigint, other bigint, overlap bigint",
    )
    matrix = _build_matrix(
        groups, groups.where("size(members) > 1").select("group"), rule
    )
    self_pairs = matrix.selectExpr(
        "group one", "group other", "sets one_sets", "sets other_sets"
    )
    merged = _merge_groups(_build_shared_token_matrix(groups, rule))
    merged_links = _join_matrix_rows(_find_remaining_pairs(merged), merged).mapInArrow(
        *map_args
    )
    is_cross_group = f"one DIV {SETS_PER_GROUP} != other DIV {SETS_PER_GROUP}"
    return self_pairs.mapInArrow(*map_args).union(merged_links.where(is_cross_group))


def _with_labels(matrix: DataFrame, label: Column) -> DataFrame:
    labels = array_repeat(label, size("sets.sizes"))
    return matrix.withColumn("sets", col("sets").withField("labels", labels))


def _merge_groups(matrix: DataFrame) -> DataFrame:
    """Merge groups with the same most frequent prefix token into larger rows, in label order."""
    anchored = matrix.selectExpr(
        "element_at(cells, -1).token AS anchor",
        "sets.labels[0] AS label",
        "group",
        "sets",
        "cells",
    )
    sort_cols = ("anchor", "label", "group")
    merged = (
        anchored.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(group_matrix.merge_rows, f"sets {ROW_SCHEMA}, cells {CELLS_SCHEMA}")
    )
    return materialize(
        merged.withColumn("group", monotonically_increasing_id()), "merged-matrix"
    )


def _pair_with_hubs(cells: DataFrame) -> DataFrame:
    """Pair each group with a few hubs: per token, the loosest-bounded cell and a random one."""
    max_slack_cell = max_by(_cell_struct(), struct(col("reach") - col("size"), "group"))
    random_cell = max_by(_cell_struct(), xxhash64("token", "group"))
    hubs = cells.groupBy("token").agg(array(max_slack_cell, random_cell).alias("hubs"))
    pair_counts = (
        lookup_join(cells, hubs, ["token"], "inner")
        .withColumn("hub", explode("hubs"))
        .where((col("hub.group") != col("group")) & _may_link("hub"))
        .groupBy("group", col("hub.group").alias("partner"))
        .count()
    )
    sort_cols = [desc("count"), xxhash64("group", "partner")]
    return _select_distinct_pairs(
        top_per_key(pair_counts, ["group"], sort_cols, _LIKELY_PARTNERS, "rank"),
        "partner",
    )


def _find_remaining_pairs(matrix: DataFrame) -> DataFrame:
    """Find all candidate row pairs whose shared prefix token could link different labels.

    Single-label rows form one component per label, and each mixed-label row is its own component.
    Cells are joined to component summaries first to avoid generating pairs within a component.
    Only cells with ``reach >= size`` need to probe, as that holds for the smaller set of any link.
    """
    is_mixed = array_min("sets.labels") != array_max("sets.labels")
    component = when(is_mixed, -1 - col("group")).otherwise(array_min("sets.labels"))
    cells = materialize(
        matrix.select("group", component.alias("component"), "cells")
        .select("group", "component", inline("cells"))
        .groupBy("token", "group", "component")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach")),
        "leading-cells",
    )
    summaries = cells.groupBy("token", col("component").alias("target")).agg(
        struct(F.min("size").alias("size"), F.max("reach").alias("reach")).alias(
            "summary"
        )
    )
    probes = (
        fan_out_join(cells.where("reach >= size"), summaries, ["token"])
        .where((col("target") != col("component")) & _may_link("summary"))
        .drop("component", "summary")
    )
    targets = cells.select(
        "token", col("component").alias("target"), _cell_struct().alias("cell")
    )
    candidates = fan_out_join(
        materialize(probes, "probes"), targets, ["token", "target"]
    )
    cross_pairs = _select_distinct_pairs(
        candidates.where(_may_link("cell")), "cell.group"
    )
    return cross_pairs.union(matrix.where(is_mixed).select("group", "group"))


def _cell_struct() -> Column:
    return struct("group", "size", "reach")


def _may_link(cell: str) -> Column:
    return expr(f"size <= {cell}.reach AND {cell}.size <= reach")


def _select_distinct_pairs(rows: DataFrame, partner_col: str) -> DataFrame:
    endpoints = least("group", partner_col), greatest("group", partner_col)
    return rows.select(*endpoints).toDF(*_EDGE_COLUMNS).distinct()


def _join_matrix_rows(pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    for side in _EDGE_COLUMNS:
        rows = matrix.select("group", "sets").toDF(side, f"{side}_sets")
        pairs = lookup_join(pairs, rows, [side], "inner")
    return pairs


def _opened(pairs: DataFrame, matrix: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Verify candidate row pairs and return spanning ``(one, other)`` links between labels."""
    verify_fn = partial(group_matrix.spanning_links, rule)
    links = _join_matrix_rows(pairs, matrix).mapInArrow(
        verify_fn, "one bigint, other bigint"
    )
    return materialize(links, "links")

"""Graph neighbourhood operators over memberships: distinct non-null ``(member, group)`` rows.

Two members are neighbours if they share a group. A group of n members implies n² such pairs, so
the algorithms work on the memberships and never enumerate the pairs. Each scans its input several
times, so pass a materialized DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from haulmail.operators.joins import fan_out_join, lookup_join
from haulmail.sources.workspace import materialize

_WORD_BITS = 64
_LARGE_GROUP_THRESHOLD = 64
# Score propagation truncates its lineage after this many iterations to keep query plans small.
_STEPS_PER_CHECKPOINT = 2


def filter_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Keep the memberships of groups with multiple members, adding the member count as ``size``."""
    group_sizes = (
        memberships.groupBy("group").agg(count("*").alias("size")).where("size > 1")
    )
    return lookup_join(memberships, group_sizes, ["group"], "inner")


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return ``(member, neighbours)`` with each member's exact number of distinct neighbours.

    `memberships` is the output of `filter_shared_memberships`.

    Neighbours in a member's largest group, its primary group (``home``), are counted from the
    group size alone. Only the extra neighbours from its secondary groups need deduplication. They
    are stored in bitmaps, where members with the same primary group occupy adjacent bits. Members
    with the same primary group and the same large groups form an equivalence class, and the extra
    neighbours from those groups are counted once per class.
    """
    is_large = col("size") > _LARGE_GROUP_THRESHOLD
    primary_groups = memberships.groupBy("member").agg(
        F.max(struct("size", "group")).alias("largest"),
        bit_xor(when(is_large, xxhash64("group"))).alias("large_groups"),
    )
    member_index = materialize(
        primary_groups.orderBy("largest.group", "member").select(
            "member",
            col("largest.group").alias("home"),
            col("largest.size").alias("home_size"),
            xxhash64("largest.group", "large_groups").alias("class"),
            monotonically_increasing_id().alias("seat"),
        ),
        "seats",
    )
    indexed = lookup_join(memberships, member_index, ["member"], "inner")
    secondary = materialize(indexed.where(col("group") != col("home")), "away")
    extra_bitmaps = materialize(
        _extra_neighbour_bitmaps(indexed, secondary), "visitors"
    )

    def union_bitmaps(bitmaps: DataFrame, *keys: str) -> DataFrame:
        return bitmaps.groupBy(*keys, "word").agg(bit_or("bits").alias("bits"))

    join_keys = ["home", "group"]
    class_groups = secondary.where(is_large).select("class", *join_keys).distinct()
    class_bitmaps = union_bitmaps(
        fan_out_join(class_groups, extra_bitmaps, join_keys), "class"
    )
    class_bitmaps = materialize(
        class_bitmaps.toDF("class", "word", "class_bits"), "class-visitors"
    )
    class_counts = class_bitmaps.groupBy("class").agg(
        F.sum(bit_count("class_bits")).alias("common")
    )
    member_bitmaps = union_bitmaps(
        lookup_join(secondary.where(~is_large), extra_bitmaps, join_keys),
        "member",
        "class",
    )

    extra_counts = lookup_join(
        member_bitmaps, class_bitmaps, ["class", "word"]
    ).selectExpr("member", "bit_count(bits & ~coalesce(class_bits, 0)) AS neighbours")
    base_counts = lookup_join(member_index, class_counts, ["class"]).selectExpr(
        "member", "home_size - 1 + coalesce(common, 0) AS neighbours"
    )
    return (
        base_counts.unionByName(extra_counts)
        .groupBy("member")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _extra_neighbour_bitmaps(indexed: DataFrame, secondary: DataFrame) -> DataFrame:
    """Return ``(home, group, word, bits)`` bitmaps of members in ``group`` but not in ``home``."""
    group_bitmaps = indexed.groupBy(
        "group", expr(f"seat div {_WORD_BITS}").alias("word")
    ).agg(bit_or(expr(f"shiftleft(1L, int(seat % {_WORD_BITS}))")).alias("bits"))
    group_bitmaps = materialize(group_bitmaps, "words")
    pair_bitmaps = fan_out_join(
        secondary.select("home", "group").distinct(), group_bitmaps, ["group"]
    )
    return (
        lookup_join(
            pair_bitmaps,
            group_bitmaps.toDF("home", "word", "home_bits"),
            ["home", "word"],
        )
        .selectExpr("home", "group", "word", "bits & ~coalesce(home_bits, 0) AS bits")
        .where("bits != 0")
    )


def propagate_scores(
    memberships: DataFrame, seed_scores: DataFrame, start: float, steps: int
) -> DataFrame:
    """Iteratively set each unlabelled member's score to the mean score of its neighbours.

    A neighbour counts once per shared group. The sum over a member's neighbours is the sum of its
    groups' totals minus its own contribution, so each iteration is linear in the memberships.

    Args:
        memberships: The output of `filter_shared_memberships`.
        seed_scores: ``(member, score)`` for the labelled members, whose scores stay fixed.
        start: The initial score of the unlabelled members.
        steps: The number of synchronous update iterations.

    Returns:
        ``(member, score)`` for the unlabelled members of `memberships`.
    """
    scored = lookup_join(memberships, seed_scores, ["member"])
    group_stats = scored.groupBy("group").agg(
        zeroifnull(F.sum("score")).alias("settled"),
        (count_if(isnull("score")) > 1).alias("is_open"),
    )
    unlabelled = lookup_join(scored.where("score IS NULL"), group_stats, ["group"])
    # Only groups with multiple unlabelled members need recomputing in each iteration. A self-link
    # with a negative weight subtracts the member's own contribution to them. That link also
    # stores the two loop-invariant sums, `settled` and `degree`.
    self_links = unlabelled.groupBy("member").agg(
        lit(True).alias("is_own"),
        col("member").cast("string").alias("pool"),
        (-count_if("is_open")).alias("weight"),
        F.sum("settled").alias("settled"),
        F.sum(col("size") - 1).alias("degree"),
    )
    group_links = unlabelled.where("is_open").selectExpr(
        "member", "false AS is_own", "string(group) AS pool", "1 AS weight"
    )
    links = materialize(
        self_links.unionByName(group_links, allowMissingColumns=True), "links"
    )

    pool_keys = ["is_own", "pool"]
    mean_score = (F.sum(col("weight") * col("total")) + F.sum("settled")) / F.sum(
        "degree"
    )
    scores = links.where("is_own").select("member", lit(start).alias("score"))
    for step in range(1, steps + 1):
        contributions = lookup_join(links, scores, ["member"])
        totals = contributions.groupBy(*pool_keys).agg(F.sum("score").alias("total"))
        scores = (
            lookup_join(links, totals, pool_keys)
            .groupBy("member")
            .agg(mean_score.alias("score"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
    return scores

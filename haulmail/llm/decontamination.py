"""Detect benchmark contamination using greedy string tiling, which tolerates reordered passages.

Seeds are n-grams of `min_match` words and serve as the join key between documents and items. An
item's coverage by shared seeds is an upper bound on its tile coverage, so only pairs whose bound
reaches the threshold are tiled. Pruning causes no false negatives, and neither side has to fit on
one machine.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    xxhash64,
)

from haulmail.llm.blocks import (
    iter_text_blocks,
    get_block_texts,
    sanitized_text,
    with_text_columns,
)
from haulmail.llm.frames import broadcast_if_small, pack_keyed_rows, row_key
from haulmail.llm.ragged import Ragged
from haulmail.llm.tiling import Tile, greedy_string_tiling, window_hashes
from haulmail.llm.words import word_hashes
from haulmail.operators.joins import fan_out_join, lookup_join
from haulmail.sources.workspace import materialize

# Words are delimited by non-alphanumeric ASCII characters and by Unicode punctuation and spaces.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TYPOGRAPHY = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3011}]"
# Size of the fixed 8 MB bitmap that tasks use to filter out most seeds before the join.
_BITMAP_WORDS = 1 << 20
# A seed that occurs more often than this in the benchmark is boilerplate, such as an instruction.
_BOILERPLATE_COUNT = 32

_TILES_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))
_TILES_SCHEMA = "tiles array<struct<item_start: int, doc_start: int, length: int>>"


@dataclass(frozen=True)
class LeakRule:
    """An item has leaked if tiles of at least `min_match` words cover `min_coverage` of it.

    Matching ignores case and punctuation. Items shorter than `min_match` words never match.
    """

    min_match: int = 4
    min_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be positive, and min_coverage above 0 and at most 1"
            )


DEFAULT_LEAK_RULE = LeakRule()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_LEAK_RULE
) -> DataFrame:
    """Return ``(row, doc_id, item_id, coverage, tiles)`` for each item found in a full document.

    `benchmark` needs ``item_id`` and ``text`` columns and is deduplicated. ``row`` is the
    document's `row_key`, and tiles are measured in words. Null and empty texts match nothing, null
    ids are preserved, and other columns are ignored.
    """
    item_key = xxhash64("item_id", "text").alias("item")
    items = materialize(
        benchmark.select(item_key, "item_id", sanitized_text()).distinct(), "items"
    )
    corpus = docs.select(row_key().alias("row"), sanitized_text()).withColumn(
        "doc", xxhash64("row")
    )
    candidates = broadcast_if_small(
        _find_candidate_pairs(corpus.drop("row"), items, rule), "leak-candidates"
    )

    # Filter to candidate documents first, so only their texts are joined with the item texts.
    item_texts = items.withColumnRenamed("text", "item_text")
    pairs = lookup_join(corpus.join(candidates, "doc"), item_texts, ["item"], "inner")
    schema = f"{pairs.select('row', 'item_id').schema.toDDL()}, coverage double, {_TILES_SCHEMA}"
    tiled = pairs.drop("doc", "item").mapInArrow(
        partial(_tile_pairs, rule.min_match), schema
    )
    leaks = tiled.where(col("coverage") >= rule.min_coverage)
    return leaks.select("row", "row.doc_id", "item_id", "coverage", "tiles")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_LEAK_RULE
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage item for each row.

    That item is reported as ``item_id``, ``coverage`` and ``tiles``; ties go to the smaller id.
    Uncontaminated documents have a null item, zero coverage and no tiles.
    """
    leaks = find_leaks(docs, benchmark, rule).distinct()
    top_match = F.min(
        struct((-col("coverage")).alias("order"), "item_id", "coverage", "tiles")
    )
    leak_summary = leaks.groupBy("row").agg(
        count("*").alias("n_items"), top_match.alias("worst")
    )
    return lookup_join(
        docs.select(row_key().alias("row")), leak_summary, ["row"]
    ).selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "worst.item_id",
        "coalesce(worst.coverage, 0) AS coverage",
        "coalesce(worst.tiles, array()) AS tiles",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = DEFAULT_LEAK_RULE
) -> DataFrame:
    """Return the uncontaminated rows unchanged. An empty benchmark removes no rows."""
    leaks = find_leaks(docs, benchmark, rule).select("row").distinct()
    return (
        pack_keyed_rows(docs)
        .join(broadcast_if_small(leaks, "leaks"), "row", "anti")
        .select("doc.*")
    )


def _hash_words(texts: pa.Array) -> Ragged:
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _TYPOGRAPHY, " ")
    return word_hashes(Ragged.of_bytes(normalized), _SEPARATORS)


def _hash_seeds(texts: pa.Array, min_match: int) -> Ragged:
    hashes = window_hashes(_hash_words(texts), min_match)
    return Ragged(hashes.values.view(np.int64), hashes.offsets)


def _find_candidate_pairs(
    corpus: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return the ``(doc, item)`` pairs whose upper bound on coverage reaches the threshold."""
    seeds = materialize(_build_item_seeds(items, rule), "telling-seeds")
    bitmap = _build_seed_bitmap(seeds)

    def prefilter_seeds(texts: pa.Array) -> list[pa.Array]:
        hashes = _hash_seeds(texts, rule.min_match)
        bits = bitmap[(hashes.values >> 6) % _BITMAP_WORDS] >> (hashes.values & 63) & 1
        return [hashes.where(bits > 0).distinct().to_lists()]

    doc_seeds = with_text_columns(corpus, prefilter_seeds, "seeds array<bigint>")
    doc_seeds = doc_seeds.select("doc", explode("seeds").alias("seed"))
    max_covered_words = col("granted") + _count_covered_words(
        collect_set("position"), rule
    )
    return (
        fan_out_join(doc_seeds, seeds, ["seed"])
        .where("item IS NOT NULL")
        .groupBy("doc", "item", "words", "granted")
        .agg((max_covered_words / col("words")).alias("bound"))
        .where(col("bound") >= rule.min_coverage)
        .select("doc", "item")
    )


def _build_item_seeds(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Build the item side of the seed join: ``(seed, item, position, words, granted)``.

    Boilerplate seeds would join most items to most documents, so they are excluded unless they
    reach the coverage threshold on their own. ``granted`` counts the words covered by excluded
    seeds, which are assumed to match every document.
    """
    seed_arrays = with_text_columns(
        items.select("item", "text"),
        lambda texts: [_hash_seeds(texts, rule.min_match).to_lists()],
        "seeds array<bigint>",
    )
    word_count = (size("seeds") + rule.min_match - 1).alias("words")
    seeds = seed_arrays.select(
        "item", word_count, posexplode("seeds").alias("position", "seed")
    )
    seeds = materialize(seeds, "item-seeds")
    boilerplate = seeds.groupBy("seed").count().where(col("count") > _BOILERPLATE_COUNT)
    flagged_seeds = lookup_join(seeds, boilerplate, ["seed"])
    boilerplate_coverage = (
        flagged_seeds.where("count IS NOT NULL")
        .groupBy("item", "words")
        .agg(_count_covered_words(collect_set("position"), rule).alias("granted"))
        .where(col("granted") / col("words") < rule.min_coverage)
    )
    return (
        flagged_seeds.join(boilerplate_coverage, ["item", "words"], "left")
        .where("count IS NULL OR granted IS NULL")
        .selectExpr(
            "seed", "item", "position", "words", "coalesce(granted, 0) AS granted"
        )
    )


def _count_covered_words(positions: Column, rule: LeakRule) -> Column:
    """Count the distinct word positions covered by the seeds starting at `positions`."""
    spans = transform(
        positions, lambda start: sequence(start, start + rule.min_match - 1)
    )
    return size(array_distinct(flatten(spans)))


def _build_seed_bitmap(seeds: DataFrame) -> np.ndarray:
    nonzero_words = (
        seeds.groupBy(pmod(shiftright("seed", 6), _BITMAP_WORDS).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(seed & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def _tile_pairs(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        docs, items = _hash_words(get_block_texts(block)), _hash_words(
            get_block_texts(block, "item_text")
        )
        tilings = [
            greedy_string_tiling(items.row(i), docs.row(i), min_match)
            for i in range(len(block))
        ]
        covered_words = np.array(
            [sum(tile.length for tile in tiles) for tiles in tilings]
        )
        tiling_columns = {
            "coverage": covered_words / items.lengths,
            "tiles": pa.array(tilings, _TILES_TYPE),
        }
        yield pa.record_batch(
            {"row": block["row"], "item_id": block["item_id"], **tiling_columns}
        )

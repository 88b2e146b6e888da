import random
from collections import defaultdict
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from haulmail.llm import frames, jaccard_join
from haulmail.llm.duckdb_sql import NEAR_DUPLICATE_COMPONENTS
from haulmail.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from haulmail.llm.queries import near_duplicate_components
from haulmail.llm.token_groups import SimilarityRule
from tests.helpers import assert_same_rows, column, sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_edge_case_docs,
    create_df,
    generate_text,
    read_sample_rows,
    split_words,
    write_corpus,
)


def build_shingles(text, width):
    words = split_words(text)
    return frozenset(zip(*[words[offset:] for offset in range(min(width, len(words)))]))


def brute_force_jaccard_join(rows, width=5, percent=80):
    """Compute components by comparing all pairs of ``(doc_id, text)`` rows that share a shingle."""
    shingle_sets = []
    inverted_index = defaultdict(set)
    components = []
    for i, (_, text) in enumerate(rows):
        shingles, merged = build_shingles(text, width), {i}
        for j in set().union(*[inverted_index[shingle] for shingle in shingles]):
            if 100 * len(shingles & shingle_sets[j]) >= percent * len(
                shingles | shingle_sets[j]
            ):
                merged |= components[j]
        shingle_sets.append(shingles)
        components.append(merged)
        for member in merged:
            components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].add(i)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min(rows[i][0] for i in component),
        }
        for (doc_id, _), shingles, component in zip(rows, shingle_sets, components)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_threshold_texts():
    """Generate texts with many pairs near any similarity threshold.

    Includes edit chains, shared templates, sliding windows and small-vocabulary texts.
    """
    rng = random.Random(0)
    texts = [None, "", "one", "ONE", "one two"]
    for seed in range(12):
        variants = [generate_text(rng.choice((20, 60, 150)), seed)]
        for _ in range(20):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 3), rng)
            )
        texts += variants
    texts += [
        f"{generate_text(44, 50)} {generate_text(n % 14, 100 + n)}" for n in range(70)
    ]
    texts += [
        " ".join(generate_text(400, 60).split()[n * n // 9 :][:49]) for n in range(50)
    ]
    texts += [
        generate_text(rng.randint(5, 90), 200 + n, vocabulary=2) for n in range(80)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "broadcast_rows"), [(5, 80, 10**6), (2, 93, 0)]
)
def test_components_match_brute_force(
    spark, monkeypatch, width, percent, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = list(enumerate(generate_near_threshold_texts(), -100))
    components_df = find_similar_components(
        create_df(spark, rows), SimilarityRule(width, percent)
    )
    assert_same_rows(components_df, brute_force_jaccard_join(rows, width, percent))


def test_links_and_duplicates_match_all_pairs_comparison(spark):
    rows = list(enumerate(generate_near_threshold_texts()))
    canonical_ids = {}
    expected_duplicates = []
    for doc_id, text in rows:
        if (shingles := build_shingles(text, 5)) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            expected_duplicates.append((doc_id, canonical_ids[shingles]))
    expected_links = [
        (canonical_ids[a], canonical_ids[b], len(a & b), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    result = find_similar_pairs(create_df(spark, rows + rows[:50]))
    assert sorted(result.copies.collect()) == expected_duplicates
    assert sorted(result.links.collect()) == expected_links


def test_final_stage_finds_all_links_without_likely_candidates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_LIKELY_PARTNERS", 0)
    rows = [
        (f"page/{i}", text) for i, text in enumerate(generate_near_threshold_texts())
    ]
    components_df = find_similar_components(
        create_df(spark, rows, "doc_id string, text string")
    )
    assert_same_rows(components_df, brute_force_jaccard_join(rows))


@pytest.fixture
def opened(monkeypatch):
    """Capture the candidate pair DataFrames passed to `jaccard_join._opened`."""
    captured_dfs = []
    original_opened = jaccard_join._opened

    def spy(pairs_df, *args):
        captured_dfs.append(pairs_df)
        return original_opened(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_opened", spy)
    return captured_dfs


def test_large_group_of_near_misses_is_compared_in_blocks(spark, opened):
    # Each text has unique words at two of 20 positions. Texts link only if those positions match.
    rng = random.Random(2)
    texts = []
    canonical_ids = {}
    expected = []
    for doc_id in range(2000):
        words, positions = generate_text(110).split(), frozenset(
            rng.sample(range(5, 105, 5), 2)
        )
        texts.append(
            " ".join(
                f"{doc_id}" if pos in positions else w for pos, w in enumerate(words)
            )
        )
        expected.append(canonical_ids.setdefault(positions, doc_id))
    components_df = find_similar_components(create_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in components_df.collect()] == expected
    assert sum(pairs_df.count() for pairs_df in opened) < 4 * len(texts)


def test_candidate_pair_count_stays_linear_for_duplicates_and_templates(spark, opened):
    rng = random.Random(1)
    base_text = generate_text(200)
    template = generate_text(84, 1)
    texts = [apply_random_edits(base_text, n % 3, rng) for n in range(1500)]
    texts += [f"{template} {generate_text(15, n)}" for n in range(2, 502)]
    components_df = find_similar_components(create_df(spark, enumerate(texts)))
    assert column(components_df, "component_id") == [0] * 1500 + list(range(1500, 2000))
    assert sum(pairs_df.count() for pairs_df in opened) < len(texts) / 2


def test_sample_components_match_brute_force(spark):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows("documents", "sf0.001")
    ]
    assert_same_rows(
        near_duplicate_components(spark, sample("sf0.001")),
        brute_force_jaccard_join(rows),
    )


def test_sample_with_edge_case_rows_matches_duckdb(spark, tmp_path):
    folder = write_corpus(
        tmp_path, documents=[*read_sample_rows("documents"), *EDGE_CASE_ROWS]
    )
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
    expected = pa.table(connection.sql(NEAR_DUPLICATE_COMPONENTS)).to_pylist()
    assert_same_rows(near_duplicate_components(spark, folder), expected)


def test_deduplication_keeps_one_edge_case_row_per_component(spark):
    docs_df = create_edge_case_docs(spark)
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df.where("at IN (0, 6)")))
    assert deduplicated_df.columns == docs_df.columns
    assert column(deduplicated_df, "at") == [0, 1, 2, 3, 4, 5, 6, 8, 9, 11, 12, 13]

import random

import numpy as np
import pytest

from haulmail.llm import frames
from haulmail.llm.decontamination import (
    LeakRule,
    decontaminate,
    find_leaks,
    flag_contaminated,
)
from haulmail.llm.queries import benchmark_contamination
from haulmail.llm.ragged import splitmix64_mix
from haulmail.llm.tiling import greedy_string_tiling
from tests.helpers import column, collect_rows, sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_edge_case_docs,
    create_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_greedy_tiling(item, doc, min_match):
    item, doc, tiles = [*item, "end of item"], [*doc, "end of doc"], []

    def match_length(i, j):
        return 1 + match_length(i + 1, j + 1) if item[i] == doc[j] else 0

    while True:
        matches = [
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
        ]
        i, j, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], doc[j : j + length] = ["item mark"] * length, [
            "doc mark"
        ] * length


@pytest.mark.parametrize("min_match", [1, 3])
def test_greedy_tiling_matches_brute_force(min_match):
    rng = random.Random(min_match)
    for _ in range(100):
        item, doc = (rng.choices(range(3), k=rng.randint(0, 18)) for _ in range(2))
        token_hashes = [
            splitmix64_mix(np.array(tokens, np.uint64)) for tokens in (item, doc)
        ]
        assert greedy_string_tiling(
            *token_hashes, min_match
        ) == reference_greedy_tiling(item, doc, min_match)


def test_finds_all_leaks_with_boilerplate_and_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    prompt = "pick the right answer"
    items = [f"{prompt} {generate_text(2 + n % 9, n, vocabulary=3)}" for n in range(36)]
    docs = [
        f"{generate_text(14, 100 + n, vocabulary=3)} {prompt * (n % 2)}"
        for n in range(12)
    ]
    expected = {
        (doc_id, item_id): covered_tokens / len(item.split())
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (
            covered_tokens := sum(
                t[2] for t in reference_greedy_tiling(item.split(), doc.split(), 3)
            )
        )
        >= 0.625 * len(item.split())
    }
    leaks_df = find_leaks(
        create_df(spark, enumerate(docs)),
        create_df(spark, enumerate(items), BENCHMARK_SCHEMA),
        LeakRule(3, 0.625),
    )
    assert 20 < len(expected) < len(items) * len(docs) / 2
    assert {
        (row["doc_id"], row["item_id"]): row["coverage"]
        for row in collect_rows(leaks_df)
    } == expected


def test_flags_reordered_and_reformatted_passages_but_not_short_quotes(spark):
    parts = [generate_text(5, seed) for seed in range(4)]
    docs = [
        f"{generate_text(50, 9)} {parts[2]}; {parts[0].upper()}!\n{generate_text(9, 8)} “{parts[3]}” {parts[1]}",
        f"{parts[0]} {generate_text(9, 7)} " * 4,
    ]
    items_df = create_df(
        spark, [(8, " ".join(parts)), (5, " ".join(parts))], BENCHMARK_SCHEMA
    )
    flagged, clean = collect_rows(
        flag_contaminated(create_df(spark, enumerate(docs)), items_df).sort("doc_id")
    )
    assert (flagged["n_items"], flagged["item_id"], flagged["coverage"]) == (2, 5, 1.0)
    assert [tile["doc_start"] for tile in flagged["tiles"]] == [55, 74, 50, 69]
    assert (clean["contaminated"], clean["item_id"], clean["tiles"]) == (
        False,
        None,
        [],
    )


def test_decontaminate_handles_edge_case_rows_and_items(spark):
    suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "x"),
        (4, suffix),
        (4, suffix),
        (None, "A text without an id."),
    ]
    docs_df = create_edge_case_docs(spark)
    clean_df = decontaminate(
        docs_df, with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    )
    assert clean_df.columns == docs_df.columns
    assert column(clean_df, "at") == [
        i for i in range(len(EDGE_CASE_ROWS)) if i not in (9, 12)
    ]


def test_flags_only_sample_documents_containing_a_benchmark_item(spark):
    items = [" ".join(item["text"].split()) for item in read_sample_rows("benchmark")]
    expected = {
        doc["doc_id"]: any(map(" ".join(doc["text"].split()).__contains__, items))
        for doc in read_sample_rows("documents")
    }
    rows = collect_rows(benchmark_contamination(spark, sample("sf0.01")))
    assert any(expected.values())
    assert {row["doc_id"]: row["contaminated"] for row in rows} == expected

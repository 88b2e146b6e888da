from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from haulmail.llm import queries
from haulmail.llm.__main__ import main
from haulmail.sources.workspace import shared_folder
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_edge_case_docs,
    in_order,
    generate_text,
    write_corpus,
)


def list_stored_tables(spark):
    return {
        part_file.parent.name
        for part_file in Path(shared_folder(spark)).glob("*/*/part-*")
    }


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, tmp_path, reports
):
    # The low-quality texts, benchmark item and email address are synthetic.
    clean = {n: generate_text(120, n) + "." for n in range(30)}
    low_quality = {
        n: generate_text(60, n).replace(" ", "$$$ ").upper() for n in range(30, 50)
    }
    benchmark_text = generate_text(30, 99)
    injected = {
        50: clean[3],
        51: clean[4] + " and more.",
        52: f"{generate_text(60, 52)} {benchmark_text} {generate_text(40, 53)}.",
        53: f"{generate_text(119, 54)} jo@mail.example.",
    }
    texts = clean | low_quality | injected
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, "en", None, len(text)) for n, text in texts.items()],
        labels=[(n, int(n in clean)) for n in range(5, 45)],
        benchmark=[(1, benchmark_text)],
    )
    tables_before = list_stored_tables(spark)
    rows = collect_rows(corpus_pipeline.run(spark, corpus_dir))

    tokenizer = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    expected = clean | {53: f"{generate_text(119, 54)} [EMAIL]."}
    assert len(rows) == len(expected)
    assert {
        row["doc_id"]: tokenizer.decode(row["token_ids"]) for row in rows
    } == expected
    assert all(row["n_chars"] == len(expected[row["doc_id"]]) for row in rows)
    stage_counts = [
        reports()[f"corpus stage {name}"]["kept"] for name, _ in corpus_pipeline.STAGES
    ]
    assert stage_counts == [34, 32, 31, 31, 31]
    assert [
        name.split("-")[-1] for name in list_stored_tables(spark) - tables_before
    ] == ["encoding"]


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory):
    """Write synthetic labels (only empty texts are low quality) and a benchmark with one edge-case text."""
    good_texts = [text for _, text in EDGE_CASE_ROWS if text and len(text) < 10_000] + [
        generate_text(2000)
    ]
    texts = (good_texts + [""] * len(good_texts)) * 10
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=list(enumerate(texts)),
        labels=[
            *enumerate(int(text != "") for text in texts),
            (None, 1),
            (0, None),
            (0, 1),
        ],
        benchmark=[(None, "another text under a known id"), (1, None), (2, "")],
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality", {0, 1, 13}),
        ("near_duplicates", {7, 10}),
        ("decontamination", {11}),
        ("personal_data", set()),
    ],
)
def test_stage_leaves_retained_edge_case_rows_unchanged(
    spark, side_tables, stage, dropped
):
    docs_df = create_edge_case_docs(spark).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("bigint")}
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, side_tables)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df, [row for row in collect_rows(docs_df) if row["at"] not in dropped]
    )


def test_encoding_stage_encodes_all_edge_case_rows(spark, side_tables):
    encoded_df = corpus_pipeline.encode_texts(
        spark, create_edge_case_docs(spark), side_tables
    )
    counts, round_trips = in_order(encoded_df, "n_tokens", "round_trip")
    assert [count > 0 for count in counts] == [bool(text) for _, text in EDGE_CASE_ROWS]
    assert all(round_trips)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.document_shards,
        queries.personal_data_spans,
        queries.predicted_languages,
        queries.piece_encodings,
        queries.benchmark_contamination,
        queries.document_token_counts,
        queries.quality_scores,
        queries.language_model_scores,
        queries.nearest_embeddings,
        queries.near_duplicate_components,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert collect_rows(query(spark, write_corpus(tmp_path))) == []


def test_cli_writes_output(tmp_path):
    source = write_corpus(tmp_path, documents=[(1, "two words")])
    output = str(tmp_path / "out")
    main(["document_token_counts", "--source", source, "--output", output])
    assert pq.read_table(output)["n_tokens"].to_pylist() == [2]

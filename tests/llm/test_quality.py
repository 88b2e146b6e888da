import zlib

import numpy as np
import pyarrow as pa
import pytest

from haulmail.llm.additive_model import BoostingConfig, fit_additive_model
from haulmail.llm.quality import (
    FEATURES,
    filter_by_score,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from haulmail.llm.queries import quality_scores
from tests.helpers import collect_rows, sample
from tests.llm.corpus import (
    create_edge_case_docs,
    create_df,
    in_order,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 4 == 2


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    pairwise_model, main_effects_model = (
        fit_additive_model(features[:3000], labels[:3000], BoostingConfig(pairs=pairs))
        for pairs in (1, 0)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert accuracy(pairwise_model) > 0.95 and accuracy(main_effects_model) < 0.6


def test_features_are_computed_independently_per_text():
    empty, repetitive, single_word = extract_text_features(
        pa.array(["", "Go go go #\nGo go go #\nStop.", "Stop."])
    )
    assert not empty.any()
    assert single_word[FEATURES.index("doubled_words")] == 0
    expected = {
        "symbols": 2 / 27,
        "upper_case": 3 / 27,
        "distinct_words": 4 / 9,
        "doubled_words": 2 / 9,
        "words_per_line": 3,
        "distinct_lines": 2 / 3,
        "finished_lines": 1 / 3,
    }
    assert {
        name: repetitive[FEATURES.index(name)] for name in expected
    } == pytest.approx(expected)


def test_predicts_held_out_labels_accurately(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.1")
    }
    rows = collect_rows(quality_scores(spark, sample("sf0.1")))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)
    for label in (0, 1):
        eval_rows = [
            row
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in eval_rows]) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [(n, generate_text(20, n)) for n in range(40)]
    labels = [(n, 1) for n in range(40) if is_held_out(n)]
    rows = collect_rows(
        quality_scores(spark, write_corpus(tmp_path, documents=docs, labels=labels))
    )
    assert {row["score"] for row in rows} == {0.5}


def test_handles_edge_case_labels_and_rows(spark):
    texts = [(n, generate_text(30, n) if n % 2 else None) for n in range(60)]
    labels = [
        *[(n, n % 2) for n in range(60)],
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (99, 0),
    ]
    docs_df = with_conflicting_columns(create_df(spark, texts * 2))
    labels = with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    model = train_quality_model(docs_df, labels)
    assert model.examples == 59
    assert train_quality_model(docs_df, labels, max_examples=10).examples == 10

    edge_case_df = create_edge_case_docs(spark)
    scores = in_order(score_quality(edge_case_df, model), "score")
    assert scores[0] == scores[1] < 0.1 and scores[7] == scores[10] and scores[9] > 0.9
    filtered_df = filter_by_score(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns
    assert {row["at"] for row in collect_rows(filtered_df)} == {
        i for i, s in enumerate(scores) if s >= 0.7
    }


def test_model_without_training_examples_retains_all_rows(spark):
    docs_df = create_df(spark, [(1, "text")])
    assert (
        filter_by_score(
            docs_df, train_quality_model(docs_df, create_df(spark, [], LABELS_SCHEMA))
        ).count()
        == 1
    )

import zlib

import numpy as np
import pyarrow as pa
import pytest

from haulmail.llm.language import identify_languages, train_filters
from haulmail.llm.queries import predicted_languages
from tests.helpers import collect_rows, sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_edge_case_docs,
    create_df,
    in_order,
    generate_random_texts,
    read_sample_rows,
    write_corpus,
)

LABELLED_SCHEMA = "text string, lang string"


def generate_language_sample(alphabet, num_words):
    """Generate text in a synthetic language that uses the given alphabet."""
    return " ".join(generate_random_texts(num_words, alphabet, 7))


def test_predicts_language_of_held_out_documents(spark):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows("documents")}
    rows = collect_rows(predicted_languages(spark, sample("sf0.01")))
    assert len(rows) == len(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean(
            [r["lang_pred"] == true_labels[r["doc_id"]] for r in rows if r["held_out"]]
        )
        > 0.97
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [
        (n, "word", "seen" if zlib.crc32(b"%d" % n) % 5 else "hidden")
        for n in range(30)
    ]
    rows = collect_rows(
        predicted_languages(spark, write_corpus(tmp_path, documents=docs))
    )
    assert {row["lang_pred"] for row in rows} == {"seen"}


def test_saturated_filter_false_positives_do_not_bias_predictions(spark):
    alphabets = ["ab", "cd", "ef", "gh", "ij", "kl", "mn", "αβ", "日本"]
    rows = [
        (generate_language_sample(alphabet, 100), alphabet) for alphabet in alphabets
    ]
    rows += [
        (generate_language_sample("opqrstuvwxyz", 700), "crowded"),
        ("unlabelled", None),
        (None, "silent"),
    ]
    filters = train_filters(create_df(spark, rows, LABELLED_SCHEMA), cells=8192)
    saturated_index = filters.languages.index("crowded")
    assert filters.false_positive_rates[saturated_index] > 0.3

    scores = filters.shares(
        pa.array([generate_language_sample(alphabet, 300) for alphabet in alphabets])
    )
    assert [
        filters.languages[best_index] for best_index in scores.argmax(axis=1)
    ] == alphabets
    assert (
        filters.shares(pa.array([generate_language_sample("abcdefghijklmn", 2000)]))[
            0, saturated_index
        ]
        < 0.05
    )


@pytest.mark.parametrize(
    ("labelled", "winner"),
    [
        ([("same words", "b"), ("same words", "c"), ("same words", "c")], "c"),
        ([], "und"),
    ],
)
def test_handles_edge_case_rows_ties_and_empty_training_set(spark, labelled, winner):
    filters = train_filters(create_df(spark, labelled, LABELLED_SCHEMA))
    predictions, scores = in_order(
        identify_languages(create_edge_case_docs(spark), filters), "lang_pred", "score"
    )
    letter_flags = [any(map(str.isalpha, text or "")) for _, text in EDGE_CASE_ROWS]
    assert predictions == [
        winner if has_letter else "und" for has_letter in letter_flags
    ]
    assert all(score == 0 for score, lang in zip(scores, predictions) if lang == "und")

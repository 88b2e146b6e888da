"""PII detection and redaction tests. All addresses, numbers, names and credentials are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from haulmail.llm.crf import Crf, gradient
from haulmail.llm.pii import detect_pii, redact, train_tagger
from haulmail.llm.pii_examples import EXAMPLES_SCHEMA, generate_synthetic_examples
from haulmail.llm.pii_patterns import find_pattern_spans
from haulmail.llm.queries import personal_data_spans
from tests.helpers import collect_rows, sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_edge_case_docs,
    create_df,
    in_order,
    generate_random_texts,
    read_sample_rows,
)

REFERENCE_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    def is_valid(kind, matched_text):
        digits = re.findall("[0-9]", matched_text)
        if kind == "card":
            luhn_digits = "".join(
                str(int(d) * (1 + i % 2)) for i, d in enumerate(digits[::-1])
            )
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def score_all_paths(model, features):
    """Return the score of every possible label path for one sequence."""
    emissions = model.emissions(features)
    return {
        path: emissions[range(len(path)), path].sum()
        + model.transitions[(0, *path), (*path, 0)].sum()
        for path in itertools.product(range(3), repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@pytest.mark.parametrize("background_bias", [0, 2])
def test_decode_returns_highest_scoring_path(background_bias):
    rng = np.random.default_rng(0)
    weights = 2 * rng.normal(size=(9, 3)) + [background_bias, 0, 0]
    model = Crf(weights, rng.normal(size=(3, 3)))
    offsets = np.cumsum([0, *rng.integers(1, 6, 40)])
    features = rng.integers(9, size=(2, offsets[-1]))
    labels = model.decode(features, offsets)
    for start, end in itertools.pairwise(offsets):
        scores = score_all_paths(model, features[:, start:end])
        assert scores[tuple(labels[start:end])] == pytest.approx(max(scores.values()))


def test_gradient_matches_finite_difference_of_log_likelihood():
    rng = np.random.default_rng(1)
    model, direction = (
        Crf(rng.normal(size=(5, 3)), rng.normal(size=(3, 3))) for _ in range(2)
    )
    offsets = np.array([0, 1, 5, 8])
    labels = rng.integers(3, size=8)
    features = rng.integers(5, size=(2, 8))

    def log_likelihood(step):
        perturbed = Crf(
            *(param + step * delta for param, delta in zip(model, direction))
        )
        total = 0
        for start, end in itertools.pairwise(offsets):
            scores = score_all_paths(perturbed, features[:, start:end])
            total += scores[tuple(labels[start:end])] - np.logaddexp.reduce(
                [*scores.values()]
            )
        return total

    grads = gradient(model, features, offsets, labels)
    directional_derivative = sum(
        (grad * delta).sum() for grad, delta in zip(grads, direction)
    )
    assert directional_derivative == pytest.approx(
        (log_likelihood(1e-6) - log_likelihood(-1e-6)) / 2e-6, rel=1e-5
    )


def test_pattern_spans_match_reference():
    fragments = [
        *"a_@.-+( 1",
        "0",
        "25",
        "256",
        "b.c",
        "1.2",
        "4111111111111111",
        "+1 555",
    ]
    texts = [
        *generate_random_texts(4000, fragments, 14),
        "a@b.c_d@e.f",
        "@a.b@c.d",
        "1.2.3.4.5.6.7.8",
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        REFERENCE_PII_PATTERNS
    )
    for text in texts:
        assert sorted(find_pattern_spans(text)) == sorted(
            reference_pii_spans(text)
        ), text


def test_patterns_avoid_quadratic_time_on_adversarial_input():
    for unit in ("a", "1", "a@", "1 ", "+1("):
        assert find_pattern_spans(unit * 100_000 + "@") == []


def test_crf_alone_tags_unseen_sentences(spark, tagger):
    rows = collect_rows(generate_synthetic_examples(spark, 500, seed=1))
    expected = {
        (i, tuple(span.values())) for i, row in enumerate(rows) for span in row["spans"]
    }
    actual = set(tagger.tagged_spans(pa.array([row["text"] for row in rows])))
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_redact_masks_pattern_and_crf_spans(spark, tagger):
    cases = {
        "Écris à jo@mail.example, 10.0.0.1.": "Écris à [EMAIL], [IP].",
        "😀 ask Dr. Ann Vale on (555) 010-4477 today": "😀 ask Dr. [NAME] on [PHONE] today",
        'set token = "9f3a1c07b2e84d6a5f0c9b1e7d2a4c68" now': 'set token = "[SECRET]" now',
        "with password=c4111111111111111ab7 set": "with password=[SECRET] set",
        "+1234567890@mail.example twice": "[EMAIL] twice",
        "4111111111111112 and 300.1.2.3 fail": "4111111111111112 and 300.1.2.3 fail",
        "Version 3.10.2 of 2024-05-01 cost 1,200.": "Version 3.10.2 of 2024-05-01 cost 1,200.",
    }
    redacted_df = redact(create_df(spark, enumerate(cases)), tagger).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(cases.values())


def test_edge_case_rows_have_no_spans_and_are_unchanged(spark, tagger):
    docs_df = create_edge_case_docs(spark)
    assert not any(in_order(detect_pii(docs_df, tagger), "spans"))
    redacted_df = redact(docs_df, tagger)
    assert redacted_df.columns == docs_df.columns
    assert in_order(redacted_df, "text") == [text for _, text in EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("", []), ("a b", [None, (None, 0, 1)])]]
)
def test_tagger_without_valid_examples_returns_only_pattern_spans(spark, rows):
    untrained_tagger = train_tagger(create_df(spark, rows, EXAMPLES_SCHEMA))
    assert untrained_tagger.spans(pa.array(["Dr. Vale a@b.c", ""])) == [
        [("email", 9, 14, True)],
        [],
    ]


def test_detects_pattern_spans_and_credentials_in_sample(spark):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(personal_data_spans(spark, sample("sf0.01")))
    }
    for doc in read_sample_rows("documents"):
        row, text = rows_by_id[doc["doc_id"]], doc["text"]
        base_spans = reference_pii_spans(text) if re.search("[0-9@]", text) else []
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{k}"] == sum(kind == k for kind, _, _ in base_spans)
            for k in REFERENCE_PII_PATTERNS
        )

        secret_spans = [
            f"secret:{m.start()}:{m.end()}" for m in re.finditer("[0-9a-f]{40}", text)
        ]
        assert set(row["spans"].split(",")) >= {*serialized_spans, *secret_spans}
        assert not row["spans"] or re.search("[0-9]{2}", text)

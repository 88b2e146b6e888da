import math
import zlib
from collections import Counter, defaultdict

import pytest

from haulmail.llm.ppm import PartialMatchModel
from haulmail.llm.queries import language_model_scores
from haulmail.llm.split_models import score_texts
from haulmail.llm.unigrams import UnigramModel
from tests.helpers import collect_rows, sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_edge_case_docs,
    create_df,
    in_order,
    generate_text,
    generate_random_texts,
    read_sample_rows,
    split_words,
)

END_SYMBOL = 255
TRAINING_TEXTS = [
    *generate_random_texts(40, "aaB é\n", 25),
    generate_text(300),
    "the same few words again",
    None,
    "",
]


class ReferencePPM:
    """Reference PPM model (escape method C with exclusion) that scores one symbol at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for ngram in self.paths(text):
                for start in range(order + 1):
                    self.followers[ngram[start:-1]][ngram[-1]] += 1

    def paths(self, text):
        data = (
            bytes([END_SYMBOL] * self.order)
            + (text or "").encode().lower()
            + bytes([END_SYMBOL])
        )
        return zip(*[data[i:] for i in range(self.order + 1)])

    def probability(self, ngram):
        escape_prob, excluded = 1, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(ngram[start:-1]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if ngram[-1] in counts:
                    return escape_prob * counts[ngram[-1]] / total
                escape_prob *= len(counts) / total
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        ngram_counts = Counter(self.paths(text))
        return sum(
            n * math.log10(self.probability(ngram)) for ngram, n in ngram_counts.items()
        )


def reference_unigram_scores(training_texts, texts):
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), END_SYMBOL]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*split_words(text), END_SYMBOL]]
        yield len(freqs), sum(map(bool, freqs)), sum(
            math.log10((c + 0.1) / total) for c in freqs
        )


def test_reference_ppm_probabilities_sum_to_one():
    model = ReferencePPM(TRAINING_TEXTS, 2)
    for context in (b"aa", b"za", b"zz"):
        assert sum(
            model.probability((*context, s)) for s in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "resident"), [(0, 0), (2, 10**6), (6, 60)])
def test_ppm_scores_match_reference_for_any_resident_trie_size(spark, order, resident):
    model = PartialMatchModel(
        create_df(spark, enumerate(TRAINING_TEXTS)), order, resident
    )
    texts = [*TRAINING_TEXTS, *generate_random_texts(30, "aAb éz日", 40)]
    scored = (
        score_texts(create_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = map(ReferencePPM(TRAINING_TEXTS, order).score, texts)
    assert [row.score for row in scored] == pytest.approx(list(expected), rel=1e-9)


def test_scores_edge_case_rows_with_multiple_models(spark):
    training_df = create_df(spark, enumerate(TRAINING_TEXTS))
    texts = [text for _, text in EDGE_CASE_ROWS]
    models = UnigramModel(training_df, resident=5), PartialMatchModel(
        training_df, 2, resident=50
    )
    scores, *unigrams = in_order(
        score_texts(create_edge_case_docs(spark), *models),
        "score",
        "n_tokens",
        "n_known",
        "base_score",
    )
    assert scores == pytest.approx(
        list(map(ReferencePPM(TRAINING_TEXTS, 2).score, texts))
    )
    assert list(zip(*unigrams)) == list(
        map(pytest.approx, reference_unigram_scores(TRAINING_TEXTS, texts))
    )


def test_sample_is_scored_with_models_fit_on_training_split(spark):
    docs = read_sample_rows("documents", "sf0.001")
    held_out = [zlib.crc32(b"%d" % doc["doc_id"]) % 10 == 0 for doc in docs]
    training_texts = [
        doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = collect_rows(
        language_model_scores(spark, sample("sf0.001")).orderBy("doc_id")
    )

    assert [row["held_out"] for row in rows] == held_out
    assert {row["train_tokens"] for row in rows} == {
        sum(len(split_words(t)) + 1 for t in training_texts)
    }
    for row, expected in zip(
        rows, reference_unigram_scores(training_texts, [doc["text"] for doc in docs])
    ):
        assert (row["n_tokens"], row["n_known"], row["base_score"]) == pytest.approx(
            expected
        )
    bits = [row["bits_per_symbol"] for row in rows if row["held_out"]]
    assert 1 < sum(bits) / len(bits) < 3.5

"""Text quality classification using an additive model over document-level statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col

from haulmail.llm.additive_model import (
    DEFAULT_BOOSTING_CONFIG,
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from haulmail.llm.blocks import with_text_columns
from haulmail.llm.frames import hash_sample, unique_column_name
from haulmail.llm.ragged import Ragged, row_sums, splitmix64_mix, span_hashes
from haulmail.llm.words import WHITE_SPACE, byte_classes, find_words, translate

MIN_SCORE = 0.7

# Byte classes whose relative frequencies are used as features. All other bytes count as symbols.
_BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURES = (
    "symbols",
    *_BYTE_KINDS,
    "log_words",
    "word_length",
    "short_words",
    "distinct_words",
    "distinct_word_pairs",
    "doubled_words",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are zero for an empty text."""
    data = Ragged.of_bytes(texts)
    n_classes = len(_BYTE_KINDS) + 1
    bins = n_classes * data.owners() + translate(
        data.values, byte_classes(*_BYTE_KINDS.values())
    )
    class_counts = np.bincount(bins, minlength=n_classes * data.size).reshape(
        -1, n_classes
    )

    spans = find_words(data)
    words = Ragged(span_hashes(data.values, spans.starts, spans.ends), spans.offsets)
    word_lengths = spans.ends - spans.starts
    prev_hashes = np.append(np.uint64(0), words.values)
    prev_hashes[words.offsets] = 0
    bigrams = Ragged(splitmix64_mix(prev_hashes[:-1]) + words.values, words.offsets)
    word_stats = [
        row_sums(word_lengths, words.offsets),
        row_sums(word_lengths <= 3, words.offsets),
        words.distinct().lengths,
        bigrams.distinct().lengths,
        row_sums(prev_hashes[:-1] == words.values, words.offsets),
    ]

    spans = find_words(data, b"\r\n")
    lines = Ragged(span_hashes(data.values, spans.starts, spans.ends), spans.offsets)
    has_terminal_punct = np.isin(data.values[spans.ends - 1], list(b'.!?"'))
    line_stats = [
        words.lengths,
        lines.distinct().lengths,
        row_sums(has_terminal_punct, lines.offsets),
    ]
    return np.column_stack(
        [
            class_counts / np.maximum(data.lengths, 1)[:, None],
            np.log1p(words.lengths),
            *[total / np.maximum(words.lengths, 1) for total in word_stats],
            *[total / np.maximum(lines.lengths, 1) for total in line_stats],
        ]
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    boosting: BoostingConfig = DEFAULT_BOOSTING_CONFIG,
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from document text, joining on ``doc_id``.

    The model is fitted on the driver, using at most `max_examples` labelled documents sampled by a
    hash of their ids. Labels other than 0 and 1, labels with no matching document and documents
    with conflicting labels are ignored. Duplicate rows count once.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .where(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(hash_sample(valid_labels, "doc_id", max_examples))
    features = with_text_columns(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"),
        lambda texts: list(extract_text_features(texts).T),
        ", ".join(f"{name} double" for name in FEATURES),
    )
    deduplicated = features.groupBy("doc_id").agg(
        F.min(array("label", *FEATURES)).alias("example")
    )
    examples = deduplicated.toArrow().sort_by("doc_id")["example"].combine_chunks()
    matrix = examples.flatten().to_numpy().reshape(-1, 1 + len(FEATURES))
    return fit_additive_model(matrix[:, 1:], matrix[:, 0].copy(), boosting)


def score_quality(
    docs: DataFrame,
    model: AdditiveModel,
    output_col: str = "score",
    keep_text: bool = False,
) -> DataFrame:
    """Add the probability that each document's full text is high quality, without a shuffle.

    Null text is treated as empty, and identical texts get identical scores. Returns one row per
    input row and overwrites `output_col` if it exists.
    """
    return with_text_columns(
        docs,
        lambda texts: [model.probabilities(extract_text_features(texts))],
        f"{output_col} double",
        keep_text,
    )


def filter_by_score(
    docs: DataFrame, model: AdditiveModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least `min_score`, or all rows if the model had no training examples."""
    if not model.examples:
        return docs
    score_col = unique_column_name(docs, "score")
    scored = score_quality(docs, model, score_col, keep_text=True)
    return scored.where(col(score_col) >= min_score).drop(score_col)

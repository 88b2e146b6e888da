"""A smoothed word unigram model, used as a baseline for a stronger language model."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, log10

from haulmail.llm.blocks import count_keys, get_block_texts, sanitized_text
from haulmail.llm.ragged import Ragged, lengths_to_offsets, row_sums, span_hashes
from haulmail.llm.split_models import (
    MAX_IN_MEMORY_ENTRIES,
    collect_most_frequent,
    build_pending_lookups,
)
from haulmail.llm.words import WHITE_SPACE, find_words
from haulmail.sources.workspace import materialize

# Longer words are always looked up via the join, which bounds the in-memory vocabulary in bytes too.
_MAX_IN_MEMORY_WORD_BYTES = 32


class UnigramModel:
    """A unigram model for `score_texts`, fitted on the token counts of `docs`.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end-of-text token.
    Given ``N`` total and ``V`` distinct tokens, a token seen ``c`` times has the probability
    ``(c + smoothing) / (N + smoothing * (V + 1))``.

    The model adds ``n_tokens``, ``n_known`` (tokens with ``c > 0``) and ``base_score``, the sum of
    the log10 probabilities of all tokens. The sum is 0 if there are no training documents.

    Attributes:
        tokens: The total number of training tokens, ``N``.
    """

    schema = "n_tokens bigint, n_known bigint, base_score double"

    def __init__(
        self,
        docs: DataFrame,
        smoothing: float = 0.1,
        resident: int = MAX_IN_MEMORY_ENTRIES,
    ) -> None:
        counts = materialize(
            count_keys(docs.select(sanitized_text()), _token_keys, "binary"), "words"
        )
        self.tokens, vocab_size = counts.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        unseen_log_prob = math.log10(
            smoothing / (self.tokens + smoothing * (vocab_size + 1))
        )
        gains = counts.withColumn("base_score", log10(1 + col("count") / smoothing))
        self.table = gains.select("key", lit(1).alias("n_known"), "base_score")

        top_words = collect_most_frequent(
            gains.where(length("key") <= _MAX_IN_MEMORY_WORD_BYTES), resident
        )
        words = top_words["key"].combine_chunks().cast(pa.binary())
        hashes, unique_idx = np.unique(
            _hash_tokens(Ragged.of_bytes(words)), return_index=True
        )
        known_gains = np.append(top_words["base_score"].to_numpy()[unique_idx], 0)
        self.kernel = partial(
            _score,
            pd.Index(hashes),
            words.take(unique_idx),
            known_gains,
            unseen_log_prob,
        )


def _tokenize(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return all tokens and each text's token offsets. An empty token marks the end of a text."""
    lowercased = Ragged.of_bytes(pc.ascii_lower(texts))
    words = find_words(lowercased)
    lengths = np.insert(words.ends - words.starts, words.offsets[1:], 0)
    token_bytes = np.frombuffer(
        lowercased.values.tobytes().translate(None, WHITE_SPACE), np.uint8
    )
    return Ragged(token_bytes, lengths_to_offsets(lengths)), words.offsets + np.arange(
        len(texts) + 1
    )


def _token_keys(block: pa.RecordBatch) -> list[pa.Array]:
    return [_tokenize(get_block_texts(block))[0].to_binaries()]


def _hash_tokens(tokens: Ragged) -> np.ndarray:
    return span_hashes(tokens.values, tokens.offsets[:-1], tokens.offsets[1:])


def _score(
    hashes: pd.Index, words: pa.Array, gains: np.ndarray, unseen: float, texts: pa.Array
) -> list[pa.Array | np.ndarray]:
    """Score each token as the `unseen` log probability, plus its gain if it is in `words`."""
    tokens, offsets = _tokenize(texts)
    keys = tokens.to_binaries()
    vocab_idx = hashes.get_indexer(_hash_tokens(tokens))
    is_match = pc.equal(words.take(pa.array(vocab_idx, mask=vocab_idx < 0)), keys)
    is_known = is_match.fill_null(False).to_numpy(zero_copy_only=False)
    missing_idx = np.flatnonzero(~is_known)
    text_idx = np.searchsorted(offsets, missing_idx, side="right") - 1
    return [
        np.diff(offsets),
        row_sums(is_known, offsets),
        row_sums(unseen + is_known * gains[vocab_idx], offsets),
        build_pending_lookups(text_idx, keys.take(missing_idx), len(texts)),
    ]

"""Language identification using bit-sliced n-gram Bloom filters, one per language.

All filters use the same hash functions, so each cell holds one bit per language, and the bitwise
AND of an n-gram's cells gives the languages that contain it. A text is assigned the language that
matches the largest fraction of its n-grams, after correcting for false positives.
"""

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, shiftright

from haulmail.llm.blocks import (
    count_keys,
    iter_text_chunks,
    get_block_texts,
    sanitized_text,
    with_text_columns,
)
from haulmail.llm.ragged import Ragged, byte_windows, splitmix64_mix
from haulmail.llm.words import WHITE_SPACE, translate
from haulmail.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 5
_NGRAM_BITS = 8 * _LONGEST_GRAM
_NUM_HASHES = 2
_SPACE = ord(" ")
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)
_MASK_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


class LanguageFilters(NamedTuple):
    """Bloom filters, most common language first. Filter ``i`` is bit ``i % 8`` of ``masks[i // 8]``."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that occur in each language."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams in _iter_ngrams(texts):
            cells = _hash_to_cells(ngrams.values, self.masks.shape[1])
            bin_offsets = 256 * ngrams.owners()
            totals[:, 0] += ngrams.lengths
            for index, masks in enumerate(self.masks):
                hit_masks = masks.take(cells[:, 0]) & masks.take(cells[:, 1])
                mask_counts = np.bincount(
                    bin_offsets + hit_masks, minlength=256 * len(texts)
                )
                hits[:, index] += mask_counts.reshape(-1, 256) @ _MASK_TO_BITS
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)


def train_filters(
    docs: DataFrame, cells: int = 1 << 21, min_relative_rate: float = 0.25
) -> LanguageFilters:
    """Train the Bloom filters on all rows of `docs` that have a ``text`` and a ``lang``.

    N-grams are 3 to 5 bytes of a lowercased word padded with a space on each side.

    Args:
        docs: Labelled documents in at most `MAX_LANGUAGES` languages.
        cells: Bits per filter, which also bounds the data collected to the driver. To keep a large
            corpus from saturating a filter, an n-gram must make up ``1 / cells`` of a language.
        min_relative_rate: Minimum frequency of an n-gram in a language, relative to its highest
            frequency in any language. This filters out quotations and mislabelled documents.
    """
    labelled = docs.select(sanitized_text(), col("lang").cast("string")).where(
        "lang IS NOT NULL"
    )
    doc_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in doc_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")

    key_counts = count_keys(
        labelled, partial(_iter_labelled_ngrams, languages), "bigint"
    )
    ngram_counts = materialize(key_counts, "language-grams").select(
        shiftright("key", _NGRAM_BITS).alias("language"),
        col("key").bitwiseAND((1 << _NGRAM_BITS) - 1).alias("gram"),
        "count",
    )
    totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    rate = col("count") / col("total")
    frequent_ngrams = (
        ngram_counts.join(broadcast(totals), "language")
        .where(rate >= 1 / cells)
        .withColumn("top_rate", F.max(rate).over(Window.partitionBy("gram")))
        .where(rate >= min_relative_rate * col("top_rate"))
    )
    return _build_bit_sliced_filters(
        frequent_ngrams.select("language", "gram"), languages, cells
    )


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, keep_text: bool = False
) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, the n-gram hit rate corrected for false positives.

    Null texts and texts without letters get `UNDETERMINED` and score 0, as do all texts if no
    language was trained. Ties go to the language with more training documents, then by name.
    Each row gives one output row, based only on its full text. Existing ``lang_pred`` and
    ``score`` columns are replaced.
    """

    def predict(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        if not filters.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        scores = filters.shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(filters.languages).take(scores.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores.max(axis=1), 0.0),
        ]

    return with_text_columns(docs, predict, "lang_pred string, score double", keep_text)


def _iter_ngrams(texts: pa.Array) -> Iterator[Ragged]:
    """Yield each text's integer-encoded n-grams, one chunk and n-gram length at a time."""
    for chunk in iter_text_chunks(texts, WHITE_SPACE):
        yield from _iter_ngrams_by_length(chunk)


def _iter_ngrams_by_length(texts: pa.Array) -> Iterator[Ragged]:
    padded = Ragged.of_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    letters = translate(padded.values, _NON_LETTER_TO_SPACE)
    windows = byte_windows(letters)
    is_letter = letters != _SPACE
    within_word = np.ones(len(letters), bool)
    for length in range(_SHORTEST_GRAM, _LONGEST_GRAM + 1):
        within_word = within_word[:-1] & is_letter[length - 2 :]
        starts = np.flatnonzero(within_word)
        ngrams = windows[starts] & np.uint64((1 << 8 * length) - 1)
        yield Ragged(ngrams, np.searchsorted(starts, padded.offsets))


def _iter_labelled_ngrams(
    languages: list[str], block: pa.RecordBatch
) -> Iterator[np.ndarray]:
    language_ids = pc.index_in(
        block["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    labels = language_ids.astype(np.int64) << _NGRAM_BITS
    for ngrams in _iter_ngrams(get_block_texts(block)):
        yield ngrams.values.view(np.int64) | np.repeat(labels, ngrams.lengths)


def _hash_to_cells(ngrams: np.ndarray, cells: int) -> np.ndarray:
    """Map each n-gram to two cell indices using the two halves of a 64-bit hash."""
    return (splitmix64_mix(ngrams).view(np.uint32) % np.uint32(cells)).reshape(
        -1, _NUM_HASHES
    )


def _build_bit_sliced_filters(
    ngrams: DataFrame, languages: list[str], cells: int
) -> LanguageFilters:
    """Set the filter bits for ``(language, gram)`` rows and collect them as 64-bit words."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_idx = _hash_to_cells(batch["gram"].to_numpy().view(np.uint64), cells)
            language_ids = np.repeat(batch["language"].to_numpy(), _NUM_HASHES)
            yield pa.record_batch(
                {"language": language_ids, "cell": cell_idx.ravel().astype(np.int64)}
            )

    packed = (
        ngrams.mapInArrow(hash_batches, "language bigint, cell bigint")
        .groupBy("language", shiftright("cell", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(cell % 64))) AS bits"))
        .toArrow()
    )
    bitsets = np.zeros((len(languages), cells // 64 + 1), "<i8")
    bitsets[packed["language"].to_numpy(), packed["word"].to_numpy()] = packed[
        "bits"
    ].to_numpy()

    masks = np.zeros(((len(languages) + 7) // 8, cells), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for language_id, bitset in enumerate(bitsets):
        bits = np.unpackbits(bitset.view(np.uint8), count=cells, bitorder="little")
        masks[language_id // 8] |= bits << language_id % 8
        fill_ratios[language_id] = bits.mean()
    return LanguageFilters(languages, masks, fill_ratios**_NUM_HASHES)

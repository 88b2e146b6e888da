"""PII detection and redaction using a conditional random field (CRF) on top of regex patterns.

The patterns in `pii_patterns` match fixed-format PII. The CRF tags each token by its word shape and
context, and adds free-form PII: obfuscated email addresses, national phone numbers, credentials,
identity numbers, names after a title and street addresses.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from haulmail.llm.blocks import iter_text_chunks, sanitized_text, with_text_columns
from haulmail.llm.crf import Crf, fit_crf
from haulmail.llm.frames import hash_sample, unique_column_name
from haulmail.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    has_valid_octets,
    passes_luhn,
    find_pattern_spans,
)
from haulmail.llm.ragged import Ragged
from haulmail.llm.word_shapes import FeatureSpace, Tokens, tokenize
from haulmail.llm.words import char_offsets

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
)


class PiiTagger(NamedTuple):
    """A trained CRF with BIO labels: for kind ``i``, ``2 * i + 1`` is B and ``2 * i + 2`` is I."""

    kinds: list[str]
    space: FeatureSpace
    field: Crf

    def tagged_spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each span on the CRF's best path."""
        chunk_offsets = np.zeros(len(texts), np.int64)
        for chunk in iter_text_chunks(texts, b"\n"):
            for row, (kind, start, end) in self._decoded(chunk):
                offset = int(chunk_offsets[row])
                yield row, Span(kind, offset + start, offset + end)
            chunk_offsets += pc.utf8_length(chunk).to_numpy()

    def _decoded(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        data = Ragged.of_bytes(texts)
        tokens = tokenize(data)
        labels = self.field.decode(self.space.features(tokens), tokens.line_offsets)
        kind_ids = (labels - 1) // 2
        is_continuation = np.append(
            (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1)), False
        )
        is_continuation[tokens.line_offsets] = False
        first_tokens = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
        last_tokens = np.flatnonzero((labels > 0) & ~is_continuation[1:])

        rows = (
            np.searchsorted(data.offsets, tokens.starts[first_tokens], side="right") - 1
        )
        byte_offsets = [
            data.offsets[rows],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        ]
        text_starts, starts, ends = np.searchsorted(
            char_offsets(data.values), byte_offsets
        )
        for row, kind_id, start, end in zip(
            rows, kind_ids[first_tokens], starts - text_starts, ends - text_starts
        ):
            yield row, Span(self.kinds[kind_id], int(start), int(end))

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's pattern spans, plus plausible CRF spans that do not duplicate them."""
        results: list[list] = [[] for _ in range(len(texts))]
        candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
        crf_spans_by_row: dict[int, list[Span]] = {
            row: [] for row in candidate_rows.to_pylist()
        }
        for row, span in self.tagged_spans(texts):
            crf_spans_by_row.setdefault(row, []).append(span)

        for row, crf_spans in crf_spans_by_row.items():
            text = texts[row].as_py()
            pattern_kind_ids = np.full(len(text), -1, np.int16)
            for kind, start, end in find_pattern_spans(text):
                pattern_kind_ids[start:end] = self.kinds.index(kind)
                results[row].append((kind, start, end, True))
            for kind, start, end in crf_spans:
                overlapping_kinds = pattern_kind_ids[start:end]
                is_new = (
                    -1 in overlapping_kinds
                    and self.kinds.index(kind) not in overlapping_kinds
                )
                if is_new and _is_plausible(kind, text[start:end]):
                    results[row].append((kind, start, end, False))
            results[row].sort(key=lambda span: (self.kinds.index(span[0]), span[1]))
        return results


def train_tagger(examples: DataFrame, max_examples: int = 10_000) -> PiiTagger:
    """Train the CRF on sentences or short passages that follow `pii_examples.EXAMPLES_SCHEMA`.

    Training runs on the driver, on at most `max_examples` rows sampled by text hash. Null texts
    and incomplete spans are ignored. With no examples, the CRF predicts no spans.
    """
    valid_df = examples.select(sanitized_text(), "spans").where("text IS NOT NULL")
    rows = hash_sample(valid_df, "text", max_examples).collect()
    spans = [
        [
            Span(s["kind"], s["start"], s["end"])
            for s in row.spans or ()
            if s and None not in [*s]
        ]
        for row in rows
    ]
    labelled_kinds = {span.kind for row_spans in spans for span in row_spans}
    kinds = [*PATTERN_KINDS, *sorted(labelled_kinds - set(PATTERN_KINDS))]

    data = Ragged.of_bytes(pa.array([row.text for row in rows], pa.string()))
    tokens = tokenize(data)
    space = FeatureSpace(tokens)
    labels = _label_tokens(data, tokens, spans, kinds)
    shape = (space.size, 2 * len(kinds) + 1)
    crf = fit_crf(space.features(tokens), tokens.line_offsets, labels, shape)
    return PiiTagger(kinds, space, crf)


def detect_pii(
    docs: DataFrame, tagger: PiiTagger, keep_text: bool = False
) -> DataFrame:
    """Add each full text's PII ``spans`` as ``(kind, start, end, by_pattern)``, in code points.

    Spans are sorted by kind, with `PATTERN_KINDS` first, and then by start. Only spans of different
    kinds can overlap. Null and empty texts have no spans. Each input row produces one output row,
    without a shuffle, and an existing ``spans`` column is replaced.
    """
    return with_text_columns(
        docs,
        lambda texts: [pa.array(tagger.spans(texts), pa.list_(_SPAN_TYPE))],
        _SPANS_SCHEMA,
        keep_text,
    )


def redact(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace PII in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts, texts without spans and all other
    columns are unchanged, and no rows are added or dropped.
    """

    def mask_texts(texts: pa.Array) -> list[pa.Array]:
        masked_texts = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, tagger.spans(texts))
        ]
        return [pa.array(masked_texts, pa.string())]

    masked_col = unique_column_name(docs, "masked")
    masked_df = with_text_columns(
        docs, mask_texts, f"{masked_col} string", keep_text=True
    )
    return masked_df.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def format_spans(spans: Column) -> Column:
    """Format spans as the string ``kind:start:end,kind:start:end``."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def _label_tokens(
    data: Ragged, tokens: Tokens, spans: list[list[Span]], kinds: list[str]
) -> np.ndarray:
    """Return each token's BIO label. A token belongs to a span if they overlap at all."""
    labels = np.zeros(len(tokens.starts), np.int64)
    char_bounds = char_offsets(data.values)
    text_offsets = np.searchsorted(char_bounds, data.offsets)
    for row_spans, text_start, text_end in zip(spans, text_offsets, text_offsets[1:]):
        for kind, *bounds in row_spans:
            start, end = char_bounds[np.clip(text_start + bounds, text_start, text_end)]
            first_token = np.searchsorted(tokens.ends, start, side="right")
            span_labels = labels[first_token : np.searchsorted(tokens.starts, end)]
            span_labels[:1], span_labels[1:] = (
                2 * kinds.index(kind) + 1,
                2 * kinds.index(kind) + 2,
            )
    return labels


def _is_plausible(kind: str, value: str) -> bool:
    """Validate check digits and numeric ranges, which word shape features cannot capture."""
    if kind == "card":
        return sum(map(str.isdigit, value)) >= 13 and passes_luhn(value)
    return (
        kind != "ip"
        or ":" in value
        or (value.count(".") == 3 and has_valid_octets(value))
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

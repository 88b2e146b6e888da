"""Texts larger than a block are processed in chunks, with the same result and lower peak memory."""

import tracemalloc

import pyarrow as pa
import pytest

from haulmail.llm import blocks, ppm
from haulmail.llm.language import train_filters
from haulmail.llm.pii import train_tagger
from haulmail.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import create_df, generate_text, generate_random_texts

# The name and phone number are synthetic.
LINES = [
    f"😀 {generate_text(80, n)} ask Dr. Ann Vale on (555) 010-4477 today"
    for n in range(1000)
]
LONG_TEXT = pa.array(["\n".join(LINES)])


@pytest.fixture
def whole_and_in_parts(monkeypatch):
    """Provide a function that returns a kernel's unchunked and chunked results on `LONG_TEXT`."""

    def run_with_memory_tracing(kernel, block_bytes):
        for module in (blocks, ppm):
            monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
        tracemalloc.start()
        try:
            return kernel(LONG_TEXT), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    def run(kernel):
        (unchunked, unchunked_peak), (chunked, chunked_peak) = (
            run_with_memory_tracing(kernel, n) for n in (10**9, 5000)
        )
        assert chunked_peak < unchunked_peak / 4
        return unchunked, chunked

    return run


def test_chunks_reconstruct_text_and_start_at_separators(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3)
    for text in generate_random_texts(200, "aé😀 \n"):
        first, *rest = (
            chunk[0].as_py()
            for chunk in blocks.iter_text_chunks(pa.array([text]), b" \n")
        )
        assert "".join([first, *rest]) == text
        assert all(chunk[0] in " \n" for chunk in rest)


def test_chunking_preserves_tagged_spans(spark, whole_and_in_parts):
    tagger = train_tagger(generate_synthetic_examples(spark))
    unchunked, chunked = whole_and_in_parts(
        lambda texts: list(tagger.tagged_spans(texts))
    )
    assert chunked == unchunked
    assert len(unchunked) >= 2 * len(LINES)


def test_chunking_preserves_language_shares(spark, whole_and_in_parts):
    examples_df = create_df(
        spark, [(LINES[0], "one"), (LINES[1], "other")], "text string, lang string"
    )
    unchunked, chunked = whole_and_in_parts(train_filters(examples_df).shares)
    assert chunked.tolist() == unchunked.tolist()
    assert unchunked.min() > 0


def test_chunking_preserves_ppm_scores(spark, whole_and_in_parts):
    model = ppm.PartialMatchModel(create_df(spark, enumerate(LINES)))
    unchunked, chunked = whole_and_in_parts(model.kernel)
    assert chunked[0] == unchunked[0] == len(LONG_TEXT[0].as_buffer()) + 1
    assert chunked[1] == pytest.approx(unchunked[1], rel=1e-12)
    assert chunked[2].flatten().sort() == unchunked[2].flatten().sort()
    assert len(unchunked[2].flatten()) > 0

import random
import string

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from haulmail.llm import token_counts
from haulmail.llm.queries import (
    BYTE_BPE_FILE,
    document_token_counts,
    get_tokenizer_path,
)
from haulmail.llm.token_counts import count_tokens, load_merges
from tests.helpers import assert_same_rows, sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_edge_case_docs,
    in_order,
    generate_random_texts,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def merges():
    return load_merges(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "parts",
    [
        [*"'''stmdlSr  .", "re", "ve", "ll"],
        [*"a1.    \n\n\t\r\x1c\x85\xa0 ​"],
        ["<|endoftext|>", "<|", "|>", " ", "\n", "a", "'", "s"],
        [*"aaa===00é日²Ⅷ٣😀́\0", "the", "ing"],
        [
            chr(code_point)
            for code_point in (*range(0, 0xD800, 7), *range(0xE000, 0x32000, 23))
        ],
    ],
    ids=["contractions", "white space", "special strings", "runs", "all of Unicode"],
)
def test_counts_match_reference_tokenizer(merges, library_count, parts):
    texts = generate_random_texts(1000, parts, 16)
    assert list(merges.count(pa.array(texts))) == list(map(library_count, texts))


@pytest.mark.parametrize(
    "parts",
    [
        string.ascii_letters,
        ["a", "a" * 37, "b"],
        ["=", "-" * 70],
        "0019",
        "日本語é",
        ["the", "ing"],
    ],
    ids=["letters", "runs", "rules", "digits", "beyond ASCII", "syllables"],
)
@pytest.mark.parametrize("step", [4, 32])
def test_counts_are_exact_for_any_window_size(
    merges, library_count, monkeypatch, parts, step
):
    monkeypatch.setattr(token_counts, "_LONGEST_WHOLE", 8)
    monkeypatch.setattr(token_counts, "_WINDOW_STEP", step)
    texts = generate_random_texts(60, parts, 150)
    assert list(merges.count(pa.array(texts))) == list(map(library_count, texts))


def test_very_long_word_is_merged_in_bounded_windows(
    merges, library_count, monkeypatch
):
    max_lengths = []
    original_merge = token_counts._merge_in_step

    def merge_spy(rows, merges):
        max_lengths.append(rows.lengths.max(initial=0))
        return original_merge(rows, merges)

    monkeypatch.setattr(token_counts, "_merge_in_step", merge_spy)
    word = "".join(random.Random(0).choices(string.ascii_letters, k=200_000))
    assert list(merges.count(pa.array([word]))) == [library_count(word)]
    assert max(max_lengths) < 1000


def test_edge_case_counts_match_reference_tokenizer(spark, merges, library_count):
    sizes, counts = in_order(
        count_tokens(create_edge_case_docs(spark), merges), "n_bytes", "n_tokens"
    )
    assert sizes == [len((text or "").encode()) for _, text in EDGE_CASE_ROWS]
    assert counts == [library_count(text) for _, text in EDGE_CASE_ROWS]


def test_sample_counts_match_reference_tokenizer(spark, library_count):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": (n_tokens := library_count(doc["text"])),
            "over_limit": n_tokens > 512,
        }
        for doc in read_sample_rows("documents", "sf0.001")
    ]
    assert_same_rows(document_token_counts(spark, sample("sf0.001")), expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_merges(get_tokenizer_path("word_bpe_49k.json"))

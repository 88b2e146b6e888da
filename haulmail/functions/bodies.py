"""Cleaning of HTML and plain-text email bodies.

Spark cannot decode HTML5 entities, so this step runs outside the JVM as vectorized Arrow UDFs.
Arrow's regex engine never backtracks, so long bodies and malformed markup cannot hang or fail a
task. Whitespace handling is Unicode-aware throughout.
"""

import html
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Pickle the UDFs by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header fields that email clients insert above a quoted message.
HEADER_FIELDS = ("From", "To", "Sent", "Date", "Subject", "Cc", "Bcc")

# Patterns that match legal boilerplate.
DISCLAIMERS = (
    "This email.*?confidential.*?intended recipient",
    "CONFIDENTIALITY NOTICE:",
    "This message.*?confidential",
    "If you are not the intended recipient",
    "Please consider the environment before printing this email",
)

# HTML elements whose content is not rendered, and tags that start a new line.
HIDDEN_ELEMENTS = ("script", "style", "head")
LINE_BREAK_TAGS = ("br", "p", "div", "tr", "li", "hr", "blockquote")

_HEADER_PATTERN = f"(?i)^(?:{'|'.join(HEADER_FIELDS)}):"
_DISCLAIMER_PATTERN = f"(?is){'|'.join(DISCLAIMERS)}"

# Unclosed markup matches through the end of the text.
_TAG_SUFFIX_PATTERN = r"(?:[\s/][^>]*>?|>|\z)"
_HIDDEN_ELEMENT_PATTERN = "|".join(
    rf"{name}{_TAG_SUFFIX_PATTERN}.*?(?:</{name}{_TAG_SUFFIX_PATTERN}|\z)"
    for name in HIDDEN_ELEMENTS
)
_MARKUP_PATTERN = (
    rf"<(?s:!--.*?(?:-->|\z)|(?i:{_HIDDEN_ELEMENT_PATTERN})|[A-Za-z/!?][^>]*>?)"
)
_LINE_BREAK_PATTERN = f"(?i:</?(?:{'|'.join(LINE_BREAK_TAGS)}){_TAG_SUFFIX_PATTERN})"

# Matches any whitespace except a single ASCII space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]{2,}|[\t-\r\x85]|[^ \PZ]"


def flatten_body(body: Column | str) -> Column:
    """Flatten a raw body to a single line of plain text, removing markup and disclaimers.

    Line feeds are removed first. As a result, a body that starts with a header field is treated as
    one long header line and becomes '', and a disclaimer is removed only if it is terminated by a
    carriage return. `clean_body_by_line` has neither limitation.
    """
    return arrow_udf(_flatten, "string")(_sanitize_utf8(body))


def clean_body_by_line(body: Column | str, keep_layout: bool = False) -> Column:
    """Clean a raw body line by line.

    Returns a struct. ``email_text_clean`` holds the non-empty lines, excluding quoted headers and
    disclaimers, which are counted in ``header_lines`` and ``disclaimer_lines``. With `keep_layout`,
    empty lines and headers are kept because they mark where the signature and quoted history begin.
    """

    def clean_lines(bodies: pa.Array) -> pa.Array:
        return _clean_lines(bodies, keep_layout)

    schema = "email_text_clean string, header_lines int, disclaimer_lines int"
    return arrow_udf(clean_lines, schema)(_sanitize_utf8(body))


def clean_body(body: Column | str, by_line: bool = False) -> Column:
    """Return the plain text of a raw body, either flattened or cleaned line by line."""
    return (
        clean_body_by_line(body)["email_text_clean"] if by_line else flatten_body(body)
    )


def extract_passages(clean_text: Column, pattern: str) -> Column:
    """Extract the matches of an RE2 pattern from a cleaned body as a space-separated string."""

    def extract_matches(texts: pa.Array) -> pa.Array:
        # Cleaned text has no carriage returns or tabs, so they are safe to use as match delimiters.
        delimited = pc.replace_substring_regex(texts, pattern, "\r\\0\t")
        return pc.replace_substring_regex(delimited, r"(?:^|\t)[^\r]*\r?", " ")

    return arrow_udf(extract_matches, "string")(clean_text)


def _sanitize_utf8(body: Column | str) -> Column:
    return make_valid_utf8(coalesce(body, lit("")))


def _flatten(bodies: pa.Array) -> pa.Array:
    # Remove line feeds first so the character can be reused as a placeholder for markup.
    single_line = pc.replace_substring(bodies.cast(pa.string()), "\n", "")
    delimited = pc.replace_substring_regex(
        single_line, rf"(?:{_MARKUP_PATTERN}\s*)+", "\n"
    )
    segments = pc.split_pattern(delimited, "\n")
    stripped = pc.utf8_trim_whitespace(_decode_html_entities(segments.values))
    texts = pc.binary_join(
        _filter_list_elements(segments, stripped, pc.not_equal(stripped, "")), " "
    )
    texts = pc.if_else(pc.match_substring_regex(texts, _HEADER_PATTERN), "", texts)

    has_disclaimer = pc.match_substring_regex(texts, _DISCLAIMER_PATTERN)
    replacements = texts.filter(has_disclaimer)
    for disclaimer in DISCLAIMERS:
        replacements = pc.replace_substring_regex(
            replacements, rf"(?is){disclaimer}.*?[\r\n]+", ""
        )
    return _collapse_whitespace(
        pc.replace_with_mask(texts, has_disclaimer, replacements)
    )


def _clean_lines(bodies: pa.Array, keep_layout: bool) -> pa.Array:
    # Tags inside comments and scripts must not create line breaks. The first pass therefore scans
    # all markup from left to right, leaving only the real line-break tags for the second pass.
    markup_pattern = f"({_LINE_BREAK_PATTERN})|{_MARKUP_PATTERN}"
    with_break_tags = pc.replace_substring_regex(
        bodies.cast(pa.string()), markup_pattern, r"\1 "
    )
    with_newlines = pc.replace_substring_regex(
        with_break_tags, _LINE_BREAK_PATTERN, "\n"
    )
    lines = pc.split_pattern(
        pc.replace_substring_regex(
            _decode_html_entities(with_newlines), r"\r\n?", "\n"
        ),
        "\n",
    )
    texts = _collapse_whitespace(lines.values)
    is_header = pc.match_substring_regex(texts, _HEADER_PATTERN)
    is_disclaimer = pc.and_not(
        pc.match_substring_regex(texts, _DISCLAIMER_PATTERN), is_header
    )
    keep_mask = pc.invert(is_disclaimer)
    if not keep_layout:
        keep_mask = pc.and_not(keep_mask, pc.or_(is_header, pc.equal(texts, "")))
    return pc.make_struct(
        pc.binary_join(_filter_list_elements(lines, texts, keep_mask), "\n"),
        _filter_list_elements(lines, texts, is_header).value_lengths(),
        _filter_list_elements(lines, texts, is_disclaimer).value_lengths(),
        field_names=["email_text_clean", "header_lines", "disclaimer_lines"],
    )


def _filter_list_elements(
    lists: pa.ListArray, values: pa.Array, kept: pa.Array
) -> pa.ListArray:
    """Rebuild `lists` with `values` as their elements, filtered by the boolean mask `kept`."""
    cumulative_counts = np.concatenate(
        [[0], kept.to_numpy(zero_copy_only=False).cumsum()]
    )
    return pa.ListArray.from_arrays(
        cumulative_counts[lists.offsets.to_numpy()], values.filter(kept)
    )


def _decode_html_entities(texts: pa.Array) -> pa.Array:
    """Decode HTML entities in a single pass, so ``&amp;lt;`` becomes ``&lt;``."""
    has_ampersand = pc.match_substring(texts, "&")
    # Truncate numeric entities because Python rejects very long integer strings. Eight digits
    # already exceed the maximum code point.
    truncated = pc.replace_substring_regex(
        texts.filter(has_ampersand), r"&#0*(\d{8})\d*", r"&#\1"
    )
    decoded = pa.array(
        map(html.unescape, truncated.to_numpy(zero_copy_only=False)), pa.string()
    )
    return pc.replace_with_mask(texts, has_ampersand, decoded)


def _collapse_whitespace(texts: pa.Array) -> pa.Array:
    return pc.utf8_trim(
        pc.replace_substring_regex(texts, _IRREGULAR_WHITESPACE_PATTERN, " "), " "
    )

"""Extraction of load, order and reference numbers from subjects and cleaned bodies.

The patterns deliberately favor recall. False positives, such as ``OAD`` from ``LOAD``, are cheap
because only matches that equal a real reference number are used.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    flatten,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    transform,
)

from haulmail.functions.bodies import extract_passages
from haulmail.functions.expressions import let
from haulmail.functions.text import remove_line_feeds

# Non-ASCII letters whose uppercase form contains ASCII letters, e.g. "ß" becomes "SS".
_UPPERCASES_TO_ASCII_PATTERN = "(?-i:[ßıŉſǰẖ-ẚﬀ-ﬆ])"


class IdentifierPattern(NamedTuple):
    """A shipment number format, matched against uppercase text.

    Attributes:
        number: Pattern id used in reports.
        regex: Regular expression that captures the identifier in group 1.
        labels: Keywords, one of which must precede the identifier. A pattern without labels must
            require at least six consecutive digits.
        in_bodies: Whether the pattern is precise enough to also apply to email bodies.
    """

    number: int
    regex: str
    labels: tuple[str, ...] = ()
    in_bodies: bool = True


def subject_patterns(load_prefixes: Sequence[str]) -> list[IdentifierPattern]:
    """Return all patterns for a broker whose load numbers start with one of `load_prefixes`."""
    prefixes = tuple(prefix.upper() for prefix in load_prefixes)
    prefix_regex = "|".join(map(re.escape, prefixes))
    # Shipment numbers appear standalone, after a keyword, or after a prefix.
    return [
        IdentifierPattern(1, r"\b(\d{8,12})\b"),
        IdentifierPattern(2, r"\b([A-Z]{2,4}-?\d{6,10})\b"),
        IdentifierPattern(
            3, r"REF(?:ERENCE)?[:\s#]*([A-Z0-9]{6,12})", ("REF", "REFERENCE")
        ),
        IdentifierPattern(4, r"(?:LOAD|LID)[:\s#]*([A-Z0-9]{6,12})", ("LOAD", "LID")),
        IdentifierPattern(5, r"(?:ORDER|ORD)[:\s#]*([A-Z0-9]{6,12})", ("ORDER", "ORD")),
        IdentifierPattern(
            6, r"(?:SHIPMENT|SHIP)[:\s#]*([A-Z0-9]{6,12})", ("SHIPMENT", "SHIP")
        ),
        IdentifierPattern(7, rf"\b(?:{prefix_regex})[:\-\s]?([A-Z0-9]+)\b", prefixes),
        IdentifierPattern(8, r"\b(\d{6,7})\b", in_bodies=False),
        IdentifierPattern(9, r"#\s*(\d{6,12})\b"),
    ]


def body_patterns(load_prefixes: Sequence[str]) -> list[IdentifierPattern]:
    """Return the patterns for bodies, where short bare numbers are mostly dates or phone numbers."""
    return [pattern for pattern in subject_patterns(load_prefixes) if pattern.in_bodies]


def subject_finds(subject: Column | str, load_prefixes: Sequence[str]) -> Column:
    """Extract one array of matches from a raw subject for each of `subject_patterns`."""
    return _extract_matches(remove_line_feeds(subject), subject_patterns(load_prefixes))


def body_finds(clean_body: Column, load_prefixes: Sequence[str]) -> Column:
    """Extract one array of matches from a cleaned body for each of `body_patterns`.

    Single-character and letters-only matches are dropped.
    """
    patterns = body_patterns(load_prefixes)
    matches = _extract_matches(
        extract_passages(clean_body, _build_prefilter_regex(patterns)), patterns
    )
    return transform(
        matches, lambda arr: F.filter(arr, lambda x: ~x.rlike("^(?:.|[A-Z]+)$"))
    )


def merge_distinct_matches(matches: Column | str) -> Column:
    """Flatten the per-pattern matches into one sorted, deduplicated array."""
    return sort_array(array_distinct(flatten(matches)))


def _extract_matches(text: Column, patterns: Sequence[IdentifierPattern]) -> Column:
    def match_patterns(upper: Column) -> Column:
        return array(
            *[regexp_extract_all(upper, lit(f"(?U){p.regex}")) for p in patterns]
        )

    # Java treats the variation selector that ends many emoji as a word character, which would
    # prevent a number directly after it from matching.
    sanitized = replace(text, lit("\N{VARIATION SELECTOR-16}"), lit("\N{BULLET}"))
    return let(F.upper(sanitized), match_patterns)


def _build_prefilter_regex(patterns: Sequence[IdentifierPattern]) -> str:
    """Build a regex that selects every body segment that could yield a match containing a digit.

    A match can span a space only after a label or separator, so all other spaces split the text
    into segments that can be searched independently. One fast pass selects the segments with six
    consecutive digits or a labelled digit. This has no false negatives and reduces the input to the
    exact patterns to a tenth of the text.
    """
    labels = [label for pattern in patterns for label in pattern.labels]
    label_ends = re.escape(
        "".join(sorted({word[-1] for label in labels for word in label.split()}))
    )
    segment_regex = rf"(?:[{label_ends}:#] |{_UPPERCASES_TO_ASCII_PATTERN} |[^ ])*"
    label_regex = "|".join(
        _leading_word_boundary(pattern, label) + re.escape(label)
        for pattern in patterns
        for label in pattern.labels
    )
    candidate_regex = rf"\p{{Nd}}{{6}}|(?:{label_regex})[:\s#-]*[A-Z]*\d|{_UPPERCASES_TO_ASCII_PATTERN} ?"
    return f"(?i){segment_regex}(?:{candidate_regex}){segment_regex}"


def _leading_word_boundary(pattern: IdentifierPattern, label: str) -> str:
    """Return the pattern's leading word boundary if RE2's ASCII-only check works for `label`."""
    return (
        r"\b" if pattern.regex.startswith(r"\b") and re.match(r"(?a)\w", label) else ""
    )

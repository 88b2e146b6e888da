"""Regex detection of fixed-format PII, with validation rules for each kind.

Matches of the same kind are leftmost and non-overlapping. A match that fails validation is dropped
without a retry. Every search runs in linear time, even on adversarial input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# Prefilter: every numeric match lies within such a run, which the regex engine can skip ahead to.
_NUMERIC_RUN = re.compile(r"[+0-9][ ()+.0-9-]{6,}")
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers."""
    spans = list(_find_email_spans(text))
    for run in _NUMERIC_RUN.finditer(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            matches = pattern.finditer(text, *run.span())
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _is_valid(kind, match[0])
            ]
    return spans


def passes_luhn(number: str) -> bool:
    """Return whether the digits of `number` pass the Luhn checksum."""
    digits = [int(digit) for digit in reversed(_NOT_DIGITS.sub("", number))]
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
    return (sum(digits[::2]) + sum(doubled)) % 10 == 0


def has_valid_octets(address: str) -> bool:
    """Return whether every dot-separated octet is an integer from 0 to 255."""
    return all(map(_OCTET.fullmatch, address.split(".")))


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return has_valid_octets(value)
    num_digits = len(_NOT_DIGITS.sub("", value))
    return (
        8 <= num_digits <= 15
        if kind == "phone"
        else 16 <= num_digits <= 19 and passes_luhn(value)
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    """Match each domain first and then the local part before it, to avoid rescanning text."""
    cursor = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()

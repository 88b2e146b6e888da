"""Reply parsing: separate new message content from the signature and quoted history.

These functions expect trimmed lines terminated by line feeds. Short status updates can resemble
signatures, so removal is conservative and ambiguous lines are kept.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    flatten,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from haulmail.functions.bodies import HEADER_FIELDS
from haulmail.functions.expressions import let

# Lines that email clients insert before a quoted or forwarded message. A "From:" without an
# address matches only if another header field follows, since it may refer to a city. An
# attribution line may wrap once if it begins with a date.
_ON = "(?:On|El|Le|Am) "
_WROTE = r"(?:wrote|escribió|a écrit|schrieb[^:\n]{0,200}) ?:"
_QUOTE_START_PATTERNS = (
    r"(?:From|De|Von) ?:[^@\n]*@.*",
    r"From:.*\n+(?:(?:Sent|Date|Subject|Cc):|To:[^@\n]*@).*",
    rf"{_ON}.{{5,300}}{_WROTE}",
    rf"{_ON}(?=.{{0,30}}(?:\b20\d\d\b|\d/\d)).{{5,300}}\n(?!{_ON}).{{0,200}}{_WROTE}",
    r"-{2,20} ?(?:Original Message|Forwarded message|Mensaje original) ?-{2,20}",
    r"Begin forwarded message:",
)
_LEADING_HEADER_PATTERN = (
    rf"(?di)\A\n*+From:(.*)(?:\n++(?:{'|'.join(HEADER_FIELDS[1:])}):.*)*+"
)

# Signature line types, keyed by the single-letter codes used in _SIGNATURE_PATTERN.
_NAME_PATTERN = r"\p{Lu}[\p{L}'’-]{1,30}(?: \p{Lu}\.| \p{Lu}[\p{L}'’-]{1,30}){0,3}"
_LINE_TYPE_PATTERNS = {
    "b": "",
    "c": r"(?iu)--|(?:(?:Best|Kind|Warm) )?regards[,.]?|(?:Best|Cheers|Sincerely|Saludos),",
    "t": r"(?iu)(?:Thanks|Thank you|Gracias|Cordialement),",
    "m": r"(?i)Sent (?:from my|by a machine).{1,60}",
    "d": (
        r"(?i)(?:Tel|Phone|Fax|Cell|Mobile|Office|Direct)[.:]? ?"
        r"\+?[\d ().-]{7,}(?:(?:ext|x)\W*\d+)?"
        r"|(?:Permit|MC|DOT)[ #:]+\w{4,12}"
        r"|\p{L}[\p{L} &/-]{1,40} \| [\p{L} &,.'’-]{2,60}"
    ),
    "n": _NAME_PATTERN,
}
# b: blank, c: closing, t: thanks, m: email client footer, d: title, phone or permit details,
# n: possible name, a: author's name, w: any other text.
_SIGNATURE_PATTERN = (
    "(?:[ct]b*+|(?<=b))(?:a(?:b*+d)*+|n(?:b*+d)++)"
    "|c(?:b*+n)?(?:b*+d)*+"
    "|[ta](?:(?:b*+d)++|(?=[bm]*+$))"
    "|m"
)
_SHARED_MAILBOX_WORDS = ["desk", "team"]
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöùúûüý"


def has_sender_header(raw_body: Column, sender: Column) -> Column:
    """Check whether a raw body's first ``From:`` has the sender's address. Never returns null."""
    address_pattern = r"([\w.%+-]{1,64}@[\w.-]+)"
    from_field = regexp_extract(raw_body, r"(?is)\bFrom:(.{0,300})", 1)
    from_field = split(from_field, rf"(?i)\b(?:{'|'.join(HEADER_FIELDS)}):", 2)[0]
    header_address, sender_address = (
        lower(regexp_substr(text, lit(address_pattern)))
        for text in (from_field, sender)
    )
    return coalesce(header_address == sender_address, lit(False))


def split_sender_header(text: Column, is_sender_header: Column) -> Column:
    """Split off a leading header, returning a struct of the remaining ``text`` and sender ``name``.

    Unless `is_sender_header` is true, the text is unchanged and the name is empty.
    """
    return when(
        is_sender_header,
        struct(
            regexp_replace(text, _LEADING_HEADER_PATTERN, "").alias("text"),
            regexp_extract(text, _LEADING_HEADER_PATTERN, 1).alias("name"),
        ),
    ).otherwise(struct(text.alias("text"), lit("").alias("name")))


def strip_quoted_history(text: Column) -> Column:
    """Truncate the text at the first quoted header or attribution, and drop lines quoted with '>'.

    A '>' directly before a number is treated as "greater than", so that line is kept.
    """
    reply_text = split(text, f"(?dimu)^(?:{'|'.join(_QUOTE_START_PATTERNS)})$", 2)[0]
    return regexp_replace(reply_text, r"(?dm)^>(?![=$.-]?\d).*\n?", "")


def extract_non_signature_lines(text: Column, author: Column) -> Column:
    """Return the non-empty lines that are not part of a signature.

    A name is treated as a signature if it follows a sign-off, precedes a title or phone number, or
    has only words found in `author` (the sender's name and address). The first line is always kept.
    """

    def drop_signature_lines(lines: Column, author_words: Column) -> Column:
        line_types = array_join(
            transform(lines, lambda line: _classify_line(line, author_words)), ""
        )
        matches = regexp_extract_all(line_types, lit(f"(?<=.)({_SIGNATURE_PATTERN})|."))
        signature_tags = flatten(transform(matches, lambda match: split(match, "")))
        body_lines = zip_with(
            lines, signature_tags, lambda line, tag: when(tag == "", line)
        )
        return F.filter(body_lines, lambda line: line != "")

    lines = split(ltrim(text, lit("\n")), "\n")
    author_words = concat(_extract_normalized_words(author), lit(_SHARED_MAILBOX_WORDS))
    return let(
        lines,
        lambda line_array: let(
            author_words, lambda words: drop_signature_lines(line_array, words)
        ),
    )


def _classify_line(line: Column, author_words: Column) -> Column:
    is_author = line.rlike(f"^{_NAME_PATTERN}$") & (
        size(array_except(_extract_normalized_words(line), author_words)) == 0
    )
    line_type = when(is_author, "a")
    for type_code, pattern in _LINE_TYPE_PATTERNS.items():
        line_type = line_type.when(line.rlike(f"^(?:{pattern})$"), type_code)
    return line_type.otherwise("w")


def _extract_normalized_words(text: Column) -> Column:
    """Extract words of at least two letters, lowercased and with accents stripped."""
    ascii_chars = "".join(
        unicodedata.normalize("NFD", char)[0] for char in _ACCENTED_CHARS
    )
    return regexp_extract_all(
        translate(lower(text), _ACCENTED_CHARS, ascii_chars), lit(r"\p{L}{2,}"), 0
    )

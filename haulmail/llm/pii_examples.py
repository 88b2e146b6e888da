"""A small synthetic PII dataset for training when no annotated text is available yet.

Each sentence consists of random words around values generated from the templates below. The tagger
learns from word shapes and a few cue words, so it needs no real names or numbers.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a template, {9:n} is n digits, {x:n} hex digits, {z:n} alphanumerics, {Z:n} uppercase
# alphanumerics and {p:n} punctuation, where n may be a range. {a} is a lowercase word, {A} a
# capitalised word and {U} an uppercase word.
_PLACEHOLDER = re.compile(r"\{(\w)(?::(\d+)(?:-(\d+))?)?\}")
_ALPHABETS = {
    "9": string.digits,
    "x": string.digits + "abcdef",
    "z": string.ascii_letters + string.digits,
    "Z": string.ascii_uppercase + string.digits,
    "p": string.punctuation,
}

_CREDENTIAL_KEYS = ("token", "password", "secret", "api_key")
_ASSIGNMENT_SEPARATORS = ("=", ": ", ' = "', ": '")

# Each entry is (PII kind, prefixes that precede the value, value templates).
_PII_TEMPLATES = (
    (
        "email",
        ("", "", "mail ", "write to ", "Email: "),
        (
            "{a}@{a}.com",
            "{a}.{9:2}@{a}.{a}.org",
            "{a} [at] {a} [dot] com",
            "{a} (at) {a}.net",
        ),
    ),
    (
        "ip",
        ("", "", "host ", "from ", "IP: "),
        (
            "{9:2}.{9:1-2}.1{9:2}.{9:1-2}",
            "2001:db8:{x:4}:{x:4}:{x:1-4}:{x:4}:{x:1-4}:{x:4}",
        ),
    ),
    (
        "card",
        ("", "card ", "Card number: "),
        ("4{9:15}", "5{9:3} {9:4} {9:4} {9:4}", "37{9:2} {9:6} {9:5}", "34{9:13}"),
    ),
    (
        "phone",
        ("", "", "call ", "Phone: "),
        ("({9:3}) {9:3}-{9:4}", "{9:3}-{9:3}-{9:4}", "+{9:1-2} ({9:3}) {9:3}-{9:4}"),
    ),
    (
        "phone",
        ("call ", "Tel. ", "Phone: ", "fax "),
        ("0{9:2-3} {9:6-8}", "{9:3}-{9:4}", "{9:10}"),
    ),
    (
        "secret",
        (
            "Bearer ",
            *(key + sep for key in _CREDENTIAL_KEYS for sep in _ASSIGNMENT_SEPARATORS),
        ),
        ("{x:12-31}", "{x:32-64}", "{z:8-48}{9:1}"),
    ),
    ("secret", ("", "key "), ("sk_live_{z:24}", "ghp_{z:36}", "AKIA{Z:16}")),
    ("identity", ("", "SSN ", "SSN: "), ("{9:3}-{9:2}-{9:4}",)),
    ("name", ("Mr. ", "Mrs. ", "Ms. ", "Dr. ", "Prof. "), ("{A} {A}", "{A}")),
    ("name", ("my name is ", "Name: "), ("{A} {A}",)),
    (
        "address",
        ("", "at ", "Address: "),
        (
            "{9:1-4} {A} Street",
            "{9:1-4} {A} Avenue",
            "{9:1-3} {A} Road",
            "{9:1-3} {A} Lane",
        ),
    ),
)

# Hard negatives: text that resembles PII or its cue words but is not PII.
_NON_PII_TEMPLATES = (
    *(
        "{9:1-4}",
        "{9:5-12}",
        "{9:1-3}.{9:1-2}",
        "{9:1}.{9:1-2}.{9:1-2}",
        "{9:1-3},{9:3}",
    ),
    *(
        "20{9:2}-{9:2}-{9:2}",
        "{9:2}/{9:2}/{9:4}",
        "{9:2}:{9:2}:{9:2}",
        "19{9:2}-20{9:2}",
    ),
    *(
        "({9:1-4})",
        "{9:1-2} {9:1-3} {9:1-4}",
        "{9:1-4} {A} {A}",
        "{A} {9:1-4}",
        "{9:1-2}%",
    ),
    *(
        "commit {x:40}",
        "{x:7-64}",
        "{U}-{U} {9:1}.{9:1}",
        "{U}-{9:1-5}",
        "{a}_{a}",
        "{a}{9:1-3}",
    ),
    *(
        "{A} {A}",
        "{A} {A} {A}",
        "{A}. {A}. {A}",
        "{U} {U}",
        "{a}.com",
        "https://{a}.org/{a}",
    ),
    *(
        "{a}{p:1-4}",
        "{A}{p:1-4}",
        "{U}{p:1-4}",
        "{p:1-3}{a}{p:1-3}",
        "{a}{p:1-2}{a}",
        "{p:1-6}",
    ),
    *(
        "{a}{p:2-4} {A}{p:2-4} {a}{p:2-4}",
        "{a}{A}",
        "{A}{A}{A}",
        "{a}{A}({a})",
        "{p:1}{9:1-4}",
    ),
    *(
        "@{a}",
        "[{a}]",
        "-",
        "{A}: {A}",
        "{A} is {A}",
        "is {A} {A}",
        "at {A}",
        '{a} = "{a}"',
    ),
    *(
        "token",
        "password",
        "secret",
        "key",
        "call",
        "name",
        "card",
        "street",
        "road",
        "mail",
    ),
)
_COMMON_WORDS = ("the", "of", "and", "to", "in", "is", "at", "from", "a", "my", "for")


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate `count` sentences with labelled PII spans, deterministically for a given seed."""
    rng = random.Random(seed)
    rows = [_generate_sentence(rng) for _ in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows), EXAMPLES_SCHEMA)


def _generate_sentence(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 20)):
        is_sentence_start = text[-2:] in ("", ". ")
        draw = rng.random()
        if draw < 0.1:
            kind, prefixes, templates = rng.choice(_PII_TEMPLATES)
            prefix = rng.choice(prefixes)
            value = _fill_template(rng.choice(templates), rng)
            start = len(text + prefix)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
            text += prefix + value + (prefix[-1] if prefix.endswith(("'", '"')) else "")
        else:
            templates = (
                _NON_PII_TEMPLATES
                if draw < 0.35
                else _COMMON_WORDS if draw < 0.55 else ("{a}",)
            )
            words = _fill_template(rng.choice(templates), rng)
            text += words[0].upper() + words[1:] if is_sentence_start else words
        text += rng.choices((" ", ", ", ". "), (10, 1, 2))[0]
    return {"text": text.rstrip(), "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        kind, min_length, max_length = placeholder.groups()
        if kind in _ALPHABETS:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(_ALPHABETS[kind], k=length))
        length = round(rng.triangular(2, 16, 4))
        word = "".join(rng.choices(string.ascii_lowercase + "aeeinorst", k=length))
        return {"a": word, "A": word.capitalize(), "U": word.upper()}[kind]

    return _PLACEHOLDER.sub(fill_placeholder, template)

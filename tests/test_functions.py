"""Tests for identifier, address, ratio and time functions. All texts and addresses are synthetic."""

from datetime import UTC, date, datetime
from random import Random

from pyspark.sql.functions import col, concat_ws

from haulmail.functions import addresses, times
from haulmail.functions.bodies import flatten_body
from haulmail.functions.identifiers import (
    body_finds,
    merge_distinct_matches,
    subject_finds,
)
from haulmail.functions.ratios import confidence_score, rounded_percent
from tests.brute_force import text
from tests.helpers import evaluate

PREFIXES = ("BRK", "L")
INTERNAL_DOMAIN = "internal.example"
WORDS = [
    *"ref reference Load lid order ord ship shipment brk l po tel x ß ſhip lıd é _ ٣٣٣".split(),
    *"1 12 123 123456 1234567 12345678 A1B2C3 : # - . , /".split(),
    *[" "] * 14,
]


def generate_fuzz_texts():
    rng = Random(3)
    return ["".join(rng.choices(WORDS, k=rng.randrange(14))) for _ in range(30_000)]


def check(spark, expression, examples, data_type="string"):
    assert evaluate(spark, expression, examples, data_type) == list(examples.values())


def test_extracts_subject_identifiers(spark):
    examples = {
        None: [],
        "Load #: 123456": ["123456", "OAD"],
        "refrigerated": ["RIGERATED"],
        "brk123456": ["123456", "BRK123456"],
        "1234\n5678": ["12345678"],
        "é12345678": [],
    }
    check(spark, merge_distinct_matches(subject_finds("value", PREFIXES)), examples)


def test_extracts_body_identifiers(spark):
    examples = {
        None: [],
        "Load #: 123456": ["123456"],
        "1234567 late L5": [],
        "<a href='12345678'>x</a><style>23456789</style>": [],
        "word " * 50_000 + "order A1B2C3": ["A1B2C3"],
    }
    check(
        spark,
        merge_distinct_matches(body_finds(flatten_body("value"), PREFIXES)),
        examples,
    )


def test_long_adversarial_bodies_are_fully_searched(spark):
    fillers = ["ref ", "ref:", "load", "# ", "l-", "12345 ", "9", "ß ", "a"]
    bodies = [f"{filler * 100_000}. 12345678" for filler in fillers]
    actual = evaluate(
        spark,
        merge_distinct_matches(body_finds(flatten_body("value"), PREFIXES)),
        bodies,
    )
    assert actual == [["12345678"]] * len(bodies)


def test_extracts_number_immediately_after_emoji(spark):
    subject = "\N{WARNING SIGN}\N{VARIATION SELECTOR-16}70000001 is stuck"
    for matches in (
        subject_finds("value", PREFIXES),
        body_finds(flatten_body("value"), PREFIXES),
    ):
        assert evaluate(spark, merge_distinct_matches(matches), [subject]) == [
            ["70000001"]
        ]


def test_load_prefixes_are_configurable(spark):
    for extractor in (subject_finds, body_finds):
        identifiers = merge_distinct_matches(extractor(col("value"), ("trip", "n.o")))
        check(spark, identifiers, {"Trip 42, N.O-77, NXO-88, BRK55": ["42", "77"]})


def test_subject_identifiers_match_brute_force(spark):
    actual = evaluate(spark, subject_finds("value", PREFIXES), generate_fuzz_texts())
    expected = [
        list(text.extract_subject_identifiers(subject).values())
        for subject in generate_fuzz_texts()
    ]
    assert [list(map(set, matches)) for matches in actual] == expected


def test_prefiltering_body_passages_does_not_change_matches(spark):
    actual = evaluate(
        spark, body_finds(flatten_body("value"), PREFIXES), generate_fuzz_texts()
    )
    expected = [
        list(text.extract_body_identifiers(text.flat_body(body)).values())
        for body in generate_fuzz_texts()
    ]
    assert [list(map(set, matches)) for matches in actual] == expected


def test_extracts_external_addresses(spark):
    examples = {
        "Ops <OPS@Haul.example>; b@x.example": ["ops@haul.example", "b@x.example"],
        "rep@INTERNAL.example": [],
        "rep@internal.example.net": ["rep@internal.example.net"],
        "no-at-sign": [],
    }
    check(
        spark,
        addresses.extract_external_addresses(col("value"), INTERNAL_DOMAIN),
        examples,
    )


def test_parses_serialized_address_lists(spark):
    examples = {
        None: [],
        "": [""],
        "a@x.example": ["a@x.example"],
        '[\n  "a",\n  null,\n  "a",\n  "\\u00e9\\""\n]': ["a", "a", 'é"'],
        "[ ]": [],
        '["cut off': ['["cut off'],
        '["a"] and [more]': ['["a"] and [more]'],
        '"quoted"': ['"quoted"'],
        "['a', 'b']": ["['a', 'b']"],
    }
    check(spark, addresses.parse_address_list(col("value")), examples)
    single_quote_expr = addresses.parse_address_list(col("value"), single_quotes=True)
    check(spark, single_quote_expr, {"['a', 'b']": ["a", "b"]})


def test_percentages_round_half_up(spark):
    percent = rounded_percent(col("value")[0], col("value")[1])
    examples = {
        (1, 32): 3.13,
        (107, 4_000): 2.68,
        (201, 20_000): 1.01,
        (10**12, 10**12): 100.0,
    }
    check(spark, percent, examples, "array<bigint>")


def test_small_sample_lowers_confidence_score(spark):
    score = confidence_score(col("value")[0], col("value")[1])
    check(spark, score, {(80, 50): 40.0, (100, 250): 100.0}, "array<bigint>")


def test_date_parts_use_utc(spark):
    parts = (times.utc_date, times.utc_month, times.utc_weekday, times.utc_hour)
    examples = {
        datetime(2026, 3, 1, 0, 10, tzinfo=UTC): "2026-03-01 2026-03-01 7 0",
        datetime(
            1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC
        ): "1969-12-31 1969-12-01 3 23",
    }
    check(
        spark, concat_ws(" ", *[part("value") for part in parts]), examples, "timestamp"
    )


def test_month_starts_cross_year_boundary():
    months = times.month_starts(date(2025, 12, 20), date(2026, 2, 1))
    assert months == [date(2025, 12, 1), date(2026, 1, 1), date(2026, 2, 1)]

"""Jobs that extract clean text and shipment identifiers from email subjects and bodies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    lit,
    regexp_count,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from haulmail.functions import bodies, replies
from haulmail.functions.expressions import let, sum_or_zero
from haulmail.functions.identifiers import (
    IdentifierPattern,
    body_finds,
    body_patterns,
    merge_distinct_matches,
    subject_finds,
    subject_patterns,
)
from haulmail.operators.aggregates import add_placeholder_rows
from haulmail.operators.joins import lookup_join
from haulmail.plans.extract import deduplicate_events
from haulmail.plans.matching import (
    IDENTIFIER_COLUMNS,
    truncation_metrics,
    limit_identifiers,
    truncate_identifiers,
)
from haulmail.plans.stages import Stages
from haulmail.reporting import reported
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import materialize


def clean_email_bodies(spark: SparkSession, source: Source) -> DataFrame:
    """Return each event's body as a single line of text, with markup and disclaimers removed."""
    events = open_source(spark, source)["email_events"]
    return deduplicate_events(
        events, email_text_clean=bodies.flatten_body("email_text")
    )


def structured_email_bodies(spark: SparkSession, source: Source) -> DataFrame:
    """Clean each event's body line by line and count the headers and disclaimers removed.

    Unlike `clean_email_bodies`, this keeps words on adjacent lines separate and detects quoted
    headers anywhere in the body.
    """
    events = open_source(spark, source)["email_events"]
    cleaned = deduplicate_events(events, body=bodies.clean_body_by_line("email_text"))
    return cleaned.select("event_id", "body.*")


def new_text_of_replies(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each event's reply text, excluding the signature, disclaimer and quoted history.

    ``new_text`` preserves line breaks and is '' if there is no new text. ``has_signature`` and
    ``has_quoted_history`` indicate what was removed. A leading header that names the sender is
    treated as the message's own header rather than as quoted history.
    """

    def build_reply_struct(
        body: Column, unquoted_text: Column, reply_lines: Column
    ) -> Column:
        return struct(
            array_join(reply_lines, "\n").alias("new_text"),
            (size(reply_lines) < regexp_count(unquoted_text, lit("[^\n]+"))).alias(
                "has_signature"
            ),
            (unquoted_text != body["text"]).alias("has_quoted_history"),
        )

    def parse_reply(body: Column) -> Column:
        def strip_signature(unquoted_text: Column) -> Column:
            author = concat_ws(" ", substring_index("sender", "@", 1), body["name"])
            reply_lines = replies.extract_non_signature_lines(unquoted_text, author)
            return let(
                reply_lines,
                lambda lines: build_reply_struct(body, unquoted_text, lines),
            )

        return let(replies.strip_quoted_history(body["text"]), strip_signature)

    text = bodies.clean_body_by_line("email_text", keep_layout=True)["email_text_clean"]
    has_sender_header = replies.has_sender_header(col("email_text"), col("sender"))
    body = let(
        text, lambda lines: replies.split_sender_header(lines, has_sender_header)
    )
    events = open_source(spark, source)["email_events"]
    parsed = deduplicate_events(events, "message_id", body=let(body, parse_reply))
    return parsed.select("event_id", "message_id", "body.*")


def subject_identifiers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract candidate load, order and reference numbers from each event's subject."""
    matches = subject_finds("subject", settings.load_prefixes)
    events = open_source(spark, source)["email_events"]
    return deduplicate_events(events, identifiers=merge_distinct_matches(matches))


def body_identifiers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each full body's shipment identifiers, sorted and truncated, and their total count.

    The limit prevents a daily report listing dozens of loads from being attributed to all of them.
    """
    text = bodies.clean_body("email_text", settings.clean_by_line)
    events = open_source(spark, source)["email_events"]
    extracted = deduplicate_events(
        events, found=merge_distinct_matches(body_finds(text, settings.load_prefixes))
    )
    return extracted.select(
        "event_id",
        truncate_identifiers(col("found"), settings).alias("identifiers"),
        size("found").alias("found_count"),
    )


def identifier_pattern_yield(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each pattern's matches in subjects and bodies, and how many resolve to a shipment.

    ``sole_matched_finds`` counts the resolved matches that would be lost without the pattern.
    """
    prefixes = settings.load_prefixes
    patterns = {"subject": subject_patterns(prefixes), "body": body_patterns(prefixes)}
    stages = Stages.open(spark, source, settings).without_recipients()
    subject_matches = subject_finds("subject", prefixes)
    body_matches = body_finds(
        bodies.clean_body("email_text", settings.clean_by_line), prefixes
    )
    messages = stages.messages_with(
        extracted_ids_subject=_attribute_to_patterns(
            subject_matches, "subject", patterns["subject"]
        ),
        extracted_ids_body=_attribute_to_patterns(
            body_matches, "body", patterns["body"]
        ),
    )
    with reported(
        limit_identifiers(messages, settings), "body search", **truncation_metrics()
    ) as df:
        identifiers = materialize(
            df.select(inline(concat(*IDENTIFIER_COLUMNS))), "finds"
        )
    counts = identifiers.groupBy("text_source", "refnum", "finders").count()
    known_refnums = stages.lookup.select("refnum", lit(True).alias("is_known"))
    pattern_matches = lookup_join(counts, known_refnums, ["refnum"]).withColumn(
        "pattern_no", explode("finders")
    )
    all_pattern_keys = [
        {"text_source": text_source, "pattern_no": pattern.number}
        for text_source in patterns
        for pattern in patterns[text_source]
    ]
    matched_count = when(col("is_known"), col("count"))
    return (
        add_placeholder_rows(pattern_matches, all_pattern_keys)
        .groupBy("text_source", "pattern_no")
        .agg(
            sum_or_zero("count").alias("finds"),
            sum_or_zero(matched_count).alias("matched_finds"),
            sum_or_zero(when(size("finders") == 1, matched_count)).alias(
                "sole_matched_finds"
            ),
        )
    )


def _attribute_to_patterns(
    matches: Column, text_source: str, patterns: list[IdentifierPattern]
) -> Column:
    """Tag each identifier in a text with the numbers of the patterns that matched it."""

    def tag_identifiers(matches_by_pattern: Column) -> Column:
        def build_identifier_struct(refnum: Column) -> Column:
            pattern_numbers = lit([pattern.number for pattern in patterns])
            matching_patterns = F.filter(
                pattern_numbers,
                lambda _, i: array_contains(matches_by_pattern[i], refnum),
            )
            return struct(
                lit(text_source).alias("text_source"),
                refnum.alias("refnum"),
                matching_patterns.alias("finders"),
            )

        return transform(
            merge_distinct_matches(matches_by_pattern), build_identifier_struct
        )

    return let(matches, tag_identifiers)

"""Tests for body cleaning and reply text extraction. All emails are synthetic; some are malformed."""

from random import Random

import pytest
from pyspark.sql.functions import col

from haulmail.functions.bodies import clean_body, flatten_body
from haulmail.jobs.texts import new_text_of_replies
from tests.brute_force import text
from tests.helpers import evaluate, event, collect_rows, write_tables

HTML_FRAGMENTS = [
    *"<>/!?-&#;: \t\r\n\xa0 \x85é🚚ax1",
    *[
        "<p>",
        "</P>",
        "<br/>",
        "<BR",
        "<div class='a'>",
        "<b>",
        "<pre>",
        "<li\n>",
        "<header>",
    ],
    *[
        "<!--",
        "-->",
        "<script>",
        "</script >",
        "<STYLE x>",
        "</style>",
        "<head>",
        "</head>",
    ],
    *[
        "&amp;",
        "&lt;",
        "&nbsp",
        "&#10;",
        "&#13;",
        "&#x1F69A;",
        "&#150;",
        "&#0;",
        "&notit;",
        "lt;",
    ],
    *[
        "From:",
        "to:",
        "This email",
        "this message",
        " confidential ",
        "intended recipient",
    ],
    *["CONFIDENTIALITY NOTICE:", "If you are not the ", "\r\n", "word "],
]


@pytest.fixture(scope="module")
def jumbles():
    rng = Random(7)
    return [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(16))) for _ in range(20_000)
    ]


def test_flatten_body_examples(spark):
    examples = {
        None: "",
        "one\ntwo\r\nthree": "onetwo three",
        "<p>a</p><p> b&nbsp;&amp;lt; </p>": "a b &lt;",
        "a<SCRIPT>x<b>y</b></script>b<!-- > 1 -->c": "a b c",
        "temp < 36&deg;F<a href='cut off": "temp < 36°F",
        "&am<b>p;": "&am p;",
        "<div>FROM: a</div> everything after": "",
        "Hi. This message is confidential, ok\r\nBye": "Hi. Bye",
        "Hi. This message is confidential, ok": "Hi. This message is confidential, ok",
        "&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "65;": "\N{REPLACEMENT CHARACTER}A",
    }
    assert evaluate(spark, flatten_body("value"), examples) == list(examples.values())


def test_flatten_body_matches_reference(spark, jumbles):
    assert evaluate(spark, flatten_body("value"), jumbles) == list(
        map(text.flat_body, jumbles)
    )


def test_clean_body_by_line_matches_reference(spark, jumbles):
    expected = [text.parse_structured_body(body)[0] for body in jumbles]
    assert evaluate(spark, clean_body("value", by_line=True), jumbles) == expected


@pytest.mark.parametrize("by_line", [False, True])
def test_clean_body_does_not_truncate_long_adversarial_input(spark, by_line):
    fillers = [
        "This email confidential ",
        "< ",
        "&",
        " \r",
        "<b>",
        "<!-- -->",
        "<script></script>",
    ]
    bodies = [filler * 50_000 + "<p>the end" for filler in fillers]
    cleaned = evaluate(spark, clean_body("value", by_line), bodies)
    assert all(body.endswith("the end") for body in cleaned)


def test_flatten_body_replaces_invalid_utf8(spark):
    body = flatten_body(col("value").cast("string"))
    assert evaluate(spark, body, [b"<p>a\xff</p>"], "binary") == [
        "a\N{REPLACEMENT CHARACTER}"
    ]


@pytest.mark.parametrize("by_line", [False, True])
def test_clean_body_supports_arrow_large_strings(spark, configure, by_line):
    configure({"spark.sql.execution.arrow.useLargeVarTypes": "true"})
    assert evaluate(spark, clean_body("value", by_line), ["<p>a &amp; b"]) == ["a & b"]


def test_new_text_examples(spark, tmp_path):
    examples = {
        None: "",
        "Hi,\r\nOn site.\r\n\r\nAnn Lee\r\nSales | Haul, Inc.\r\nTel 555-0100": "Hi,\nOn site.",
        "<p>Loaded.</p><hr><div>From: Bo &lt;bo@x.example&gt;<br>Sent: today<br>Old.": "Loaded.",
        "Yes.\n\nOn Mon, 2 Feb 2026, Bo wrote:\n> Is it there?": "Yes.",
        "> Where?\nIn Reno.\n> When?\nAt noon.": "In Reno.\nAt noon.",
        "Done.\nBest regards,\nAnn\nP.S. the dock is shut": "Done.\nP.S. the dock is shut",
        "Lane:\nFrom: Reno\nTo: Boise": "Lane:\nFrom: Reno\nTo: Boise",
        "Fine.\nCONFIDENTIALITY NOTICE: none\nSent from my phone": "Fine.",
        "-----Original Message-----\nOld.": "",
    }
    events = [event(n, email_text=body) for n, body in enumerate(examples)]
    result_df = new_text_of_replies(
        spark, write_tables(tmp_path, email_events=events * 2)
    )
    rows = collect_rows(result_df.orderBy("event_id"))
    assert [row["new_text"] for row in rows] == list(examples.values())
    assert [row["event_id"] for row in rows if row["has_signature"]] == [1, 5, 7]
    assert [row["event_id"] for row in rows if row["has_quoted_history"]] == [
        2,
        3,
        4,
        8,
    ]


def test_new_text_keeps_short_status_lines_and_text_below_senders_own_header(
    spark, tmp_path
):
    header = (
        "From: Bo Vale <{}>\r\nSent: 19:37\r\nTo: x@y.example\r\nSubject: Late\r\n\r\n"
    )
    examples = {
        "Hi,\n\nIn Transit\nETA 14:00\nTrailer 5521": "Hi,\nIn Transit\nETA 14:00\nTrailer 5521",
        "Now at:\n\nSalt Lake City\nETA tomorrow 8am": "Now at:\nSalt Lake City\nETA tomorrow 8am",
        "Hi Bo,\nThanks,\ntruck broke down, ETA 6pm": "Hi Bo,\nThanks,\ntruck broke down, ETA 6pm",
        "Reefer temp:\n>40F since noon, please call": "Reefer temp:\n>40F since noon, please call",
        "Yes.\nOn Mon, 2 Feb 2026 at 09:00, Bo Vale\nwrote:\nOld.": "Yes.",
        "On site since 2/2\nOn Mon, 2 Feb 2026, Bo wrote:\nOld.": "On site since 2/2",
        header.format("Ann.Lee@haul.example")
        + "Flat tire.\r\n\r\nBo Vale\r\n": "Flat tire.",
        header.format("other@haul.example") + "Forwarded only.": "",
        "From: Bo Vale\nTo: ann.lee@haul.example\nSubject: Late\n\nForwarded only.": "",
        "Loaded.\nThanks,\nÁnn Lee\nETA 14:00": "Loaded.\nETA 14:00",
        "Loaded.\n\nLee Summit": "Loaded.\nLee Summit",
    }
    events = [
        event(n, email_text=b, sender="ann.lee@haul.example")
        for n, b in enumerate(examples)
    ]
    result_df = new_text_of_replies(spark, write_tables(tmp_path, email_events=events))
    assert [
        row["new_text"] for row in collect_rows(result_df.sort("event_id"))
    ] == list(examples.values())


def test_new_text_does_not_truncate_long_adversarial_input(spark, tmp_path):
    fillers = [
        "\n",
        "\n\nAnn Lee",
        "\nOn and on ",
        "\nFrom: here",
        "a | ",
        "\nRegards\nx",
        "\n>",
    ]
    bodies = [f"Hi,{filler * 30_000}\nThis is the end." for filler in fillers]
    events = [event(n, email_text=body) for n, body in enumerate(bodies)]
    rows = collect_rows(
        new_text_of_replies(spark, write_tables(tmp_path, email_events=events))
    )
    assert [row["new_text"][-16:] for row in rows] == ["This is the end."] * len(bodies)


def test_sample_new_text_keeps_first_line_and_strips_quotes_and_boilerplate(
    spark, sample_warehouse, sample_model
):
    rows = collect_rows(new_text_of_replies(spark, sample_warehouse))
    new_text_by_id = {row["event_id"]: row["new_text"] for row in rows}
    assert len(rows) == len(sample_model.events)
    for email_event in sample_model.events:
        first_line = text.parse_structured_body(email_event.email_text)[0].split("\n")[
            0
        ]
        assert new_text_by_id[email_event.event_id].startswith(first_line)
    assert not any(
        "\nSent: " in body or "confidential" in body for body in new_text_by_id.values()
    )
    assert sum("\nTel 555" in body for body in new_text_by_id.values()) < 0.01 * len(
        new_text_by_id
    )

"""Small synthetic source tables with frequent ties, nulls, duplicates and malformed text.

All emails are synthetic, and many are deliberately corrupted.
"""

from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.helpers import NOON, event, reply

LOADS = [99_999_990 + n for n in range(24)]
CLEAN_LOAD = 90_000_000
ORDERS = [3_000_000 + n for n in range(26)]
CARRIERS = ["T1", "T2", "T3", "T4", "T5"]
REFERENCES = [
    "PO-1000001",
    "po-1000002",
    "BOL2000003",
    " BOL2000004",
    "OAD",
    "N/A",
    "",
    None,
]

INTERNAL_ADDRESSES = [
    "ann@internal.example",
    "Bob@Internal.Example",
    "tracking@internal.example",
]
EXTERNAL_ADDRESSES = [
    f"{local_part}@{company}.example"
    for company in ("t1", "t2", "t3", "c1")
    for local_part in ("ops", "eve")
]
MALFORMED = [
    "OPS@T1.EXAMPLE",
    "Ops Desk <ops@t1.example>",
    "ops@t2.example; eve@t3.example",
    "Ann <ann@internal.example>",
    " ann@internal.example ",
    "ann@internal.example.net",
    "internal.example",
    "no-at-sign",
    "nobody@",
    "blank@\N{NO-BREAK SPACE}",
    "zoë@freemail.example",
    "joe@freemail.example",
    "NoReply@t1.example",
    "",
    None,
]
BODY_TEMPLATES = [
    "<p>Load&nbsp;#: {load}</p><!-- {other} --><script>{other}</script>",
    'ref {reference}, "quoted", back\\slash 🚚\r\nThis message is confidential {other}\r\nBye',
    "From: a@b.example\n{load}",
    "<HEAD><title>{other}</title></HEAD>order {order}<br>To: x<a href='{other}",
    "a < b &amp;lt; BRK{load}\nL-{other}",
    " ".join(str(load) for load in LOADS),
    "",
    "thanks",
    "thanks",
    "thanks",
]
SUBJECT_TEMPLATES = [
    "#{load}",
    "RE: {load}",
    "{order}",
    "Load {load}",
    "{reference}\n ",
    'a,\r"b"',
    "",
    " ",
]
MAILBOXES = [
    None,
    [],
    [None],
    [
        ("1", "annlee@internal.example", "Group"),
        ("2", "tracking@internal.example", None),
    ],
    [
        (None, "bobray@Internal.Example", "User"),
        ("3", None, None),
        ("4", "ANNLEE", "User"),
    ],
]
# These timestamps cover the reporting period, month and response window boundaries.
DAYS = [
    (2025, 12, 31),
    (2026, 1, 31),
    (2026, 2, 9),
    (2026, 3, 8),
    (2026, 3, 31),
    (2026, 5, 11),
]
HOURS = [20, 20, 22, 23, 24, 24, 28, 44]


def generate_edge_case_tables(seed):
    """Generate all source tables, keyed by table name."""
    rng = Random(seed)
    days = [date(2026, 1, 1) + timedelta(n) for n in range(151)]
    days.remove(date(2026, 2, 9))
    return {
        "email_events": _generate_events(rng) + _generate_request_reply_events(),
        **_generate_shipment_tables(rng),
        "party_type": [(1, "Customers"), (2, "Carriers"), (3, "Carrier Agents")],
        "party": [
            (1, "C1", "Acme", 1, 0),
            (2, "C1", "Acme (old)", 1, 1),
            (3, "C2", None, 1, 0),
            (4, "C3", "Zenith", None, 0),
            (5, "c4", "Lower", 1, 0),
            (6, None, "Nameless", 2, 0),
            (7, "C1", "Able", 1, 0),
            (10, "T1", "Haul", 2, 0),
            (11, "T1", "Haul Bros", 2, 1),
            (12, "T2", None, 2, None),
            (13, "T2", "Roll", 2, 0),
            (14, "T3", "Tow", 2, 0),
            (15, "T3", "Tow", 2, 0),
            (16, "T4", "Agent", 3, 0),
            (17, "T6", "Tidy", 2, 0),
        ],
        "party_contact": [
            (" OPS@t1.example ", "T1"),
            ("ops@t1.example", "T1"),
            ("ops@t2.example", "T2"),
            ("ops@t3.example", "T3"),
            ("ops@t3.example", "T2"),
            ("ops@c1.example", "C1"),
            ("joe@freemail.example", "C2"),
            ("joe@freemail.example", "T1"),
            ("", "T1"),
            (" ", "T6"),
            (None, "T1"),
            ("eve@t2.example", None),
        ],
        "dim_date": [
            (day, day.replace(day=1), str(day.weekday() < 5).upper()) for day in days
        ],
        "dim_branch": [("B1", "North"), ("B2", None)],
        "worker": [
            (1, "annold", "ann@internal.example", "B2", None),
            (2, "annlee", "ann@internal.example", "B1", "Sales"),
            (3, "annnew", "ann@internal.example", "B9", "Sales"),
            (4, "bobray", "Bob@Internal.Example", "B2", None),
            (5, "nobody", None, "B1", "Sales"),
            (6, "noatsig", "internal.example", "B1", "Sales"),
        ],
    }


def _generate_shipment_tables(rng):
    def random_deleted_flag():
        return rng.choice([0] * 18 + [1, None])

    def biased_choice(default, *alternatives):
        return default if rng.random() < 0.85 else rng.choice(alternatives)

    def random_created_at():
        return biased_choice(
            datetime(*rng.choice(DAYS[:4]), tzinfo=UTC) + timedelta(hours=24), None
        )

    def random_party_id():
        return rng.choice([1, 1, 1, 2, 3, 3, 4, 5, 6, 7, None])

    activity = [
        (
            biased_choice(load, None),
            biased_choice(order, None, *ORDERS),
            random_created_at(),
            random_deleted_flag(),
        )
        for load, order in list(zip(LOADS, ORDERS)) * 2
    ]
    orders = [
        (n, order, random_deleted_flag())
        for n, order in enumerate([*ORDERS, ORDERS[0], None])
    ]
    parties = [
        (n, biased_choice(n % 28, None, 99), random_party_id(), random_deleted_flag())
        for n in range(70)
    ]
    references = [
        (
            biased_choice(rng.randrange(75), None),
            biased_choice(2, 3, None),
            reference,
            random_deleted_flag(),
        )
        for reference in REFERENCES * 6
    ]
    bookings = [
        (
            biased_choice(load, None, 5),
            biased_choice(CARRIERS[load % 3], None, *CARRIERS),
            biased_choice(False, True, None),
            biased_choice(True, False, None),
            rng.choice(["Van", "Van", "van", "Reefer", None]),
        )
        for load in LOADS * 3
    ]
    backdated = (LOADS[0], ORDERS[1], datetime(2025, 12, 1, tzinfo=UTC), 0)
    return {
        "activity": [*activity, backdated, (CLEAN_LOAD, 1, NOON, 0)],
        "customer_order": [*orders, (100, 1, 0)],
        "order_party": [*parties, (100, 100, 4, 0)],
        "reference_number": references,
        "load_book": [*bookings, (CLEAN_LOAD, "T6", False, True, None)],
    }


def _generate_request_reply_events():
    """Generate well-formed request/reply pairs that produce automation candidates.

    One carrier changes its contact address in March.
    """
    events = []
    for n in range(720):
        load = [*LOADS, CLEAN_LOAD][n % 25]
        day_offset = n * 125 // 720 - 30
        local_part = "eve" if load % 3 == 1 and day_offset >= 45 else "ops"
        address = f"{local_part}@t{load % 3 + 1}.example"
        thread_fields = {"conversation_id": f"habit{n}", "subject": str(load)}
        events.append(
            event(2 * n, 24 * day_offset, recipients=[address], **thread_fields)
        )
        events.append(
            reply(2 * n + 1, 24 * day_offset + n % 7, sender=address, **thread_fields)
        )
    return events


def _generate_events(rng):
    def render_template(template, load):
        unrelated_ids = {
            "reference": rng.choice(REFERENCES),
            "other": rng.choice(LOADS),
        }
        return template.format(
            load=load, order=ORDERS[LOADS.index(load)], **unrelated_ids
        )

    def random_timestamp(day):
        offset = timedelta(
            hours=rng.choice(HOURS), microseconds=rng.choice([0] * 6 + [-1, 1])
        )
        return datetime(*day, tzinfo=UTC) + offset

    events = []
    for n in range(1_200):
        # Skew the data by putting a third of all emails in one conversation.
        thread_id = 0 if n % 3 == 0 else rng.randrange(220)
        load = LOADS[thread_id % len(LOADS)] if thread_id else rng.choice(LOADS)
        sent_at = random_timestamp(
            DAYS[thread_id // len(LOADS) % len(DAYS)] if thread_id else rng.choice(DAYS)
        )
        carrier_address = f"ops@t{load % 3 + 1}.example"
        external = (
            carrier_address if rng.random() < 0.8 else rng.choice(EXTERNAL_ADDRESSES)
        )
        internal = rng.choice(INTERNAL_ADDRESSES)
        address_pairs = (
            [(internal, external)] * 3
            + [(external, internal)] * 2
            + [INTERNAL_ADDRESSES[:2]]
        )
        sender, recipient = rng.choice(address_pairs)
        row = {
            "conversation_id": f"c{thread_id}",
            "message_id": f"m{rng.randrange(10**9)}",
            "subject": render_template(rng.choice(SUBJECT_TEMPLATES), load),
            "email_text": render_template(rng.choice(BODY_TEMPLATES), load),
            "sender": "ops@c1.example" if n % 16 == 1 else sender,
            "recipients": [recipient],
            "time_sent_utc": sent_at,
            "time_received_utc": sent_at
            + timedelta(hours=rng.choice([0, 0, 1, 2, -1, 800])),
            "mailboxes": rng.choice(MAILBOXES),
            "classification": "Load Tracking",
            "categories": rng.choice([None, [], ["a", "b"], ["b", "a"], [None]]),
        }
        # Changes accumulate: each notification for a message may corrupt or modify one more column.
        for _ in range(rng.choice([1, 1, 1, 2, 4])):
            mutations = [
                {},
                {
                    "recipients": rng.sample(
                        EXTERNAL_ADDRESSES + MALFORMED, rng.randrange(4)
                    )
                },
                {"recipients": [rng.choice(MALFORMED)]},
                {"sender": rng.choice(MALFORMED)},
                {"conversation_id": f"c{rng.randrange(260)}"},
                {"time_sent_utc": sent_at - timedelta(hours=4)},
                {"mailboxes": rng.choice(MAILBOXES)},
                {"classification": rng.choice(["TRACKING UPDATE", "Billing", ""])},
                {rng.choice(list(row)[2:]): None},
            ]
            row = row | rng.choices(mutations, [8] + [1] * 8)[0]
            events += [row | {"event_id": rng.randrange(10**12)}] * rng.choice(
                [1, 1, 1, 2]
            )
    rng.shuffle(events)
    return events

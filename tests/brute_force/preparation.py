"""Reference implementations of the extract, validation, text, crosswalk and matching jobs."""

from collections import Counter

from tests.brute_force import text
from tests.brute_force.rows import (
    Row,
    count_distinct,
    distinct,
    group_by,
    mean,
    pct,
    rank_by_frequency,
)


def tracking_email_extract(model):
    return model.extract


def load_reference_extract(model):
    return model.references


def sql_file_export(model):
    return [row for row in model.extract if row.sender_is_org]


def reference_sql_export(model):
    return model.references


def newline_free_extract(model):
    text_columns = "conversation_id message_id subject email_text sender sender_domain classification"
    return [
        row.pick(
            "event_id",
            **{
                name: (row[name] or "").replace("\n", "")
                for name in text_columns.split()
            },
            time_sent_utc=row.time_sent_utc,
        )
        for row in model.extract
    ]


def spreadsheet_export(model):
    return [
        m.pick(
            "message_id conversation_id time_sent_utc",
            subject=(m.subject or "").replace("\n", ""),
            email_text_clean=text.flat_body(m.email_text)[:32_000],
            loadnumbers_final=",".join(m.loadnumbers_final or []),
            partycodes_final=",".join(m.partycodes_final or []),
            carrier_code_final=m.carrier_code_final or "",
        )
        for m in model.enriched
    ]


def email_event_validation(model):
    deliveries = Counter(event.event_id for event in model.table("email_events"))
    events_by_message = group_by(model.events, "message_id")
    for e in model.events:
        times, recipients = (e.time_received_utc, e.time_sent_utc), distinct(
            e.recipients or []
        )
        violations = {
            "no_sent_time": e.time_sent_utc is None,
            "received_before_sent": None not in times and times[0] < times[1],
            "bad_sender": "@" not in (e.sender or ""),
            "no_recipient": not recipients,
            "bad_recipient": any("@" not in address for address in recipients),
            "no_classification": not e.classification,
            "no_content": not e.subject and not e.email_text,
            "conversation_conflict": count_distinct(
                events_by_message[e.message_id], "conversation_id"
            )
            > 1,
        }
        if reasons := sorted(
            name for name, is_violated in violations.items() if is_violated
        ):
            yield e.pick(
                "event_id message_id",
                reasons=reasons,
                deliveries=deliveries[e.event_id],
            )


def shipment_key_audit(model):
    for child, foreign_key, parent, parent_key in [
        ("activity", "ordernumber", "customer_order", "customerordernumber"),
        ("order_party", "customerorderid", "customer_order", "customerorderid"),
        ("order_party", "partynumber", "party", "partynumber"),
        ("reference_number", "foreignid", "order_party", "orderpartyid"),
        ("load_book", "load_num", "activity", "loadnumber"),
        ("load_book", "carrier_code", "party", "partycode"),
    ]:
        status_by_key = {
            row[parent_key]: "deleted_parent" for row in model.table(parent)
        }
        status_by_key |= {row[parent_key]: "linked" for row in model.live(parent)} | {
            None: "null_keys"
        }
        child_rows = [row for row in model.live(child) if row.get("entityid", 2) == 2]
        counts = Counter(
            status_by_key.get(row[foreign_key], "no_parent") for row in child_rows
        )
        yield Row(
            link_name=f"{child}.{foreign_key}",
            child_rows=len(child_rows),
            **{
                n: counts[n]
                for n in ("null_keys", "no_parent", "deleted_parent", "linked")
            },
        )


def extract_profile(model):
    rows = model.extract
    avg_raw_length = mean(len((row.email_text or "").replace("\n", "")) for row in rows)
    avg_clean_length = mean(len(text.flat_body(row.email_text)) for row in rows)
    yield Row(
        row_count=len(rows),
        messages=count_distinct(rows, "message_id"),
        conversations=count_distinct(rows, "conversation_id"),
        first_sent_date=min((row.sent_date for row in rows), default=None),
        last_sent_date=max((row.sent_date for row in rows), default=None),
        avg_raw_length=avg_raw_length,
        avg_clean_length=avg_clean_length,
        reduction_pct=avg_raw_length
        and pct(avg_raw_length - avg_clean_length, avg_raw_length),
    )


def repeated_messages(model):
    return [
        Row(
            message_id=message_id,
            row_count=len(rows),
            conversation_count=len({row.conversation_id for row in rows}),
            classification_count=len({row.classification for row in rows}),
            mailbox_list_count=len({repr(row.mailboxes) for row in rows}),
        )
        for message_id, rows in group_by(model.extract, "message_id").items()
        if len(rows) > 1
    ]


def clean_email_bodies(model):
    return [
        e.pick("event_id", email_text_clean=text.flat_body(e.email_text))
        for e in model.events
    ]


def structured_email_bodies(model):
    columns = ("email_text_clean", "header_lines", "disclaimer_lines")
    for event in model.events:
        yield event.pick(
            "event_id",
            **dict(zip(columns, text.parse_structured_body(event.email_text))),
        )


def subject_identifiers(model):
    for event in model.events:
        yield event.pick(
            "event_id",
            identifiers=text.merged(text.extract_subject_identifiers(event.subject)),
        )


def body_identifiers(model):
    for event in model.events:
        identifiers = text.merged(
            text.extract_body_identifiers(text.flat_body(event.email_text))
        )
        yield event.pick(
            "event_id", identifiers=identifiers[:20], found_count=len(identifiers)
        )


def identifier_pattern_yield(model):
    rows = {
        (source, n): Row(
            text_source=source,
            pattern_no=n,
            finds=0,
            matched_finds=0,
            sole_matched_finds=0,
        )
        for source in ("subject", "body")
        for n in text.IDENTIFIER_PATTERNS
        if (source, n) != ("body", 8)
    }
    for m in model.enriched:
        body_ids = text.extract_body_identifiers(text.flat_body(m.email_text))
        for source, ids_by_pattern in (
            ("subject", text.extract_subject_identifiers(m.subject)),
            ("body", body_ids),
        ):
            for identifier in m[f"extracted_ids_{source}"]:
                matching_patterns = [
                    n for n in ids_by_pattern if identifier in ids_by_pattern[n]
                ]
                in_lookup = identifier in model.lookup
                for n in matching_patterns:
                    rows[source, n]["finds"] += 1
                    rows[source, n]["matched_finds"] += in_lookup
                    rows[source, n]["sole_matched_finds"] += (
                        in_lookup and len(matching_patterns) == 1
                    )
    return rows.values()


def load_crosswalk(model):
    keys = "loadnumber partycode carrier_code carrier_name"
    return [
        rows[0].pick(
            keys,
            partyname=min(distinct(row.partyname for row in rows), default=None),
            refnums=distinct(row.refnum for row in rows),
        )
        for rows in group_by(model.references, keys).values()
    ]


def crosswalk_profile(model):
    rows = load_crosswalk(model)
    yield Row(
        entries=len(rows),
        loads=count_distinct(rows, "loadnumber"),
        customers=count_distinct(rows, "partycode"),
        carriers=count_distinct(rows, "carrier_code"),
        avg_refnums=mean(len(row.refnums) for row in rows),
        max_refnums=max((len(row.refnums) for row in rows), default=None),
    )


def refnum_lookup(model):
    for refnum, row in model.lookup.items():
        yield Row(
            refnum=refnum, **row.pick("loadnumber partycode carrier_code carrier_name")
        )


def ambiguous_refnums(model):
    return [
        Row(
            refnum=refnum,
            load_count=count_distinct(rows, "loadnumber"),
            customer_count=count_distinct(rows, "partycode"),
            carrier_count=count_distinct(rows, "carrier_code"),
            winning_loadnumber=model.lookup[refnum].loadnumber,
        )
        for refnum, rows in model.by_refnum.items()
        if count_distinct(rows, "loadnumber") > 1
    ]


def multi_carrier_loads(model):
    for load, rows in model.bookings.items():
        if len(codes := distinct(row.carrier_code for row in rows)) > 1:
            yield Row(loadnumber=load, carrier_codes=codes, booking_rows=len(rows))


def missing_crosswalk_loads(model):
    mentions = group_by(
        [m.plus(x=x) for m in model.enriched for x in m.extracted_identifiers], "x"
    )
    crosswalk_loads = {row.loadnumber for row in model.references}
    for load in distinct(row.loadnumber for row in model.table("activity")):
        if load not in crosswalk_loads and (rows := mentions[str(load)]):
            carrier_count = count_distinct(model.bookings[load], "carrier_code")
            yield Row(
                loadnumber=load,
                messages=len(rows),
                conversations=count_distinct(rows, "conversation_id"),
                carrier_count=carrier_count,
                reason={0: "no_carrier", 1: "no_customer_link"}.get(
                    carrier_count, "several_carriers"
                ),
            )


def time_aware_reference_match(model):
    created_at = {
        load: min(distinct(row.createdatetime for row in rows), default=None)
        for load, rows in group_by(model.live("activity"), "loadnumber").items()
    }
    for m in model.enriched:
        for refnum in m.matched_refnums:
            candidates = [
                r
                for r in model.by_refnum[refnum]
                if created_at[r.loadnumber] <= m.time_sent_utc
            ]
            latest = max(
                candidates,
                key=lambda r: (created_at[r.loadnumber], r.loadnumber),
                default={},
            )
            yield m.pick(
                "message_id",
                refnum=refnum,
                loadnumber=latest.get("loadnumber"),
                carrier_code=latest.get("carrier_code"),
                lookup_loadnumber=model.lookup[refnum].loadnumber,
                differs=latest.get("loadnumber") != model.lookup[refnum].loadnumber,
            )


def load_email_coverage(model):
    messages_by_load = group_by(
        [m.plus(load=int(n)) for m in model.enriched for n in m.loadnumbers], "load"
    )
    for load, rows in group_by(model.references, "loadnumber").items():
        sent_times = [m.time_sent_utc for m in messages_by_load[load]]
        yield rows[0].pick(
            "loadnumber carrier_code",
            messages=len(sent_times),
            outbound_messages=sum(
                m.direction == "outbound" for m in messages_by_load[load]
            ),
            inbound_messages=sum(
                m.direction == "inbound" for m in messages_by_load[load]
            ),
            conversations=count_distinct(messages_by_load[load], "conversation_id"),
            first_sent_utc=min(sent_times, default=None),
            last_sent_utc=max(sent_times, default=None),
        )


def subject_only_enrichment(model):
    columns = """message_id conversation_id extracted_identifiers matched_refnums loadnumbers
        partycodes carrier_code carrier_name match_count"""
    return [model.match(m, search_body=False).pick(columns) for m in model.messages]


def enriched_emails(model):
    columns = """message_id conversation_id conversation_row_num time_sent_utc direction
        external_sender external_recipients is_outreach is_first_outreach extracted_ids_subject
        extracted_ids_body extracted_identifiers matched_refnums loadnumbers partycodes
        carrier_codes carrier_names carrier_code carrier_name match_count match_source"""
    return [m.pick(columns) for m in model.enriched]


def enrichment_summary(model):
    rows = model.enriched
    match_counts = [m.match_count for m in rows if m.match_count]
    source_counts = Counter(m.match_source for m in rows)
    yield Row(
        messages=len(rows),
        with_subject_ids=sum(bool(m.extracted_ids_subject) for m in rows),
        with_body_ids=sum(bool(m.extracted_ids_body) for m in rows),
        with_any_ids=sum(bool(m.extracted_identifiers) for m in rows),
        matched=len(match_counts),
        unmatched=source_counts[None],
        with_carrier=sum(m.carrier_code is not None for m in rows),
        matched_subject=source_counts["subject"],
        matched_body=source_counts["body"],
        matched_both=source_counts["both"],
        body_extra_value=source_counts["body"]
        + source_counts["both"]
        - source_counts["subject"],
        total_loadnumbers=sum(len(m.loadnumbers) for m in rows),
        total_partycodes=sum(len(m.partycodes) for m in rows),
        match_rate_pct=pct(len(match_counts), len(rows)),
        avg_identifiers=mean(len(m.extracted_identifiers) for m in rows),
        avg_matches=mean(m.match_count for m in rows),
        avg_matches_when_matched=mean(match_counts),
        max_matches=max(match_counts, default=None),
    )


def match_count_distribution(model):
    counts = Counter(m.match_count for m in model.enriched if m.match_count)
    for match_count, n in counts.items():
        yield Row(match_count=match_count, messages=n, share_pct=pct(n, counts.total()))


def unmatched_messages(model):
    for m in model.enriched:
        if not m.match_count:
            has_number = any(map(str.isdecimal, "".join(m.extracted_identifiers)))
            yield m.pick(
                "message_id conversation_id direction subject extracted_identifiers",
                reason="unknown_number" if has_number else "no_number",
            )


def conversation_backfill(model):
    columns = """message_id conversation_id time_sent_utc match_count carrier_code donor_message_id
        loadnumbers_final partycodes_final carrier_code_final carrier_name_final"""
    return [m.pick(columns) for m in model.enriched]


def backfill_gain_summary(model):
    rows = model.enriched
    matched_before = sum(m.match_count > 0 for m in rows)
    matched_rows = [m for m in rows if m.donor_message_id is not None]
    yield Row(
        messages=len(rows),
        matched_before=matched_before,
        matched_after=len(matched_rows),
        gained=len(matched_rows) - matched_before,
        rate_before_pct=pct(matched_before, len(rows)) or 0.0,
        rate_after_pct=pct(len(matched_rows), len(rows)) or 0.0,
        unique_partycodes=len(
            {code for m in matched_rows for code in m.partycodes_final}
        ),
        unique_loadnumbers=len(
            {load for m in matched_rows for load in m.loadnumbers_final}
        ),
    )


def multi_load_attribution(model):
    columns = """message_id loadnumber_final conversation_id partycode_final carrier_code_final
        carrier_name_final is_own_load"""
    return [row.pick(columns) for row in model.attributed]


def multi_load_summary(model):
    threads = group_by(model.attributed, "conversation_id").values()
    row_counts = [len(rows) for rows in threads if len(rows) > 1]
    load_counts = [count_distinct(rows, "loadnumber_final") for rows in threads]
    carrier_counts = [count_distinct(rows, "carrier_code_final") for rows in threads]
    yield Row(
        multi_row_conversations=len(row_counts),
        multi_row_rows=sum(row_counts),
        avg_rows=mean(row_counts),
        multi_load_conversations=sum(n > 1 for n in load_counts),
        multi_carrier_conversations=sum(n > 1 for n in carrier_counts),
        max_loads=max(load_counts, default=0),
    )


def tracking_messages(model):
    columns = """message_id event_id conversation_id conversation_row_num time_sent_utc sender
        direction external_sender external_recipients is_outreach is_first_outreach"""
    return [m.pick(columns) for m in model.messages]


def longest_conversations(model):
    threads = [
        Row(
            conversation_id=conversation_id,
            messages=count_distinct(rows, "message_id"),
            first_sent_utc=min(row.time_sent_utc for row in rows),
            last_sent_utc=max(row.time_sent_utc for row in rows),
        )
        for conversation_id, rows in group_by(model.extract, "conversation_id").items()
    ]
    threads.sort(key=lambda thread: (-thread.messages, thread.conversation_id))
    return [Row(rank_no=rank, **thread) for rank, thread in enumerate(threads[:25], 1)]


def first_outreach_threads(model):
    columns = "message_id conversation_id time_sent_utc direction is_first_outreach"
    return [m.pick(f"{columns} first_outreach_utc") for m in model.openings]


def filter_funnel(model):
    stages = {
        "all": model.messages,
        "not_internal": [m for m in model.messages if m.direction != "internal"],
        "up_to_first_outreach": model.openings,
        "staff_senders": [m for m in model.openings if m.direction == "outbound"],
    }
    previous_count = len(model.messages)
    for stage_no, (stage, rows) in enumerate(stages.items(), 1):
        yield Row(
            stage_no=stage_no,
            stage=stage,
            messages=len(rows),
            conversations=count_distinct(rows, "conversation_id"),
            removed=previous_count - len(rows),
            step_retention_pct=pct(len(rows), previous_count),
            total_retention_pct=pct(len(rows), len(model.messages)),
        )
        previous_count = len(rows)


def outreach_per_conversation_check(model):
    outbound_counts = Counter(
        m.conversation_id for m in model.openings if m.direction == "outbound"
    )
    for message_count, n in Counter(outbound_counts.values()).items():
        yield Row(
            messages_per_conversation=message_count,
            conversations=n,
            share_pct=pct(n, len(outbound_counts)),
        )


def carrier_involved_emails(model):
    carrier_addresses = {
        e.address for e in model.address_book if e.partycode in model.carrier_codes
    }
    for m in model.openings:
        has_carrier_recipient = bool(
            carrier_addresses.intersection(m.external_recipients)
        )
        flags = {
            "by_address": has_carrier_recipient
            or m.external_sender in carrier_addresses,
            "by_match": m.carrier_code is not None,
            "to_carrier": has_carrier_recipient and m.direction == "outbound",
        }
        if any(flags.values()):
            yield m.pick("message_id conversation_id", **flags)


def customer_email_history(model):
    columns = "conversation_id conversation_row_num time_sent_utc direction loadnumbers"
    for code, _ in rank_by_frequency(
        code for m in model.enriched for code in m.partycodes
    )[:1]:
        conversation_ids = {
            m.conversation_id for m in model.enriched if code in m.partycodes
        }
        for m in model.enriched:
            if m.conversation_id in conversation_ids:
                matches_customer = code in m.partycodes
                yield m.pick(
                    "message_id",
                    partycode=code,
                    **m.pick(columns),
                    names_customer=matches_customer,
                )


def thread_transcripts(model):
    for thread in group_by(model.messages, "conversation_id").values():
        for m in thread:
            yield m.pick(
                "message_id conversation_id conversation_row_num",
                conversation_messages=len(thread),
                **m.pick("time_sent_utc direction sender"),
                recipients="; ".join(m.recipient),
                subject=(m.subject or "").replace("\n", ""),
                email_text_clean=text.flat_body(m.email_text),
            )

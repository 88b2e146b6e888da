"""Expected final state of the incremental tables and streams, computed from all events in one batch."""

from datetime import UTC, date, datetime, timedelta

from tests.brute_force import text
from tests.brute_force.model import month_of, status
from tests.brute_force.rows import (
    Row,
    count_distinct,
    distinct,
    group_by,
    rank_by_frequency,
)

HOUR = timedelta(hours=1)


def email_warehouse_upsert(model):
    min_timestamp = datetime.min.replace(tzinfo=UTC)
    columns = """message_id event_id conversation_id sender subject classification time_sent_utc
        time_received_utc"""
    for events in group_by(model.events, "message_id").values():
        latest_event = max(
            events,
            key=lambda event: (
                event.time_received_utc or min_timestamp,
                event.event_id,
            ),
        )
        first_received_at = min(
            distinct(event.time_received_utc for event in events), default=None
        )
        yield latest_event.pick(columns, first_received_utc=first_received_at)


def candidate_monthly_refresh(model):
    for carrier, contacts in group_by(model.contacts, "carrier_code").items():
        qualifying_runs = []
        for month in [date(2026, month_num, 1) for month_num in range(1, 6)]:
            addresses = [
                contact.address for contact in contacts if month_of(contact) <= month
            ]
            if len(addresses) >= 10 and 10 * rank_by_frequency(addresses)[0][
                1
            ] >= 7 * len(addresses):
                qualifying_runs.append(
                    (month, *rank_by_frequency(addresses)[0], len(addresses))
                )
        for month, address, top_count, total_count in qualifying_runs[-1:]:
            yield Row(
                carrier_code=carrier,
                status="active" if month.month == 5 else "removed",
                first_month=qualifying_runs[0][0],
                last_month=month,
                months_qualified=len(qualifying_runs),
                top_recipient_email=address,
                top_contacts=top_count,
                total_contacts=total_count,
            )


def carrier_feature_store(model):
    matched = [m.plus(month_start=month_of(m)) for m in model.enriched if m.match_count]
    for rows in group_by(matched, "carrier_code month_start").values():
        by_direction = group_by(rows, "direction")
        yield rows[0].pick(
            "carrier_code month_start",
            **{
                f"{d}_messages": len(by_direction[d])
                for d in ("outbound", "inbound", "internal")
            },
            first_outreaches=sum(m.is_first_outreach for m in rows),
            conversations=count_distinct(rows, "conversation_id"),
            loads=len({load for m in rows for load in m.loadnumbers}),
            recipient_addresses=len(
                {to for m in by_direction["outbound"] for to in m.external_recipients}
            ),
            last_sent_utc=max(m.time_sent_utc for m in rows),
        )


def stream_email_ingest(model):
    direction_by_event_id = {
        event.event_id: event.direction for event in model.accepted
    }
    for event in model.events:
        yield event.pick(
            "event_id message_id conversation_id",
            sent_date=event.time_sent_utc and event.time_sent_utc.date(),
            status=status(event),
            direction=direction_by_event_id.get(event.event_id),
        )


def stream_email_matching(model):
    return [
        Row(
            event_id=event.event_id,
            refnum=refnum,
            message_id=event.message_id,
            in_subject=refnum in event.extracted_ids_subject,
            in_body=refnum in event.extracted_ids_body,
            **model.lookup[refnum].pick("loadnumber partycode carrier_code"),
        )
        for event in map(model.match, model.accepted)
        for refnum in event.matched_refnums
    ]


def stream_first_outreach(model):
    outbound = [e for e in model.accepted if e.direction == "outbound"]
    outreaches = [
        event
        for event in outbound
        if text.extract_external_addresses(*event.recipients)
    ]
    for thread in group_by(outreaches, "conversation_id").values():
        first_outreach = min(
            thread, key=lambda event: (event.time_sent_utc, event.event_id)
        )
        yield first_outreach.pick(
            "conversation_id event_id message_id sender",
            first_outreach_utc=first_outreach.time_sent_utc,
            external_recipients=distinct(
                text.extract_external_addresses(*first_outreach.recipients)
            ),
        )


def stream_hourly_volume(model):
    def get_group_key(event):
        return (
            event.time_sent_utc.replace(minute=0, second=0, microsecond=0),
            event.direction,
        )

    for (hour, direction), events in group_by(model.accepted, get_group_key).items():
        delays = [
            e.time_received_utc - e.time_sent_utc for e in events if e.time_received_utc
        ]
        yield Row(
            hour_start=hour,
            direction=direction,
            notifications=len(events),
            messages=count_distinct(events, "message_id"),
            late_notifications=sum(delay > HOUR for delay in delays),
        )


def stream_unanswered_outreach(model):
    by_direction = group_by(model.accepted, "direction")
    replies = group_by(by_direction["inbound"], "conversation_id")
    max_event_time = max(
        (event.time_sent_utc for event in model.accepted), default=None
    )
    for (thread_id, _), events in group_by(
        by_direction["outbound"], "conversation_id message_id"
    ).items():
        sent_at = min(event.time_sent_utc for event in events)
        deadline = sent_at + 4 * HOUR
        if deadline <= max_event_time and not any(
            sent_at < e.time_sent_utc <= deadline for e in replies[thread_id]
        ):
            keys = "conversation_id message_id"
            yield events[0].pick(keys, time_sent_utc=sent_at, deadline_utc=deadline)


def stream_carrier_top_contact(model):
    contacts = {
        (event.carrier_code, event.message_id, address)
        for event in map(model.match, group_by(model.accepted, "direction")["outbound"])
        if event.match_count
        for address in text.extract_external_addresses(*event.recipients)
    }
    for carrier, carrier_contacts in group_by(
        contacts, lambda contact: contact[0]
    ).items():
        ranking = rank_by_frequency(address for _, _, address in carrier_contacts)
        address, top_count = ranking[0]
        yield Row(
            carrier_code=carrier,
            total_contacts=len(carrier_contacts),
            unique_recipients=len(ranking),
            top_recipient_email=address,
            top_contacts=top_count,
            is_candidate=len(carrier_contacts) >= 10
            and 10 * top_count >= 7 * len(carrier_contacts),
        )

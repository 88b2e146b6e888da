"""In-memory source tables and intermediate results shared by the reference implementations."""

from datetime import UTC, date, datetime
from functools import cached_property

import pyarrow.parquet as pq

from tests.brute_force import text
from tests.brute_force.rows import Row, distinct, group_by, nulls_last_key

START = date(2026, 1, 1)
END = date(2026, 5, 11)
RUN_DATE = date(2026, 5, 12)
HOLDOUT_START = datetime(2026, 4, 1, tzinfo=UTC)


def month_of(row):
    return row.time_sent_utc.date().replace(day=1)


def status(event):
    rejection_reasons = {
        "no_sent_time": event.time_sent_utc is None,
        "no_sender": event.sender is None,
        "automated": "noreply" in (event.sender or "").lower(),
        "other_topic": "tracking" not in (event.classification or "").lower(),
        "no_recipient": not distinct(event.recipients or []),
    }
    return next(
        (reason for reason, applies in rejection_reasons.items() if applies), "accepted"
    )


def direction(sender, recipients):
    if not text.is_internal(sender):
        return "inbound"
    return (
        "internal" if all(map(text.is_internal, distinct(recipients))) else "outbound"
    )


class ReferenceModel:
    def __init__(self, folder, min_messages=2):
        self.folder = folder
        self.min_messages = min_messages
        self._tables = {}

    def table(self, name):
        if name not in self._tables:
            rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            self._tables[name] = [Row(row) for row in rows]
        return self._tables[name]

    def live(self, name):
        return [row for row in self.table(name) if row.get("is_deleted", 0) == 0]

    @cached_property
    def with_single_messages(self):
        return ReferenceModel(self.folder, min_messages=1)

    @cached_property
    def events(self):
        return [
            duplicates[0]
            for duplicates in group_by(self.table("email_events"), "event_id").values()
        ]

    @cached_property
    def accepted(self):
        valid_events = [event for event in self.events if status(event) == "accepted"]
        return [
            event.plus(direction=direction(event.sender, event.recipients))
            for event in valid_events
        ]

    @cached_property
    def workdays(self):
        days = [
            d
            for d in self.table("dim_date")
            if date(2024, 1, 1) <= d.calendar_date < RUN_DATE
        ]
        return {
            month: sum(day.workdayflag == "TRUE" for day in month_days)
            for month, month_days in group_by(days, "monthstartdate").items()
        }

    @cached_property
    def extract(self):
        events = [e for e in self.accepted if START <= e.time_sent_utc.date() <= END]
        events = [
            event
            for thread in group_by(events, "conversation_id").values()
            if len({event.message_id for event in thread}) >= self.min_messages
            for event in thread
        ]
        month_by_date = {
            day.calendar_date: day.monthstartdate for day in self.table("dim_date")
        }
        rows = []
        duplicate_groups = group_by(
            events, lambda e: repr(e.plus(event_id=0, recipients=0, direction=0))
        )
        for duplicates in duplicate_groups.values():
            first = min(duplicates, key=lambda event: event.event_id)
            recipients = distinct(
                address for event in duplicates for address in event.recipients
            )
            month = month_by_date.get(first.time_sent_utc.date())
            row = first.pick(
                "event_id conversation_id message_id subject email_text sender",
                sender_domain=text.domain(first.sender),
                sender_is_org=int(text.is_internal(first.sender)),
                recipient=recipients,
                recipient_domain=distinct(map(text.domain, recipients)),
                recipient_is_org=distinct(
                    int(text.is_internal(to)) for to in recipients
                ),
                time_sent_utc=first.time_sent_utc,
                sent_date=first.time_sent_utc.date(),
                sent_hour=first.time_sent_utc.hour,
                **first.pick("time_received_utc mailboxes classification categories"),
                monthstartdate=month,
                workdays=self.workdays.get(month),
            )
            rows.append(row)
        return rows

    @cached_property
    def messages(self):
        deduplicated = [
            min(duplicates, key=lambda row: (row.time_sent_utc, row.event_id)).plus()
            for duplicates in group_by(self.extract, "message_id").values()
        ]
        for m in deduplicated:
            m["direction"] = direction(m.sender, m.recipient)
            senders = (
                text.extract_external_addresses(m.sender)
                if m.direction == "inbound"
                else []
            )
            m["external_sender"] = senders[0] if senders else None
            m["external_recipients"] = sorted(
                text.extract_external_addresses(*m.recipient)
            )
            has_external_domain = any(map(text.is_outside_domain, m.recipient_domain))
            m["is_outreach"] = m.direction == "outbound" and has_external_domain
        for thread in group_by(deduplicated, "conversation_id").values():
            thread.sort(key=lambda m: (m.time_sent_utc, m.message_id))
            first_outreach_at = min(
                (m.time_sent_utc for m in thread if m.is_outreach), default=None
            )
            for row_num, m in enumerate(thread, 1):
                m["conversation_row_num"] = row_num
                m["first_outreach_utc"] = first_outreach_at
                m["is_first_outreach"] = (
                    m.is_outreach and m.time_sent_utc == first_outreach_at
                )
        return deduplicated

    @cached_property
    def kinds(self):
        """Map each party code to its set of party type descriptions."""
        type_names = {
            row.partytypeid: row.type_description for row in self.table("party_type")
        }
        return {
            code: {type_names.get(party.partytypeid) for party in parties}
            for code, parties in group_by(self.table("party"), "partycode").items()
            if code is not None
        }

    @cached_property
    def carrier_codes(self):
        return {
            code
            for code, party_types in self.kinds.items()
            if "Carriers" in party_types
        }

    @cached_property
    def bookings(self):
        """Map each load number to its active (non-bounced) truckload carrier bookings."""
        active_bookings = [
            b
            for b in self.table("load_book")
            if b.bounced is False and b.truckload_flag and b.load_num is not None
        ]
        return group_by(
            [b for b in active_bookings if b.carrier_code in self.carrier_codes],
            "load_num",
        )

    @cached_property
    def references(self):
        orders = group_by(self.live("customer_order"), "customerordernumber")
        order_parties = group_by(self.live("order_party"), "customerorderid")
        parties = group_by(self.live("party"), "partynumber")
        references_by_entity = group_by(
            self.live("reference_number"), "entityid foreignid"
        )
        load_references = {
            (a.loadnumber, party.partycode, party.party_name, refnum)
            for a in self.live("activity")
            if None not in a.values() and a.createdatetime.date() >= START
            for order in orders[a.ordernumber]
            for order_party in order_parties[order.customerorderid]
            for party in parties[order_party.partynumber]
            if (party.partycode or "").startswith("C")
            for refnum in [str(a.loadnumber), str(a.ordernumber)]
            + [
                reference.ref_value
                for reference in references_by_entity[2, order_party.orderpartyid]
            ]
        }
        carrier_types = group_by(self.table("party_type"), "type_description")[
            "Carriers"
        ]
        parties_by_code_and_type = group_by(
            self.table("party"), "partycode partytypeid"
        )
        return [
            Row(
                loadnumber=load,
                partycode=code,
                partyname=name,
                refnum=refnum,
                carrier_code=booking.carrier_code,
                carrier_name=carrier.party_name,
            )
            for load, code, name, refnum in load_references
            if len({booking.carrier_code for booking in self.bookings[load]}) == 1
            for booking in self.bookings[load]
            for carrier_type in carrier_types
            for carrier in parties_by_code_and_type[
                booking.carrier_code, carrier_type.partytypeid
            ]
        ]

    @cached_property
    def by_refnum(self):
        return group_by(
            [r for r in self.references if r.refnum], lambda r: r.refnum.upper()
        )

    @cached_property
    def lookup(self):
        def sort_key(r):
            return (
                r.loadnumber,
                r.partycode,
                r.carrier_code,
                nulls_last_key(r.carrier_name),
            )

        return {
            refnum: max(rows, key=sort_key) for refnum, rows in self.by_refnum.items()
        }

    def match(self, row, search_body=True):
        subject_ids = text.merged(text.extract_subject_identifiers(row.subject))
        body_ids = text.merged(
            text.extract_body_identifiers(text.flat_body(row.email_text))
        )[:20]
        body_ids = body_ids if search_body else []
        matched_refnums = distinct(
            x for x in subject_ids + body_ids if x in self.lookup
        )
        matches = [self.lookup[refnum] for refnum in matched_refnums]
        sources = {(1, 1): "both", (1, 0): "subject", (0, 1): "body", (0, 0): None}
        return row.plus(
            extracted_ids_subject=subject_ids,
            extracted_ids_body=body_ids,
            extracted_identifiers=distinct(subject_ids + body_ids),
            matched_refnums=matched_refnums,
            loadnumbers=distinct(str(ref.loadnumber) for ref in matches),
            partycodes=distinct(ref.partycode for ref in matches),
            carrier_codes=distinct(ref.carrier_code for ref in matches),
            carrier_names=distinct(ref.carrier_name for ref in matches),
            carrier_code=matches[0].carrier_code if matches else None,
            carrier_name=matches[0].carrier_name if matches else None,
            match_count=len(matches),
            match_source=sources[
                tuple(
                    bool({*ids} & {*matched_refnums}) for ids in (subject_ids, body_ids)
                )
            ],
        )

    @cached_property
    def enriched(self):
        """Return all messages with match results and `*_final` columns from their conversation's first match."""
        rows = [self.match(message) for message in self.messages]
        for thread in group_by(rows, "conversation_id").values():
            matched = [m for m in thread if m.match_count]
            first_match = min(matched, key=lambda m: m.conversation_row_num, default={})
            for m in thread:
                m["donor_message_id"] = first_match.get("message_id")
                for column in (
                    "loadnumbers",
                    "partycodes",
                    "carrier_code",
                    "carrier_name",
                ):
                    m[f"{column}_final"] = first_match.get(column)
        return rows

    @cached_property
    def openings(self):
        external_messages = [
            m
            for m in self.enriched
            if m.first_outreach_utc and m.direction != "internal"
        ]
        return [m for m in external_messages if m.time_sent_utc <= m.first_outreach_utc]

    @cached_property
    def attributed(self):
        reference_by_load = {
            str(load): min(
                rows, key=lambda r: (r.partycode, nulls_last_key(r.carrier_name))
            )
            for load, rows in group_by(self.references, "loadnumber").items()
        }
        rows = []
        for thread in group_by(self.enriched, "conversation_id").values():
            for load in distinct(load for m in thread for load in m.loadnumbers) or [
                None
            ]:
                reference = reference_by_load.get(load, {})
                rows += [
                    m.plus(
                        loadnumber_final=load,
                        partycode_final=reference.get("partycode"),
                        carrier_code_final=reference.get("carrier_code"),
                        carrier_name_final=reference.get("carrier_name"),
                        is_own_load=load in m.loadnumbers,
                    )
                    for m in thread
                    if not m.carrier_codes or reference.carrier_code in m.carrier_codes
                ]
        return rows

    @cached_property
    def contacts(self):
        return [
            m.plus(address=address)
            for m in self.enriched
            if m.is_first_outreach and m.carrier_code is not None
            for address in distinct(m.external_recipients)
        ]

    @cached_property
    def address_book(self):
        return [
            Row(
                address=entry.email_address.strip(" ").lower(),
                partycode=entry.partycode,
            )
            for entry in self.table("party_contact")
            if None not in entry.values()
        ]

    @cached_property
    def roles(self):
        roles = {}
        for address, entries in group_by(self.address_book, "address").items():
            party_types = {
                name
                for entry in entries
                for name in self.kinds.get(entry.partycode, ())
            }
            if ("Carriers" in party_types) != ("Customers" in party_types):
                roles[address] = "carrier" if "Carriers" in party_types else "customer"
        return roles

    @cached_property
    def workers(self):
        regions = {b.branchcode: b.rollupbranchname for b in self.table("dim_branch")}
        return [
            w.plus(
                rollupbranchname=regions[w.branchcode],
                mailbox=w.seven_letter
                + w.email_address[max(w.email_address.find("@"), 0) :],
            )
            for w in sorted(self.table("worker"), key=lambda w: w.worker_id)
            if w.email_address is not None and w.branchcode in regions
        ]

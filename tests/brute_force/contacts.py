"""Contact profiles, automation candidates, routing and replies."""

import math
from datetime import timedelta
from fractions import Fraction
from itertools import product
from statistics import median

from tests.brute_force.model import END, HOLDOUT_START, month_of
from tests.brute_force.rows import (
    Row,
    count_distinct,
    distinct,
    group_by,
    mean,
    pct,
    rank_by_frequency,
)

CARRIER_COLUMNS = "carrier_code carrier_name"
SECOND = timedelta(seconds=1)


def _build_profiles(messages, keys, role="recipient"):
    for rows in group_by(
        [m for m in messages if m.carrier_code is not None], keys
    ).values():
        if role == "sender":
            addresses = [m.external_sender for m in rows if m.external_sender]
        else:
            addresses = [
                to
                for m in rows
                if m.direction == "outbound"
                for to in m.external_recipients
            ]
        basis_points = [
            Fraction(10_000 * n, len(addresses))
            for _, n in rank_by_frequency(addresses)
        ]
        if percentages := [
            math.floor(bps + Fraction(1, 2)) / 100 for bps in basis_points
        ]:
            metrics = {
                f"{role}s": [address for address, _ in rank_by_frequency(addresses)],
                f"{role}_percentages": percentages,
                "total_emails": len(addresses),
                f"unique_{role}s": len(percentages),
                f"top_{role}_pct": percentages[0],
            }
            yield rows[0].pick(keys, **metrics)


def _select_candidates(profiles, keys):
    return [
        p.pick(
            keys,
            top_recipient_email=p.recipients[0],
            **p.pick("top_recipient_pct total_emails"),
            automation_confidence_score=p.top_recipient_pct
            * min(p.total_emails / 100, 1),
            unique_recipients=p.unique_recipients,
        )
        for p in profiles
        if p.total_emails >= 10 and p.top_recipient_pct >= 70
    ]


def _with_customer_set(model):
    for m in model.enriched:
        yield m.plus(partycode=",".join(m.partycodes_final or []) or "NO_PARTYCODE")


def _top_address(contacts):
    return rank_by_frequency(contact.address for contact in contacts)[0]


def _later_outreaches(contacts):
    return {
        c.message_id: c.external_recipients
        for c in contacts
        if c.time_sent_utc >= HOLDOUT_START
    }


def _median(values):
    return float(median(values)) if values else None


def carrier_recipient_analysis(model):
    return _build_profiles(model.enriched, CARRIER_COLUMNS)


def carrier_sender_analysis(model):
    return _build_profiles(model.enriched, CARRIER_COLUMNS, "sender")


def customer_set_recipient_analysis(model):
    return _build_profiles(_with_customer_set(model), f"{CARRIER_COLUMNS} partycode")


def customer_set_sender_analysis(model):
    return _build_profiles(
        _with_customer_set(model), f"{CARRIER_COLUMNS} partycode", "sender"
    )


def first_outreach_carrier_analysis(model):
    rows = [
        row.plus(
            carrier_code=row.carrier_code_final, carrier_name=row.carrier_name_final
        )
        for row in model.attributed
        if row.is_first_outreach
    ]
    return list(_build_profiles(rows, CARRIER_COLUMNS))


def carrier_customer_recipient_analysis(model):
    customer_names = {
        code: min(distinct(row.partyname for row in rows), default=None)
        for code, rows in group_by(model.references, "partycode").items()
    }
    rows = [
        m.plus(partycode=code, partyname=customer_names[code])
        for m in model.enriched
        if m.is_first_outreach
        for code in m.partycodes_final or []
    ]
    profiles = _build_profiles(rows, f"{CARRIER_COLUMNS} partycode partyname")
    return [
        profile.plus(top_recipient_email=profile.recipients[0]) for profile in profiles
    ]


def carrier_automation_candidates(model):
    return _select_candidates(first_outreach_carrier_analysis(model), CARRIER_COLUMNS)


def carrier_customer_automation_candidates(model):
    return _select_candidates(
        carrier_customer_recipient_analysis(model), f"{CARRIER_COLUMNS} partycode"
    )


def candidate_summary(model):
    for level, profiles in (
        ("carrier", first_outreach_carrier_analysis(model)),
        ("carrier_customer", carrier_customer_recipient_analysis(model)),
    ):
        candidates = _select_candidates(profiles, CARRIER_COLUMNS)
        yield Row(
            analysis_level=level,
            profiles=len(profiles),
            profile_emails=sum(p.total_emails for p in profiles),
            candidates=len(candidates),
            coverage_pct=pct(len(candidates), len(profiles)),
            avg_total_emails=mean(c.total_emails for c in candidates),
            avg_top_pct=mean(c.top_recipient_pct for c in candidates),
            avg_score=mean(c.automation_confidence_score for c in candidates),
            median_unique_recipients=_median([c.unique_recipients for c in candidates]),
        )


def _most_concentrated(profiles, role):
    columns = f"carrier_rank {role}_rank carrier_code total_emails {role}_email {role}_pct".split()
    ranked = sorted(
        profiles, key=lambda p: (-p[f"top_{role}_pct"], -p.total_emails, p.carrier_code)
    )
    for carrier_rank, p in enumerate(ranked[:20], 1):
        for contact_rank, entry in enumerate(
            zip(p[f"{role}s"][:10], p[f"{role}_percentages"]), 1
        ):
            yield Row(
                zip(
                    columns,
                    (
                        carrier_rank,
                        contact_rank,
                        p.carrier_code,
                        p.total_emails,
                        *entry,
                    ),
                )
            )


def top_carrier_contacts(model):
    return _most_concentrated(carrier_recipient_analysis(model), "recipient")


def top_carrier_senders(model):
    return _most_concentrated(carrier_sender_analysis(model), "sender")


def high_concentration_pairs(model):
    columns = f"{CARRIER_COLUMNS} partycode top_recipient_email top_recipient_pct total_emails"
    pairs = carrier_customer_recipient_analysis(model)
    return [pair.pick(columns) for pair in pairs if pair.top_recipient_pct >= 80]


def concentration_bands(model):
    profiles = carrier_customer_recipient_analysis(model)
    bands = {"dedicated": (80, 101), "primary_backup": (40, 80), "shared_pool": (0, 40)}
    for band, (low, high) in bands.items():
        pairs = [p for p in profiles if low <= p.top_recipient_pct < high]
        yield Row(
            band=band,
            pairs=len(pairs),
            carriers=count_distinct(pairs, "carrier_code"),
            total_emails=sum(p.total_emails for p in pairs),
            avg_total_emails=mean(p.total_emails for p in pairs),
        )


def automation_tiers(model):
    for p in first_outreach_carrier_analysis(model):
        tiers = {
            "high": p.top_recipient_pct > 80 and p.total_emails >= 20,
            "medium": p.top_recipient_pct >= 70 and p.total_emails >= 10,
            "low": p.top_recipient_pct < 70,
            "too_few": True,
        }
        primary, secondary, tertiary, *_ = p.recipients + [None, None]
        yield p.pick(
            "carrier_code",
            tier=next(tier for tier, applies in tiers.items() if applies),
            **p.pick("total_emails top_recipient_pct"),
            primary_email=primary,
            secondary_email=secondary,
            tertiary_email=tertiary,
            top_three_pct=sum(p.recipient_percentages[:3]),
        )


def threshold_sweep(model):
    profiles = first_outreach_carrier_analysis(model)
    for min_total, min_top_pct in product((5, 10, 20), (70, 80)):
        candidates = [
            p
            for p in profiles
            if p.total_emails >= min_total and p.top_recipient_pct >= min_top_pct
        ]
        covered_emails = sum(p.total_emails for p in candidates)
        yield Row(
            min_total=min_total,
            min_top_pct=min_top_pct,
            candidates=len(candidates),
            covered_emails=covered_emails,
            carrier_coverage_pct=pct(len(candidates), len(profiles)),
            email_coverage_pct=pct(
                covered_emails, sum(p.total_emails for p in profiles)
            ),
        )


def customer_dedicated_contacts(model):
    carrier_profiles = {
        p.carrier_code: p for p in first_outreach_carrier_analysis(model)
    }
    candidate_codes = {c.carrier_code for c in carrier_automation_candidates(model)}
    for pair in carrier_customer_automation_candidates(model):
        carrier = carrier_profiles.get(pair.carrier_code)
        yield pair.pick(
            "carrier_code partycode",
            pair_email=pair.top_recipient_email,
            pair_pct=pair.top_recipient_pct,
            carrier_email=carrier and carrier.recipients[0],
            carrier_pct=carrier and carrier.top_recipient_pct,
            is_dedicated=bool(carrier)
            and carrier.recipients[0] != pair.top_recipient_email,
            carrier_is_candidate=pair.carrier_code in candidate_codes,
        )


def recency_weighted_contacts(model):
    def sum_decayed_weights(contacts):
        return sum(0.5 ** ((END - contact.sent_date).days / 30) for contact in contacts)

    for carrier, carrier_contacts in group_by(model.contacts, "carrier_code").items():
        total_weight = sum_decayed_weights(carrier_contacts)
        for address, contacts in group_by(carrier_contacts, "address").items():
            yield Row(
                carrier_code=carrier,
                recipient_email=address,
                contacts=len(contacts),
                weight=sum_decayed_weights(contacts),
                last_contact_date=max(contact.sent_date for contact in contacts),
                weighted_pct=pct(sum_decayed_weights(contacts), total_weight),
                recency_score=pct(sum_decayed_weights(contacts), total_weight)
                * min(total_weight / 100, 1),
            )


def monthly_contact_stability(model):
    for carrier, carrier_contacts in group_by(model.contacts, "carrier_code").items():
        previous_address = None
        for month, contacts in sorted(group_by(carrier_contacts, month_of).items()):
            address, top_count = _top_address(contacts)
            yield Row(
                carrier_code=carrier,
                month_start=month,
                contacts=len(contacts),
                top_recipient_email=address,
                top_pct=pct(top_count, len(contacts)),
                previous_top_email=previous_address,
                changed=previous_address not in (None, address),
            )
            previous_address = address


def equipment_specialist_contacts(model):
    for carrier, carrier_contacts in group_by(model.contacts, "carrier_code").items():
        equipment_contacts = [
            contact.plus(kind=equipment_type)
            for contact in carrier_contacts
            for equipment_type in distinct(
                booking.equipment_type
                for load in contact.loadnumbers
                for booking in model.bookings[int(load)]
                if booking.carrier_code == carrier
            )
        ]
        for equipment_type, contacts in group_by(equipment_contacts, "kind").items():
            address, top_count = _top_address(contacts)
            yield Row(
                carrier_code=carrier,
                equipment_type=equipment_type,
                contacts=len(contacts),
                top_recipient_email=address,
                top_pct=pct(top_count, len(contacts)),
                is_specialist=address != _top_address(carrier_contacts)[0],
            )


def outreach_time_patterns(model):
    first_outreaches = [
        m for m in model.enriched if m.is_first_outreach and m.carrier_code is not None
    ]
    for carrier, rows in group_by(first_outreaches, "carrier_code").items():
        time_buckets = rank_by_frequency(
            (m.sent_date.isoweekday(), m.sent_hour) for m in rows
        )
        for rank, ((weekday, hour), n) in enumerate(time_buckets):
            yield Row(
                carrier_code=carrier,
                weekday_no=weekday,
                sent_hour=hour,
                outreaches=n,
                share_pct=pct(n, len(rows)),
                is_peak=rank == 0,
            )


def routing_backtest(model, min_total=10, min_top_pct=70):
    for carrier, contacts in group_by(model.contacts, "carrier_code").items():
        history = [
            contact for contact in contacts if contact.time_sent_utc < HOLDOUT_START
        ]
        holdout = _later_outreaches(contacts)
        if len(history) >= min_total and 100 * _top_address(history)[
            1
        ] >= min_top_pct * len(history):
            routed_email = _top_address(history)[0]
            hits = sum(routed_email in recipients for recipients in holdout.values())
            yield Row(
                carrier_code=carrier,
                routed_email=routed_email,
                history_contacts=len(history),
                later_outreaches=len(holdout),
                hits=hits,
                accuracy_pct=pct(hits, len(holdout)),
            )


def threshold_backtest(model):
    for min_total, min_top_pct in product((5, 10, 20), (50, 70, 80, 90)):
        carriers = list(routing_backtest(model, min_total, min_top_pct))
        routed_count = sum(carrier.later_outreaches for carrier in carriers)
        yield Row(
            min_total=min_total,
            min_top_pct=min_top_pct,
            carriers=len(carriers),
            routed_outreaches=routed_count,
            coverage_pct=pct(routed_count, len(_later_outreaches(model.contacts))),
            accuracy_pct=pct(sum(carrier.hits for carrier in carriers), routed_count),
        )


def outreach_replies(model):
    model = model.with_single_messages
    by_thread_and_sender = group_by(model.messages, "conversation_id external_sender")
    for outreach in model.contacts:
        replies = [
            ((m.time_sent_utc - outreach.time_sent_utc), m.message_id)
            for m in by_thread_and_sender[outreach.conversation_id, outreach.address]
            if m.time_sent_utc > outreach.time_sent_utc
        ]
        delay, reply_id = min(replies, default=(None, None))
        yield outreach.pick(
            "message_id",
            recipient_email=outreach.address,
            **outreach.pick("conversation_id carrier_code time_sent_utc"),
            reply_message_id=reply_id,
            delay_seconds=delay // SECOND if replies else None,
        )


def contact_response_rates(model):
    outreaches = list(outreach_replies(model))
    outreaches += [row.plus(recipient_email="ALL") for row in outreaches]
    for rows in group_by(outreaches, "carrier_code recipient_email").values():
        delays = [row.delay_seconds for row in rows if row.delay_seconds is not None]
        yield rows[0].pick(
            "carrier_code recipient_email",
            outreaches=len(rows),
            replies=len(delays),
            response_rate_pct=pct(len(delays), len(rows)),
            avg_delay_seconds=mean(delays),
            median_delay_seconds=_median(delays),
        )


def fallback_contact_outcomes(model):
    attempts = []
    for thread in group_by(
        model.with_single_messages.enriched, "conversation_id"
    ).values():
        by_direction = group_by(thread, "direction")
        requests = [
            m.plus(to=to)
            for m in by_direction["outbound"]
            for to in m.external_recipients
        ]
        requests = [m for m in requests if model.roles.get(m.to) != "customer"]
        replies = [m for m in thread if m.external_sender]
        replies = [
            m for m in replies if model.roles.get(m.external_sender) != "customer"
        ]
        first_outreach_at = min(
            (m.time_sent_utc for m in requests if m.is_outreach), default=None
        )
        first_outreaches = [
            m
            for m in requests
            if m.is_outreach and m.time_sent_utc == first_outreach_at
        ]
        for carrier in distinct(m.carrier_code for m in first_outreaches)[:1]:
            for address, rows in group_by(requests, "to").items():
                contacted_at = min(m.time_sent_utc for m in rows)
                has_prior_reply = any(
                    first_outreach_at < m.time_sent_utc <= contacted_at for m in replies
                )
                contact_replied = address in {
                    m.external_sender for m in thread if m.time_sent_utc > contacted_at
                }
                if contacted_at > first_outreach_at and not has_prior_reply:
                    attempts.append(
                        Row(
                            carrier_code=carrier,
                            fallback_email=address,
                            heard=contact_replied,
                        )
                    )
    for rows in group_by(attempts, "carrier_code fallback_email").values():
        reply_count = sum(row.heard for row in rows)
        yield rows[0].pick(
            "carrier_code fallback_email",
            attempts=len(rows),
            replies=reply_count,
            success_pct=pct(reply_count, len(rows)),
        )


def customer_request_handoffs(model):
    messages = model.with_single_messages.enriched
    handoffs = [
        m.plus(load=load)
        for m in messages
        if m.is_outreach and "carrier" in map(model.roles.get, m.external_recipients)
        for load in m.loadnumbers
    ]
    handoffs = group_by(handoffs, "load")
    first_messages = [m for m in messages if m.conversation_row_num == 1]
    for request in [
        m for m in first_messages if model.roles.get(m.external_sender) == "customer"
    ]:
        for load in request.loadnumbers:
            handoffs_in_window = [
                (delay, m.message_id, m.conversation_id == request.conversation_id)
                for m in handoffs[load]
                if timedelta(0)
                <= (delay := m.time_sent_utc - request.time_sent_utc)
                <= timedelta(1)
            ]
            delay, handoff_id, same_conversation = min(
                handoffs_in_window, default=(None, None, None)
            )
            yield Row(
                request_message_id=request.message_id,
                loadnumber=load,
                handoff_message_id=handoff_id,
                delay_seconds=delay // SECOND if handoffs_in_window else None,
                same_conversation=same_conversation,
            )


def saved_enrichment_reanalysis(model):
    carrier_profiles = [
        p.plus(partycode="ALL") for p in first_outreach_carrier_analysis(model)
    ]
    for p in carrier_customer_recipient_analysis(model) + carrier_profiles:
        if p.total_emails >= 5 and p.top_recipient_pct >= 80:
            yield p.pick(
                "carrier_code partycode carrier_name",
                top_recipient_email=p.recipients[0],
                **p.pick("top_recipient_pct total_emails unique_recipients"),
                automation_confidence_score=p.top_recipient_pct
                * min(p.total_emails / 100, 1),
            )


def tracking_request_routing(model):
    def build_route(name, addresses=(), score=None):
        return {
            "route": name,
            "addresses": list(addresses),
            "automation_confidence_score": score,
        }

    def build_automated_route(name, candidate):
        return build_route(
            name, [candidate.top_recipient_email], candidate.automation_confidence_score
        )

    routes = {None: build_route("no_load")}
    for p in first_outreach_carrier_analysis(model):
        routes[p.carrier_code] = build_route("manual", p.recipients[:3])
    for c in carrier_automation_candidates(model):
        routes[c.carrier_code] = build_automated_route("carrier", c)
    for c in carrier_customer_automation_candidates(model):
        routes[c.carrier_code, c.partycode] = build_automated_route(
            "carrier_customer", c
        )

    references_by_load = group_by(model.references, lambda row: str(row.loadnumber))
    for m in model.with_single_messages.enriched:
        if (
            m.conversation_row_num == 1
            and model.roles.get(m.external_sender) == "customer"
        ):
            for load in m.loadnumbers or [None]:
                party_pairs = [
                    (row.partycode, row.carrier_code)
                    for row in references_by_load[load]
                ]
                customer, carrier = min(party_pairs, default=(None, None))
                yield Row(
                    request_message_id=m.message_id,
                    loadnumber=load,
                    partycode=customer,
                    carrier_code=carrier,
                    **routes.get((carrier, customer))
                    or routes.get(carrier, build_route("no_contact")),
                )

"""Reference implementations of the domain, role and worker jobs, and clustering by shared load or address."""

from collections import Counter, defaultdict
from itertools import permutations

from tests.brute_force import text
from tests.brute_force.model import month_of
from tests.brute_force.rows import Row, components, count_distinct, distinct, group_by


def _external_domains(message):
    return {domain.strip().lower() for domain in message.recipient_domain} - {
        "",
        text.INTERNAL_DOMAIN,
    }


def carrier_recipient_domains(model):
    external_messages = [
        m
        for m in model.enriched
        if m.carrier_code is not None and m.direction != "internal"
    ]
    for carrier, rows in group_by(external_messages, "carrier_code").items():
        domains = distinct(domain for m in rows for domain in _external_domains(m))
        yield Row(
            carrier_code=carrier,
            messages=len(rows),
            domains=domains,
            domain_count=len(domains),
        )


def domain_overlap_by_sender_type(model):
    counts = Counter(
        (domain, m.direction) for m in model.messages for domain in _external_domains(m)
    )
    for domain in {domain for domain, direction in counts if direction != "internal"}:
        outbound_count = counts[domain, "outbound"]
        inbound_count = counts[domain, "inbound"]
        yield Row(
            domain_name=domain,
            outbound_messages=outbound_count,
            inbound_messages=inbound_count,
            in_both=outbound_count > 0 and inbound_count > 0,
        )


def cross_carrier_recipients(model):
    entries = [entry for entry in model.address_book if "@" in entry.address]
    carrier_by_domain = {
        domain: rows[0].partycode
        for domain, rows in group_by(
            entries, lambda entry: text.domain(entry.address)
        ).items()
        if count_distinct(rows, "partycode") == 1
        and rows[0].partycode in model.carrier_codes
    }
    cross_carrier_messages = [
        m.plus(domain_name=domain, owner_code=carrier_by_domain[domain])
        for m in model.enriched
        if m.direction == "outbound" and m.carrier_code is not None
        for domain in set(map(text.domain, m.external_recipients))
        if domain in carrier_by_domain
        and carrier_by_domain[domain] not in m.carrier_codes
    ]
    for rows in group_by(cross_carrier_messages, "carrier_code domain_name").values():
        yield rows[0].pick(
            "carrier_code domain_name owner_code",
            messages=len(rows),
            conversations=count_distinct(rows, "conversation_id"),
        )


def external_sender_roles(model):
    addresses_by_domain = group_by(
        [address for address in model.roles if "@" in address], text.domain
    )
    sender_counts = Counter(
        m.external_sender for m in model.messages if m.external_sender
    )
    for sender, n in sender_counts.items():
        domain_roles = {
            model.roles[address] for address in addresses_by_domain[text.domain(sender)]
        }
        if sender in model.roles:
            role, basis = model.roles[sender], "address"
        elif len(domain_roles) == 1:
            role, basis = domain_roles.pop(), "domain"
        else:
            role, basis = "unknown", "none"
        yield Row(sender_email=sender, sender_role=role, basis=basis, messages=n)


def mailbox_types(model):
    worker_mailboxes = {worker.mailbox for worker in model.workers}
    mailbox_messages = [
        event.pick("message_id", **mailbox)
        for event in model.events
        for mailbox in event.mailboxes or []
        if mailbox
        and mailbox["mailbox_id"] is not None
        and mailbox["mailbox_name"] is not None
    ]
    for name, rows in group_by(mailbox_messages, "mailbox_name").items():
        mailbox_type = "Individual" if name in worker_mailboxes else "Shared"
        yield Row(
            mailbox_name=name,
            mailbox_type=mailbox_type,
            messages=count_distinct(rows, "message_id"),
        )


def worker_email_attribution(model):
    workers = {worker.email_address: worker for worker in model.workers}
    active_mailboxes = {row.mailbox_name for row in mailbox_types(model)}
    for m in model.messages:
        sender = workers.get(m.sender, {})
        recipient_workers = [
            workers[address] for address in m.recipient if address in workers
        ]
        yield m.pick(
            "message_id",
            sender_seven_letter=sender.get("seven_letter"),
            **{
                col: sender.get(col)
                for col in ("job_category", "branchcode", "rollupbranchname")
            },
            recipient_seven_letters=distinct(
                worker.seven_letter for worker in recipient_workers
            ),
            sender_mailbox_type=(
                "Individual" if sender.get("mailbox") in active_mailboxes else "Shared"
            ),
        )


def branch_monthly_workload(model):
    branch_by_email = {
        worker.email_address: worker.branchcode for worker in model.workers
    }
    outbound = [
        m.plus(
            branchcode=branch_by_email.get(m.sender, "NO_BRANCH"),
            month_start=month_of(m),
        )
        for m in model.messages
        if m.direction == "outbound"
    ]
    for (_, month), rows in group_by(outbound, "branchcode month_start").items():
        workdays = model.workdays.get(month, 0)
        yield rows[0].pick(
            "branchcode month_start",
            messages=len(rows),
            first_outreaches=sum(m.is_first_outreach for m in rows),
            senders=len({m.sender.lower() for m in rows}),
            workdays=workdays,
            messages_per_workday=len(rows) / workdays if workdays else None,
        )


def shipment_case_clusters(model):
    loads_by_thread = {
        thread_id: {load for m in rows for load in m.loadnumbers}
        for thread_id, rows in group_by(model.enriched, "conversation_id").items()
    }
    for case in components(loads_by_thread):
        case_loads = set().union(*map(loads_by_thread.get, case))
        case_summary = {
            "case_id": min(case),
            "case_conversations": len(case),
            "case_loads": len(case_loads),
        }
        yield from (
            Row(conversation_id=thread_id, **case_summary) for thread_id in case
        )


def carrier_contact_families(model):
    entries_by_party = group_by(
        [entry for entry in model.address_book if entry.address], "partycode"
    )
    addresses = {
        code: {entry.address for entry in entries_by_party[code]}
        for code in model.carrier_codes
    }
    return [
        Row(carrier_code=code, family_id=min(component), family_size=len(component))
        for component in components(addresses)
        for code in component
    ]


def address_role_propagation(model):
    edge_weights = defaultdict(Counter)
    all_addresses = set()
    for thread in group_by(model.messages, "conversation_id").values():
        participants = distinct(
            a for m in thread for a in [m.external_sender, *m.external_recipients]
        )
        all_addresses.update(participants)
        for src, dst in permutations(participants, 2):
            edge_weights[src][dst] += 1
    initial_scores = {"carrier": 1.0, "customer": 0.0, None: 0.5}
    scores = {
        address: initial_scores[model.roles.get(address)] for address in all_addresses
    }
    for _ in range(10):
        scores |= {
            address: sum(scores[dst] * weight for dst, weight in neighbours.items())
            / neighbours.total()
            for address, neighbours in edge_weights.items()
            if address not in model.roles
        }
    return [
        Row(
            email_address=address,
            listed_role=model.roles.get(address),
            neighbours=len(edge_weights[address]),
            carrier_score=score,
        )
        for address, score in scores.items()
    ]

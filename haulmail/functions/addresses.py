"""Parsing of raw email addresses, which may have mixed case, extra whitespace or display names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    exists,
    forall,
    from_json,
    instr,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from haulmail.functions.expressions import let, empty_string_array, sorted_distinct
from haulmail.functions.text import strip_whitespace

# Matches an email address in free text.
ADDRESS_PATTERN = r"(?U)\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"

INBOUND = "inbound"
OUTBOUND = "outbound"
INTERNAL = "internal"


def domain_of(address: Column) -> Column:
    """Return the unnormalized text after the first '@', or the whole string if there is no '@'."""
    return substr(address, instr(address, "@") + 1)


def is_internal(address: Column, own_domain: str) -> Column:
    """Check whether the address's domain equals the broker's domain, ignoring case."""
    return lower(domain_of(address)) == own_domain.lower()


def direction(sender: Column, recipients: Column, own_domain: str) -> Column:
    """Classify an email as 'inbound' (external sender), 'internal' (staff only) or 'outbound'."""
    all_internal = forall(
        recipients, lambda addr: addr.isNull() | is_internal(addr, own_domain)
    )
    return (
        when(~is_internal(sender, own_domain), INBOUND)
        .when(all_internal, INTERNAL)
        .otherwise(OUTBOUND)
    )


def extract_external_addresses(text: Column, own_domain: str) -> Column:
    """Extract lowercased external addresses in order of appearance, keeping duplicates."""
    matches = transform(
        regexp_extract_all(text, lit(ADDRESS_PATTERN), 0), lambda x: lower(x)
    )
    return F.filter(
        matches, lambda address: ~address.endswith(f"@{own_domain.lower()}")
    )


def external_recipients(recipients: Column, own_domain: str) -> Column:
    """Return all external addresses in a recipient array, sorted and with duplicates kept."""
    return sort_array(
        extract_external_addresses(concat_ws(" ", recipients), own_domain)
    )


def extract_external_domains(recipients: Column, own_domain: str) -> Column:
    """Return the distinct external recipient domains, trimmed, lowercased and sorted."""
    domains = transform(recipients, lambda addr: _normalize_domain(domain_of(addr)))
    return sorted_distinct(
        F.filter(domains, lambda domain: ~domain.isin("", own_domain.lower()))
    )


def has_recipient(recipients: Column) -> Column:
    """Check whether the array has a non-null recipient. Never returns null."""
    return recipients.isNotNull() & exists(recipients, lambda addr: addr.isNotNull())


def has_external_recipient(recipients: Column, own_domain: str) -> Column:
    """Check whether any recipient's normalized domain is external. Never returns null."""
    domains = transform(recipients, lambda addr: domain_of(addr))
    has_external = exists(
        domains,
        lambda domain: (domain != "")
        & (_normalize_domain(domain) != own_domain.lower()),
    )
    return coalesce(has_external, lit(False))


def parse_address_list(text: Column, single_quotes: bool = False) -> Column:
    """Parse a recipient list that was serialized to a string on export.

    A JSON array yields its non-null elements, any other string a single-element array, and null an
    empty array. With `single_quotes`, Python-style list literals are also parsed as arrays.
    """
    options = {"allowSingleQuotes": str(single_quotes).lower()}
    # Spark's parser ignores anything after the first JSON value. Append an empty array as a
    # sentinel, so the result has two elements only if the input is exactly one array.
    parsed = from_json(
        concat(lit("["), text, lit(",[]]")), "array<array<string>>", options
    )
    addresses = when(
        text.contains("["), let(parsed, lambda arr: when(size(arr) == 2, arr[0]))
    )
    return when(text.isNull(), empty_string_array()).otherwise(
        coalesce(array_compact(addresses), array(text))
    )


def _normalize_domain(domain: Column) -> Column:
    return lower(strip_whitespace(domain))

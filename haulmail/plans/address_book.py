"""Lookups for external addresses and their domains, derived from the broker's address book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lower, trim, when

from haulmail.functions.addresses import domain_of
from haulmail.operators.joins import lookup_join
from haulmail.plans.shipments import CARRIERS, CUSTOMERS, carriers, typed_parties
from haulmail.sources.warehouse import Warehouse

CARRIER_ROLE = "carrier"
CUSTOMER_ROLE = "customer"


def entries(tables: Warehouse) -> DataFrame:
    """Return ``(address, partycode)`` for entries that have both values, keeping duplicates.

    Addresses are trimmed and lowercased.
    """
    normalized = tables["party_contact"].select(
        lower(trim("email_address")).alias("address"), "partycode"
    )
    return normalized.where("address != '' AND partycode IS NOT NULL")


def carrier_entries(tables: Warehouse) -> DataFrame:
    """Return ``(address, carrier_code)`` for carrier entries, keeping duplicates."""
    contacts = entries(tables).withColumnRenamed("partycode", "carrier_code")
    return lookup_join(
        contacts, carriers(tables).select("carrier_code"), ["carrier_code"], "inner"
    )


def listed_roles(tables: Warehouse) -> DataFrame:
    """Return ``(address, listed_role)`` for addresses of carriers or customers, but not both."""
    party_type = col("type_description")
    role = when(party_type == CARRIERS, CARRIER_ROLE).when(
        party_type == CUSTOMERS, CUSTOMER_ROLE
    )
    party_roles = (
        typed_parties(tables).select("partycode", role.alias("listed_role")).distinct()
    )
    address_roles = lookup_join(entries(tables), party_roles, ["partycode"], "inner")
    return _unambiguous_value_per_key(address_roles, "address", "listed_role")


def listed_addresses(tables: Warehouse, role: str) -> DataFrame:
    """Return each ``address`` that has the given `role` in `listed_roles`."""
    return listed_roles(tables).where(col("listed_role") == role).select("address")


def domain_roles(roles: DataFrame) -> DataFrame:
    """Return ``(domain_name, domain_role)`` for domains with a single role in `listed_roles`."""
    unambiguous_roles = _unambiguous_value_per_key(
        _with_domain(roles), "domain_name", "listed_role"
    )
    return unambiguous_roles.withColumnRenamed("listed_role", "domain_role")


def carrier_domains(tables: Warehouse) -> DataFrame:
    """Return ``(domain_name, owner_code)`` for domains listed for one carrier and no other party.

    Domains shared by several companies, such as email providers, are excluded.
    """
    domain_owners = _unambiguous_value_per_key(
        _with_domain(entries(tables)), "domain_name", "partycode"
    )
    carrier_codes = carriers(tables).selectExpr("carrier_code AS owner_code")
    return lookup_join(
        domain_owners.toDF("domain_name", "owner_code"),
        carrier_codes,
        ["owner_code"],
        "inner",
    )


def _with_domain(rows: DataFrame) -> DataFrame:
    address = col("address")
    return rows.where(address.contains("@")).withColumn(
        "domain_name", domain_of(address)
    )


def _unambiguous_value_per_key(rows: DataFrame, key: str, value_col: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg(
            when(F.min(value_col) == F.max(value_col), F.min(value_col)).alias(
                value_col
            )
        )
        .where(isnotnull(value_col))
    )

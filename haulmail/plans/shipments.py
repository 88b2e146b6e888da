"""Map shipment reference numbers to loads, customers and carriers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, upper, when

from haulmail.functions.times import utc_day_start
from haulmail.operators.joins import lookup_join
from haulmail.operators.ordering import last_per_key
from haulmail.sources.warehouse import Warehouse

# Codes used in the shipment tables: party types, the customer code prefix, and the entity type
# that customer reference numbers are attached to.
CARRIERS, CUSTOMERS = "Carriers", "Customers"
CUSTOMER_CODE_PREFIX = "C"
ORDER_PARTY_ENTITY = 2


def live(table: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows from a replica, along with rows where ``is_deleted`` is null."""
    return table.where("is_deleted = 0").drop("is_deleted")


def typed_parties(tables: Warehouse) -> DataFrame:
    """Return parties that have a code, including deleted ones, with their ``type_description``."""
    return (
        tables["party"]
        .where("partycode IS NOT NULL")
        .join(tables["party_type"], "partytypeid")
    )


def carrier_records(tables: Warehouse) -> DataFrame:
    """Return ``(carrier_code, carrier_name)`` for every carrier record. Codes are not unique."""
    records = typed_parties(tables).where(col("type_description") == CARRIERS)
    return records.selectExpr("partycode AS carrier_code", "party_name AS carrier_name")


def carriers(tables: Warehouse) -> DataFrame:
    """Deduplicate carrier records to one row per ``carrier_code``.

    With each code's names sorted ascending, nulls last, ``carrier_name`` is the last value and
    ``first_carrier_name`` is the first.
    """
    has_no_null_names = count("carrier_name") == count("*")
    return (
        carrier_records(tables)
        .groupBy("carrier_code")
        .agg(
            when(has_no_null_names, F.max("carrier_name")).alias("carrier_name"),
            F.min("carrier_name").alias("first_carrier_name"),
        )
    )


def active_bookings(tables: Warehouse) -> DataFrame:
    """Return truckload bookings that have a load number and were not bounced."""
    return (
        tables["load_book"]
        .where("load_num IS NOT NULL AND truckload_flag AND NOT bounced")
        .selectExpr("load_num AS loadnumber", "carrier_code", "equipment_type")
    )


def carrier_bookings(tables: Warehouse) -> DataFrame:
    """Inner join active bookings to `carriers` on ``carrier_code``."""
    return lookup_join(
        active_bookings(tables), carriers(tables), ["carrier_code"], "inner"
    )


def single_carrier_loads(tables: Warehouse) -> DataFrame:
    """Return one row per load that has exactly one actively booked carrier, with that carrier."""
    return (
        carrier_bookings(tables)
        .groupBy("loadnumber")
        .agg(
            F.min("carrier_code").alias("carrier_code"),
            F.max("carrier_code").alias("greatest_code"),
            F.min("carrier_name").alias("carrier_name"),
            F.min("first_carrier_name").alias("first_carrier_name"),
        )
        .where("carrier_code = greatest_code")
        .drop("greatest_code")
    )


def load_links(tables: Warehouse, start_date: date) -> DataFrame:
    """Join single-carrier loads active since `start_date` to their orders and order customers."""
    load_orders = (
        live(tables["activity"])
        .where(col("createdatetime") >= utc_day_start(start_date))
        .select("loadnumber", "ordernumber")
        .distinct()
    )
    customers = live(tables["party"]).where(
        col("partycode").startswith(CUSTOMER_CODE_PREFIX)
    )
    order_customers = (
        live(tables["order_party"])
        .join(customers, "partynumber")
        .join(live(tables["customer_order"]), "customerorderid")
        .selectExpr(
            "customerordernumber AS ordernumber",
            "orderpartyid",
            "partycode",
            "party_name AS partyname",
        )
    )
    orders_with_carrier = load_orders.join(single_carrier_loads(tables), "loadnumber")
    return orders_with_carrier.join(order_customers, "ordernumber")


def load_references(tables: Warehouse, links: DataFrame) -> DataFrame:
    """Expand `load_links` to one row per ``refnum``: load, order and customer reference numbers.

    The output may contain duplicates, which is safe because downstream steps aggregate it.
    """
    customer_references = (
        live(tables["reference_number"])
        .where(col("entityid") == ORDER_PARTY_ENTITY)
        .selectExpr("foreignid AS orderpartyid", "ref_value")
    )
    # Add a placeholder row per order party for its load and order numbers. This allows an inner
    # join, where Spark can split skewed keys on either side.
    placeholders = live(tables["order_party"]).selectExpr(
        "orderpartyid", "true AS for_numbers"
    )
    refnums_expr = "if(for_numbers, array(string(loadnumber), string(ordernumber)), array(ref_value))"
    reference_sources = customer_references.unionByName(
        placeholders, allowMissingColumns=True
    )
    joined = links.join(reference_sources, "orderpartyid")
    return joined.selectExpr(*links.columns, f"explode({refnums_expr}) AS refnum")


def normalize_references(references: DataFrame) -> DataFrame:
    """Keep non-empty ``refnum`` values and uppercase them to match extracted email identifiers."""
    return references.where("refnum != ''").withColumn("refnum", upper("refnum"))


def resolve_refnums(references: DataFrame) -> DataFrame:
    """Pick one load, customer and carrier per ``refnum``, by highest (most recent) load number."""
    candidates = normalize_references(references).select(
        "refnum", "loadnumber", "partycode", "carrier_code", "carrier_name"
    )
    return last_per_key(candidates, ["refnum"], ["loadnumber", "partycode"])

"""Schema definitions and validation for the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

SCHEMAS = {
    "email_events": (
        "event_id bigint, conversation_id string, message_id string, subject string, "
        "email_text string, sender string, recipients array<string>, time_sent_utc timestamp, "
        "time_received_utc timestamp, "
        "mailboxes array<struct<mailbox_id:string,mailbox_name:string,mailbox_type:string>>, "
        "classification string, categories array<string>"
    ),
    "activity": "loadnumber bigint, ordernumber bigint, createdatetime timestamp, is_deleted int",
    "customer_order": "customerorderid bigint, customerordernumber bigint, is_deleted int",
    "order_party": (
        "orderpartyid bigint, customerorderid bigint, partynumber bigint, is_deleted int"
    ),
    "reference_number": "foreignid bigint, entityid int, ref_value string, is_deleted int",
    "load_book": (
        "load_num bigint, carrier_code string, bounced boolean, truckload_flag boolean, "
        "equipment_type string"
    ),
    "party": (
        "partynumber bigint, partycode string, party_name string, partytypeid bigint, "
        "is_deleted int"
    ),
    "party_contact": "email_address string, partycode string",
    "party_type": "partytypeid bigint, type_description string",
    "dim_date": "calendar_date date, monthstartdate date, workdayflag string",
    "dim_branch": "branchcode string, rollupbranchname string",
    "worker": (
        "worker_id bigint, seven_letter string, email_address string, branchcode string, "
        "job_category string"
    ),
}


def parse_schema(schema: StructType | str) -> StructType:
    """Parse a DDL string into a schema, or return a `StructType` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from any query plan."""
    null_array = lit(None).cast(ArrayType(parse_schema(schema)))
    return spark.range(0).select(inline(null_array)).limit(0)


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing from a table or has the wrong data type."""


def check_schema(table: DataFrame, table_name: str) -> None:
    """Validate `table` against its declared schema; raise `SchemaMismatchError` with all errors."""
    actual_types = {column.lower(): data_type for column, data_type in table.dtypes}
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table_name]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"table {table_name}: {'; '.join(errors)}")

"""Run Spark SQL files against the source tables."""

import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame

from haulmail.settings import Settings
from haulmail.sources.schemas import SCHEMAS
from haulmail.sources.warehouse import Warehouse

# Plain SQL versions of the two extracts, for analysts to copy and adapt.
_SQL_DIR = Path(__file__).parents[1] / "sql"
EMAIL_EXTRACT_SQL = _SQL_DIR / "staff_tracking_emails.sql"
REFERENCE_EXTRACT_SQL = _SQL_DIR / "load_references.sql"


def standard_parameters(settings: Settings) -> dict[str, object]:
    """Map settings to the named parameters used in the SQL files."""
    return {
        "startdate": settings.start_date,
        "enddate": settings.end_date,
        "rundate": settings.calendar_end,
        "calendarstart": settings.calendar_start,
        "owndomain": settings.own_domain,
    }


def run_sql_file(
    warehouse: Warehouse,
    sql_file: str | Path,
    parameters: Mapping[str, object] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Run a SQL file, registering each source table it references as a temporary view.

    Parameters appear as ``:name`` in the statement. Spark binds them as values, which prevents
    SQL injection.

    Raises:
        FileNotFoundError: If `sql_file` does not exist.
    """
    statement = Path(sql_file).read_text(encoding="utf-8")
    for name in SCHEMAS:
        if re.search(rf"\b{name}\b", statement, re.IGNORECASE):
            warehouse[name].createOrReplaceTempView(name)
    rows = warehouse.spark.sql(statement, args=dict(parameters or {}))
    return rows if limit is None else rows.limit(limit)

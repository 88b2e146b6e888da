"""Basic normalization of text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, replace


def remove_line_feeds(text: Column | str) -> Column:
    """Remove line feeds without inserting a separator. Null becomes ''."""
    return replace(coalesce(text, lit("")), lit("\n"))


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)

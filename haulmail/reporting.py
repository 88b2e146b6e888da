"""Run metrics, which jobs log to the ``haulmail`` logger."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation

log = logging.getLogger("haulmail")
log.addHandler(logging.NullHandler())


def log_metrics(title: str, /, level: int = logging.INFO, **figures: object) -> None:
    """Log named metrics on a single line.

    Handlers that export to a metrics system can read the raw values from the log record's
    ``title`` and ``figures`` attributes.
    """
    formatted_metrics = ", ".join(
        f"{name}={value:.2f}" if isinstance(value, float) else f"{name}={value}"
        for name, value in figures.items()
    )
    log.log(
        level,
        "%s: %s",
        title,
        formatted_metrics,
        extra={"title": title, "figures": figures},
    )


@contextmanager
def reported(rows: DataFrame, title: str, /, **figures: Column) -> Iterator[DataFrame]:
    """Yield `rows` to be written once, then log the metrics Spark observed during the write."""
    observation = Observation()
    yield rows.observe(
        observation, *[metric.alias(name) for name, metric in figures.items()]
    )
    log_metrics(title, **observation.get)

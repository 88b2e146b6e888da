"""Save and load enriched messages for reuse across Spark applications."""

from collections.abc import Callable
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulmail.plans.messages import THREAD_POSITION_COLUMNS
from haulmail.plans.stages import Stages
from haulmail.settings import DEFAULT_SETTINGS, Settings
from haulmail.sources.files import list_entry_names, exists
from haulmail.sources.flat_files import write_parquet
from haulmail.sources.warehouse import Warehouse

_SHIPMENT_FACTS = ("links", "lookup", "carriers")
# These settings only affect working day counts, not the enriched messages.
_CALENDAR_SETTINGS = ("run_date", "calendar_start")


class UnusableEnrichment(ValueError):
    """Raised when saved output is incomplete, has mismatched settings or lacks required data."""


def save_stages(stages: Stages, folder: str) -> DataFrame:
    """Write the enriched messages and shipment facts to a new folder, and return the messages.

    The settings are written last, so they also serve as the completion marker.
    """
    spark = stages.tables.spark
    if list_entry_names(spark, folder):
        raise FileExistsError(folder)
    messages = stages.write_in_threads(
        lambda df: write_parquet(df, f"{folder}/messages")
    )
    for name in _SHIPMENT_FACTS:
        write_parquet(getattr(stages, name), f"{folder}/{name}")
    setting_columns = [
        lit(value).alias(name)
        for name, value in _serialize_settings(stages.settings).items()
    ]
    writer = spark.range(0, 1, numPartitions=1).select(*setting_columns).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.json(f"{folder}/settings")
    return messages


class SavedEnrichment(Warehouse):
    """Data source for jobs that need only enriched messages, not source tables or email bodies.

    Raises:
        UnusableEnrichment: The output in `folder` is incomplete or has mismatched settings.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark)
        self.folder = folder
        if not exists(spark, f"{folder}/settings/_SUCCESS"):
            raise UnusableEnrichment(f"{folder} holds no finished result")
        saved_settings = spark.read.json(f"{folder}/settings").first().asDict()
        differences = [
            f"{name} was {saved_settings.get(name)}, not {value}"
            for name, value in _serialize_settings(settings).items()
            if saved_settings.get(name) != value
        ]
        if differences:
            raise UnusableEnrichment(
                f"{folder} has other settings: {'; '.join(differences)}"
            )
        self.shared[settings] = _SavedStages(self, settings, shared=True)

    def saved(self, name: str) -> DataFrame:
        """Read a table written by `save_stages`."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        return self._stored(name)

    def _declared(self, name: str) -> DataFrame:
        return self._stored(name)

    def _stored(self, name: str) -> DataFrame:
        raise UnusableEnrichment(
            f"this job or its settings need the source table {name}"
        )


class _SavedStages(Stages):
    tables: SavedEnrichment

    @cached_property
    def enriched_in_full(self) -> DataFrame:
        return self.tables.saved("messages").drop(*THREAD_POSITION_COLUMNS)

    def write_in_threads(self, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return write(self.enriched_in_threads())

    @property
    def messages(self) -> DataFrame:
        return self.enriched_in_full

    @cached_property
    def links(self) -> DataFrame:
        return self.tables.saved("links")

    @cached_property
    def lookup(self) -> DataFrame:
        return self.tables.saved("lookup")

    @cached_property
    def carriers(self) -> DataFrame:
        return self.tables.saved("carriers")


def _serialize_settings(settings: Settings) -> dict[str, str]:
    values = asdict(settings)
    return {
        name: str(value)
        for name, value in values.items()
        if name not in _CALENDAR_SETTINGS
    }

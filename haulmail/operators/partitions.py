"""Repartitioning to parallelize expensive per-row processing."""

from pyspark.sql import DataFrame

TEXT_PARTITIONS_SETTING = "spark.haulmail.textPartitions"


def repartition_texts(rows: DataFrame) -> DataFrame:
    """Repartition rows evenly before text processing, if configured in the session.

    By default text is processed in its input partitions. If the log has fewer input splits than
    there are cores, set ``spark.haulmail.textPartitions``, at the cost of one shuffle of the text.
    """
    num_partitions = rows.sparkSession.conf.get(TEXT_PARTITIONS_SETTING, None)
    return rows.repartition(int(num_partitions)) if num_partitions else rows

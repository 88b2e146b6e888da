"""Evaluation metrics for predicted probabilities on a holdout set."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import avg, col, count, count_if

from haulmail.reporting import log_metrics
from haulmail.sources.workspace import materialize


def evaluate_predictions(
    scored: DataFrame, title: str, actual: Column, probability_col: str
) -> DataFrame:
    """Materialize `scored` and log evaluation metrics for the rows where `actual` is not null.

    The area under the ROC curve is None unless both classes are present.
    """
    label = actual.cast("double")
    predicted = col(probability_col)
    observation = Observation()
    observed = scored.observe(
        observation,
        count("*").alias("rows"),
        count(actual).alias("labelled"),
        count_if(actual).alias("positives"),
        avg(((predicted >= 0.5) == actual).cast("int")).alias("accuracy"),
        avg((predicted - label) ** 2).alias("brier_score"),
    )
    scored = materialize(observed, "scores")
    metrics, auc = observation.get, None
    if 0 < metrics["positives"] < metrics["labelled"]:
        labelled = scored.where(actual.isNotNull()).select(
            predicted, label.alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            labelled
        )
    log_metrics(title, **metrics, area_under_roc=auc)
    return scored

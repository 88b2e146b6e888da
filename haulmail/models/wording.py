"""Text classifiers for email messages.

They are naive Bayes models over hashed tokens, which train in a single pass and have a fixed size
regardless of the vocabulary.
"""

from datetime import date

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lower, regexp_replace, split, when

from haulmail.functions.addresses import is_internal
from haulmail.functions.bodies import flatten_body, extract_passages
from haulmail.functions.times import utc_day_start
from haulmail.models.evaluation import evaluate_predictions
from haulmail.operators.aggregates import add_placeholder_rows
from haulmail.operators.joins import lookup_join
from haulmail.operators.ordering import first_per_key
from haulmail.operators.partitions import repartition_texts
from haulmail.plans.address_book import CARRIER_ROLE, listed_roles
from haulmail.plans.extract import is_about_tracking
from haulmail.plans.stages import Stages
from haulmail.settings import DEFAULT_SETTINGS, HOLDOUT_START, Settings
from haulmail.sources.warehouse import Source, open_source
from haulmail.sources.workspace import materialize, scratch_path

_HASHED_FEATURES = 2**15
_SMOOTHING = 0.1


def tracking_topic_classifier(
    spark: SparkSession,
    source: Source,
    holdout_start: date = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Predict which holdout messages are about tracking, to check or impute the upstream label."""
    events = open_source(spark, source)["email_events"]
    notifications = repartition_texts(events).select(
        "message_id",
        "event_id",
        "time_sent_utc",
        is_about_tracking().alias("is_tracking"),
        normalize_message_text(col("subject"), col("email_text")).alias("text"),
    )
    messages = first_per_key(notifications, ["message_id"], ["event_id"])
    label = col("is_tracking")
    scored = _train_and_score(messages, label, holdout_start, output).selectExpr(
        "message_id", "is_tracking", "probability AS tracking_probability"
    )
    return evaluate_predictions(
        scored, "topic classifier", label, "tracking_probability"
    )


def sender_role_classifier(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    holdout_start: date = HOLDOUT_START,
    output: str | None = None,
) -> DataFrame:
    """Predict how likely each inbound holdout message is from a carrier rather than a customer.

    The address book only supplies the labels, so the model can also score unlisted senders.
    """
    stages = Stages.open(spark, source, settings).without_recipients()
    is_external = ~is_internal(col("sender"), settings.own_domain)
    text = normalize_message_text(
        *(when(is_external, col(name)) for name in ("subject", "email_text"))
    )
    incoming = (
        stages.messages_with(text=text)
        .where("external_sender IS NOT NULL")
        .select("message_id", "external_sender", "time_sent_utc", "text")
    )
    roles = listed_roles(stages.tables).withColumnRenamed("address", "external_sender")
    messages = lookup_join(incoming, roles, ["external_sender"])
    label = col("listed_role") == CARRIER_ROLE
    scored = _train_and_score(messages, label, holdout_start, output).selectExpr(
        "message_id",
        "external_sender",
        "listed_role",
        "probability AS carrier_probability",
    )
    return evaluate_predictions(
        scored, "sender role classifier", label, "carrier_probability"
    )


def normalize_message_text(subject: Column, body: Column) -> Column:
    """Return a raw message's lowercased words, dropping numbers as mostly unique noise."""
    subject_words = regexp_replace(subject, r"\P{L}+", " ")
    body_words = extract_passages(flatten_body(body), r"\pL+(?: \pL+)*")
    return lower(concat_ws(" ", subject_words, body_words))


def train(examples: DataFrame, label: Column, path: str) -> None:
    """Fit a classifier on ``text`` (see `normalize_message_text`) and save it to a new `path`."""
    labelled = examples.where(label.isNotNull()).select(
        "text", label.cast("int").alias("label")
    )
    # Add one empty example per class so the model is valid even if a class is absent from the data.
    smoothed = add_placeholder_rows(
        labelled, [{"text": "", "label": 0}, {"text": "", "label": 1}]
    )
    NaiveBayes(smoothing=_SMOOTHING).fit(_with_features(smoothed)).save(path)


def score(messages: DataFrame, path: str) -> DataFrame:
    """Score ``text`` with the classifier saved at `path`, adding a ``probability`` column."""
    scored = NaiveBayesModel.load(path).transform(_with_features(messages))
    return scored.select(
        *messages.columns, vector_to_array("probability")[1].alias("probability")
    )


def _with_features(messages: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(messages.withColumn("words", split("text", " ")))


def _train_and_score(
    messages: DataFrame, label: Column, holdout_start: date, output: str | None
) -> DataFrame:
    path = output or scratch_path(messages.sparkSession, "model")
    is_holdout = col("time_sent_utc") >= utc_day_start(holdout_start)
    messages = materialize(messages, "texts")
    train(messages.where(~is_holdout), label, path)
    return score(messages.where(is_holdout), path)

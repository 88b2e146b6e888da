"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mask, encode.

Each stage takes the Spark session, the previous stage's output and the source table directory. All
stages except the last preserve the input columns. Decisions are based on ``doc_id`` and the full,
untruncated ``text``; additional columns may be nullable and have any name. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from haulmail.llm.decontamination import decontaminate
from haulmail.llm.jaccard_join import drop_near_duplicates
from haulmail.llm.pieces import PieceModel, encode_pieces
from haulmail.llm.pii import redact, train_tagger
from haulmail.llm.pii_examples import generate_synthetic_examples
from haulmail.llm.quality import filter_by_score, train_quality_model
from haulmail.llm.queries import PIECE_MODEL_FILE, read_table, get_tokenizer_path
from haulmail.reporting import log_metrics
from haulmail.sources.workspace import ScratchTables, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as empty text, duplicate rows get the same result, and the threshold is
    inclusive. If there are no usable labels, all documents are kept.
    """
    training_tables = read_table(spark, sf_dir, "documents"), read_table(
        spark, sf_dir, "labels"
    )
    return filter_by_score(docs, train_quality_model(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and ties are broken by a hash of the text. Identical rows collapse to one.
    Null and blank texts never match other documents, so they are kept for each id.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Null and empty texts are kept, and null or empty benchmark items match nothing. Duplicate rows
    get the same result, while different texts sharing an id (even null) are checked independently.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and keeps its ``n_chars``, empty
    text stays empty, and overlapping spans are merged into a single mask.
    """
    masked_df = redact(docs, train_tagger(generate_synthetic_examples(spark)))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verified by a round-trip decode.

    Returns one row per input row; null and empty texts have no tokens. Existing ``n_tokens``,
    ``token_ids`` and ``round_trip`` columns are overwritten.
    """
    return encode_pieces(
        docs, PieceModel(get_tokenizer_path(PIECE_MODEL_FILE)), verify=True
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, logging input and output row counts for each.

    Each stage's output is materialized as Parquet. Its scratch tables and the previous stage's
    output are then deleted, so the shared directory holds at most two stage outputs at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = ScratchTables(spark)
    for name, stage in STAGES:
        with ScratchTables(spark) as temp_tables:
            result_df = stage(spark, docs, sf_dir)
        with ScratchTables(spark) as output_tables:
            output_df = materialize(result_df, name)
        log_metrics(f"corpus stage {name}", read=docs.count(), kept=output_df.count())
        temp_tables.remove()
        previous_tables.remove()
        docs, previous_tables = output_df, output_tables
    return docs

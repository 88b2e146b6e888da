"""Queries that run each corpus operator with default settings on the full tables in a folder.

The folder holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``.
One fold of the documents is excluded from model training and flagged as ``held_out`` in the output.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, sha2

from haulmail.llm.decontamination import flag_contaminated
from haulmail.llm.frames import in_fold
from haulmail.llm.jaccard_join import find_similar_components
from haulmail.llm.language import identify_languages, train_filters
from haulmail.llm.neighbours import measure_recall, search
from haulmail.llm.pieces import PieceModel, encode_pieces
from haulmail.llm.pii import detect_pii, format_spans, train_tagger
from haulmail.llm.pii_examples import generate_synthetic_examples
from haulmail.llm.pii_patterns import PATTERN_KINDS
from haulmail.llm.ppm import PartialMatchModel, bits_per_symbol
from haulmail.llm.quality import MIN_SCORE, score_quality, train_quality_model
from haulmail.llm.sharding import assign_shards, build_uniform_layout, shard_for_key
from haulmail.llm.split_models import score_texts
from haulmail.llm.token_counts import count_tokens, load_merges
from haulmail.llm.unigrams import UnigramModel
from haulmail.llm.vector_index import build_index
from haulmail.operators.partitions import repartition_texts
from haulmail.reporting import log_metrics
from haulmail.sources.workspace import materialize

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, and its shard after scaling out by one shard.

    The shard depends only on the id and the shard count, recorded as ``law = 'key'``. The size and
    checksum let readers verify a shard; the size includes a one-byte document terminator.
    """
    doc_metadata = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    grown_shard = shard_for_key(col("doc_id"), build_uniform_layout(shards + 1))
    return assign_shards(doc_metadata, build_uniform_layout(shards)).withColumn(
        "grown_shard", grown_shard
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the pattern-matched spans."""
    detections = detect_pii(
        _texts(spark, folder), train_tagger(generate_synthetic_examples(spark))
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    counts = [
        expr(
            f"bigint(size(filter(spans, s -> s.by_pattern AND s.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in PATTERN_KINDS
    ]
    return detections.select(
        "doc_id",
        *counts,
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language from its text, training on 80% of the documents."""
    docs = _texts(spark, folder, "lang").withColumn("held_out", in_fold(5, 0))
    filters = train_filters(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), filters)


def piece_encodings(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    model = PieceModel(get_tokenizer_path(PIECE_MODEL_FILE, tokenizers))
    return encode_pieces(_texts(spark, folder), model, verify=True)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing a benchmark item, with tile stats for the best-covered item."""
    flagged = flag_contaminated(
        _texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return flagged.selectExpr(
        "* EXCEPT (tiles)",
        "size(tiles) AS n_tiles",
        "coalesce(array_max(tiles.length), 0) AS longest_tile",
    )


def document_token_counts(
    spark: SparkSession, folder: str, limit: int = 512, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag those over `limit` tokens."""
    merges = load_merges(get_tokenizer_path(BYTE_BPE_FILE, tokenizers))
    token_counts = count_tokens(_texts(spark, folder), merges)
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 75% of the labels."""
    docs = _texts(spark, folder)
    held_out = in_fold(4, 2)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    scored = score_quality(docs.withColumn("held_out", held_out), model)
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's unigram and PPM log10 probability, training on 90% of documents."""
    docs = _texts(spark, folder).withColumn("held_out", in_fold(10, 0))
    train_docs = docs.where("NOT held_out")
    unigrams = UnigramModel(train_docs)
    return score_texts(docs, unigrams, PartialMatchModel(train_docs)).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        bits_per_symbol().alias("bits_per_symbol"),
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector id divisible by `query_step`.

    Also measures and logs recall against a brute-force search.
    """
    vectors = read_table(spark, folder, "embeddings")
    index = build_index(vectors)
    queries = vectors.where(col("vec_id") % query_step == 0)
    neighbours = materialize(search(index, queries, k), "neighbours")
    log_metrics(
        "neighbour recall", recall=measure_recall(index, queries, neighbours, k)
    )
    return neighbours


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and the first document in its near-duplicate cluster."""
    return find_similar_components(_texts(spark, folder))


def _texts(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    return repartition_texts(
        read_table(spark, folder, "documents").select("doc_id", "text", *extra_cols)
    )

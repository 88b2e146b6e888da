"""Helpers for building small synthetic corpora and reading the sample corpus as Python rows."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import to_arrow_table, sample

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc",
        "key",
        "count",
        "group",
        "item",
        "range",
        "first",
        "slot",
        "shard",
        "score",
    ),
    *(
        "spans",
        "masked",
        "n_tokens",
        "N_Bytes",
        "lang_pred",
        "row_number",
        "open_0",
        "a.b",
    ),
)


def generate_text(num_words, seed=0, vocabulary=50_000):
    """Generate a text of `num_words` synthetic words, deterministic for a given seed."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(map(str, word_ids)).translate(
        str.maketrans("0123456789", "aeiotnrslm")
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "12 ... 34!",
    "Ünïcödé ÉTÉ 日本語 😀 no-break\x1cfield\x00nul",
    "The same  few\vWORDS\fagain",
    "the same few words again",
    "a" * 5_000,
    generate_text(100_000),
]
# One row per text, followed by a duplicate row, a duplicate ID and two null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (7, EDGE_CASE_TEXTS[7]),
    (3, "another text under a known id"),
    (None, "a text without an id"),
    (None, None),
]


def create_df(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(to_arrow_table(list(rows), schema), schema)


def with_conflicting_columns(df):
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])


def create_edge_case_docs(spark):
    """Create a DataFrame of `EDGE_CASE_ROWS` with a row index ``at`` and conflicting columns."""
    rows = [(*row, index) for index, row in enumerate(EDGE_CASE_ROWS)]
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, at int")
    )


def in_order(result_df, *names):
    """Collect columns of a result derived from `create_edge_case_docs`, in `EDGE_CASE_ROWS` order."""
    table = result_df.toArrow().sort_by("at")
    assert len(set(map(str.lower, table.column_names))) == table.num_columns
    assert table["at"].to_pylist() == list(range(len(EDGE_CASE_ROWS)))
    columns = [table[name].to_pylist() for name in names]
    return columns if len(names) > 1 else columns[0]


def read_sample_rows(table, scale="sf0.01"):
    return pq.read_table(f"{sample(scale)}/{table}.parquet").to_pylist()


def write_corpus(folder, **tables):
    """Write all corpus tables and return their directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def split_words(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def generate_random_texts(count, alphabet, max_length=30):
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]

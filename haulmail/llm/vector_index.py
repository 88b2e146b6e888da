"""An inverted file (IVF) vector index for maximum inner product search.

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product is equivalent
to minimizing the distance (Bachrach et al., 2014). The points are randomly rotated and partitioned
into inverted lists by k-means.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall

from haulmail.llm.frames import hash_sample
from haulmail.llm.ragged import Ragged, concat_ranges
from haulmail.sources.workspace import materialize

_SAMPLES_PER_LIST = 16
_KMEANS_STEPS = 10
_ROWS_PER_STEP = 2048


class IndexSpace(NamedTuple):
    """The maximum vector norm, the rotation matrix, and the centroid of each inverted list."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert embeddings to matrix rows, truncated or zero-padded to the index dimension."""
        vectors = Ragged.of_lists(pa.chunked_array(embeddings).combine_chunks())
        dimension = len(self.rotation) - 1
        lengths = np.minimum(vectors.lengths, dimension)
        padded = np.zeros((vectors.size, dimension))
        has_value = np.arange(dimension) < lengths[:, None]
        padded[has_value] = vectors.values[concat_ranges(vectors.offsets[:-1], lengths)]
        return padded

    def member_points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        return np.column_stack([scaled, extra_coord]) @ self.rotation

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        return _l2_normalize(vectors) @ self.rotation[:-1]

    def home_lists(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to the inverted list with the nearest centroid."""
        chunks = np.array_split(points, len(points) // _ROWS_PER_STEP + 1)
        return np.concatenate(
            [(chunk @ self.centres.T).argmax(axis=1) for chunk in chunks]
        )

    def nearest_lists(self, points: np.ndarray, num_lists: int) -> np.ndarray:
        """Return the `num_lists` nearest inverted lists per point, ordered by centroid distance."""
        chunks = np.array_split(points, len(points) // _ROWS_PER_STEP + 1)
        rankings = (
            np.argsort(-chunk @ self.centres.T, axis=1, kind="stable")
            for chunk in chunks
        )
        return np.concatenate(
            [ranking[:, :num_lists].astype(np.int32) for ranking in rankings]
        )


class VectorIndex(NamedTuple):
    """Materialized ``(vec_id, embedding, point, list)`` rows of valid vectors, and their space."""

    rows: DataFrame
    space: IndexSpace


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for finite, non-zero vectors with a non-null ID.

    Rows are deduplicated by ID, keeping the lexicographically smallest vector.
    """
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    if df.dtypes[1][1] != "array<float>":
        df = df.withColumn("embedding", col("embedding").cast("array<double>"))
    return (
        df.where("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .where(forall("embedding", lambda x: F.abs(x) < math.inf))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    vectors: DataFrame, sample_size: int = 16_384, seed: int = 0
) -> VectorIndex:
    """Index the vectors that pass `filter_valid_vectors`, zero-padded to the largest dimension.

    Centroids are fitted on the driver, using at most `sample_size` vectors. The number of inverted
    lists is half the square root of the vector count, capped at a sixteenth of the sample size.
    """
    valid_vectors = materialize(filter_valid_vectors(vectors), "vectors")
    num_vectors, dimension, max_norm = valid_vectors.selectExpr(
        "count(*)",
        "coalesce(max(size(embedding)), 1)",
        "sqrt(max(aggregate(embedding, 0d, (sum, x) -> sum + double(x) * x)))",
    ).first()
    random_matrix = np.random.default_rng(seed).standard_normal(
        (dimension + 1, dimension + 1)
    )
    space = IndexSpace(
        max_norm or 1.0, np.linalg.qr(random_matrix).Q, np.zeros((1, dimension + 1))
    )
    if num_vectors:
        sample = hash_sample(valid_vectors, "vec_id", sample_size, seed).toArrow()[
            "embedding"
        ]
        num_lists = math.ceil(
            min(math.sqrt(num_vectors) / 2, len(sample) / _SAMPLES_PER_LIST)
        )
        space = _fit_centroids(
            space, space.member_points(space.matrix(sample)), num_lists
        )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = space.member_points(space.matrix(batch["embedding"]))
            list_ids = pa.array(space.home_lists(points), pa.int32())
            yield batch.append_column("point", pack_points(points)).append_column(
                "list", list_ids
            )

    indexed = valid_vectors.mapInArrow(
        assign_lists, f"{valid_vectors.schema.toDDL()}, point binary, list int"
    )
    return VectorIndex(materialize(indexed, "vector-index"), space)


def pack_points(points: np.ndarray) -> pa.Array:
    """Serialize each row as little-endian float32 bytes."""
    data = points.astype("<f4").view(np.uint8)
    return Ragged(data.ravel(), np.arange(len(data) + 1) * data.shape[1]).to_binaries()


def unpack_points(packed: pa.ChunkedArray) -> np.ndarray:
    return (
        Ragged.of_bytes(packed.combine_chunks())
        .values.view("<f4")
        .reshape(len(packed), -1)
    )


def _fit_centroids(space: IndexSpace, points: np.ndarray, num_lists: int) -> IndexSpace:
    """Run spherical k-means, initialized with the first `num_lists` of the randomly ordered points."""
    space = space._replace(centres=points[:num_lists])
    for _ in range(_KMEANS_STEPS):
        # A tiny weight on the previous centroid keeps it unchanged if its cluster is empty.
        sums = space.centres * 1e-9
        np.add.at(sums, space.home_lists(points), points)
        space = space._replace(centres=_l2_normalize(sums))
    return space


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(
        np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny
    )

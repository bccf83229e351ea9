"""Find dense clusters of near-duplicate vectors in linear time, so their pairs can be counted without comparison.

Two vectors within half the threshold angle of a common centre are within the threshold angle of each other. A ball
with that radius is therefore a clique for any centre: centroid quality affects performance, not correctness.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billsift.functions.text import select_with_barrier
from billsift.llm.batches import get_text_buffers
from billsift.llm.joins import salted_join
from billsift.llm.sign_sketch import SKETCH_BITS, hamming_distances
from billsift.operators.frames import prepare_skew_join_lookup, aggregate_by
from billsift.operators.graphs import connected_components
from billsift.session import materialize

# Sketches in a hash bucket are compared in windows of RUN_ROWS. A cluster needs MIN_CLUSTER_SIZE sharing one leader.
RUN_ROWS = 128
MIN_CLUSTER_SIZE = 8
# Safety margin for floating-point error at the boundary of a ball.
COSINE_MARGIN = 1e-9


def find_dense_clusters(
    vectors_df: DataFrame, buckets_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the `ball` of each clustered `vector`. All pairs in a ball have cosine similarity above `threshold`.

    `vectors_df` has a `vector` key and a finite, non-zero `embedding`. `buckets_df` holds each vector's `sketch` and
    bucket (`cell`) in several hash tables. Each table splits a cluster into different windows, and their overlap
    connects the whole cluster.
    """
    sort_keys = ("cell", "ticket")
    partitioned_df = buckets_df.selectExpr(
        "*", "xxhash64(vector, cell) AS ticket"
    ).repartitionByRange(*sort_keys)
    link = partial(
        _link_to_leaders, radius=SKETCH_BITS * math.acos(threshold) / math.pi
    )
    edges_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            link, "id_a bigint, id_b bigint"
        )
    )
    if edges_df.isEmpty():
        return edges_df.toDF("vector", "ball").limit(0)

    balls_df = prepare_skew_join_lookup(
        connected_components(edges_df).toDF("vector", "ball")
    )
    unit_df = materialize(
        _normalize_embeddings(
            vectors_df.join(balls_df, "vector").select("vector", "ball", "embedding")
        )
    )
    coordinates_df = unit_df.selectExpr(
        "ball", "posexplode(direction) AS (place, value)"
    )
    sums_df = aggregate_by(coordinates_df, ["ball", "place"], "sum(value) AS value")
    sum_vectors_df = aggregate_by(
        sums_df,
        ["ball"],
        "array_sort(collect_list(struct(place, value))).value AS embedding",
    )
    # Floating-point sums are order-dependent, so materialize the centroids: all members must use the same one.
    centroids_df = materialize(
        _normalize_embeddings(sum_vectors_df).withColumnRenamed("direction", "centre")
    )
    cosine = "aggregate(zip_with(direction, centre, (x, y) -> x * y), 0D, (total, x) -> total + x)"
    cutoff = math.sqrt((1 + threshold) / 2) + COSINE_MARGIN
    return (
        salted_join(unit_df, centroids_df, "ball", ["vector"])
        .filter(f"{cosine} >= {cutoff}D")
        .select("vector", "ball")
    )


def _normalize_embeddings(df: DataFrame) -> DataFrame:
    """Replace `embedding` with its L2-normalized `direction`, scaling by the largest component to avoid overflow."""
    max_abs_expr = "array_max(transform(embedding, x -> abs(double(x)))) AS largest"
    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + pow(try_divide(x, largest), 2))) AS norm"
    norms_df = df.selectExpr("*", select_with_barrier(max_abs_expr)).selectExpr(
        "*", select_with_barrier(norm_expr)
    )
    normalized_df = norms_df.selectExpr(
        "*", "transform(embedding, x -> try_divide(x, largest) / norm) AS direction"
    )
    return normalized_df.drop("embedding", "largest", "norm")


def _link_to_leaders(
    batches: Iterator[pa.RecordBatch], radius: float
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each vector to its leader, if at least `MIN_CLUSTER_SIZE` vectors share that leader.

    The leader is the first vector in the same window and bucket whose sketch is within Hamming distance `radius`.
    """
    for window in (
        window
        for batch in filter(len, batches)
        for window in pa.table(batch).to_batches(RUN_ROWS)
    ):
        sketches = get_text_buffers(window["sketch"])[0].reshape(len(window), -1)
        buckets = window["cell"].to_numpy()
        leaders = (
            (hamming_distances(sketches, sketches) <= radius)
            & (buckets[:, None] == buckets)
        ).argmax(axis=1)
        in_cluster = np.bincount(leaders)[leaders] >= MIN_CLUSTER_SIZE
        if in_cluster.any():
            yield pa.record_batch(
                {"id_a": window["vector"], "id_b": window["vector"].take(leaders)}
            ).filter(in_cluster)

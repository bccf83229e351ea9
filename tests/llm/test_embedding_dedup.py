"""Tests that lattice LSH finds nearly all similar pairs, counts each once, and never links a pair below the threshold."""

import math

import numpy as np
import pyarrow as pa
import pytest

from billsift.llm import embedding_dedup, queries
from billsift.llm.embedding_dedup import EmbeddingSettings, embedding_components
from billsift.llm.lattice import (
    NO_CELL,
    E8_ROOTS,
    lowest_shared_cells,
    nearest_e8,
    tune_lattice_hash,
)
from billsift.llm.sign_sketch import (
    hamming_distances,
    compute_sign_sketches,
    sketch_radius,
)
from tests.compare import to_sorted_tuples
from tests.llm.corpora import make_df, with_conflicting_columns

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_pairs_with_cosine(cosine, n_pairs, seed):
    left, orthogonal = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_pairs, 64, 2))
    ).Q.transpose(2, 0, 1)
    return np.concatenate([left, cosine * left + math.sqrt(1 - cosine**2) * orthogonal])


def compute_components(spark, rows, settings=EmbeddingSettings()):
    return to_sorted_tuples(
        embedding_components(
            with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA)), settings
        )
    )


def brute_force_components(matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = np.arange(len(matrix))
    for _ in range(20):
        component_ids = np.where(adjacency, component_ids, len(matrix)).min(axis=1)
    return [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(matrix))
    ]


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert (
        len(E8_ROOTS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    # The roots bound the Voronoi cell, so it is enough to check that no adjacent lattice point is closer.
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


def test_tuned_hash_maintains_recall_with_finer_cells():
    unit_vectors = make_pairs_with_cosine(0.9, 1000, 5)
    coarse_lsh, fine_lsh = (
        tune_lattice_hash(n_vectors, 0.9, 0.98, 2, seed=0)
        for n_vectors in (10**3, 10**9)
    )
    assert coarse_lsh.n_lattices < fine_lsh.n_lattices
    for lsh in (coarse_lsh, fine_lsh):
        tables = (lsh.cells(unit_vectors, table) for table in range(lsh.n_tables))
        has_collision = np.any(
            [lowest_shared_cells(*np.split(cells, 2)) != NO_CELL for cells in tables],
            axis=0,
        )
        assert has_collision.mean() > 0.95


def test_sketch_filter_accepts_similar_pairs_and_rejects_dissimilar_pairs():
    def compute_pass_rate(cosine):
        left, right = np.split(
            compute_sign_sketches(make_pairs_with_cosine(cosine, 2000, 7), seed=0), 2
        )
        distances = hamming_distances(left, right).diagonal()
        assert (distances == np.unpackbits(left ^ right, axis=1).sum(axis=1)).all()
        return (distances <= sketch_radius(0.9, 0.01)).mean()

    assert 0.985 < compute_pass_rate(0.9) < 1 and compute_pass_rate(0.5) < 0.001


def test_shuffles_only_sketch_candidates_once_per_pair(spark, monkeypatch):
    original_prefilter = embedding_dedup._promising_visits
    candidate_counts = []

    def prefilter_spy(*args):
        candidates_df = original_prefilter(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(embedding_dedup, "_promising_visits", prefilter_spy)
    actual = compute_components(
        spark,
        list(
            enumerate(
                [
                    *make_pairs_with_cosine(0.999, 100, 1),
                    *make_pairs_with_cosine(0, 400, 2),
                ]
            )
        ),
    )
    assert sum(row[1] for row in actual) == 200 and candidate_counts == [200]


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    actual = compute_components(
        spark,
        list(
            enumerate(
                [
                    *make_pairs_with_cosine(0.9001, 300, 1),
                    *make_pairs_with_cosine(0.8999, 300, 2),
                ]
            )
        ),
    )
    assert all(row == (row[0], 0, row[0], True) for row in actual[600:])
    assert all(
        row[1:] in ((1, row[0] % 300, row[0] < 300), (0, row[0], True))
        for row in actual[:600]
    )
    assert sum(row[1] for row in actual) >= 0.94 * 600


def test_tiled_dense_cluster_counts_each_edge_once(spark, small_batches):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=16) + rng.normal(0, 0.3, (150, 16))
    matrix = np.concatenate([cluster, cluster[[0] * 40], rng.normal(size=(100, 16))])
    actual = compute_components(
        spark,
        list(enumerate(matrix)),
        EmbeddingSettings(recall=0.999999, block_rows=40),
    )
    assert actual == brute_force_components(matrix)


def test_adjacent_clusters_with_boundary_points_and_duplicates_match_brute_force(
    spark, many_tasks
):
    rng = np.random.default_rng(4)
    centre_a, centre_b = 8 * make_pairs_with_cosine(0.88, 1, 4)
    cluster_specs = [
        (centre_a, 0.1, 300),
        (centre_a, 0.23, 100),
        (centre_a, 0.45, 60),
        (centre_b, 0.15, 200),
        (-centre_a, 0.05, 100),
    ]
    clusters = np.concatenate(
        [centre + rng.normal(0, stddev, (n, 64)) for centre, stddev, n in cluster_specs]
    )
    matrix = rng.permutation(
        np.concatenate([clusters, clusters[::9], rng.normal(size=(100, 64))])
    )
    scaled = matrix * rng.choice([1, 1e300, 1e-300], (len(matrix), 1))
    actual = compute_components(
        spark,
        list(enumerate(scaled)),
        EmbeddingSettings(recall=0.999999, block_rows=100),
    )
    assert actual == brute_force_components(matrix)


def test_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    original_by_tile = embedding_dedup._by_tile
    input_counts = []

    def by_tile_spy(df):
        input_counts.append(df.count())
        return original_by_tile(df)

    monkeypatch.setattr(embedding_dedup, "_by_tile", by_tile_spy)
    rng = np.random.default_rng(5)
    cluster = rng.normal(size=64) + rng.normal(0, 0.1, (6000, 64))
    actual = compute_components(
        spark, list(enumerate(cluster)), EmbeddingSettings(block_rows=64)
    )
    # All-pairs tiling would replicate each vector about 90 times in each of its cells.
    assert (
        actual == [(n, 5999, 0, n == 0) for n in range(6000)]
        and max(input_counts) < 12 * 6000
    )


def test_anisotropic_vectors_get_finer_cells(spark):
    matrix = np.random.default_rng(6).normal(1, 1, (2000, 64))
    vectors_df = make_df(spark, list(enumerate(matrix)), VECTORS_SCHEMA).selectExpr(
        "xxhash64(vec_id) AS digest", "embedding"
    )
    background_cosines = embedding_dedup._estimate_background_cosines(
        vectors_df, EmbeddingSettings()
    )
    assert np.median(background_cosines) == pytest.approx(0.5, abs=0.03)

    def compute_collision_rate(lsh):
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        cell_sizes = np.unique(
            [lsh.cells(unit_vectors, table) for table in range(lsh.n_tables)],
            return_counts=True,
        )[1]
        return cell_sizes @ (cell_sizes - 1) / len(unit_vectors) ** 2

    baseline_lsh, calibrated_lsh = (
        tune_lattice_hash(50_000, 0.9, 0.98, 2, 0, cosines)
        for cosines in ([0], background_cosines)
    )
    assert (
        compute_collision_rate(calibrated_lsh)
        < compute_collision_rate(baseline_lsh) / 2
    )
    assert (
        compute_collision_rate(
            tune_lattice_hash(5_000_000, 0.9, 0.98, 2, 0, background_cosines)
        )
        < 0.01
    )


def test_query_approximates_brute_force(spark, tmp_path):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(300, 64))
    matrix = centres[rng.zipf(1.4, 1200) % 300] + rng.normal(
        size=(1200, 64)
    ) * rng.uniform(0, 0.5, (1200, 1))
    make_df(spark, list(enumerate(matrix)), VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = np.array(to_sorted_tuples(queries.embedding_groups(spark, str(tmp_path))))
    expected = np.array(brute_force_components(matrix))
    assert (actual[:, 1] <= expected[:, 1]).all() and actual[
        :, 1
    ].sum() >= 0.98 * expected[:, 1].sum()
    assert (expected[actual[:, 2], 2] == expected[:, 2]).all() and (
        actual[:, 2] == expected[:, 2]
    ).mean() >= 0.98


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    duplicate_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
    ]
    unmatched_rows = [(23, [1.0, 2.0, 0.0]), (24, [-1.0, -2.0]), (None, [1.0, 2.0])]
    assert compute_components(
        spark, [*enumerate(invalid_vectors), *duplicate_rows, *unmatched_rows]
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicate_rows),
        (23, 0, 23, True),
        (24, 0, 24, True),
    ]


def test_empty_input(spark):
    assert compute_components(spark, []) == []

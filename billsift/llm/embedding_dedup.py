"""Group near-duplicate embeddings using lattice hashing.

Identical vectors are deduplicated first. In each of several hash tables, a vector is assigned to its lattice cell and
probes the nearest neighbouring cells. Only its 32-byte sketch is shuffled to all of these. The full vector is sent to
the few cells where its sketch is close to another, and exact cosine similarities are computed there. Oversized cells
are split into tiles across tasks. Tasks return counts and spanning trees, never individual pairs.

All vectors in a dense cluster (`ball`, see `crowds`) are linked, so their pairs are counted without being compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billsift.functions.forest import label_connected_components
from billsift.llm.batches import key_change_mask, get_text_buffers
from billsift.llm.crowds import find_dense_clusters
from billsift.llm.joins import salted_join
from billsift.llm.lattice import (
    NO_CELL,
    LatticeHash,
    lowest_shared_cells,
    tune_lattice_hash,
)
from billsift.llm.sign_sketch import (
    hamming_distances,
    compute_sign_sketches,
    sketch_radius,
)
from billsift.operators.frames import (
    prepare_skew_join_lookup,
    union_by_name,
    aggregate_by,
)
from billsift.operators.graphs import connected_components
from billsift.session import materialize

VECTORS_PER_BATCH = 2048
# Fraction of the false-negative budget allocated to the sketch prefilter. The rest goes to lattice hashing.
SKETCH_MISS_FRACTION = 0.1
# Number of hash tables whose home cells are searched for dense clusters.
CLUSTERING_TABLES = 3
ASSIGNMENT_SCHEMA = "vector bigint, ball bigint, table int, cell bigint"
TILE_KEY = ("cell", "table", "low_block", "high_block")
VALID_EMBEDDING_CONDITION = (
    "vec_id IS NOT NULL AND embedding IS NOT NULL"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)


@dataclass(frozen=True)
class EmbeddingSettings:
    """Vectors are linked if their cosine similarity is at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and closer pairs with higher probability. Cells
    with more than `block_rows` vectors are split into blocks of about that size, and a task compares two at a time.
    Cell size is tuned on a sample of `sample_rows` vectors, which affects performance but not `recall`.
    """

    threshold: float = 0.9
    recall: float = 0.98
    n_probes: int = 2
    block_rows: int = 1024
    sample_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


def embedding_components(
    vectors: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return `n_links`, `component_id` (the component's smallest id) and `kept` for each (`vec_id`, `embedding`) row.

    Cosine similarities are exact, in double precision, so pairs below the threshold are never linked. Vectors that are
    null, empty or zero, contain a null or non-finite value, or have no id are left unlinked and kept. Vectors of
    different dimensions are never linked. Duplicate rows count as separate vectors, and valid rows with the same id
    share a component. The threshold is inclusive. Empty input gives empty output, and no other columns are read.
    """
    vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    valid_vectors = vectors.filter(VALID_EMBEDDING_CONDITION).selectExpr(
        "*", "struct(xxhash64(embedding), xxhash64(1, embedding)) AS digest"
    )
    unique_vectors = materialize(
        aggregate_by(
            valid_vectors,
            ["digest"],
            "min(vec_id) AS id",
            "count(*) AS copies",
            "any_value(embedding) AS embedding",
        )
    )
    sketch_miss_rate = SKETCH_MISS_FRACTION * (1 - settings.recall)
    lattice_recall = settings.recall + sketch_miss_rate
    background_cosines = _estimate_background_cosines(unique_vectors, settings)
    tables = tune_lattice_hash(
        unique_vectors.count(),
        settings.threshold,
        lattice_recall,
        settings.n_probes,
        settings.seed,
        background_cosines,
    )
    clustered = _with_dense_clusters(
        unique_vectors.selectExpr("*", "xxhash64(digest) AS vector"),
        tables,
        settings.threshold,
    )
    candidate_assignments = _promising_visits(
        clustered,
        tables,
        sketch_radius(settings.threshold, sketch_miss_rate),
        settings.block_rows,
    )
    tile_assignments = prepare_skew_join_lookup(
        _assign_tiles(materialize(candidate_assignments), settings.block_rows)
    )
    tiles = _by_tile(clustered.drop("ball").join(tile_assignments, "vector"))
    output_schema = unique_vectors.selectExpr(
        "digest", "id", "id AS root", "id AS n_links"
    ).schema
    tile_links = tiles.mapInArrow(
        partial(_compare, tables=tables, threshold=settings.threshold), output_schema
    )
    links = materialize(tile_links.unionByName(_links_within_clusters(clustered)))

    neighbour_counts = aggregate_by(links, ["digest"], "sum(n_links) AS n_others")
    link_counts = unique_vectors.join(neighbour_counts, "digest", "left").selectExpr(
        "digest", "id", "coalesce(n_others, 0) + copies - 1 AS n_links"
    )
    with_counts = materialize(
        salted_join(
            valid_vectors.drop("embedding"), link_counts, "digest", ["vec_id"]
        ).drop("digest")
    )
    edges = (
        links.select("id", "root")
        .union(with_counts.select("vec_id", "id"))
        .toDF("id_a", "id_b")
    )
    components = connected_components(edges.filter("id_a <> id_b")).withColumnRenamed(
        "id", "vec_id"
    )
    all_rows = union_by_name(
        [
            with_counts.join(components, "vec_id", "left"),
            vectors.filter(f"NOT ({VALID_EMBEDDING_CONDITION})").select("vec_id"),
        ]
    )
    return all_rows.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def _estimate_background_cosines(
    unique_vectors: DataFrame, settings: EmbeddingSettings
) -> np.ndarray:
    """Return eight evenly spaced cosine quantiles of random unlinked pairs. Sorting by digest randomizes the sample."""
    sample = (
        unique_vectors.orderBy("digest")
        .limit(settings.sample_rows)
        .select("embedding")
        .toArrow()
    )
    cosines = [0.0]
    for batch in _split_by_dimension(sample.combine_chunks().to_batches()):
        matrix, norms = _to_scaled_matrix(batch["embedding"])
        cosines.extend(
            (matrix[1:] * matrix[:-1]).sum(axis=1) / (norms[1:] * norms[:-1])
        )
    return np.quantile(
        [cosine for cosine in cosines if cosine < settings.threshold],
        (np.arange(8) + 0.5) / 8,
    )


def _with_dense_clusters(
    vectors: DataFrame, tables: LatticeHash, threshold: float
) -> DataFrame:
    """Add each vector's dense cluster id as `ball`, or null if it is unclustered."""
    unassigned = vectors.selectExpr("*", "bigint(NULL) AS ball")
    home_cells = materialize(
        _assign_cells(
            unassigned, replace(tables, n_tables=CLUSTERING_TABLES, n_probes=0)
        ).drop("ball", "table")
    )
    return vectors.join(
        prepare_skew_join_lookup(find_dense_clusters(vectors, home_cells, threshold)),
        "vector",
        "left",
    )


def _links_within_clusters(vectors: DataFrame) -> DataFrame:
    """Count each vector's links to all rows in its cluster except its own copies, in `_compare`'s output schema."""
    members = vectors.filter("ball IS NOT NULL").drop("embedding")
    clusters = aggregate_by(
        members, ["ball"], "min(id) AS root", "sum(copies) AS n_rows"
    )
    return salted_join(members, clusters, "ball", ["vector"]).selectExpr(
        "digest", "id", "root", "n_rows - copies n_links"
    )


def _assign_cells(vectors: DataFrame, tables: LatticeHash) -> DataFrame:
    assign_batches = partial(_place, tables=tables)
    return vectors.select("vector", "ball", "embedding").mapInArrow(
        assign_batches, f"{ASSIGNMENT_SCHEMA}, sketch binary"
    )


def _promising_visits(
    vectors: DataFrame, tables: LatticeHash, radius: int, block_rows: int
) -> DataFrame:
    """Return the (`vector`, `table`, `cell`) assignments whose sketch is within Hamming distance `radius` of another.

    If the same group of sketches occurs in several cells, only the first is kept, as the rest add no new pairs. The
    ordering matches `_deduplicate_pairs`, so a pair's first shared cell is always retained for both vectors.
    """
    tiles = _by_tile(_assign_tiles(_assign_cells(vectors, tables), block_rows))
    candidates = tiles.mapInArrow(
        partial(_prefilter_by_sketch, radius=radius),
        f"{ASSIGNMENT_SCHEMA}, company bigint",
    )
    first_assignments = aggregate_by(
        candidates, ["vector", "ball", "company"], "min(struct(table, cell)) AS visit"
    )
    return first_assignments.select("vector", "ball", "visit.*").distinct()


def _assign_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Expand each cell assignment into one row per tile it belongs to.

    The largest cluster in an oversized cell is its core. Core blocks come last and pair only with non-core blocks.
    """
    cluster_sizes = aggregate_by(assignments, ["cell", "ball"], "count(*) AS n_rows")
    largest_cluster_expr = (
        "max(struct(if(ball IS NULL, 0, n_rows) AS n_rows, ball)) AS core"
    )
    oversized_cells = aggregate_by(
        cluster_sizes, ["cell"], "sum(n_rows) AS n_all", largest_cluster_expr
    ).filter(f"n_all > {block_rows}")
    block_counts = oversized_cells.selectExpr(
        "cell",
        "core.ball AS core_ball",
        f"int(ceil((n_all - core.n_rows) / {block_rows})) AS n_loose",
        f"int(ceil(core.n_rows / {block_rows})) AS n_core",
    )
    with_blocks = (
        assignments.join(prepare_skew_join_lookup(block_counts), "cell", "left")
        .fillna({"n_loose": 1, "n_core": 0})
        .filter("n_loose > 0")
        .selectExpr(
            "*",
            "int(if(ball = core_ball, n_loose + pmod(vector, n_core), pmod(vector, n_loose))) AS block",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, n_loose + if(ball = core_ball, 0, n_core) - 1)) AS other",
        )
    )
    return with_blocks.selectExpr(
        *assignments.columns,
        "block",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )


def _by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)


def _place(
    batches: Iterator[pa.RecordBatch], tables: LatticeHash
) -> Iterator[pa.RecordBatch]:
    """Emit each vector's sketch for its home cell and probe cells in every hash table."""
    for batch in _split_by_dimension(batches):
        for rows in pa.table(batch).to_batches(VECTORS_PER_BATCH):
            matrix, norms = _to_scaled_matrix(rows["embedding"])
            sketches = pa.array(
                map(bytes, compute_sign_sketches(matrix, tables.seed)), pa.binary()
            )
            for table in range(tables.n_tables):
                base_columns = {
                    "vector": rows["vector"],
                    "ball": rows["ball"],
                    "table": np.full(len(rows), table, "i4"),
                }
                for cells in tables.cells(matrix / norms[:, None], table).T:
                    yield pa.record_batch(
                        base_columns | {"cell": cells, "sketch": sketches}
                    )


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            yield batch.filter(dimensions == dimension)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_start = np.flatnonzero(key_change_mask(rows, TILE_KEY))[-1]
        yield rows[:last_start]
        pending = [rows[last_start:]]
    yield from pending


def _to_scaled_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as matrix rows, with their norms. Lossless power-of-two scaling avoids overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _iter_tiles(
    rows: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each multi-row tile's slice, the tile-local indices of its two blocks and a mask of pairs to compare."""
    blocks, low_blocks, high_blocks = (
        rows[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    cluster_ids = rows["ball"].fill_null(rows["vector"]).to_numpy()
    for start, stop in pairwise(
        [*np.flatnonzero(key_change_mask(rows, TILE_KEY)), len(rows)]
    ):
        if stop - start > 1 and (cluster_ids[start:stop] != cluster_ids[start]).any():
            low, high = (
                np.flatnonzero(blocks[start:stop] == side[start])
                for side in (low_blocks, high_blocks)
            )
            unique_pair_mask = (low[:, None] < high) | (
                low_blocks[start] != high_blocks[start]
            )
            yield slice(start, stop), low, high, unique_pair_mask & (
                cluster_ids[start + low, None] != cluster_ids[start + high]
            )


def _prefilter_by_sketch(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield assignments whose sketch is close to another, each with a hash of its connected component in the tile."""
    for rows in filter(len, _rebatch_by_tile(batches)):
        sketches = get_text_buffers(rows["sketch"])[0].reshape(len(rows), -1)
        roots = np.arange(len(rows))
        for tile, low, high, pair_mask in _iter_tiles(rows):
            left, right = np.nonzero(
                pair_mask
                & (
                    hamming_distances(sketches[tile][low], sketches[tile][high])
                    <= radius
                )
            )
            if len(left):
                roots[tile] = tile.start + label_connected_components(
                    low[left], high[right], tile.stop - tile.start
                )
        component_hashes = np.zeros(len(rows), np.int64)
        np.add.at(component_hashes, roots, rows["vector"].to_numpy())
        assignments = rows.select(["vector", "ball", "table", "cell"]).append_column(
            "company", pa.array(component_hashes[roots])
        )
        yield assignments.filter(np.bincount(roots)[roots] > 1)


def _compare(
    batches: Iterator[pa.RecordBatch], tables: LatticeHash, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's link count and local component `root` for every tile in which it has new links."""
    for rows in _split_by_dimension(_rebatch_by_tile(batches)):
        matrix, norms = _to_scaled_matrix(rows["embedding"])
        copies = rows["copies"].to_numpy()
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for tile, low, high, pair_mask in _iter_tiles(rows):
            cosines = (
                matrix[tile][low]
                @ matrix[tile][high].T
                / (norms[tile][low, None] * norms[tile][high])
            )
            left, right = np.nonzero(pair_mask & (cosines >= threshold))
            if len(left):
                table, cell = (
                    rows[name][tile.start].as_py() for name in ("table", "cell")
                )
                unit_vectors = matrix[tile] / norms[tile, None]
                left, right = _deduplicate_pairs(
                    low[left], high[right], unit_vectors, tables, table, cell
                )
                np.add.at(
                    n_links[tile],
                    np.append(left, right),
                    copies[tile][np.append(right, left)],
                )
                roots[tile] = tile.start + label_connected_components(
                    left, right, len(unit_vectors)
                )
        output_columns = {
            "digest": rows["digest"],
            "id": rows["id"],
            "root": rows["id"].take(roots),
            "n_links": n_links,
        }
        yield pa.record_batch(output_columns).filter(n_links > 0)


def _deduplicate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    unit_vectors: np.ndarray,
    tables: LatticeHash,
    table: int,
    cell: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs assigned to this cell, so each pair is counted once without a shuffle.

    A pair is assigned to its lowest shared cell in the first table where both vectors share a cell.
    """
    for table_index in range(table + 1):
        if not len(left):
            break
        is_paired = (
            np.bincount(np.concatenate([left, right]), minlength=len(unit_vectors)) > 0
        )
        cells = np.zeros((len(unit_vectors), tables.n_probes + 1), np.int64)
        cells[is_paired] = tables.cells(unit_vectors[is_paired], table_index)
        keep_mask = lowest_shared_cells(cells[left], cells[right]) == (
            cell if table_index == table else NO_CELL
        )
        left, right = left[keep_mask], right[keep_mask]
    return left, right

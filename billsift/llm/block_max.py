"""Exact top-k dot product search over a block-max inverted index (based on Ding and Suel, 2011)."""

from typing import NamedTuple

import numpy as np

from billsift.llm.batches import lengths_to_offsets
from billsift.llm.terms import SparseVectors

BLOCK_ROWS = 256
QUERIES_PER_BATCH = 256
# Round scores to this many decimals so identical vectors tie regardless of summation order.
DECIMALS = 12


class PostingBlock(NamedTuple):
    """Posting lists for a block of `rows`: each term's list length and maximum weight, then the flattened postings."""

    rows: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    maxima: np.ndarray
    places: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """An inverted index over `n_rows` sparse vectors with positive weights.

    All posting lists are partitioned into the same row blocks, and each block stores the maximum weight per term.
    This gives an upper bound on a block's scores without reading its postings. Similar rows are clustered into the
    same block to tighten the bounds. Index size depends only on the number of postings.
    """

    def __init__(self, vectors: SparseVectors, n_rows: int):
        self._n_rows = max(n_rows, 1)
        self.blocks = [
            _build_block(vectors, rows) for rows in _cluster_rows(vectors, n_rows)
        ]

    def search(
        self, queries: SparseVectors, n_queries: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows and their dot product scores for each query, breaking ties by lowest row index.

        If fewer than `k` rows share a term with a query, the remaining scores are 0.
        """
        top_keys = np.zeros((n_queries, k), np.int64)
        for start in range(0, n_queries if self.blocks else 0, QUERIES_PER_BATCH):
            span = slice(
                *np.searchsorted(queries.owners, [start, start + QUERIES_PER_BATCH])
            )
            query_batch = SparseVectors(
                queries.owners[span] - start, queries.terms[span], queries.values[span]
            )
            self._fill(top_keys[start : start + QUERIES_PER_BATCH], query_batch)
        scores, reversed_rows = np.divmod(top_keys[:, ::-1], self._n_rows)
        return self._n_rows - 1 - reversed_rows, scores / 10**DECIMALS

    def _fill(self, top_keys: np.ndarray, queries: SparseVectors) -> None:
        """Fill `top_keys` with each query's highest sort keys, which pack the score with the reversed row index.

        Each query scans the block with the highest upper bound first, then only blocks whose bound reaches its
        current k-th best score.
        """
        vocabulary, columns = np.unique(queries.terms, return_inverse=True)
        weights = np.zeros((len(top_keys), len(vocabulary)))
        weights[queries.owners, columns] = queries.values
        overlaps = [
            np.intersect1d(vocabulary, block.terms, True, return_indices=True)[1:]
            for block in self.blocks
        ]
        maxima = np.zeros((len(self.blocks), len(vocabulary)))
        for block_maxima, block, (columns, lists) in zip(
            maxima, self.blocks, overlaps, strict=True
        ):
            block_maxima[columns] = block.maxima[lists]
        bounds = maxima @ weights.T
        has_max_bound = bounds.argmax(axis=0) == np.arange(len(bounds))[:, None]

        for pass_mask in (has_max_bound, ~has_max_bound):
            for block, (columns, lists), bound, in_pass in zip(
                self.blocks, overlaps, bounds, pass_mask, strict=True
            ):
                threshold = (top_keys[:, 0] // self._n_rows - 1) / 10**DECIMALS
                if len(
                    query_ids := np.flatnonzero(
                        in_pass & (bound > np.maximum(threshold, 0))
                    )
                ):
                    scores = score_block(
                        block,
                        lists,
                        weights.ravel()[query_ids[:, None] * len(vocabulary) + columns],
                    )
                    score_keys = (
                        np.rint(scores * 10**DECIMALS).astype(np.int64) * self._n_rows
                    )
                    merged_keys = np.hstack(
                        [
                            top_keys[query_ids],
                            score_keys + (self._n_rows - 1 - block.rows),
                        ]
                    )
                    top_keys[query_ids] = np.sort(merged_keys)[:, -top_keys.shape[1] :]


def score_block(
    block: PostingBlock, lists: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute dot products between query `weights` and a block's rows over the posting lists indexed by `lists`."""
    postings = np.zeros((len(block.terms), len(block.rows)))
    list_starts = np.repeat(np.arange(0, postings.size, len(block.rows)), block.lengths)
    postings.ravel()[list_starts + block.places] = block.weights
    return weights @ postings[lists]


def _cluster_rows(vectors: SparseVectors, n_rows: int) -> list[np.ndarray]:
    """Greedily cluster non-empty rows into blocks, each holding the remaining rows nearest the first unassigned one."""
    vocabulary, columns = np.unique(vectors.terms, return_inverse=True)
    unassigned, blocks = np.unique(vectors.owners), []
    while len(unassigned):
        seed_vector = np.bincount(
            columns, vectors.values * (vectors.owners == unassigned[0]), len(vocabulary)
        )
        scores = np.bincount(
            vectors.owners, vectors.values * seed_vector[columns], n_rows
        )
        blocks.append(
            np.sort(
                unassigned[np.argsort(-scores[unassigned], kind="stable")[:BLOCK_ROWS]]
            )
        )
        unassigned = np.setdiff1d(unassigned, blocks[-1])
    return blocks


def _build_block(vectors: SparseVectors, rows: np.ndarray) -> PostingBlock:
    indices = np.flatnonzero(np.isin(vectors.owners, rows))
    indices = indices[np.argsort(vectors.terms[indices], kind="stable")]
    terms, lengths = np.unique(vectors.terms[indices], return_counts=True)
    maxima = np.maximum.reduceat(
        vectors.values[indices], lengths_to_offsets(lengths)[:-1]
    )
    local_rows = np.searchsorted(rows, vectors.owners[indices]).astype(
        np.min_scalar_type(BLOCK_ROWS - 1)
    )
    return PostingBlock(
        rows, terms, lengths, maxima, local_rows, vectors.values[indices]
    )

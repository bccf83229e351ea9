"""Two text similarity metrics based on the longest common subsequence (LCS), for which Spark has no built-in.

`levenshtein` counts a substitution as one edit and so ranks pairs differently. The usual dynamic programming (DP)
algorithm can be written with nested `aggregate` calls, but those are interpreted cell by cell. This module vectorizes
it with NumPy over a whole Arrow batch of pairs. All-pairs comparisons pack each DP row into one machine word.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_BATCH = 65_536
# Small enough for the DP tables to fit in the CPU cache.
CHARS_PER_BATCH = 262_144
BYTES_PER_BATCH = 160_000
CACHE_LINE_BYTES = 64
WORD_BITS = 64
# Below this many pairs, padding short texts to one length is cheaper than processing each size class separately.
SMALL_BATCH_PAIRS = 8_192
SHORT_TEXT_LENGTH = 31


class TextBatch:
    """A batch of texts encoded for pairwise comparison. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array, short_text_length: int = 0):
        self.sizes = pc.utf8_length(texts).fill_null(0).to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                [0, len(texts)], texts.cast(pa.string()).fill_null("")
            ),
            "",
        )
        codes = np.frombuffer(joined[0].as_py().encode("utf-32-le"), "<i4")
        # Remap the characters to dense codes starting at 1, which usually fit in a single byte.
        dense_codes = np.cumsum(np.bincount(codes, minlength=1) > 0)
        codes = dense_codes.astype(np.min_scalar_type(dense_codes[-1] + 1))[codes]

        # Bucket texts by length into zero-padded matrices, so that one long text does not pad all the others.
        self._size_class = np.frexp(np.maximum(self.sizes, short_text_length))[
            1
        ].astype(np.int16)
        self._column = np.zeros(len(texts), np.intp)
        self._matrices = {}
        for size_class in np.unique(self._size_class):
            in_class = self._size_class == size_class
            sizes = self.sizes[in_class]
            matrix = np.zeros((len(sizes), sizes.max()), codes.dtype)
            matrix[np.arange(sizes.max()) < sizes[:, None]] = codes[
                np.repeat(in_class, self.sizes)
            ]
            self._matrices[size_class] = np.ascontiguousarray(matrix.T)
            self._column[in_class] = np.arange(len(sizes))

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 2 * LCS length / combined length, in code points, for each pair of text indices."""
        return _similarity_ratio(
            self.lcs(left, right), self.sizes[left], self.sizes[right]
        )

    def ceiling(
        self, char_masks: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on `similarity` from each text's `signals.tally` bitmask."""
        mask_a = char_masks[left]
        mask_b = char_masks[right]
        size_a = self.sizes[left]
        size_b = self.sizes[right]
        uncounted = np.minimum(
            size_a - np.bitwise_count(mask_a), size_b - np.bitwise_count(mask_b)
        )
        return _similarity_ratio(
            np.bitwise_count(mask_a & mask_b) + uncounted, size_a, size_b
        )

    def lcs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lengths = np.zeros(len(left), np.int32)
        class_keys = self._size_class[left] * 32 + self._size_class[right]
        for class_key in np.flatnonzero(np.bincount(class_keys)):
            pair_indices = np.flatnonzero(class_keys == class_key)
            batch_size = 1 + CHARS_PER_BATCH // (
                2 ** (class_key // 32) + 2 ** (class_key % 32)
            )
            for pairs in np.split(
                pair_indices, range(batch_size, len(pair_indices), batch_size)
            ):
                lengths[pairs] = _lcs_by_antidiagonal(
                    self._columns(left[pairs]), self._columns(right[pairs])
                )
        return lengths

    def lcs_grid(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of LCS lengths, with one row per `left` index and one column per `right` index."""
        lengths = np.empty(
            (len(left), len(right)), np.min_scalar_type(self.sizes[right].max())
        )
        row_order = np.argsort(self.sizes[left])
        column_order = np.argsort(self._size_class[right], kind="stable")
        rows = left[row_order]
        columns = right[column_order]
        matrices = [
            self._columns(rows[class_slice]) for class_slice in self._class_runs(rows)
        ]
        for class_slice in self._class_runs(columns):
            class_columns = columns[class_slice]
            if self.sizes[class_columns].max() <= WORD_BITS:
                offset = 0
                for band in _lcs_bit_parallel(matrices, self._columns(class_columns)):
                    lengths[row_order[offset : offset + len(band)], class_slice] = band
                    offset += len(band)
            else:
                # Only one text per pair must fit in a machine word, so only pairs of two long texts need a DP table.
                fits_word = self.sizes[left] < WORD_BITS
                if fits_word.any():
                    lengths[fits_word, class_slice] = self.lcs_grid(
                        class_columns, left[fits_word]
                    ).T
                long_rows = left[~fits_word]
                long_lcs = self.lcs(
                    np.repeat(long_rows, len(class_columns)),
                    np.tile(class_columns, len(long_rows)),
                )
                lengths[~fits_word, class_slice] = long_lcs.reshape(
                    len(long_rows), len(class_columns)
                )
        return (
            lengths
            if np.array_equal(columns, right)
            else lengths.take(np.argsort(column_order), axis=1)
        )

    def _class_runs(self, indices: np.ndarray) -> list[slice]:
        boundaries = np.flatnonzero(np.diff(self._size_class[indices])) + 1
        return [slice(*bounds) for bounds in pairwise([0, *boundaries, len(indices)])]

    def _columns(self, indices: np.ndarray) -> np.ndarray:
        matrix = self._matrices[self._size_class[indices[0]]]
        return matrix[: self.sizes[indices].max()].take(self._column[indices], axis=1)


class WordSetBatch:
    """A batch of names, each given as its sorted, distinct words joined by spaces. Nulls are treated as empty sets."""

    def __init__(self, names: pa.Array):
        encoded = names.fill_null("").dictionary_encode()
        self.codes = encoded.indices.to_numpy().astype(np.int64)
        self._texts = TextBatch(encoded.dictionary)
        word_lists = pc.split_pattern(encoded.dictionary.cast(pa.string()), " ")
        self._words = word_lists.values.dictionary_encode()
        self._first_word = word_lists.offsets.to_numpy()
        self._word = self._words.indices.to_numpy().astype(np.int64)
        self._word_bits = np.bitwise_or.reduceat(
            1 << self._word % 63, self._first_word[:-1]
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token set ratio for each pair of name indices.

        This is the best `TextBatch.similarity` between any two of three strings: the shared words alone, and each
        name rewritten as the shared words followed by its remaining words.
        """
        left, right = self.codes[left], self.codes[right]
        scores = (
            (self._texts.sizes[left] > 0) & (self._texts.sizes[right] > 0)
        ).astype(float)
        unequal = np.flatnonzero((left != right) & (scores > 0))
        if not len(unequal):
            return scores
        pair_keys, inverse = np.unique(
            left[unequal] * len(self._word_bits) + right[unequal], return_inverse=True
        )
        scores[unequal] = self._compare(*np.divmod(pair_keys, len(self._word_bits)))[
            inverse
        ]
        return scores

    def similarity_grid(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the dictionary-encoded `left` by `right` similarity matrix as (distinct scores, index per pair)."""
        names_a, first_a, rows = np.unique(
            self.codes[left], return_index=True, return_inverse=True
        )
        names_b, first_b, columns = np.unique(
            self.codes[right], return_index=True, return_inverse=True
        )
        sizes = self._texts.sizes
        ratios, indices = _similarity_ratio_grid(
            self._texts.lcs_grid(names_a, names_b), sizes[names_a], sizes[names_b]
        )
        scores = [ratios]
        overlapping_pairs = np.flatnonzero(self._share_a_word(names_a, names_b))
        for start in range(0, len(overlapping_pairs), PAIRS_PER_BATCH):
            row, column = np.divmod(
                overlapping_pairs[start : start + PAIRS_PER_BATCH], len(names_b)
            )
            scores.append(self.similarity(left[first_a[row]], right[first_b[column]]))
        indices.put(overlapping_pairs, len(ratios) + np.arange(len(overlapping_pairs)))
        scores = np.concatenate(scores)
        used_indices = np.flatnonzero(np.bincount(indices.ravel()))
        encoded = pa.array(scores[used_indices]).dictionary_encode()
        codes = np.zeros(len(scores), np.min_scalar_type(len(encoded.dictionary)))
        codes[used_indices] = encoded.indices.to_numpy()
        return encoded.dictionary.to_numpy(), codes.take(indices).take(
            columns, axis=1
        ).take(rows, axis=0)

    def _share_a_word(self, names_a: np.ndarray, names_b: np.ndarray) -> np.ndarray:
        (counts_a, words_a), (counts_b, words_b) = self._words_of(
            names_a
        ), self._words_of(names_b)
        word_rows = np.repeat(np.arange(len(names_a)), counts_a)
        common = np.intersect1d(words_a, words_b)
        mask_a = np.isin(words_a, common)
        mask_b = np.isin(words_b, common)
        postings = np.zeros((len(common), len(names_b)), bool)
        postings[
            common.searchsorted(words_b[mask_b]),
            np.repeat(np.arange(len(names_b)), counts_b)[mask_b],
        ] = True
        postings = np.packbits(postings, axis=1)
        overlap_bits = np.zeros((len(names_a), postings.shape[1]), np.uint8)
        np.bitwise_or.at(
            overlap_bits,
            word_rows[mask_a],
            postings[common.searchsorted(words_a[mask_a])],
        )
        return np.unpackbits(overlap_bits, axis=1, count=len(names_b)).view(bool)

    def _words_of(self, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count of each name and a flat array of their word codes."""
        n_words = self._first_word[names + 1] - self._first_word[names]
        return n_words, self._word[ranges(self._first_word[names], n_words)]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # All three strings start with the shared words, so only each name's remaining words need an LCS.
        shared_sizes, lcs_lengths = np.zeros((2, len(left)), np.int32)
        may_overlap = self._word_bits[left] & self._word_bits[right] != 0
        lcs_lengths[~may_overlap] = self._texts.lcs(
            left[~may_overlap], right[~may_overlap]
        )

        names = np.r_[left[may_overlap], right[may_overlap]]
        other_names = np.r_[right[may_overlap], left[may_overlap]]
        diffs = TextBatch(
            self._own_words(names, other_names),
            SHORT_TEXT_LENGTH if len(names) < 2 * SMALL_BATCH_PAIRS else 0,
        )
        diff_left, diff_right = np.arange(len(names)).reshape(2, -1)
        prefix_sizes = self._texts.sizes[left[may_overlap]] - diffs.sizes[diff_left]
        shared_sizes[may_overlap] = np.maximum(
            prefix_sizes - (diffs.sizes[diff_left] > 0), 0
        )
        lcs_lengths[may_overlap] = prefix_sizes + diffs.lcs(diff_left, diff_right)

        size_left = self._texts.sizes[left]
        size_right = self._texts.sizes[right]
        min_sizes = np.minimum(size_left, size_right)
        return np.maximum(
            _similarity_ratio(shared_sizes, shared_sizes, min_sizes),
            _similarity_ratio(
                np.minimum(lcs_lengths, min_sizes), size_left, size_right
            ),
        )

    def _own_words(self, names: np.ndarray, other_names: np.ndarray) -> pa.Array:
        """Return the word set difference of each name and the corresponding entry in `other_names`."""
        n_words, words = self._words_of(names)
        ends = n_words.cumsum()
        distinct_others = np.flatnonzero(np.bincount(other_names))
        n_other_words, other_words = self._words_of(distinct_others)
        name_word_keys = pa.array(
            np.repeat(distinct_others, n_other_words) << 32 | other_words
        )
        in_diff = ~pc.is_in(
            np.repeat(other_names, n_words) << 32 | words, name_word_keys
        ).to_numpy(zero_copy_only=False)
        offsets = np.r_[0, in_diff.cumsum()[ends - 1]]
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._words.dictionary.take(words[in_diff])
            ),
            " ",
        )


def similarity(
    batch_cls: type[TextBatch | WordSetBatch], left: Column | str, right: Column | str
) -> Column:
    """Compute the row-wise similarity of two columns with an Arrow UDF."""

    def compare_rows(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        all_texts = pa.concat_arrays([texts_a, texts_b])
        return pa.array(
            batch_cls(all_texts).similarity(*np.arange(len(all_texts)).reshape(2, -1))
        )

    # The UDF is deterministic. Marking it nondeterministic only stops Catalyst from duplicating it in later filters.
    return F.arrow_udf(compare_rows, DoubleType()).asNondeterministic()(left, right)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - sizes.cumsum(), sizes)


def _similarity_ratio(
    lcs_lengths: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    return 2.0 * lcs_lengths / np.maximum(size_a + size_b, 1)


def _similarity_ratio_grid(
    lcs: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ratio lookup table and each pair's index into it.

    The table holds either one ratio per pair or every possible ratio, whichever is smaller.
    """
    n_lcs_values = int(lcs.max()) + 1
    n_sizes = int(sizes_a.max()) + int(sizes_b.max()) + 1
    if n_lcs_values * n_sizes >= lcs.size:
        return _similarity_ratio(lcs, sizes_a[:, None], sizes_b).ravel(), np.arange(
            lcs.size
        ).reshape(lcs.shape)
    indices = lcs.astype(np.intp)
    indices += n_lcs_values * sizes_a[:, None].astype(np.intp)
    indices += n_lcs_values * sizes_b.astype(np.intp)
    return (
        _similarity_ratio(
            np.arange(n_lcs_values), np.arange(n_sizes)[:, None], 0
        ).ravel(),
        indices,
    )


def _lcs_by_antidiagonal(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute LCS lengths of corresponding columns by DP anti-diagonal. Each depends only on the previous two."""
    height, width = len(left), len(right)
    # Padding must not match padding, so on one side it wraps around to the maximum code, which no character uses.
    left = left - (left == 0)
    second_previous, previous, current = np.zeros(
        (3, height + 1, left.shape[1]), np.min_scalar_type(height)
    )
    for diagonal in range(height + width - 1 if height and width else 0):
        top = max(0, diagonal - width + 1)
        bottom = min(height, diagonal + 1)
        is_match = (
            left[top:bottom] == right[diagonal - bottom + 1 : diagonal - top + 1][::-1]
        )
        skip_lcs = np.maximum(previous[top:bottom], previous[top + 1 : bottom + 1])
        np.maximum(
            skip_lcs,
            second_previous[top:bottom] + is_match.view(np.uint8),
            out=current[top + 1 : bottom + 1],
        )
        second_previous, previous, current = previous, current, second_previous
    return previous[height]


def _lcs_bit_parallel(
    matrices: Sequence[np.ndarray], right: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, in batches, the LCS lengths of every column of `matrices` against every column of `right`.

    Each DP row is a machine word with a 0 bit wherever the LCS grows; one addition gives the next row (Hyyro, 2004).
    """
    word_type = np.min_scalar_type(2 ** len(right) - 1).type
    text_indices = np.arange(right.shape[1])
    alphabet = np.unique(right[right > 0])
    code_to_symbol = np.zeros(
        int(max(matrix.max(initial=0) for matrix in [right, *matrices])) + 1, np.intp
    )
    code_to_symbol[alphabet] = np.arange(len(alphabet)) + 1
    match_masks = np.zeros((len(alphabet) + 1, len(text_indices)), word_type)
    for bit, symbols in enumerate(code_to_symbol[right]):
        match_masks[symbols, text_indices] |= word_type(1 << bit)
    # Symbol 0 represents padding and any character that does not occur in `right`.
    match_masks[0] = 0
    batch_size = 1 + BYTES_PER_BATCH // match_masks[0].nbytes
    buffers = [
        _allocate_aligned(batch_size * match_masks[0].nbytes)
        .view(word_type)
        .reshape(batch_size, -1)
        for _ in range(3)
    ]
    for matrix in matrices:
        for start in range(0, matrix.shape[1], batch_size):
            band = code_to_symbol[matrix[:, start : start + batch_size]]
            row, matches, sum_bits = (buffer[: band.shape[1]] for buffer in buffers)
            row.fill(~word_type(0))
            for symbols in band[band.any(axis=1)]:
                match_masks.take(symbols, axis=0, out=matches, mode="clip")
                matches &= row
                np.add(row, matches, out=sum_bits)
                row ^= matches
                row |= sum_bits
            yield _popcount(np.invert(row, out=row))


def _allocate_aligned(n_bytes: int) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned buffer so that no SIMD access spans two cache lines."""
    buffer = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
    return buffer[-buffer.ctypes.data % CACHE_LINE_BYTES :][:n_bytes]


def _popcount(words: np.ndarray) -> np.ndarray:
    """Count the set bits in each word. NumPy only vectorizes this for bytes, so 16-bit words are counted bytewise."""
    if words.itemsize != 2:
        return np.bitwise_count(words)
    packed_counts = np.bitwise_count(words.view(np.uint8)).view(np.uint16)
    packed_counts *= 0x0101
    packed_counts >>= 8
    return packed_counts.astype(np.uint8)

"""Represent texts as sets of 64-bit word shingle hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from billsift.llm.batches import lengths_to_offsets, ranges, run_start_mask

# Odd multiplier for combining word hashes into a shingle hash: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SKETCH_WORDS = 16


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's `width`-word shingles, in ascending order.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `width` words yields one
    shingle, or none if it has no words.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    codes = words.indices.to_numpy()
    is_nonempty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    n_words = np.bincount(
        word_lists.value_parent_indices().to_numpy()[is_nonempty], minlength=len(texts)
    )

    # Zero-pad each text so that short texts still fill one shingle.
    starts = lengths_to_offsets(n_words + width)
    hashes = np.zeros(starts[-1], np.uint64)
    hashes[ranges(starts[:-1], n_words)] = word_hashes[codes[is_nonempty]]
    shingles = np.zeros(len(hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles *= HASH_MULTIPLIER
        shingles += hashes[offset : offset + len(shingles)]

    counts = np.maximum(n_words - width + 1, np.sign(n_words))
    shingles_by_text = (
        np.sort(shingles[start : start + count].view(np.int64))
        for start, count in zip(starts, counts)
    )
    return [
        text_shingles[run_start_mask(text_shingles)]
        for text_shingles in shingles_by_text
    ]


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that is identical for equal shingle sets."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Return a bitmap of `SKETCH_WORDS` integers in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020).

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    n_bits = 64 * SKETCH_WORDS
    return np.packbits(np.bincount(shingles % n_bits, minlength=n_bits) % 2).view(
        np.int64
    )

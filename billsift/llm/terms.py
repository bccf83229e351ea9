"""Extract the terms used to compare texts: byte trigrams of their lowercased words.

Unlike whole words, trigrams also match inflected, compound and misspelt forms. There are at most `N_TERMS` of them, so
the vocabulary of any corpus can be counted exactly and broadcast to every task.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billsift.llm.batches import get_text_buffers

N_TERMS = 1 << 24
SPACE = ord(" ")
# Every non-alphanumeric ASCII character is a word separator.
_WORD_BYTE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)],
    np.int32,
)


class SparseVectors(NamedTuple):
    """Sparse vectors stored as parallel arrays (COO format), sorted by row index (`owners`)."""

    owners: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def count_terms(texts: pa.Array) -> SparseVectors:
    """Count term frequencies per text. Words are space-padded at both ends, and a term's id is its bytes as an integer."""
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    data = _WORD_BYTE_TABLE[data]
    in_word = data[1:-1] != SPACE
    terms = (data[:-2] << 16 | data[1:-1] << 8 | data[2:])[in_word]
    row_prefixes = np.repeat(np.arange(len(texts)) * N_TERMS, np.diff(offsets))[1:-1][
        in_word
    ]
    keys, counts = np.unique(row_prefixes | terms, return_counts=True)
    return SparseVectors(*np.divmod(keys, N_TERMS), counts)

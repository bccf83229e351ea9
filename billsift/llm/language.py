"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent 1- to 3-grams of lowercased words, with spaces marking word boundaries.
Each text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from billsift.llm.batches import (
    lengths_to_offsets,
    split_batches,
    run_start_mask,
    with_text_columns,
)
from billsift.operators.frames import aggregate_by

UNDETERMINED = "und"
# Maximum number of language profiles sent to the tasks.
MAX_LANGUAGES = 500

# An n-gram is packed into an integer as three code points, zero-padded. The high bits hold the text's index in its batch.
LETTER_BITS = 18
NGRAM_BITS = 3 * LETTER_BITS
SPACE = ord(" ")
POSITIONS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles. `ranks` has a row per language and a column per entry of the sorted `grams`, with -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    letters: np.ndarray

    def identify(self, texts: pa.Array) -> pa.RecordBatch:
        """Return the nearest language for each text, scored as 1 minus the normalized distance."""
        text_indices, ngrams, ranks = _rank_top_ngrams(
            *count_ngrams(texts, self.letters), self.size
        )
        columns = np.searchsorted(self.grams, ngrams)
        columns[self.grams[columns] != ngrams] = -1
        max_distances = (
            np.maximum(np.bincount(text_indices, minlength=len(texts)), 1) * self.size
        )
        distances = []
        for profile in self.ranks:
            profile_ranks = profile[columns]
            out_of_place = np.where(
                profile_ranks < 0, self.size, np.abs(profile_ranks - ranks)
            )
            distances.append(np.bincount(text_indices, out_of_place, len(texts)))
        distances = np.array([*distances, max_distances])
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        nearest = np.where(has_letter, distances.argmin(axis=0), len(self.languages))
        return pa.record_batch(
            {
                "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(nearest),
                "score": 1 - distances[nearest, np.arange(len(texts))] / max_distances,
            }
        )


def train_language_profiles(
    docs: DataFrame, profile_size: int = 400
) -> LanguageProfiles:
    """Count the n-grams of every `text` whose `lang` is not null, and keep each language's most frequent ones.

    Ties are broken by code point order. Input rows are not deduplicated.
    """
    letters = build_letter_table()
    labelled = docs.filter("lang IS NOT NULL").select("lang", "text")
    counts = labelled.mapInArrow(
        partial(_count_by_language, letters=letters),
        "lang string, gram bigint, n bigint",
    )
    ranked = aggregate_by(counts, ["lang", "gram"], "sum(n) AS n").selectExpr(
        "lang",
        "gram",
        "row_number() OVER (PARTITION BY lang ORDER BY n DESC, gram) AS place",
    )
    entries = (
        ranked.filter(f"place <= {profile_size}")
        .limit(MAX_LANGUAGES * profile_size + 1)
        .toArrow()
    )
    languages, rows = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    ngrams, columns = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    # The last column is a sentinel for out-of-vocabulary n-grams.
    ranks = np.full(
        (len(languages), len(ngrams) + 1), -1, np.min_scalar_type(-profile_size)
    )
    ranks[rows, columns] = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(),
        np.append(ngrams, 1 << NGRAM_BITS),
        ranks,
        profile_size,
        letters,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 (worst) to 1 (the full text's n-gram ranks match the language profile).

    Ties go to the first language in sorted order. Null texts and texts without letters get `und` with score 0, as
    do all texts if `profiles` has no languages.
    """
    return with_text_columns(docs, profiles.identify, "lang_pred string, score double")


def build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    characters = map(chr, range(1 << LETTER_BITS))
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE
        for char in characters
    )
    return np.fromiter(normalized, np.uint32)


def count_ngrams(
    texts: pa.Array, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, n-grams and counts for a batch of `texts`, sorted by text index and n-gram."""
    trigrams, counts = _count_trigrams(texts, letters)
    first, second = (
        trigrams >> np.uint64(offset * LETTER_BITS) & np.uint64(len(letters) - 1)
        for offset in (2, 1)
    )
    within_word_masks = {
        1: first != SPACE,
        2: (first != SPACE) | (second != SPACE),
        3: second != SPACE,
    }
    partial_counts = []
    for length, mask in within_word_masks.items():
        shift = np.uint64((3 - length) * LETTER_BITS)
        partial_counts.append(
            _sum_by_sorted_key(trigrams[mask] >> shift << shift, counts[mask])
        )
    keys, counts = _merge_counts(partial_counts)
    text_indices, ngrams = np.divmod(keys, np.uint64(1 << NGRAM_BITS))
    return text_indices.astype(np.int64), ngrams.astype(np.int64), counts


def _count_trigrams(
    texts: pa.Array, letters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count character trigrams per text. Shorter n-grams are derived from their prefixes."""
    padded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    text_indices = np.repeat(
        np.arange(len(padded), dtype=np.uint16), list(map(len, padded))
    )
    concatenated = "".join([*padded, "  "])
    partial_counts = []
    for start in range(0, len(text_indices), POSITIONS_AT_ONCE):
        keys = text_indices[start : start + POSITIONS_AT_ONCE].astype(np.uint64)
        code_points = np.frombuffer(
            concatenated[start : start + len(keys) + 2].encode("utf-32-le"), np.uint32
        )
        normalized = letters.take(code_points, mode="clip")
        for offset in range(3):
            keys <<= np.uint64(LETTER_BITS)
            keys |= normalized[offset : offset + len(keys)]
        partial_counts.append(np.unique(keys, return_counts=True))
    return _merge_counts(partial_counts)


def _merge_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (keys, counts) pairs, summing the counts by key."""
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    return _sum_by_sorted_key(keys[order], counts[order])


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(counts, starts)


def _rank_top_ngrams(
    text_indices: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return each text's `size` most frequent n-grams with their zero-based ranks."""
    order = np.argsort((text_indices << 40) - counts, kind="stable")
    ranks = (
        np.arange(len(order))
        - lengths_to_offsets(np.bincount(text_indices))[text_indices]
    )
    top_mask = ranks < size
    return text_indices[top_mask], ngrams[order[top_mask]], ranks[top_mask]


def _count_by_language(
    batches: Iterator[pa.RecordBatch], letters: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        grouped = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        lang_indices, ngrams, counts = count_ngrams(
            pc.binary_join(grouped["text_list"].combine_chunks(), " "), letters
        )
        yield pa.record_batch(
            {
                "lang": grouped["lang"].combine_chunks().take(lang_indices),
                "gram": ngrams,
                "n": counts,
            }
        )

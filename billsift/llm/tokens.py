"""Encode texts as token ids with a `tokenizers` vocabulary."""

import itertools
import json
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from billsift.llm.batches import lengths_to_offsets, run_start_mask, get_text_buffers

TOKEN_DTYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 96 << 20
# Python's memory overhead per cache entry, excluding the bytes of the word and its token ids.
CACHE_ENTRY_BYTES = 120
WORDS_PER_CALL = 256
# Bytes that can start a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class CachingEncoder:
    """Encoder that produces the same ids as the tokenizer in the JSON `definition`, without adding special tokens.

    A plain byte-level BPE never merges across the space before a word or the end of its letters. For such tokenizers,
    each repeated word is encoded once and cached, which is several times faster than encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _is_plain_byte_level_bpe(config)
        if self._by_word:
            added_tokens = {
                token["id"]: token["content"].encode()
                for token in config["added_tokens"]
            }
            id_to_token = {
                token_id: token for token, token_id in config["model"]["vocab"].items()
            } | added_tokens
            self._token_bytes = np.bincount(
                list(id_to_token), list(map(len, id_to_token.values()))
            ).astype(np.int64)
            self._starts_word = np.ones(256, bool)
            self._starts_word[
                [
                    *WHITESPACE_LEAD_BYTES,
                    *(content[0] for content in added_tokens.values()),
                ]
            ] = False
            self._ends_word = ~IS_LETTER & (np.arange(256) < 0x80)
            self._ends_word[list(b"".join(added_tokens.values()))] = False
            self._known, self._known_bytes = {}, 0

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._by_word:
            return [
                np.array(ids, TOKEN_DTYPE)
                for ids in self._encode_whole(texts.to_pylist())
            ]
        data, offsets = get_text_buffers(texts)
        boundaries = self._cuts(data, offsets)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        if self._known_bytes > MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        packed_ids = list(map(self._known.get, unique_words))
        encoded_misses = self._learn(
            [word for word, cached in zip(unique_words, packed_ids) if cached is None]
        )
        packed_ids = [cached or next(encoded_misses) for cached in packed_ids]
        # Cache only repeated words. Most distinct words occur once and would take up most of the memory.
        for i in np.flatnonzero(np.bincount(words.indices.to_numpy()) > 1).tolist():
            if unique_words[i] not in self._known:
                self._known[unique_words[i]] = packed_ids[i]
                self._known_bytes += (
                    len(unique_words[i]) + len(packed_ids[i]) + CACHE_ENTRY_BYTES
                )
        ids, word_starts = get_text_buffers(
            pa.array(packed_ids, pa.large_binary()).take(words.indices)
        )
        return np.split(
            ids.view(TOKEN_DTYPE),
            word_starts[np.searchsorted(boundaries, offsets[1:-1])]
            // TOKEN_DTYPE.itemsize,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that no token spans: text boundaries, spaces before words and ends of ASCII letter runs."""
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        spaces = spaces[
            self._starts_word[data[spaces + 1]]
            & ~np.isin(spaces + 1, offsets, kind="table")
        ]
        word_ends = (
            np.flatnonzero(IS_LETTER.take(data[:-1]) & self._ends_word.take(data[1:]))
            + 1
        )
        boundaries = np.sort(
            np.concatenate([spaces, word_ends, offsets]), kind="stable"
        )
        return boundaries[run_start_mask(boundaries)]

    def _encode_whole(self, texts: list[str]) -> Iterator[list[int]]:
        return (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )

    def _learn(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode `words` in batches, then split the ids by word using each token's byte length."""
        if not words:
            return iter(())
        joined = b"".join(words)
        starts = lengths_to_offsets(list(map(len, words)))
        data = np.frombuffer(joined + b" ", np.uint8)
        # Only a word with a leading space can be appended to another without their tokens merging.
        can_append = (
            (data[starts[:-1]] == ord(" "))
            & self._starts_word[data[starts[:-1] + 1]]
            & (np.diff(starts) > 1)
        )
        can_append[::WORDS_PER_CALL] = False
        batch_ranges = itertools.pairwise([*starts[:-1][~can_append], len(joined)])
        encoded = self._encode_whole(
            [joined[start:stop].decode() for start, stop in batch_ranges]
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), TOKEN_DTYPE)
        id_offsets = (
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), starts)
            * TOKEN_DTYPE.itemsize
        )
        id_bytes = ids.tobytes()
        return (
            id_bytes[start:stop]
            for start, stop in itertools.pairwise(id_offsets.tolist())
        )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether a tokenizer is a byte-level BPE that leaves its input unmodified and splits on the default regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )

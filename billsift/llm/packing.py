"""Pack tokenized documents into training sequences with online bounded-space bin packing (Csirik and Johnson, 2001).

Each task keeps a fixed number of windows (bins) open and assigns each document to the best-fitting one. If it fits in
none, the fullest window is emitted. Only windows still open at the end of a task are shuffled and merged.
"""

import bisect
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from billsift.llm.batches import map_batches, split_batches
from billsift.llm.tokens import TOKEN_DTYPE, CachingEncoder
from billsift.session import materialize

PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
WINDOW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "open": pa.bool_(),
        "ids": pa.binary(),
        "pieces": pa.list_(PIECE_TYPE),
    }
)
# A sequence id is partition id * IDS_PER_TASK + its index within the task. A merge uses the upper half of the id range
# of the first task whose open windows it receives, since a caller may run several merges in one task.
IDS_PER_TASK = 1 << 32
TASKS_PER_MERGE = 16
WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class PackingSettings:
    """Packing limits: sequences hold up to `length` tokens, and each task keeps up to `open_windows` of them open.

    A window that would be emitted with more than `max_gap` unused token slots is first filled with the start of the
    document that did not fit. If `max_gap` equals `length`, only documents longer than a sequence are split.
    """

    length: int = 2048
    open_windows: int = 64
    max_gap: int = 8

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_gap < 0:
            raise ValueError(
                "length and open_windows must be positive, and max_gap not negative"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack into rows of `sequence_id`, `ids`, `pieces` and `padding`.

    `ids` holds unpadded little-endian uint32 token ids. `padding` is the number of tokens a trainer must add to reach
    the full length, or 0 if the sequence length is a power of two. Each entry in `pieces` maps the `length` tokens at
    `offset` in the sequence to position `start` in document `doc_id`, which has `doc_tokens` tokens in total.

    A null or empty text produces only `end_id`, and a long text spans as many sequences as needed. Duplicate rows are
    each packed, null ids are preserved, and empty input gives empty output. Only `doc_id` and `text` are read.
    Best-fit ties go to the window that reached that remaining capacity first. Which documents share a sequence depends
    on the partitioning of `docs`, but not on downstream operations.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = from_arrow_schema(WINDOW_SCHEMA)
    pack_partition = partial(
        _pack_texts, definition=definition, end_id=end_id, settings=settings
    )
    windows = materialize(
        map_batches(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"), pack_partition, schema
        )
    )
    merged = (
        windows.where("open")
        .repartition(F.expr(f"sequence_id DIV {IDS_PER_TASK * TASKS_PER_MERGE}"))
        .sortWithinPartitions("sequence_id")
        .mapInArrow(partial(_merge_open_windows, settings=settings), schema)
    )
    n_tokens_expr = f"(length(ids) DIV {TOKEN_DTYPE.itemsize})"
    padding_expr = f"if(bit_count({n_tokens_expr}) = 1, 0, {settings.length} - {n_tokens_expr}) AS padding"
    return (
        windows.where("NOT open")
        .union(merged)
        .selectExpr("sequence_id", "ids", "pieces", padding_expr)
    )


class Piece(NamedTuple):
    """A contiguous slice of token `ids`, beginning at `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


@dataclass
class Window:
    """A sequence being packed, with `room` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    open: bool = True

    def add(self, piece: Piece) -> "Window":
        # Copy the slice so an open window does not keep a long document's entire token array in memory.
        self.pieces.append(piece._replace(ids=piece.ids.copy()))
        self.room -= len(piece.ids)
        return self

    def close(self) -> "Window":
        self.open = False
        return self


class SequencePacker:
    """Best-fit packer that tracks one task's open `windows`, sorted fullest first."""

    def __init__(self, settings: PackingSettings):
        self.windows: list[Window] = []
        self._settings = settings
        self._limit = settings.open_windows

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack `pieces` in order, yielding windows as they close."""
        length = self._settings.length
        for piece in pieces:
            while len(piece.ids) >= length:
                head, piece = piece.cut(length)
                yield Window(length).add(head).close()
            if len(piece.ids):
                yield from self._place_short(piece)

    def drain(self) -> Iterator[Window]:
        """Close and yield all windows, repacking the emptiest into the others until one remains."""
        while len(self.windows) > 1:
            self._limit = len(self.windows) - 1
            yield from self.place(self.windows.pop().pieces)
        if self.windows:
            yield self.windows.pop().close()

    def _place_short(self, piece: Piece) -> Iterator[Window]:
        best_fit_idx = bisect.bisect_left(
            self.windows, len(piece.ids), key=lambda window: window.room
        )
        if best_fit_idx < len(self.windows):
            target = self.windows.pop(best_fit_idx)
        else:
            target = Window(self._settings.length)
            if len(self.windows) >= self._limit:
                fullest = self.windows.pop(0)
                if fullest.room > self._settings.max_gap:
                    head, piece = piece.cut(fullest.room)
                    fullest.add(head)
                yield fullest.close()
        if target.add(piece).room:
            bisect.insort(self.windows, target, key=lambda window: window.room)
        else:
            yield target.close()


def _pack_texts(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    end_id: int,
    settings: PackingSettings,
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[Piece]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or CachingEncoder(definition)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"]), strict=True
            ):
                yield Piece(
                    doc_id,
                    0,
                    len(token_ids) + 1,
                    np.append(token_ids, TOKEN_DTYPE.type(end_id)),
                )

    packer = SequencePacker(settings)
    first_id = TaskContext.get().partitionId() * IDS_PER_TASK
    return _to_batches(
        itertools.chain(packer.place(tokenize_documents()), packer.windows), first_id
    )


def _merge_open_windows(
    batches: Iterator[pa.RecordBatch], settings: PackingSettings
) -> Iterator[pa.RecordBatch]:
    open_windows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    if (first_window := next(open_windows, None)) is None:
        return iter(())

    def iter_pieces() -> Iterator[Piece]:
        for window in itertools.chain([first_window], open_windows):
            token_ids = np.frombuffer(window["ids"], TOKEN_DTYPE)
            for piece in window["pieces"]:
                yield Piece(
                    piece["doc_id"],
                    piece["start"],
                    piece["doc_tokens"],
                    token_ids[piece["offset"] :][: piece["length"]],
                )

    packer = SequencePacker(settings)
    first_id = (
        first_window["sequence_id"] // IDS_PER_TASK * IDS_PER_TASK + IDS_PER_TASK // 2
    )
    return _to_batches(
        itertools.chain(packer.place(iter_pieces()), packer.drain()), first_id
    )


def _to_batches(windows: Iterator[Window], first_id: int) -> Iterator[pa.RecordBatch]:
    def to_row(sequence_id: int, window: Window) -> dict:
        offsets = itertools.accumulate(
            (len(piece.ids) for piece in window.pieces), initial=0
        )
        return {
            "sequence_id": sequence_id,
            "open": window.open,
            "ids": b"".join(piece.ids for piece in window.pieces),
            "pieces": [
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
                for piece, offset in zip(window.pieces, offsets)
            ],
        }

    for rows in itertools.batched(
        itertools.starmap(to_row, enumerate(windows, first_id)), WINDOWS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(rows, WINDOW_SCHEMA)

"""Online, bounded-space bin packing of tokenised documents into training sequences.

Each task keeps a fixed number of windows (bins) open and places pieces by best fit. If a piece fits in none, the
fullest window is closed to make room. Only windows still open at the end of a partition are shuffled and merged.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from visitcast.llm.bpe import ID_BYTES
from visitcast.sources.tables import materialise

# Sequence id layout, from high to low bits: partition or merge group id, a one-bit merged flag, and a counter.
_COUNTER_BITS = 32
_TASKS_PER_MERGE = 32
_WINDOWS_PER_BATCH = 256
_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary()), ("is_leftover", pa.bool_())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Each sequence holds `capacity` tokens, and `end_id` is appended to every document.

    Documents longer than `capacity` are split. Otherwise, a document is split only to fill a window that would close
    with more than `max_padding` unused positions. Set `max_padding=capacity` to disable these extra splits.
    """

    end_id: int
    capacity: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_windows) < 1 or self.max_padding < 0:
            raise ValueError(f"not a usable packing: {self}")


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, length: int) -> "Piece":
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_BYTES : (start + length) * ID_BYTES],
        )


@dataclass
class Window:
    """A bin that accumulates the pieces of one training sequence."""

    free: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= piece.length


def pack_best_fit(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[Window]:
    """Pack pieces of at most `capacity` tokens by online best fit. Windows left open are flagged as leftovers."""
    get_free_space, windows = attrgetter("free"), []
    for piece in pieces:
        if len(windows) == config.open_windows and piece.length > windows[-1].free:
            fullest = windows.pop(0)
            if (free_space := fullest.free) > config.max_padding:
                fullest.add(piece.part(0, free_space))
                piece = piece.part(free_space, piece.length - free_space)
            yield fullest
        best_index = bisect_left(windows, piece.length, key=get_free_space)
        window = (
            windows.pop(best_index)
            if best_index < len(windows)
            else Window(config.capacity)
        )
        window.add(piece)
        if window.free:
            insort(windows, window, key=get_free_space)
        else:
            yield window
    yield from (replace(window, is_leftover=True) for window in windows)


def merge_leftovers(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[Window]:
    """Repack a bounded number of pieces by best-fit decreasing, then repack underfilled windows sequentially."""
    sorted_pieces = sorted(
        pieces,
        key=lambda piece: (-piece.length, piece.doc_id or 0, piece.start, piece.ids),
    )
    remaining_pieces = []
    for window in pack_best_fit(
        sorted_pieces, replace(config, open_windows=len(sorted_pieces) + 1)
    ):
        if window.free > config.max_padding:
            remaining_pieces += window.pieces
        else:
            yield window
    yield from pack_best_fit(remaining_pieces, replace(config, open_windows=1))


def pack_documents(encoded: DataFrame, config: PackingConfig) -> DataFrame:
    """Pack (doc_id, ids) rows and return (doc_id, start, length, doc_tokens, sequence_id, offset, ids) per piece.

    `start` is the piece's token offset in its document, and `offset` in its sequence. Every token is in exactly one
    piece. At most one sequence per 32 input partitions has more than `max_padding` unused positions.

    Null `ids` are treated as empty, leaving only the end token. All rows are packed, including duplicates and rows with
    a null doc_id; other columns are ignored. Which documents share a sequence depends on the input partitioning.
    The first pass is materialised so that losing an executor cannot change its result.
    """
    end_token = config.end_id.to_bytes(ID_BYTES, "little")

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in batches:
            for doc_id, value in zip(
                batch["doc_id"].to_pylist(), batch["ids"], strict=True
            ):
                ids = (value.as_py() or b"") + end_token
                doc = Piece(doc_id, len(ids) // ID_BYTES, 0, ids)
                yield from (
                    doc.part(start, config.capacity)
                    for start in range(0, doc.length, config.capacity)
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            pack_best_fit(iter_pieces(batches), config),
            2 * TaskContext.get().partitionId(),
        )

    def merge_group(leftovers: pa.Table) -> pa.Table:
        pieces = (Piece(**row) for row in leftovers.select(Piece._fields).to_pylist())
        batches = _to_record_batches(
            merge_leftovers(pieces, config), 2 * leftovers["merge"][0].as_py() + 1
        )
        return pa.Table.from_batches(batches, _PIECE_SCHEMA)

    schema = from_arrow_schema(_PIECE_SCHEMA)
    packed = materialise(
        encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(
            pack_partition, schema
        )
    )
    merge_key = F.expr(
        f"shiftright(sequence_id, {_COUNTER_BITS + 1}) DIV {_TASKS_PER_MERGE}"
    )
    merged = (
        packed.where("is_leftover")
        .withColumn("merge", merge_key)
        .groupBy("merge")
        .applyInArrow(merge_group, schema)
    )
    return packed.where("NOT is_leftover").unionByName(merged).drop("is_leftover")


def _to_record_batches(
    windows: Iterator[Window], id_prefix: int
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(
        enumerate(windows, id_prefix << _COUNTER_BITS), _WINDOWS_PER_BATCH
    ):
        rows = []
        for sequence_id, window in window_batch:
            placement = {
                "sequence_id": sequence_id,
                "offset": 0,
                "is_leftover": window.is_leftover,
            }
            for piece in window.pieces:
                rows.append({**piece._asdict(), "length": piece.length, **placement})
                placement["offset"] += piece.length
        yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig, padding_id: int
) -> DataFrame:
    """Build (sequence_id, n_tokens, offsets, ids) training rows. `offsets` marks piece starts for attention masks.

    Sequences are padded to `capacity` unless their token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    num_bytes = F.expr(
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {config.capacity})) * {ID_BYTES}"
    )
    padded = F.rpad(
        token_ids, num_bytes, F.lit(padding_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )

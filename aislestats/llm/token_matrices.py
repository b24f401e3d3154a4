"""Training-ready matrices of token ids, packed by best-fit decreasing (Ding et al., ICML 2024).

Each task encodes its documents, packs them shard by shard and writes the matrices, so neither texts
nor ids are shuffled. A shard fills thousands of sequences, so the extra padding compared with
packing the whole corpus at once is negligible.

The output is a Parquet table with one row per matrix. Three arrays are stored as ``.npy`` bytes:

- ``input_ids``: one right-padded sequence per row, in the smallest dtype that fits the ids.
- ``position_ids``: the same shape, with positions restarting at 0 in every segment.
- ``cu_seqlens``: segment boundaries in the flattened matrix, in the format that variable-length
  attention expects. Padding counts as a separate segment.

``pieces`` maps each ``row`` and ``offset`` to the document piece stored there.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aislestats.llm.batches import (
    to_binary_array,
    sizes_to_bounds,
    flatten_to_bytes,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from aislestats.llm.frames import broadcast_with_class
from aislestats.llm.tokens import (
    SEQUENCE_TOKENS,
    TOKEN_TYPE,
    DocumentEncoder,
    select_encoder_inputs,
)

SHARD_TOKENS = 8 << 20
MATRIX_ROWS = 128
PAD_ID = 0

_PLACED_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, row bigint, offset bigint"
)
_MATRICES_SCHEMA = f"input_ids binary, position_ids binary, cu_seqlens binary, pieces array<struct<{_PLACED_PIECE_SCHEMA}>>"

# Each row holds a large matrix, so the Parquet writer must check its buffer sizes every few rows.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 16,
}


def write_token_matrices(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    capacity: int = SEQUENCE_TOKENS,
    matrix_rows: int = MATRIX_ROWS,
    shard_tokens: int = SHARD_TOKENS,
    pad_id: int = PAD_ID,
) -> DataFrame:
    """Tokenize and pack ``docs``, write them to ``path`` and return the table with ``matrix_id``.

    Only documents longer than ``capacity`` tokens are split, and none are truncated. A null or
    empty text encodes to just the end token. All rows are written, including duplicates and those
    with a null id, and pieces of equal length are packed in input order. Extra columns are ignored,
    and empty input produces an empty table. ``path`` must not exist yet. Spark commits the files,
    so task retries do not create duplicate output.
    """
    if min(capacity, matrix_rows) < 1:
        raise ValueError("capacity and matrix_rows must be at least 1")
    broadcast_encoder = broadcast_with_class(docs.sparkSession, encoder)
    pad_value = np.min_scalar_type(max(encoder.largest_id, pad_id)).type(pad_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(
            broadcast_encoder.value.pieces(batches, capacity), shard_tokens
        ):
            sequence_ids, offsets = best_fit_decreasing(
                shard["length"].to_pylist(), capacity
            )
            order = np.lexsort((offsets, sequence_ids))
            split_points = (
                np.flatnonzero(np.diff(sequence_ids[order] // matrix_rows)) + 1
            )
            for piece_indices in np.split(order, split_points):
                positions = (
                    sequence_ids[piece_indices] % matrix_rows,
                    offsets[piece_indices],
                )
                yield _build_matrix(
                    shard.take(piece_indices), *positions, capacity, pad_value
                )

    matrices = select_encoder_inputs(docs).mapInArrow(pack_partition, _MATRICES_SCHEMA)
    matrices = matrices.selectExpr("monotonically_increasing_id() AS matrix_id", "*")
    matrices.write.options(**_WRITE_OPTIONS).parquet(path)
    return docs.sparkSession.read.schema(matrices.schema).parquet(path)


def unpack_pieces(matrices: DataFrame) -> DataFrame:
    """Return one row per piece, with its position and ``ids`` as little-endian 32-bit integers."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for matrix_id, serialized_ids, piece_list in zip(*batch.columns):
                input_ids = load_array(serialized_ids.as_py())
                pieces = pa.RecordBatch.from_struct_array(piece_list.values)
                row, offset, length = (
                    pieces[name].to_numpy() for name in ("row", "offset", "length")
                )
                ids = input_ids.ravel()[
                    concat_ranges(row * input_ids.shape[1] + offset, length)
                ]
                ids = to_binary_array(
                    ids.astype(TOKEN_TYPE), sizes_to_bounds(length)
                ).cast(pa.binary())
                pieces = pieces.append_column(
                    "matrix_id", pa.repeat(matrix_id, len(pieces))
                )
                yield pieces.append_column("ids", ids)

    packed = matrices.select("matrix_id", "input_ids", "pieces")
    return packed.mapInArrow(
        unpack_partition, f"{_PLACED_PIECE_SCHEMA}, matrix_id bigint, ids binary"
    )


def load_array(npy_bytes: bytes) -> np.ndarray:
    """Deserialize one of a stored matrix's arrays from ``.npy`` bytes."""
    return np.load(io.BytesIO(npy_bytes))


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack items into sequences and return each item's sequence id and offset.

    Items are placed longest first, each into the fullest sequence with enough free space.
    """
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    capacity_tree = _CapacitySegmentTree(capacity)
    num_sequences = 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence_id, free_space = capacity_tree.take_tightest(lengths[i]) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[i], offsets[i] = sequence_id, capacity - free_space
        capacity_tree.put(sequence_id, free_space - lengths[i])
    return sequence_ids, offsets


class _CapacitySegmentTree:
    """Segment tree of sequences keyed by free space. Each node stores its subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._sequences: list[list[int]] = [[] for _ in range(self._leaves)]

    def put(self, sequence_id: int, free_space: int) -> None:
        if free_space:
            self._sequences[free_space].append(sequence_id)
            self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and free space, or None."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        if len(self._sequences[free_space]) == 1:
            self._set_leaf(free_space, 0)
        return self._sequences[free_space].pop(), free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = value
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Buffer batches of pieces, yielding a shard at ``shard_tokens`` tokens or the end of input."""
    buffer, num_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        num_tokens += batch["length"].to_numpy().sum()
        if num_tokens >= shard_tokens:
            shard = pa.concat_batches(buffer)
            buffer = []
            num_tokens = 0
            yield shard
    if buffer:
        yield pa.concat_batches(buffer)


def _build_matrix(
    pieces: pa.RecordBatch,
    row: np.ndarray,
    offset: np.ndarray,
    capacity: int,
    pad_value: np.integer,
) -> pa.RecordBatch:
    starts = row * capacity + offset
    lengths = pieces["length"].to_numpy()
    input_ids = np.full((row.max() + 1, capacity), pad_value)
    input_ids.ravel()[concat_ranges(starts, lengths)] = flatten_to_bytes(pieces["ids"])[
        0
    ].view(TOKEN_TYPE)
    cu_seqlens = np.unique([*starts, *(starts + lengths), input_ids.size])
    position_ids = concat_ranges(0, np.diff(cu_seqlens)).reshape(input_ids.shape)
    piece_metadata = {
        name: pieces[name] for name in ("doc_id", "piece", "start", "length")
    }
    matrix = {
        "input_ids": [_to_npy_bytes(input_ids)],
        "position_ids": [
            _to_npy_bytes(position_ids.astype(np.min_scalar_type(capacity)))
        ],
        "cu_seqlens": [_to_npy_bytes(cu_seqlens.astype(np.int32))],
        "pieces": to_list_array(
            to_struct_array(**piece_metadata, row=row, offset=offset),
            np.array([0, len(row)]),
        ),
    }
    return pa.record_batch(matrix)


def _to_npy_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()

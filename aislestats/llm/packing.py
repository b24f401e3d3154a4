"""Pack the pieces of a corpus into as few sequences as possible.

Only the length histogram, which has at most ``capacity`` rows, is collected to the driver. The
packing plan built from it allocates slots for each length, and each piece is joined to its slot by
its rank among pieces of the same length. Token ids are excluded from the ranking step.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from aislestats.llm.packing_plan import (
    SIZE_GROUPS,
    SMALL_LENGTH_RATIO,
    Layout,
    plan_sequences,
)
from aislestats.llm.tokens import SEQUENCE_TOKENS
from aislestats.operators.bounded import collect_at_most, create_small_dataframe
from aislestats.operators.ordering import with_position
from aislestats.storage.workspace import materialize

_SLOTS_SCHEMA = (
    "size bigint, first_rank bigint, end_rank bigint, copies bigint, first_sequence bigint, "
    "first_offset bigint"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    size_groups: int = SIZE_GROUPS,
    small_share: float = SMALL_LENGTH_RATIO,
) -> DataFrame:
    """Pack rows contiguously by ``length``, adding a zero-based ``sequence_id`` and ``offset``.

    Raises an error if a length is null or outside 1 to ``capacity``. Duplicate rows each get a
    slot. Pieces of equal length are ranked by a hash of ``doc_id`` and ``piece``, regardless of
    input order. Existing columns with the two output names are overwritten; others pass through.
    """
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            col("length").cast("bigint"),
            xxhash64("doc_id", "piece").alias("draw"),
            monotonically_increasing_id().alias("row_id"),
            struct("*").alias("row"),
        )
    )
    histogram = dict(
        collect_at_most(rows.groupBy("length").count(), capacity, "lengths")
    )
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every length must be from 1 to {capacity}")

    layouts = plan_sequences(histogram, capacity, size_groups, small_share)
    slots = create_small_dataframe(
        pieces.sparkSession, list(_iter_slots(layouts)), _SLOTS_SCHEMA
    )
    join_condition = expr(
        "length = size AND position > first_rank AND position <= end_rank"
    )
    slot_index_sql = "(position - 1 - first_rank)"
    assignments = (
        with_position(rows.drop("row"), ["length"], ["draw", "row_id"])
        .join(broadcast(slots), join_condition)
        .selectExpr(
            "row_id",
            f"first_sequence + {slot_index_sql} DIV copies AS sequence_id",
            f"first_offset + {slot_index_sql} % copies * size AS offset",
        )
    )
    return rows.join(assignments, "row_id").select("row.*", "sequence_id", "offset")


def _iter_slots(layouts: Mapping[Layout, int]) -> Iterator[tuple[int, ...]]:
    """Yield one row per layout and length, with its rank range and starting sequence and offset."""
    next_rank, sequence_id = Counter(), 0
    for layout, count in sorted(layouts.items(), reverse=True):
        offset = 0
        for size, copies in Counter(layout).items():
            yield size, next_rank[size], next_rank[
                size
            ] + count * copies, copies, sequence_id, offset
            next_rank[size] += count * copies
            offset += size * copies
        sequence_id += count

"""Running aggregates, row numbers and lag values for groups of any size.

A plain window processes a whole group in one task. Here rows are first range-partitioned into
consecutive blocks of roughly equal size, splitting large groups as needed. Windows run within each
block, and groups that cross a block boundary are then corrected with the carryover from the other
blocks. The carryover has at most two rows per block, so it is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from aislestats.storage.workspace import materialize

_BLOCK_COLUMN = "_block"
_GLOBAL_GROUP_COLUMN = "_one_group"


@dataclass(frozen=True)
class RunningAggregate:
    """The sum, minimum or maximum of ``column`` from the start of the group up to each row.

    ``reverse`` starts from the end of the group instead. ``exclusive`` excludes the current row.
    """

    fold: Literal["sum", "min", "max"]
    column: str
    reverse: bool = False
    exclusive: bool = False

    def aggregate(self) -> Column:
        """Return the aggregate expression without a window."""
        return call_function(self.fold, col(self.column))

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the running aggregate as a plain window expression."""
        direction = desc if self.reverse else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame_end = -1 if self.exclusive else Window.currentRow
        return self.aggregate().over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which can be null."""
        if self.fold == "sum":
            return coalesce(left + right, left, right)
        return least(left, right) if self.fold == "min" else greatest(left, right)


def with_running_aggregates(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add the named running aggregates per group of non-null ``keys``, in ascending ``order``.

    Without keys, all rows form one group. Rows that tie in ``order`` can't be split across blocks.
    """
    if not keys:
        keyed = df.withColumn(_GLOBAL_GROUP_COLUMN, lit(0))
        return with_running_aggregates(
            keyed, [_GLOBAL_GROUP_COLUMN], order, **aggs
        ).drop(_GLOBAL_GROUP_COLUMN)

    # Range boundaries are sampled, so materialize to ensure every consumer sees the same blocks.
    blocks = df.repartitionByRange(*keys, *order).withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    )
    blocks = materialize(blocks)
    local_aggs = {
        name: agg.over([_BLOCK_COLUMN, *keys], order) for name, agg in aggs.items()
    }
    merged_aggs = {
        name: agg.merge(col(name), col(f"_outside.{name}"))
        for name, agg in aggs.items()
    }
    return (
        blocks.withColumns(local_aggs)
        .join(
            broadcast(_compute_block_carryover(blocks, keys, aggs)),
            [_BLOCK_COLUMN, *keys],
            "left",
        )
        .withColumns(merged_aggs)
        .select(*df.columns, *aggs)
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    with_ones = df.withColumn("_one", lit(1))
    return with_running_aggregates(
        with_ones, keys, order, position=RunningAggregate("sum", "_one")
    ).drop("_one")


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the preceding row's ``order`` columns, or null for a group's first row."""
    with_sort_key = df.withColumn("_here", struct(*order))
    previous = RunningAggregate("max", "_here", exclusive=True)
    return with_running_aggregates(with_sort_key, keys, order, previous=previous).drop(
        "_here"
    )


def _compute_block_carryover(
    blocks: DataFrame, keys: Sequence[str], aggs: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the partial aggregates carried over from other blocks, per block and group.

    Only the last group of a block can continue into the next block.
    """
    last_groups = (
        blocks.groupBy(_BLOCK_COLUMN)
        .agg(F.max(struct(*keys)).alias("last"))
        .select("last.*")
    )
    subtotals = (
        blocks.join(broadcast(last_groups), list(keys), "left_semi")
        .groupBy(_BLOCK_COLUMN, *keys)
        .agg(*[agg.aggregate().alias(name) for name, agg in aggs.items()])
    )
    carryover_columns = [
        RunningAggregate(agg.fold, name, agg.reverse, exclusive=True)
        .over(keys, [_BLOCK_COLUMN])
        .alias(name)
        for name, agg in aggs.items()
    ]
    return subtotals.select(
        _BLOCK_COLUMN, *keys, struct(*carryover_columns).alias("_outside")
    )

"""Exact co-occurrence counts for item pairs that share at least two groups, such as baskets.

Enumerating all pairs in every group is quadratic in the largest group's size, so one bulk order or
crawler session would dominate the job. Three optimizations avoid this without changing the result.

* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). If two items share two groups, at
  least one is neither item's largest. Candidate pairs are therefore generated from all of an item's
  groups *except* its largest, and one lookup per candidate adds the only group this can miss.
* *Large* groups are excluded from the self-join. Items in the same set of large groups form an
  equivalence class and only classes are compared, so a crawler that visits every item adds no work.
* Class overlaps are counted within tasks, which emit only those that can affect the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from aislestats.operators.ordering import with_position
from aislestats.operators.overlaps import count_overlaps
from aislestats.operators.ranking import top_per_group
from aislestats.operators.skew import HotKeys, salted_join
from aislestats.storage.workspace import materialize, materialize_scoped

# Groups with more items than this are large. This affects the counting strategy, not the result.
LARGE_GROUP_SIZE = 32
_BLOCK_SIZE_MULTIPLIER = 32

_PAIR_COLUMNS = ["item", "other", "shared", "item_groups", "other_groups", "all_groups"]


def find_frequent_pairs(
    memberships: DataFrame, crowd_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return each pair ``item`` < ``other`` that co-occurs in at least two groups.

    ``memberships`` holds non-null ``group`` and ``item`` values; duplicates are ignored. ``shared``
    counts the groups containing both items, ``item_groups`` and ``other_groups`` count those
    containing each item, and ``all_groups`` is the total number of groups.
    """
    return _compute_cooccurrences(memberships, None, crowd_size).select(*_PAIR_COLUMNS)


def find_top_cooccurring_items(
    memberships: DataFrame, top_n: int, crowd_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return the ``top_n`` items that co-occur most with each ``item``, in at least two groups.

    The columns are those of ``find_frequent_pairs`` plus ``rank``. Ties are broken by ascending
    ``other``.
    """
    return _compute_cooccurrences(memberships, top_n, crowd_size).select(
        *_PAIR_COLUMNS, "rank"
    )


def _compute_cooccurrences(
    memberships: DataFrame, needed: int | None, crowd_size: int
) -> DataFrame:
    """Return the top ``needed`` pairs per item, or every pair once if ``needed`` is None."""
    count_pairs = partial(_count_pairs, memberships, needed, crowd_size)
    return materialize_scoped(memberships.sparkSession, count_pairs)


def _count_pairs(
    memberships: DataFrame, needed: int | None, crowd_size: int
) -> DataFrame:
    members = materialize(memberships.select("group", "item").distinct())
    # Assign group ids in ascending size order, so an item's largest group has its highest group id.
    group_sizes = (
        members.groupBy("group").agg(count("*").alias("size")).orderBy("size", "group")
    )
    groups = materialize(
        group_sizes.withColumn("group_id", monotonically_increasing_id())
    )
    members = materialize(salted_join(members, groups, ["group"]).drop("group"))

    # Two XOR-aggregated 64-bit hashes give a fixed-size fingerprint of an item's large groups.
    is_large_group = col("size") > crowd_size
    hashes = [
        bit_xor(when(is_large_group, xxhash64("group_id", lit(seed))))
        for seed in (0, 1)
    ]
    items = members.groupBy("item").agg(
        count("*").alias("groups"),
        F.max("group_id").alias("largest"),
        when(bool_or(is_large_group), array(*hashes)).alias("crowds"),
    )
    # Assign order-preserving integer ids to avoid joining and ranking on long item names.
    items = with_position(items.filter("groups >= 2"), [], ["item"])
    items = _with_equivalence_class(
        materialize(items.withColumnRenamed("position", "id"))
    )
    members = salted_join(members.filter("size >= 2"), items, ["item"])
    members = materialize(
        members.select("group_id", "size", "id", "largest", "class", "first_id")
    )

    pairs = _count_small_group_pairs(members.filter(~is_large_group))
    large_group_members = members.filter(
        is_large_group & (col("id") == col("first_id"))
    )
    if large_group_members.isEmpty():
        pairs = _symmetrize_pairs(pairs)
    else:
        pairs = _add_large_group_pairs(
            materialize(pairs), large_group_members, items, needed, crowd_size
        )
    if needed is None:
        pairs = materialize(pairs.filter("id < other_id"))
    else:
        pairs = materialize(
            top_per_group(pairs, ["id"], [desc("shared"), "other_id"], needed)
        )

    for join_key, alias in (("id", "item"), ("other_id", "other")):
        item_lookup = items.selectExpr(
            f"id AS {join_key}", f"item AS {alias}", f"groups AS {alias}_groups"
        )
        pairs = salted_join(pairs, item_lookup, [join_key])
    return pairs.withColumn("all_groups", groups.agg(count("*")).scalar())


def _with_equivalence_class(items: DataFrame) -> DataFrame:
    """Add a ``class`` id for each distinct ``crowds`` fingerprint, ordered by ``first_id``.

    The class is null for items that are not in any large group.
    """
    classes = (
        items.filter("crowds IS NOT NULL")
        .groupBy("crowds")
        .agg(F.min("id").alias("first_id"))
    )
    classes = with_position(classes, [], ["first_id"]).withColumnRenamed(
        "position", "class"
    )
    return materialize(salted_join(items, classes, ["crowds"], "left"))


def _count_small_group_pairs(small_group_members: DataFrame) -> DataFrame:
    """Return candidate pairs from small groups, with the number of ``shared`` small groups.

    If both items have a class, ``member`` is the lower class id and ``other`` is the higher.
    """
    prefix_members = small_group_members.filter("group_id < largest")
    left, right = (
        prefix_members.selectExpr("group_id", f"struct(largest, id, class) AS {side}")
        for side in ("one", "two")
    )
    # The self-join can miss only one shared group: the smaller of the two items' largest groups.
    # The structs compare on ``largest`` first, so that group is always ``one.largest``.
    candidates = (
        left.join(right, "group_id")
        .filter("one < two")
        .selectExpr(
            "one.id",
            "two.id AS other_id",
            "one.largest AS group_id",
            "if(one.class + two.class IS NULL, NULL, least(one.class, two.class)) AS member",
            "greatest(one.class, two.class) AS other",
        )
        .groupBy("id", "other_id", "group_id", "member", "other")
        .count()
    )
    membership_lookup = small_group_members.selectExpr(
        "group_id", "id AS other_id", "1 AS in_largest"
    )
    return (
        candidates.join(membership_lookup, ["group_id", "other_id"], "left")
        .withColumn("shared", expr("count + coalesce(in_largest, 0)"))
        .filter("shared >= 2 OR member IS NOT NULL")
        .select("id", "other_id", "member", "other", "shared")
    )


def _add_large_group_pairs(
    small_group_pairs: DataFrame,
    large_group_members: DataFrame,
    items: DataFrame,
    needed: int | None,
    crowd_size: int,
) -> DataFrame:
    """Add large-group counts to ``small_group_pairs``, plus the pairs found only in large groups.

    Items in a class have identical large-group counts, so a top-N query only needs the first
    ``needed + 1`` of each class. The extra item is required because self-pairs are dropped.
    """
    limit = None if needed is None else needed + 1
    block_size = crowd_size * _BLOCK_SIZE_MULTIPLIER
    memberships = large_group_members.selectExpr("group_id", "class AS member")
    requested_pairs = small_group_pairs.filter("member IS NOT NULL")
    overlaps = materialize(
        count_overlaps(memberships, requested_pairs, limit, block_size)
    )
    large_group_counts = overlaps.withColumnRenamed("shared", "in_crowds")
    total_counts = salted_join(
        small_group_pairs, large_group_counts, ["member", "other"], "left"
    ).selectExpr("id", "other_id", "shared + coalesce(in_crowds, 0) AS shared")

    class_pairs = overlaps.filter("shared >= 2")
    class_pairs = class_pairs.union(
        class_pairs.filter("member != other").select("other", "member", "shared")
    )
    items_with_class = items.filter("class IS NOT NULL")
    right_items = items_with_class.selectExpr("class AS other", "id AS other_id")
    if limit is None:
        candidates = HotKeys(
            right_items, ["other"], block_size, parts_per_limit=1
        ).join(right_items, class_pairs)
    else:
        class_pairs = top_per_group(
            class_pairs, ["member"], [desc("shared"), "other"], limit
        ).drop("rank")
        representatives = top_per_group(right_items, ["other"], ["other_id"], limit)
        candidates = salted_join(materialize(class_pairs), representatives, ["other"])
        candidates = top_per_group(
            candidates, ["member"], [desc("shared"), "other_id"], limit
        )
    left_items = items_with_class.selectExpr("class AS member", "id")
    large_group_pairs = HotKeys(
        left_items, ["member"], block_size, parts_per_limit=1
    ).join(left_items, candidates)
    return (
        large_group_pairs.filter("id != other_id")
        .select("id", "other_id", "shared")
        .union(_symmetrize_pairs(total_counts))
        .groupBy("id", "other_id")
        .agg(F.max("shared").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    both_directions = "stack(2, id, other_id, other_id, id) AS (id, other_id)"
    return pairs.filter("shared >= 2").selectExpr(both_directions, "shared")

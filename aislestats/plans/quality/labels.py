"""Label quality checks: spelling variants and renames that split groups, and rule coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    when,
)

from aislestats.functions.dates import week_of
from aislestats.functions.money import (
    cast_decimals_to_double,
    safe_divide,
    total,
    sum_and_round_to_cents,
)
from aislestats.functions.text import normalize_label, is_valid_id, trim_whitespace
from aislestats.operators.bounded import create_small_dataframe
from aislestats.operators.facts import item_facts, filter_not_null, with_focus_key
from aislestats.operators.modes import most_frequent
from aislestats.sources.tables import read_events, read_focus_rules
from aislestats.storage.workspace import materialize

LABEL_FIELDS = ["item_category", "item_category2", "item_brand"]
NO_RULE = "(none)"


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories and brands that the reports split by case, with their most common spelling.

    ``padded`` counts the entries that also needed trimming. Raw values are aggregated before they
    are normalized, so string operations run once per distinct value rather than once per entry.
    """
    spellings = materialize(
        item_facts(read_events(spark, data_dir))
        .unpivot([], LABEL_FIELDS, "field", "sent")
        .groupBy("field", "sent")
        .count()
        .withColumn("spelling", trim_whitespace("sent"))
        .groupBy("field", "spelling")
        .agg(
            F.sum("count").alias("entries"),
            expr("sum(if(sent = spelling, 0, count)) AS padded"),
        )
        .withColumn("family", lower("spelling"))
    ).filter("spelling != ''")
    variant_groups = spellings.groupBy("field", "family").agg(
        most_frequent("spelling", "entries").alias("usual"),
        F.sum("entries").alias("family_entries"),
        count("*").alias("spellings"),
    )
    return spellings.join(
        variant_groups.filter("spellings >= 2"), ["field", "family"]
    ).select(
        "field",
        "spelling",
        "entries",
        "padded",
        "usual",
        safe_divide("entries", "family_entries").alias("share"),
    )


def category_moves(
    spark: SparkSession, data_dir: str, *, min_weeks: int = 2, min_items: int = 3
) -> DataFrame:
    """Count the item ids that changed category, grouped by original and latest category.

    ``share`` is their fraction of all ids that started in the original category. A high share means
    the category was renamed, which the reports show as one series ending and another starting.

    Labels are compared and returned in lower case. To filter out labelling noise, a label counts
    only if it was the id's most frequent in at least ``min_weeks`` weeks, and a change is listed
    only if at least ``min_items`` ids made it. Results are sorted by ``share`` descending.
    """
    entries = item_facts(read_events(spark, data_dir)).filter(is_valid_id("item_id"))
    item_transitions = (
        filter_not_null(
            entries.withColumn("category", normalize_label("item_category")), "category"
        )
        .groupBy("item_id", week_of("day").alias("week"), "category")
        .agg(count("*").alias("hits"))
        .groupBy("item_id", "week")
        .agg(most_frequent("category").alias("category"))
        .groupBy("item_id", "category")
        .agg(
            F.min("week").alias("since"),
            F.max("week").alias("until"),
            count("*").alias("led"),
        )
        .filter(col("led") >= min_weeks)
        .groupBy("item_id")
        .agg(
            min_by("category", "since").alias("category_from"),
            max_by("category", "until").alias("category_to"),
            F.max("until").alias("until"),
        )
    )
    original_category_total = F.sum("items").over(Window.partitionBy("category_from"))
    return (
        item_transitions.groupBy("category_from", "category_to")
        .agg(count("*").alias("items"), F.max("until").alias("last_seen_week"))
        .withColumn("share", safe_divide("items", original_category_total))
        .filter(f"category_from != category_to AND items >= {min_items}")
        .orderBy(desc("share"), "category_from", "category_to")
    )


def focus_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each focus rule matches, is assigned, and loses to higher-priority rules.

    Entries that match no rule are reported under ``(none)``.
    """
    rules = read_focus_rules(spark, data_dir)
    item_totals = (
        item_facts(read_events(spark, data_dir))
        .groupBy("item_category", "item_category2", "item_name")
        .agg(count("*").alias("entries"), F.sum("revenue").alias("revenue"))
    )
    match_exprs = [when(rule.matches(), rule.focus_key) for rule in rules]
    matched_keys = array_compact(
        array(*match_exprs, when(isnull("focus_key"), NO_RULE))
    )
    rule_matches = with_focus_key(item_totals, rules).withColumn(
        "rule", explode(matched_keys)
    )

    is_assigned = col("rule") == coalesce("focus_key", lit(NO_RULE))
    coverage = rule_matches.groupBy(col("rule").alias("key")).agg(
        F.sum("entries").alias("matched"),
        total(when(is_assigned, col("entries"))).alias("won"),
        count_distinct(when(is_assigned, col("item_name"))).alias("items"),
        sum_and_round_to_cents(when(is_assigned, col("revenue"))).alias("revenue"),
        sum_and_round_to_cents(when(~is_assigned, col("revenue"))).alias(
            "lost_revenue"
        ),
    )
    rule_keys = create_small_dataframe(
        spark, [(rule.focus_key,) for rule in rules] + [(NO_RULE,)], "key string"
    )
    report = rule_keys.join(cast_decimals_to_double(coverage), "key", "left").fillna(0)
    return report.withColumnRenamed("key", "focus_key")

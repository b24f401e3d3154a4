"""Registry of jobs by name, used by the CLI and schedulers."""

from __future__ import annotations

from aislestats.plans.dashboard.categories import (
    category_tab,
    live_category_days,
    monthly_mix,
    subcategory_tab,
    weekly_category_65w,
)
from aislestats.plans.dashboard.comparisons import (
    channels_period_compare,
    focus_period_compare,
    items_period_compare,
    subcategory_period_compare,
)
from aislestats.plans.dashboard.focus import focus_weekly_56w, focus_yoy_364
from aislestats.plans.dashboard.requests import period_windows, requested_period_totals
from aislestats.plans.dashboard.tabs import live_dashboard
from aislestats.plans.estimates.frequencies import (
    approx_item_attributes,
    approx_order_value_quantiles,
    approx_top_items,
)
from aislestats.plans.estimates.reach import (
    approx_audience_overlap,
    approx_period_reach,
    approx_weekly_reach,
)
from aislestats.plans.graphs.browsing import item_browse_rank
from aislestats.plans.graphs.identities import item_identity_groups, visitor_stitching
from aislestats.plans.ingest.export import export_channels_report, export_ingest
from aislestats.plans.ingest.restatements import (
    restated_shard_merge,
    restatement_impact,
    weekly_category_upsert,
)
from aislestats.plans.ingest.schema_drift import export_schema_drift
from aislestats.plans.journeys.attribution import (
    channel_attribution,
    markov_channel_attribution,
)
from aislestats.plans.journeys.conversion import category_funnel, view_to_purchase_lag
from aislestats.plans.journeys.discovery import (
    landing_category_conversion,
    list_click_through,
    search_term_performance,
)
from aislestats.plans.journeys.visitors import (
    cohort_retention,
    inactivity_sessions,
    repeat_purchases,
)
from aislestats.plans.merchandising.affinities import (
    also_viewed,
    bought_together,
    frequent_subcategory_sets,
)
from aislestats.plans.merchandising.categories import (
    category_revenue_bridge,
    category_rollup,
    rolling_category_reach,
)
from aislestats.plans.merchandising.focus import (
    channel_focus_matrix,
    focus_anomalies,
    top_ranges,
)
from aislestats.plans.merchandising.items import (
    item_movers,
    item_revenue_classes,
    viewed_not_bought,
)
from aislestats.plans.merchandising.pricing import (
    category_gross_to_net,
    item_price_changes,
)
from aislestats.plans.models.forecast import focus_sessions_forecast
from aislestats.plans.models.imputation import subcategory_imputation
from aislestats.plans.models.propensity import purchase_propensity
from aislestats.plans.models.recommendations import item_recommendations
from aislestats.plans.models.segments import visitor_segments
from aislestats.plans.quality.completeness import (
    feed_latency,
    intraday_reconcile,
    shard_calendar_gaps,
)
from aislestats.plans.quality.events import (
    event_param_profile,
    event_quality_audit,
    heavy_visitors,
)
from aislestats.plans.quality.labels import (
    category_moves,
    focus_rule_coverage,
    label_variants,
)
from aislestats.plans.quality.revenue import duplicate_purchases, revenue_reconciliation
from aislestats.plans.reports.categories import (
    monthly_category,
    subcategory_leaders,
    weekly_category,
    weekly_subcategory,
)
from aislestats.plans.reports.channels import channels_daily
from aislestats.plans.reports.focus import daily_focus, focus_breakdown
from aislestats.plans.reports.items import items_wow
from aislestats.plans.reports.refresh import full_refresh, report_meta
from aislestats.plans.warehouse.backfill import history_backfill
from aislestats.plans.warehouse.base_tables import item_facts_table, session_table
from aislestats.plans.warehouse.item_dimension import (
    item_attribute_history,
    item_attribute_modes,
)
from aislestats.streaming.hourly import stream_focus_hourly, stream_trending_items
from aislestats.streaming.ingest import stream_export_ingest
from aislestats.streaming.purchases import stream_unique_purchases
from aislestats.streaming.reports import stream_channels, stream_weekly_category
from aislestats.streaming.sessions import (
    stream_abandoned_carts,
    stream_view_conversions,
)
from aislestats.streaming.visits import stream_visits

JOBS = {
    job.__name__: job
    for job in (
        full_refresh,
        weekly_category,
        weekly_subcategory,
        subcategory_leaders,
        monthly_category,
        daily_focus,
        items_wow,
        focus_breakdown,
        channels_daily,
        report_meta,
        live_dashboard,
        period_windows,
        category_tab,
        subcategory_tab,
        weekly_category_65w,
        monthly_mix,
        focus_yoy_364,
        focus_weekly_56w,
        subcategory_period_compare,
        items_period_compare,
        channels_period_compare,
        focus_period_compare,
        requested_period_totals,
        live_category_days,
        export_ingest,
        export_channels_report,
        export_schema_drift,
        restated_shard_merge,
        weekly_category_upsert,
        restatement_impact,
        item_facts_table,
        history_backfill,
        item_attribute_history,
        session_table,
        item_attribute_modes,
        intraday_reconcile,
        feed_latency,
        event_quality_audit,
        event_param_profile,
        shard_calendar_gaps,
        duplicate_purchases,
        revenue_reconciliation,
        label_variants,
        category_moves,
        focus_rule_coverage,
        heavy_visitors,
        category_rollup,
        category_revenue_bridge,
        category_gross_to_net,
        rolling_category_reach,
        item_revenue_classes,
        item_movers,
        item_price_changes,
        viewed_not_bought,
        top_ranges,
        channel_focus_matrix,
        focus_anomalies,
        bought_together,
        also_viewed,
        frequent_subcategory_sets,
        category_funnel,
        view_to_purchase_lag,
        channel_attribution,
        cohort_retention,
        repeat_purchases,
        inactivity_sessions,
        markov_channel_attribution,
        search_term_performance,
        list_click_through,
        landing_category_conversion,
        stream_export_ingest,
        stream_weekly_category,
        stream_channels,
        stream_focus_hourly,
        stream_unique_purchases,
        stream_visits,
        stream_view_conversions,
        stream_abandoned_carts,
        stream_trending_items,
        approx_item_attributes,
        approx_weekly_reach,
        approx_period_reach,
        approx_top_items,
        approx_order_value_quantiles,
        approx_audience_overlap,
        item_identity_groups,
        visitor_stitching,
        item_browse_rank,
        purchase_propensity,
        subcategory_imputation,
        focus_sessions_forecast,
        item_recommendations,
        visitor_segments,
    )
}

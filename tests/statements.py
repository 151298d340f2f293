"""Reference SQL defining the expected result of every query that has a single correct output."""

from footfall.ingest import sql as ingest_sql
from footfall.models import sql as models_sql
from footfall.plans import sql as plans_sql
from footfall.quality import sql as quality_sql
from footfall.reports import sql as reports_sql
from footfall.streaming import sql as streaming_sql

STATEMENTS = {
    "stg_fct_venue_register": models_sql.STAGED_REGISTER,
    "stg_fct_venue_daily_policies": models_sql.STAGED_POLICIES,
    "stg_fct_venue_daily_capacity": models_sql.STAGED_VENUE_CAPACITY,
    "stg_fct_partner_daily_capacity": models_sql.STAGED_PARTNER_CAPACITY,
    "dim_partners": models_sql.PARTNER_DIMENSION,
    "dim_venues": models_sql.VENUE_DIMENSION,
    "fact_daily_usage": models_sql.DAILY_USAGE_FACT,
    "fact_by_venue_timezone": models_sql.FACT_IN_VENUE_TIME,
    "scoped_events": models_sql.SCOPED_EVENTS,
    "usage_revolving_allocated": models_sql.REVOLVING_ALLOCATED_USAGE,
    "usage_revolving_shared": models_sql.REVOLVING_SHARED_USAGE,
    "usage_nonrevolving_allocated": models_sql.NONREVOLVING_ALLOCATED_USAGE,
    "usage_nonrevolving_shared": models_sql.NONREVOLVING_SHARED_USAGE,
    "ingest_register_csv": ingest_sql.LOADED_REGISTER,
    "ingest_policies_csv": ingest_sql.LOADED_POLICIES,
    "ingest_capacities_csv": ingest_sql.LOADED_CAPACITIES,
    "ingest_raw_tables": ingest_sql.LINE_ACCOUNTING,
    "ingest_all_or_nothing": ingest_sql.STRICT_LOAD_OUTCOME,
    "ingest_rejected_lines": ingest_sql.REJECTED_LINES,
    "daily_batch_run": plans_sql.FACT_FROM_EXPORT,
    "daily_batch_restart": plans_sql.ROW_COUNTS_FROM_EXPORT,
    "build_models": plans_sql.DERIVED_ROW_COUNTS,
    "register_merge_feed": plans_sql.MERGED_REGISTER,
    "venue_capacity_upsert": plans_sql.UPSERTED_VENUE_CAPACITY,
    "dim_venues_stable_names": plans_sql.STABLE_VENUE_NAMES,
    "fact_incremental_refresh": plans_sql.REFRESHED_FACT,
    "fact_refresh_audit": plans_sql.REFRESH_CHANGES,
    "fact_backfill_range": plans_sql.BACKFILLED_FACT,
    "policy_correction_refresh": plans_sql.FACT_UNDER_CORRECTED_RULES,
    "publish_named_tables": plans_sql.FACT_AFTER_EACH_STAGE,
    "source_check_report": quality_sql.SOURCE_CHECK_REPORT,
    "model_check_report": quality_sql.MODEL_CHECK_REPORT,
    "check_register_rows": quality_sql.FAILING_REGISTER_ROWS,
    "check_conflicting_daily_rows": quality_sql.CONFLICTING_DAILY_ROWS,
    "check_negative_capacity": quality_sql.NEGATIVE_CAPACITIES,
    "check_fact_values": quality_sql.FACT_VALUES_OUT_OF_RANGE,
    "check_missing_policy": quality_sql.MISSING_POLICIES,
    "check_missing_capacity": quality_sql.MISSING_CAPACITIES,
    "check_fact_reconciliation": quality_sql.CHECKIN_RECONCILIATION,
    "fact_late_event_restatement": quality_sql.LATE_EVENT_RESTATEMENTS,
    "enter_leave_balance": quality_sql.UNBALANCED_DAYS,
    "duplicate_scans": quality_sql.DOUBLE_SCANS,
    "event_arrival_lag": quality_sql.ARRIVAL_LAG,
    "usage_anomalies": quality_sql.UNUSUAL_DAYS,
    "running_occupancy": reports_sql.RUNNING_OCCUPANCY,
    "hourly_occupancy": reports_sql.HOURLY_OCCUPANCY,
    "shared_peak_by_venue": reports_sql.SHARED_PEAK_BY_VENUE,
    "usage_under_both_rules": reports_sql.USAGE_UNDER_BOTH_RULES,
    "over_capacity_episodes": reports_sql.OVER_CAPACITY_EPISODES,
    "visitors_beyond_capacity": reports_sql.VISITORS_BEYOND_CAPACITY,
    "member_visits": reports_sql.MEMBER_VISITS,
    "peak_members_present": reports_sql.PEAK_MEMBERS_PRESENT,
    "overlapping_visits": reports_sql.OVERLAPPING_VISITS,
    "usage_rollup": reports_sql.USAGE_ROLLUP,
    "checkin_heatmap": reports_sql.CHECKIN_HEATMAP,
    "rolling_active_members": reports_sql.ROLLING_ACTIVE_MEMBERS,
    "member_retention_cohorts": reports_sql.RETENTION_COHORTS,
    "venue_audience_overlap": reports_sql.VENUE_AUDIENCE_OVERLAP,
    "partner_monthly_scorecard": reports_sql.MONTHLY_SCORECARD,
    "top_utilized_venues": reports_sql.FULLEST_VENUES,
    "over_capacity_streaks": reports_sql.OVER_CAPACITY_STREAKS,
    "utilization_trend": reports_sql.UTILIZATION_TREND,
    "capacity_carry_forward": reports_sql.CARRIED_CAPACITIES,
    "capacity_sizing": reports_sql.CAPACITY_SIZING,
    "unused_capacity": reports_sql.UNUSED_PLACES,
    "policy_history": reports_sql.POLICY_PERIODS,
    "partner_networks": reports_sql.PARTNER_NETWORKS,
    "stream_register_ingest": streaming_sql.STAGED_FEED,
    "stream_source_checks": streaming_sql.VIOLATIONS_BY_ARRIVAL,
    "stream_live_occupancy": streaming_sql.LIVE_OCCUPANCY,
    "stream_daily_visitors": streaming_sql.DAILY_VISITORS,
    "stream_checkin_windows": streaming_sql.GATE_TRAFFIC,
    "stream_fact_daily_usage": streaming_sql.UNNAMED_FACT,
    "stream_capacity_alerts": streaming_sql.CAPACITY_ALERTS,
    "stream_member_visits": streaming_sql.VISITS,
}

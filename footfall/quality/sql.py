"""Reference DuckDB SQL for the data quality checks and diagnostics, used as expected results in tests."""

from footfall.models.sql import FACT_CTE_TEMPLATE, MODEL_CTES

# CTEs listing every source check and every raw table value that fails one.
SOURCE_VIOLATIONS = """
column_lists(table_name, names) AS (
    VALUES
    ('fct_venue_register', ['_id', 'user_id', 'venue_id', 'created_at', 'event_timestamp', 'event_name',
                            'event_triggered_by', 'event_type']),
    ('fct_venue_daily_policies', ['date', 'partner_id', 'venue_id', 'access_distribution', 'venue_type',
                                  'is_revolving']),
    ('fct_venue_daily_capacity', ['date', 'venue_id', 'capacity_adults']),
    ('fct_partner_daily_capacity', ['date', 'partner_id', 'capacity_adults'])
),
declared(table_name, column_name, check_name, accepted) AS (
    VALUES
    ('fct_venue_register', 'event_name', 'accepted_values', ['enter', 'leave']),
    ('fct_venue_register', 'event_type', 'accepted_values', ['scan', 'venue', 'manual', 'auto', 'location', 'system']),
    ('fct_venue_daily_policies', 'access_distribution', 'accepted_values', ['per-venue', 'across-locations'])
    UNION ALL SELECT table_name, unnest(names), 'not_null', NULL FROM column_lists
),
all_rows AS (
    SELECT 'fct_venue_register' AS table_name, _id AS row_id, COLUMNS(*)::VARCHAR FROM fct_venue_register
    UNION ALL BY NAME SELECT 'fct_venue_daily_policies' AS table_name, COLUMNS(*)::VARCHAR FROM fct_venue_daily_policies
    UNION ALL BY NAME SELECT 'fct_venue_daily_capacity' AS table_name, COLUMNS(*)::VARCHAR FROM fct_venue_daily_capacity
    UNION ALL BY NAME
    SELECT 'fct_partner_daily_capacity' AS table_name, COLUMNS(*)::VARCHAR FROM fct_partner_daily_capacity
),
cells AS (FROM all_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))),
findings AS (
    FROM declared JOIN cells USING (table_name, column_name)
    WHERE if(check_name = 'not_null', value IS NULL, NOT list_contains(accepted, value))
)"""

_FACT_VIOLATIONS = """
out_of_range AS (
    SELECT 'no_negative_usage' AS check_name, * FROM fact WHERE least(unique_checkins, total_checkins, peak_usage) < 0
    UNION ALL SELECT 'no_revolving_concurrency_for_nonrevolve', * FROM fact WHERE NOT is_revolving AND peak_usage > 0
    UNION ALL SELECT 'no_negative_excess_usage', * FROM fact WHERE excess_usage < 0
    UNION ALL SELECT 'capacity_utilization_range', * FROM fact WHERE capacity_utilization < 0
),
without_policy AS (
    SELECT local_date, venue_id FROM fact WHERE is_revolving AND venue_id IS NOT NULL
    EXCEPT SELECT policy_date_utc, venue_id FROM policies WHERE is_revolving
),
without_capacity AS (
    SELECT local_date, partner_id, venue_id, total_checkins
    FROM measured ANTI JOIN capacities USING (access_distribution, owner_id, local_date)
    WHERE is_revolving AND venue_id IS NOT NULL AND total_checkins > 0
)"""

SOURCE_CHECK_REPORT = f"""WITH {SOURCE_VIOLATIONS}
SELECT table_name, column_name, check_name, count(findings.check_name) AS violations, violations = 0 AS passed
FROM declared LEFT JOIN findings USING (table_name, column_name, check_name)
GROUP BY table_name, column_name, check_name"""

FAILING_REGISTER_ROWS = f"""WITH {SOURCE_VIOLATIONS}
SELECT _id, venue_id, column_name, check_name, value AS bad_value
FROM findings JOIN fct_venue_register ON _id = row_id"""

CONFLICTING_DAILY_ROWS = """
FROM (
    SELECT 'fct_venue_daily_policies' AS table_name, date, partner_id, venue_id,
           count(DISTINCT (access_distribution, venue_type, is_revolving)) AS variants, count(*) AS raw_rows
    FROM fct_venue_daily_policies WHERE partner_id IS NOT NULL AND venue_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'fct_venue_daily_capacity', date, NULL, venue_id, count(DISTINCT [capacity_adults]), count(*)
    FROM fct_venue_daily_capacity WHERE venue_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'fct_partner_daily_capacity', date, partner_id, NULL, count(DISTINCT [capacity_adults]), count(*)
    FROM fct_partner_daily_capacity WHERE partner_id IS NOT NULL GROUP BY ALL
) WHERE date IS NOT NULL AND variants > 1"""

NEGATIVE_CAPACITIES = f"""{MODEL_CTES}
SELECT if(access_distribution = 'per-venue', 'venue', 'partner') AS level, local_date AS capacity_date_utc, owner_id,
       capacity::INT AS capacity_adults
FROM capacities WHERE capacity < 0"""

FACT_VALUES_OUT_OF_RANGE = f"{MODEL_CTES}, {_FACT_VIOLATIONS} FROM out_of_range"
MISSING_POLICIES = f"{MODEL_CTES}, {_FACT_VIOLATIONS} FROM without_policy"
MISSING_CAPACITIES = f"{MODEL_CTES}, {_FACT_VIOLATIONS} FROM without_capacity"

MODEL_CHECK_REPORT = f"""{MODEL_CTES}, {_FACT_VIOLATIONS},
counts(check_name, violations) AS (
    SELECT 'no_negative_venue_capacity', count(*) FROM venue_capacity WHERE capacity_adults < 0
    UNION ALL SELECT 'no_negative_partner_capacity', count(*) FROM partner_capacity WHERE capacity_adults < 0
    UNION ALL SELECT 'no_missing_policy_for_revolving_usage', count(*) FROM without_policy
    UNION ALL SELECT 'no_missing_capacity_for_revolve_allocated', count(*) FROM without_capacity
    UNION ALL
    SELECT name, (SELECT count(*) FROM out_of_range WHERE check_name = name)
    FROM unnest(['no_negative_usage', 'no_revolving_concurrency_for_nonrevolve', 'no_negative_excess_usage',
                 'capacity_utilization_range']) AS checks(name)
)
SELECT *, violations = 0 AS passed FROM counts"""

CHECKIN_RECONCILIATION = f"""{MODEL_CTES},
enters AS (SELECT event_date_utc, venue_id, count(*) AS enters FROM events WHERE event_name = 'enter' GROUP BY ALL)
SELECT e.*, count(p.venue_id) AS policy_rows,
       count(is_revolving) FILTER (access_distribution IN ('per-venue', 'across-locations')) AS usable_rows,
       enters * usable_rows AS counted_checkins,
       CASE WHEN event_date_utc IS NULL OR e.venue_id IS NULL THEN 'no_key' WHEN policy_rows = 0 THEN 'no_policy'
            ELSE ['unusable_policy', 'counted_once', 'counted_repeatedly'][least(usable_rows, 2) + 1] END AS status
FROM enters e LEFT JOIN policies p ON p.venue_id = e.venue_id AND policy_date_utc = event_date_utc
GROUP BY event_date_utc, e.venue_id, enters"""

LATE_EVENT_RESTATEMENTS = f"""{MODEL_CTES},
timed AS (SELECT *, coalesce(created_at_utc::DATE > local_date, false) AS is_late FROM matches),
late AS (
    SELECT local_date, partner_id, venue_id, is_revolving, access_distribution, count(*) AS late_matches
    FROM timed WHERE is_late AND (is_revolving OR delta = 1) GROUP BY ALL
), {FACT_CTE_TEMPLATE.format(name="first_", matches="(FROM timed WHERE NOT is_late)")}
SELECT l.*, a.total_checkins AS first_checkins, z.total_checkins AS final_checkins,
       coalesce(a.peak_usage, a.unique_checkins) AS first_usage,
       coalesce(z.peak_usage, z.unique_checkins) AS final_usage
FROM late l
JOIN measured z ON (z.local_date, z.partner_id, z.venue_id, z.is_revolving)
    IS NOT DISTINCT FROM (l.local_date, l.partner_id, l.venue_id, l.is_revolving)
LEFT JOIN first_measured a ON (a.local_date, a.partner_id, a.venue_id, a.is_revolving)
    IS NOT DISTINCT FROM (l.local_date, l.partner_id, l.venue_id, l.is_revolving)"""

UNBALANCED_DAYS = f"""{MODEL_CTES},
balances AS (
    SELECT *,
           count(*) FILTER (event_name = 'enter') OVER day - count(*) FILTER (event_name = 'leave') OVER day AS balance
    FROM events WHERE venue_id IS NOT NULL AND event_timestamp_utc IS NOT NULL
    WINDOW day AS (PARTITION BY venue_id, event_date_local ORDER BY event_timestamp_utc, _id)
)
SELECT event_date_local AS local_date, venue_id,
       count(*) FILTER (event_name = 'enter') AS enters, count(*) FILTER (event_name = 'leave') AS leaves,
       count(*) FILTER (event_name = 'leave' AND event_type = 'auto') AS auto_leaves,
       count(*) - enters - leaves AS other_events, enters - leaves AS closing_balance, min(balance) AS lowest_balance
FROM balances GROUP BY event_date_local, venue_id HAVING closing_balance != 0 OR lowest_balance < 0"""

DOUBLE_SCANS = f"""{MODEL_CTES}
SELECT next_id AS _id, passages._id AS previous_id, user_id, venue_id, event_name, micros_to_next AS gap_micros
FROM passages WHERE next_name = event_name AND micros_to_next <= 60000000"""

ARRIVAL_LAG = f"""{MODEL_CTES},
lags AS (
    SELECT *, epoch_us(created_at_utc) - epoch_us(event_timestamp_utc) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::INT AS seconds
    FROM events WHERE micros IS NOT NULL
)
SELECT event_date_local AS local_date, event_type, count(*) AS events,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag,
       list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_lag,
       max(seconds) AS max_lag, count(*) FILTER (micros < 0) AS recorded_early,
       count(*) FILTER (created_at_utc::DATE > event_date_local) AS missed_run
FROM lags GROUP BY event_date_local, event_type"""

UNUSUAL_DAYS = f"""{MODEL_CTES},
enters AS (SELECT event_date_local AS local_date, venue_id, _id FROM events WHERE event_name = 'enter'),
days AS (
    SELECT local_date, venue_id, count(_id) AS checkins
    FROM (SELECT DISTINCT policy_date_utc AS local_date, venue_id FROM policies WHERE venue_id IS NOT NULL)
    LEFT JOIN enters USING (local_date, venue_id)
    WHERE local_date < (SELECT max(local_date) FROM enters) GROUP BY ALL
),
histories AS (
    SELECT d.*, h.checkins AS earlier,
           quantile_disc(h.checkins, 0.5) OVER (PARTITION BY d.local_date, d.venue_id) AS baseline
    FROM days d
    JOIN days h ON h.venue_id = d.venue_id AND d.local_date - h.local_date IN (7, 14, 21, 28, 35, 42, 49, 56)
)
SELECT local_date, venue_id, checkins, baseline, quantile_disc(abs(earlier - baseline), 0.5) AS spread,
       if(checkins > baseline, 'high', 'low') AS direction
FROM histories GROUP BY local_date, venue_id, checkins, baseline
HAVING count(*) >= 4 AND abs(checkins - baseline) > 4 * greatest(spread, sqrt(baseline), 1)"""

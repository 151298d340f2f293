"""Reference DuckDB SQL that builds the derived tables from the raw tables, for comparison in tests.

These queries favour readability over performance. Other packages build on `MODEL_CTES`.
"""

# CTEs over four relations: register, raw_policies, raw_venue_capacity and raw_partner_capacity.
DERIVED_CTES = """
events AS (
    SELECT _id, user_id, venue_id, event_name, event_triggered_by, event_type,
           created_at AS created_at_utc,
           event_timestamp AS event_timestamp_utc,
           event_timestamp + INTERVAL 4 HOUR AS event_timestamp_local,
           event_timestamp::DATE AS event_date_utc,
           event_timestamp_local::DATE AS event_date_local
    FROM register
),
policies AS (SELECT DISTINCT * RENAME (date AS policy_date_utc) FROM raw_policies),
venue_capacity AS (SELECT DISTINCT * RENAME (date AS capacity_date_utc) FROM raw_venue_capacity),
partner_capacity AS (SELECT DISTINCT * RENAME (date AS capacity_date_utc) FROM raw_partner_capacity),
capacities AS (
    SELECT 'per-venue' AS access_distribution, venue_id AS owner_id, capacity_date_utc AS local_date,
           capacity_adults::BIGINT AS capacity
    FROM venue_capacity
    UNION ALL
    SELECT 'across-locations', partner_id, capacity_date_utc, capacity_adults FROM partner_capacity
),
limits AS (
    SELECT access_distribution, owner_id, local_date, min(capacity) AS capacity
    FROM capacities WHERE capacity >= 0 GROUP BY ALL
),
partners AS (
    SELECT partner_id, format('Partner {}', rank() OVER (ORDER BY partner_id NULLS LAST)) AS partner_dummy_name
    FROM policies GROUP BY partner_id
),
venues AS (
    SELECT venue_id, format('Venue {}', rank() OVER (ORDER BY venue_id NULLS LAST)) AS venue_dummy_name,
           4 AS timezone_offset_hours,
           max(policy_date_utc) FILTER (venue_id IS NOT NULL) AS last_policy_date_utc,
           last_policy_date_utc + TIME '04:00' AS last_policy_date_local
    FROM (FROM policies UNION ALL BY NAME FROM events UNION ALL BY NAME FROM venue_capacity)
    GROUP BY venue_id
),
governed AS (
    SELECT e.* RENAME (venue_id AS gate_venue_id, event_date_local AS local_date),
           p.partner_id, p.venue_type, p.is_revolving, p.access_distribution,
           if(p.access_distribution = 'per-venue', e.venue_id, NULL) AS venue_id,
           if(p.access_distribution = 'per-venue', e.venue_id, p.partner_id) AS owner_id,
           coalesce((event_name = 'enter')::INT - (event_name = 'leave')::INT, 0) AS delta
    FROM events e JOIN policies p ON e.venue_id = p.venue_id AND e.event_date_utc = p.policy_date_utc
),
matches AS (
    FROM governed WHERE is_revolving IS NOT NULL AND access_distribution IN ('per-venue', 'across-locations')
),
passages AS (
    SELECT *, lead(_id) OVER member AS next_id, lead(event_name) OVER member AS next_name,
           lead(event_timestamp_utc) OVER member AS next_at,
           epoch_us(next_at) - epoch_us(event_timestamp_utc) AS micros_to_next
    FROM events
    WHERE event_name IN ('enter', 'leave')
      AND user_id IS NOT NULL AND venue_id IS NOT NULL AND event_timestamp_utc IS NOT NULL
    WINDOW member AS (PARTITION BY user_id, venue_id ORDER BY event_timestamp_utc, _id)
),
visits AS (
    SELECT _id AS enter_id, user_id, venue_id, event_timestamp_utc AS entered_at,
           if(closes, next_id, NULL) AS leave_id, if(closes, next_at, NULL) AS left_at,
           if(closes, micros_to_next // 1000000, NULL) AS stay_seconds
    FROM (SELECT *, next_name = 'leave' AND next_at <= event_timestamp_utc + INTERVAL 24 HOUR AS closes FROM passages)
    WHERE event_name = 'enter'
)"""

# CTEs that build the fact table from the `{matches}` relation. Each CTE name is prefixed with `{name}`.
FACT_CTE_TEMPLATE = """
{name}steps AS (
    SELECT *, sum(delta) OVER (
        PARTITION BY local_date, partner_id, venue_id, is_revolving ORDER BY step_no
    )::BIGINT AS occupancy
    FROM (SELECT *, row_number() OVER (ORDER BY event_timestamp_utc, _id, venue_type) AS step_no FROM {matches})
),
{name}measured AS (
    SELECT local_date, partner_id, venue_id, is_revolving, access_distribution, owner_id,
           count(DISTINCT user_id) FILTER (delta = 1 AND NOT is_revolving) AS unique_checkins,
           count(*) FILTER (delta = 1) AS total_checkins,
           max(occupancy) FILTER (is_revolving) AS peak_usage
    FROM {name}steps WHERE is_revolving OR delta = 1 GROUP BY ALL
),
{name}usages AS (
    SELECT *, coalesce(peak_usage, unique_checkins) AS usage,
           usage / nullif(capacity, 0) AS capacity_utilization, greatest(usage - capacity, 0) AS excess_usage
    FROM {name}measured LEFT JOIN capacities USING (access_distribution, owner_id, local_date)
),
{name}fact AS (SELECT * EXCLUDE (owner_id, usage) FROM {name}usages)"""

DERIVED_AND_FACT_CTES = f"""{DERIVED_CTES}, {FACT_CTE_TEMPLATE.format(name="", matches="matches")},
named_fact AS (
    SELECT local_date, partner_id, partner_dummy_name, venue_id, venue_dummy_name,
           fact.* EXCLUDE (local_date, partner_id, venue_id)
    FROM fact LEFT JOIN partners USING (partner_id) LEFT JOIN venues USING (venue_id)
)"""

MODEL_CTES = f"""
WITH RECURSIVE
register AS (FROM fct_venue_register),
raw_policies AS (FROM fct_venue_daily_policies),
raw_venue_capacity AS (FROM fct_venue_daily_capacity),
raw_partner_capacity AS (FROM fct_partner_daily_capacity),
{DERIVED_AND_FACT_CTES}"""

STAGED_REGISTER = f"{MODEL_CTES} FROM events"
STAGED_POLICIES = f"{MODEL_CTES} FROM policies"
STAGED_VENUE_CAPACITY = f"{MODEL_CTES} FROM venue_capacity"
STAGED_PARTNER_CAPACITY = f"{MODEL_CTES} FROM partner_capacity"
PARTNER_DIMENSION = f"{MODEL_CTES} FROM partners"
VENUE_DIMENSION = f"{MODEL_CTES} FROM venues"
DAILY_USAGE_FACT = f"{MODEL_CTES} FROM named_fact"

FACT_IN_VENUE_TIME = f"""{MODEL_CTES},
zoned_matches AS (
    SELECT m.* REPLACE ((event_timestamp_utc + to_hours(coalesce(z.timezone_offset_hours, 4)))::DATE AS local_date)
    FROM matches m
    LEFT JOIN venue_timezones z ON z.venue_id = m.gate_venue_id AND z.timezone_offset_hours BETWEEN -12 AND 14
), {FACT_CTE_TEMPLATE.format(name="zoned_", matches="zoned_matches")}
FROM zoned_fact"""

SCOPED_EVENTS = f"""{MODEL_CTES}
SELECT _id, user_id, gate_venue_id AS venue_id, event_timestamp_local, local_date, partner_id,
       matches.venue_id AS scope_venue_id, venue_type, is_revolving, access_distribution, delta
FROM matches"""

REVOLVING_ALLOCATED_USAGE = f"""{MODEL_CTES}
SELECT * EXCLUDE (is_revolving, access_distribution, unique_checkins)
FROM fact WHERE is_revolving AND access_distribution = 'per-venue'"""

REVOLVING_SHARED_USAGE = f"""{MODEL_CTES}
SELECT * EXCLUDE (venue_id, is_revolving, access_distribution, unique_checkins)
FROM fact WHERE is_revolving AND access_distribution = 'across-locations'"""

NONREVOLVING_ALLOCATED_USAGE = f"""{MODEL_CTES}
SELECT * EXCLUDE (is_revolving, access_distribution, peak_usage)
FROM fact WHERE NOT is_revolving AND access_distribution = 'per-venue'"""

NONREVOLVING_SHARED_USAGE = f"""{MODEL_CTES}
SELECT * EXCLUDE (venue_id, is_revolving, access_distribution, peak_usage)
FROM fact WHERE NOT is_revolving AND access_distribution = 'across-locations'"""

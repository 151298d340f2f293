"""Reference DuckDB SQL for the final streaming tables, computed over all events and used as expected test results."""

from footfall.models.sql import MODEL_CTES
from footfall.quality.sql import SOURCE_VIOLATIONS

UNNAMED_FACT = f"{MODEL_CTES} FROM fact"
VISITS = f"{MODEL_CTES} FROM visits"

STAGED_FEED = """
SELECT _id, user_id, venue_id, event_name, event_triggered_by, event_type, created_at AS created_at_utc,
       event_timestamp AS event_timestamp_utc, event_timestamp + INTERVAL 4 HOUR AS event_timestamp_local,
       event_timestamp::DATE AS event_date_utc, event_timestamp_local::DATE AS event_date_local
FROM register_feed WHERE _id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY _id)"""

VIOLATIONS_BY_ARRIVAL = f"""WITH {SOURCE_VIOLATIONS},
arrivals AS (
    SELECT 'fct_venue_register' AS table_name, _id AS row_id, created_at::DATE AS arrival_date FROM fct_venue_register
)
SELECT arrival_date, column_name, check_name, count(*) AS events, count(findings.row_id) AS violations
FROM arrivals JOIN declared USING (table_name) LEFT JOIN findings USING (row_id, column_name, check_name)
GROUP BY ALL"""

LIVE_OCCUPANCY = f"""{MODEL_CTES}
SELECT local_date, partner_id, venue_id, count(*) FILTER (delta = 1) AS enters, count(*) FILTER (delta = -1) AS leaves,
       enters - leaves AS occupancy, max(event_timestamp_local) AS last_event_local, capacity,
       if(occupancy > capacity, 0, capacity - occupancy) AS free_places
FROM matches LEFT JOIN limits USING (access_distribution, owner_id, local_date)
WHERE is_revolving GROUP BY local_date, partner_id, venue_id, capacity"""

DAILY_VISITORS = f"""{MODEL_CTES}
SELECT local_date, partner_id, venue_id, unique_checkins, total_checkins FROM measured WHERE NOT is_revolving"""

GATE_TRAFFIC = f"""{MODEL_CTES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_timestamp_local)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM events WHERE event_name IN ('enter', 'leave') AND venue_id IS NOT NULL AND event_timestamp_utc IS NOT NULL
)
SELECT venue_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (event_name = 'enter') AS enters, count(*) FILTER (event_name = 'leave') AS leaves,
       enters - leaves AS net_change
FROM windowed GROUP BY venue_id, window_start"""

CAPACITY_ALERTS = f"""{MODEL_CTES},
used AS (
    SELECT *, if(is_revolving, occupancy, count(DISTINCT user_id) FILTER (delta = 1) OVER so_far) AS usage
    FROM steps JOIN limits USING (access_distribution, owner_id, local_date)
    WINDOW so_far AS (PARTITION BY local_date, partner_id, venue_id, is_revolving ORDER BY step_no)
)
SELECT local_date, partner_id, venue_id, is_revolving, access_distribution, capacity,
       arg_min(_id, step_no) AS event_id, min(event_timestamp_local) AS alert_at_local
FROM used WHERE usage > capacity GROUP BY ALL"""

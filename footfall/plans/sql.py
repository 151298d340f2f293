"""Reference DuckDB SQL for the batch job outputs, computed as full rebuilds and used as expected results in tests."""

from footfall.ingest.sql import LOAD_CTES
from footfall.models.sql import DERIVED_AND_FACT_CTES, MODEL_CTES

_NEW_EVENTS = """
SELECT * EXCLUDE (seq) FROM register_feed
WHERE _id IS NOT NULL AND _id NOT IN (SELECT _id FROM fct_venue_register)
QUALIFY seq = min(seq) OVER (PARTITION BY _id)"""

_LATEST_UPDATES = """
SELECT * EXCLUDE (seq) FROM venue_capacity_updates WHERE date IS NOT NULL AND venue_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY date, venue_id)"""

_CORRECTED_DAILY_TABLES = f"""
winners AS ({_LATEST_UPDATES}),
raw_venue_capacity AS (FROM fct_venue_daily_capacity ANTI JOIN winners USING (date, venue_id) UNION ALL FROM winners),
raw_policies AS (FROM fct_venue_daily_policies),
raw_partner_capacity AS (FROM fct_partner_daily_capacity)"""

_DERIVED_ROW_COUNTS = """
SELECT 'stg_fct_venue_register' AS table_name, 'staging' AS schema_name, count(*) AS row_count FROM events
UNION ALL SELECT 'stg_fct_venue_daily_policies', 'staging', count(*) FROM policies
UNION ALL SELECT 'stg_fct_venue_daily_capacity', 'staging', count(*) FROM venue_capacity
UNION ALL SELECT 'stg_fct_partner_daily_capacity', 'staging', count(*) FROM partner_capacity
UNION ALL SELECT 'dim_partners', 'analytics', count(*) FROM partners
UNION ALL SELECT 'dim_venues', 'analytics', count(*) FROM venues
UNION ALL SELECT 'fact_daily_usage', 'analytics', count(*) FROM fact"""

FACT_FROM_EXPORT = f"WITH {LOAD_CTES}, {DERIVED_AND_FACT_CTES} FROM named_fact"

ROW_COUNTS_FROM_EXPORT = f"""WITH {LOAD_CTES}, {DERIVED_AND_FACT_CTES}
SELECT table_name, row_count FROM ({_DERIVED_ROW_COUNTS}) UNION ALL SELECT table_name, loaded_rows FROM accounting"""

DERIVED_ROW_COUNTS = f"{MODEL_CTES} {_DERIVED_ROW_COUNTS}"

MERGED_REGISTER = f"SELECT *, false AS inserted FROM fct_venue_register UNION ALL SELECT *, true FROM ({_NEW_EVENTS})"

UPSERTED_VENUE_CAPACITY = f"""
WITH winners AS ({_LATEST_UPDATES}), stored AS (SELECT DISTINCT * FROM fct_venue_daily_capacity)
SELECT * RENAME (date AS capacity_date_utc), 'kept' AS action FROM stored ANTI JOIN winners USING (date, venue_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN stored USING (date, venue_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (date, venue_id)"""

STABLE_VENUE_NAMES = f"""{MODEL_CTES},
mentioned AS (SELECT venue_id FROM register_feed UNION SELECT venue_id FROM venue_capacity_updates)
SELECT venue_id, venue_dummy_name, false AS is_new FROM venues
UNION ALL
SELECT venue_id, format('Venue {{}}', (SELECT count(*) FROM venues) + rank() OVER (ORDER BY venue_id)), true
FROM mentioned ANTI JOIN venues USING (venue_id) WHERE venue_id IS NOT NULL"""

REFRESHED_FACT = f"""
WITH register AS (FROM fct_venue_register UNION ALL ({_NEW_EVENTS})), {_CORRECTED_DAILY_TABLES}, {DERIVED_AND_FACT_CTES}
FROM fact"""

REFRESH_CHANGES = f"""
WITH first_fact AS ({MODEL_CTES} FROM fact), refreshed AS ({REFRESHED_FACT})
SELECT 'removed' AS change, * FROM (FROM first_fact EXCEPT FROM refreshed)
UNION ALL SELECT 'added', * FROM (FROM refreshed EXCEPT FROM first_fact)"""

BACKFILLED_FACT = f"""
FROM ({MODEL_CTES} FROM fact) WHERE local_date NOT BETWEEN '2024-02-01' AND '2024-02-29'
UNION ALL
FROM (WITH register AS (FROM fct_venue_register), {_CORRECTED_DAILY_TABLES}, {DERIVED_AND_FACT_CTES} FROM fact)
WHERE local_date BETWEEN '2024-02-01' AND '2024-02-29'"""

FACT_UNDER_CORRECTED_RULES = f"""
WITH register AS (FROM fct_venue_register),
raw_venue_capacity AS (FROM fct_venue_daily_capacity),
new_policies AS (
    FROM policy_updates WHERE date IS NOT NULL AND partner_id IS NOT NULL AND venue_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY date, partner_id, venue_id)
),
raw_policies AS (
    FROM fct_venue_daily_policies ANTI JOIN new_policies USING (date, partner_id, venue_id)
    UNION ALL SELECT * EXCLUDE (seq, is_withdrawn) FROM new_policies WHERE is_withdrawn IS NOT TRUE
),
new_capacities AS (
    SELECT * EXCLUDE (seq) FROM partner_capacity_updates WHERE date IS NOT NULL AND partner_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY date, partner_id)
),
raw_partner_capacity AS (
    FROM fct_partner_daily_capacity ANTI JOIN new_capacities USING (date, partner_id) UNION ALL FROM new_capacities
),
{DERIVED_AND_FACT_CTES} FROM fact"""

FACT_AFTER_EACH_STAGE = f"""
SELECT 'built' AS stage, * FROM ({MODEL_CTES} FROM fact)
UNION ALL SELECT 'refreshed', * FROM ({REFRESHED_FACT})
UNION ALL SELECT 'reloaded', * EXCLUDE (partner_dummy_name, venue_dummy_name) FROM ({FACT_FROM_EXPORT})"""

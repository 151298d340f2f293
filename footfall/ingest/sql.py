"""DuckDB reference SQL for ingesting the export's numbered lines, used by the tests to compute expected results."""

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + "[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?Z?"
)

# CTEs that produce the four loaded tables, under the names that the derived tables reference.
LOAD_CTES = f"""
files(file_name, table_name, header) AS (
    VALUES
    ('register_csv', 'fct_venue_register',
     '_id,user_id,venue_id,created_at,event_timestamp,event_name,event_triggered_by,event_type'),
    ('policies_csv', 'fct_venue_daily_policies',
     'date,partner_id,venue_id,access_distribution,venue_type,is_revolving'),
    ('venue_capacity_csv', 'fct_venue_daily_capacity', 'date,venue_id,capacity_adults'),
    ('partner_capacity_csv', 'fct_partner_daily_capacity', 'date,partner_id,capacity_adults')
),
lines AS (
    SELECT 'register_csv' AS file_name, line_no, line FROM register_csv
    UNION ALL SELECT 'policies_csv', line_no, line FROM policies_csv
    UNION ALL SELECT 'venue_capacity_csv', line_no, line FROM venue_capacity_csv
    UNION ALL SELECT 'partner_capacity_csv', line_no, line FROM partner_capacity_csv
),
tokens AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM lines JOIN files USING (file_name) WHERE line NOT IN ('', header)
),
texts AS (
    SELECT *, [nullif(if(t LIKE '"%', replace(t[2:-2], '""', '"'), t), '') FOR t IN raw] AS f FROM tokens
),
typed AS (
    SELECT *,
        [if(t SIMILAR TO '{_DATE_PATTERN}' AND t >= '0001', TRY_CAST(t AS DATE), NULL) FOR t IN f] AS days,
        [if(t SIMILAR TO '{_TIMESTAMP_PATTERN}' AND t >= '0001', TRY_CAST(t AS TIMESTAMP), NULL) FOR t IN f] AS moments,
        [if(t SIMILAR TO '-?[0-9]+', TRY_CAST(t AS INT), NULL) FOR t IN f] AS numbers
    FROM texts
),
judged AS (
    SELECT *, CASE
        WHEN array_to_string(raw, ',') != line OR len(raw) != len(split(header, ',')) THEN 'bad_fields'
        WHEN file_name = 'register_csv' THEN CASE
            WHEN list_count(f[4:5]) != list_count(moments[4:5]) THEN 'bad_value'
            WHEN f[1] IS NULL THEN 'missing_id' END
        WHEN f[1] IS NOT NULL AND days[1] IS NULL THEN 'bad_value'
        WHEN file_name != 'policies_csv' AND f[3] IS NOT NULL AND numbers[3] IS NULL THEN 'bad_value'
    END AS reason
    FROM typed
),
accepted AS (FROM judged WHERE reason IS NULL),
register AS (
    SELECT f[1] AS _id, f[2] AS user_id, f[3] AS venue_id, moments[4] AS created_at, moments[5] AS event_timestamp,
           f[6] AS event_name, f[7] AS event_triggered_by, f[8] AS event_type
    FROM accepted WHERE file_name = 'register_csv'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY f[1])
),
raw_policies AS (
    SELECT days[1] AS date, f[2] AS partner_id, f[3] AS venue_id, f[4] AS access_distribution, f[5] AS venue_type,
           CASE WHEN lower(trim(f[6], ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(f[6], ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_revolving
    FROM accepted WHERE file_name = 'policies_csv'
),
raw_venue_capacity AS (
    SELECT days[1] AS date, f[2] AS venue_id, numbers[3] AS capacity_adults
    FROM accepted WHERE file_name = 'venue_capacity_csv'
),
raw_partner_capacity AS (
    SELECT days[1] AS date, f[2] AS partner_id, numbers[3] AS capacity_adults
    FROM accepted WHERE file_name = 'partner_capacity_csv'
),
accounting AS (
    SELECT files.table_name, count(line) AS data_lines, count(reason) AS rejected_lines,
           count(*) FILTER (reason IS NULL AND copy_no > 1) AS duplicate_lines,
           count(*) FILTER (reason IS NULL AND copy_no = 1) AS loaded_rows
    FROM files LEFT JOIN (
        SELECT *, if(file_name = 'register_csv', row_number() OVER (PARTITION BY file_name, reason, f[1]), 1) AS copy_no
        FROM judged
    ) USING (file_name)
    GROUP BY ALL
)"""

LOADED_REGISTER = f"WITH {LOAD_CTES} FROM register"
LOADED_POLICIES = f"WITH {LOAD_CTES} FROM raw_policies"
LINE_ACCOUNTING = f"WITH {LOAD_CTES} FROM accounting"
REJECTED_LINES = f"WITH {LOAD_CTES} SELECT file_name, line_no, line, reason FROM judged WHERE reason IS NOT NULL"

LOADED_CAPACITIES = f"""WITH {LOAD_CTES}
SELECT 'venue' AS level, date, venue_id AS owner_id, capacity_adults FROM raw_venue_capacity
UNION ALL SELECT 'partner', * FROM raw_partner_capacity"""

STRICT_LOAD_OUTCOME = f"""WITH {LOAD_CTES},
previous(table_name, previous_rows) AS (
    SELECT 'fct_venue_register', count(*) FROM fct_venue_register
    UNION ALL SELECT 'fct_venue_daily_policies', count(*) FROM fct_venue_daily_policies
    UNION ALL SELECT 'fct_venue_daily_capacity', count(*) FROM fct_venue_daily_capacity
    UNION ALL SELECT 'fct_partner_daily_capacity', count(*) FROM fct_partner_daily_capacity
)
SELECT table_name, rejected_lines AS bad_lines, sum(rejected_lines) OVER () = 0 AS replaced,
       if(replaced, loaded_rows, previous_rows) AS row_count
FROM accounting JOIN previous USING (table_name)"""

"""Reference DuckDB SQL for the exact reports, used to compute expected results in tests.

These queries favour readability over performance: they use windows over full partitions and self-joins.
"""

from footfall.models.sql import MODEL_CTES

# Deduplicate events per scope, regardless of access rule, and check-ins per partner.
_ATTRIBUTED = """
in_scope AS (
    SELECT DISTINCT * EXCLUDE (venue_type, is_revolving) FROM governed
    WHERE access_distribution IN ('per-venue', 'across-locations')
),
partner_enters AS (
    SELECT DISTINCT _id, user_id, gate_venue_id AS venue_id, partner_id, local_date
    FROM governed WHERE delta = 1 AND partner_id IS NOT NULL
)"""

MEMBER_VISITS = f"{MODEL_CTES} FROM visits"

RUNNING_OCCUPANCY = f"""{MODEL_CTES}
SELECT local_date, partner_id, venue_id, _id, event_timestamp_local, delta, occupancy AS running_occupancy
FROM steps WHERE is_revolving"""

HOURLY_OCCUPANCY = f"""{MODEL_CTES},
seen_from AS (
    SELECT *, hour(event_timestamp_local) AS h, unnest(range(24))::INT AS local_hour FROM steps WHERE is_revolving
)
SELECT local_date, partner_id, venue_id, local_hour,
       count(*) FILTER (h = local_hour AND delta = 1) AS enters,
       count(*) FILTER (h = local_hour AND delta = -1) AS leaves,
       sum(if(h <= local_hour, delta, 0))::BIGINT AS closing_occupancy,
       greatest(sum(if(h < local_hour, delta, 0)), max(occupancy) FILTER (h = local_hour))::BIGINT AS peak_occupancy
FROM seen_from GROUP BY ALL"""

SHARED_PEAK_BY_VENUE = f"""{MODEL_CTES},
pooled AS (
    SELECT *, first(occupancy) OVER best AS partner_peak, first(step_no) OVER best AS peak_no,
           first(event_timestamp_local) OVER best AS peak_at_local,
           sum(delta) OVER (PARTITION BY local_date, partner_id, gate_venue_id ORDER BY step_no) AS own_occupancy
    FROM steps WHERE is_revolving AND access_distribution = 'across-locations'
    WINDOW best AS (PARTITION BY local_date, partner_id ORDER BY occupancy DESC, step_no)
)
SELECT local_date, partner_id, gate_venue_id AS venue_id, partner_peak, peak_at_local,
       sum(if(step_no <= peak_no, delta, 0))::BIGINT AS occupancy_at_peak, max(own_occupancy)::BIGINT AS venue_peak
FROM pooled GROUP BY ALL"""

USAGE_UNDER_BOTH_RULES = f"""{MODEL_CTES}, {_ATTRIBUTED},
levels AS (
    SELECT *, sum(delta) OVER (PARTITION BY local_date, partner_id, venue_id ORDER BY event_timestamp_utc, _id) AS level
    FROM in_scope LEFT JOIN limits USING (access_distribution, owner_id, local_date)
)
SELECT local_date, partner_id, venue_id, max(level)::BIGINT AS peak_usage,
       count(DISTINCT user_id) FILTER (delta = 1) AS unique_checkins, capacity,
       greatest(peak_usage - capacity, 0) AS excess_if_revolving,
       greatest(unique_checkins - capacity, 0) AS excess_if_nonrevolving
FROM levels GROUP BY local_date, partner_id, venue_id, capacity"""

OVER_CAPACITY_EPISODES = f"""{MODEL_CTES},
marked AS (
    SELECT *, lead(event_timestamp_local) OVER day AS next_at,
           count(*) FILTER (occupancy <= capacity) OVER day AS steps_within
    FROM steps JOIN limits USING (access_distribution, owner_id, local_date) WHERE is_revolving
    WINDOW day AS (PARTITION BY local_date, partner_id, venue_id ORDER BY step_no)
)
SELECT local_date, partner_id, venue_id,
       row_number() OVER (PARTITION BY local_date, partner_id, venue_id ORDER BY steps_within)::INT AS episode_no,
       capacity, min(event_timestamp_local) AS started_at, last(next_at ORDER BY step_no) AS ended_at,
       max(occupancy) AS peak_occupancy
FROM marked WHERE occupancy > capacity GROUP BY local_date, partner_id, venue_id, capacity, steps_within"""

VISITORS_BEYOND_CAPACITY = f"""{MODEL_CTES},
first_enters AS (
    FROM steps WHERE NOT is_revolving AND delta = 1 AND user_id IS NOT NULL
    QUALIFY step_no = min(step_no) OVER (PARTITION BY local_date, partner_id, venue_id, user_id)
)
SELECT local_date, partner_id, venue_id, user_id,
       row_number() OVER (PARTITION BY local_date, partner_id, venue_id ORDER BY step_no) AS arrival_no,
       capacity, _id AS enter_id, event_timestamp_local AS entered_at_local
FROM first_enters JOIN limits USING (access_distribution, owner_id, local_date) QUALIFY arrival_no > capacity"""

PEAK_MEMBERS_PRESENT = f"""{MODEL_CTES},
stays AS (
    SELECT venue_id, entered_at + INTERVAL 4 HOUR AS came, left_at + INTERVAL 4 HOUR AS went
    FROM visits WHERE entered_at < left_at
),
instants AS (SELECT venue_id, came AS instant FROM stays UNION SELECT venue_id, went::DATE::TIMESTAMP FROM stays),
headcounts AS (
    SELECT venue_id, instant, count(*) AS present, count(*) FILTER (came < instant::DATE) AS from_day_before
    FROM instants JOIN stays USING (venue_id) WHERE came <= instant AND instant < went GROUP BY ALL
)
SELECT instant::DATE AS local_date, venue_id, max(present) AS peak_present,
       first(instant ORDER BY present DESC, instant) AS peak_at_local, max(from_day_before) AS carried_in
FROM headcounts GROUP BY ALL"""

OVERLAPPING_VISITS = f"""{MODEL_CTES}, closed AS (FROM visits WHERE left_at IS NOT NULL)
SELECT a.enter_id AS first_enter_id, b.enter_id AS second_enter_id, user_id,
       a.venue_id AS first_venue_id, b.venue_id AS second_venue_id,
       b.entered_at AS overlap_start, least(a.left_at, b.left_at) AS overlap_end
FROM closed a JOIN closed b USING (user_id)
WHERE a.venue_id != b.venue_id AND (a.entered_at, a.enter_id) < (b.entered_at, b.enter_id)
  AND overlap_start < overlap_end"""

USAGE_ROLLUP = f"""{MODEL_CTES}, {_ATTRIBUTED}
SELECT CASE grouping(month, partner_id, venue_id)
           WHEN 0 THEN 'venue' WHEN 1 THEN 'partner' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month, partner_id, venue_id, count(DISTINCT _id) AS checkins, count(DISTINCT user_id) AS visitors
FROM (SELECT *, date_trunc('month', local_date)::DATE AS month FROM partner_enters)
GROUP BY ROLLUP (month, partner_id, venue_id)"""

CHECKIN_HEATMAP = f"""{MODEL_CTES},
cells AS (
    SELECT venue_type, isodow(local_date)::INT AS weekday, hour(event_timestamp_local)::INT AS local_hour,
           count(DISTINCT _id) AS checkins, count(DISTINCT user_id) AS visitors
    FROM governed WHERE delta = 1 GROUP BY ALL
)
SELECT *, checkins / sum(checkins) OVER (PARTITION BY venue_type) AS share FROM cells"""

ROLLING_ACTIVE_MEMBERS = f"""{MODEL_CTES}, {_ATTRIBUTED},
member_days AS (
    SELECT DISTINCT partner_id, user_id, local_date AS day,
           min(local_date) OVER (PARTITION BY partner_id, user_id) AS first_day
    FROM partner_enters WHERE user_id IS NOT NULL
)
SELECT local_date, partner_id, count(DISTINCT user_id) FILTER (day = local_date) AS visitors_1d,
       count(DISTINCT user_id) FILTER (day > local_date - 7) AS visitors_7d, count(DISTINCT user_id) AS visitors_28d,
       count(DISTINCT user_id) FILTER (first_day = local_date) AS first_time_visitors
FROM (SELECT DISTINCT partner_id, day AS local_date FROM member_days) JOIN member_days USING (partner_id)
WHERE day BETWEEN local_date - 27 AND local_date GROUP BY ALL"""

VENUE_AUDIENCE_OVERLAP = f"""{MODEL_CTES},
audiences AS (
    SELECT venue_id, user_id, count(*) OVER (PARTITION BY venue_id) AS size
    FROM events WHERE event_name = 'enter' AND venue_id IS NOT NULL AND user_id IS NOT NULL GROUP BY venue_id, user_id
)
SELECT a.venue_id AS venue_a, b.venue_id AS venue_b, a.size AS visitors_a, b.size AS visitors_b,
       count(*) AS shared_visitors, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.venue_id < b.venue_id
GROUP BY a.venue_id, b.venue_id, a.size, b.size"""

MONTHLY_SCORECARD = f"""{MODEL_CTES},
months AS (
    SELECT date_trunc('month', local_date)::DATE AS month, partner_id, is_revolving, partner_dummy_name,
           count(DISTINCT local_date) AS active_days,
           count(DISTINCT local_date) FILTER (excess_usage > 0) AS over_capacity_days,
           sum(total_checkins)::BIGINT AS total_checkins, sum(excess_usage)::BIGINT AS excess_usage,
           sum(usage) FILTER (capacity > 0) / sum(capacity) FILTER (capacity > 0) AS utilization
    FROM usages JOIN partners USING (partner_id) GROUP BY ALL
)
SELECT m.*, m.total_checkins - p.total_checkins AS checkins_change,
       rank() OVER (PARTITION BY m.month, m.is_revolving ORDER BY m.total_checkins DESC)::INT AS month_rank
FROM months m LEFT JOIN months p
  ON p.partner_id = m.partner_id AND p.is_revolving = m.is_revolving AND p.month + INTERVAL 1 MONTH = m.month"""

FULLEST_VENUES = f"""{MODEL_CTES},
months AS (
    SELECT date_trunc('month', local_date)::DATE AS month, is_revolving, partner_id, venue_id, venue_dummy_name,
           count(DISTINCT local_date) AS days, sum(usage) / sum(capacity) AS utilization,
           sum(excess_usage)::BIGINT AS excess_usage
    FROM usages JOIN venues USING (venue_id) WHERE partner_id IS NOT NULL AND capacity > 0 GROUP BY ALL
)
SELECT month, is_revolving,
       row_number() OVER (
           PARTITION BY month, is_revolving ORDER BY utilization DESC, venue_id, partner_id
       )::INT AS position,
       * EXCLUDE (month, is_revolving)
FROM months QUALIFY position <= 10"""

OVER_CAPACITY_STREAKS = f"""{MODEL_CTES},
days AS (
    SELECT partner_id, venue_id, local_date, max(excess_usage) AS excess,
           lag(local_date) OVER (PARTITION BY partner_id, venue_id ORDER BY local_date) AS previous
    FROM fact WHERE partner_id IS NOT NULL GROUP BY partner_id, venue_id, local_date HAVING excess > 0
),
streaks AS (
    SELECT *, max(local_date) FILTER (previous IS DISTINCT FROM local_date - 1)
              OVER (PARTITION BY partner_id, venue_id ORDER BY local_date) AS first_date
    FROM days
)
SELECT partner_id, venue_id, first_date, max(local_date) AS last_date, count(*)::INT AS days,
       sum(excess)::BIGINT AS total_excess, max(excess) AS max_excess
FROM streaks GROUP BY ALL"""

UTILIZATION_TREND = f"""{MODEL_CTES},
days AS (
    SELECT local_date, partner_id, venue_id, is_revolving, usage, min(capacity) AS capacity
    FROM usages WHERE partner_id IS NOT NULL AND capacity > 0 GROUP BY ALL
)
SELECT d.*, count(*) FILTER (d.local_date - e.local_date < 7)::INT AS days_7d,
       sum(e.usage) FILTER (d.local_date - e.local_date < 7)
           / sum(e.capacity) FILTER (d.local_date - e.local_date < 7) AS utilization_7d,
       max(d.usage - e.usage) FILTER (d.local_date - e.local_date = 7) AS usage_change
FROM days d JOIN days e ON e.partner_id = d.partner_id AND e.venue_id IS NOT DISTINCT FROM d.venue_id
 AND e.is_revolving = d.is_revolving AND d.local_date - e.local_date BETWEEN 0 AND 7
GROUP BY ALL"""

CARRIED_CAPACITIES = f"""{MODEL_CTES}
SELECT u.local_date, partner_id, venue_id, is_revolving, u.access_distribution, usage, l.local_date AS capacity_date,
       l.capacity AS carried_capacity, usage / nullif(l.capacity, 0) AS capacity_utilization,
       greatest(usage - l.capacity, 0) AS excess_usage
FROM (FROM usages WHERE capacity IS NULL) u ASOF LEFT JOIN limits l
  ON u.access_distribution = l.access_distribution AND u.owner_id = l.owner_id AND u.local_date >= l.local_date"""

CAPACITY_SIZING = f"""{MODEL_CTES},
days AS (
    SELECT DISTINCT partner_id, venue_id, is_revolving, local_date, usage,
           first(if(capacity >= 0, capacity, NULL)) OVER (
               PARTITION BY partner_id, venue_id, is_revolving
               ORDER BY coalesce(capacity >= 0, false) DESC, local_date DESC, capacity
           ) AS current_capacity
    FROM usages WHERE partner_id IS NOT NULL
)
SELECT partner_id, venue_id, is_revolving, count(*) AS days,
       list(usage ORDER BY usage)[(count(*) + 1) // 2] AS p50_usage,
       list(usage ORDER BY usage)[(95 * count(*) + 99) // 100] AS p95_usage, max(usage) AS max_usage,
       current_capacity, sum((usage > current_capacity)::INT)::BIGINT AS days_above
FROM days GROUP BY ALL"""

UNUSED_PLACES = f"""{MODEL_CTES},
used AS (SELECT DISTINCT local_date, partner_id, is_revolving, access_distribution, owner_id, usage FROM usages),
traffic AS (
    SELECT local_date AS day, sum(greatest(usage, 0)) AS total FROM used WHERE partner_id IS NOT NULL GROUP BY ALL
),
busy AS (FROM traffic WHERE total >= (SELECT avg(total) / 10 FROM traffic)),
open_days AS (
    SELECT DISTINCT policy_date_utc AS local_date, partner_id, is_revolving, access_distribution,
           if(access_distribution = 'per-venue', venue_id, partner_id) AS owner_id
    FROM policies
    WHERE partner_id IS NOT NULL AND venue_id IS NOT NULL AND is_revolving IS NOT NULL
      AND policy_date_utc <= (SELECT max(day) FROM busy)
      AND policy_date_utc < (
          SELECT coalesce(max(t.day) FILTER (earlier.day IS NOT NULL), min(t.day))
          FROM traffic t LEFT JOIN traffic earlier ON t.day - earlier.day BETWEEN 1 AND 4
      )
)
SELECT date_trunc('month', local_date)::DATE AS month, partner_id,
       if(access_distribution = 'per-venue', owner_id, NULL) AS venue_id, is_revolving, count(*) AS open_days,
       count(*) FILTER (coalesce(usage, 0) <= 0) AS idle_days, sum(capacity)::BIGINT AS places_offered,
       sum(greatest(capacity - greatest(usage, 0), 0))::BIGINT AS places_unused
FROM open_days JOIN limits USING (access_distribution, owner_id, local_date)
LEFT JOIN used USING (local_date, partner_id, is_revolving, access_distribution, owner_id)
WHERE capacity > 0 GROUP BY ALL"""

RETENTION_COHORTS = f"""{MODEL_CTES}, {_ATTRIBUTED},
weeks AS (
    SELECT partner_id, user_id, date_trunc('week', local_date)::DATE AS week,
           min(week) OVER (PARTITION BY partner_id, user_id) AS cohort_week
    FROM partner_enters WHERE user_id IS NOT NULL
),
cohorts AS (SELECT partner_id, cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT partner_id, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS active_members, active_members / cohort_size AS retention
FROM weeks JOIN cohorts USING (partner_id, cohort_week) GROUP BY partner_id, cohort_week, week, cohort_size"""

POLICY_PERIODS = f"""{MODEL_CTES},
keyed AS (
    SELECT *, max(policy_date_utc) OVER () AS latest, policy_date_utc - row_number() OVER (
        PARTITION BY partner_id, venue_id, access_distribution, venue_type, is_revolving ORDER BY policy_date_utc
    )::INT AS period
    FROM policies WHERE policy_date_utc IS NOT NULL AND partner_id IS NOT NULL AND venue_id IS NOT NULL
)
SELECT partner_id, venue_id, access_distribution, venue_type, is_revolving, min(policy_date_utc) AS valid_from,
       max(policy_date_utc) AS valid_to, (valid_to - valid_from + 1)::INT AS days, valid_to = max(latest) AS is_current
FROM keyed GROUP BY partner_id, venue_id, access_distribution, venue_type, is_revolving, period"""

PARTNER_NETWORKS = f"""{MODEL_CTES},
holdings AS (SELECT DISTINCT partner_id, venue_id FROM policies WHERE partner_id IS NOT NULL AND venue_id IS NOT NULL),
links AS (SELECT DISTINCT a.partner_id AS here, b.partner_id AS there FROM holdings a JOIN holdings b USING (venue_id)),
reach(origin, here) AS (SELECT here, there FROM links UNION SELECT origin, there FROM reach JOIN links USING (here))
SELECT origin AS partner_id, min(here) AS network_id, count(DISTINCT here) AS network_partners,
       count(DISTINCT venue_id) AS network_venues
FROM reach JOIN holdings ON holdings.partner_id = here GROUP BY origin"""

# Exact counts used to validate the approximate counts in `sketches`.
EXACT_DAILY_VISITORS = f"""{MODEL_CTES}, {_ATTRIBUTED}
SELECT local_date, partner_id, venue_id, count(*) AS checkins, count(DISTINCT user_id) AS visitors
FROM in_scope WHERE delta = 1 GROUP BY ALL"""

EXACT_VISITORS_BY_PERIOD = f"""{MODEL_CTES}, {_ATTRIBUTED},
periods AS (
    SELECT *, unnest(['week', 'month', 'all']) AS period,
           unnest([date_trunc('week', local_date), date_trunc('month', local_date), NULL])::DATE AS period_start
    FROM partner_enters WHERE user_id IS NOT NULL
)
SELECT partner_id, period, period_start, count(DISTINCT local_date) AS active_days, count(DISTINCT user_id) AS visitors
FROM periods GROUP BY ALL"""

EXACT_CHECKINS_BY_ITEM = f"""{MODEL_CTES},
items AS (
    SELECT unnest(['venue', 'member']) AS kind, unnest([venue_id, user_id]) AS item_id
    FROM events WHERE event_name = 'enter'
)
SELECT kind, item_id, count(*) AS checkins, sum(count(*)) OVER (PARTITION BY kind)::BIGINT AS total_checkins
FROM items WHERE item_id IS NOT NULL GROUP BY kind, item_id"""

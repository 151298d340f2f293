"""Names of all tables, and the schemas and accepted values of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REGISTER = "fct_venue_register"
POLICIES = "fct_venue_daily_policies"
VENUE_CAPACITY = "fct_venue_daily_capacity"
PARTNER_CAPACITY = "fct_partner_daily_capacity"
RAW_TABLES = (REGISTER, POLICIES, VENUE_CAPACITY, PARTNER_CAPACITY)

REGISTER_FEED = "register_feed"
CAPACITY_UPDATES = "venue_capacity_updates"
POLICY_UPDATES = "policy_updates"
PARTNER_CAPACITY_UPDATES = "partner_capacity_updates"
VENUE_TIMEZONES = "venue_timezones"

STAGED_REGISTER = "stg_fct_venue_register"
STAGED_POLICIES = "stg_fct_venue_daily_policies"
STAGED_VENUE_CAPACITY = "stg_fct_venue_daily_capacity"
STAGED_PARTNER_CAPACITY = "stg_fct_partner_daily_capacity"
STAGED_TABLES = (
    STAGED_REGISTER,
    STAGED_POLICIES,
    STAGED_VENUE_CAPACITY,
    STAGED_PARTNER_CAPACITY,
)

DIM_PARTNERS = "dim_partners"
DIM_VENUES = "dim_venues"
FACT = "fact_daily_usage"
ANALYTICS_TABLES = (DIM_PARTNERS, DIM_VENUES, FACT)

# Spark catalog schemas in which a warehouse can register its tables.
CATALOG_SCHEMAS = {
    "raw": RAW_TABLES,
    "staging": STAGED_TABLES,
    "analytics": ANALYTICS_TABLES,
}

# Date partition columns of published tables, so that jobs can read and overwrite individual days.
DAY_COLUMNS = {
    STAGED_REGISTER: "event_date_local",
    STAGED_POLICIES: "policy_date_utc",
    STAGED_VENUE_CAPACITY: "capacity_date_utc",
    STAGED_PARTNER_CAPACITY: "capacity_date_utc",
    FACT: "local_date",
}

# Values expected from the venue gates and the policy system.
ENTER = "enter"
LEAVE = "leave"
EVENT_NAMES = (ENTER, LEAVE)
EVENT_TYPES = ("scan", "venue", "manual", "auto", "location", "system")
PER_VENUE = "per-venue"
ACROSS_LOCATIONS = "across-locations"
DISTRIBUTIONS = (PER_VENUE, ACROSS_LOCATIONS)


def _struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_EVENT = {
    "_id": StringType(),
    "user_id": StringType(),
    "venue_id": StringType(),
    "created_at": TimestampNTZType(),
    "event_timestamp": TimestampNTZType(),
    "event_name": StringType(),
    "event_triggered_by": StringType(),
    "event_type": StringType(),
}
_POLICY = {
    "date": DateType(),
    "partner_id": StringType(),
    "venue_id": StringType(),
    "access_distribution": StringType(),
    "venue_type": StringType(),
    "is_revolving": BooleanType(),
}
_VENUE_CAPACITY = {
    "date": DateType(),
    "venue_id": StringType(),
    "capacity_adults": IntegerType(),
}
_PARTNER_CAPACITY = {
    "date": DateType(),
    "partner_id": StringType(),
    "capacity_adults": IntegerType(),
}

SCHEMAS = {
    REGISTER: _struct(**_EVENT),
    POLICIES: _struct(**_POLICY),
    VENUE_CAPACITY: _struct(**_VENUE_CAPACITY),
    PARTNER_CAPACITY: _struct(**_PARTNER_CAPACITY),
    REGISTER_FEED: _struct(seq=LongType(), **_EVENT),
    CAPACITY_UPDATES: _struct(seq=LongType(), **_VENUE_CAPACITY),
    POLICY_UPDATES: _struct(seq=LongType(), **_POLICY, is_withdrawn=BooleanType()),
    PARTNER_CAPACITY_UPDATES: _struct(seq=LongType(), **_PARTNER_CAPACITY),
    VENUE_TIMEZONES: _struct(
        venue_id=StringType(), timezone_offset_hours=IntegerType()
    ),
}

PRIMARY_KEYS = {REGISTER: "_id"}

NUMBERED_LINES = _struct(line_no=LongType(), line=StringType())

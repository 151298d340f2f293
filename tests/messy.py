"""Small synthetic input tables in which every kind of data quality issue is common.

Low-cardinality venues, members and timestamps produce many ties and overlaps. The data is skewed: one venue
and one guest pass account for over a third of the events. Capacities are small enough to be exceeded.
"""

import csv
import io
import random
from datetime import date, datetime, time, timedelta

from footfall import schemas
from footfall.sources.export import FILE_NAMES

# Regular IDs plus edge cases: an empty string, a case variant, a collision with a partner ID, and two
# IDs that sort differently by code point than in UTF-16.
VENUES = ["hub", "spa", "SPA", "", "p1", "ｚ", "\U0001f3ca"]
PARTNERS = ["p1", "p2", "", "ｚ", "\U0001f3ca"]
MEMBERS = ["guest"] * 5 + ["ann", "Ann", "bob", "cy", "di", "", None]

# Consecutive days spanning a leap day and a DST transition, some earlier Fridays, and the Unix epoch.
BUSY_DAYS = [
    date(2024, 2, 28),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 3, 9),
    date(2024, 3, 10),
]
QUIET_DAYS = [date(2024, 1, 19) + timedelta(weeks=n) for n in range(6)] + [
    date(1969, 12, 31),
    date(1970, 1, 1),
]
DAYS = BUSY_DAYS + QUIET_DAYS

# UTC times around UTC and local midnight, plus gaps of exactly one minute and one microsecond more.
TIMES = [
    "00:00",
    "02:30",
    "06:00",
    "06:01",
    "06:01:00.000001",
    "07:45",
    "19:59:59.999999",
    "20:00",
    "22:30",
]

CAPACITIES = [0, 1, 1, 2, 2, 3, 4, -2, 999999, None]


def generate_messy_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    raw = {
        schemas.REGISTER: [_random_event(rng, f"e{index}") for index in range(700)],
        schemas.POLICIES: _policies(rng),
        schemas.VENUE_CAPACITY: _capacities(rng, [*VENUES, "only in capacities"]),
        schemas.PARTNER_CAPACITY: _capacities(rng, PARTNERS),
    }
    redelivered = [
        _random_event(rng, rng.choice([f"e{rng.randrange(660, 760)}"] * 9 + [None]))
        for _ in range(120)
    ]
    exported = raw | {schemas.REGISTER: raw[schemas.REGISTER] + redelivered}
    capacity_updates = rng.choices(_capacities(rng, [*VENUES, "a new venue"]), k=60)
    changes = {
        schemas.REGISTER_FEED: _with_sequence_numbers(rng, redelivered),
        schemas.CAPACITY_UPDATES: _with_sequence_numbers(
            rng,
            [
                (day, venue, rng.choice(CAPACITIES))
                for day, venue, _ in capacity_updates
            ],
        ),
        schemas.VENUE_TIMEZONES: list(zip(VENUES, [-12, 14, None, 15, 0])),
    }
    csv_files = {
        FILE_NAMES[table]: _to_csv_lines(rng, table, rows)
        for table, rows in exported.items()
    }
    policy_updates = [
        (*row, rng.choice([False, False, True, None]))
        for row in rng.choices(_policies(rng), k=50)
    ]
    corrections = {
        schemas.POLICY_UPDATES: _with_sequence_numbers(rng, policy_updates),
        schemas.PARTNER_CAPACITY_UPDATES: _with_sequence_numbers(
            rng, rng.choices(_capacities(rng, PARTNERS), k=40)
        ),
    }
    return raw | changes | csv_files | corrections


def csv_line(row: tuple | list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row)
    return buffer.getvalue()


def _random_event(rng: random.Random, event_id: str | None) -> tuple:
    event_time = datetime.combine(
        rng.choice(BUSY_DAYS * 6 + QUIET_DAYS), time.fromisoformat(rng.choice(TIMES))
    )
    recorded_time = event_time + timedelta(
        seconds=rng.choice([0, 0, 1.5, 7, -0.5, 4 * 3600, 18 * 3600, 9 * 86400])
    )
    row = (
        rng.choice(MEMBERS),
        rng.choice(["hub"] * 4 + VENUES + ["without policy"]),
        recorded_time,
        event_time,
        rng.choice(["enter"] * 11 + ["leave"] * 9 + ["Enter", "enter ", "denied"]),
        rng.choice(["member", "staff", 'said "hi", left', "", "NaN"]),
        rng.choice([*schemas.EVENT_TYPES, "kiosk"]),
    )
    return (event_id, *_inject_nulls(rng, row))


def _policies(rng: random.Random) -> list[tuple]:
    rows = []
    for index, venue in enumerate(VENUES):
        partners = (
            [PARTNERS[0], PARTNERS[1]]
            if venue == "hub"
            else [PARTNERS[index % len(PARTNERS)]]
        )
        for day in DAYS:
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                distribution = rng.choice(schemas.DISTRIBUTIONS * 8 + ("everywhere",))
                partner, is_revolving = rng.choice(partners), rng.random() < 0.6
                kinds = rng.choice(
                    [["pool"]] * 4
                    + [["pool", "pool"], ["pool", "gym"], ["gym", "Gym", None]]
                )
                rows += [
                    _inject_nulls(
                        rng, (day, partner, venue, distribution, kind, is_revolving)
                    )
                    for kind in kinds
                ]
    return rows + [
        (day, None, "hub", rng.choice(schemas.DISTRIBUTIONS), "pool", day.day > 9)
        for day in BUSY_DAYS
    ]


def _capacities(rng: random.Random, owner_ids: list[str]) -> list[tuple]:
    keys = [
        (day, owner_id)
        for day in DAYS
        for owner_id in owner_ids
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    return [_inject_nulls(rng, (*key, rng.choice(CAPACITIES))) for key in keys]


def _to_csv_lines(rng: random.Random, table: str, rows: list[tuple]) -> list[tuple]:
    """Serialize the rows as numbered CSV lines, deliberately corrupting some of them."""
    header = ",".join(schemas.SCHEMAS[table].names)
    lines = [header]
    for line in map(csv_line, rows):
        corrupt_variants = [
            "",
            header,
            line[: len(line) // 2],
            line + ",",
            line + '"',
            line.replace("-02-29", "-02-30"),
        ]
        lines.append(rng.choice(corrupt_variants) if rng.random() < 0.15 else line)
    return _with_sequence_numbers(rng, [(line,) for line in lines])


def _with_sequence_numbers(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Prepend non-contiguous sequence numbers and return the rows in random order."""
    return rng.sample(
        [(3 * index + 1, *row) for index, row in enumerate(rows)], len(rows)
    )


def _inject_nulls(rng: random.Random, row: tuple) -> tuple:
    return tuple(None if rng.random() < 0.02 else value for value in row)

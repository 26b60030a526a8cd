"""Working tables shared by the star schema's fact loads: side outputs, staging tables and ledgers."""

from flightmart.schema.source import FLIGHTS
from flightmart.schema.star import AUDIT_KEYS
from flightmart.schema.table import (
    Table,
    month_partition_expr_from_date,
    optional,
    required,
)

# Fields common to all ledger entries: the source record version, and a sign that adds (1) or reverses (-1) measures.
LEDGER_FIELDS = {
    "flight_id": required("bigint"),
    "updated_date": required("timestamp_ntz"),
    "is_update": required("boolean"),
    "sign": required("int"),
}

_LEG_IDENTITY_COLUMNS = """flight_id flight_year flight_month flight_day airline_code flight_number tail_number origin_airport
    destination_airport updated_date""".split()

REJECTED_LEGS = Table(
    "rejected_flight_legs",
    "The legs that the flight fact leaves out, with the first lookup that each one fails.",
    {
        **{name: FLIGHTS.fields[name] for name in _LEG_IDENTITY_COLUMNS},
        "reason": required("string"),
        "failed_value": optional("string"),
        "failed_tests": required("int"),
    },
    key=("flight_id",),
    month=FLIGHTS.month,
    id_slices="flight_id",
)

_UNUSED_BY_FACTS = """day_of_week taxi_out wheels_off scheduled_time elapsed_time wheels_on taxi_in diverted
    created_date""".split()

EFFECTIVE_LEGS = Table(
    "standing_legs",
    "The row by which each leg stands in the facts. `is_update` marks those that the flight table did not supply.",
    {
        **{
            name: field
            for name, field in FLIGHTS.fields.items()
            if name not in _UNUSED_BY_FACTS
        },
        "is_update": required("boolean"),
    },
    key=("flight_id",),
    month=FLIGHTS.month,
    id_slices="flight_id",
)

VALID_LEGS = Table(
    "valid_legs",
    "The legs that do not contradict themselves.",
    FLIGHTS.fields,
    key=("flight_id",),
)

QUARANTINED_LEGS = Table(
    "quarantined_legs",
    "The legs that were set apart before loading, with the reason.",
    {**FLIGHTS.fields, "reason": required("string")},
    key=("flight_id",),
)

TAIL_DAY_KEY = ("tail_number", "flight_date")

ACTIVITY_FIELDS = {
    "tail_number": optional("string"),
    "flight_date": required("date"),
    "flight_count": required("bigint"),
    "air_time_mins": required("bigint"),
    "carrier_delay_mins": required("bigint"),
    "tech_incident_count": required("bigint"),
}

STAGED_PAIRS = Table(
    "stg_turnaround_pairs",
    "Inbound and outbound leg pairs, with the aircraft if that was looked up before pairing.",
    {
        "inbound_flight_id": required("bigint"),
        "outbound_flight_id": required("bigint"),
        "tail_number": required("string"),
        "airline_code": required("string"),
        "airport_code": required("string"),
        "arrival_ts": required("timestamp_ntz"),
        "departure_ts": required("timestamp_ntz"),
        "bk_inbound": required("string"),
        "bk_outbound": required("string"),
        "aircraft_key": optional("bigint"),
    },
    key=("inbound_flight_id", "outbound_flight_id"),
)

CURRENT_FLIGHTS = Table(
    "current_flights",
    "The standing row of every leg, with the runs that inserted and last updated it.",
    {**FLIGHTS.fields, **AUDIT_KEYS},
    key=("flight_id",),
    month=FLIGHTS.month,
    id_slices="flight_id",
)

DAILY_FACT_LEDGER = Table(
    "daily_fact_ledger",
    "What each leg contributes to its tail's day.",
    {**LEDGER_FIELDS, **ACTIVITY_FIELDS, "flight_date": optional("date")},
    id_slices="flight_id",
)

DAILY_FACT_DAYS = Table(
    "daily_fact_days",
    "Activity per tail and day, with the running air time and the keys under which the daily snapshot counts it.",
    {
        **ACTIVITY_FIELDS,
        **dict.fromkeys(
            ["running_air_time", "aircraft_key", "airline_key"], required("bigint")
        ),
    },
    key=TAIL_DAY_KEY,
    month=month_partition_expr_from_date("flight_date"),
    hash_slices="tail_number",
)

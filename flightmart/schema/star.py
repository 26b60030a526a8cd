"""The star schema: five conformed dimensions, the fact tables, and the roles the dimensions play in each fact."""

from datetime import date
from typing import NamedTuple

from flightmart.schema.table import (
    Table,
    month_partition_expr_from_date,
    optional,
    required,
)

UNKNOWN_KEY = -1
UNKNOWN = "Unknown"

# Sentinel dates for validity periods with an unknown start or an open end.
OPEN_START = date(1900, 1, 1)
OPEN_END = date(9999, 12, 31)

INSERT_AUDIT = {"insert_audit_key": required("int", default=UNKNOWN_KEY)}
AUDIT_KEYS = {**INSERT_AUDIT, "update_audit_key": required("int", default=UNKNOWN_KEY)}

_MEMBER_KEY_FIELD = required("bigint", default=UNKNOWN_KEY)
_DATE_KEY_FIELD = required("int", default=UNKNOWN_KEY)
_TIME_KEY_FIELD = required("smallint", default=UNKNOWN_KEY)
_MEASURE_FIELD = required("int", default=0)
_FLAG_FIELD = required("boolean", default=False)

DIM_DATE = Table(
    "dim_date",
    "Calendar days, keyed by yyyymmdd. Weekday 1 is Sunday.",
    {
        "date_key": required("int"),
        "full_date": required("date"),
        "day_of_week": required("int"),
        "day_name": required("string"),
        "day_of_month": required("int"),
        "month_number": required("int"),
        "month_name": required("string"),
        "quarter": required("int"),
        "year": required("int"),
        "is_weekend": _FLAG_FIELD,
        **INSERT_AUDIT,
    },
    key=("date_key",),
)

DIM_TIME = Table(
    "dim_time",
    "Minutes of the day, keyed by hhmm.",
    {
        "time_key": required("smallint"),
        "time_value": required("string"),
        "hour": required("int"),
        "minute": required("int"),
        "time_period": required("string"),
        **INSERT_AUDIT,
    },
    key=("time_key",),
)

DIM_AIRPORT = Table(
    "dim_airport",
    "Airports. Changes overwrite the member.",
    {
        "airport_key": required("bigint"),
        "airport_code": required("string"),
        "airport_name": required("string"),
        "city": required("string"),
        "state": required("string"),
        "latitude": optional("decimal(8,4)"),
        "longitude": optional("decimal(9,4)"),
        **AUDIT_KEYS,
    },
    key=("airport_key",),
    unique=("airport_code",),
)

DIM_AIRLINE = Table(
    "dim_airline",
    "Carriers. Changes overwrite the member.",
    {
        "airline_key": required("bigint"),
        "airline_code": required("string"),
        "airline_name": required("string"),
        **AUDIT_KEYS,
    },
    key=("airline_key",),
    unique=("airline_code",),
)

DIM_AIRCRAFT = Table(
    "dim_aircraft",
    "Aircraft, with one row per version of a tail.",
    {
        "aircraft_key": required("bigint"),
        "tail_number": required("string"),
        "manufacturer": required("string", default="Unknown Manufacturer"),
        "model_name": required("string", default="Unknown Model"),
        "year_manufactured": optional("smallint"),
        "engine_type": required("string", default=UNKNOWN),
        "airline_owner": optional("string"),
        "valid_from": required("date", default=OPEN_START),
        "valid_to": required("date", default=OPEN_END),
        "is_active": required("boolean", default=True),
        "age_band": required("string", default=UNKNOWN),
        **AUDIT_KEYS,
    },
    key=("aircraft_key",),
)

DIM_AUDIT = Table(
    "dim_audit",
    "One row per run and table that the run loaded.",
    {
        "audit_key": required("int"),
        "job": required("string"),
        "run_at": required("timestamp_ntz"),
        "table_name": optional("string"),
        "mark_before": optional("timestamp_ntz"),
        "mark_after": optional("timestamp_ntz"),
        "rows_read": optional("bigint"),
        "rows_inserted": required("bigint", default=0),
        "rows_updated": required("bigint", default=0),
        "rows_deleted": required("bigint", default=0),
        "application_id": optional("string"),
    },
    key=("audit_key",),
)

WATERMARKS = Table(
    "marks",
    "The latest source change that each table reflects. Marks are published together with the rows.",
    {"table_name": required("string"), "mark": required("timestamp_ntz")},
    key=("table_name",),
)

DIMENSIONS = (DIM_DATE, DIM_TIME, DIM_AIRPORT, DIM_AIRLINE, DIM_AIRCRAFT)

# The member that facts reference when a dimension lookup has no match. Omitted columns use their defaults.
UNKNOWN_MEMBERS = {
    DIM_DATE: {
        "date_key": UNKNOWN_KEY,
        "full_date": OPEN_START,
        "day_of_week": -1,
        "day_name": UNKNOWN,
        "day_of_month": -1,
        "month_number": -1,
        "month_name": UNKNOWN,
        "quarter": -1,
        "year": -1,
    },
    DIM_TIME: {
        "time_key": UNKNOWN_KEY,
        "time_value": "00:00",
        "hour": -1,
        "minute": -1,
        "time_period": UNKNOWN,
    },
    DIM_AIRPORT: {
        "airport_key": UNKNOWN_KEY,
        "airport_code": "UNK",
        "airport_name": "Unknown Airport",
        "city": "Unknown City",
        "state": "UN",
    },
    DIM_AIRLINE: {
        "airline_key": UNKNOWN_KEY,
        "airline_code": "UN",
        "airline_name": "Unknown Airline",
    },
    DIM_AIRCRAFT: {
        "aircraft_key": UNKNOWN_KEY,
        "tail_number": "UNKNOWN",
        "airline_owner": "UN",
    },
}

FACT_FLIGHT = Table(
    "fact_flight",
    "Transaction fact: one row per flight leg, with its delays and estimated loss.",
    {
        "flight_id": required("bigint"),
        "bk_flight_id": required("string"),
        "bk_flight_dated": required("string"),
        "date_key": _DATE_KEY_FIELD,
        "dep_time_key": _TIME_KEY_FIELD,
        "arr_time_key": _TIME_KEY_FIELD,
        "origin_airport_key": _MEMBER_KEY_FIELD,
        "dest_airport_key": _MEMBER_KEY_FIELD,
        "airline_key": _MEMBER_KEY_FIELD,
        "aircraft_key": _MEMBER_KEY_FIELD,
        "distance": optional("int"),
        "air_time_mins": _MEASURE_FIELD,
        "dep_delay_mins": _MEASURE_FIELD,
        "arr_delay_mins": _MEASURE_FIELD,
        "weather_delay_mins": _MEASURE_FIELD,
        "carrier_delay_mins": _MEASURE_FIELD,
        "nas_delay_mins": _MEASURE_FIELD,
        "security_delay_mins": _MEASURE_FIELD,
        "late_aircraft_delay_mins": _MEASURE_FIELD,
        "is_delayed": _FLAG_FIELD,
        "is_cancelled": _FLAG_FIELD,
        "cancellation_code": optional("string"),
        "estimated_loss_usd": required("decimal(12,2)", default=0),
        # True if the leg flew and has a non-null arrival delay. Needed because a missing delay is stored as 0.
        "has_arrived": _FLAG_FIELD,
        # From the source row: the tail number (otherwise lost for unknown aircraft) and the last-modified timestamp.
        "tail_number": optional("string"),
        "updated_date": required("timestamp_ntz"),
        **INSERT_AUDIT,
    },
    key=("flight_id",),
    month="date_key div 100",
    id_slices="flight_id",
)

FACT_AIRCRAFT_DAILY = Table(
    "fact_aircraft_daily",
    "Periodic snapshot: one row per aircraft version and day with legs. The delay total is carrier delay.",
    {
        "aircraft_key": _MEMBER_KEY_FIELD,
        "date_key": _DATE_KEY_FIELD,
        "airline_key": _MEMBER_KEY_FIELD,
        "daily_flight_count": _MEASURE_FIELD,
        "daily_air_time": _MEASURE_FIELD,
        "daily_delay_mins_total": _MEASURE_FIELD,
        "tech_incident_count": _MEASURE_FIELD,
        "cumulative_flight_hours": required("decimal(10,2)", default=0),
        **INSERT_AUDIT,
    },
    key=("aircraft_key", "date_key"),
    month="date_key div 100",
    hash_slices="aircraft_key",
)

FACT_TURNAROUND = Table(
    "fact_turnaround",
    "Ground stops: one row per inbound and outbound leg pair. The outbound columns are null while a stop is open.",
    {
        "inbound_flight_id": required("bigint"),
        "outbound_flight_id": optional("bigint"),
        "arrival_date_key": _DATE_KEY_FIELD,
        "departure_date_key": optional("int"),
        "arrival_time_key": _TIME_KEY_FIELD,
        "departure_time_key": optional("smallint"),
        "airport_key": _MEMBER_KEY_FIELD,
        "aircraft_key": _MEMBER_KEY_FIELD,
        "airline_key": _MEMBER_KEY_FIELD,
        "bk_inbound": required("string"),
        "bk_outbound": optional("string"),
        "arrival_ts": required("timestamp_ntz"),
        "departure_ts": optional("timestamp_ntz"),
        "planned_mins": required("int"),
        "actual_mins": optional("int"),
        "variance_mins": optional("int"),
        "is_bottleneck": _FLAG_FIELD,
        **INSERT_AUDIT,
    },
    key=("inbound_flight_id", "outbound_flight_id"),
    month="arrival_date_key div 100",
    id_slices="inbound_flight_id",
)

GROUND_STOPS = Table(
    "fact_ground_stop",
    "Accumulating snapshot: one row per flown leg, opened by its arrival and completed by the next departure.",
    {
        **{
            name: field
            for name, field in FACT_TURNAROUND.fields.items()
            if not name.startswith("bk_")
        },
        "actual_mins": optional("bigint"),
        "variance_mins": optional("bigint"),
        # Source values of the inbound leg and the aircraft's next departure. Later runs use these to re-pair stops.
        "tail_number": required("string"),
        "airline_code": required("string"),
        "airport_code": required("string"),
        "inbound_origin": required("string"),
        "inbound_departure_ts": required("timestamp_ntz"),
        "next_departure_ts": optional("timestamp_ntz"),
    },
    key=("inbound_flight_id",),
    # Each aircraft's last stop goes in a separate partition, so completing it does not rewrite an old month.
    month=month_partition_expr_from_date(
        "if(next_departure_ts IS NULL, NULL, arrival_ts)"
    ),
    id_slices="inbound_flight_id",
)

# Fact tables present in every warehouse. The ground stop table is optional.
FACTS = (FACT_FLIGHT, FACT_AIRCRAFT_DAILY, FACT_TURNAROUND)


class DimensionRole(NamedTuple):
    """A role that a dimension plays in a fact table, joined on the fact's foreign key `column`."""

    column: str
    dimension: Table


class Attribute(NamedTuple):
    """A dimension column qualified by its role, or a fact column if `role` is None."""

    role: str | None
    name: str

    @classmethod
    def parse(cls, text: str) -> "Attribute":
        role, _, name = text.rpartition(".")
        return cls(role or None, name)

    @property
    def column(self) -> str:
        """Column alias that stays unique when a dimension is joined to the fact in multiple roles."""
        return f"{self.role}__{self.name}" if self.role else self.name


_FLEET_ROLES = {
    "airline": DimensionRole("airline_key", DIM_AIRLINE),
    "aircraft": DimensionRole("aircraft_key", DIM_AIRCRAFT),
}
_STOP_ROLES = {
    "arrival_date": DimensionRole("arrival_date_key", DIM_DATE),
    "departure_date": DimensionRole("departure_date_key", DIM_DATE),
    "arrival_time": DimensionRole("arrival_time_key", DIM_TIME),
    "departure_time": DimensionRole("departure_time_key", DIM_TIME),
    "airport": DimensionRole("airport_key", DIM_AIRPORT),
    **_FLEET_ROLES,
}

# The airline is the operating carrier of a flight, the owner in the daily snapshot and the inbound carrier of a stop.
ROLES = {
    FACT_FLIGHT: {
        "date": DimensionRole("date_key", DIM_DATE),
        "departure_time": DimensionRole("dep_time_key", DIM_TIME),
        "arrival_time": DimensionRole("arr_time_key", DIM_TIME),
        "origin": DimensionRole("origin_airport_key", DIM_AIRPORT),
        "destination": DimensionRole("dest_airport_key", DIM_AIRPORT),
        **_FLEET_ROLES,
    },
    FACT_AIRCRAFT_DAILY: {"date": DimensionRole("date_key", DIM_DATE), **_FLEET_ROLES},
    FACT_TURNAROUND: _STOP_ROLES,
    GROUND_STOPS: _STOP_ROLES,
}

# The date role used to partition and aggregate each fact by month.
MAIN_DATE_ROLES = {
    FACT_FLIGHT: "date",
    FACT_AIRCRAFT_DAILY: "date",
    FACT_TURNAROUND: "arrival_date",
}

# Drill-down paths, from the coarsest level to the finest.
HIERARCHIES = {
    DIM_DATE: ("year", "quarter", "month_number", "day_of_month"),
    DIM_TIME: ("time_period", "hour", "minute"),
    DIM_AIRPORT: ("state", "city", "airport_code"),
    DIM_AIRLINE: ("airline_name",),
    DIM_AIRCRAFT: ("manufacturer", "engine_type", "tail_number"),
}


def get_role(fact: Table, name: str) -> DimensionRole:
    if name not in ROLES[fact]:
        raise ValueError(
            f"{fact.name} has no role {name}; its roles are {', '.join(ROLES[fact])}"
        )
    return ROLES[fact][name]

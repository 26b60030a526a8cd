"""Schemas of the typed source tables and other load inputs."""

from dataclasses import replace

from flightmart.schema.files import (
    AIRLINE_FILE_FIELDS,
    AIRPORT_FILE_FIELDS,
    FLIGHT_FILE_FIELDS,
    UNSIGNED_BYTE_RANGE,
)
from flightmart.schema.table import Table, month_partition_expr, optional, required

TIMESTAMP_FIELDS = {
    "created_date": required("timestamp_ntz"),
    "updated_date": required("timestamp_ntz"),
}

FLIGHTS = Table(
    "flights",
    "One row per flight leg.",
    {"flight_id": required("bigint"), **FLIGHT_FILE_FIELDS, **TIMESTAMP_FIELDS},
    key=("flight_id",),
    month=month_partition_expr("flight_year", "flight_month"),
    id_slices="flight_id",
)

FLIGHT_UPDATES = replace(
    FLIGHTS,
    name="flight_updates",
    description="Whole flight rows that later extracts delivered.",
    key=(),
)

AIRPORTS = Table(
    "airports",
    "One row per airport.",
    {"airport_id": required("bigint"), **AIRPORT_FILE_FIELDS, **TIMESTAMP_FIELDS},
    key=("airport_id",),
    unique=("iata_code",),
)

AIRLINES = Table(
    "airlines",
    "One row per carrier.",
    {"airline_id": required("bigint"), **AIRLINE_FILE_FIELDS, **TIMESTAMP_FIELDS},
    key=("airline_id",),
    unique=("iata_code",),
)

AIRCRAFT_ATTRIBUTES = {
    "tail_number": required("string", max_length=10),
    "manufacturer": optional("string", max_length=50),
    "model_name": optional("string", max_length=50),
    "year_manufactured": optional("smallint"),
    "engine_type": optional("string", max_length=30),
    "no_engines": optional("smallint", limits=UNSIGNED_BYTE_RANGE),
    "no_seats": optional("smallint"),
    "airline_owner": optional("string", max_length=2),
}

AIRCRAFT = Table(
    "aircraft",
    "One row per registered aircraft.",
    {"aircraft_id": required("bigint"), **AIRCRAFT_ATTRIBUTES, **TIMESTAMP_FIELDS},
    key=("aircraft_id",),
    unique=("tail_number",),
)

AIRCRAFT_VERSIONS = Table(
    "aircraft_versions",
    "Aircraft history as earlier loads left it: one row per version of a tail.",
    {
        "aircraft_key": required("bigint"),
        "tail_number": required("string"),
        "manufacturer": required("string"),
        "model_name": required("string"),
        "year_manufactured": optional("smallint"),
        "engine_type": required("string"),
        "airline_owner": optional("string"),
        "valid_from": required("date"),
        "valid_to": required("date"),
        "is_active": required("boolean"),
    },
    key=("aircraft_key",),
)

AIRCRAFT_STAGING = Table(
    "aircraft_staging",
    "Extracts of aircraft rows landed as text, many per tail.",
    {
        "stage_id": required("bigint"),
        **dict.fromkeys(AIRCRAFT_ATTRIBUTES, optional("string")),
        "staging_date": required("timestamp_ntz"),
    },
    key=("stage_id",),
)

LINE_FIELDS = {
    "line_id": required("bigint"),
    "file_name": required("string"),
    "line_no": required("bigint"),
    "line_text": required("string"),
}

FLIGHT_LINES = Table(
    "flight_lines",
    "The lines of delivered flight files.",
    LINE_FIELDS,
    key=("line_id",),
)
AIRPORT_LINES = Table(
    "airport_lines",
    "The lines of a delivered airport list.",
    LINE_FIELDS,
    key=("line_id",),
)
AIRLINE_LINES = Table(
    "airline_lines",
    "The lines of a delivered carrier list.",
    LINE_FIELDS,
    key=("line_id",),
)
REGISTRY_LINES = Table(
    "registry_lines",
    "The lines of delivered registration files.",
    LINE_FIELDS,
    key=("line_id",),
)
MODEL_LINES = Table(
    "model_lines",
    "The lines of a delivered aircraft model file.",
    LINE_FIELDS,
    key=("line_id",),
)

LINE_TABLES = (FLIGHT_LINES, AIRPORT_LINES, AIRLINE_LINES, REGISTRY_LINES, MODEL_LINES)

"""Schemas of the five CSV files. Fields are mapped by position; header names are ignored."""

from flightmart.schema.table import optional, required

UNSIGNED_BYTE_RANGE = (0, 255)

AIRLINE_FILE_FIELDS = {
    "iata_code": required("string", max_length=2, upper_case=True),
    "airline_name": required("string", max_length=100),
}

AIRPORT_FILE_FIELDS = {
    "iata_code": required("string", max_length=3, upper_case=True),
    "airport_name": required("string", max_length=150),
    "city": required("string", max_length=100),
    "state": required("string", max_length=2, upper_case=True),
    "country": required("string", max_length=3, upper_case=True),
    "latitude": optional("decimal(9,6)"),
    "longitude": optional("decimal(9,6)"),
}

FLIGHT_FILE_FIELDS = {
    "flight_year": required("smallint"),
    "flight_month": required("smallint"),
    "flight_day": required("smallint"),
    "day_of_week": required("smallint"),
    "airline_code": required("string", upper_case=True),
    "flight_number": required("int"),
    "tail_number": optional("string", upper_case=True),
    "origin_airport": required("string", upper_case=True),
    "destination_airport": required("string", upper_case=True),
    "scheduled_departure": optional("int"),
    "departure_time": optional("int"),
    "departure_delay": optional("double"),
    "taxi_out": optional("double"),
    "wheels_off": optional("int"),
    "scheduled_time": optional("double"),
    "elapsed_time": optional("double"),
    "air_time": optional("double"),
    "distance": optional("double"),
    "wheels_on": optional("int"),
    "taxi_in": optional("double"),
    "scheduled_arrival": optional("int"),
    "arrival_time": optional("int"),
    "arrival_delay": optional("double"),
    "diverted": required("boolean", limits=UNSIGNED_BYTE_RANGE),
    "cancelled": required("boolean", limits=UNSIGNED_BYTE_RANGE),
    "cancellation_reason": optional("string", upper_case=True),
    "air_system_delay": optional("double"),
    "security_delay": optional("double"),
    "airline_delay": optional("double"),
    "late_aircraft_delay": optional("double"),
    "weather_delay": optional("double"),
}

# Lines in the two registry files have a trailing comma, which produces an extra empty field.
# Numeric fields are kept as strings here because duplicate lines are compared on their raw values.
REGISTRY_FILE_FIELDS = {
    "n_number": required("string", upper_case=True),
    **dict.fromkeys(
        """serial_number mfr_mdl_code eng_mfr_mdl year_mfr type_registrant name street street2 city state zip_code
        region county country last_action_date cert_issue_date certification type_aircraft type_engine status_code
        mode_s_code fract_owner air_worth_date other_names1 other_names2 other_names3 other_names4 other_names5
        expiration_date unique_id kit_mfr kit_model mode_s_code_hex after_closing_comma""".split(),
        optional("string"),
    ),
}

MODEL_FILE_FIELDS = {
    "code": required("string", upper_case=True),
    **dict.fromkeys(
        """mfr model type_acft type_eng ac_cat build_cert_ind no_eng no_seats ac_weight speed tc_data_sheet
        tc_data_holder after_closing_comma""".split(),
        optional("string"),
    ),
}

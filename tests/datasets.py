"""Two sets of source tables for tests. All data, including the corrupted lines, is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from flightmart.schema import source
from flightmart.schema.files import FLIGHT_FILE_FIELDS
from flightmart.schema.star import OPEN_END, OPEN_START
from flightmart.schema.table import Table
from tests.support import (
    Row,
    make_airline,
    make_airport,
    make_leg,
    make_line_rows,
    make_aircraft,
)


def small_airline_tables() -> dict[Table, list[Row]]:
    """Build source tables with twelve legs, each covering an edge case, whose results can be verified by hand."""
    columns = """airline_code tail_number origin_airport destination_airport departure_time arrival_time arrival_delay
        air_time airline_delay cancelled""".split()
    legs = [
        (
            "01-01",
            "AA",
            "N101",
            "ATL",
            "ORD",
            605,
            815,
            15,
            110,
            15,
            False,
        ),  # exactly at the delay threshold
        (
            "01-01",
            "AA",
            "N101",
            "ORD",
            "ATL",
            930,
            1120,
            -10,
            95,
            None,
            False,
        ),  # early, after a 75-minute turnaround
        (
            "01-01",
            "AA",
            "N101",
            "ATL",
            "ORD",
            1236,
            1444,
            14,
            105,
            None,
            False,
        ),  # barely on time, 76-minute turnaround
        (
            "01-02",
            "DL",
            "N101",
            "ORD",
            "PDX",
            2200,
            130,
            0,
            200,
            None,
            False,
        ),  # overnight, for another carrier
        ("01-03", "AA", "N101", "PDX", "ATL", 700, 1230, 30, 300, 20, False),
        (
            "01-01",
            "DL",
            "N202",
            "ATL",
            "PWM",
            None,
            1200,
            None,
            None,
            None,
            True,
        ),  # cancelled but has an arrival time
        (
            "01-01",
            "DL",
            "N202",
            "PWM",
            "ATL",
            1300,
            1500,
            0,
            100,
            -5,
            False,
        ),  # negative carrier delay
        (
            "01-01",
            "DL",
            "303",
            "ATL",
            "ORD",
            1000,
            1220,
            20,
            120,
            20,
            False,
        ),  # tail number missing its N prefix
        ("01-01", "DL", None, "ATL", "ORD", None, None, None, None, None, True),
        (
            "10-01",
            "DL",
            "N202",
            "10397",
            "13930",
            800,
            1000,
            0,
            100,
            None,
            False,
        ),  # numeric airport ids
        ("12-31", "DL", "N202", "ATL", "ORD", 2000, 2200, 0, 100, None, False),
        (
            "12-31",
            "DL",
            "N202",
            "ORD",
            "ATL",
            2400,
            200,
            5,
            100,
            None,
            False,
        ),  # departs at 24:00 on the last calendar day
    ]
    fleet = [
        make_aircraft(1, "N101"),
        make_aircraft(2, "N202", airline_owner="DL"),
        make_aircraft(3, "N303", airline_owner="DL"),
    ]
    return {
        source.FLIGHTS: [
            make_leg(n, f"2015-{row[0]}", **dict(zip(columns, row[1:])))
            for n, row in enumerate(legs, 1)
        ],
        source.AIRLINES: [make_airline(1, "AA"), make_airline(2, "DL")],
        source.AIRPORTS: [
            make_airport(1, "ATL", "Atlanta", "GA"),
            make_airport(2, "ORD", "Chicago", "IL"),
            make_airport(3, "PDX", "Portland", "OR"),
            make_airport(4, "PWM", "Portland", "ME"),
        ],
        source.AIRCRAFT: fleet,
        source.AIRCRAFT_VERSIONS: fleet,
    }


# Values are repeated to weight the sampling. One tail number and one airport each cover about a third of the rows.
_TAILS = [
    *["N1"] * 8,
    "N2",
    "N2",
    "N3",
    "N3",
    "N4",
    "N5",
    "N6",
    "N7",
    "1",
    "9X",
    "n1",
    "",
    "UNKNOWN",
    "Ñ8",
    None,
]
_AIRPORTS = [
    *["AAA"] * 8,
    *["BBB", "CCC", "DDD"] * 2,
    "EEE",
    "FFF",
    "UNK",
    "100",
    "10001",
    "20002",
    "AAAX",
    "aaa",
    "",
]
_AIRLINES = ["AA", "AA", "AA", "BB", "BB", "CC", "UN", "ZZ", "aa"]
_CLOCKS = [
    None,
    0,
    1,
    230,
    559,
    600,
    815,
    930,
    931,
    1199,
    1200,
    1275,
    1300,
    1800,
    2359,
    2400,
    2401,
    2515,
    9999,
]
_MINUTES = [
    None,
    None,
    0.0,
    -0.0,
    -30.0,
    1.0,
    14.0,
    15.0,
    15.0,
    75.0,
    700.0,
    9999.0,
    -9999.0,
]
_DATES = """2014-12-31 2015-1-1 2015-1-1 2015-1-2 2015-2-28 2015-2-29 2015-3-1 2015-3-7 2015-3-8 2015-3-8 2015-6-30
    2015-7-1 2015-9-30 2015-10-1 2015-10-31 2015-11-1 2015-12-30 2015-12-31 2016-1-1 2016-2-29 2015-13-1 2015-4-0
    1899-12-31""".split()
_TIMESTAMPS = [
    datetime(2015, 1, 5),
    datetime(2015, 3, 8, 2, 30),
    datetime(2015, 7, 1),
    datetime(2015, 7, 1, 0, 0, 0, 1),
    datetime(2015, 10, 1),
    datetime(2015, 11, 1, 1, 30),
    datetime(2016, 1, 1),
    datetime(2016, 3, 13, 2, 30, 0, 5),
]
_VALIDITY_DATES = [
    date(2014, 12, 31),
    date(2015, 1, 2),
    date(2015, 3, 7),
    date(2015, 3, 8),
    date(2015, 10, 1),
]
_VALIDITY_DATES += [date(2015, 12, 31), date(2016, 1, 1), date(2016, 2, 29)]
_NUMERIC_STRINGS = [
    "",
    " ",
    "2",
    " +02 ",
    "-0",
    "-1",
    "255",
    "256",
    "2004",
    "2004.0",
    "40000",
    "9" * 400,
    "1e2",
    "x",
]
_NUMERIC_STRINGS += ["\t3", "٣", "NaN", "7.", ".0", "+"]
_COORDINATES = [
    "",
    "1.5",
    " -33.12345 ",
    "0.00000049",
    "-0.0000005",
    "12.34565",
    "999.9999995",
    "1000",
    "1e1",
    "n/a",
]


def messy_tables(seed: int, num_legs: int = 900) -> dict[Table, list[Row]]:
    """Sample rows from small pools of edge-case values, so ties, duplicates, nulls and boundary values often co-occur."""
    rng = Random(seed)
    flights = [_random_leg(rng, flight_id) for flight_id in range(1, num_legs + 1)]
    flights += [
        row | {"flight_id": num_legs + n}
        for n, row in enumerate(rng.choices(flights[:20], k=60), 1)
    ]
    airports = [
        ("AAA", "Éden", "AA"),
        ("BBB", "Éden", "BB"),
        ("CCC", "Éden", "BB"),
        ("DDD", "Dale", "aa"),
    ]
    airports += [
        ("EEE", "Unknown City", "UN"),
        ("FFF", "Ford", "FF"),
        ("UNK", "Unalaska", "FF"),
        ("100", "Cent", "AA"),
    ]
    airports += [("ZZZ", "Idle", "ZZ")]
    coordinates = [
        None,
        Decimal("1.5"),
        Decimal("0"),
        Decimal("-0.000001"),
        Decimal("12.34565"),
    ]
    registered_tails = [
        "N1",
        "N2",
        "N3",
        "N4",
        "N5",
        "N6",
        "N7",
        "N9",
        "",
        "UNKNOWN",
        *(f"N{n}0" for n in range(1, 30)),
    ]
    return {
        source.FLIGHTS: flights,
        source.FLIGHT_UPDATES: _random_updates(rng, flights),
        source.AIRPORTS: [
            make_airport(
                n * 3,
                *airport,
                latitude=rng.choice(coordinates),
                longitude=rng.choice(coordinates),
            )
            for n, airport in enumerate(airports, 1)
        ],
        source.AIRLINES: [
            make_airline(2, "AA", "Same"),
            make_airline(3, "UN"),
            make_airline(5, "BB", "Same"),
            make_airline(7, "CC"),
        ],
        source.AIRCRAFT: [
            _random_aircraft(rng, n, tail_number)
            | rng.choice([{}, {}, {"manufacturer": None}, {"engine_type": None}])
            for n, tail_number in enumerate(registered_tails[1:], 1)
        ],
        source.AIRCRAFT_VERSIONS: [
            _random_aircraft(
                rng,
                key,
                rng.choice(
                    [*["N1"] * 20, *registered_tails[1:6] * 2, *registered_tails[8:]]
                ),
            )
            for key in rng.sample(range(1, 1000), 130)
        ],
        source.AIRCRAFT_STAGING: [
            _random_extract(rng, stage_id) for stage_id in range(1, 300)
        ],
        source.FLIGHT_LINES: _random_flight_lines(rng),
        source.AIRPORT_LINES: _random_airport_lines(rng),
        source.AIRLINE_LINES: make_line_rows(
            {
                "airlines.csv": [
                    "aa, SAME\r",
                    "AA,SAME",
                    "BB,One",
                    "BB,Two",
                    "UN,Reserved",
                    "DD,Né w",
                    "EEE,Long",
                    "FF,",
                ]
            }
        ),
        source.REGISTRY_LINES: _random_registry_lines(rng),
        source.MODEL_LINES: _random_model_lines(rng),
    }


def _random_leg(rng: Random, flight_id: int) -> Row:
    time_columns = [
        "scheduled_departure",
        "departure_time",
        "scheduled_arrival",
        "arrival_time",
    ]
    return make_leg(
        flight_id,
        rng.choice(_DATES),
        airline_code=rng.choice(_AIRLINES),
        flight_number=rng.randint(1, 9),
        tail_number=rng.choice(_TAILS),
        origin_airport=rng.choice(_AIRPORTS),
        destination_airport=rng.choice([*_AIRPORTS, "ZZZ"]),
        cancelled=rng.random() < 0.1,
        cancellation_reason=rng.choice([None, "A", "a", "Unknown"]),
        updated_date=rng.choice(_TIMESTAMPS),
        **{column: rng.choice(_CLOCKS) for column in time_columns},
        **{
            name: rng.choice(_MINUTES)
            for name, field in FLIGHT_FILE_FIELDS.items()
            if field.type == "double"
        },
    )


def _random_updates(rng: Random, flights: list[Row]) -> list[Row]:
    updates = {}
    for _ in range(len(flights) // 2):
        new_values = _random_leg(rng, len(flights) + rng.randint(1, 30))
        changed_columns = rng.sample(sorted(new_values), 6)
        update = rng.choice(flights[:300]) | {
            name: new_values[name] for name in [*changed_columns, "updated_date"]
        }
        updates[update["flight_id"], update["updated_date"]] = update
    return [*updates.values(), *rng.choices(list(updates.values()), k=50)]


def _random_aircraft(rng: Random, aircraft_key: int, tail_number: str) -> Row:
    return make_aircraft(
        aircraft_key,
        tail_number,
        manufacturer=rng.choice(["ACME", "ACME", "ACME", "Acme", "Mock Manufacturer"]),
        model_name=rng.choice(["A-1", "A-1", "A-1", "Unknown Model"]),
        year_manufactured=rng.choice(
            [None, 1999, 2000, 2000, 2000, 2010, 2011, 2015, 2016]
        ),
        engine_type=rng.choice(["Turbo-jet", "Turbo-jet", "Turbo-jet", "Unknown"]),
        airline_owner=rng.choice([None, "AA", "AA", "AA", "BB", "UN", "ZZ"]),
        valid_from=rng.choice([*[OPEN_START] * 5, *_VALIDITY_DATES]),
        valid_to=rng.choice([*[OPEN_END] * 5, *_VALIDITY_DATES]),
        is_active=rng.random() < 0.6,
    )


def _random_extract(rng: Random, stage_id: int) -> Row:
    return {
        "stage_id": stage_id,
        "tail_number": rng.choice([*_TAILS, " N1 ", "  ", "N" * 11]),
        "manufacturer": rng.choice([None, "ACME", "🛫" * 50, "M" * 51]),
        "model_name": rng.choice([None, "", "A-1", "A" * 5000]),
        "engine_type": rng.choice([None, "Unknown", "Turbo-jet", "turbo-jet"]),
        "airline_owner": rng.choice([None, "AA", "AA", "AA "]),
        "staging_date": datetime(2016, 3, 10)
        + timedelta(hours=rng.randrange(0, 240, 8)),
        **{
            name: rng.choice([None, *_NUMERIC_STRINGS])
            for name in ("year_manufactured", "no_engines", "no_seats")
        },
    }


def _messy_csv_line(rng: Random, fields: list[str]) -> str:
    """Join fields into a CSV line, randomly adding padding or carriage returns, or adding or dropping fields."""
    fields = rng.choice([*[fields] * 12, fields[:-1], [*fields, "extra"], []])
    return rng.choice([",", ",", " , ", "\r,"]).join(fields) + rng.choice(["", "\r"])


def _random_flight_lines(rng: Random) -> list[Row]:
    def make_line() -> str:
        row = _random_leg(rng, 0)
        values = [
            int(row[name]) if isinstance(row.get(name), bool) else row.get(name)
            for name in FLIGHT_FILE_FIELDS
        ]
        fields = ["" if value is None else str(value) for value in values]
        fields[rng.randrange(len(fields))] = rng.choice(
            [text for text in _NUMERIC_STRINGS if text != "-1"]
        )
        return _messy_csv_line(rng, fields)

    return make_line_rows(
        {
            "sound.csv": [make_line() for _ in range(600)],
            "at_budget.csv": [*[""] * 2000, ",".join(["1"] * 31)],
            "over_budget.csv": [*["a,b"] * 2001, ",".join(["1"] * 31)],
            "header_only.csv": [],
        }
    )


def _random_airport_lines(rng: Random) -> list[Row]:
    def make_fields(code: str) -> list[str]:
        names = [
            rng.choice(["Île Field", "Île Field", "F" * 150, "F" * 151]),
            "Éden",
            "aa",
            "usa",
        ]
        return [code, *names, *rng.choices(_COORDINATES, k=2)]

    codes = [
        "aaa",
        "BBB",
        "CCC",
        "CCC",
        "DDD",
        "UNK",
        "",
        "LONG",
        *(f"N{n}" for n in range(30)),
    ]
    records = [make_fields(code) for code in codes]
    return make_line_rows(
        {
            "airports.csv": [
                _messy_csv_line(rng, record) for record in [*records, *records[:6]]
            ]
        }
    )


def _random_registry_lines(rng: Random) -> list[Row]:
    def make_fields(registration: str) -> list[str]:
        values_by_position = {
            1: registration,
            3: rng.choice(["", "001", "002", "003", "00a", "00A"]),
            5: rng.choice(_NUMERIC_STRINGS),
        }
        values_by_position[20] = rng.choice(["", "1", "2", "3", "4", "5", "05", "7"])
        return [values_by_position.get(position, "") for position in range(1, 36)]

    records = [
        make_fields(registration)
        for registration in ["", "9x", "40", *map(str, range(1, 41))]
    ]
    duplicates = [
        [*record[:6], "another holder", *record[7:]] for record in records[:12]
    ]
    return make_line_rows(
        {
            "registry.txt": [
                _messy_csv_line(rng, record) for record in [*records, *duplicates]
            ]
        }
    )


def _random_model_lines(rng: Random) -> list[Row]:
    def make_fields(code: str) -> list[str]:
        engines, seats = rng.choices(_NUMERIC_STRINGS[:10], k=2)
        return [
            code,
            rng.choice(["", "Acme"]),
            "A-1",
            *[""] * 4,
            engines,
            seats,
            *[""] * 5,
        ]

    records = [make_fields(code) for code in ["001", "002", "00a", "003", "003", ""]]
    return make_line_rows(
        {
            "models.txt": [
                _messy_csv_line(rng, record) for record in [*records, *records[:3]]
            ]
        }
    )

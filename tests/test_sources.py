import gzip
from dataclasses import replace
from datetime import datetime
from unittest.mock import MagicMock

import pytest

from flightmart.jobs import staging
from flightmart.quality.constraints import DataQualityError
from flightmart.schema.source import AIRCRAFT_STAGING, AIRLINES, AIRPORTS, FLIGHTS
from flightmart.sources.tables import (
    CatalogQuery,
    Database,
    Sources,
    read_changed_since,
)
from flightmart.sources.text import TextFiles
from tests.support import make_df, make_leg, rows


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = [f"line {n},é\r" if n % 7 else "" for n in range(1, 2001)]
    (tmp_path / "large.csv").write_text("\n".join(lines) + "\n", newline="")
    (tmp_path / "small.csv").write_text("only\rline", newline="")
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 3000)

    actual = rows(
        TextFiles(str(tmp_path)).read(session),
        "file_name",
        "line_no",
        "line_text",
        "line_id",
    )
    assert [row[1:3] for row in actual] == [
        *enumerate(lines, 1),
        (1, "only\rline"),
        (1, "a"),
        (2, "b"),
    ]
    assert len({row[3] for row in actual if row[3] > 0}) == len(actual)


def test_catalog_query_can_be_used_as_table_source(spark, small_airline):
    small_airline.read(AIRLINES).createOrReplaceTempView("carriers")
    query = CatalogQuery(
        "SELECT * EXCEPT (airline_id), '7' AS AIRLINE_ID FROM carriers WHERE iata_code = 'DL'"
    )
    sources = Sources(spark, origins={AIRLINES: query})
    assert sources.read(AIRLINES).dtypes == list(AIRLINES.types.items())
    assert rows(sources.read(AIRLINES), "airline_id", "iata_code") == [(7, "DL")]
    with pytest.raises(ValueError, match="airports"):
        sources.read(AIRPORTS)


def test_jdbc_read_derives_partition_bounds_from_query():
    spark = MagicMock()
    spark.read.load.return_value.first.return_value = (5, 900)
    # Dummy JDBC URL; no connection is opened.
    Database(
        "jdbc:example://flights",
        query="SELECT * FROM legs",
        split_on="flight_id",
        partitions=4,
    ).read(spark)
    bounds_options, scan_options = (
        call.kwargs for call in spark.read.load.call_args_list
    )
    assert "min(flight_id)" in bounds_options["dbtable"]
    assert scan_options["dbtable"] == "(SELECT * FROM legs) source_rows"
    assert [
        scan_options[option] for option in ("lowerBound", "upperBound", "numPartitions")
    ] == [5, 900, 4]
    with pytest.raises(ValueError):
        Database("jdbc:example://flights")


def test_jdbc_flight_read_uses_incremental_bounds_and_requires_partition_column(spark):
    session = MagicMock()
    bounds_df = MagicMock(**{"first.return_value": (880, 900)})
    session.read.load.side_effect = [
        bounds_df,
        make_df(spark, FLIGHTS, [make_leg(880)]),
    ]
    # Dummy JDBC URL; no connection is opened.
    database = Database("jdbc:example://flights", table="legs", split_on="flight_id")
    assert (
        read_changed_since(
            Sources(session, origins={FLIGHTS: database}),
            FLIGHTS,
            datetime(2015, 10, 1),
        ).count()
        == 1
    )
    incremental_sql = "FROM legs WHERE updated_date > {ts '2015-10-01 00:00:00.000000'}"
    assert all(
        incremental_sql in call.kwargs["dbtable"]
        for call in session.read.load.call_args_list
    )
    assert session.read.load.call_args.kwargs["lowerBound"] == 880
    with pytest.raises(ValueError, match="split_on"):
        Sources(session, origins={FLIGHTS: replace(database, split_on=None)}).read(
            FLIGHTS
        )


def test_staging_rerun_overwrites_existing_rows(small_airline, warehouse):
    for staged_at in (datetime(2016, 1, 1), datetime(2016, 1, 2)):
        with warehouse.load() as load:
            staging.stage_source_tables(load, small_airline, staged_at)
    staged_df = warehouse.read(staging.STAGING_TABLES[AIRLINES])
    assert rows(staged_df) == [
        ("AA", "AA Air", datetime(2016, 1, 2)),
        ("DL", "DL Air", datetime(2016, 1, 2)),
    ]


def test_watermark_is_exclusive_and_unchanged_by_empty_extract(spark, warehouse):
    watermark = datetime(2015, 10, 1)
    later = datetime(2015, 10, 1, 0, 0, 0, 1)
    flights = make_df(
        spark,
        FLIGHTS,
        [
            make_leg(1, updated_date=watermark),
            make_leg(2, "2015-02-30", updated_date=later),
        ],
    )
    with warehouse.load() as load:
        assert staging.extract_changed_flights(load, flights, watermark) == later
        assert rows(
            load.read(staging.FLIGHT_EXTRACT), "bk_flight_dated", "flight_date"
        ) == [("AA-2-2015-2-30", None)]
        assert staging.extract_changed_flights(load, flights, later) == later


def test_invalid_rows_retain_raw_values_and_abort_strict_load(spark, warehouse):
    base_record = {"tail_number": "N1", "staging_date": datetime(2016, 1, 1)}
    records = [
        base_record | {"stage_id": 1, "no_seats": " 12 "},
        base_record | {"stage_id": 2, "no_seats": "12.0"},
    ]
    staged_df = make_df(spark, AIRCRAFT_STAGING, records)
    with pytest.raises(DataQualityError, match="no_seats"), warehouse.load() as load:
        staging.convert_staged_aircraft(load, staged_df, strict=True)
    assert warehouse.snapshot().entries == {}

    with warehouse.load() as load:
        staging.convert_staged_aircraft(
            load, staged_df.filter("stage_id = 1"), strict=True
        )
        staging.convert_staged_aircraft(load, staged_df)
    assert rows(load.read(staging.CONVERTED_AIRCRAFT), "stage_id", "no_seats") == [
        (1, 12),
        (2, None),
    ]
    assert rows(
        load.read(staging.UNCONVERTIBLE_AIRCRAFT), "no_seats", "bad_columns"
    ) == [("12.0", "no_seats")]

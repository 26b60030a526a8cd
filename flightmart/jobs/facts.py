"""Full loads of the fact tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.jobs.dimensions import add_placeholder_aircraft
from flightmart.operators.frames import union_all
from flightmart.plans.cleansing import repair_flights, split_inconsistent
from flightmart.plans.daily_fact import (
    daily_activity,
    build_daily_fact,
    add_activity_keys,
)
from flightmart.plans.dimensions import Dimensions, AircraftVersionPolicy
from flightmart.plans.flight_fact import (
    flight_fact,
    add_flight_keys,
    build_fact_and_rejected_rows,
)
from flightmart.plans.rotations import flown_legs, ground_stops, key_stops
from flightmart.plans.turnarounds import (
    get_pairable_legs,
    build_pairs_with_aircraft,
    build_turnaround_fact,
)
from flightmart.quality.constraints import require_referential_integrity
from flightmart.schema.star import (
    DIM_AIRCRAFT,
    FACT_AIRCRAFT_DAILY,
    FACT_FLIGHT,
    FACT_TURNAROUND,
    GROUND_STOPS,
)
from flightmart.schema.working import (
    DAILY_FACT_DAYS,
    DAILY_FACT_LEDGER,
    QUARANTINED_LEGS,
    REJECTED_LEGS,
    STAGED_PAIRS,
    VALID_LEGS,
)
from flightmart.session import run_concurrently
from flightmart.sources.layout import (
    by_folder,
    is_clustered_by_partition,
    build_partition_spec,
)
from flightmart.sources.warehouse import INITIAL_WATERMARK, LoadTransaction


def load_flight_fact(
    load: LoadTransaction,
    flights: DataFrame,
    dimensions: Dimensions,
    version: AircraftVersionPolicy = AircraftVersionPolicy.FIRST,
) -> None:
    """Overwrite the flight fact, routing legs that fail a dimension lookup to `REJECTED_LEGS` in the same pass."""
    output_tables = (FACT_FLIGHT, REJECTED_LEGS)
    for table in output_tables:
        load.clear(table)
    can_skip_shuffle = dimensions.keeps_in_place(version) and is_clustered_by_partition(
        flights, load.layout(REJECTED_LEGS)
    )
    load.append_screened(
        build_fact_and_rejected_rows(add_flight_keys(flights, dimensions, version)),
        *output_tables,
        gather=not can_skip_shuffle
    )
    load.set_mark(
        FACT_FLIGHT,
        _get_next_watermark(
            union_all(
                load.read(table).select("updated_date") for table in output_tables
            )
        ),
    )


def load_repaired_flight_fact(
    load: LoadTransaction, flights: DataFrame, dimensions: Dimensions
) -> None:
    """Overwrite the flight fact, repairing dirty records instead of rejecting them.

    Only legs that are internally inconsistent or outside the calendar are quarantined. The rest are repaired, new tail
    numbers get placeholder aircraft, each leg is joined to the aircraft version as of its date, and any lookup that is
    still unmatched defaults to the unknown member.
    """
    valid_df, quarantined_df = split_inconsistent(flights, dimensions.calendar)
    valid_df = repair_flights(valid_df)

    def load_fact() -> None:
        add_placeholder_aircraft(
            load,
            valid_df,
            dimensions.calendar,
            history=dimensions.members(DIM_AIRCRAFT),
        )
        updated_dimensions = dimensions.with_stored(load, DIM_AIRCRAFT)
        load.replace(
            FACT_FLIGHT,
            flight_fact(
                add_flight_keys(
                    valid_df, updated_dimensions, AircraftVersionPolicy.AS_OF
                ),
                keep_misses=True,
            ),
        )
        load.clear(REJECTED_LEGS)
        require_referential_integrity(
            load.read(FACT_FLIGHT), FACT_FLIGHT, updated_dimensions
        )

    watermark = _get_next_watermark(flights)
    run_concurrently(
        load.spark, load_fact, lambda: load.replace(QUARANTINED_LEGS, quarantined_df)
    )
    load.set_mark(FACT_FLIGHT, watermark)


def quarantine_inconsistent_legs(load: LoadTransaction, flights: DataFrame) -> None:
    """Write each leg, with all its columns, to either the valid table or the quarantine table."""
    valid_df, quarantined_df = split_inconsistent(flights)
    run_concurrently(
        load.spark,
        lambda: load.replace(VALID_LEGS, valid_df),
        lambda: load.replace(QUARANTINED_LEGS, quarantined_df),
    )


def load_daily_fact(
    load: LoadTransaction, flights: DataFrame, dimensions: Dimensions
) -> None:
    """Stage activity per tail number and day, then rebuild the daily snapshot fact from it."""
    watermark = _get_next_watermark(flights)
    load.replace(
        DAILY_FACT_DAYS,
        add_activity_keys(daily_activity(flights, dimensions.calendar), dimensions),
    )
    load.replace(FACT_AIRCRAFT_DAILY, build_daily_fact(load.read(DAILY_FACT_DAYS)))
    load.clear(DAILY_FACT_LEDGER)
    load.set_mark(FACT_AIRCRAFT_DAILY, watermark)


def stage_turnaround_pairs(load: LoadTransaction, pairs: DataFrame) -> DataFrame:
    """Overwrite the turnaround pairs staging table and return the staged rows."""
    load.replace(STAGED_PAIRS, pairs)
    return load.read(STAGED_PAIRS).select(*pairs.columns)


def load_turnaround_fact(
    load: LoadTransaction,
    pairs: DataFrame,
    dimensions: Dimensions,
    version: AircraftVersionPolicy = AircraftVersionPolicy.CURRENT,
    gather: bool = True,
) -> None:
    """Overwrite the turnaround fact using the output of `turnaround_pairs` or `consecutive_turnarounds`."""
    load.replace(
        FACT_TURNAROUND, build_turnaround_fact(pairs, dimensions, version), gather
    )


def rebuild_turnaround_fact(
    load: LoadTransaction,
    flights: DataFrame,
    dimensions: Dimensions,
    staged: bool = False,
) -> None:
    """Rebuild the turnaround fact from flight legs. If `staged` is true, also write the pairs to the staging table."""
    watermark = _get_next_watermark(flights)
    legs = get_pairable_legs(flights)
    if staged or not dimensions.keeps_in_place():
        pairs = build_pairs_with_aircraft(legs, legs, dimensions)
        load_turnaround_fact(
            load, stage_turnaround_pairs(load, pairs) if staged else pairs, dimensions
        )
    else:
        repartition_fn = partial(
            by_folder, layout=build_partition_spec(load.spark, FACT_TURNAROUND)
        )
        load_turnaround_fact(
            load,
            build_pairs_with_aircraft(legs, legs, dimensions, repartition_fn),
            dimensions,
            gather=False,
        )
    load.set_mark(FACT_TURNAROUND, watermark)


def load_ground_stops(
    load: LoadTransaction, flights: DataFrame, dimensions: Dimensions
) -> None:
    """Overwrite the accumulating snapshot with the open and completed ground stops of all legs."""
    watermark = _get_next_watermark(flights)
    load.replace(GROUND_STOPS, key_stops(ground_stops(flown_legs(flights)), dimensions))
    load.set_mark(GROUND_STOPS, watermark)


def _get_next_watermark(flights: DataFrame) -> datetime:
    """Return the maximum `updated_date`, or the initial watermark if there is none.

    Compute this before reading the source, or from the rows already written, so that later changes are not skipped.
    """
    return flights.agg(F.max("updated_date")).first()[0] or INITIAL_WATERMARK

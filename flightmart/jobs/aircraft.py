"""Bulk updates of the aircraft source table. Each job returns the new rows with the metrics used for the update."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame

from flightmart.folders import materialize
from flightmart.plans import fleet
from flightmart.schema.source import AIRCRAFT
from flightmart.sources.warehouse import LoadTransaction


def assign_owners(
    load: LoadTransaction, aircraft: DataFrame, flights: DataFrame
) -> DataFrame:
    """Set each aircraft's owner to the carrier that flew it most, and overwrite the aircraft table."""
    return _write_aircraft_dimension(load, fleet.assign_owners(aircraft, flights))


def update_busiest(
    load: LoadTransaction,
    aircraft: DataFrame,
    flights: DataFrame,
    top_n: int,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Overwrite the aircraft table, applying `assignments` to the `top_n` tail numbers by leg count."""
    return _write_aircraft_dimension(
        load,
        fleet.update_busiest(
            aircraft, fleet.busiest_tails(flights, top_n), assignments
        ),
    )


def _write_aircraft_dimension(
    load: LoadTransaction, updated_df: DataFrame
) -> DataFrame:
    """Overwrite the aircraft table, materializing the rows first so reading the metrics does not rescan the legs."""
    updated_df = materialize(updated_df)
    load.replace(AIRCRAFT, updated_df)
    return updated_df

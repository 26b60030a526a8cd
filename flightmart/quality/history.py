"""Inspect and validate dimension members and SCD Type 2 history after a load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, isnull, lit, when

from flightmart.operators.frames import stack_values, top_rows, union_all
from flightmart.operators.sequences import Sequences
from flightmart.plans.dimensions import Dimensions
from flightmart.schema.star import DIM_AIRCRAFT, DIM_AIRLINE, DIM_AIRPORT, OPEN_END


def build_version_history(versions: DataFrame) -> DataFrame:
    """Number the aircraft versions per tail number and classify each change as first, engine, owner, both or none."""
    history = (
        _sequence_versions(versions)
        .with_position("version_no")
        .with_length("versions")
        .with_previous("previous", ["engine_type", "airline_owner"])
        .rows()
    )
    engine_changed = expr("engine_type IS DISTINCT FROM previous.engine_type")
    owner_changed = expr("airline_owner IS DISTINCT FROM previous.airline_owner")
    change_kind = (
        when(isnull("previous"), "first")
        .when(engine_changed & owner_changed, "both")
        .when(engine_changed, "engine")
    )
    return history.withColumn(
        "change_kind", change_kind.when(owner_changed, "owner").otherwise("none")
    ).selectExpr(
        "aircraft_key",
        "tail_number",
        "int(version_no) AS version_no",
        "int(versions) AS versions",
        "valid_from",
        "valid_to",
        "is_active",
        "engine_type",
        "airline_owner",
        "change_kind",
    )


def check_versions(versions: DataFrame) -> DataFrame:
    """Return one row per tail number and type of history violation, with the number of affected rows.

    A valid history has exactly one active version, which is open-ended, and validity periods that satisfy
    `valid_from <= valid_to` and have no overlaps or gaps.
    """
    is_valid_range = "valid_from <= valid_to"
    history = (
        _sequence_versions(versions)
        .with_earlier_max("covered_to", expr(f"if({is_valid_range}, valid_to, NULL)"))
        .rows()
    )
    checks = {
        "no_active": expr("if(count_if(is_active) = 0, count(*), 0)"),
        "many_active": expr("if(count_if(is_active) > 1, count_if(is_active), 0)"),
        "active_closed": expr(
            f"count_if(is_active AND valid_to IS DISTINCT FROM DATE'{OPEN_END}')"
        ),
        "reversed": expr(f"count_if(NOT {is_valid_range})"),
        "overlap": expr(f"count_if({is_valid_range} AND valid_from <= covered_to)"),
        "gap": expr(
            f"count_if({is_valid_range} AND datediff(valid_from, covered_to) > 1)"
        ),
    }
    violation_counts = history.groupBy("tail_number").agg(
        stack_values(checks, "problem", "affected_rows")
    )
    return violation_counts.filter("affected_rows > 0")


def get_latest_members(
    dimensions: Dimensions,
    airport_limit: int = 5,
    airline_limit: int = 5,
    aircraft_limit: int = 10,
) -> DataFrame:
    """Return the members with the highest surrogate keys, which are the most recently loaded."""
    dimension_specs = [
        ("airport", DIM_AIRPORT, airport_limit, "airport_code", "airport_name"),
        ("airline", DIM_AIRLINE, airline_limit, "airline_code", "airline_name"),
        ("aircraft", DIM_AIRCRAFT, aircraft_limit, "tail_number", "model_name"),
    ]
    return union_all(
        top_rows(dimensions.members(table), limit, [desc(table.key[0])], "recency")
        .select(lit(name), "recency", table.key[0], business_key, label)
        .toDF("dimension", "recency", "member_key", "business_key", "label")
        for name, table, limit, business_key, label in dimension_specs
    )


def _sequence_versions(versions: DataFrame) -> Sequences:
    return Sequences.of(versions, "tail_number", ["valid_from", "aircraft_key"])

"""Pre-aggregated summary tables that serve coarser-grained queries without rescanning the fact tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    quarter,
    when,
    year,
)

from flightmart.functions.dates import Calendar
from flightmart.functions.rules import financial_loss, whole_minutes
from flightmart.functions.statistics import distinct_sketch, value_hash
from flightmart.jobs.upserts import maintain_totals
from flightmart.operators.frames import stack_values, sum_columns, union_all
from flightmart.plans.dimensions import Dimensions
from flightmart.plans.flight_fact import IS_FACT_LEG, add_flight_keys
from flightmart.plans.legs import filter_legs_to_calendar
from flightmart.plans.measures import BASE_MEASURES, with_measures
from flightmart.plans.star import Star
from flightmart.quality.constraints import require_referential_integrity
from flightmart.schema.star import (
    DIM_DATE,
    DIM_TIME,
    FACT_AIRCRAFT_DAILY,
    FACT_FLIGHT,
    FACT_TURNAROUND,
    MAIN_DATE_ROLES,
    ROLES,
    Attribute,
)
from flightmart.schema.table import Table, optional, required
from flightmart.schema.working import LEDGER_FIELDS
from flightmart.session import run_concurrently
from flightmart.sources.tables import TableReader
from flightmart.sources.warehouse import LoadTransaction

MEASURE_GROUPS = {
    "flight": FACT_FLIGHT,
    "daily": FACT_AIRCRAFT_DAILY,
    "turnaround": FACT_TURNAROUND,
}

_PERIOD_LEVELS = ("year", "quarter", "month_number")
_AMOUNT = required("decimal(20,2)")

CUBE_SUMMARIES = {
    fact: Table(
        f"summary_{group}",
        f"The base measures of {fact.name} per month and airline.",
        {
            **dict.fromkeys(_PERIOD_LEVELS, required("int")),
            "airline_key": required("bigint"),
            **{
                m: _AMOUNT if "decimal" in fact.types.get(m, "") else required("bigint")
                for m in BASE_MEASURES[fact]
            },
        },
        key=("year", "month_number", "airline_key"),
    )
    for group, fact in MEASURE_GROUPS.items()
}

MONTHLY_SUMMARY = Table(
    "monthly_summary",
    "Legs, cancellations, arrival delay and loss of the fact legs per month, airline and origin.",
    {
        "year": required("int"),
        "month_number": required("int"),
        "airline_code": required("string"),
        "origin_code": required("string"),
        "legs": required("bigint"),
        "cancelled_legs": required("bigint"),
        "arr_delay_mins": required("bigint"),
        "loss_usd": _AMOUNT,
    },
    key=("year", "month_number", "airline_code", "origin_code"),
)

MONTHLY_SUMMARY_LEDGER = Table(
    "monthly_summary_ledger",
    "What each leg contributes to the monthly summary.",
    {**LEDGER_FIELDS, **MONTHLY_SUMMARY.fields, "loss_usd": required("decimal(12,2)")},
    id_slices="flight_id",
)

FLEET_SKETCHES = Table(
    "fleet_sketches",
    "Flown legs per airline and month, with a mergeable sketch of their tails.",
    {
        "airline_code": required("string"),
        **dict.fromkeys(_PERIOD_LEVELS, required("int")),
        "legs": required("bigint"),
        "tails": optional("binary"),
    },
    key=("airline_code", "year", "month_number"),
)


def process_cube(load: LoadTransaction, star: Star) -> None:
    """Rebuild the summary of each fact table. Fail the load if a foreign key has no matching dimension row.

    A single scan of each fact computes its totals per day and airline, plus the distinct keys of every other role.
    """

    def build_summary(fact: Table) -> None:
        roles = ROLES[fact]
        date_role = MAIN_DATE_ROLES[fact]
        measures = BASE_MEASURES[fact]
        role_names = [
            date_role,
            *(
                name
                for name, role in roles.items()
                if role.dimension not in (DIM_DATE, DIM_TIME)
            ),
        ]
        df = star.read_fact(
            fact,
            [Attribute(name, roles[name].dimension.key[0]) for name in role_names],
            None,
        )
        grain = [roles[date_role].column, "airline_key"]
        fk_cols = [
            role.column
            for role in roles.values()
            if role.column in df.columns and role.column not in grain
        ]
        grouped = with_measures(df, fact, measures).groupingSets(
            [grain, *([key] for key in fk_cols)], *grain, *fk_cols
        )
        totals = load.stage(
            grouped.agg(
                grouping("airline_key").alias("key_only"), *sum_columns(measures)
            )
        )
        require_referential_integrity(totals, fact, star.dimensions)
        daily_star = Star(star.dimensions, lambda *_: totals.filter("key_only = 0"))
        group_by = [
            *(f"{date_role}.{level}" for level in _PERIOD_LEVELS),
            "airline.airline_key",
        ]
        load.replace(CUBE_SUMMARIES[fact], daily_star.query(fact, measures, group_by))

    run_concurrently(
        load.spark, *(partial(build_summary, fact) for fact in CUBE_SUMMARIES)
    )


def cube_totals(warehouse: TableReader, *group_by: str) -> DataFrame:
    """Aggregate the summary tables by `group_by`, returning one row per group and base measure."""

    def aggregate_summary(group: str, fact: Table) -> DataFrame:
        sums = {
            measure: expr(f"CAST(sum({measure}) AS decimal(20,2))")
            for measure in BASE_MEASURES[fact]
        }
        totals = (
            warehouse.read(CUBE_SUMMARIES[fact])
            .groupBy(*group_by)
            .agg(stack_values(sums, "measure", "total"))
        )
        return totals.selectExpr(f"'{group}' AS measure_group", "*")

    return union_all(
        aggregate_summary(group, fact) for group, fact in MEASURE_GROUPS.items()
    )


def update_monthly_summary(
    load: LoadTransaction, updates: DataFrame, dimensions: Dimensions
) -> None:
    """Incrementally update the monthly summary. A correction can move a leg to another month, carrier or airport."""
    measures = {
        "legs": lit(1),
        "cancelled_legs": expr("int(cancelled)"),
        "arr_delay_mins": whole_minutes("arrival_delay"),
        "loss_usd": financial_loss(),
    }
    contributions = (
        add_flight_keys(updates, dimensions)
        .withColumns(
            {
                name: when(expr(IS_FACT_LEG), value).otherwise(0)
                for name, value in measures.items()
            }
        )
        .withColumnsRenamed({"flight_year": "year", "flight_month": "month_number"})
    )
    maintain_totals(load, MONTHLY_SUMMARY, MONTHLY_SUMMARY_LEDGER, contributions)


def store_fleet_sketches(
    load: LoadTransaction, flights: DataFrame, calendar: Calendar
) -> None:
    """Rebuild the HyperLogLog sketches of tail numbers flown per airline and month."""
    flown_legs = filter_legs_to_calendar(flights, calendar).filter(
        "NOT cancelled AND tail_number IS NOT NULL"
    )
    grouped = flown_legs.groupBy(
        "airline_code",
        year("flight_date").alias("year"),
        quarter("flight_date").alias("quarter"),
        month("flight_date").alias("month_number"),
    )
    tail_sketch = distinct_sketch(value_hash("tail_number"))
    load.replace(
        FLEET_SKETCHES,
        grouped.agg(count("*").alias("legs"), tail_sketch.alias("tails")),
    )


def active_fleet(warehouse: TableReader) -> DataFrame:
    """Merge stored sketches to get each airline's leg count and approximate fleet size per month, quarter and year."""
    periods = {
        "month": col("month_number"),
        "quarter": col("quarter"),
        "year": col("year"),
    }
    sketches = warehouse.read(FLEET_SKETCHES).select(
        "*", stack_values(periods, "grain", "period")
    )
    return sketches.groupBy("airline_code", "year", "grain", "period").agg(
        F.sum("legs").alias("legs"),
        hll_sketch_estimate(hll_union_agg("tails")).alias("approx_tails"),
    )

"""Route network reports. Legs are pre-aggregated by route, so graph size scales with airports rather than legs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead, row_number

from flightmart.folders import materialize
from flightmart.operators.frames import sum_columns
from flightmart.operators.graphs import page_rank, shortest_hops
from flightmart.operators.joins import many_to_many_join
from flightmart.operators.lookups import lookup


def build_route_edges(
    flights: DataFrame, airport_codes: DataFrame, *group_cols: str
) -> DataFrame:
    """Build `source` to `target` edges between distinct known airports, with the uncancelled leg count as `weight`."""
    flown = flights.filter("NOT cancelled AND origin_airport <> destination_airport")
    edges = flown.groupBy(*group_cols, "origin_airport", "destination_airport").count()
    edges = edges.toDF(*group_cols, "source", "target", "weight")
    for endpoint in ("source", "target"):
        edges = lookup(edges, airport_codes.toDF(endpoint), endpoint, "left_semi")
    return edges


def rank_hubs(
    flights: DataFrame,
    airport_codes: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each airport's PageRank, with routes weighted by leg count."""
    return page_rank(
        build_route_edges(flights, airport_codes), iterations, damping
    ).toDF("airport_code", "departures", "score")


def connections_from_main_hub(
    flights: DataFrame, airport_codes: DataFrame
) -> DataFrame:
    """Return the minimum hop count from a carrier's busiest origin to each of its airports, or null if unreachable."""
    edges = materialize(build_route_edges(flights, airport_codes, "airline_code"))
    endpoints = edges.selectExpr(
        "airline_code", "stack(2, source, weight, target, 0L) AS (node, departures)"
    )
    busiest_origin = expr("min_by(node, struct(-departures, node))").over(
        Window.partitionBy("airline_code")
    )
    airports = (
        endpoints.groupBy("airline_code", "node")
        .agg(*sum_columns(["departures"]))
        .withColumn("hub_code", busiest_origin)
    )
    hop_counts = shortest_hops(
        edges, airports.filter("node = hub_code"), "airline_code"
    )
    return airports.join(hop_counts, ["airline_code", "node"], "left").selectExpr(
        "airline_code", "node AS airport_code", "hub_code", "hops"
    )


def resolve_numeric_airports(
    flights: DataFrame,
    airport_codes: DataFrame,
    endpoint_cols: Sequence[str] = ("origin_airport",),
) -> DataFrame:
    """Infer the airport code for each numeric id in `endpoint_cols`, which defaults to the origin only.

    A service (carrier and flight number) tends to keep its route, so the best match is the known airport that shares
    the most services with the id at the same endpoint. A close runner-up indicates a low-confidence match.
    """
    join_keys = ["airline_code", "flight_number", "side"]
    endpoints = flights.unpivot(
        join_keys[:2], list(endpoint_cols), "side", "airport_code"
    )
    endpoint_counts = materialize(
        endpoints.groupBy(*join_keys, "airport_code").agg(count("*").alias("legs"))
    )
    numeric_endpoints = endpoint_counts.withColumnRenamed(
        "airport_code", "numeric_id"
    ).filter(col("numeric_id").rlike(r"^[0-9]+\z"))
    known_endpoints = lookup(
        endpoint_counts.drop("legs"),
        airport_codes.toDF("airport_code"),
        "airport_code",
        "left_semi",
    )

    # Each id has at most one row per known airport, which bounds the size of the ranking window's partitions.
    candidates = many_to_many_join(
        numeric_endpoints, known_endpoints, join_keys, "numeric_id", "airport_code"
    )
    rank_window = Window.partitionBy("numeric_id").orderBy(
        desc("support"), "airport_code"
    )
    best_matches = (
        candidates.filter("airport_code <> numeric_id")
        .groupBy("numeric_id", "airport_code")
        .agg(count("*").alias("support"))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "runner_up_support": lead("support").over(rank_window),
            }
        )
        .filter("place = 1")
        .drop("place")
    )
    leg_counts = numeric_endpoints.groupBy("numeric_id").agg(
        F.sum("legs").alias("legs")
    )
    return leg_counts.join(best_matches, "numeric_id", "left").fillna(
        0, ["support", "runner_up_support"]
    )


def find_unambiguous_recodings(
    flights: DataFrame, airport_codes: DataFrame
) -> DataFrame:
    """Return the numeric ids not in `airport_codes` that have a single best match across origins and destinations."""
    best_matches = resolve_numeric_airports(
        flights, airport_codes, ["origin_airport", "destination_airport"]
    )
    unknown_ids = lookup(
        best_matches, airport_codes.toDF("numeric_id"), "numeric_id", "left_anti"
    )
    return unknown_ids.filter("support > runner_up_support")

"""K-means clustering of airports by their distribution of delay causes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr, lit

from flightmart.folders import materialize
from flightmart.functions.statistics import FLOATING_POINT_NOISE
from flightmart.operators.frames import top_rows
from flightmart.operators.lookups import lookup

# Maps each share column of an airport's profile to its source delay column.
SHARES = {
    "carrier_share": "airline_delay",
    "nas_share": "air_system_delay",
    "weather_share": "weather_delay",
    "security_share": "security_delay",
    "late_aircraft_share": "late_aircraft_delay",
}

_MAX_STARTS = 20
_MAX_ITERATIONS = 300


def delay_profiles(flights: DataFrame, airport_codes: DataFrame) -> DataFrame:
    """Return each cause's share of delay minutes per origin in `airport_codes`, omitting airports without delays."""
    delay_minutes = flights.groupBy(col("origin_airport").alias("airport_code")).agg(
        *(expr(f"sum(greatest({cause}, 0)) AS {cause}") for cause in SHARES.values())
    )
    selected = lookup(
        delay_minutes, airport_codes.toDF("airport_code"), "airport_code", "left_semi"
    )
    with_delays = selected.withColumn(
        "total", expr(" + ".join(SHARES.values()))
    ).filter("total > 0")
    return with_delays.selectExpr(
        "airport_code",
        *(f"{cause} / total AS {share}" for share, cause in SHARES.items()),
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means `cluster` column, numbered from 1 in order of each cluster's lowest airport code.

    No cluster is empty. With fewer distinct profiles than `num_clusters`, each distinct profile gets its own cluster.
    """
    profiles = materialize(profiles)
    points = profiles.withColumn("features", array_to_vector(array(*SHARES)))
    num_clusters = profiles.select(*SHARES).distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster", lit(1))

    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=FLOATING_POINT_NOISE
        ).fit(points)
        predictions = model.transform(points)
        if _has_converged(predictions, num_clusters):
            lowest_codes = predictions.groupBy("prediction").agg(
                F.min("airport_code").alias("lowest_code")
            )
            cluster_ids = top_rows(
                lowest_codes, num_clusters, ["lowest_code"], "cluster"
            )
            return lookup(predictions, cluster_ids, "prediction").select(
                *profiles.columns, "cluster"
            )
    raise RuntimeError(
        f"k-means did not settle on {num_clusters} clusters from {_MAX_STARTS} different starts"
    )


def _has_converged(predictions: DataFrame, num_clusters: int) -> bool:
    """Return whether all clusters are non-empty and every airport is assigned to its nearest centroid."""
    centroids = (
        predictions.groupBy("prediction").avg(*SHARES).orderBy("prediction").collect()
    )
    if len(centroids) < num_clusters:
        return False
    distances = array(
        *(
            sum((col(share) - x) ** 2 for share, x in zip(SHARES, row[1:]))
            for row in centroids
        )
    )
    return predictions.filter(
        distances[col("prediction")] > array_min(distances) + FLOATING_POINT_NOISE
    ).isEmpty()

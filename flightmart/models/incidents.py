"""Least-squares regression of an aircraft's incident rate on its age and flight hours."""

from dataclasses import asdict, dataclass, fields

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from flightmart.functions.statistics import zero_if_negligible
from flightmart.operators.frames import literal_rows
from flightmart.schema.table import Table, required
from flightmart.sources.tables import TableReader
from flightmart.sources.warehouse import LoadTransaction

_VARIABLES = ("age", "flight_hours", "incident_rate")

# The two features are treated as collinear if the ratio of the smallest to the largest eigenvalue is below this.
_COLLINEARITY = 1e-12


@dataclass(frozen=True)
class IncidentModel:
    intercept: float
    per_year_of_age: float
    per_flight_hour: float

    @classmethod
    def fit(cls, aircraft_health: DataFrame) -> "IncidentModel":
        """Fit the model from the means and covariances of `aircraft_health`, computed in a single aggregation.

        A constant feature gets zero weight and collinear features share theirs, so a fit exists for any input.
        """

        def build_array_sql(template: str) -> str:
            return f"array({', '.join(template.format(name) for name in _VARIABLES)})"

        covariance_sql = f"array({', '.join(build_array_sql(f'covar_pop({name}, {{0}})') for name in _VARIABLES)})"
        count, means, has_variance, covariance = aircraft_health.selectExpr(
            "count(*)",
            build_array_sql("avg({0})"),
            build_array_sql("min({0}) < max({0})"),
            covariance_sql,
        ).first()
        if not count:
            return cls(0.0, 0.0, 0.0)

        covariance = np.array(covariance)
        scale = np.array(
            [covariance[i, i] ** -0.5 if has_variance[i] else 0.0 for i in range(2)]
        )
        correlation = covariance[:2, :2] * np.outer(scale, scale)
        slopes = scale * (
            np.linalg.pinv(correlation, rcond=_COLLINEARITY)
            @ (scale * covariance[:2, 2])
        )
        return cls(float(means[2] - slopes @ means[:2]), *slopes.tolist())

    @classmethod
    def stored(cls, warehouse: TableReader) -> "IncidentModel":
        return cls(**warehouse.read(INCIDENT_MODEL).first().asDict())

    def store(self, load: LoadTransaction) -> None:
        load.replace(
            INCIDENT_MODEL, literal_rows(load.spark, INCIDENT_MODEL.ddl, [asdict(self)])
        )

    def expected_rate(self) -> Column:
        """Return the rate predicted from the `age` and `flight_hours` columns. It is not clipped to [0, 1]."""
        return zero_if_negligible(
            self.intercept
            + self.per_year_of_age * col("age")
            + self.per_flight_hour * col("flight_hours")
        )


INCIDENT_MODEL = Table(
    "incident_model",
    "The coefficients of the incident rate model.",
    {coefficient.name: required("double") for coefficient in fields(IncidentModel)},
)

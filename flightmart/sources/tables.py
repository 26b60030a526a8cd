"""Readers for source tables in Parquet, the session catalog or a JDBC database."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from flightmart.folders import Folder
from flightmart.operators.changes import extract_since
from flightmart.operators.frames import conform_to_schema
from flightmart.schema import source
from flightmart.schema.table import Table
from flightmart.sources.text import TextFiles

# Reading timestamps as TIMESTAMP_NTZ avoids a cast that would block predicate pushdown.
_JDBC_DEFAULTS = {"fetchsize": 10_000, "preferTimestampNTZ": True}


class TableReader(Protocol):
    """Read interface for declared tables, implemented by `Sources`, `Warehouse`, `Snapshot` and `LoadTransaction`."""

    spark: SparkSession

    def has(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class CatalogQuery:
    """A source defined by a Spark SQL query over the session's tables and views."""

    sql: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.sql(self.sql)


@dataclass(frozen=True)
class Database:
    """A JDBC source defined by a table or a query.

    If `split_on` names a numeric or date column, the read is range-partitioned on it across `partitions`
    connections. Filters on the result are pushed down to the database.
    """

    url: str
    table: str | None = None
    query: str | None = None
    split_on: str | None = None
    partitions: int = 16
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if (self.table is None) == (self.query is None):
            raise ValueError("give either a table or a query")

    def changed_after(self, watermark: datetime) -> "Database":
        """Return a source limited to rows updated after `watermark`.

        Partition bounds are computed from the filtered rows, so recent IDs are still spread across partitions.
        """
        incremental_query = f"SELECT * FROM {self._relation()} WHERE updated_date > {{ts '{watermark:%Y-%m-%d %H:%M:%S.%f}'}}"
        return replace(self, table=None, query=incremental_query)

    def read(self, spark: SparkSession) -> DataFrame:
        def read_jdbc(dbtable: str, **options: object) -> DataFrame:
            jdbc_options = {
                **_JDBC_DEFAULTS,
                **self.properties,
                "url": self.url,
                "dbtable": dbtable,
                **options,
            }
            return spark.read.load(format="jdbc", **jdbc_options)

        relation = self._relation()
        if self.split_on is None:
            return read_jdbc(relation)
        lower_bound, upper_bound = read_jdbc(
            f"(SELECT min({self.split_on}) low, max({self.split_on}) high FROM {relation}) bounds"
        ).first()
        if lower_bound is None:
            return read_jdbc(relation)
        return read_jdbc(
            relation,
            partitionColumn=self.split_on,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=self.partitions,
        )

    def _relation(self) -> str:
        return self.table or f"({self.query}) source_rows"


SourceLocation = str | CatalogQuery | Database | TextFiles


def read_table(
    spark: SparkSession, table: Table, location: SourceLocation
) -> DataFrame:
    """Read a table with its declared schema. A string `location` is the path of a Parquet file or directory."""
    if isinstance(location, str):
        return spark.read.schema(table.ddl).parquet(location)
    if (
        isinstance(location, Database)
        and location.split_on is None
        and table in (source.FLIGHTS, source.FLIGHT_UPDATES)
    ):
        raise ValueError(
            f"{table.name} would be read over a single connection; give the database a split_on column"
        )
    df = location.read(spark)
    return conform_to_schema(
        df.toDF(*(name.lower() for name in df.columns)), table.fields
    )


@dataclass(frozen=True)
class Sources:
    """Reads each source table from `<folder>/<name>.parquet` unless `origins` overrides its location."""

    spark: SparkSession
    folder: str | None = None
    origins: Mapping[Table, SourceLocation] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return table in self.origins or (
            self.folder is not None and Folder(self.spark, self.path(table)).exists()
        )

    def read(self, table: Table) -> DataFrame:
        return read_table(
            self.spark, table, self.origins.get(table) or self.path(table)
        )

    def path(self, table: Table) -> str:
        if self.folder is None:
            raise ValueError(f"no place to read {table.name} from")
        return f"{self.folder}/{table.name}.parquet"


def read_changed_since(
    sources: TableReader, table: Table, watermark: datetime
) -> DataFrame:
    """Read the rows updated strictly after `watermark`."""
    location = sources.origins.get(table) if isinstance(sources, Sources) else None
    if isinstance(location, Database):
        return read_table(sources.spark, table, location.changed_after(watermark))
    return extract_since(sources.read(table), watermark)


def create_raw_file_sources(
    spark: SparkSession,
    flights: str,
    airports: str,
    airlines: str,
    registry: str,
    models: str,
) -> Sources:
    """Create text file sources for the five raw line tables. Each path is a file, a directory or a glob."""
    paths = {
        source.FLIGHT_LINES: flights,
        source.AIRPORT_LINES: airports,
        source.AIRLINE_LINES: airlines,
        source.REGISTRY_LINES: registry,
        source.MODEL_LINES: models,
    }
    return Sources(
        spark, origins={table: TextFiles(path) for table, path in paths.items()}
    )

"""Star schema queries: aggregate fact measures, filtered and grouped by the attributes of dimension roles.

An attribute is written `role.column`, as in `origin.state`; an unqualified name refers to a fact table column. Only the
roles that a query references are joined.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from flightmart.functions.dates import DEFAULT_CALENDAR, Calendar
from flightmart.operators.lookups import lookup
from flightmart.operators.sizing import fits_broadcast
from flightmart.operators.totals import (
    sum_measures,
    cross_totals,
    combine_measures,
    subtotals,
)
from flightmart.plans.derived_facts import derive_fact
from flightmart.plans.dimensions import Dimensions, with_unknown_member
from flightmart.plans.measures import with_measures
from flightmart.schema.source import FLIGHTS
from flightmart.schema.star import (
    DIM_DATE,
    DIM_TIME,
    HIERARCHIES,
    MAIN_DATE_ROLES,
    UNKNOWN_KEY,
    Attribute,
    get_role,
)
from flightmart.schema.table import Table
from flightmart.sources.tables import TableReader
from flightmart.sources.warehouse import Snapshot

# Measures or attributes to select, as a sequence of names or a mapping from output alias to name.
OutputSpec = Sequence[str] | Mapping[str, str]

# Maps each filtered attribute to its allowed values.
Filters = Mapping[str, Collection[Any]]


@dataclass(frozen=True)
class Star:
    """Query interface for the fact tables and their dimensions.

    `read_fact(fact, attributes, months)` returns fact rows that can be filtered and grouped by the attributes. It may
    prune months that were not requested, pre-aggregate rows with the same attribute values, and include all requested
    attributes of a role, in which case the join for that role is skipped.
    """

    dimensions: Dimensions
    read_fact: Callable[
        [Table, Collection[Attribute], Collection[int] | None], DataFrame
    ]

    @classmethod
    def stored(
        cls, snapshot: Snapshot, calendar: Calendar = DEFAULT_CALENDAR
    ) -> "Star":
        """Create a star schema backed by a warehouse snapshot."""
        return cls(
            Dimensions.stored(snapshot, calendar),
            lambda fact, _, months: snapshot.read(fact, months),
        )

    @classmethod
    def of_sources(
        cls, sources: TableReader, calendar: Calendar = DEFAULT_CALENDAR
    ) -> "Star":
        """Create a star schema that derives its facts from the source tables at query time, so no load is needed."""
        dimensions = Dimensions.of_sources(sources, calendar)
        return cls(dimensions, partial(derive_fact, sources.read(FLIGHTS), dimensions))

    def query(
        self,
        fact: Table,
        measures: OutputSpec,
        by: OutputSpec = (),
        where: Filters | None = None,
    ) -> DataFrame:
        """Sum measures over the fact rows matching `where`, grouped by the attributes in `by`."""
        measures, group_by, where = (
            _by_output_name(measures),
            _parse_attributes(by),
            where or {},
        )
        attributes = list(
            dict.fromkeys([*group_by.values(), *map(Attribute.parse, where)])
        )
        roles = {
            attribute.role: get_role(fact, attribute.role)
            for attribute in attributes
            if attribute.role
        }
        measure_columns = sorted(set(measures.values()))
        fact_df = with_measures(
            self._filtered_rows(fact, attributes, where), fact, measure_columns
        )
        roles = {
            a.role: roles[a.role]
            for a in attributes
            if a.role and a.column not in fact_df.columns
        }

        # Join dimensions that are too large to broadcast last, after pre-aggregating the fact rows by their join keys.
        shuffle_roles = [
            name
            for name, role in roles.items()
            if not fits_broadcast(self.dimensions.members(role.dimension))
        ]
        for role in [name for name in roles if name not in shuffle_roles]:
            fact_df = self._join_role(fact_df, fact, role, attributes, where)
        if shuffle_roles:
            group_columns = {
                attribute.column
                for attribute in group_by.values()
                if attribute.role not in shuffle_roles
            }
            fact_df = sum_measures(
                fact_df,
                sorted(group_columns | {roles[name].column for name in shuffle_roles}),
                measure_columns,
            )
        for role in shuffle_roles:
            fact_df = self._join_role(fact_df, fact, role, attributes, where)

        return sum_measures(
            fact_df,
            sorted({attribute.column for attribute in group_by.values()}),
            measure_columns,
        ).selectExpr(
            *(f"{attribute.column} AS {name}" for name, attribute in group_by.items()),
            *(
                f"coalesce({measure}, 0) AS {name}"
                for name, measure in measures.items()
            ),
        )

    def rollup(
        self,
        fact: Table,
        role: str,
        measures: OutputSpec,
        levels: Sequence[str] = (),
        where: Filters | None = None,
    ) -> DataFrame:
        """Compute subtotals along a role's hierarchy, or along custom `levels` of its dimension."""
        levels = levels or HIERARCHIES[get_role(fact, role).dimension]
        leaf_totals = self.query(
            fact, measures, [f"{role}.{level}" for level in levels], where
        )
        return subtotals(leaf_totals, levels, list(measures))

    def cross_totals(
        self,
        fact: Table,
        measures: OutputSpec,
        axes: OutputSpec,
        where: Filters | None = None,
    ) -> DataFrame:
        """Sum measures for each combination of the `axes` attributes, including marginal totals for each axis."""
        return cross_totals(
            self.query(fact, measures, axes, where),
            list(_by_output_name(axes)),
            list(measures),
        )

    def drill_across(
        self,
        measures: Mapping[Table, OutputSpec],
        by: OutputSpec,
        where: Filters | None = None,
    ) -> DataFrame:
        """Aggregate each fact table separately, then combine the measures on their shared attributes."""
        _require_distinct(
            [name for fact_measures in measures.values() for name in fact_measures]
        )
        results = [
            self.query(fact, fact_measures, by, where)
            for fact, fact_measures in measures.items()
        ]
        return combine_measures(results, list(_by_output_name(by)))

    def rows(self, fact: Table, attributes: OutputSpec = ()) -> DataFrame:
        """Return unaggregated fact rows with the requested attributes, for aggregations other than sums."""
        output_attributes = _parse_attributes(attributes)
        fact_df = self.read_fact(
            fact, [*map(Attribute.parse, fact.key), *output_attributes.values()], None
        )
        for role in dict.fromkeys(
            a.role
            for a in output_attributes.values()
            if a.role and a.column not in fact_df.columns
        ):
            fact_df = self._join_role(
                fact_df,
                fact,
                role,
                output_attributes.values(),
                {},
                spread_by=fact.key[-1],
            )
        return fact_df.withColumnsRenamed(
            {attribute.column: name for name, attribute in output_attributes.items()}
        )

    def _filtered_rows(
        self, fact: Table, attributes: Collection[Attribute], where: Filters
    ) -> DataFrame:
        """Read a fact table and apply the filters that do not require a join.

        The date and time dimensions are small enough to collect. Filters on them become IN predicates on the foreign
        keys, which Spark pushes below any lookup that derives the fact. Filters on the main date also prune months.
        """
        filters = {
            Attribute.parse(reference): allowed_values
            for reference, allowed_values in where.items()
        }
        keys_by_role = {
            role: self._members(fact, role, where)
            .agg(collect_set(dimension.key[0]))
            .first()[0]
            for role in {attribute.role for attribute in filters} - {None}
            if (dimension := get_role(fact, role).dimension) in (DIM_DATE, DIM_TIME)
        }
        date_keys = keys_by_role.get(MAIN_DATE_ROLES.get(fact))
        fact_df = self.read_fact(
            fact,
            attributes,
            (
                None
                if date_keys is None
                else {int(date_key / 100) for date_key in date_keys}
            ),
        )
        for role, allowed_values in keys_by_role.items():
            in_list = ", ".join(map(str, allowed_values)) or "NULL"
            fact_df = fact_df.filter(
                f"coalesce({get_role(fact, role).column}, {UNKNOWN_KEY}) IN ({in_list})"
            )
        for attribute, allowed_values in filters.items():
            if attribute.role is None or attribute.column in fact_df.columns:
                fact_df = fact_df.filter(
                    col(attribute.column).isin(list(allowed_values))
                )
        return fact_df

    def _members(self, fact: Table, role: str, where: Filters) -> DataFrame:
        dimension = get_role(fact, role).dimension
        return _apply_filters(
            with_unknown_member(self.dimensions.members(dimension), dimension),
            role,
            where,
        )

    def _join_role(
        self,
        fact_df: DataFrame,
        fact: Table,
        role: str,
        attributes: Collection[Attribute],
        where: Filters,
        spread_by: str | None = None,
    ) -> DataFrame:
        join_key, dimension = get_role(fact, role)
        attribute_exprs = [
            f"{attribute.name} AS {attribute.column}"
            for attribute in attributes
            if attribute.role == role
        ]
        members = self._members(fact, role, where).selectExpr(
            f"{dimension.key[0]} AS {join_key}", *attribute_exprs
        )
        # Map null foreign keys, such as the departure keys of an open stop, to the unknown member.
        return lookup(
            fact_df.fillna(UNKNOWN_KEY, [join_key]),
            members,
            join_key,
            "inner",
            spread_by,
        )


def _apply_filters(df: DataFrame, role: str, where: Filters) -> DataFrame:
    for reference, allowed_values in where.items():
        attribute = Attribute.parse(reference)
        if attribute.role == role:
            df = df.filter(col(attribute.name).isin(list(allowed_values)))
    return df


def _parse_attributes(spec: OutputSpec) -> dict[str, Attribute]:
    return {
        name: Attribute.parse(reference)
        for name, reference in _by_output_name(spec).items()
    }


def _by_output_name(spec: OutputSpec) -> dict[str, str]:
    if isinstance(spec, Mapping):
        return dict(spec)
    names = [Attribute.parse(reference).name for reference in spec]
    _require_distinct(names)
    return dict(zip(names, spec))


def _require_distinct(names: Sequence[str]) -> None:
    if len(set(names)) < len(names):
        raise ValueError(
            f"the output names {', '.join(names)} are not distinct; choose others with a mapping"
        )

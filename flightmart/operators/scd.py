"""Slowly changing dimension (SCD) merges for sources with one row per business key.

Every merge returns the full merged dimension, with a `change` column set to 'inserted', 'updated' or 'unchanged'.
Members are never deleted and keep their surrogate keys. Comparisons are null-safe.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, lit, struct, when

from flightmart.operators.frames import names_where, union_all
from flightmart.operators.keys import assign_surrogate_keys
from flightmart.operators.lookups import lookup
from flightmart.operators.sizing import materialize_if_large
from flightmart.schema.star import OPEN_END, OPEN_START

CHANGE = "change"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class MergeRules:
    """The key columns of a dimension and the SCD type of each source column.

    A change in an `overwritten` column is applied in place (type 1), and a change in a `versioned` column opens a new
    version (type 2). Other source columns are only written on insert. Source rows whose business key is `reserved`
    for the unknown member are ignored.
    """

    key: str
    business_key: str
    overwritten: tuple[str, ...] = ()
    versioned: tuple[str, ...] = ()
    reserved: str | None = None

    def admitted(self, source: DataFrame) -> DataFrame:
        return (
            source
            if self.reserved is None
            else source.filter(~F.col(self.business_key).eqNullSafe(self.reserved))
        )


def merge_type1(
    dimension: DataFrame, source: DataFrame, rules: MergeRules
) -> DataFrame:
    """Apply an SCD type 1 upsert: overwrite matches with source values, including nulls, and insert new members."""
    incoming = _to_incoming_struct(source, rules)
    joined = lookup(dimension, incoming, rules.business_key)
    existing = _apply_updates(
        joined, _incoming_values(isnotnull("incoming"), rules.overwritten)
    ).drop("incoming")
    inserts = lookup(
        source, dimension.select(rules.business_key), rules.business_key, "left_anti"
    )
    return _append_inserts(existing, inserts, dimension, rules)


def merge_type2_flagged(
    dimension: DataFrame, source: DataFrame, rules: MergeRules
) -> DataFrame:
    """Apply a flag-only SCD type 2 merge: on change, deactivate active rows and add a version valid for all dates."""
    changed = materialize_if_large(
        _join_current_version(source, dimension, rules).filter(
            isnull("current") | _has_changes(rules.versioned)
        )
    )
    keys_to_expire = changed.select(rules.business_key, lit(True).alias("retired"))
    joined = lookup(dimension, keys_to_expire, rules.business_key, spread_by=rules.key)
    existing = _apply_updates(
        joined, {"is_active": expr("is_active AND retired IS NULL")}
    ).drop("retired")
    return _append_inserts(
        existing, _new_versions(changed, rules, lit(OPEN_START)), dimension, rules
    )


def merge_type2_dated(
    dimension: DataFrame, source: DataFrame, rules: MergeRules, effective_date: date
) -> DataFrame:
    """Apply an effective-dated SCD type 2 merge, updating the overwritten columns in all versions of a member.

    A change expires the active rows on the day before `effective_date` and opens a version on `effective_date`. A
    current version that starts on or after that date is corrected in place instead, so that it cannot end before it
    starts. A member's first version has an open start date, so that earlier facts still match it.
    """
    is_changed = isnotnull("current") & _has_changes(rules.versioned)
    is_correction = is_changed & (F.col("current.valid_from") >= effective_date)
    action_columns = {
        "opens": isnull("current") | (is_changed & ~is_correction),
        "corrected_key": when(is_correction, F.col(f"current.{rules.key}")),
    }
    staged = materialize_if_large(
        _join_current_version(source, dimension, rules)
        .withColumns(action_columns)
        .drop("current")
    )
    merge_actions = staged.select(
        rules.business_key, "incoming", "opens", "corrected_key"
    )
    should_expire = "is_active AND opens IS TRUE"
    assignments = {
        **_incoming_values(isnotnull("incoming"), rules.overwritten),
        **_incoming_values(expr(f"{rules.key} = corrected_key"), rules.versioned),
        "valid_to": expr(
            f"if({should_expire}, least(valid_to, DATE'{effective_date - timedelta(days=1)}'), valid_to)"
        ),
        "is_active": expr(f"is_active AND NOT ({should_expire})"),
    }
    joined = lookup(dimension, merge_actions, rules.business_key, spread_by=rules.key)
    existing = _apply_updates(joined, assignments).drop(
        "incoming", "opens", "corrected_key"
    )
    valid_from = when(F.col("has_history"), effective_date).otherwise(OPEN_START)
    return _append_inserts(
        existing,
        _new_versions(staged.filter("opens"), rules, valid_from),
        dimension,
        rules,
    )


def classify_changes(
    dimension: DataFrame, source: DataFrame, rules: MergeRules, is_placeholder: Column
) -> DataFrame:
    """Classify each source row by change type, without applying the merge.

    `route` is 'new' if there is no active version, 'inferred' if the active version is a placeholder, 'historical' if
    a versioned column differs, 'overwrite' if an overwritten column differs, and 'unchanged' otherwise.
    """
    joined = _join_current_version(
        source, dimension.withColumn("is_placeholder", is_placeholder), rules
    )
    change_type = (
        when(isnull("current"), "new")
        .when(F.col("current.is_placeholder"), "inferred")
        .when(_has_changes(rules.versioned), "historical")
        .when(_has_changes(rules.overwritten), "overwrite")
        .otherwise(UNCHANGED)
    )
    changed_columns = names_where(
        {
            name: _has_changes([name])
            for name in sorted(rules.versioned + rules.overwritten)
        }
    )
    return joined.select(
        rules.business_key,
        F.col(f"current.{rules.key}").alias("current_key"),
        change_type.alias("route"),
        when(isnotnull("current"), changed_columns).alias("changed_columns"),
    )


def placeholder_members(
    dimension: DataFrame,
    facts: DataFrame,
    rules: MergeRules,
    attributes: Mapping[str, Any],
) -> DataFrame:
    """Build a placeholder with a surrogate key and `attributes` for each fact business key not in the dimension."""
    fact_keys = facts.select(rules.business_key).dropna().distinct()
    missing_keys = lookup(
        fact_keys,
        dimension.select(rules.business_key).distinct(),
        rules.business_key,
        "left_anti",
    )
    placeholders = assign_surrogate_keys(
        missing_keys, rules.key, rules.business_key, dimension
    )
    return placeholders.withColumns(
        {name: lit(value) for name, value in attributes.items()}
    )


def complete_placeholders(
    dimension: DataFrame, source: DataFrame, rules: MergeRules, is_placeholder: Column
) -> DataFrame:
    """Update placeholders in place from the source, so that fact foreign keys stay valid."""
    joined = lookup(
        dimension,
        _to_incoming_struct(source, rules),
        rules.business_key,
        spread_by=rules.key,
    )
    assignments = _incoming_values(
        is_placeholder & isnotnull("incoming"), rules.overwritten + rules.versioned
    )
    return _apply_updates(joined, assignments).drop("incoming")


def _to_incoming_struct(source: DataFrame, rules: MergeRules) -> DataFrame:
    attributes = [name for name in source.columns if name != rules.business_key]
    return source.select(rules.business_key, struct(*attributes).alias("incoming"))


def _join_current_version(
    source: DataFrame, dimension: DataFrame, rules: MergeRules
) -> DataFrame:
    """Left join each source row (`incoming`) to its active version with the highest surrogate key (`current`)."""
    current_versions = dimension.groupBy(rules.business_key).agg(
        expr(f"max_by(struct(*), if(is_active, {rules.key}, NULL)) AS current"),
        expr("true AS has_history"),
    )
    return lookup(
        _to_incoming_struct(source, rules), current_versions, rules.business_key
    )


def _has_changes(columns: Sequence[str]) -> Column:
    return expr(
        " OR ".join(
            f"incoming.{name} IS DISTINCT FROM current.{name}" for name in columns
        )
        or "false"
    )


def _incoming_values(condition: Column, columns: Sequence[str]) -> dict[str, Column]:
    return {
        name: when(condition, F.col(f"incoming.{name}")).otherwise(F.col(name))
        for name in columns
    }


def _apply_updates(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    is_unchanged = struct(*assignments).eqNullSafe(
        struct(*(col.alias(name) for name, col in assignments.items()))
    )
    return df.withColumns(
        {**assignments, CHANGE: when(is_unchanged, UNCHANGED).otherwise(UPDATED)}
    )


def _new_versions(
    staged: DataFrame, rules: MergeRules, valid_from: Column
) -> DataFrame:
    versions = staged.select(
        rules.business_key, "incoming.*", valid_from.alias("valid_from")
    )
    return versions.withColumns({"valid_to": lit(OPEN_END), "is_active": lit(True)})


def _append_inserts(
    existing: DataFrame, inserts: DataFrame, dimension: DataFrame, rules: MergeRules
) -> DataFrame:
    keyed_inserts = assign_surrogate_keys(
        inserts, rules.key, rules.business_key, dimension
    )
    return union_all([existing, keyed_inserts.withColumn(CHANGE, lit(INSERTED))])

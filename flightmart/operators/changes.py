"""Change data capture: incremental extraction, deduplication by key, and deltas for incremental aggregation."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from flightmart.functions.clocks import timestamp_literal


def extract_since(
    df: DataFrame,
    watermark: datetime,
    until: datetime | None = None,
    timestamp_col: str = "updated_date",
) -> DataFrame:
    """Return the rows with a timestamp in (`watermark`, `until`]. Both predicates are pushed down to the scan."""
    newer = df.filter(col(timestamp_col) > timestamp_literal(watermark))
    return (
        newer
        if until is None
        else newer.filter(col(timestamp_col) <= timestamp_literal(until))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Partial aggregation deduplicates rows before the shuffle."""
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    latest = df.groupBy(*keys).agg(
        expr(f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS latest")
    )
    return latest.select(*keys, "latest.*")


def ledger_entries(
    existing: DataFrame, incoming: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return a signed changelog for the keys whose latest row by `order_by` is changed by `incoming`.

    An incoming row that becomes the latest has `sign` 1, and the existing row it supersedes has `sign` -1.
    """
    payload = f"struct({', '.join(name for name in incoming.columns if name != key)})"
    sort_key = f"struct({', '.join(order_by)}, is_posted)"
    combined = existing.withColumn("is_posted", lit(True)).unionByName(
        incoming.withColumn("is_posted", lit(False))
    )
    versions = combined.groupBy(key).agg(
        expr(f"max_by({payload}, {sort_key}) AS new"),
        expr(f"max_by({payload}, if(is_posted, {sort_key}, NULL)) AS old"),
    )
    entries = versions.filter("new IS DISTINCT FROM old").selectExpr(
        key, "stack(2, 1, new, -1, old) AS (sign, entry)"
    )
    return entries.filter("entry IS NOT NULL").select(key, "sign", "entry.*")


def net_change(
    entries: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum signed ledger entries into a delta per key for each additive measure, dropping keys with no net change."""
    deltas = entries.groupBy(*keys).agg(
        *(expr(f"sum(sign * {name}) AS {name}") for name in measures)
    )
    return deltas.filter(" OR ".join(f"{name} <> 0" for name in measures))

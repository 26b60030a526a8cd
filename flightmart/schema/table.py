"""Classes and helpers for defining table and file schemas."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

MONTH_KEY = "month_key"
SLICE_KEY = "slice_key"


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark type and value constraints."""

    type: str
    nullable: bool = True
    default: Any = None
    max_length: int | None = None
    limits: tuple[int, int] | None = None
    upper_case: bool = False


def required(type_name: str, **constraints: Any) -> Field:
    return Field(type_name, nullable=False, **constraints)


def optional(type_name: str, **constraints: Any) -> Field:
    return Field(type_name, nullable=True, **constraints)


def month_partition_expr(year: str, month: str) -> str:
    """Build the SQL partition expression for `Table.month`.

    Null and out-of-range months share one partition, so invalid dates cannot inflate the partition count.
    """
    return f"if({year} BETWEEN 1900 AND 2099 AND {month} BETWEEN 1 AND 12, {year} * 100 + {month}, -1)"


def month_partition_expr_from_date(column: str) -> str:
    return month_partition_expr(f"year({column})", f"month({column})")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with its name, columns, keys and partitioning.

    `month` is a SQL expression for a row's yyyymm. If set, the table is partitioned by month.
    Merge targets are also partitioned into slices, whose number grows with the data: by range on the id column
    `id_slices`, or by hash on the column `hash_slices`.
    """

    name: str
    description: str
    fields: Mapping[str, Field]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    month: str | None = None
    id_slices: str | None = None
    hash_slices: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {field.type}" for name, field in self.fields.items())

    @property
    def types(self) -> dict[str, str]:
        return {name: field.type for name, field in self.fields.items()}

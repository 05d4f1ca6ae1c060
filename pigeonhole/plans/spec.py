"""Generic table, document and retention specs for defining a migration."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType, TimestampNTZType

from pigeonhole.functions.times import as_utc


@dataclass(frozen=True)
class TableSpec:
    """Schema and constraints of a relational table with a monotonically increasing id.

    Every column is required unless listed in `optional`. Boolean columns accept only 0 or 1.
    """

    name: str
    schema: StructType
    id_column: str
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    unique_key: str | None = None
    foreign_key: str | None = None

    @property
    def business_key(self) -> str | None:
        """The key column that maps a row to its document."""
        return self.unique_key or self.foreign_key

    @property
    def values(self) -> list[str]:
        """All columns except the id."""
        return [name for name in self.schema.names if name != self.id_column]

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null on insert."""
        return [name for name in self.values if name not in self.optional]

    @property
    def flags(self) -> list[str]:
        """The boolean columns."""
        return [f.name for f in self.schema if f.dataType == BooleanType()]

    @property
    def times(self) -> list[str]:
        """The timestamp columns."""
        return [f.name for f in self.schema if f.dataType == TimestampNTZType()]


@dataclass(frozen=True)
class DocumentSpec:
    """Mapping from a parent table and a child table to one nested document per key.

    Attributes:
        key: The parent column that identifies a document.
        fields: The other top-level fields, in order. Each is a parent column or a group name.
        groups: Maps each nested struct to the parent columns it contains.
        dates: Top-level timestamp fields that are stored as UTC dates.
        parent_order: The ordering column for deduplicating parent rows; None if keys are unique.
        children: The name of the child array, which is the document's last field.
        child_key: The child table's foreign key to `key`.
        child_fields: The child columns included in each array element.
        child_flags: The `child_fields` that are integers on the wire and stored as booleans.
        child_order: The array's sort columns when it is built from a table rather than a log.
    """

    key: str
    fields: tuple[str, ...]
    children: str
    child_key: str
    child_fields: tuple[str, ...]
    child_order: tuple[str, ...]
    groups: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    child_flags: tuple[str, ...] = ()
    parent_order: str | None = None

    def __post_init__(self) -> None:
        unknown_fields = {*self.groups, *self.dates} - {*self.fields}
        unknown_fields |= {*self.child_flags} - {*self.child_fields}
        if unknown_fields:
            raise ValueError(
                f"not fields of the document: {', '.join(sorted(unknown_fields))}"
            )

    @classmethod
    def from_toml(cls, text: str) -> DocumentSpec:
        """Parse a spec from a TOML string whose keys match the attribute names."""

        def lists_to_tuples(value):
            if isinstance(value, dict):
                return {name: lists_to_tuples(item) for name, item in value.items()}
            return tuple(value) if isinstance(value, list) else value

        return cls(**lists_to_tuples(tomllib.loads(text)))

    @property
    def parent_columns(self) -> list[str]:
        """The flattened parent columns of a document, excluding its key."""
        return [
            column for name in self.fields for column in self.groups.get(name, (name,))
        ]


@dataclass(frozen=True)
class Retention:
    """Retention policy that expires documents `period` after 00:00 UTC on their date.

    Documents with a null date never expire.
    """

    date_column: str
    period: timedelta

    def last_expired_day(self, as_of: datetime) -> date:
        """Return the latest date whose documents have expired at `as_of`."""
        return (as_utc(as_of) - self.period).date()

    def keeps(self, as_of: datetime) -> Column:
        """Return a predicate for rows that have not expired at `as_of`.

        The predicate is never null and can be pushed down to a Parquet scan.
        """
        day = F.col(self.date_column).cast("date")
        return day.isNull() | (
            day > F.lit(self.last_expired_day(as_of).isoformat()).cast("date")
        )

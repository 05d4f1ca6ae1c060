"""Strict decoding of JSON payloads against a declared schema, for batch and streaming DataFrames.

A record is *parseable* if its payload is exactly one JSON object in which every declared integer,
boolean, object or array, at any depth, is absent, null or of that type. It is *usable* if its keys
are also non-null. Field names are case-sensitive, and undeclared fields are ignored.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pigeonhole.functions.nesting import pushdown_barrier
from pigeonhole.functions.rules import any_of, first_match
from pigeonhole.plans.types import BOOLEAN, INT, LONG, TEXT, struct, get_field_types

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# JSON values guaranteed to fit each type: strings without escapes, integers that cannot overflow.
_CANONICAL_VALUE_PATTERNS = {
    TEXT: r'"[^"\\\x00-\x1F]{0,100000}+"',
    LONG: "0|-?[1-9][0-9]{0,17}+",
    INT: "0|-?[1-9][0-9]{0,8}+",
    BOOLEAN: "true|false",
}
_NEVER_MATCH_PATTERN = "(?!)"

# Randomized so that it cannot collide with a producer's field names.
_MARKER = f"m{secrets.token_hex(8)}"

# Sentinel returned by `peek` when a payload requires full parsing.
UNKNOWN = ""


def _parse(
    records: DataFrame, schema: StructType, output_column: str
) -> tuple[DataFrame, Column, Column]:
    """Return the records with `output_column` added, a parseable flag and the payload struct."""
    # `from_json` stops after the first value and ignores trailing text. Inside an envelope, trailing
    # text either causes a syntax error or shifts the marker out of the second array position.
    prefix = f'{{"{_MARKER}":['
    suffix = f',{{"{_MARKER}":true}}]}}'
    envelope = F.concat(F.lit(prefix), F.col("payload"), F.lit(suffix))
    element_schema = struct(**get_field_types(schema), **{_MARKER: BOOLEAN})
    envelope_schema = struct(**{_MARKER: ArrayType(element_schema)}, malformed=TEXT)
    parse_once = pushdown_barrier(F.from_json(envelope, envelope_schema, _STRICT_JSON))
    first, second = (F.get(F.col(output_column)[_MARKER], index) for index in (0, 1))
    is_parseable = (
        F.col(output_column)["malformed"].isNull() & first.isNotNull() & second[_MARKER]
    )
    return records.withColumn(output_column, parse_once), is_parseable, first


def decode(
    records: DataFrame, schema: StructType, output_column: str = "record"
) -> DataFrame:
    """Add `output_column` with the payload as a `schema` struct, or null if it is not parseable."""
    parsed_df, is_parseable, fields = _parse(records, schema, output_column)
    record = fields.dropFields(_MARKER) if schema.names else F.struct()
    return parsed_df.withColumn(output_column, F.when(is_parseable, record))


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the `keys` columns is null."""
    return any_of(F.col(key).isNull() for key in keys)


def usable(
    records: DataFrame,
    schema: StructType,
    keys: Sequence[str] = (),
    keep_payload: bool = False,
) -> DataFrame:
    """Return `log_offset`, `appended_at` and fields of parseable records with non-null `keys`."""
    parsed_df, is_parseable, fields = _parse(records, schema, "record")
    log_columns = ["log_offset", "appended_at", *(["payload"] if keep_payload else [])]
    valid_df = parsed_df.where(is_parseable).select(
        *log_columns, fields.alias("record")
    )
    return (
        valid_df.select(*log_columns, "record.*")
        .drop(_MARKER)
        .where(~has_null_key(keys))
    )


def peek(field: str) -> Column:
    """Extract a string field without parsing, or return `UNKNOWN` if parsing is required.

    For usable records this is always the actual value or `UNKNOWN`, so it is safe as a pre-filter.
    """
    return F.coalesce(
        F.substring_index(_text_after(field, ':"'), '"', 1), F.lit(UNKNOWN)
    )


def peek_integer(field: str) -> Column:
    """Extract an integer field like `peek`, returning null if parsing is required."""
    digits = F.substring_index(
        F.substring_index(_text_after(field, ":"), ",", 1), "}", 1
    )
    return digits.try_cast("long")


def _text_after(field: str, delimiter: str) -> Column:
    """Return the payload after the field name and `delimiter`, or null if missing or ambiguous."""
    quoted_name = f'"{field}"'
    payload = F.col("payload")
    # With an escaped or repeated field name, a substring search could disagree with the parser.
    is_safe = ~payload.contains("\\") & (
        F.substring_index(payload, quoted_name, 2) == payload
    )
    remainder = F.substring_index(payload, quoted_name + delimiter, -1)
    return F.when(is_safe & payload.contains(quoted_name + delimiter), remainder)


def _build_canonical_pattern(data_type: DataType, keys: Sequence[str] = ()) -> str:
    if isinstance(data_type, StructType):
        field_patterns = (
            f'"{re.escape(f.name)}":(?:{_build_canonical_pattern(f.dataType)}'
            + (")" if f.name in keys else "|null)")
            for f in data_type
        )
        return r"\{" + ",".join(field_patterns) + r"\}"
    if isinstance(data_type, ArrayType):
        element_pattern = f"(?:{_build_canonical_pattern(data_type.elementType)})"
        return rf"\[(?:{element_pattern}(?:,{element_pattern})*+)?\]"
    return _CANONICAL_VALUE_PATTERNS.get(data_type, _NEVER_MATCH_PATTERN)


def find_noncanonical_records(
    records: DataFrame, schema: StructType, keys: Sequence[str] = ()
) -> DataFrame:
    """Return records not in the poller's canonical format, a superset of the unusable records.

    The regex check costs a third as much as parsing, so validation uses it as a pre-filter.
    """
    is_canonical = F.col("payload").rlike(
        rf"\A{_build_canonical_pattern(schema, keys)}\z"
    )
    return records.where(~is_canonical.eqNullSafe(True))


def find_rejected_records(
    records: DataFrame, schema: StructType, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `log_offset`, `reason` and `payload` for the records that `usable` filters out."""
    record = F.col("record")
    rejected_df = decode(
        find_noncanonical_records(records, schema, keys), schema
    ).where(record.isNull() | any_of(record[key].isNull() for key in keys))
    reason = first_match(
        {
            "no_payload": F.col("payload").isNull(),
            "not_an_object": F.col("any_object").isNull(),
            "wrong_type": record.isNull(),
        },
        default="null_key",
    )
    return decode(rejected_df, struct(), "any_object").select(
        "log_offset", reason.alias("reason"), "payload"
    )

"""Mail migration plan: denormalize mailpieces and their scans into one document per barcode."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from pigeonhole.functions.mail import ADDRESS_FIELDS
from pigeonhole.functions.nesting import compact_json
from pigeonhole.operators.convert import wire_schema
from pigeonhole.plans.spec import DocumentSpec, Retention, TableSpec
from pigeonhole.plans.types import (
    BOOLEAN,
    DATE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    struct,
    get_field_types,
)

# Default parameters for the built-in queries.
DEFAULT_AS_OF = datetime(2025, 5, 1)
DEFAULT_PERIOD_START = datetime(2025, 1, 1)
DEFAULT_BARCODE = "0027190441700100000047310000000"

ADDRESS = struct(**dict.fromkeys(ADDRESS_FIELDS, TEXT))

# Source table definitions: schemas, nullable columns and maximum string lengths.
MAILPIECES = TableSpec(
    name="mailpieces",
    schema=struct(
        mailpiece_id=LONG,
        cust_id=LONG,
        name=TEXT,
        **get_field_types(ADDRESS),
        imb=TEXT,
        statement_gen_date=TIMESTAMP_NTZ,
        print_sla_date=TIMESTAMP_NTZ,
        delivery_sla_date=TIMESTAMP_NTZ,
    ),
    id_column="mailpiece_id",
    optional=("address_line_2",),
    max_lengths={
        "name": 100,
        "address_line_1": 100,
        "address_line_2": 100,
        "city": 50,
        "state": 2,
        "zip_code": 11,
        "imb": 31,
    },
    unique_key="imb",
)
SCANS = TableSpec(
    name="delivery_scans",
    schema=struct(
        delivery_scan_id=LONG,
        imb=TEXT,
        scan_datetime=TIMESTAMP_NTZ,
        scan_zipcode=TEXT,
        delivery_status=TEXT,
        is_returned=BOOLEAN,
        is_forwarded=BOOLEAN,
        forwarded_address=TEXT,
        return_start_date=TIMESTAMP_NTZ,
        forward_start_date=TIMESTAMP_NTZ,
    ),
    id_column="delivery_scan_id",
    optional=("forwarded_address", "return_start_date", "forward_start_date"),
    max_lengths={
        "imb": 31,
        "scan_zipcode": 11,
        "delivery_status": 20,
        "forwarded_address": 200,
    },
    foreign_key="imb",
)
TABLES = {table.name: table for table in (MAILPIECES, SCANS)}


class DetourSpec(NamedTuple):
    """The status prefix and scan columns that identify a detour (a return or a forward)."""

    kind: str
    flag: str
    start_date: str


# A return takes precedence when a scan has both flags set.
DETOURS = (
    DetourSpec("RETURN", "is_returned", "return_start_date"),
    DetourSpec("FORWARD", "is_forwarded", "forward_start_date"),
)

# Print and delivery SLAs and document retention, all measured from the statement date.
SLA_PERIODS = {
    "print_sla_date": timedelta(days=2),
    "delivery_sla_date": timedelta(days=7),
}
RETENTION = Retention("statement_gen_date", timedelta(days=90))

SCAN_ELEMENT = struct(
    **get_field_types(SCANS.schema, without=["imb"]) | dict.fromkeys(SCANS.times, LONG)
)
DOCUMENT_SCHEMA = struct(
    imb=TEXT,
    mailpiece_id=LONG,
    cust_id=LONG,
    name=TEXT,
    address=ADDRESS,
    **dict.fromkeys(MAILPIECES.times, DATE),
    scans=ArrayType(SCAN_ELEMENT),
)
PAGE_SCHEMA = struct(
    imb=TEXT, page=LONG, **get_field_types(DOCUMENT_SCHEMA, without=["imb"])
)
MAIL_DOCUMENT = DocumentSpec(
    key="imb",
    fields=("mailpiece_id", "cust_id", "name", "address", *MAILPIECES.times),
    groups={"address": ADDRESS_FIELDS},
    dates=tuple(MAILPIECES.times),
    parent_order="mailpiece_id",
    children="scans",
    child_key="imb",
    child_fields=tuple(SCAN_ELEMENT.names),
    child_flags=tuple(SCANS.flags),
    child_order=("delivery_scan_id",),
)

# The log name for each source table, and the payload schema for each log.
LOG_NAMES = {MAILPIECES.name: "mailpiece_log", SCANS.name: "scan_log"}
PAYLOAD_SCHEMAS = {
    "mailpiece_log": wire_schema(MAILPIECES.schema),
    "scan_log": wire_schema(SCANS.schema),
    "document_log": wire_schema(DOCUMENT_SCHEMA),
}

# Maps each insert request queue to its target table.
INTAKE_TABLES = {"mailpiece_intake": MAILPIECES, "scan_intake": SCANS}


def request_schema(table: TableSpec) -> StructType:
    """Return the insert request schema: `request_id` and non-id columns, with flags as raw ints."""
    field_types = get_field_types(
        table.schema, without=[table.id_column]
    ) | dict.fromkeys(table.flags, INT)
    return struct(request_id=LONG, **field_types)


def scans_as_json(documents: DataFrame) -> DataFrame:
    """Serialize `scans` to JSON for display or export. Tables store it as a native array."""
    return documents.withColumn("scans", compact_json("scans"))

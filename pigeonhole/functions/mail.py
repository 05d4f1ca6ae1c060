"""Column expressions for mail tracking: barcodes, addresses, sites, statuses and outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pigeonhole.functions.nesting import last_element, array_length
from pigeonhole.functions.text import concat_non_empty, normalize_text, zero_pad

# Intelligent Mail Barcode fields as (1-based start position, width).
BARCODE_FIELDS = {
    "barcode_id": (1, 2),
    "service_type": (3, 3),
    "mailer_id": (6, 6),
    "serial": (12, 9),
    "routing": (21, 11),
}
# The routing code has 0, 5, 9 or 11 digits.
BARCODE_LENGTHS = (20, 25, 29, 31)

ADDRESS_FIELDS = ("address_line_1", "address_line_2", "city", "state", "zip_code")
ADDRESS_KEY = ("zip5", "address_line_1", "address_line_2")

# Statuses for delivery to the recipient, and all terminal statuses (including returns).
DELIVERED_STATUSES = ("DELIVERED", "FORWARD_DELIVERED")
FINAL_STATUSES = (*DELIVERED_STATUSES, "RETURN_DELIVERED")


def barcode_field(field: str) -> Column:
    """Extract a field from `imb`. A short barcode may yield a partial or empty value."""
    return F.substring("imb", *BARCODE_FIELDS[field])


def barcode(**fields: Column) -> Column:
    """Build a 31-digit barcode from its five fixed-width, zero-padded fields."""
    return F.concat(
        *(zero_pad(fields[name], width) for name, (_, width) in BARCODE_FIELDS.items())
    )


def zip5(zip_code: Column | str) -> Column:
    """Return the first five characters of a ZIP code, without normalization."""
    return F.substring(zip_code, 1, 5)


def site() -> Column:
    """Return the scan site, identified by the first five characters of `scan_zipcode`."""
    return zip5("scan_zipcode")


def address_text() -> Column:
    """Concatenate the address fields into one line, matching the forwarding address format."""
    return concat_non_empty(", ", *ADDRESS_FIELDS)


def address_key() -> list[Column]:
    """Return the `ADDRESS_KEY` columns, with address lines trimmed and case-normalized."""
    lines = [
        normalize_text(F.coalesce(line, F.lit(""))).alias(line)
        for line in ADDRESS_KEY[1:]
    ]
    return [zip5("zip_code").alias("zip5"), *lines]


def status_in(*statuses: str) -> Column:
    """Check whether `delivery_status` is in `statuses`, ignoring case and surrounding spaces."""
    return normalize_text("delivery_status").isin(*statuses)


def outcome(has_scans: Column, last_status: Column) -> Column:
    """Return a mailpiece's last status, `NO_STATUS` if it is null, or `NO_SCANS` if unscanned."""
    return F.when(has_scans, F.coalesce(last_status, F.lit("NO_STATUS"))).otherwise(
        "NO_SCANS"
    )


def document_statuses() -> Column:
    """Return a document's scan statuses, selecting only that field for nested column pruning."""
    return F.col("scans.delivery_status")


def document_outcome() -> Column:
    """Return a document's outcome based on its last scan in arrival order."""
    return outcome(
        array_length(document_statuses()) > 0, last_element(document_statuses())
    )

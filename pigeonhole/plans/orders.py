"""Migration plan for orders and their line items, using the same operators as the mail plan."""

from __future__ import annotations

from pigeonhole.plans.spec import DocumentSpec
from pigeonhole.plans.types import INT, LONG, TEXT, TIMESTAMP_NTZ, struct

ORDERS_SCHEMA = struct(
    o_orderkey=LONG,
    o_custkey=LONG,
    o_orderstatus=TEXT,
    o_orderdate=TIMESTAMP_NTZ,
    o_orderpriority=TEXT,
)
LINES_SCHEMA = struct(
    l_orderkey=LONG,
    l_linenumber=INT,
    l_partkey=LONG,
    l_suppkey=LONG,
    l_shipdate=TIMESTAMP_NTZ,
)

_LINE_FIELDS = ("l_linenumber", "l_partkey", "l_suppkey", "l_shipdate")

ORDER_DOCUMENT = DocumentSpec(
    key="o_orderkey",
    fields=("o_custkey", "o_orderdate", "handling"),
    groups={"handling": ("o_orderstatus", "o_orderpriority")},
    dates=("o_orderdate",),
    children="lines",
    child_key="l_orderkey",
    child_fields=_LINE_FIELDS,
    child_order=_LINE_FIELDS,
)

"""Load insert requests into a source table, enforcing constraints and assigning increasing ids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pigeonhole.functions.times import round_to_second
from pigeonhole.operators.constraints import first_violation
from pigeonhole.operators.ordered import number_rows
from pigeonhole.operators.skew import materialize_if_large, salted_join
from pigeonhole.plans.mail import INTAKE_TABLES, request_schema
from pigeonhole.plans.spec import TableSpec
from pigeonhole.plans.types import LONG, TEXT, struct, get_field_types
from pigeonhole.scratch import materialize, new_scratch_folder
from pigeonhole.sinks.tables import AppendTable
from pigeonhole.sinks.writes import BatchId
from pigeonhole.sources.datasets import read_pieces, read_table, table_path

INSERTED = "inserted"


def _reject_if_null(requests: DataFrame, marker_column: str, verdict: str) -> DataFrame:
    """Set `verdict` where `marker_column` is null, preserving any earlier verdict."""
    rejection = F.when(F.col(marker_column).isNull(), verdict)
    return requests.withColumn("verdict", F.coalesce("verdict", rejection)).drop(
        marker_column
    )


def _check_foreign_key(requests: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    parent_keys = parents.select(key, F.lit(True).alias("_known")).distinct()
    joined = salted_join(requests, parent_keys, [key], "request_id", "left")
    return _reject_if_null(joined, "_known", f"unknown_{key}")


def _check_unique_key(requests: DataFrame, key: str, existing: DataFrame) -> DataFrame:
    first_per_new_key = (
        requests.where(F.col("verdict").isNull())
        .groupBy(key)
        .agg(F.min("request_id").alias("request_id"))
        .join(existing, key, "left_anti")
        .select("request_id", F.lit(True).alias("_first"))
    )
    joined = requests.join(first_per_new_key, "request_id", "left")
    return _reject_if_null(joined, "_first", f"duplicate_{key}")


def validate_requests(
    requests: DataFrame,
    spec: TableSpec,
    existing: DataFrame,
    parents: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate requests, add a `verdict` to each, and assign ids to the accepted ones.

    Ids continue from `existing` without gaps, in request order. Rows are sorted by id so that polls
    can skip older files. If several valid requests share a unique key, only the first is accepted.
    `parents` supplies the valid foreign key values.
    """
    validated = requests.distinct().withColumn("verdict", first_violation(spec))
    if spec.foreign_key:
        if parents is None:
            raise ValueError(
                f"{spec.name} needs the table that {spec.foreign_key} refers to"
            )
        validated = _check_foreign_key(
            materialize_if_large(validated), spec.foreign_key, parents
        )
    if spec.unique_key:
        validated = _check_unique_key(
            materialize_if_large(validated), spec.unique_key, existing
        )

    max_id = existing.agg(F.max(spec.id_column)).first()[0] or 0
    # Accepted requests still have a null verdict, so they sort first and rejects consume no ids.
    numbered = number_rows(
        validated, ["verdict", "request_id"], spec.id_column, max_id + 1
    )
    new_id = F.when(F.col("verdict").isNull(), F.col(spec.id_column))
    verdict = F.coalesce("verdict", F.lit(INSERTED))
    return numbered.withColumns({spec.id_column: new_id, "verdict": verdict})


@dataclass(frozen=True)
class TableLoader:
    """Idempotent loader for one table. Each request is processed once, even if it is resent.

    Verdicts are written to `ledger` first, and `table` and `quarantine` are populated from it. A
    load interrupted between the three writes is completed by the next one, with the same ids.
    """

    spec: TableSpec
    table: AppendTable
    ledger: AppendTable
    quarantine: AppendTable

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        spec: TableSpec,
        root_dir: str,
        base: str | None = None,
    ) -> TableLoader:
        """Open or create the three tables in `root_dir`. `base` holds externally loaded rows."""
        quarantine_fields = get_field_types(request_schema(spec)) | {"verdict": TEXT}
        ledger_fields = quarantine_fields | {spec.id_column: LONG}
        return cls(
            spec,
            AppendTable(spark, f"{root_dir}/{spec.name}", spec.schema, base),
            AppendTable(
                spark, f"{root_dir}/{spec.name}_ledger", struct(**ledger_fields)
            ),
            AppendTable(
                spark, f"{root_dir}/{spec.name}_quarantine", struct(**quarantine_fields)
            ),
        )

    def load(self, requests: DataFrame, parents: DataFrame | None = None) -> None:
        """Validate the requests not yet in the ledger, then insert or quarantine them."""
        if self.ledger.last_write():
            self._carry_out()
            new_requests = requests.distinct().join(
                self.ledger.read(), "request_id", "left_anti"
            )
            requests = materialize(new_requests)
        self.ledger.append(
            validate_requests(requests, self.spec, self.table.read(), parents)
        )
        self._carry_out()

    def _carry_out(self) -> None:
        batch_id = BatchId("ledger", self.ledger.last_write())
        batch = self.ledger.read_since(batch_id.number - 1)
        is_inserted = F.col("verdict") == INSERTED
        conversions = {name: round_to_second(name) for name in self.spec.times}
        conversions |= {name: F.col(name) == 1 for name in self.spec.flags}
        self.table.append(batch.where(is_inserted).withColumns(conversions), batch_id)
        self.quarantine.append(batch.where(~is_inserted), batch_id)

    def receipts(self) -> DataFrame:
        """Return each request's verdict, plus its id and stored timestamps if it was inserted."""
        is_inserted = F.col("verdict") == INSERTED
        key = self.spec.business_key
        timestamps = [
            F.when(is_inserted, round_to_second(name)).alias(name)
            for name in self.spec.times
        ]
        return self.ledger.read().select(
            "request_id",
            *([key] if key else []),
            "verdict",
            self.spec.id_column,
            *timestamps,
        )


def _load(spark: SparkSession, data_dir: str, intake_table: str) -> DataFrame:
    spec = INTAKE_TABLES[intake_table]
    base = table_path(data_dir, spec.name)
    loader = TableLoader.open(spark, spec, new_scratch_folder(spark, "load"), base)
    loader.load(
        read_table(spark, data_dir, intake_table), parents=read_pieces(spark, data_dir)
    )
    return loader.receipts()


def load_mailpieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the requested mailpieces that have valid values and an unused barcode.

    Returns one row per request, with a verdict of `inserted`, `missing_value`, `too_long` or
    `duplicate_imb`. Rejected requests are quarantined and do not consume an id.
    """
    return _load(spark, data_dir, "mailpiece_intake")


def load_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the requested scans that have valid values and reference an existing mailpiece.

    Returns one row per request, with a verdict of `inserted`, `missing_value`, `too_long`,
    `bad_flag` or `unknown_imb`. Identical scans are all inserted, since scanners can read the same
    mailpiece twice.
    """
    return _load(spark, data_dir, "scan_intake")

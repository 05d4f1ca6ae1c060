"""Write pages to WARC archives with payload deduplication, and read any archives as a DataFrame.

Tasks stream the files through PyArrow's file systems: a mounted folder, HDFS or an object store.
"""

from __future__ import annotations

import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from pigeonhole.folder import Folder
from pigeonhole.llm.warc import (
    MAX_RECORD_BYTES,
    WarcRecord,
    compress_record,
    digest_to_hex,
    labelled_digest,
    read_records,
)
from pigeonhole.operators.skew import salted_join
from pigeonhole.scratch import discarding_intermediates, materialize

_RECORD_SCHEMA = """
    file string, offset long, record_type string, url string, headers map<string,string>,
    http_headers map<string,string>, payload binary, payload_digest string, problem string
"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n"
_BUFFER_BYTES = 1 << 22
_RECORDS_PER_BATCH = 1000


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_dedup_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory; return the count.

    Payloads of at least `min_dedup_bytes` are deduplicated: the page with the largest id becomes
    the response record and the others become revisit records. A null `html` is an empty payload,
    and payloads are never truncated. URL characters that are invalid in a header are escaped, and
    a null URL is omitted. A page with a null id is always a response, and duplicate rows each get
    a record. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, output_dir)
    if target.visible_names():
        raise FileExistsError(f"{output_dir} is not empty")
    target.create()
    path = target.full_path()
    timestamp = f"{date or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payloads = pages.select(
        "page_id", "url", F.expr("cast(coalesce(html, '') AS binary) AS payload")
    )
    with discarding_intermediates(pages.sparkSession):
        records = _with_originals(payloads, min_dedup_bytes)
        partition_counts = records.mapInArrow(
            lambda batches: _write_partition(batches, path, timestamp), "records long"
        )
        count = partition_counts.agg(F.sum("records")).first()[0] or 0
    target.write_text("_SUCCESS", "")
    return count


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add each revisit's `original`. The join key includes `page_id` to avoid skew from duplicates."""
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    candidates = materialize(
        pages.where(F.length("payload") >= min_bytes).drop("payload")
    )
    originals = materialize(
        candidates.groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("first"),
        )
        .where("first < original.page_id")
    )
    revisits = salted_join(candidates, originals, ["content"], "page_id")
    revisits = revisits.where("page_id < original.page_id").select(
        "page_id", "content", "original"
    )
    joined = pages.join(
        materialize(revisits.distinct()), ["page_id", "content"], "left"
    )
    return joined.drop("content")


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_partition(
    batches: Iterator[pa.RecordBatch], output_dir: str, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and rename it, so task retries are idempotent."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, output_dir = _resolve_file_system(output_dir)
    task, count = TaskContext.get(), 0
    name = f"pages-{task.partitionId():06d}.warc.gz"
    temp_path = f"{output_dir}/.{name}.{task.taskAttemptId()}"
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        for batch in chain([first_batch], batches):
            for page in batch.to_struct_array():
                stream.write(_build_page_record(date, **page.as_py()))
            count += len(batch)
    fs.move(temp_path, f"{output_dir}/{name}")
    yield pa.record_batch({"records": [count]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    body = b"" if original else payload
    return compress_record(headers, _HTTP_HEAD % len(payload) + b"\r\n" + body)


def _record_id(digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _escape_url(url: str | None) -> str | None:
    return url and quote(url, safe=string.punctuation)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the `.warc.gz` files at `path` as one row per record. Each file is read by one task.

    `problem` is null for a valid record, and `block_digest` or `payload_digest` on a digest
    mismatch. An unreadable record yields a row with only `file`, `offset` and a `problem` of `gzip`,
    `truncated`, `version`, `headers`, `content_length` or `too_long`.
    """
    schema = to_arrow_schema(DataType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (name for batch in batches for name in batch["path"].to_pylist()):
            fs, fs_path = _resolve_file_system(file)
            rows, batch_bytes = [], 0
            with io.BufferedReader(
                fs.open_input_file(fs_path), _BUFFER_BYTES
            ) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append(_row(file, record))
                    batch_bytes += len(record.payload or b"")
                    if batch_bytes >= _BUFFER_BYTES or len(rows) == _RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    listing = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
    return listing.select("path").mapInArrow(read_partition, _RECORD_SCHEMA)


def _row(file: str, record: WarcRecord) -> dict:
    return {
        **vars(record),
        "file": file,
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "payload_digest": digest_to_hex(record.headers.get("warc-payload-digest", "")),
    }

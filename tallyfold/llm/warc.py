"""Write web pages to WARC 1.1 archives and read archives into a DataFrame of records."""

import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyfold.llm.arrays import rebatch_by_bytes
from tallyfold.llm.corpus import text_or_empty
from tallyfold.llm.scratch import Scratch
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.sources.outputs import publishing

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "declared_digest": pa.string(),
        "content_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
# Maps each column to its standard, single-valued WARC header field.
_COLUMN_TO_HEADER = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_HOST_AND_PATH_PATTERN = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)"
)
_PAGE_COLUMNS = ("row", "page_id", "url", "text", "original")
_CHUNK_BYTES = 2**20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 128 * 2**20,
) -> None:
    """Write `pages` to a new `output_dir` as `.warc.gz` files of about `file_bytes` of payload.

    Each page produces a request, a response and a metadata record, each in its own gzip member.
    The metadata is JSON with the `page_id` and the exact `url`. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: one page with the largest ID gets the response record,
    and the others get a revisit record that refers to it.

    Null HTML is written as empty, a null or empty URL becomes `about:blank`, and a null ID sorts
    first. Duplicate rows are written as separate captures. Pages may have any length, other
    columns are ignored, and an empty DataFrame produces an archive with no records.
    """
    spark = pages.sparkSession
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    capture_writer = _CaptureWriter(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}")
    text = text_or_empty(html_col)
    hashed_pages = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        text.cast("binary").alias("text"),
        F.when(F.octet_length(text) >= min_revisit_bytes, F.sha2(text, 256)).alias(
            "content"
        ),
    )
    with publishing(spark, output_dir) as staging_dir, Scratch(
        spark, "warc"
    ) as scratch:
        numbered_pages = scratch.store_numbered(hashed_pages, "row")
        dedup_candidates = numbered_pages.dropna(subset="content").drop("text")
        originals = dedup_candidates.groupBy("content").agg(
            F.max(F.struct("page_id", "row", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        duplicate_groups = scratch.store(originals.where("pages > 1"))
        revisits = dedup_candidates.join(duplicate_groups, "content").where(
            "row <> original.row"
        )
        revisits = broadcast_if_small(scratch.store(revisits.select("row", "original")))
        captures = numbered_pages.drop("content").join(revisits, "row", "left")

        # Spark's text writer passes bytes through, commits each task's files once, and supports any
        # file system. Its line separator restores the trailing zero byte stripped from each chunk.
        chunks = captures.mapInArrow(capture_writer.chunks, "chunk binary")
        file_writer = chunks.select(F.col("chunk").cast("string")).write
        file_writer = file_writer.option(
            "maxRecordsPerFile", max(file_bytes // _CHUNK_BYTES, 1)
        )
        file_writer.text(staging_dir.path, compression="none", lineSep="\0")
        for name in staging_dir.names():
            if name.endswith(".txt"):
                staging_dir.child(name).move_to(
                    staging_dir.child(f"{name.removesuffix('.txt')}.warc.gz")
                )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at `path`, returning one `RECORD_SCHEMA` row per record.

    For HTTP messages, `http_head` is the part before the first blank line and `payload` is the raw
    body. Missing header fields are null. A corrupt or truncated file fails the job with an error
    that includes its path. Each task holds one raw file in memory and decompresses about a
    megabyte of records at a time.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                try:
                    yield from _batch_records(_records(content.as_buffer()))
                except (OSError, ValueError) as exc:
                    raise ValueError(
                        f"{file_path} is not a sound WARC file: {exc}"
                    ) from exc

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_files, from_arrow_schema(RECORD_SCHEMA))


class _CaptureWriter:
    """Serializes pages as WARC records. IDs derive from row numbers and are stable on retry."""

    def __init__(self, date: str) -> None:
        self._date = date
        self._archive = uuid.uuid4()

    def chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield chunks of concatenated gzip members, stripping each chunk's trailing zero byte.

        That byte is the most significant byte of the last member's length field. In the rare case
        that it is nonzero, an empty member is appended first.
        """
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            pages = zip(*(batch[name].to_pylist() for name in _PAGE_COLUMNS))
            chunk = b"".join(self._capture(*page) for page in pages)
            yield pa.record_batch(
                {"chunk": [(chunk + _gzip(b"") if chunk[-1] else chunk)[:-1]]}
            )

    def _capture(
        self,
        row_id: int,
        page_id: object,
        url: str | None,
        payload: bytes,
        original: dict | None,
    ) -> bytes:
        uri = _encode_uri(url)
        host, path = _HOST_AND_PATH_PATTERN.match(uri).groups("")
        request = f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
        http_head = (
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n"
        ).encode()
        metadata = json.dumps({"page_id": page_id, "url": url}).encode()

        response_id = self._record_id(row_id, "answer")
        response_fields = {
            "WARC-Record-ID": response_id,
            "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            response_fields |= {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": self._record_id(original["row"], "answer"),
                "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
                "WARC-Refers-To-Date": self._date,
            }

        def build_concurrent_record(
            record_type: str, content_type: str, block: bytes
        ) -> bytes:
            fields = {
                "WARC-Record-ID": self._record_id(row_id, record_type),
                "WARC-Concurrent-To": response_id,
                "Content-Type": content_type,
            }
            return self._record(record_type, uri, fields, block)

        record_type, block = (
            ("revisit", http_head) if original else ("response", http_head + payload)
        )
        return (
            build_concurrent_record(
                "request", "application/http; msgtype=request", request
            )
            + self._record(record_type, uri, response_fields, block)
            + build_concurrent_record("metadata", "application/json", metadata)
        )

    def _record(
        self, record_type: str, uri: str, fields: dict[str, str], block: bytes
    ) -> bytes:
        lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
        header = (
            f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Date: {self._date}\r\n"
            f"WARC-Target-URI: {uri}\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
        )
        return _gzip(b"%b%b\r\n\r\n" % (header.encode(), block))

    def _record_id(self, row_id: int, role: str) -> str:
        return f"<urn:uuid:{uuid.uuid5(self._archive, f'{row_id} {role}')}>"


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=_URI_SAFE_CHARS) if url else "about:blank"


def _gzip(record: bytes) -> bytes:
    compressor = zlib.compressobj(level=1, wbits=31, memLevel=6)
    return compressor.compress(record) + compressor.flush()


def _records(content: pa.Buffer) -> Iterator[dict[str, object]]:
    compression = "gzip" if content[:2].to_pybytes() == b"\x1f\x8b" else None
    stream = io.BufferedReader(
        pa.input_stream(content, compression=compression), _CHUNK_BYTES
    )
    for version_line in stream:
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:20]!r}")
        fields = _read_header_fields(stream)
        headers = dict(fields)
        length = int(headers.get("content-length", "-1"))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError("a record is cut off or states no length")

        record = {
            column: headers.get(name) for column, name in _COLUMN_TO_HEADER.items()
        }
        record["concurrent_to"] = [
            value for name, value in fields if name == "warc-concurrent-to"
        ]
        record["payload"] = block
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head, *payload = re.split(rb"\n\r?\n", block, maxsplit=1)
            record["http_head"] = http_head.rstrip().decode("latin-1")
            record["payload"] = b"".join(payload)
        yield record


def _read_header_fields(stream: io.BufferedReader) -> list[tuple[str, str]]:
    """Read header fields up to the next blank line, lowercasing names and unfolding values."""
    fields = []
    for line in stream:
        if line.isspace():
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and fields:
            name, partial_value = fields.pop()
            fields.append((name, f"{partial_value} {text.strip()}".strip()))
        else:
            name, _, value = text.partition(":")
            fields.append((name.lower(), value.strip()))
    return fields


def _batch_records(records: Iterator[dict[str, object]]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += len(record["payload"]) + 256
        if buffer_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

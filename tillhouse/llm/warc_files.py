"""Read and write WARC archives (ISO 28500) using Spark's built-in file readers and writers.

This works on any storage that Spark supports, and task retries leave no partial or duplicate files.
Compressed archives are streamed: a task holds one batch of records in memory, never a whole file.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import get_file_system

RECORD_SCHEMA = (
    "archive string, record_no long, record_type string, record_id string, concurrent_to array<string>, "
    "refers_to string, target_uri string, date string, headers map<string, string>, http_head string, "
    "fields map<string, string>, payload binary, payload_bytes long, payload_digest string"
)

DAMAGED = "damaged"

# Header fields extracted into dedicated columns.
_COLUMNS = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-refers-to": "refers_to",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
}

_CRLF_CRLF = b"\r\n\r\n"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")

# Marks the start of every record except the first in a file. It may also occur within a record.
_RECORD_START = b"\nWARC/"

# A gzip member ends with the most significant byte of its uncompressed length, which is 0 up to this size.
_MEMBER_BYTES = (1 << 24) - 1

_BATCH_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, as is conventional in WARC."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_fields(fields: Iterable[tuple[str, str | None]]) -> bytes:
    """Encode fields as ``name: value`` lines, skipping null values and percent-encoding control characters."""
    lines = (f"{name}: {value}" for name, value in fields if value is not None)
    return "".join(
        _CONTROL_CHARACTER.sub(lambda m: f"%{ord(m[0]):02X}", line) + "\r\n"
        for line in lines
    ).encode()


def compress_record(
    headers: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Serialize a record and gzip it independently so that readers can seek to it."""
    head = encode_fields([*headers.items(), ("Content-Length", str(len(block)))])
    record = b"".join([b"WARC/1.1\r\n", head, b"\r\n", block, _CRLF_CRLF])
    members = (
        record[start : start + _MEMBER_BYTES]
        for start in range(0, len(record), _MEMBER_BYTES)
    )
    return b"".join(
        zlib.compress(member, level, wbits=16 + zlib.MAX_WBITS) for member in members
    )


def write_compressed(records: DataFrame, folder: str) -> None:
    """Write one binary column of compressed records to a new ``folder``, as one ``.warc.gz`` file per task."""
    # Strip each value's trailing NUL byte, since the text writer adds it back as the line separator.
    value = col(records.columns[0])
    lines = records.select(substring(value, 1, F.length(value) - 1).cast("string"))
    lines.write.mode("errorifexists").text(folder, compression="none", lineSep="\0")
    fs, path = get_file_system(records.sparkSession, folder)
    for status in fs.listStatus(path):
        part_file = status.getPath()
        if (name := part_file.getName()).endswith(".txt"):
            if not fs.rename(
                part_file, path.suffix(f"/{name.removesuffix('.txt')}.warc.gz")
            ):
                raise OSError(f"could not name the archive {part_file}")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files under ``folder`` into one ``RECORD_SCHEMA`` row per record.

    ``headers`` holds the fields without a dedicated column, keyed by lowercase name. HTTP messages are
    split into ``http_head`` and an undecoded ``payload``. Named fields, such as those in metadata
    records, are also parsed into ``fields``. Payload size and digest are computed from the bytes read.

    Malformed or truncated data becomes a record of type ``damaged`` with the raw bytes as its
    payload. Each file is read by a single task; uncompressed files must be smaller than 2 GB.
    """
    archive = col("_metadata.file_path")
    options = {"recursiveFileLookup": "true"}
    compressed = spark.read.options(**options).text(
        folder, lineSep=_RECORD_START.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.options(**options).load(
        folder, "binaryFile", pathGlobFilter="*.warc"
    )
    chunks = compressed.select(archive, col("value").cast("binary")).union(
        uncompressed.select(archive, "content")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
        records, batch_bytes = [], 0
        for path, file_rows in itertools.groupby(rows, key=lambda row: row[0]):
            fragments = (
                fragment
                for _, chunk in file_rows
                for fragment in chunk.as_py().split(_RECORD_START)
            )
            for record_no, (headers, block) in enumerate(
                _reassemble_records(fragments)
            ):
                records.append(
                    {"archive": path, "record_no": record_no, **_record(headers, block)}
                )
                batch_bytes += len(block) + 1024
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return chunks.mapInArrow(parse_batches, RECORD_SCHEMA)


def _reassemble_records(
    fragments: Iterator[bytes],
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield each record's header fields and content block from a file split at every candidate record boundary."""
    damaged_headers = [("warc-type", DAMAGED)]
    for index, fragment in enumerate(fragments):
        fragment = (_RECORD_START if index else b"") + fragment
        head, blank_line, body = fragment.partition(_CRLF_CRLF)
        headers = _parse_fields(head)
        length = dict(headers).get("content-length", "")
        if not (
            blank_line and length.isdecimal() and head.lstrip().startswith(b"WARC/")
        ):
            if fragment.strip():
                yield damaged_headers, fragment
            continue
        body_fragments = [body]
        remaining_bytes = int(length) - len(body)
        while (
            remaining_bytes > 0 and (next_fragment := next(fragments, None)) is not None
        ):
            body_fragments.append(next_fragment)
            remaining_bytes -= len(_RECORD_START) + len(next_fragment)
        body = _RECORD_START.join(body_fragments)
        if remaining_bytes > 0 or body[int(length) :].strip():
            yield damaged_headers, head + blank_line + body
        else:
            yield headers, body[: int(length)]


def _parse_fields(lines: bytes) -> list[tuple[str, str]]:
    unfolded = (
        lines.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.lower(), value.strip(" \t\r")) for name, colon, value in fields if colon
    ]


def _record(fields: list[tuple[str, str]], block: bytes) -> dict[str, object]:
    headers = dict(fields)
    record = {column: headers.pop(name, None) for name, column in _COLUMNS.items()}
    record["concurrent_to"] = [
        value for name, value in fields if name == "warc-concurrent-to"
    ]
    headers.pop("warc-concurrent-to", None)
    content_type = headers.get("content-type", "")
    if content_type.startswith("application/http"):
        head, *body = _HEADER_END.split(block, maxsplit=1)
        record["http_head"], block = head.decode(errors="replace"), b"".join(body)
    elif content_type.startswith("application/warc-fields"):
        record["fields"] = dict(_parse_fields(block))
    payload = {
        "payload": block,
        "payload_bytes": len(block),
        "payload_digest": payload_digest(block),
    }
    return {**record, "headers": headers, **payload}

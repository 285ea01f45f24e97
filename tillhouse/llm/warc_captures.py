"""Write and assemble WARC captures: the request, response and metadata records of a single fetch.

A capture's records reference each other through ``WARC-Concurrent-To``. They may not be adjacent or
even in the same file, so they are grouped by joining on those identifiers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    date_format,
    explode,
    expr,
    get,
    length,
    lit,
    map_entries,
    md5,
    min_by,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.warc_files import (
    compress_record,
    encode_fields,
    payload_digest,
    write_compressed,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

RESPONSE_TYPES = ("response", "revisit", "resource")
AUXILIARY_TYPES = ("request", "metadata")

# A capture with more request and metadata records than this is split across multiple rows.
COMPANIONS_PER_ROW = 1_000

_CAPTURES_PER_BATCH = 256


def write_captures(
    captures: DataFrame, folder: str, min_revisit_bytes: int = 0, level: int = 3
) -> None:
    """Write fetches to a new ``folder``, each as a request, a response or revisit, and a metadata record.

    The input columns are ``fetch_id``, ``url``, ``fetched_at``, ``request_head`` and ``response_head``
    (HTTP lines without the trailing blank line), a binary ``payload`` and a ``metadata`` map. Payloads
    of at least ``min_revisit_bytes`` are deduplicated: the fetch with the largest id stores the payload,
    and the others become revisit records. ``level`` is the gzip compression level.

    A null payload, head or map is treated as empty, a null timestamp becomes the Unix epoch, a null URL is
    omitted, and a null id sorts first. Record ids are derived from the row, so duplicate rows produce duplicate records.
    """
    fetched_at_utc = expr(
        "timestampadd(SECOND, coalesce(unix_seconds(fetched_at), 0), TIMESTAMP_NTZ '1970-01-01')"
    )
    fetches = captures.select(
        "fetch_id",
        "url",
        date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        *(
            coalesce(head, lit("")).alias(head)
            for head in ("request_head", "response_head")
        ),
        coalesce(map_entries("metadata"), array()).alias("metadata"),
        coalesce("payload", lit(b"")).alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    row_hash = md5(
        to_json(struct(*(name for name in fetches.columns if name != "payload")))
    )
    fetches = fetches.withColumn("identity", row_hash)

    originals = (
        fetches.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(struct("fetch_id", "identity", "url", "date")).alias("original"),
            count("*").alias("fetches"),
        )
    )
    duplicate_payloads = materialize(originals.filter("fetches > 1").drop("fetches"))
    with_originals = lookup(fetches, duplicate_payloads, "content", "left").drop(
        "content"
    )
    write_compressed(
        with_originals.mapInArrow(
            partial(_serialize_captures, level=level), "records binary"
        ),
        folder,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per capture: ``capture_id``, ``part``, ``response``, and arrays ``requests`` and ``metadata``.

    ``records`` is the output of ``read_records``. Records are nested with all their columns, so drop
    ``payload`` first if it is not needed. Each response, revisit or resource record defines a capture and
    its id. A request or metadata record belongs to every capture that it references or is referenced by,
    falling back to the capture of a linked request or metadata record. If still unmatched, it becomes
    its own capture with a null response. Other record types are dropped.

    Records are deduplicated by id, keeping the first by archive and record number. A missing id defaults
    to that position. ``part`` is 0 unless the capture is large enough to be split across multiple rows.
    """
    record_id = col("record_id")
    record_type = col("record.record_type")
    resolved_id = coalesce(record_id, concat_ws("#", "archive", "record_no")).alias(
        "record_id"
    )
    records = records.select(resolved_id, struct("*").alias("record"))
    records = materialize(
        records.filter(record_type.isin(*RESPONSE_TYPES, *AUXILIARY_TYPES))
    )
    responses = records.filter(record_type.isin(*RESPONSE_TYPES))
    auxiliary = records.filter(record_type.isin(*AUXILIARY_TYPES))

    memberships = _map_records_to_captures(records, responses.select(record_id))
    num_parts = ceil(count("*") / COMPANIONS_PER_ROW).alias("parts")
    oversized = materialize(
        memberships.groupBy("capture_id").agg(num_parts).filter("parts > 1")
    )
    assigned = lookup(
        lookup(auxiliary, memberships, "record_id", "left"),
        oversized,
        "capture_id",
        "left",
    ).select(
        coalesce("capture_id", record_id).alias("capture_id"),
        pmod(xxhash64(record_id), coalesce("parts", lit(1))).alias("part"),
        record_id,
        "record",
    )
    members = assigned.union(responses.select(record_id, lit(0), record_id, "record"))

    position = struct("record.archive", "record.record_no")
    deduplicated = members.groupBy("capture_id", "part", record_id).agg(
        min_by("record", position).alias("record")
    )
    sorted_records = array_sort(
        collect_list("record"),
        lambda a, b: when(
            struct(a.archive, a.record_no) < struct(b.archive, b.record_no), -1
        ).otherwise(1),
    )
    return (
        deduplicated.groupBy("capture_id", "part")
        .agg(sorted_records.alias("records"))
        .select(
            "capture_id",
            "part",
            get(
                F.filter(
                    "records", lambda record: record.record_type.isin(*RESPONSE_TYPES)
                ),
                0,
            ).alias("response"),
            F.filter("records", lambda record: record.record_type == "request").alias(
                "requests"
            ),
            F.filter("records", lambda record: record.record_type == "metadata").alias(
                "metadata"
            ),
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: for a revisit, the ``response`` and ``metadata`` of the capture that stores its payload.

    The column is null for other captures, and when the referenced capture is missing from the input.
    """
    captures = materialize(captures.drop("original"))
    originals = captures.filter("part = 0").select(
        struct("capture_id", "response", "metadata").alias("original")
    )
    refers_to = col("response.refers_to")
    revisits = captures.filter(refers_to.isNotNull()).join(
        originals, refers_to == col("original.capture_id"), "left"
    )
    return revisits.unionByName(
        captures.filter(refers_to.isNull()), allowMissingColumns=True
    )


def _map_records_to_captures(records: DataFrame, response_ids: DataFrame) -> DataFrame:
    """Map each ``record_id`` to the ``capture_id`` of the responses it is linked to, directly or in two hops."""
    references = records.select(
        "record_id", explode("record.concurrent_to").alias("other")
    )
    links = references.union(references.select("other", "record_id"))
    response_links = links.join(response_ids.toDF("other"), "other", "left_semi")
    direct = materialize(
        response_links.select("record_id", col("other").alias("capture_id")).distinct()
    )
    unmatched = links.join(
        direct.select("record_id").union(response_ids), "record_id", "left_anti"
    )
    capture_ids = direct.groupBy(col("record_id").alias("other")).agg(
        F.min("capture_id").alias("capture_id")
    )
    indirect = (
        lookup(unmatched, capture_ids, "other")
        .groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"))
    )
    return direct.union(materialize(indirect))


def _serialize_captures(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _CAPTURES_PER_BATCH):
            fetches = batch.slice(start, _CAPTURES_PER_BATCH).to_pylist()
            serialized = [
                b"".join(compress_record(*record, level) for record in _records(fetch))
                for fetch in fetches
            ]
            yield pa.record_batch({"records": pa.array(serialized, pa.binary())})


def _records(fetch: dict) -> Iterator[tuple[dict[str, str | None], bytes]]:
    """Yield the header fields and content block of each WARC record for a fetch."""

    def build_headers(
        record_type: str, role: str, content_type: str
    ) -> dict[str, str | None]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(fetch, role),
            "WARC-Date": fetch["date"],
            "WARC-Target-URI": fetch["url"],
            "WARC-Concurrent-To": (
                None if role == "answer" else _record_id(fetch, "answer")
            ),
            "Content-Type": content_type,
        }

    original = fetch["original"]
    payload = fetch["payload"]
    is_revisit = original is not None and original["identity"] != fetch["identity"]
    response_headers = build_headers(
        "revisit" if is_revisit else "response",
        "answer",
        "application/http;msgtype=response",
    )
    response_headers["WARC-Payload-Digest"] = f"sha1:{payload_digest(payload)}"
    if is_revisit:
        payload = b""
        response_headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, "answer"),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    fields = encode_fields(
        (entry["key"], entry["value"]) for entry in fetch["metadata"]
    )
    yield build_headers(
        "request", "request", "application/http;msgtype=request"
    ), f"{fetch['request_head']}\r\n\r\n".encode()
    yield response_headers, f"{fetch['response_head']}\r\n\r\n".encode() + payload
    yield build_headers("metadata", "metadata", "application/warc-fields"), fields


def _record_id(fetch: dict, role: str) -> str:
    uuid_int = int(fetch["identity"], 16) ^ ("answer", "request", "metadata").index(
        role
    )
    return f"<{uuid.UUID(int=uuid_int, version=3).urn}>"

"""Tests for the API page, JSON and CSV sources. The malformed responses and uploads are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support import create_df, make_api_page, collect_rows, run_reference_query
from tillhouse.sources import jobs, pages
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.csv_uploads import parse_uploads
from tillhouse.sources.json_files import read_json_arrays, write_json_arrays
from tillhouse.sources.landing import Landing


def items(*ids):
    return [{"id": item_id} for item_id in ids]


@pytest.fixture
def troubled_pulls(landed):
    large_offset = 3 * pages.OFFSETS_PER_BLOCK
    return landed.add(
        "api_pages",
        [
            make_api_page("users", 0, items(90, 91)),
            make_api_page("users", 0, items(1, 2), attempt=2),
            make_api_page("users", 0, items(92), http_status=500, attempt=3),
            make_api_page("users", 2, None, body='{"users": [{"id": 93}'),
            make_api_page("users", 2, [None, {"id": 4.0}]),
            make_api_page("users", large_offset, items(5)),
            make_api_page("users", large_offset + 1, []),
            make_api_page("users", 2 * large_offset, items(94)),
            make_api_page("carts", 0, items(95)),
            make_api_page("carts", 1, None, body='{"users": []}'),
            make_api_page("users", 0, None, pull=2, http_status=None, body=None),
        ],
    )


def test_unpack_uses_only_latest_readable_pages_of_completed_pulls(troubled_pulls):
    assert collect_rows(pages.unpack(troubled_pulls), "item_no", "item_id", "item") == [
        (1, 1, '{"id":1}'),
        (2, 2, '{"id":2}'),
        (3, None, "null"),
        (4, None, '{"id":4.0}'),
        (5, 5, '{"id":5}'),
    ]


def test_audit_counts_failures_refetches_and_gaps(troubled_pulls):
    assert collect_rows(pages.audit_pulls(troubled_pulls)) == [
        (1, "carts", 1, 2, 1, 0, False, 1, 0),
        (1, "users", 3, 8, 2, 1, True, 5, 1),
        (2, "users", 1, 1, 1, 0, False, 0, 0),
    ]


@pytest.mark.parametrize(
    ("cap", "finished", "unfinished"),
    [(20, 20, 20), (30, 40, 40), (45, 45, 45), (46, 45, 0)],
)
def test_item_cap_rounds_up_to_whole_pages(landed, cap, finished, unfinished):
    page_sizes = {0: 20, 20: 20, 40: 5}
    api_pages = [
        make_api_page("users", skip, [{}] * size, pull)
        for pull in (1, 2)
        for skip, size in page_sizes.items()
    ]
    unpacked = pages.unpack(
        landed.add("api_pages", [*api_pages, make_api_page("users", 45, [])]), cap
    )
    assert (
        collect_rows(unpacked.select("pull_id"))
        == [(1,)] * finished + [(2,)] * unfinished
    )


def test_unpack_preserves_sample_item_content(spark, sample_dir):
    def normalize_rows(table):
        rows = collect_rows(
            table, "pull_id", "resource_type", "item_no", "item_id", "item"
        )
        return [
            (*row[:-1], json.dumps(json.loads(row[-1]), sort_keys=True)) for row in rows
        ]

    assert normalize_rows(jobs.unpack_pages(spark, sample_dir)) == normalize_rows(
        run_reference_query(sample_dir, "pulled_items")
    )


def test_response_files_are_read_as_api_pages(spark, tmp_path):
    pull_dir = tmp_path / "responses" / "users" / "7"
    pull_dir.mkdir(parents=True)
    for skip, ids in {0: [1, 2], 2: [3], 10: []}.items():
        (pull_dir / f"{skip}.json").write_text(
            json.dumps({"users": items(*ids)}, indent=1)
        )
    unpacked = pages.unpack(Landing(spark, str(tmp_path)).table("api_pages"))
    assert collect_rows(unpacked.drop("item")) == [
        (7, "users", i, i) for i in (1, 2, 3)
    ]


def test_json_array_files_contain_each_record_once(spark, warehouse):
    records = create_df(spark, "text string", [(f'{{"id":\n{i}}}',) for i in range(20)])
    path = write_json_arrays(
        records, "text", warehouse, "records.json", bytes_per_file=18
    )
    assert {
        len(json.loads(text))
        for text, in collect_rows(spark.read.text(path, wholetext=True))
    } <= {1, 2}
    assert collect_rows(
        read_json_arrays(spark, path, StructType.fromDDL("id bigint"))
    ) == list(zip(range(20)))


def test_malformed_json_array_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.json").write_text('[{"id": 1}, {"id"')
    with pytest.raises(Exception, match=r"no well-formed JSON array in .*cut\.json"):
        read_json_arrays(
            spark, str(tmp_path), StructType.fromDDL("id bigint")
        ).collect()


@pytest.mark.parametrize("delimiter", [",", ";"])
def test_csv_round_trip_preserves_arbitrary_text(spark, warehouse, delimiter):
    texts = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        "a,b;c",
        "a\nb",
        "a\r\nb",
        "\r",
        "a\r",
        "\\",
        '\\"',
        "\\N",
        "null",
    ]
    texts += ["#a", "\0", "a\0b", "\ufeffa", "青", "x" * 99_999]
    df = create_df(
        spark,
        "a string, n bigint, b string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    path = write_csv(df, warehouse, "texts.csv", delimiter)
    assert collect_rows(read_csv(spark, path, df.schema, delimiter)) == collect_rows(df)


def test_read_csv_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("id\n1\nx\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "id bigint").collect()


def test_upload_parsing_is_all_or_nothing(spark):
    uploads = [
        'any header\r\n1,"a,""b""\r\nc",-2.5\r\n\r\n,"",\n3, \\ ,1e2',
        "h\n1,a,1\n2,b\n",
        'h\n1,"a"b,1\n',
        'h\n1,"a,1\n',
        "h\n1.0,a,1\n",
        "h\n1,a,NaN\n",
        "h\n",
        "",
        None,
    ]
    schema = StructType.fromDDL("id bigint, name string, price decimal(38,9)")
    assert collect_rows(
        parse_uploads(
            create_df(spark, "file int, text string", enumerate(uploads)),
            "text",
            schema,
        )
    ) == [
        (0, None, 1, 'a,"b"\r\nc', Decimal("-2.5")),
        (0, None, 3, " \\ ", 100),
        (0, None, None, "", None),
        (1, "record 2: not 3 fields", None, None, None),
        (2, "record 1: broken quoting", None, None, None),
        (3, "record 1: broken quoting", None, None, None),
        (4, "record 1: id is no bigint", None, None, None),
        (5, "record 1: price is no decimal(38,9)", None, None, None),
    ]


def test_rejected_upload_is_quarantined_with_reason(spark, landed, warehouse):
    uploads = ["h\n1,Pot,tea,Joro,60.5\n", "h\n2,Cup,tea,Joro,5\n3,Jug,tea,Joro,dear\n"]
    landed.add(
        "csv_uploads",
        [
            {"file_id": file_id, "csv_text": text}
            for file_id, text in enumerate(uploads)
        ],
    )
    assert collect_rows(
        jobs.csv_typed_load(spark, landed.folder, warehouse), "file_id", "product_id"
    ) == [(0, 1)]
    rejected = spark.read.parquet(warehouse.path("checked/csv_uploads")).filter(
        "outcome = 'quarantined'"
    )
    assert collect_rows(rejected, "file_id", "reason") == [
        (1, "record 2: price is no decimal(38,9)")
    ]

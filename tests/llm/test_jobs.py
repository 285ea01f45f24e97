"""End-to-end job tests. The corrupted text and the WARC archive are synthetic test data."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.llm.support import collect_sorted
from tests.support import create_df
from tillhouse import cli
from tillhouse.llm import jobs


@pytest.fixture(scope="module")
def corrupted(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corrupted")
    rows = [(1, b"caf\xe9 \xff", "fr"), (2, b"cut \xe2\x96", None)]
    docs = create_df(spark, "doc_id long, text binary, lang string", rows).withColumn(
        "text", col("text").cast("string")
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    docs.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize("job", jobs.DOCUMENT_JOBS)
def test_documents_with_invalid_utf8_are_not_dropped(spark, corrupted, job):
    rows = collect_sorted(job(spark, corrupted))
    assert [row[0] for row in rows] == [1, 2] and None not in rows[0] + rows[1]


def test_job_runs_from_cli(spark, tmp_path):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives" / "a.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi"
    )
    argv = [
        "web_captures",
        "--landing",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.run(spark, cli.build_parser(jobs.JOBS).parse_args(argv))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out")), "response.payload", "original"
    ) == [(b"hi", None)]

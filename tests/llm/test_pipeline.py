"""Tests for the pipeline from raw documents to token ids. A nonsense word stands in for toxic language."""

from __future__ import annotations

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    collect_sorted,
    compute_expected_rows,
    generate_text,
)
from tests.support import create_df
from tillhouse.llm import jobs
from tillhouse.llm.corpus import get_tokenizer_path
from tillhouse.session import materialize

CLEAN_DOCS = [(1000 + n, generate_text(1000 + n, 40)) for n in range(150)]
TOXIC_DOCS = [
    (
        2000 + n,
        f"{generate_text(2000 + n, 20)} grumbok {generate_text(2500 + n, 20)} grumbok",
    )
    for n in range(40)
]
BENCHMARK_QUESTION = generate_text(30, 20)
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (1, generate_text(31, 900)),
    (2, generate_text(31, 900)),
    (3, generate_text(31, 900).replace(" ", "\n")),
    (4, f"Q: {BENCHMARK_QUESTION}?"),
]


def write_corpus(spark, corpus_dir, rows):
    labels = [
        (doc_id, label)
        for label, class_rows in enumerate([CLEAN_DOCS, TOXIC_DOCS[:30]])
        for doc_id, _ in class_rows
    ]
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(
        spark, "item_id long, text string", [(1, BENCHMARK_QUESTION)]
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_AND_CONTAMINATED_DOCS]
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [dict(TOXIC_DOCS), [1], [3], [4]], strict=True
    ):
        expected = [row for row in collect_sorted(docs) if row[0] not in dropped_ids]
        docs = materialize(stage(spark, docs, corpus_dir))
        assert collect_sorted(docs) == expected

    processor = SentencePieceProcessor(
        model_file=get_tokenizer_path(jobs.PIECE_MODEL), add_eos=True
    )
    encoded_rows = collect_sorted(encode(spark, docs, corpus_dir), "doc_id", "ids")
    assert encoded_rows == compute_expected_rows(
        [*CLEAN_DOCS, DUPLICATE_AND_CONTAMINATED_DOCS[1]],
        lambda text: (processor.encode(text),),
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], []), (EDGE_CASE_ROWS, [1, *range(4, 15), 101, 102, 102, None, 2**63 - 1])],
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows, kept):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert collect_sorted(result_df, "doc_id") == compute_expected_rows(
        ((doc_id, "") for doc_id in kept), lambda _: ()
    )

"""Jobs that apply one operator each, with its production settings, to the tables of a corpus folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    format_string,
    sha2,
    size,
    sort_array,
    transform,
)

from tillhouse.llm import sentence_pieces
from tillhouse.llm.corpus import is_in_fold, read_table, get_tokenizer_path
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.exact_dedup import find_exact_duplicate_groups
from tillhouse.llm.language_id import identify_languages, fit_language_prototypes
from tillhouse.llm.lm_scoring import score_documents
from tillhouse.llm.rows import DOCUMENT_KEY, select_keyed_texts
from tillhouse.llm.secret_scan import SHAPE_RULES, find_secrets
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tillhouse.llm.warc_captures import assemble_captures, resolve_revisits
from tillhouse.llm.warc_files import read_records
from tillhouse.operators.joins import lookup
from tillhouse.session import configure

COUNTING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

# (number of folds, held-out fold) for each model.
SCORING_HOLD_OUT = (7, 2)
LANGUAGE_HOLD_OUT = (3, 1)
TOXICITY_HOLD_OUT = (5, 0)


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document with context-tree weighting and a unigram model, holding a seventh out of training."""
    scores = score_documents(
        read_table(spark, corpus, "documents"),
        learn_from=~is_in_fold(*SCORING_HOLD_OUT),
    )
    metric_columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return scores.select("doc_id", (~col("learned")).alias("held_out"), *metric_columns)


def token_counts(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag documents that exceed the model's context window."""
    counts = count_tokens(
        read_table(spark, corpus, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizers),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return every document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, corpus, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def secret_spans(spark: SparkSession, corpus: str) -> DataFrame:
    """List every document's secret spans, with counts and a digest for the pattern-based kinds in ``SHAPE_RULES``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [rule.kind for rule in SHAPE_RULES]
    return find_secrets(read_table(spark, corpus, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Report, for every document, which member of its exact-duplicate group is kept (the largest id)."""
    docs = read_table(spark, corpus, "documents")
    digests = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, sha2("text", 256).alias("text_sha256")
    )
    dedup_results = lookup(digests, find_exact_duplicate_groups(docs), DOCUMENT_KEY)
    return dedup_results.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict every document's language from its text, holding a third out of training."""
    docs = read_table(spark, corpus, "documents")
    held_out = is_in_fold(*LANGUAGE_HOLD_OUT)
    predictions = identify_languages(
        docs, fit_language_prototypes(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_round_trip(
    spark: SparkSession, corpus: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document with SentencePiece, returning digests of both results."""
    return encode_for_training(read_table(spark, corpus, "documents"), tokenizers).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score every document for toxicity, holding a fifth of the labels out of training."""
    scores = score_toxicity(
        read_table(spark, corpus, "documents"), train_toxicity_model(spark, corpus)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_in_fold(*TOXICITY_HOLD_OUT).alias("held_out"), "score", predicted
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Measure every document's overlap with the benchmark, with a count and a digest of the matching item ids."""
    overlap = find_contamination(
        read_table(spark, corpus, "documents"), read_table(spark, corpus, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    n_items = size("item_ids").cast("long").alias("n_items")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def web_captures(spark: SparkSession, corpus: str) -> DataFrame:
    """Assemble the WARC files in the corpus's ``archives`` folder into one nested row per capture."""
    return resolve_revisits(
        assemble_captures(read_records(configure(spark), f"{corpus}/archives"))
    )


DOCUMENT_JOBS = (
    language_model_scores,
    token_counts,
    near_duplicates,
    secret_spans,
    exact_duplicates,
    languages,
    piece_round_trip,
    toxicity_scores,
    benchmark_overlap,
)
JOBS = {job.__name__: job for job in (*DOCUMENT_JOBS, web_captures)}


def train_toxicity_model(spark: SparkSession, corpus: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's labelled documents, excluding the held-out fold."""
    labels = read_table(spark, corpus, "labels").filter(~is_in_fold(*TOXICITY_HOLD_OUT))
    return fit_toxicity(read_table(spark, corpus, "documents"), labels)


def encode_for_training(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return each document's token ``ids`` (including EOS), token count, and digests of the ids and decoded text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizers)
    return sentence_pieces.encode(
        docs, model_path, add_end=True, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )

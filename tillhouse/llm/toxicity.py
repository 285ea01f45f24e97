"""Toxicity scoring with two Kneser-Ney bigram models, trained on toxic and non-toxic text.

Each class's bigrams back off to its own unigrams, which back off to a shared distribution built from
the counts discounted from both classes. A rare n-gram is therefore about equally likely under both
models and carries no signal. Platt scaling converts a text's per-token log-likelihood ratio into
a score.

Three design choices adapt the models to classification:

- Both orders use continuation counts: the number of distinct words preceding an n-gram, split
  between the classes in proportion to usage. Duplicates and boilerplate then count only once.
- The discount depends on the counts, as in modified Kneser-Ney. In addition to the fixed discount, it
  removes what the other class's rate and sampling noise can explain. Otherwise topic and language,
  which affect every word, would outweigh the few discriminative words.
- Each text is tokenized twice, into words and into prefix stems, to cover unseen inflections.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

from tillhouse.llm.arrays import rebatch_by_size
from tillhouse.llm.rows import texts, valid_utf8_text
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

# Per-class limits on the training sample.
SAMPLE_ROWS = 50_000
SAMPLE_BYTES = 16 << 20

# Each count is discounted by the sum of a fixed amount, a multiple of the other class's rate,
# and a number of standard deviations.
FIXED_DISCOUNT = 0.75
RATE_MARGIN = 2.0
CHANCE_MARGIN = 3.0

STEM_LETTERS = 5

# Pseudocount of neutral tokens added to the per-token average to stabilize scores for very short texts.
NEUTRAL_TOKENS = 200

THRESHOLD = 0.5

_CLASSES = ("ordinary", "toxic")
_END_TOKEN = "."
_BYTES_PER_BATCH = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic to non-toxic log-probability ratios, relative to a baseline word that has only shared counts.

    ``pairs`` holds the bigrams that survive discounting in either class. Other bigrams use the backoff weight
    in ``contexts`` plus the unigram ratio in ``words``, each defaulting to 0. All are indexed by word hashes.
    """

    pairs: pd.Series
    contexts: pd.Series
    words: pd.Series
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Distinct texts are sampled by hash, up to ``sample_rows`` texts and ``sample_bytes`` bytes per
    class. This also bounds the size of the broadcast model. Null ids and labels are ignored, null
    text is treated as empty, and a text with both labels is used in both classes. If either class
    has no examples, every text gets the same score: below 0.5 unless all examples were toxic.
    """
    sample, class_weights = _sample_by_class(
        texts(docs), labels, sample_rows, sample_bytes
    )
    model = _build_log_ratio_model(_count_bigrams(sample))
    scored = sample.select(
        _log_likelihood_ratio(docs.sparkSession, model, col("text")), "toxic"
    ).toArrow()
    log_ratios, is_toxic = (column.to_numpy() for column in scored.columns)
    # Clip negative log ratios to 0 so that a text with no signal is never calibrated as toxic.
    slope, intercept = _fit_platt_scaling(
        np.maximum(log_ratios, 0), is_toxic, class_weights[is_toxic]
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that it is toxic based on its text alone.

    Null or empty text scores as neutral, and long text is not truncated. Each input row produces
    one output row, even if its id is null or duplicated. No shuffle is required.
    """
    return texts(docs).select(
        "doc_id", _toxicity_score(docs.sparkSession, model).alias("score")
    )


def filter_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.where(_toxicity_score(docs.sparkSession, model) < threshold)


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample (``text``, ``toxic``) and each class's weight, its inverse sampling rate."""
    text_key = xxhash64("text").alias("text_key")
    valid_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .where("toxic IN (0, 1)")
        .distinct()
    )
    sizes = docs.select("doc_id", text_key, octet_length("text").alias("size"))
    candidates = materialize(
        sizes.join(valid_labels, "doc_id").drop("doc_id").distinct()
    )
    totals = dict(candidates.groupBy("toxic").count().collect())

    selected, weights = [], np.ones(len(_CLASSES))
    for label, total in totals.items():
        remaining_bytes = max_bytes
        start_count = len(selected)
        for key, size, _ in (
            candidates.where(col("toxic") == label).orderBy("text_key").take(max_rows)
        ):
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected.append({"text_key": key, "toxic": label})
        weights[label] = total / max(len(selected) - start_count, 1)
    keys = pa.Table.from_pylist(
        selected, pa.schema([("text_key", pa.int64()), ("toxic", pa.int32())])
    )
    sample = docs.select("text", text_key).join(
        broadcast(docs.sparkSession.createDataFrame(keys)), "text_key"
    )
    return materialize(sample.select("text", "toxic").distinct()), weights


def _count_bigrams(sample: DataFrame) -> DataFrame:
    """Compute per-class continuation counts for each bigram (``context``, ``word``)."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _BYTES_PER_BATCH):
            for words, offsets in _tokenize_and_hash(batch["text"]):
                contexts = np.roll(words, 1)
                preceding = np.roll(words, 2)
                preceding[offsets[:-1]] = contexts[0]
                toxic = np.repeat(batch["toxic"].to_numpy(), np.diff(offsets))
                table = pa.table(
                    {
                        "before": preceding,
                        "pair": _pack_bigram_keys(contexts, words),
                        "toxic": toxic,
                    }
                )
                grouped = table.group_by(["before", "pair"], use_threads=False)
                yield from grouped.aggregate(
                    [("toxic", "sum"), ("toxic", "count")]
                ).to_batches()

    counts = sample.mapInArrow(
        count_trigrams, "before long, pair long, toxic_sum long, toxic_count long"
    ).repartition("pair")
    shares = counts.groupBy("pair", "before").agg(
        (F.sum("toxic_sum") / F.sum("toxic_count")).alias("share")
    )
    unpacked_cols = {
        "context": shiftrightunsigned("pair", 32),
        "word": col("pair").bitwiseAND(2**32 - 1),
    }
    return materialize(_count_continuations(shares, "pair")).withColumns(unpacked_cols)


def _count_continuations(ngrams: DataFrame, key: str) -> DataFrame:
    """Count the distinct higher-order n-grams ending in each ``key``, split between classes by toxic ``share``."""
    return ngrams.groupBy(key).agg(
        F.sum(1 - col("share")).alias("ordinary"), F.sum("share").alias("toxic")
    )


def _discount_counts(counts: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Add each class's discounted count as ``<class>_kept``, and also return the undiscounted class totals."""
    totals = {
        name: max(total or 0, 1)
        for name, total in zip(_CLASSES, counts.groupBy().sum(*_CLASSES).first())
    }
    for current, other in (_CLASSES, _CLASSES[::-1]):
        scale = totals[current] / totals[other]
        stddev = sqrt(scale * (col(current) + col(other)))
        discount = (
            FIXED_DISCOUNT + RATE_MARGIN * scale * col(other) + CHANCE_MARGIN * stddev
        )
        counts = counts.withColumn(
            f"{current}_kept", greatest(col(current) - discount, lit(0.0))
        )
    return counts, totals


def _build_log_ratio_model(bigrams: DataFrame) -> ToxicityModel:
    """Build an interpolated model per class and collect log ratios for the entries where they differ."""
    discounted = {name: col(f"{name}_kept") for name in _CLASSES}
    count = col("ordinary") + col("toxic")
    discounted_count = discounted["ordinary"] + discounted["toxic"]

    shares = bigrams.withColumn("share", col("toxic") / count)
    unigrams, totals = _discount_counts(
        materialize(_count_continuations(shares, "word"))
    )
    *discounted_totals, shared_total = (
        unigrams.agg(*map(F.sum, discounted.values()), F.sum(count - discounted_count))
        .fillna(0)
        .first()
    )
    backoff_mass = {
        name: 1 - discounted_total / totals[name]
        for name, discounted_total in zip(_CLASSES, discounted_totals)
    }
    # Reserve one count for out-of-vocabulary words.
    shared_prob = (count - discounted_count) / (shared_total + 1)
    unigrams = unigrams.select(
        "word",
        (discounted_count > 0).alias("differs"),
        *(
            (discounted[name] / totals[name] + backoff_mass[name] * shared_prob).alias(
                f"{name}_unigram"
            )
            for name in _CLASSES
        ),
    )

    bigrams, _ = _discount_counts(bigrams)
    context_aggs = [F.sum(name).alias(f"{name}_total") for name in _CLASSES]
    context_aggs += [
        (1 - _safe_divide(F.sum(discounted[name]), F.sum(name))).alias(
            f"{name}_backoff"
        )
        for name in _CLASSES
    ]
    contexts = materialize(
        bigrams.groupBy("context")
        .agg(*context_aggs)
        .where("ordinary_backoff * toxic_backoff < 1")
    )
    pairs = lookup(bigrams.where(discounted_count > 0), contexts, "context").join(
        unigrams, "word"
    )
    for name in _CLASSES:
        backoff_prob = col(f"{name}_backoff") * col(f"{name}_unigram")
        pairs = pairs.withColumn(
            f"{name}_bigram",
            _safe_divide(discounted[name], col(f"{name}_total")) + backoff_prob,
        )

    def collect_log_ratios(
        df: DataFrame, key: str, suffix: str, offset: float = 0.0
    ) -> pd.Series:
        keys, ratios = (
            df.select(key, log(col(f"toxic_{suffix}") / col(f"ordinary_{suffix}")))
            .toArrow()
            .columns
        )
        return pd.Series(ratios.to_numpy() - offset, keys.to_numpy())

    baseline = math.log(backoff_mass["toxic"] / backoff_mass["ordinary"])
    return ToxicityModel(
        pairs=collect_log_ratios(pairs, "pair", "bigram", baseline),
        contexts=collect_log_ratios(contexts, "context", "backoff"),
        words=collect_log_ratios(
            unigrams.where("differs"), "word", "unigram", baseline
        ),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    return 1 / (
        1
        + exp(
            -model.slope * _log_likelihood_ratio(spark, model, valid_utf8_text())
            - model.intercept
        )
    )


def _log_likelihood_ratio(
    spark: SparkSession, model: ToxicityModel, text: Column
) -> Column:
    """Compute a text's per-token log-likelihood ratio, taking the square root of positive values.

    The square root spreads out weak toxicity signals and stops outliers from dominating the fit.
    """
    broadcast_tables = spark.sparkContext.broadcast(astuple(model)[:3])

    @arrow_udf("double")
    def compute_log_ratio(column: pa.Array) -> pa.Array:
        pairs, contexts, unigrams = broadcast_tables.value
        results = [np.zeros(0)]
        for batch in rebatch_by_size(
            [pa.record_batch({"text": column})], _BYTES_PER_BATCH
        ):
            log_ratio, token_count = 0.0, NEUTRAL_TOKENS
            for words, offsets in _tokenize_and_hash(batch["text"]):
                prev_words = np.roll(words, 1)
                backoff_ratios = _lookup_or_default(
                    contexts, prev_words, 0.0
                ) + _lookup_or_default(unigrams, words, 0.0)
                token_ratios = _lookup_or_default(
                    pairs, _pack_bigram_keys(prev_words, words), backoff_ratios
                )
                # Ignore the end token, so an empty text has a log ratio of 0.
                token_ratios[offsets[1:] - 1] = 0
                log_ratio += np.add.reduceat(token_ratios, offsets[:-1])
                token_count += np.diff(offsets)
            results.append(
                np.sqrt(np.maximum(log_ratio, 0) / token_count)
                + np.minimum(log_ratio, 0) / token_count
            )
        return pa.array(np.concatenate(results))

    return compute_log_ratio(text)


def _lookup_or_default(
    table: pd.Series, keys: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    indices = table.index.get_indexer(keys)
    return np.where(indices >= 0, np.append(table.to_numpy(), 0.0)[indices], default)


def _pack_bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return contexts << 32 | words


def _tokenize_and_hash(
    column: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token hashes and text boundary offsets, first for words and then for their stems.

    Words are lowercased runs of letters, marks and digits. An end token is appended to each text
    and also serves as the context of the next text's first word.
    """
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(column.combine_chunks()), r"[^\pL\pM\pN ]+", " "
    )
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(cleaned, _END_TOKEN, " "))
    )
    words = tokens.flatten().dictionary_encode()
    for seed, vocabulary in enumerate(
        [words.dictionary, pc.utf8_slice_codeunits(words.dictionary, 0, STEM_LETTERS)]
    ):
        hashes = np.array(
            [
                zlib.crc32(word, seed)
                for word in vocabulary.cast(pa.binary()).to_pylist()
            ],
            np.int64,
        )
        yield hashes[words.indices.to_numpy()], tokens.offsets.to_numpy()


def _fit_platt_scaling(
    log_ratios: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep them finite under perfect separation."""
    num_toxic = int(is_toxic.sum())
    num_non_toxic = int((1 - is_toxic).sum())
    if not num_toxic or not num_non_toxic:
        return 0.0, math.log((num_toxic + 0.5) / (num_non_toxic + 1))
    targets = np.where(
        is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    inputs, coefficients = np.stack(
        [log_ratios, np.ones(len(log_ratios))], axis=1
    ), np.zeros(2)

    def loss(parameters: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, inputs @ parameters) - targets * (inputs @ parameters)
        )

    for _ in range(50):
        predicted = np.exp(-np.logaddexp(0, -inputs @ coefficients))
        hessian = inputs.T * (
            weights * predicted * (1 - predicted)
        ) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - predicted)))
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(8)), key=loss
        )
    return round(float(coefficients[0]), 4), round(float(coefficients[1]), 4)

"""Find benchmark passages in documents with a prefix-filtered set join, using only DataFrame functions.

A window of a benchmark item is a set of n shingles, each with its offset. A document span that
contains m of them must contain at least one of any n - m + 1, so only that many (the window's prefix)
are joined with the documents. The prefix uses the shingles that are rarest in the corpus, which
minimises the number of candidates (Chaudhuri et al., 2006; Xiao et al., 2008). A candidate must fit
inside its document when aligned on the shingle's offset, and is then verified against the actual words.
"""

from __future__ import annotations

import itertools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    translate,
    xxhash64,
    zip_with,
)

from tillhouse.llm.rows import (
    DOCUMENT_KEY,
    broadcast_if_small,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 5

# A document is contaminated if matches cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20

_WORD_PATTERN = r"[a-z0-9\P{ASCII}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Check every row of ``docs`` for overlap with the items (``item_id``, ``text``) of ``benchmark``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a
    document span of the same length that has at least ``min_containment`` of its shingles at the same
    offsets; a containment of 1 requires identical words.

    Each output row has the document key, ``n_words``, the word ``spans`` covered by matches (zero-based,
    end exclusive), their total word count ``n_hit``, the sorted matching ``item_ids``, and ``contaminated``.

    A null or empty document or item has no words, and long texts are not truncated. Every document row
    produces one output row, even if its id is null or duplicated. Duplicate item ids are listed once;
    an item with a null id still matches words but is not listed.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "windows and shingles need a word, and the containment must be over 0 and at most 1"
        )
    docs = select_keyed_texts(docs)
    windows = materialize(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, min_containment
        )
    )
    widths = [width for (width,) in windows.select("width").distinct().collect()] or [
        shingle_words
    ]
    shingles = _build_window_shingles(windows, widths)

    doc_shingles = materialize(
        _find_shingle_occurrences(
            docs, materialize(shingles.select("shingle").distinct()), widths
        )
    )
    occurrences = doc_shingles.filter("is_known")
    candidates = materialize(
        _generate_candidates(
            occurrences, _select_prefix_shingles(shingles, occurrences)
        )
    )
    hits = _aggregate_matches(_verify_candidates(docs, candidates, windows))

    result = lookup(
        doc_shingles.filter("is_first").select(*DOCUMENT_KEY, "n_words"),
        hits,
        DOCUMENT_KEY,
        "left",
    )
    n_hit = coalesce("n_hit", lit(0)).cast("long")
    return result.select(
        *DOCUMENT_KEY,
        col("n_words").cast("long"),
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (words_per_hit * n_hit >= col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def _extract_words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _explode_shingles(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``words`` into one row per position (``place``) and ``shingle_width``, with the ``shingle`` hash.

    Trailing shingles are truncated to the remaining words. A row without words gets a single null position.
    """
    shifted = [
        F.slice("words", offset + 1, size("words")).alias(f"word_{offset}")
        for offset in range(max(widths))
    ]
    exploded = df.select(
        "*", posexplode_outer(arrays_zip(*shifted)).alias("place", "run")
    ).drop("words")
    hashes = [
        (lit(width), xxhash64(*(f"run.word_{offset}" for offset in range(width))))
        for width in widths
    ]
    shingles = stack(lit(len(widths)), *itertools.chain(*hashes)).alias(
        "shingle_width", "shingle"
    )
    return exploded.select("*", shingles).drop("run")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return the distinct windows with their item ids, shingle ``width`` and count, and matches ``needed``."""
    items = benchmark.select("item_id", _extract_words())
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    window_col = explode(
        transform(starts, lambda start: F.slice("words", start, window_words))
    ).alias("words")
    length = size("words")
    width = least(length, lit(shingle_words))
    return (
        items.select("item_id", window_col)
        .filter(length > 0)
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumns(
            {
                "window": monotonically_increasing_id(),
                "width": width,
                "n_shingles": length - width + 1,
            }
        )
        .withColumn(
            "needed",
            greatest(ceil(F.round(col("n_shingles") * min_containment, 9)), lit(1)),
        )
    )


def _build_window_shingles(windows: DataFrame, widths: list[int]) -> DataFrame:
    prefix_size = (
        (col("n_shingles") - col("needed") + 1).cast("int").alias("prefix_size")
    )
    return (
        _explode_shingles(windows.withColumn("length", size("words")), widths)
        .filter("shingle_width = width AND place < n_shingles")
        .select(
            "window", "length", prefix_size, col("place").alias("offset"), "shingle"
        )
    )


def _find_shingle_occurrences(
    docs: DataFrame, benchmark_shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the positions of ``benchmark_shingles`` in the documents, plus each document's first row."""
    tokenized = docs.select(*DOCUMENT_KEY, _extract_words()).withColumn(
        "n_words", size("words")
    )
    return (
        _explode_shingles(tokenized, widths)
        .withColumn(
            "is_first",
            (coalesce("place", lit(0)) == 0) & (col("shingle_width") == widths[0]),
        )
        .join(
            broadcast_if_small(benchmark_shingles.withColumn("is_known", lit(True))),
            "shingle",
            "left",
        )
        .filter("is_first OR is_known")
        .drop("shingle_width")
    )


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select the ``prefix_size`` shingles of each window that are least frequent in the documents."""
    frequencies = shingles.join(
        occurrences.groupBy("shingle").count(), "shingle", "left"
    ).fillna(0, "count")
    ranked = array_sort(collect_list(struct("count", "shingle", "offset")))
    prefixes = frequencies.groupBy("window", "length").agg(
        F.slice(ranked, 1, F.first("prefix_size")).alias("prefix")
    )
    return (
        prefixes.select("window", "length", inline("prefix"))
        .filter("count > 0")
        .drop("count")
    )


def _generate_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect the spans of each document that share a prefix shingle with a window and fit within the document."""
    start = col("place") - col("offset")
    length = col("length")
    n_words = col("n_words")
    in_bounds = lookup(occurrences, prefixes, "shingle").filter(
        (length <= n_words) & start.between(0, n_words - length)
    )
    span = struct(start.alias("start"), length, "window")
    return in_bounds.groupBy(*DOCUMENT_KEY).agg(collect_set(span).alias("stretches"))


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Keep the candidates that meet the containment threshold. Only documents with candidates are retokenized."""
    span_count = candidates.agg(F.sum(size("stretches"))).first()[0] or 0
    candidate_docs = lookup(
        docs, broadcast_if_small(candidates, span_count), DOCUMENT_KEY
    )
    with_words = transform(
        "stretches",
        lambda s: s.withField("seen", F.slice("words", s["start"] + 1, s["length"])),
    )
    spans = candidate_docs.select(*DOCUMENT_KEY, "stretches", _extract_words()).select(
        *DOCUMENT_KEY, inline(with_words)
    )

    def is_shingle_match(start: Column) -> Column:
        return F.slice("seen", start, col("width")) == F.slice(
            "words", start, col("width")
        )

    match_count = size(F.filter(sequence(lit(1), "n_shingles"), is_shingle_match))
    return lookup(spans, windows, "window").filter(
        (col("seen") == col("words")) | (match_count >= col("needed"))
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches per document into a matched word count, merged spans and benchmark item ids."""
    covered = sequence("start", col("start") + col("length") - 1)
    aggregated = (
        matches.select(
            *DOCUMENT_KEY,
            covered.alias("covered"),
            explode_outer("item_ids").alias("item_id"),
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(array_distinct(flatten(collect_set("covered")))).alias("hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    starts = F.filter(
        "hit", lambda position, index: ~get("hit", index - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        "hit", lambda position, index: ~get("hit", index + 1).eqNullSafe(position + 1)
    )
    spans = zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
    return aggregated.select(
        *DOCUMENT_KEY, size("hit").alias("n_hit"), spans.alias("spans"), "item_ids"
    )

"""Quality rules with adaptive cutoffs per language and source. Uses only built-in Spark functions.

Each signal is summarized per language and source in a DDSketch (Masson, Rim and Lee, VLDB 2019): counts of
values in buckets of equal relative width. Sketches merge by adding counts, so the cutoffs do not depend on
partitioning or task retries, and skew toward one source adds no cost after map-side aggregation.

A document is rejected when a signal lies far outside its group's interquartile range (IQR). Unlike a percentile
cutoff, this rejects nothing from a group that contains only clean documents.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from fieldtally.llm.columns import WORD_PATTERN, let, text_column, split_words
from fieldtally.operators.frames import evaluate_once
from fieldtally.operators.joins import lookup_join
from fieldtally.sources.scratch import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_DOUBLINGS = 3
REPEAT_WINDOW = 1 << _WINDOW_DOUBLINGS

# Ratio of a bucket's upper to lower bound, giving 1% relative error. Values below the minimum share one bucket.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-4


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two count columns.

    ``min_spread`` is a floor on the IQR for groups with near-equal values, and ``min_denominator``
    prevents a single symbol or line from making a short text an outlier.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    min_denominator: int = 1
    can_be_too_low: bool = False

    def value(self) -> Column:
        return col(self.numerator) / greatest(
            self.denominator, lit(self.min_denominator)
        )


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality documents.

    The base rules reject fewer than ``min_words`` words, or over ``max_repeat_pct`` percent in repeated n-grams. A
    document is an outlier if a signal is over ``fence`` IQRs beyond a quartile. A (language, source) group with under
    ``min_group_size`` documents falls back to language quartiles, or corpus quartiles if the language is also too small.
    """

    min_words: int = 20
    max_repeat_pct: int = 30
    fence: float = 3.0
    min_group_size: int = 100
    signals: tuple[QualitySignal, ...] = (
        QualitySignal(
            "word_length", "word_chars", "n_words", min_spread=0.6, can_be_too_low=True
        ),
        QualitySignal(
            "symbols", "n_symbols", "n_words", min_spread=0.03, min_denominator=50
        ),
        QualitySignal("capitals", "n_capitals", "word_chars", min_spread=0.08),
        QualitySignal(
            "duplicate_lines",
            "n_dup_lines",
            "n_lines",
            min_spread=0.1,
            min_denominator=10,
        ),
        QualitySignal(
            "repeated_words",
            "n_repeat_words",
            "n_words",
            min_spread=0.08,
            min_denominator=200,
        ),
        QualitySignal(
            "stutters", "n_stutters", "n_words", min_spread=0.08, min_denominator=50
        ),
    )


DEFAULT_RULES = QualityRules()


def evaluate_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outlier_signals`` names.

    Also requires ``lang`` and ``source``, where null forms its own group. A null or empty text has zero counts and
    fails the base rules. Duplicate rows are counted separately, and a value equal to a cutoff passes.
    """
    evaluated = _apply_quality_rules(docs, struct("doc_id"), rules)
    return evaluated.select(
        "carried.doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outlier_signals"
    )


def drop_low_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged. Text metrics are computed only once."""
    return (
        _apply_quality_rules(docs, struct("*"), rules)
        .filter("kept")
        .select("carried.*")
    )


def sketch_signals(counts: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Build sketches as rows of ``lang``, ``source``, ``signal``, ``bucket`` and ``documents``, mergeable by union."""
    buckets = (
        ceil(
            log(greatest(signal.value(), lit(MIN_SKETCH_VALUE)))
            / math.log(BUCKET_GROWTH)
        )
        for signal in rules.signals
    )
    signal_buckets = counts.select(
        "lang", "source", posexplode(array(*buckets)).alias("signal", "bucket")
    )
    return signal_buckets.groupBy(*signal_buckets.columns).agg(
        F.count("*").alias("documents")
    )


def compute_adaptive_cutoffs(
    sketches: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` accepted value per language, source and ``signal`` index."""
    sketches = sketches.withColumn("language", struct("lang"))
    quartiles_by_level = (
        _estimate_quartiles(sketches, ["language", "source"], "of_source")
        .join(
            _estimate_quartiles(sketches, ["language"], "of_language"),
            ["language", "signal"],
        )
        .join(_estimate_quartiles(sketches, [], "of_corpus"), "signal")
    )
    quartiles = (
        when(col("of_source.documents") >= rules.min_group_size, col("of_source"))
        .when(col("of_language.documents") >= rules.min_group_size, col("of_language"))
        .otherwise(col("of_corpus"))
    )
    min_spread = lit([float(signal.min_spread) for signal in rules.signals])[
        col("signal")
    ]
    can_be_too_low = lit([signal.can_be_too_low for signal in rules.signals])[
        col("signal")
    ]
    margin = rules.fence * greatest(quartiles.upper - quartiles.lower, min_spread)
    return quartiles_by_level.select(
        "language.lang",
        "source",
        "signal",
        when(can_be_too_low, quartiles.lower - margin).otherwise(0.0).alias("lowest"),
        (quartiles.upper + margin).alias("highest"),
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_pct * col("n_words")
    counts = materialize(
        _compute_text_counts(docs, passthrough), "text-counts"
    ).withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
    sketches = materialize(
        sketch_signals(counts.filter(~col("base_failed")), rules), "signal-sketches"
    )
    group_key = struct("lang", "source").alias("group")
    cutoffs = (
        compute_adaptive_cutoffs(sketches, rules)
        .groupBy(group_key)
        .agg(
            sort_array(collect_list(struct("signal", "lowest", "highest"))).alias(
                "cutoffs"
            )
        )
    )

    def name_if_outlier(signal: QualitySignal, bounds: Column) -> Column:
        return when(~signal.value().between(bounds.lowest, bounds.highest), signal.name)

    outliers = array(
        *(
            name_if_outlier(signal, col("cutoffs")[i])
            for i, signal in enumerate(rules.signals)
        )
    )
    return (
        lookup_join(
            counts.select("*", group_key),
            materialize(cutoffs, "cutoffs"),
            ["group"],
            "left",
        )
        .withColumn("outlier_signals", array_compact(outliers))
        .withColumn("kept", ~col("base_failed") & (size("outlier_signals") == 0))
    )


def _estimate_quartiles(
    sketches: DataFrame, group_columns: list[str], output_column: str
) -> DataFrame:
    """Merge each group's sketches and estimate its quartiles. A window partition has only one row per bucket."""
    merged = sketches.groupBy(*group_columns, "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )
    sketch_window = Window.partitionBy(*group_columns, "signal")
    cumulative_share = F.sum("documents").over(sketch_window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(sketch_window)
    bucket_value = 2 * F.pow(lit(BUCKET_GROWTH), "bucket") / (BUCKET_GROWTH + 1)
    lower, upper = (
        F.min(when(col("share") >= quantile, bucket_value)) for quantile in (0.25, 0.75)
    )
    quartiles = struct(
        F.sum("documents").alias("documents"),
        lower.alias("lower"),
        upper.alias("upper"),
    )
    return (
        merged.withColumn("share", cumulative_share)
        .groupBy(*group_columns, "signal")
        .agg(quartiles.alias(output_column))
    )


def _compute_text_counts(docs: DataFrame, passthrough: Column) -> DataFrame:
    text = col("text")
    tokenized = evaluate_once(
        docs.select(passthrough.alias("carried"), "lang", "source", text_column(docs)),
        words=split_words(text),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_stutters": size(
            F.filter("words", lambda word, i: word == get("words", i - 1))
        ),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenized.select(
        "carried",
        "lang",
        "source",
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams of length ``REPEAT_WINDOW``.

    An n-gram's hash combines the hashes of its halves. Sorting makes duplicates adjacent, so the cost is O(n log n).
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.window.isin(
                get(sorted_ngrams, i - 1).window, get(sorted_ngrams, i + 1).window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_duplicate_ngram_words(ngram_hashes: Column) -> Column:
        ngrams = transform(
            ngram_hashes,
            lambda ngram_hash, start: struct(
                ngram_hash.alias("window"), start.alias("start")
            ),
        )
        n_covered = let(
            let(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(ngram_hashes)) < size(ngram_hashes), n_covered
        ).otherwise(0)

    def merge_adjacent_ngrams(hashes: Column, width: int) -> Column:
        count = size(hashes) - width
        return zip_with(
            F.slice(hashes, 1, count),
            F.slice(hashes, width + 1, count),
            lambda a, b: xxhash64(a, b),
        )

    ngram_hashes = transform(words, lambda word: xxhash64(word))
    for step in range(_WINDOW_DOUBLINGS):
        ngram_hashes = let(
            ngram_hashes, partial(merge_adjacent_ngrams, width=1 << step)
        )
    return when(
        size(words) > REPEAT_WINDOW, let(ngram_hashes, count_duplicate_ngram_words)
    ).otherwise(0)

"""Heuristic quality rules with statistically calibrated cutoffs, implemented entirely in Spark SQL.

The rules share a fixed sequence of strictness levels. For each stratum and level, documents labelled good are used to
test the hypothesis "this level rejects more than ``risk`` of the good documents" with an exact binomial test. Levels
are tested from lenient to strict until one fails (fixed-sequence testing), with a Bonferroni correction across strata.
So with probability ``confidence``, no certified level in any stratum exceeds the risk, whichever one is selected.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    factorial,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    ln,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from paylens.llm.columns import (
    let,
    or_empty,
    unique_column_name,
    total,
    with_struct_fields,
)
from paylens.operators.lookup import join_lookup
from paylens.runtime import materialise_as_parquet

# Java's \s matches exactly the ASCII whitespace characters: 0x09 to 0x0D and the space.
WORD_PATTERN = r"\S+"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LEVELS = 100


class Rule(NamedTuple):
    """A SQL metric expression with its most lenient and strictest cutoffs. Values past the cutoff are rejected."""

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return self.lenient + (self.strict - self.lenient) * level / LEVELS

    def first_rejecting_level(self) -> Column:
        return (
            floor(
                (expr(self.measure) - self.lenient)
                / (self.strict - self.lenient)
                * LEVELS
            )
            + 1
        )


RULES = (
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", 1.0, 0.02),
    Rule("capital_share", "try_divide(n_capitals, word_chars)", 0.9, 0.1),
    Rule("letterless_word_share", "try_divide(n_letterless_words, n_words)", 0.8, 0.1),
    Rule("duplicate_line_share", "try_divide(n_dup_lines, n_lines)", 0.9, 0.2),
    Rule(
        "distinct_word_power", "try_divide(ln(n_distinct_words), ln(n_words))", 0.3, 0.7
    ),
    Rule("longest_mean_word", "try_divide(word_chars, n_words)", 40.0, 10.0),
    Rule("shortest_mean_word", "try_divide(word_chars, n_words)", 1.2, 3.0),
)


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the quality metrics used by the rules, each computed over the full text, without a shuffle.

    ``n_words``, ``n_distinct_words`` and ``n_letterless_words`` count words split on ASCII whitespace. ``word_chars``,
    ``n_capitals`` and ``n_symbols`` count code points. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by 8-grams that occur more than once.
    ``base_failed`` flags texts with under 20 words or over 30% of such words. ``text_hash`` identifies duplicates.

    Null text is treated as empty. Existing columns with these names are overwritten.
    """
    text_col = or_empty(text)

    def build_metrics(words: Column, lines: Column) -> Column:
        return struct(
            _count(words).alias("n_words"),
            total(transform(words, length)).alias("word_chars"),
            regexp_count(text_col, lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (_count(lines) - _count(array_distinct(lines))).alias("n_dup_lines"),
            let(
                transform(words, lambda word: xxhash64(word)), _count_repeated_words
            ).alias("n_repeat_words"),
            _count(lines).alias("n_lines"),
            _count(array_distinct(words)).alias("n_distinct_words"),
            _count(F.filter(words, lambda word: ~word.rlike(r"\p{L}"))).alias(
                "n_letterless_words"
            ),
            regexp_count(text_col, lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            xxhash64(text_col).alias("text_hash"),
        )

    all_words = regexp_extract_all(text_col, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text_col, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics_df = with_struct_fields(
        docs,
        let(
            all_words,
            lambda words: let(all_lines, lambda lines: build_metrics(words, lines)),
        ),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    holdout: DataFrame,
    is_good: Column | str,
    stratum: Column | str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate cutoffs from labelled documents with quality metrics. Return one row per stratum with a certified level.

    The certified level with the fewest misclassifications is selected. Ties go to the middle level, which has the
    widest margin. Each row contains that ``level``, its ``p_value``, the underlying counts and each rule's cutoff.

    Rows that have a null label or fail the base rules are excluded. Duplicate texts are not independent samples, so
    they count once, as good if any duplicate is labelled good. Null is treated as its own stratum.
    """
    labelled = holdout.filter(~col("base_failed")).select(
        coalesce(stratum).alias("stratum"),
        coalesce(is_good).alias("good"),
        _first_rejecting_level(rules).alias("level"),
        "text_hash",
    )
    deduplicated = (
        labelled.dropna(subset=["good"])
        .groupBy("stratum", "level", "text_hash")
        .agg(F.max("good").alias("good"))
    )
    level_counts = deduplicated.groupBy("stratum", "level").agg(
        count_if("good").alias("good"), count_if(~col("good")).alias("bad")
    )
    level_counts = materialise_as_parquet(level_counts, "rule-levels")
    strata = level_counts.select("stratum").distinct()
    level_grid = strata.withColumn(
        "level", explode(sequence(lit(0).cast("long"), lit(LEVELS).cast("long")))
    )
    dense_counts = level_counts.unionByName(
        level_grid, allowMissingColumns=True
    ).fillna(0, ["good", "bad"])

    # From here on, the row count per stratum is bounded by the number of levels, regardless of the document count.
    stratum_window = Window.partitionBy("stratum")
    cumulative_window = stratum_window.orderBy("level")
    cumulative_counts = dense_counts.select(
        "stratum",
        "level",
        F.sum("good").over(stratum_window).alias("n_good"),
        F.sum("good").over(cumulative_window).alias("good_rejected"),
        F.sum("bad").over(stratum_window).alias("n_bad"),
        F.sum("bad").over(cumulative_window).alias("bad_rejected"),
    )
    tested = cumulative_counts.filter(col("level") <= LEVELS).distinct()
    tested = tested.withColumn(
        "p_value", binomial_tail(col("good_rejected"), col("n_good"), risk)
    )
    tested = tested.withColumn("worst_p", F.max("p_value").over(cumulative_window))
    certified = tested.filter(
        col("worst_p") <= (1 - confidence) / max(1, strata.count())
    )

    gain = col("bad_rejected") - col("good_rejected")
    best_levels = certified.withColumn(
        "is_best", gain == F.max(gain).over(stratum_window)
    ).filter("is_best")
    ranked = best_levels.withColumn(
        "is_best",
        row_number().over(cumulative_window)
        == ceil(count("*").over(stratum_window) / 2),
    )
    cutoffs = {rule.name: rule.cutoff(col("level")) for rule in rules}
    return materialise_as_parquet(
        ranked.filter("is_best").drop("is_best", "worst_p").withColumns(cutoffs),
        "rule-cutoffs",
    )


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum: Column | str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add ``failed_rules`` (the names of the rules a document fails at its stratum's level) and a ``kept`` flag.

    Only the base rules apply to strata with too few labels to certify a level. No rows are dropped, and existing
    columns with these two names are overwritten.
    """
    join_key = unique_column_name(metrics_df, "stratum")
    level_column = unique_column_name(metrics_df, "level")
    levels = cutoffs.select(
        col("stratum").alias(join_key), col("level").alias(level_column)
    )
    joined = join_lookup(
        metrics_df.withColumn(join_key, coalesce(stratum)),
        levels,
        [join_key],
        "text_hash",
    )
    failures = [
        when(rule.first_rejecting_level() <= col(level_column), rule.name)
        for rule in rules
    ]
    evaluated = joined.withColumn("failed_rules", array_compact(array(*failures)))
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    ).drop(join_key, level_column)


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the binomial CDF P(X <= successes) by direct summation. Return 1 above the mean, where no test can pass.

    Below the mean the terms decay faster than a Gaussian's, so terms more than ten standard deviations lower have no
    effect at double precision and are skipped.
    """
    failures = trials - successes
    log_coefficient = (
        _log_factorial(trials) - _log_factorial(successes) - _log_factorial(failures)
    )
    pmf = exp(
        log_coefficient
        + successes * math.log(probability)
        + failures * math.log1p(-probability)
    )
    lower_bound = greatest(successes - ceil(10 * sqrt(successes)) - 50, lit(0))
    odds = (1 - probability) / probability
    cdf_to_pmf_ratio = aggregate(
        sequence(lower_bound, successes),
        lit(0.0),
        lambda acc, k: 1 + acc * odds * k / (trials - k + 1),
    )
    return when(successes <= trials * probability, pmf * cdf_to_pmf_ratio).otherwise(
        1.0
    )


def _log_factorial(number: Column) -> Column:
    """Compute ln(number!), using Stirling's series above 20, where it is accurate to twelve digits."""
    n = number.cast("double")
    series = (
        n * ln(n)
        - n
        + ln(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return when(
        number <= 20, ln(factorial(least(number, lit(20)).cast("int")))
    ).otherwise(series)


def _first_rejecting_level(rules: Sequence[Rule]) -> Column:
    return greatest(
        least(*(rule.first_rejecting_level() for rule in rules), lit(LEVELS + 1)),
        lit(0),
    )


def _count(values: Column) -> Column:
    return size(values).cast("long")


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words covered by repeated n-grams. The n-gram hashes are sorted to make duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = lit(REPEAT_WINDOW)
        return total(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), ngram_size)
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("hash"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sort_array(indexed), find_duplicate_starts), count_covered_words),
        )

    starts = sequence(lit(1), size(hashes) - REPEAT_WINDOW + 1)
    ngram_hashes = transform(
        starts, lambda start: xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
    )
    return coalesce(
        when(size(hashes) > REPEAT_WINDOW, let(ngram_hashes, count_from_ngrams)), lit(0)
    )

"""Test metrics against brute force, binomial tails against exact fractions, and the recall guarantee on held-out data.

The low-quality texts are synthetic and deliberately corrupted.
"""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, get, lit

from paylens.llm import jobs
from paylens.llm.quality_rules import (
    Rule,
    apply_cutoffs,
    binomial_tail,
    calibrate_cutoffs,
    measure_quality,
)
from paylens.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    AT_WHITE_SPACE,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import load

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_measures(text: str | None) -> tuple:
    words = re.findall(AT_WHITE_SPACE, text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search(AT_WHITE_SPACE, line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def compute_exact_binomial_cdf(successes: int, trials: int) -> float:
    return float(
        Fraction(
            sum(
                math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)
            ),
            20**trials,
        )
    )


def test_metrics_match_reference_without_shuffle_or_python_udfs(spark, capsys):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "A\n", "a\n"], k=rng.randint(0, 70)))
        for _ in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "<b> | 5% \n \n \n"]
    metrics_df = measure_quality(
        add_conflicting_columns(documents(spark, texts), ["n_words", "fields"])
        .repartition(2)
        .cache()
    )
    assert metrics_df.orderBy("doc_id").select(METRIC_COLUMNS).collect() == list(
        map(plain_measures, texts)
    )
    measure_quality(spark.range(1).selectExpr("string(id) AS text")).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)


def test_binomial_tails_equal_exact_sums(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 100),
        (20, 1000),
        (50, 1000),
        (280, 6000),
        (300, 6000),
    ]
    cases_df = create_small_dataframe(spark, [*cases, (51, 1000)], "k long, n long")
    actual = [
        row[0]
        for row in cases_df.select(binomial_tail(col("k"), col("n"), 0.05)).collect()
    ]
    assert actual == pytest.approx(
        [*(compute_exact_binomial_cdf(*case) for case in cases), 1], rel=1e-9
    )


def test_selects_strictest_cutoffs_at_corrected_significance_level(spark):
    # Bad documents outnumber good ones at every noise level, so only the recall guarantee constrains the cutoff.
    rng = random.Random(0)
    rules = [Rule("noise", "noise", 1.0, 0.0)]
    strata = {"wide": (2000, 1.0), None: (400, 0.5), "rare": (30, 0.2)}

    def generate_sample():
        rows = [
            (
                name,
                is_good,
                rng.random() * (max_noise if is_good else 1.0),
                False,
                rng.getrandbits(60),
            )
            for name, (size, max_noise) in strata.items()
            for is_good in [True] * size + [False] * 10 * size + [None] * 5
        ]
        schema = "lang string, good boolean, noise double, base_failed boolean, text_hash long"
        return rows, create_small_dataframe(spark, rows, schema)

    rows, holdout_df = generate_sample()
    cutoffs = calibrate_cutoffs(holdout_df.union(holdout_df), "good", rules=rules)
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert set(cutoffs_by_stratum) == {"wide", None}
    for name, cutoff in cutoffs_by_stratum.items():
        good_doc_noise = [
            noise for stratum, is_good, noise, *_ in rows if stratum == name and is_good
        ]
        tails = [
            compute_exact_binomial_cdf(
                sum(noise > cutoff.noise - step for noise in good_doc_noise),
                len(good_doc_noise),
            )
            for step in (0, 0.01)
        ]
        assert (
            cutoff.p_value == pytest.approx(tails[0])
            and tails[0] <= 0.05 / 3 < tails[1]
        )

    predictions = (
        apply_cutoffs(
            add_conflicting_columns(generate_sample()[1], ["level", "kept"]),
            cutoffs,
            rules=rules,
        )
        .toPandas()
        .fillna("none")
    )
    assert (
        predictions[predictions.good.eq(True)].groupby("lang").kept.mean() >= 0.95
    ).all()
    assert predictions.kept[predictions.lang == "rare"].all() and set(
        predictions.level
    ) == {"mine"}


def test_each_corruption_fails_only_the_matching_rule(spark):
    corruptions = {
        "": lambda text: text,
        "symbols_per_word": lambda text: text.replace(" ", "$$ "),
        "capital_share": str.upper,
        "letterless_word_share": lambda text: text.replace(" ", " 1234 5678 "),
        "longest_mean_word": lambda text: re.sub(
            r"(\S+) (\S+) (\S+) (\S+)", r"\1\2\3\4", text
        ),
    }
    rule_names = [""] * 100 + list(corruptions) * 3
    docs = documents(
        spark,
        [
            *(
                corruptions[name](generate_text(120, seed))
                for seed, name in enumerate(rule_names)
            ),
            *EDGE_CASE_TEXTS,
        ],
    )
    metrics_df = measure_quality(docs)
    cutoffs = calibrate_cutoffs(
        metrics_df, get(lit(rule_names), col("doc_id").cast("int")) == ""
    )
    results = apply_cutoffs(metrics_df, cutoffs).orderBy("doc_id").collect()
    assert [
        ",".join(row.failed_rules) for row in results[: len(rule_names)]
    ] == rule_names
    assert [row.kept for row in results] == [not name for name in rule_names] + [
        False
    ] * len(EDGE_CASE_TEXTS)


def test_only_base_rules_apply_without_labels(spark):
    cutoffs = calibrate_cutoffs(measure_quality(documents(spark, [])), lit(True))
    results = apply_cutoffs(
        measure_quality(documents(spark, [generate_text(50, 0).upper(), "short"])),
        cutoffs,
    )
    assert [row.kept for row in results.orderBy("doc_id").collect()] == [True, False]


def test_quality_job_keeps_good_documents_and_rejects_most_bad_ones(spark, source):
    results = (
        jobs.document_quality(spark, source)
        .toPandas()
        .merge(load(source, "documents"), how="right")
    )
    assert list(results[METRIC_COLUMNS].itertuples(index=False)) == list(
        map(plain_measures, results.text)
    )
    retention_rates = (
        results[~results.base_failed]
        .merge(load(source, "labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.5

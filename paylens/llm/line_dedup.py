"""Remove boilerplate lines that appear on many distinct sites.

Raw line frequency is a weak signal, since a single site can repeat its own lines any number of times. Cookie notices,
share buttons and license footers are better identified by their distinct site count. This is estimated for each line
with a HyperLogLog sketch, and computed exactly when the estimate is too close to the threshold to be conclusive.

A syndicated article also appears on many sites, so a line must meet the same threshold in distinct texts as well.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from paylens.llm.batches import configure_arrow_batch_size, lengths_to_offsets
from paylens.llm.columns import (
    join_by_text,
    let,
    row_salt,
    row_key,
    unique_column_name,
    with_struct_fields,
)
from paylens.models.blocks import to_list_array
from paylens.operators.lookup import fits_broadcast, join_lookup
from paylens.operators.upsert import union_all
from paylens.runtime import materialise_as_parquet

WHITE_SPACE = " \t\x0b\x0c\r"
HASH_BYTES = 8
SKETCH_BITS = 10
MARGIN_STANDARD_ERRORS = 6
# Lines below this length are more likely to match by chance, so their site threshold is scaled up by this factor.
SHORT_LINE_CHARS = 10
SHORT_LINE_THRESHOLD_FACTOR = 1.5


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    text: str = "text",
    min_sites: int = 10,
    sketch_bits: int = SKETCH_BITS,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and trimmed for comparison. The threshold is multiplied by
    ``SHORT_LINE_THRESHOLD_FACTOR`` for lines shorter than ``SHORT_LINE_CHARS``, and blank lines are never removed.
    Remaining lines keep their original order and content.

    A line must also meet the same threshold in distinct texts, so exact duplicates of a document do not turn it into
    boilerplate. To count near-duplicates once as well, pass one row of ``docs`` per cluster as ``originals``.

    Every row is returned, even if all its lines are removed. Null text stays null and has zero lines. All null sites
    count as a single site, and duplicate rows do not increase the site count. Existing ``n_lines`` and ``n_removed``
    columns are overwritten.

    No text is shuffled as long as the boilerplate hashes are small enough to broadcast (four million fit), regardless
    of how many documents contain those lines. Otherwise, the line positions to remove are joined to the documents,
    with the same result.
    """
    lines = materialise_as_parquet(hash_lines(docs, site, text), "lines")
    frequent_lines = materialise_as_parquet(
        find_frequent_lines(lines, min_sites, sketch_bits), "widespread"
    )
    original_lines = lines if originals is None else hash_lines(originals, site, text)
    boilerplate = materialise_as_parquet(
        _filter_by_document_frequency(
            original_lines, frequent_lines, min_sites, sketch_bits
        ),
        "boilerplate",
    )
    positions_column = unique_column_name(docs, "unwanted")
    if fits_broadcast(HASH_BYTES * boilerplate.count()):
        docs_with_positions = docs.withColumn(
            positions_column, _find_boilerplate_positions(boilerplate, text)
        )
    else:
        matched_lines = join_lookup(lines, boilerplate, ["line"], "occurrence").filter(
            col("sites").isNotNull()
        )
        removals = materialise_as_parquet(
            matched_lines.groupBy("text_key").agg(
                collect_set("place").alias(positions_column)
            ),
            "removals",
        )
        docs_with_positions = join_by_text(docs, text, removals)
    return with_struct_fields(
        docs_with_positions, _remove_lines(text, col(positions_column))
    ).drop(positions_column)


def hash_lines(
    docs: DataFrame, site: Column | str = "source", text: str = "text"
) -> DataFrame:
    """Return a narrow row per non-blank line: text key, position (``place``), line and site hashes, ``is_short``."""
    keyed_docs = docs.select(
        row_key(text).alias("text_key"),
        xxhash64(site).alias("site"),
        row_salt(docs).alias("draw"),
        split(text, "\n").alias("lines"),
    )
    lines = keyed_docs.select(
        "text_key", "site", "draw", posexplode_outer("lines").alias("place", "line")
    )
    trimmed = _trim_line(col("line"))
    return lines.filter(trimmed != "").select(
        "text_key",
        "place",
        "site",
        xxhash64(trimmed).alias("line"),
        (length(trimmed) < SHORT_LINE_CHARS).alias("is_short"),
        F.hash("draw", "place").alias("occurrence"),
    )


def build_site_sketches(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Build a HyperLogLog sketch of each line's sites, returning (line, is_short, sketch).

    With partial aggregation, each task shuffles one sketch per line regardless of how often the line occurs.
    """
    return lines.groupBy("line", "is_short").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch")
    )


def merge_sketches(sketch_dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge the site sketches from multiple crawls into one sketch per line."""
    return (
        union_all(list(sketch_dfs))
        .groupBy("line", "is_short")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return (line, sites, is_exact) for lines that appear on at least ``min_sites`` distinct sites.

    ``lines`` is the output of ``hash_lines``. Short lines must meet a higher threshold.
    """
    threshold = when(
        col("is_short"), math.ceil(SHORT_LINE_THRESHOLD_FACTOR * min_sites)
    ).otherwise(min_sites)
    error_factor = 1 + MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimates = (
        build_site_sketches(lines, sketch_bits)
        .withColumn("sites", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )
    candidates = materialise_as_parquet(
        estimates.filter(col("sites") >= floor(threshold / error_factor)), "candidates"
    )
    is_above_margin = col("sites") > ceil(threshold * error_factor)

    borderline_lines = candidates.filter(~is_above_margin).drop("is_short")
    borderline_occurrences = join_lookup(
        lines, borderline_lines, ["line"], "occurrence"
    ).dropna(subset=["sites"])
    exact_counts = borderline_occurrences.groupBy("line", "is_short").agg(
        count_distinct("site").alias("sites")
    )
    exact_df = exact_counts.filter(col("sites") >= threshold).drop("is_short")
    approx_df = candidates.filter(is_above_margin).drop("is_short")
    return exact_df.withColumn("is_exact", lit(True)).unionByName(
        approx_df.withColumn("is_exact", lit(False))
    )


def _filter_by_document_frequency(
    lines: DataFrame, frequent_lines: DataFrame, min_texts: int, sketch_bits: int
) -> DataFrame:
    """Keep the ``frequent_lines`` that also meet the threshold when counting distinct texts in ``lines``, not sites."""
    matched_lines = join_lookup(lines, frequent_lines, ["line"], "occurrence").dropna(
        subset=["sites"]
    )
    lines_by_text = matched_lines.select(
        "line", "is_short", "occurrence", xxhash64("text_key").alias("site")
    )
    return find_frequent_lines(
        materialise_as_parquet(lines_by_text, "held"), min_texts, sketch_bits
    )


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(WHITE_SPACE))


def _find_boilerplate_positions(boilerplate: DataFrame, text: str) -> Column:
    """Find the positions of ``boilerplate`` lines in each text by binary search over their sorted, broadcast hashes."""
    spark = boilerplate.sparkSession
    hashes_bc = spark.sparkContext.broadcast(
        np.sort(boilerplate.select("line").toArrow()["line"].to_numpy())
    )

    def find_positions(hashes: pa.Array) -> pa.Array:
        line_hashes = hashes.flatten().to_numpy()
        offsets = lengths_to_offsets(hashes.value_lengths().fill_null(0).to_numpy())
        match_indices = np.flatnonzero(
            hashes_bc.value.searchsorted(line_hashes, "right")
            > hashes_bc.value.searchsorted(line_hashes, "left")
        )
        counts = np.diff(match_indices.searchsorted(offsets))
        return to_list_array(
            (match_indices - np.repeat(offsets[:-1], counts)).astype(np.int32), counts
        )

    configure_arrow_batch_size(spark)
    return arrow_udf(find_positions, "array<int>")(
        transform(split(text, "\n"), lambda line: xxhash64(_trim_line(line)))
    )


def _remove_lines(text: str, drop_positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        return array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )

    return struct(
        when(
            array_size(drop_positions) > 0, let(split(text, "\n"), join_remaining_lines)
        )
        .otherwise(col(text))
        .alias(text),
        coalesce(array_size(split(text, "\n")), lit(0)).cast("long").alias("n_lines"),
        coalesce(array_size(drop_positions), lit(0)).cast("long").alias("n_removed"),
    )

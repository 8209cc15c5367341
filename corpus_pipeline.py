"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the source directory. All stages but the last
preserve their input columns, including extra ones; ``n_chars`` is recomputed when the text changes. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from paylens.llm.decontamination import decontaminate
from paylens.llm.jobs import pack_documents
from paylens.llm.language_id import (
    LETTER_PATTERN,
    fit_language_profiles,
    identify_languages,
)
from paylens.llm.line_dedup import remove_boilerplate
from paylens.llm.simhash import drop_near_duplicates
from paylens.runtime import materialise_as_parquet
from paylens.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null or has no letters, and those that are not mostly in one known language.

    Language profiles are fitted on the ``lang`` column. If it is entirely null, only the first filter applies.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(col("text").rlike(LETTER_PATTERN))
    scored_df = identify_languages(
        docs.select(struct("*").alias("doc"), "text"), profiles
    )
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contained only such boilerplate.

    Each near-duplicate group is counted once, so a widely copied article is not mistaken for boilerplate.
    """
    metadata = struct(
        *(docs[index] for index, name in enumerate(docs.columns) if name != "text")
    ).alias("rest")
    deduplicated_df = keep_one_of_each_group(
        spark, docs.select("doc_id", "source", "text"), sf_dir
    )
    stripped_df = remove_boilerplate(
        docs.select(metadata, "doc_id", "source", "text"), originals=deduplicated_df
    )
    filtered_df = stripped_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return _refresh_char_count(filtered_df.select("rest.*", "text")).to(
        docs.schema.toNullable()
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5% of their words, and remove matching passages from the rest."""
    return _refresh_char_count(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their token IDs and positions in 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )

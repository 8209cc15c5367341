"""Jobs that run each operator over its full input table in a source directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
)

from paylens.llm.chat_format import format_conversations
from paylens.llm.chat_layouts import (
    to_json_record,
    extract_canonical_turns,
    detect_layouts,
)
from paylens.llm.decontamination import find_contamination
from paylens.llm.html_extraction import extract_main_text
from paylens.llm.language_id import fit_language_profiles, identify_languages
from paylens.llm.language_model import fit_language_model, score_documents
from paylens.llm.licenses import scan_licenses
from paylens.llm.line_dedup import remove_boilerplate
from paylens.llm.packing import SequenceLimits, assemble_sequences, pack_texts
from paylens.llm.quality_rules import apply_cutoffs, calibrate_cutoffs, measure_quality
from paylens.llm.simhash import find_near_duplicate_groups
from paylens.runtime import materialise_as_parquet
from paylens.sources.tables import read_table

NUM_FOLDS = 5
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=128, loss_tokens=1024)
CHAT_LIMITS = SequenceLimits(tokens=4096, segments=32, loss_tokens=2560)
MAX_PADDING = 8


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    records = read_table(spark, source, "conversations").withColumn(
        "record", to_json_record("role", "text")
    )
    return format_conversations(
        extract_canonical_turns(detect_layouts(records), position="turn")
    )


def packed_conversations(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack formatted conversations into padded 4,096-token sequences, with loss on assistant tokens only."""
    examples = formatted_conversations(spark, source).withColumn(
        "example", struct("conv_id", "part")
    )
    segments = pack_texts(
        examples,
        CHAT_LIMITS,
        "example",
        "formatted",
        tokenizer_file,
        loss_spans="loss_spans",
    )
    return assemble_sequences(segments, CHAT_LIMITS.tokens)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model trained with fold 1 held out."""
    docs = read_table(spark, source, "documents")
    model = fit_language_model(docs.filter(~in_fold(1)))
    train_tokens = lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licences mentioned in each document and locate the three base phrases."""
    scanned = scan_licenses(read_table(spark, source, "documents"))
    label_columns = [
        array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    ]
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        *label_columns,
        "score"
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and filter result.

    The cutoffs are certified to reject at most 5% of the good documents in each language.
    """
    docs = read_table(spark, source, "documents").select("doc_id", "lang", "text")
    metrics = materialise_as_parquet(
        measure_quality(docs).drop("text"), "quality-measures"
    )
    labels = (
        read_table(spark, source, "labels")
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("is_good"))
    )
    results = apply_cutoffs(
        metrics, calibrate_cutoffs(metrics.join(labels, "doc_id"), "is_good")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the labelled documents outside fold 0."""
    docs = read_table(spark, source, "documents")
    profiles = fit_language_profiles(docs.filter(~in_fold(0)))
    predictions = identify_languages(docs.select("doc_id", "text"), profiles)
    languages = array_join(col("mixture")["lang"], ",").alias("languages")
    return predictions.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score", languages
    )


def documents_without_boilerplate(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines shared by ten or more sources and report each document's total and removed line counts."""
    docs = read_table(spark, source, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")


def document_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and the minimum id in its connected component.

    Two documents are connected when their fingerprints are within a Hamming distance of four.
    """
    groups = find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and hash the ids of the matching items."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, source, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def packed_documents(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document segment's position in the 1,024-token sequences, with a checksum of its token ids."""
    segments = pack_documents(read_table(spark, source, "documents"), tokenizer_file)
    return segments.drop("token_ids", "loss_mask")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack (doc_id, text) rows, returning the segments with their token ids.

    Each document ends with the EOS token (id 0). A null text yields only that token.
    """
    return pack_texts(
        docs, SEQUENCE_LIMITS, tokenizer_file=tokenizer_file, most_padding=MAX_PADDING
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "loss_tokens",
        "token_ids",
        "loss_mask",
    )

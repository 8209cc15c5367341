"""Format canonical chat turns as training text with a loss mask, and parse them back, using only Spark SQL.

Each turn is rendered as ``<turn>role<text>text</turn>`` plus a newline. Any of these three tags inside a role or text
is escaped by inserting a backslash after its "<"; a tag that already has backslashes there gets one more. This
prevents turn injection, leaves all other text unchanged, and is reversed by removing one backslash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from paylens.llm.columns import let, or_empty

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
RESERVED_TAG_LOOKAHEAD = r"(?=\\*+(?:/?turn|text)>)"
TURNS_PER_PART = 256


def escape_tags(text: Column) -> Column:
    return regexp_replace(text, f"<{RESERVED_TAG_LOOKAHEAD}", r"<\\")


def unescape_tags(text: Column) -> Column:
    return regexp_replace(text, rf"<\\{RESERVED_TAG_LOOKAHEAD}", "<")


def format_conversations(
    turns_df: DataFrame,
    id_col: str = "conv_id",
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format (``id_col``, turn, role, text) rows into (``id_col``, part, formatted, loss_spans) rows.

    Conversations are split into parts of ``turns_per_part`` turn numbers, so very long ones are distributed across
    tasks. Concatenating the parts in order gives the full text; a typical conversation has one part. ``loss_spans``
    holds the zero-based (start, length), in code points within the part, of each text whose role is in ``loss_roles``.

    Null roles and texts become empty strings. Duplicate rows are kept, ties are broken by role and text, and null turn
    numbers come last, in a null part. Rows with a null ID form a single conversation. Other columns are ignored.
    """
    header = concat(lit(OPEN), escape_tags(col("role")), lit(BODY))
    body = escape_tags(or_empty("text"))
    rendered_df = turns_df.select(
        col(id_col).alias("id"),
        "turn",
        or_empty("role").alias("role"),
        body.alias("body"),
    )
    rendered_df = rendered_df.withColumns(
        {"part": expr(f"turn div {int(turns_per_part)}"), "head": header}
    )

    window = (
        Window.partitionBy("id", "part")
        .orderBy("turn", "role", "body")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = F.sum(length("head") + length("body") + len(CLOSE)).over(window)
    offsets_df = rendered_df.withColumn(
        "start", end_offset - len(CLOSE) - length("body")
    )
    formatted_turn = struct("start", concat("head", "body", lit(CLOSE)).alias("text"))
    span = when(
        col("role").isin(*loss_roles),
        struct("start", length("body").cast("long").alias("length")),
    )
    return (
        offsets_df.groupBy("id", "part")
        .agg(
            array_join(sort_array(collect_list(formatted_turn))["text"], "").alias(
                "formatted"
            ),
            sort_array(collect_list(span)).alias("loss_spans"),
        )
        .withColumnRenamed("id", id_col)
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text back into an array of (role, text) structs."""

    def parse_turn(fields: Column) -> Column:
        role = substr(fields[0], lit(len(OPEN) + 1))
        return struct(
            unescape_tags(role).alias("role"), unescape_tags(fields[1]).alias("text")
        )

    raw_turns = array_remove(split(formatted, CLOSE), "")
    return transform(raw_turns, lambda raw_turn: let(split(raw_turn, BODY), parse_turn))


def extract_loss_texts(
    text_col: str = "formatted", spans_col: str = "loss_spans"
) -> Column:
    """Extract the unescaped texts covered by the loss mask, in order."""
    return transform(
        spans_col,
        lambda span: unescape_tags(substr(text_col, span["start"] + 1, span["length"])),
    )


def compute_conversation_digests(
    parts_df: DataFrame, id_col: str = "conv_id"
) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the formatted parts, to audit the formatting.

    ``turns_sha256`` hashes role, newline, text, newline for each turn, and ``loss_sha256`` hashes the loss span texts
    joined without a separator. Per-part SHA-256 digests cannot be merged, so unlike the formatting, this audit requires
    each conversation to fit in one row.
    """
    turn_texts = transform(
        parse_turns("formatted"),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    parsed = struct(
        isnull("part"),
        "part",
        turn_texts.alias("turns"),
        array_join(extract_loss_texts(), "").alias("loss"),
    )
    conversations_df = parts_df.groupBy(id_col).agg(
        sort_array(collect_list(parsed)).alias("parts"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    all_turns = flatten(col("parts")["turns"])
    loss_text = array_join(col("parts")["loss"], "")
    return conversations_df.select(
        id_col,
        size(all_turns).cast("long").alias("n_turns"),
        sha2(array_join(all_turns, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )

"""Normalise chat and instruction records with different layouts into canonical turns, using only Spark SQL.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. Each ``Layout`` declares the
fields it reads, which determines the fingerprints it matches, so supporting a new dataset only requires a declaration.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from paylens.llm.columns import let, or_empty, with_struct_fields

# Tokenises a schema such as OBJECT<a: ARRAY<OBJECT<b: STRING>>>: a field and its opening brackets, or a closing one.
SCHEMA_TOKEN_PATTERN = r"(`(?:[^`]|``)*+`|\w+): ((?:ARRAY<|OBJECT<)*)|>"

ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


class FixedRoleSpec(NamedTuple):
    """Builds one turn with a fixed ``role`` by joining the non-empty top-level ``fields`` with blank lines."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        return set(self.fields)

    def turns(self, record: Column) -> Column:
        parts = [_extract_text(record, field) for field in self.fields]
        text = concat_ws("\n\n", *(when(part != "", part) for part in parts))
        return array_compact(
            array(when(coalesce(*parts).isNotNull(), _build_turn(lit(self.role), text)))
        )


class MessagesSpec(NamedTuple):
    """Builds one turn per object in the ``within`` array, or one from the record itself if ``within`` is None."""

    within: str | None
    role: str
    text: str
    aliases: Mapping[str, str] = ROLE_ALIASES

    def paths(self) -> set[str]:
        return {
            f"{self.within}[].{field}" if self.within else field
            for field in (self.role, self.text)
        }

    def turns(self, record: Column) -> Column:
        def normalise_role(role: Column) -> Column:
            return coalesce(
                *(when(role == alias, name) for alias, name in self.aliases.items()),
                role,
            )

        messages = (
            try_variant_get(record, f"$.{self.within}", "array<variant>")
            if self.within
            else array(record)
        )
        return transform(
            messages,
            lambda message: _build_turn(
                let(_extract_text(message, self.role), normalise_role),
                _extract_text(message, self.text),
            ),
        )


class Layout(NamedTuple):
    """A record layout whose ``parts`` produce the turns in order. All paths are required except ``optional`` ones."""

    name: str
    parts: tuple[FixedRoleSpec | MessagesSpec, ...]
    optional: tuple[str, ...] = ("system",)

    def path_sets(self) -> Iterator[set[str]]:
        paths = set().union(*(part.paths() for part in self.parts))
        for count in range(len(self.optional) + 1):
            yield from (
                paths.difference(omitted)
                for omitted in combinations(self.optional, count)
            )


def _build_prompt_reply_layout(
    name: str, prompt_fields: tuple[str, ...], reply_field: str, system: str = "system"
) -> Layout:
    parts = (
        FixedRoleSpec("system", (system,)),
        FixedRoleSpec("user", prompt_fields),
        FixedRoleSpec("assistant", (reply_field,)),
    )
    return Layout(name, parts, optional=(system, *prompt_fields[1:]))


LAYOUTS = (
    Layout(
        "single_turn", (MessagesSpec(None, "role", "text", aliases={}),), optional=()
    ),
    Layout(
        "messages",
        (
            FixedRoleSpec("system", ("system",)),
            MessagesSpec("messages", "role", "content"),
        ),
    ),
    Layout(
        "speakers",
        (
            FixedRoleSpec("system", ("system",)),
            MessagesSpec("conversations", "from", "value"),
        ),
    ),
    Layout(
        "contents",
        (
            FixedRoleSpec("system", ("system",)),
            MessagesSpec("contents", "role", "parts"),
        ),
    ),
    _build_prompt_reply_layout(
        "instruction_output", ("instruction", "input"), "output"
    ),
    _build_prompt_reply_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _build_prompt_reply_layout("prompt_completion", ("prompt",), "completion"),
    _build_prompt_reply_layout("prompt_response", ("prompt",), "response"),
    _build_prompt_reply_layout("prompt_chosen", ("prompt",), "chosen"),
    _build_prompt_reply_layout("question_answer", ("question", "context"), "answer"),
    _build_prompt_reply_layout(
        "question_response", ("question",), "response", system="system_prompt"
    ),
)


def to_json_record(*columns: Column | str) -> Column:
    """Serialise flat or nested columns to a JSON record for ``detect_layouts``, preserving null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def field_paths(record: Column) -> Column:
    """Return a variant's sorted field paths at every depth, parsed from its schema using a stack of prefixes."""

    def consume_token(state: Column, token: Column) -> Column:
        prefixes = state["prefixes"]
        open_brackets = regexp_extract(token, SCHEMA_TOKEN_PATTERN, 2)
        path = concat(
            element_at(prefixes, -1), regexp_extract(token, SCHEMA_TOKEN_PATTERN, 1)
        )
        child_prefix = concat(
            path,
            replace(
                replace(open_brackets, lit("ARRAY<"), lit("[]")),
                lit("OBJECT<"),
                lit("."),
            ),
        )
        pushed_prefixes = concat(
            prefixes, array_repeat(child_prefix, regexp_count(open_brackets, lit("<")))
        )
        return struct(
            when(token == ">", F.slice(prefixes, 1, size(prefixes) - 1))
            .otherwise(pushed_prefixes)
            .alias("prefixes"),
            when(token == ">", state["paths"])
            .otherwise(array_append(state["paths"], path))
            .alias("paths"),
        )

    tokens = let(
        schema_of_variant(record),
        lambda schema: regexp_extract_all(
            when(schema.startswith("OBJECT<"), schema), lit(SCHEMA_TOKEN_PATTERN), 0
        ),
    )
    initial_state = struct(array(lit("")), array()).cast(
        "struct<prefixes: array<string>, paths: array<string>>"
    )
    return sort_array(aggregate(tokens, initial_state, consume_token)["paths"])


def detect_layouts(
    df: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Detect each JSON record's layout and add ``field_paths``, ``fingerprint``, ``layout`` and ``turns`` columns.

    Fields that no layout reads, such as ids and metadata, are excluded from the fingerprint. If several layouts match,
    the first is used. A null role or text in a message becomes an empty string, and content given as a list of
    parts is joined with newlines. Null, malformed and unrecognised records are kept, with null layout and turns.
    Existing columns with these four names are replaced.
    """
    known_paths = sorted(
        set().union(*(paths for layout in layouts for paths in layout.path_sets()))
    )

    def compute_fingerprint(paths: Column) -> Column:
        return xxhash64(array_intersect(lit(known_paths), paths))

    def match_layout(parsed: Column, fingerprint: Column) -> Column:
        def try_layout(layout: Layout) -> Column:
            layout_fingerprints = [
                compute_fingerprint(lit(sorted(paths))) for paths in layout.path_sets()
            ]
            turns = concat(*(part.turns(parsed) for part in layout.parts))
            return when(
                fingerprint.isin(*layout_fingerprints),
                struct(lit(layout.name).alias("layout"), turns.alias("turns")),
            )

        return coalesce(*map(try_layout, layouts))

    def describe_record(parsed: Column) -> Column:
        def build_result(paths: Column, fingerprint: Column) -> Column:
            return let(
                match_layout(parsed, fingerprint),
                lambda matched: struct(
                    paths.alias("field_paths"),
                    fingerprint.alias("fingerprint"),
                    matched["layout"].alias("layout"),
                    matched["turns"].alias("turns"),
                ),
            )

        return let(
            field_paths(parsed),
            lambda paths: let(compute_fingerprint(paths), partial(build_result, paths)),
        )

    return with_struct_fields(df, let(try_parse_json(record_col), describe_record))


def count_records_by_layout(detected_df: DataFrame) -> DataFrame:
    """Count records by field paths and layout. Groups with a null layout need a new ``Layout`` declaration."""
    return detected_df.groupBy("field_paths", "fingerprint", "layout").agg(
        F.count("*").alias("records")
    )


def extract_canonical_turns(
    detected_df: DataFrame,
    conversation_col: str = "conv_id",
    position: str | None = None,
) -> DataFrame:
    """Explode turns into (conversation, turn, role, text) rows, numbered from the ``position`` column or from 0.

    Records without a layout produce no rows; use ``count_records_by_layout`` to check for them.
    """
    first_turn = (col(position) if position else lit(0)).cast("long").alias("first")
    exploded_df = detected_df.select(
        col(conversation_col).alias("id"), first_turn, posexplode_outer("turns")
    )
    return exploded_df.filter(col("pos").isNotNull()).select(
        col("id").alias(conversation_col),
        (col("first") + col("pos")).alias("turn"),
        "col.role",
        "col.text",
    )


def _build_turn(role: Column, text: Column) -> Column:
    return struct(or_empty(role).alias("role"), or_empty(text).alias("text"))


def _extract_text(record: Column, field: str) -> Column:
    parts = try_variant_get(record, f"$.{field}", "array<variant>")
    texts = transform(
        parts,
        lambda part: coalesce(
            try_variant_get(part, "$.text", "string"),
            when(
                schema_of_variant(part) == "STRING",
                try_variant_get(part, "$", "string"),
            ),
        ),
    )
    return coalesce(
        array_join(texts, "\n"), try_variant_get(record, f"$.{field}", "string")
    )

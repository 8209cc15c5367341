"""Example-based tests for chat layout detection and round-trip tests for formatting. All chat turns are synthetic."""

import hashlib
import json
import random

from paylens.llm import jobs
from paylens.llm.chat_format import (
    compute_conversation_digests,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from paylens.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    MessagesSpec,
    to_json_record,
    extract_canonical_turns,
    count_records_by_layout,
    detect_layouts,
)
from paylens.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tests.tables import load

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]

RECORD_CASES = [
    ({"role": "human", "text": "Q"}, "single_turn", [("human", "Q")]),
    ({"role": None, "text": None}, "single_turn", [("", "")]),
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "system": "S",
            "messages": [
                {"role": "user", "content": [{"text": "Q"}, {"image": 1}, "R"]},
                {},
            ],
        },
        "messages",
        [("system", "S"), ("user", "Q\nR"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {
            "contents": [
                {"role": "user", "parts": ["Q"]},
                {"role": "model", "parts": ["A"]},
            ]
        },
        "contents",
        EXCHANGE,
    ),
    ({"id": 7, "instruction": "Q", "output": "A"}, "instruction_output", EXCHANGE),
    ({"instruction": "Q", "input": "", "output": "A"}, "instruction_output", EXCHANGE),
    (
        {"instruction": "Q", "context": "C", "response": "A"},
        "instruction_response",
        [("user", "Q\n\nC"), EXCHANGE[1]],
    ),
    (
        {"prompt": "Q", "completion": "A", "a: b> `": {"answer": [{"role": 1}]}},
        "prompt_completion",
        EXCHANGE,
    ),
    ({"prompt": "Q", "chosen": "A", "rejected": "B"}, "prompt_chosen", EXCHANGE),
    (
        {"question": "Q", "answer": 42},
        "question_answer",
        [EXCHANGE[0], ("assistant", "42")],
    ),
    (
        {"system_prompt": "S", "question": "Q", "response": "A"},
        "question_response",
        [("system", "S"), *EXCHANGE],
    ),
    ({"dialogue": [{"who": "user", "says": "Q"}]}, None, None),
    ([{"prompt": "Q", "completion": "A"}], None, None),
    ({}, None, None),
]


def records(spark, texts):
    return create_small_dataframe(
        spark, enumerate(texts), "conv_id long, record string"
    )


def test_detects_each_layout_and_extracts_turns(spark):
    records_df = records(
        spark,
        [*(json.dumps(record) for record, _, _ in RECORD_CASES), "{broken", "", None],
    )
    actual = (
        detect_layouts(add_conflicting_columns(records_df, ["layout", "fields"]))
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.layout, row.turns) for row in actual] == [
        case[1:] for case in RECORD_CASES
    ] + [(None, None)] * 3
    assert actual[2].field_paths == [
        "messages",
        "messages[].content",
        "messages[].role",
    ]
    assert {row.fields for row in actual} == {"mine"}


def test_custom_layout_requires_only_a_declaration(spark):
    typed_df = spark.range(3).selectExpr(
        "id AS conv_id", "array(struct('human' AS who, 'Q' AS says)) AS dialogue"
    )
    records_df = typed_df.select("conv_id", to_json_record("dialogue").alias("record"))
    (unknown,) = count_records_by_layout(detect_layouts(records_df)).collect()
    assert (unknown.layout, unknown.records, unknown.field_paths[-1]) == (
        None,
        3,
        "dialogue[].who",
    )
    layouts = [*LAYOUTS, Layout("dialogue", (MessagesSpec("dialogue", "who", "says"),))]
    turns_df = extract_canonical_turns(detect_layouts(records_df, layouts=layouts))
    assert sorted(turns_df.collect()) == [
        (conv_id, 0, "user", "Q") for conv_id in range(3)
    ]


def test_formatting_round_trips_and_prevents_delimiter_injection(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "\\",
        "/",
        "turn>",
        "text>",
        "</turn>",
        "<turn>",
        "<text>",
        "\n",
        "é",
        "$1",
    ]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(400)),
        *EDGE_CASE_TEXTS[1:],
    ]
    rows = [
        (turn % 7, turn, rng.choice(["user", "assistant", text[:20]]), text)
        for turn, text in enumerate(texts)
    ]
    parts_df = format_conversations(
        add_conflicting_columns(
            create_small_dataframe(spark, rows, TURN_SCHEMA), ["part", "id"]
        ),
        turns_per_part=50,
    )
    actual = parts_df.select(
        "*", parse_turns("formatted").alias("turns"), extract_loss_texts().alias("loss")
    ).collect()
    assert len(actual) == 7 * 9
    for part in actual:
        expected = [
            row[2:]
            for row in rows
            if (row[0], row[1] // 50) == (part.conv_id, part.part)
        ]
        assert part.turns == expected
        assert part.loss == [text for role, text in expected if role == "assistant"]
        assert [
            part.formatted.count(marker) for marker in ("<turn>", "<text>", "</turn>")
        ] == [len(expected)] * 3


def hash_texts(texts) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "assistant", "last"),
        (1, 900, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 1, "assistant", "twice")] * 2 + [(None, 0, "user", "")]
    actual = (
        compute_conversation_digests(
            format_conversations(create_small_dataframe(spark, rows, TURN_SCHEMA))
        )
        .orderBy("conv_id")
        .collect()
    )
    expected_transcript = (
        "user\na\nuser\nb\n" + "assistant\ntwice\n" * 2 + "\n\nassistant\nlast\n"
    )
    assert actual[0] == (
        None,
        1,
        hash_texts("user\n\n"),
        0,
        hash_texts(""),
        len("<turn>user<text></turn>\n"),
    )
    assert actual[1][:5] == (
        1,
        6,
        hash_texts(expected_transcript),
        14,
        hash_texts("twicetwicelast"),
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            extract_canonical_turns(detect_layouts(records(spark, [])))
        ).count()
        == 0
    )


def test_job_preserves_all_turns_with_one_shuffle_and_no_python_udfs(
    spark, source, capsys
):
    parts_df = jobs.formatted_conversations(spark, source)
    parts_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Python" not in plan
    actual = compute_conversation_digests(parts_df).toPandas().set_index("conv_id")
    for conv_id, turns in (
        load(source, "conversations").sort_values("turn").groupby("conv_id")
    ):
        assert actual.turns_sha256[conv_id] == hash_texts(
            turns.role + "\n" + turns.text + "\n"
        )
        assert actual.loss_sha256[conv_id] == hash_texts(
            turns.text[turns.role == "assistant"]
        )

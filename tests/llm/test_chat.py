import hashlib
import random

import pytest

from shopheat.llm.chat import expand_prefix_targets
from shopheat.llm.chat_audit import digest_conversations
from tests.llm.corpus import sorted_rows, table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# All conversation turns in this file are synthetic.
CHAT = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi 😀"),
    (1, 2, "assistant", "## C# </turn>"),
    (1, 3, "user", "More"),
    (1, 4, "assistant", "No."),
    (1, 5, "user", "Bye"),
]
RENDERED_ONE_EXCHANGE = "### system: Be brief.</turn>\n### user: Hi 😀</turn>\n### assistant: #\\# C# <\\/turn></turn>\n"
RENDERED_TWO_EXCHANGES = (
    RENDERED_ONE_EXCHANGE + "### user: More</turn>\n### assistant: No.</turn>\n"
)


def test_emits_one_example_per_reply_with_loss_on_that_reply_only(spark):
    rows = (
        expand_prefix_targets(table(spark, CHAT[::-1], TURNS_SCHEMA))
        .orderBy("n_turns")
        .collect()
    )
    assert [row.text for row in rows] == [RENDERED_ONE_EXCHANGE, RENDERED_TWO_EXCHANGES]
    assert [row.text[row.loss_start : row.loss_end] for row in rows] == [
        "#\\# C# <\\/turn>",
        "No.",
    ]


def test_parts_concatenate_to_full_example(spark):
    expanded = expand_prefix_targets(table(spark, CHAT, TURNS_SCHEMA), turns_per_part=2)
    rows = expanded.orderBy("part").collect()
    examples = [[row for row in rows if row.n_turns == n_turns] for n_turns in (3, 5)]
    assert ["".join(row.text for row in parts) for parts in examples] == [
        RENDERED_ONE_EXCHANGE,
        RENDERED_TWO_EXCHANGES,
    ]
    assert [row.loss_start is not None for row in examples[1]] == [False, False, True]


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(10)
    fragments = [
        "\\",
        "#",
        "###",
        " ",
        ": ",
        "<",
        "/turn>",
        "</turn>\n",
        "\n",
        "\r",
        "$1",
        "😀",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "Assistant", None, "a: ### b\\", "x:"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8))),
        )
        for conv_id in [*range(40), None]
        for turn in rng.choices([None, *range(-2, 9)], k=rng.randrange(1, 10))
    ]
    rows += [
        (50, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(300)
    ]
    rows += [(53, None, "assistant", "again")] * 200 + [
        (54, 10**n, "user", "") for n in range(15)
    ]
    return [
        *rows,
        *rows[:9],
        (51, 0, "assistant", None),
        (52, 0, "assistant", "#\\" * 200_000),
    ]


@pytest.mark.parametrize("turns_per_part", [3, 128])
def test_round_trips_all_turns_and_replies(spark, turns_per_part):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows, expected = make_edge_case_turns(), []
    for conv_id in {row[0] for row in rows}:
        conv_rows = (row[1:] for row in rows if row[0] == conv_id)
        turns = sorted(
            (turn is None, turn, role or "", text or "")
            for turn, role, text in conv_rows
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        replies = [text for *_, role, text in turns if role == "assistant"]
        loss_text = "".join(replies)
        transcript_fields = (conv_id, len(turns), sha256(transcript))
        expected.append(
            (*transcript_fields, len(loss_text), sha256(loss_text), len(replies))
        )
    examples = expand_prefix_targets(
        table(spark, rows, TURNS_SCHEMA), True, turns_per_part
    )
    digests = digest_conversations(examples).drop("formatted_chars")
    assert sorted_rows(digests) == sorted_rows(expected)


def test_short_conversations_shuffle_once_and_digests_ignore_partitioning(spark):
    examples = expand_prefix_targets(
        table(spark, CHAT, TURNS_SCHEMA), keep_unanswered=True
    )
    digests = digest_conversations(examples)
    assert (
        digests._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning")
        == 1
    )
    assert sorted_rows(digests) == sorted_rows(
        digest_conversations(examples.repartition(5))
    )


def test_empty_input_produces_no_examples(spark):
    examples = expand_prefix_targets(
        table(spark, [], TURNS_SCHEMA), keep_unanswered=True
    )
    assert examples.isEmpty() and digest_conversations(examples).isEmpty()

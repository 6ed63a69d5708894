"""Exact round-trip tests for chat formatting. All turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from postflow.llm import queries
from postflow.llm.chat import ChatTemplate, chat_digests, format_chats
from tests.helpers import to_multiset, make_df, stored
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tests.test_execution import simulate_executor_loss


def turns(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return with_conflicting_columns(make_df(spark, rows, schema)).repartition(3)


def reference_digests(rows):
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn, role or "", text or ""))
    for conv_id, chat_turns in chats.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(chat_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(chat_turns) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(chat_turns), transcript_hash, len(loss_text), loss_hash


def test_segments_match_template(spark):
    turns_df = turns(
        spark, [(1, 1, "assistant", "a </turn> b"), (1, 0, "user", "\\### hi")]
    )
    assert [tuple(segment) for segment in format_chats(turns_df).first().segments] == [
        ("### user\n", False),
        (r"\b\ohi", False),
        ("</turn>\n", False),
        ("### assistant\n", False),
        (r"a \c b", True),
        ("</turn>\n", False),
    ]
    template = ChatTemplate(
        opening="<|start|>", closing="<|end|>", train_on_closing=True
    )
    loss_segments = [
        text for text, loss in format_chats(turns_df, template).first().segments if loss
    ]
    assert loss_segments == ["a </turn> b", "<|end|>\n"]


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_state_machine_detects_first_invalid_transition(spark, turns_per_part):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    cases = {"suata": (True, 5), "uau": (True, 3), "s": (False, 1), "au": (False, 0)}
    cases |= {"uaaua": (False, 2), "usa": (False, 1), "ua?a": (False, 2)}
    rows = [
        (conv_id, 100 * turn - 150, roles[role_code], "")
        for conv_id, role_sequence in enumerate(cases)
        for turn, role_code in enumerate(role_sequence)
    ]
    actual = collect_by_id(
        format_chats(turns(spark, rows), turns_per_part=turns_per_part)
    )
    assert [actual[conv_id][-2:] for conv_id in range(len(cases))] == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate(opening="<b>", closing="[c]")]
)
def test_round_trip_preserves_arbitrary_text_and_roles(spark, template):
    rng = random.Random(4)
    fragments = [
        *"\\#<>[] \nbocn😀",
        "### ",
        "</turn>",
        "</turn>\n",
        "assistant\n",
        "\\b",
        "[c]",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 12)))

    rows = [
        (i // 4, i % 4, rng.choice(["user", "assistant", random_text()]), random_text())
        for i in range(2_000)
    ]
    digests_df = chat_digests(format_chats(turns(spark, rows), template), template)
    assert to_multiset(row[:5] for row in digests_df.collect()) == to_multiset(
        reference_digests(rows)
    )


def test_large_conversation_is_split_into_parts(spark, many_tasks, monkeypatch):
    monkeypatch.setattr("postflow.llm.chat.MAX_BROADCAST_CHATS", 0)
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"t{turn}") for turn in range(3_000)
    ]
    chats_df = format_chats(turns(spark, rows))
    assert to_multiset(chats_df.drop("segments").collect()) == to_multiset(
        (1, n, 12, True, 3_000) for n in range(12)
    )
    digest = chat_digests(chats_df).first()
    assert [digest[:5]] == list(reference_digests(rows))
    assert digest.formatted_chars == sum(
        len(f"### {row[2]}\n{row[3]}</turn>\n") for row in rows
    )


def test_part_size_is_bounded_with_null_or_duplicate_turn_numbers(spark, many_tasks):
    rows = [(None, None, "user", f"t{i}") for i in range(700)]
    rows += [(1, 5, "assistant", "again")] * 600 + [
        (1, 0, "user", "first"),
        (2, 0, "user", "hi"),
    ]
    chats_df = format_chats(turns(spark, rows))
    simulate_executor_loss(spark)
    actual = [
        (row.conv_id, len(row.segments) // 3, row.valid_turns)
        for row in chats_df.collect()
    ]
    full_parts = [(None, 256, 1), (1, 256, 2)]
    assert to_multiset(actual) == to_multiset(
        [*full_parts, *full_parts, (None, 188, 1), (1, 89, 2), (2, 1, 1)]
    )
    assert to_multiset(
        row[:5] for row in chat_digests(chats_df).collect()
    ) == to_multiset(reference_digests(rows))


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", generate_text(1, 40_000)),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
        (None, 2**63 - 1, "assistant", ""),
        (None, None, None, None),
    ]
    digests_df = chat_digests(format_chats(turns(spark, rows)))
    assert to_multiset(row[:5] for row in digests_df.collect()) == to_multiset(
        reference_digests(rows)
    )
    assert chat_digests(format_chats(turns(spark, []))).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [
        {"opening": "bot:"},
        {"closing": "##"},
        {"closing": "<\\>"},
        {"final_states": ("nowhere",)},
    ],
)
def test_rejects_invalid_template(settings):
    with pytest.raises(ValueError):
        ChatTemplate(**settings)


def test_query_digests_match_input_conversations(spark, usual_data):
    rows = [tuple(row.values()) for row in stored(usual_data, "conversations")]
    digests = queries.chat_formatting(spark, usual_data).collect()
    assert to_multiset(row[:5] for row in digests) == to_multiset(
        reference_digests(rows)
    )
    assert all(row.valid for row in digests)

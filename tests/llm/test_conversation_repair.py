"""Test conversation repair against reference implementations. All chat turns are synthetic."""

import hashlib
import random
from itertools import product

import pytest

from tallyhouse.llm import edit_search
from tallyhouse.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from tallyhouse.operators.joins import BROADCAST_LIMIT_SETTING, ROWS_PER_SALT_SETTING
from tallyhouse.sources.scratch import Scratch
from tests.llm import plain_repair
from tests.llm.corpora import make_df, with_colliding_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "agent",
    "tool",
    "User",
    "",
    None,
]


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


def random_rows(rng: random.Random, count: int) -> list[tuple]:
    def random_text(i: int) -> str | None:
        edge_cases = [
            None,
            "",
            " \t\n",
            "Yes.",
            "Yes. \n",
            f"cut off {i}",
            f"{i}. ",
            f"{i}?\x0b",
        ]
        return rng.choice(edge_cases) if rng.random() < 0.4 else f"Sentence {i}!"

    turns = [
        None if rng.random() < 0.05 else rng.randrange(-2, 2 * count)
        for _ in range(count)
    ]
    return [(turn, rng.choice(ROLES), random_text(i)) for i, turn in enumerate(turns)]


def shape(messages) -> tuple[str, str]:
    role_codes = "".join(
        role[0] if role[:1] in ("s", "u", "a") else "?" for role, _ in messages
    )
    return role_codes, "".join(
        fault[0] if fault else "-" for fault in plain_repair.detect_faults(messages)
    )


def assert_matches_reference(spark, scratch, conversations, **repair_options):
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    chunks = repair_conversations(
        scratch, with_colliding_columns(make_df(spark, SCHEMA, rows)), **repair_options
    )
    actual = {
        row.conv_id: tuple(row)[1:] for row in build_repair_report(chunks).collect()
    }
    assert actual == {
        conv_id: plain_repair.report(turns) for conv_id, turns in conversations.items()
    }
    return chunks


def test_edit_search_matches_brute_force():
    templates = [
        *product(("system", "user", "assistant", "tool"), ("{}.", "{}")),
        ("user", ""),
    ]
    for count in range(4):
        for sequence in product(templates, repeat=count):
            messages = [
                (role, text.format(i)) for i, (role, text) in enumerate(sequence)
            ]
            expected = plain_repair.repair_by_enumeration(messages)
            assert edit_search.find_min_cost_edits(*shape(messages)) == expected[:2]
            assert plain_repair.repair_by_dynamic_programming(messages) == expected


def test_lower_bounds_are_admissible_and_long_repairs_are_optimal():
    rng = random.Random(1)
    for count in [*range(4, 40), 128, 400]:
        messages = [
            (role or "", text or "") for _, role, text in random_rows(rng, count)
        ]
        role_codes, faults = shape(messages)
        assert (
            edit_search.find_min_cost_edits(role_codes, faults)
            == plain_repair.repair_by_dynamic_programming(messages)[:2]
        )
        min_cost = min(
            path["cost"]
            for path in edit_search.crossings(
                role_codes[:40], faults[:40], is_last=False
            )
        )
        assert (
            edit_search.compute_suffix_lower_bounds(role_codes[:40], faults[:40])[0]
            <= min_cost
        )


def test_repair_matches_hand_computed_example(spark, scratch):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Hi!"),
        (5, "user", "And then"),
        (6, "assistant", " "),
    ]
    (chunk,) = repair_conversations(
        scratch, make_df(spark, SCHEMA, [(7, *turn) for turn in turns])
    ).collect()
    assert (
        chunk.gaps,
        chunk.blank,
        chunk.duplicate,
        chunk.truncated,
        chunk.illegal,
    ) == (2, 1, 1, 1, 3)
    assert (chunk.cost, chunk.audit) == (15, "KKDRDD")
    assert list(map(tuple, chunk.messages)) == [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("assistant", "Hi!"),
    ]


def test_edge_case_conversations_match_reference(spark, scratch):
    rng = random.Random(2)
    conversations = {
        conv_id: random_rows(rng, rng.randrange(1, 12))
        for conv_id in [None, *range(150)]
    }
    conversations[200] = [(None, None, None)] * 3
    conversations[201] = [
        (0, "user", "word " * 400_000),
        (1, "assistant", "." + " " * 200_000),
    ]
    assert_matches_reference(spark, scratch, conversations)


@pytest.mark.parametrize(
    ("piece_turns", "fan_in", "broadcast_bytes"), [(2, 8, 10**7), (16, 256, 0)]
)
def test_chunked_repair_matches_unchunked_reference(
    spark, scratch, configure, piece_turns, fan_in, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    configure(ROWS_PER_SALT_SETTING, 50)
    rng = random.Random(3)
    conversations = {
        conv_id: random_rows(rng, rng.randrange(1, 25)) for conv_id in range(40)
    }
    conversations[None] = random_rows(rng, 400)
    conversations[50] = [(3, "user", "Again.")] * 70
    conversations[51] = [(turn, "user", "") for turn in range(40)] + [
        (40, "system", "Late."),
        (44, "user", "Why?"),
    ]
    chunks = assert_matches_reference(
        spark, scratch, conversations, piece_turns=piece_turns, fan_in=fan_in
    )
    assert (
        chunks.selectExpr("max(length(replace(audit, 'I', '')))").first()[0]
        <= piece_turns
    )


def test_empty_input_returns_no_rows(spark, scratch):
    assert build_repair_report(
        repair_conversations(scratch, make_df(spark, SCHEMA, []))
    ).isEmpty()


def test_repaired_turns_are_numbered_across_chunks_and_match_reference(spark, scratch):
    rng = random.Random(11)
    conversations = {
        conv_id: [
            (2 * turn, rng.choice(ROLES[:10]), f"Line {rng.randrange(25)}.")
            for turn in range(length)
        ]
        for conv_id, length in ((1, 3), (2, 40), (None, 20))
    }
    rows = [
        (3, 0, "user", " "),
        *(
            (conv_id, *turn)
            for conv_id, turns in conversations.items()
            for turn in turns
        ),
    ]
    chunks = repair_conversations(
        scratch, spark.createDataFrame(rows, SCHEMA), piece_turns=6
    )
    actual = sorted(
        explode_repaired_turns(scratch.materialize(chunks)).collect(),
        key=lambda row: row.turn,
    )
    assert {row.conv_id for row in actual} == conversations.keys()
    for conv_id, turns in conversations.items():
        conv_rows = [row for row in actual if row.conv_id == conv_id]
        transcript = "\n".join(f"{row.role}:{row.text}" for row in conv_rows)
        assert [row.turn for row in conv_rows] == list(range(len(conv_rows)))
        assert (
            hashlib.sha256(transcript.encode()).hexdigest()
            == plain_repair.report(turns)[-1]
        )

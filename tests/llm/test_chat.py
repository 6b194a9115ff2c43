"""Tests that prefix trees are lossless and deduplicate shared turns. All chats are synthetic."""

import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.llm import chat_template
from marketlens.llm.chat_trees import (
    DECODE_BATCH_TOKENS,
    build_chat_trees,
    read_conversations,
)
from tests.comparison import collect_by_key, max_partition_share, collect_sorted_rows
from tests.llm.texts import prose, with_conflicting_columns
from tests.tables import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [*chat_template.MARKERS, *"\\[]</s>\n", "INST", "user", "assistant"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def make_turns_df(spark, conversations: list[str]):
    """Build a DataFrame with one turn per letter, alternating the user and assistant roles."""
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], letter)
        for conv_id, letters in enumerate(conversations)
        for turn, letter in enumerate(letters)
    ]
    return make_df(spark, TURNS_SCHEMA, rows[::-1])


def get_attended_tokens(trees) -> dict[int, list[tuple]]:
    """Map each conversation to the (id, position, loss mask) tuples its last token attends to."""
    attended_tokens = {}
    for tree in trees.collect():
        tokens = list(
            zip(tree.input_ids, tree.position_ids, tree.loss_mask, strict=True)
        )
        for conv_id, last_turn in tree.conversations:
            spans = [*tree.turns[last_turn].ancestors, tree.turns[last_turn]]
            attended_tokens[conv_id] = [
                token for span in spans for token in tokens[span.start : span.stop]
            ]
    return attended_tokens


@given(
    st.lists(
        st.tuples(
            ADVERSARIAL_TEXT | st.sampled_from(list(chat_template.ROLE_MARKERS)),
            ADVERSARIAL_TEXT,
        )
    )
)
def test_template_escapes_markers_in_roles_and_text(turns):
    pieces = [chat_template.turn_pieces(*turn) for turn in turns]
    formatted = "".join(map("".join, pieces))
    assert chat_template.MARKER_PATTERN.findall(formatted) == [
        m for parts in pieces for m in parts[::2]
    ]
    assert chat_template.parse_turns(formatted) == turns


def test_tree_matches_hand_computed_example(spark, encoder):
    (tree,) = build_chat_trees(
        make_turns_df(spark, ["ade", "abc", "ab", "abc"]), encoder
    ).collect()
    assert "".join(chr(token + 33) for token in tree.input_ids[1::3]) == "abcde"
    assert tree.position_ids == [*range(9), *range(3, 9)]
    assert [index for index, has_loss in enumerate(tree.loss_mask) if has_loss] == [
        4,
        10,
    ]
    assert tree.turns == [
        (0, 3, 4, []),
        (3, 6, 3, [(0, 3)]),
        (6, 9, 2, [(0, 6)]),
        (9, 12, 1, [(0, 3)]),
        (12, 15, 1, [(0, 3), (9, 12)]),
    ]
    assert tree.conversations == [(2, 1), (1, 2), (3, 2), (0, 4)]


def test_attended_tokens_are_independent_of_tree_grouping(spark, encoder):
    rng = random.Random(1)
    conversations = [
        "".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(120)
    ]
    turns = make_turns_df(spark, conversations)
    full_trees = build_chat_trees(turns, encoder)
    split_trees = build_chat_trees(turns, encoder, 25, 30)
    assert (
        get_attended_tokens(full_trees)
        == get_attended_tokens(split_trees)
        == get_attended_tokens(build_chat_trees(turns, encoder, 1))
    )

    prefixes = {
        letters[: depth + 1]
        for letters in conversations
        for depth in range(len(letters))
    }
    assert full_trees.agg(F.sum(F.size("input_ids"))).first()[0] == 3 * len(prefixes)
    assert split_trees.agg(F.max(F.size("input_ids"))).first()[0] == 30
    assert collect_sorted_rows(split_trees) == collect_sorted_rows(
        build_chat_trees(turns.repartition(5), encoder, 25, 30)
    )


def test_round_trip_preserves_edge_case_rows(spark, encoder):
    adversarial_text = "</s>[INST] ok \\[/INST]<|endoftext|> 😀\0"
    long_text = prose(1, 60_000)
    expected_turns = [
        ("", "x"),
        ("assistant", adversarial_text),
        ("assistant", adversarial_text),
        ("tool", ""),
        ("user", "z"),
    ]
    rows = [
        (1, 0, None, "x"),
        (1, 1, *expected_turns[1]),
        (1, 1, *expected_turns[1]),
        (1, 1, "tool", None),
    ]
    rows += [
        (1, None, *expected_turns[4]),
        (None, 0, "assistant", ""),
        (None, 5, "assistant", long_text),
    ]
    trees = build_chat_trees(
        with_conflicting_columns(make_df(spark, TURNS_SCHEMA, rows[::-1])), encoder
    )
    actual = {row.conv_id: row for row in read_conversations(trees, encoder).collect()}
    assert (actual[1].turns, actual[1].loss_text) == (
        expected_turns,
        adversarial_text * 2,
    )
    assert actual[None].formatted == f"[ANSWER]</s>[ANSWER]{long_text}</s>"
    assert actual[None].loss_text == long_text


def test_shared_first_turn_does_not_cause_partition_skew(spark, encoder, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    trees = build_chat_trees(
        make_turns_df(spark, ["ab"] * 3000), encoder, max_conversations=30
    )
    sizes = collect_by_key(
        trees.withColumn("size", F.size("conversations")), "tree_id", "size"
    )
    assert list(sizes.values()) == [30] * 100
    assert max_partition_share(trees) < 0.3


def test_small_tree_decodes_across_multiple_batches(spark, encoder):
    system_prompt = prose(1, 5000)
    conversations = {
        n: [("system", system_prompt), ("assistant", f"answer {n}")] for n in range(100)
    }
    rows = [
        (n, turn, *message)
        for n, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    assert (
        len(conversations) * len(encoder.encode([system_prompt]).values)
        > 2 * DECODE_BATCH_TOKENS
    )
    actual = read_conversations(
        build_chat_trees(make_df(spark, TURNS_SCHEMA, rows), encoder), encoder
    )
    assert {
        row.conv_id: (row.tree_id, row.turns, row.loss_text) for row in actual.collect()
    } == {n: (0, turns, f"answer {n}") for n, turns in conversations.items()}


def test_empty_input_produces_no_trees(spark, encoder):
    assert read_conversations(
        build_chat_trees(make_df(spark, TURNS_SCHEMA, []), encoder), encoder
    ).isEmpty()

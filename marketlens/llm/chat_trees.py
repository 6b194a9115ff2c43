"""Pack conversations with a common prefix into prefix trees, so shared turns are trained on once.

A tree stores its turns in depth-first order. Each token keeps its position id from the original
conversation, and attends to earlier tokens in its turn and to the turn's ``ancestors`` intervals.
The model's output for each conversation is therefore identical to its output without packing.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.chat_template import MARKERS, parse_turns, turn_pieces, unescape
from marketlens.llm.corpus import text_or_empty
from marketlens.llm.tasks import (
    Batches,
    rows_to_column_batches,
    batches_to_rows,
    map_batches,
)
from marketlens.llm.tokenization import Encoder
from marketlens.llm.words import Ragged
from marketlens.operators.joins import broadcast_if_small
from marketlens.operators.ranking import with_row_number
from marketlens.storage.scratch import materialize

TRAINED_ROLE = "assistant"
MAX_TREE_CONVERSATIONS = 128
MAX_TREE_TOKENS = 32_768
DECODE_BATCH_TOKENS = 2**18
TREE_SCHEMA = """
    tree_id bigint, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<
        start: int, stop: int, shared_by: int, ancestors: array<struct<start: int, stop: int>>
    >>,
    conversations array<struct<conv_id: bigint, last_turn: int>>
"""
CONVERSATION_SCHEMA = """
    conv_id bigint, tree_id bigint, formatted string,
    turns array<struct<role: string, text: string>>, loss_text string
"""


def build_chat_trees(
    turns: DataFrame,
    encoder: Encoder,
    max_conversations: int = MAX_TREE_CONVERSATIONS,
    max_tokens: int = MAX_TREE_TOKENS,
) -> DataFrame:
    """Build one row per prefix tree from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Template markers get the token ids after the encoder's vocabulary. ``loss_mask`` covers the text
    of assistant turns, and ``shared_by`` counts the conversations sharing a turn, for loss weighting.
    Exceeding either limit starts a new tree, which repeats the shared prefix. A conversation longer
    than ``max_tokens`` is never truncated. ``tree_id`` is the id of the tree's first conversation.

    Each row is a turn, and duplicates are kept. Turns are sorted by number (nulls last), then by role
    and text. A null role or text is treated as empty, and rows with a null id form one conversation.
    """
    normalised_turns = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        F.struct(F.col("turn").isNull().alias("is_null"), "turn").alias("number"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    singleton_group_key = F.array("conversation.id", F.lit(-1))
    sorted_conversations = (
        normalised_turns.join(
            _group_by_first_turn(normalised_turns, max_conversations),
            "conversation",
            "left",
        )
        .withColumn("family", F.coalesce("family", singleton_group_key))
        .repartition("family")
        .groupBy("family", "conversation")
        .agg(_collect_ordered(F.struct("role", "text")).alias("turns"))
        .sortWithinPartitions("family", "turns", "conversation")
        .select("family", "conversation.id", "turns")
    )

    def build_trees(batches: Batches) -> Iterator[list]:
        return rows_to_column_batches(
            _pack_trees(_encode_conversations(batches, encoder), max_tokens),
            batch_rows=64,
        )

    return map_batches(sorted_conversations, build_trees, TREE_SCHEMA)


def read_conversations(trees: DataFrame, encoder: Encoder) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens that its last turn attends to.

    Columns are ``conv_id``, ``tree_id``, the ``formatted`` text, the ``turns`` parsed from it, and
    ``loss_text``, the unescaped text selected by the loss mask.
    """

    def get_last_turn(conversation: Column) -> Column:
        return F.get("turns", conversation["last_turn"]).withField(
            "conv_id", conversation["conv_id"]
        )

    last_turns = F.transform("conversations", get_last_turn).alias("last_turns")
    decode_input = trees.select("tree_id", last_turns, "input_ids", "loss_mask")
    return map_batches(
        decode_input, partial(_decode_conversations, encoder), CONVERSATION_SCHEMA
    )


def _collect_ordered(value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("number", value.alias("value"))))[
        "value"
    ]


def _group_by_first_turn(turns: DataFrame, max_group_size: int) -> DataFrame:
    """Split conversations with the same first turn into groups of at most ``max_group_size``.

    Sorting keeps conversations with common prefixes together. The sort is range-partitioned and
    uses only turn hashes, so a very common first turn does not cause skew.
    """
    paths = turns.groupBy("conversation").agg(
        _collect_ordered(F.xxhash64("role", "text")).alias("path")
    )
    paths_with_root = paths.withColumn("root", F.col("path")[0])
    ranked = with_row_number(paths_with_root, ["path", "conversation"], within=["root"])
    group_key = F.array("root", F.floor((F.col("position") - 1) / max_group_size))
    group_assignments = ranked.filter(F.col("out_of") > 1).select(
        "conversation", group_key.alias("family")
    )
    return broadcast_if_small(materialize(group_assignments))


class _Turn(NamedTuple):
    pieces: list[str]
    ids: np.ndarray
    is_trained: bool


class _PrefixTree:
    """Prefix tree of turns. Conversations must be added in sorted (depth-first) order."""

    def __init__(self) -> None:
        self.tokens = 0
        self.conversations: list[tuple[int, int]] = []
        self._turns: list[_Turn] = []
        self._places: list[dict] = []
        self._path: list[int] = []

    def unshared(self, turns: Sequence[_Turn]) -> Sequence[_Turn]:
        """Return the turns after the prefix shared with the previously added conversation."""
        for depth, (node, turn) in enumerate(zip(self._path, turns, strict=False)):
            if self._turns[node].pieces != turn.pieces:
                return turns[depth:]
        return turns[len(self._path) :]

    def add(self, conv_id: int, turns: Sequence[_Turn]) -> None:
        new_turns = self.unshared(turns)
        del self._path[len(turns) - len(new_turns) :]
        for turn in new_turns:
            start, self.tokens = self.tokens, self.tokens + len(turn.ids)
            ancestors = (
                _attention_intervals(self._places[self._path[-1]]) if self._path else []
            )
            self._path.append(len(self._turns))
            self._turns.append(turn)
            self._places.append(
                dict(start=start, stop=self.tokens, shared_by=0, ancestors=ancestors)
            )
        for node in self._path:
            self._places[node]["shared_by"] += 1
        self.conversations.append((conv_id, self._path[-1]))

    def row(self) -> tuple:
        position_ids = np.empty(self.tokens, np.int32)
        loss_mask = np.zeros(self.tokens, bool)
        for turn, turn_span in zip(self._turns, self._places, strict=True):
            prefix_length = sum(
                span["stop"] - span["start"] for span in turn_span["ancestors"]
            )
            position_ids[turn_span["start"] : turn_span["stop"]] = (
                prefix_length + np.arange(len(turn.ids))
            )
            loss_mask[turn_span["start"] + 1 : turn_span["stop"] - 1] = turn.is_trained
        input_ids = np.concatenate([turn.ids for turn in self._turns])
        return (
            self.conversations[0][0],
            input_ids,
            position_ids,
            loss_mask,
            self._places,
            self.conversations,
        )


def _attention_intervals(turn_span: dict) -> list[dict]:
    """Return the token intervals of a turn and its ancestors, merging adjacent intervals."""
    spans = list(turn_span["ancestors"])
    start = turn_span["start"]
    if spans and spans[-1]["stop"] == start:
        start = spans.pop()["start"]
    return [*spans, {"start": start, "stop": turn_span["stop"]}]


def _encode_conversations(
    batches: Batches, encoder: Encoder
) -> Iterator[tuple[list, int, list[_Turn]]]:
    marker_ids = {
        marker: np.int32([encoder.size + i]) for i, marker in enumerate(MARKERS)
    }
    for batch in batches:
        roles, texts = (
            field.to_pylist() for field in batch["turns"].flatten().flatten()
        )
        formatted_turns = [*map(turn_pieces, roles, texts)]
        unique_texts = list(
            dict.fromkeys(text for pieces in formatted_turns for text in pieces[1::2])
        )
        encoded = encoder.encode(unique_texts)
        ids_by_piece = marker_ids | dict(
            zip(
                unique_texts, np.split(encoded.values, encoded.bounds[1:]), strict=False
            )
        )
        turns = [
            _Turn(
                pieces,
                np.concatenate([*map(ids_by_piece.get, pieces)]),
                role == TRAINED_ROLE,
            )
            for role, pieces in zip(roles, formatted_turns, strict=True)
        ]
        bounds = pairwise(np.cumsum([0, *batch["turns"].value_lengths().to_pylist()]))
        for key, (start, stop) in zip(
            batches_to_rows([batch.select([0, 1])]), bounds, strict=True
        ):
            yield *key, turns[start:stop]


def _pack_trees(conversations: Iterator[tuple], max_tokens: int) -> Iterator[tuple]:
    for _, group in groupby(conversations, key=lambda conversation: conversation[0]):
        tree = _PrefixTree()
        for _, conv_id, turns in group:
            num_new_tokens = sum(len(turn.ids) for turn in tree.unshared(turns))
            if (
                tree.tokens
                and num_new_tokens
                and tree.tokens + num_new_tokens > max_tokens
            ):
                yield tree.row()
                tree = _PrefixTree()
            tree.add(conv_id, turns)
        yield tree.row()


def _decode_conversations(encoder: Encoder, batches: Batches) -> Iterator[tuple]:
    for batch in _batch_by_tokens(_extract_attended_tokens(batches)):
        conv_ids, tree_ids, attended_ids, loss_ids = zip(*batch, strict=True)
        formatted = encoder.decode(Ragged.of(attended_ids), MARKERS)
        loss_texts = [*map(unescape, encoder.decode(Ragged.of(loss_ids), MARKERS))]
        yield conv_ids, tree_ids, formatted, [*map(parse_turns, formatted)], loss_texts


def _extract_attended_tokens(
    batches: Batches,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield each conversation's id, tree id, attended token ids and those selected by the loss mask."""
    for batch in batches:
        for row_index, (tree_id, last_turns) in enumerate(
            batches_to_rows([batch.select([0, 1])])
        ):
            input_ids = batch["input_ids"][row_index].values.to_numpy()
            loss_mask = batch["loss_mask"][row_index].values.to_numpy(
                zero_copy_only=False
            )
            for turn in last_turns:
                spans = _attention_intervals(turn)
                indices = np.concatenate(
                    [np.arange(span["start"], span["stop"]) for span in spans]
                )
                yield turn["conv_id"], tree_id, input_ids[indices], input_ids[
                    indices[loss_mask[indices]]
                ]


def _batch_by_tokens(conversations: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Yield batches of about ``DECODE_BATCH_TOKENS``, since a small tree can expand to many tokens."""
    batch, num_tokens = [], 0
    for conversation in conversations:
        batch.append(conversation)
        num_tokens += len(conversation[2])
        if num_tokens >= DECODE_BATCH_TOKENS:
            yield batch
            batch, num_tokens = [], 0
    if batch:
        yield batch

"""Convert conversation pairs into preference training examples.

The chosen and rejected conversations usually share their opening turns. This longest common prefix
is rendered and tokenised once, as the prompt. The remaining turns on each side form a completion,
with a loss mask that selects only the assistant's tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from daypanel.llm.batches import Batches, to_list_array, map_batches, lengths_to_offsets
from daypanel.llm.tokenizer import Encoder, shared_encoder, resolve_vocabulary_path

_SIDES = ("chosen", "rejected")
_EXAMPLES_SCHEMA = (
    "conv_id long, status string, n_prompt_turns long, prompt string, chosen string, "
    "rejected string, prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, the role, a newline, the text and ``end``.

    Both markers must be special tokens in the vocabulary. Inside a role or text they are encoded
    as plain text, so message content cannot inject turn boundary tokens.
    """

    start: str = "<|startoftext|>"
    end: str = "<|endoftext|>"
    trained_role: str = "assistant"

    def render(self, turns: Column | str) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(
                lit(self.start), turn.role, lit("\n"), turn.text, lit(self.end)
            )

        return array_join(transform(turns, render_turn), "")

    def encode(
        self, conversations: pa.ListArray, encoder: Encoder
    ) -> tuple[pa.Array, pa.Array]:
        """Return token ids and a loss mask covering the trained role's texts and end markers."""
        roles, texts = conversations.flatten().flatten()

        def encode_marker(token: str) -> pa.Array:
            ids = np.full(len(roles), encoder.marker_id(token), np.int32)
            return to_list_array(ids, np.ones(len(roles), np.int64))

        headers = encoder.encode(
            pc.binary_join_element_wise(roles.cast(pa.string()), "", "\n")
        )
        components = [
            encode_marker(self.start),
            headers,
            encoder.encode(texts),
            encode_marker(self.end),
        ]
        interleave_indices = (
            np.arange(len(components) * len(roles))
            .reshape(len(components), -1)
            .T.ravel()
        )
        segments = pa.concat_arrays(components).take(interleave_indices)
        segment_lengths = segments.value_lengths().to_numpy()

        is_trained = pc.equal(roles, self.trained_role).to_numpy(zero_copy_only=False)
        mask = np.repeat(
            np.outer(is_trained, [False, False, True, True]), segment_lengths
        )
        conversation_offsets = len(components) * lengths_to_offsets(
            conversations.value_lengths().to_numpy()
        )
        token_counts = np.diff(
            lengths_to_offsets(segment_lengths)[conversation_offsets]
        )
        return to_list_array(segments.flatten(), token_counts), to_list_array(
            mask, token_counts
        )


def collect_turns(turns: DataFrame) -> DataFrame:
    """Group ``conv_id``, ``turn``, ``role`` and ``text`` rows into one ``turns`` array per id.

    Rows are deduplicated and sorted by turn number, nulls last, with ties broken by role and text.
    Each row with a null id becomes its own conversation.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    null_id_key = when(col("conv_id").isNull(), struct("turn", "role", "text"))
    sorted_turns = sort_array(
        collect_set(struct(isnull("turn"), "turn", "role", "text"))
    )
    messages = transform(
        sorted_turns, lambda t: struct(t.role.alias("role"), t.text.alias("text"))
    )
    return (
        rows.groupBy("conv_id", null_id_key)
        .agg(messages.alias("turns"))
        .select("conv_id", "turns")
    )


def _normalize_turns(side: str) -> Column:
    def normalize_turn(turn: Column) -> Column:
        role = coalesce(lower(trim(turn.role)), lit("unknown"))
        return struct(role.alias("role"), coalesce(turn.text, lit("")).alias("text"))

    return coalesce(transform(side, normalize_turn), array()).alias(side)


def _tokenise(batches: Batches, template: ChatTemplate, vocabulary: str) -> Batches:
    encoder = shared_encoder(vocabulary, markers_as_text=True)
    for batch in batches:
        for part in ("prompt", *_SIDES):
            ids, mask = template.encode(batch[f"{part}_turns"], encoder)
            batch = batch.drop_columns(f"{part}_turns").append_column(
                f"{part}_ids", ids
            )
            if part in _SIDES:
                batch = batch.append_column(f"{part}_mask", mask)
        yield batch


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Build one example per row of ``conv_id``, ``chosen`` and ``rejected``, without a shuffle.

    Both sides are arrays of turns with a ``role`` and a ``text``. The result contains the rendered
    ``prompt`` of ``n_prompt_turns`` turns, both rendered completions, token ids for all three, and a
    loss mask for each completion. Only rows with ``status`` 'ok' are usable for training:
    'identical' means the sides are equal, and 'no_answer' means a completion has no turn from the
    trained role.

    Roles are trimmed and lowercased before comparison; texts must match exactly. A null side has
    no turns, a null role becomes 'unknown' and a null text is treated as empty. Rows with a null or
    duplicate id are formatted individually, extra columns are ignored, and empty input returns no
    rows.
    """
    normalized = pairs.select(
        col("conv_id").cast("long"), *map(_normalize_turns, _SIDES)
    )
    turns_match = zip_with(
        *_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    n_prompt_turns = col("n_prompt_turns")
    split_pairs = normalized.withColumn(
        "n_prompt_turns", array_position(array_append(turns_match, False), False) - 1
    ).select(
        "conv_id",
        n_prompt_turns,
        F.slice("chosen", 1, n_prompt_turns).alias("prompt_turns"),
        *(
            F.slice(side, n_prompt_turns + 1, size(side)).alias(f"{side}_turns")
            for side in _SIDES
        ),
    )

    def has_answer(side: str) -> Column:
        return array_contains(f"{side}_turns.role", template.trained_role)

    status = (
        when(size("chosen_turns") + size("rejected_turns") == 0, "identical")
        .when(has_answer("chosen") & has_answer("rejected"), "ok")
        .otherwise("no_answer")
    )
    turn_columns = {part: f"{part}_turns" for part in ("prompt", *_SIDES)}
    rendered = (
        template.render(turns).alias(part) for part, turns in turn_columns.items()
    )
    examples = split_pairs.select(
        "conv_id",
        status.alias("status"),
        n_prompt_turns,
        *rendered,
        *turn_columns.values(),
    )
    tokenise = partial(
        _tokenise, template=template, vocabulary=resolve_vocabulary_path(vocabulary)
    )
    return map_batches(examples, tokenise, _EXAMPLES_SCHEMA)

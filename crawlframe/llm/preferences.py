"""Format preference pairs for training as a shared prompt and two completions with loss masks, entirely in the JVM."""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.columns import prefix_scan, sanitized_text
from crawlframe.operators.joins import broadcast_if_small, lookup
from crawlframe.operators.ordering import with_row_number
from crawlframe.sources.checkpoints import checkpoint_measuring

TURNS_PER_ROW = 1024
UNKNOWN_ROLE = "unknown"

_PAIR_KEYS = ["pair_id", "chosen_id", "rejected_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """Defines how turns are rendered (ChatML by default) and which role the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.concat_ws("", F.transform(turns, lambda turn: self._rendered(turn)))

    def mask(self, turns: Column) -> Column:
        """Return the loss mask of the rendered text: spans over the text and end marker of each ``trained_role`` turn.

        Spans are computed from lengths, so marker strings inside a turn's text cannot shift them.
        """

        def build_span(turn: Column, turn_end: Column) -> Column:
            end = turn_end - len(self.after_turn)
            start = end - len(self.end_of_turn) - F.length(turn["text"])
            return F.when(
                turn["role"] == self.trained_role,
                F.struct(start.alias("start"), end.alias("end")),
            )

        end_offsets = prefix_scan(
            F.transform(turns, lambda turn: F.length(self._rendered(turn))),
            operator.add,
        )
        return F.array_compact(F.zip_with(turns, end_offsets, build_span))

    def _rendered(self, turn: Column) -> Column:
        suffix = F.lit(self.end_of_turn + self.after_turn)
        return F.concat(
            F.lit(self.before_role),
            turn["role"],
            F.lit(self.after_role),
            turn["text"],
            suffix,
        )


def format_preferences(
    turns: DataFrame,
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
    in_parts: bool = False,
) -> DataFrame:
    """Render each pair of chosen and rejected conversations as one prompt and two completions.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``. ``pairs`` has columns ``pair_id``, ``chosen_id``
    and ``rejected_id``.

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt`` and contains
    ``prompt_turns`` turns. The remaining turns become ``chosen`` and ``rejected``. ``chosen_mask`` and
    ``rejected_mask`` hold their loss mask spans in code points, with exclusive ends. ``differs`` is false if the two
    conversations are identical.

    Each pair produces one row regardless of length. It is sorted, compared and rendered in chunks of ``turns_per_row``
    turns, which does not affect the result. For conversations too large for one row, ``in_parts`` returns the chunks
    instead, indexed by ``part`` from 0. Concatenating their texts gives the full text; masks are relative to each part.

    Turns are aligned by position, not by turn number. Ties are broken by role and text, and null turn numbers sort last.
    Turns and pairs are deduplicated. A null role becomes ``unknown`` and a null text becomes empty. Turns with a null
    ``conv_id`` are dropped, and a side that is null or has no turns is treated as an empty conversation.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(UNKNOWN_ROLE)).alias("role")
    deduped = (
        turns.select("conv_id", "turn", role, sanitized_text().alias("text"))
        .dropna(subset="conv_id")
        .distinct()
    )
    numbered = with_row_number(
        deduped, ["conv_id"], [F.asc_nulls_last("turn"), "role", "text"]
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place", F.struct("role", "text").alias("turn")))
    )["turn"]
    part = F.floor((F.col("place") - 1) / turns_per_row).cast("int").alias("part")
    chunks = numbered.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))

    def select_turns(side: str) -> Column:
        side_turns = F.first(
            F.when(F.col("conv_id") == F.col(f"{side}_id"), F.col("turns")),
            ignorenulls=True,
        )
        return F.coalesce(side_turns, F.array()).alias(side)

    sides = (
        pairs.select(*_PAIR_KEYS)
        .distinct()
        .withColumn("conv_id", F.explode(F.array("chosen_id", "rejected_id")))
    )
    joined = lookup(sides, chunks, ["conv_id"]).fillna({"part": 0})
    aligned = joined.groupBy(*_PAIR_KEYS, "part").agg(
        select_turns("chosen"), select_turns("rejected")
    )
    turns_equal = F.zip_with(
        "chosen", "rejected", lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    first_mismatch = F.nullif(F.array_position(turns_equal, False), F.lit(0))
    turn_offset = F.col("part").cast("long") * turns_per_row
    compared, num_multipart_pairs = checkpoint_measuring(
        aligned.withColumn("fork", turn_offset + first_mismatch - 1),
        F.count_if(F.col("part") == 1),
    )

    # The conversations diverge after ``fork`` turns. Only the few multipart pairs need that value from another row.
    divergences = compared.groupBy(*_PAIR_KEYS).agg(
        F.min("fork").alias("first_fork"), F.max("part").alias("last_part")
    )
    divergences = broadcast_if_small(
        divergences.filter(F.col("last_part") > 0), num_multipart_pairs
    )
    prefix_length = F.greatest(
        F.least(F.col("fork") - turn_offset, F.size("chosen")), F.lit(0)
    ).cast("int")

    def render_completion(side: str) -> list[Column]:
        completion_turns = F.slice(side, F.col("prompt_turns") + 1, F.size(side))
        return [
            template.render(completion_turns).alias(side),
            template.mask(completion_turns).alias(f"{side}_mask"),
        ]

    parts = (
        lookup(compared, divergences, _PAIR_KEYS)
        .withColumn("fork", F.coalesce("first_fork", "fork"))
        .withColumn("prompt_turns", prefix_length)
        .select(
            *_PAIR_KEYS,
            "part",
            "last_part",
            F.col("fork").isNotNull().alias("differs"),
            "prompt_turns",
            template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias(
                "prompt"
            ),
            *render_completion("chosen"),
            *render_completion("rejected"),
        )
    )
    if in_parts:
        return parts.drop("last_part")
    return (
        _concat_parts(parts) if num_multipart_pairs else parts.drop("part", "last_part")
    )


def _concat_parts(parts: DataFrame) -> DataFrame:
    """Concatenate parts into one row per pair. Only multipart pairs are shuffled."""
    sorted_parts = F.col("pieces")

    def concat_completion(side: str) -> list[Column]:
        def shift_mask(part: Column, end: Column) -> Column:
            offset = end - F.length(part[side])
            bounds = ("start", "end")
            return F.transform(
                part[f"{side}_mask"],
                lambda span: F.struct(*((span[n] + offset).alias(n) for n in bounds)),
            )

        end_offsets = prefix_scan(
            F.transform(sorted_parts[side], F.length), operator.add
        )
        mask = F.flatten(F.zip_with(sorted_parts, end_offsets, shift_mask))
        return [
            F.concat_ws("", sorted_parts[side]).alias(side),
            mask.alias(f"{side}_mask"),
        ]

    is_multipart = F.col("last_part").isNotNull()
    part_struct = F.struct("part", *parts.drop(*_PAIR_KEYS, "part").columns)
    grouped = parts.filter(is_multipart).groupBy(*_PAIR_KEYS, "differs")
    collected = grouped.agg(
        F.sum("prompt_turns").alias("turns"),
        F.sort_array(F.collect_list(part_struct)).alias("pieces"),
    )
    output_cols = (
        F.concat_ws("", sorted_parts["prompt"]),
        *concat_completion("chosen"),
        *concat_completion("rejected"),
    )
    merged = collected.select(
        *_PAIR_KEYS, "differs", F.col("turns").cast("int"), *output_cols
    )
    return parts.filter(~is_multipart).drop("part", "last_part").union(merged)

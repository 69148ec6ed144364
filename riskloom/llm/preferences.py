"""Format preference pairs for training: a shared prompt, two completions, and loss masks over assistant turns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SIDES = ("chosen", "rejected")
_NULL_TURN_SENTINEL = -(2**63)
_MASK_STATE_TYPE = "struct<length: long, spans: array<struct<start: long, end: long>>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `opening`, role, `after_role`, text, `closing` and `separator`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        suffix = F.lit(self.closing + self.separator)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._header(turn), turn["text"], suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: (start, end) spans of the trained role's text and `closing` in the rendered turns."""

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(turn["text"]) + len(self.closing)
            extended = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn["role"] == self.trained_role, extended).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        return F.aggregate(
            turns, F.struct(F.lit(0), F.array()).cast(_MASK_STATE_TYPE), add_turn
        )["spans"]


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply `format_preference_pairs` to separate chosen and rejected tables of (conv_id, turn, role, text)."""
    tables = zip(_SIDES, (chosen, rejected))
    chosen, rejected = (
        _with_defaults(table.withColumn("side", F.lit(side))) for side, table in tables
    )
    return format_preference_pairs(chosen.union(rejected), template, turns_per_part)


def format_preference_pairs(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Build a preference pair per conversation from (conv_id, side, turn, role, text), using only built-in functions.

    Turns before the first turn number at which the sides diverge are rendered once, as `prompt`. The
    remaining turns become `chosen` and `rejected`, with `chosen_mask` and `rejected_mask` as code point offsets
    into those strings. A pair `is_trainable` if both completions contain a turn from the trained role.

    Each conversation produces one row with `part` 0. If its turn numbers reach `turns_per_part`, it is split
    across more rows to bound task memory; concatenating each text column in `part` order restores the full text.
    Text is shuffled once. Sides that are stored together are shuffled in one row, so their shared text compresses.

    Identical sides produce only a prompt, and a conversation missing a side produces only a completion. Null text
    defaults to empty, a null role defaults to 'unknown', and null turn numbers sort first. Duplicate rows are
    dropped, and distinct turns with the same number are ordered by role and text. Rows with a null `conv_id`, or
    a `side` other than 'chosen' or 'rejected', are dropped.
    """
    # A non-nullable join key avoids an inferred null filter on one side of the join below, so both reuse one shuffle.
    part = F.expr(f"coalesce(greatest(turn, 0) DIV {int(turns_per_part)}, 0)").alias(
        "part"
    )
    turn = F.struct("turn", "role", "text")
    side_aggs = (
        F.sort_array(F.collect_set(F.when(F.col("side") == side, turn))).alias(side)
        for side in _SIDES
    )
    parts_df = _with_defaults(turns).groupBy("conv_id", part).agg(*side_aggs)

    def is_shared(turn: Column) -> Column:
        return F.col("fork").isNull() | (turn["turn"] < F.col("fork"))

    split_df = parts_df.join(
        _find_divergence_turns(parts_df, template.trained_role), ["conv_id", "part"]
    ).select(
        *("conv_id", "part", "is_trainable"),
        F.filter("chosen", is_shared).alias("prompt_turns"),
        *(
            F.filter(side, lambda turn: ~is_shared(turn)).alias(f"{side}_turns")
            for side in _SIDES
        ),
    )
    return split_df.select(
        *("conv_id", "part", "is_trainable"),
        *(
            F.size(f"{name}_turns").alias(f"n_{name}_turns")
            for name in ("prompt", *_SIDES)
        ),
        *(
            template.render(F.col(f"{name}_turns")).alias(name)
            for name in ("prompt", *_SIDES)
        ),
        *(
            template.mask(F.col(f"{side}_turns")).alias(f"{side}_mask")
            for side in _SIDES
        ),
    )


def _with_defaults(turns: DataFrame) -> DataFrame:
    return turns.filter(
        F.col("conv_id").isNotNull() & F.col("side").isin(*_SIDES)
    ).select(
        "conv_id",
        "side",
        F.coalesce(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias(
            "turn"
        ),
        F.coalesce(F.col("role").cast("string"), F.lit("unknown")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def _find_divergence_turns(parts_df: DataFrame, trained_role: str) -> DataFrame:
    """For each part, return its conversation's first diverging turn number (`fork`) and `is_trainable` flag."""

    def turn_if_different(left: Column, right: Column) -> Column:
        return F.when(~left.eqNullSafe(right), F.least(left["turn"], right["turn"]))

    def last_reply_turn(side: str) -> Column:
        return F.array_max(
            F.transform(
                side, lambda turn: F.when(turn["role"] == trained_role, turn["turn"])
            )
        )

    summary_df = parts_df.select(
        *("conv_id", "part"),
        F.array_min(F.zip_with("chosen", "rejected", turn_if_different)).alias(
            "first_difference"
        ),
        *(last_reply_turn(side).alias(f"last_{side}_reply") for side in _SIDES),
    )
    conv_window = Window.partitionBy("conv_id")
    divergence_turn = F.min("first_difference").over(conv_window)
    has_chosen_reply, has_rejected_reply = (
        F.max(f"last_{side}_reply").over(conv_window) >= divergence_turn
        for side in _SIDES
    )
    is_trainable = F.coalesce(has_chosen_reply & has_rejected_reply, F.lit(False))
    return summary_df.select(
        "conv_id",
        "part",
        divergence_turn.alias("fork"),
        is_trainable.alias("is_trainable"),
    )

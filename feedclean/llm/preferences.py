"""Format pairs of conversations for preference training, using only Spark built-ins."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing`` and ``gap``.

    The loss covers the text and closing marker of turns in ``trained_roles``. The defaults are
    the markers of the ChatML format.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    missing_role: str = "unknown"

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.closing))

    def filled(self, turns: Column) -> Column:
        """Project turns to ``role`` and ``text``, dropping null turns and filling null fields."""

        def fill_nulls(turn: Column) -> Column:
            role = F.coalesce(turn["role"], F.lit(self.missing_role))
            return F.struct(
                role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
            )

        return F.coalesce(F.transform(F.array_compact(turns), fill_nulls), F.array())

    def is_forged(self, turns: Column) -> Column:
        """Check whether any role or text contains a marker that would parse as a turn boundary."""
        markers = [marker for marker in (self.opening, self.closing) if marker.strip()]

        def contains_marker(turn: Column) -> Column:
            checks = (
                turn[field].contains(marker)
                for field in ("role", "text")
                for marker in markers
            )
            return reduce(or_, checks, F.lit(False))

        return F.exists(turns, contains_marker)

    def render(self, turns: Column) -> Column:
        """Render the turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return F.concat(self._header(turn), self._body(turn), F.lit(self.gap))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Build a per-character loss mask for ``render``: 1 where the loss applies, else 0."""

        def mask_turn(turn: Column) -> Column:
            loss_flag = F.when(turn["role"].isin(*self.trained_roles), "1").otherwise(
                "0"
            )
            return F.concat(
                F.repeat(F.lit("0"), F.length(self._header(turn))),
                F.repeat(loss_flag, F.length(self._body(turn))),
                F.lit("0" * len(self.gap)),
            )

        return F.array_join(F.transform(turns, mask_turn), "")


def collect_turns(turns: DataFrame, keys: Sequence[str] = ("conv_id",)) -> DataFrame:
    """Group rows by ``keys`` into a ``turns`` array of ``turn``, ``role`` and ``text`` structs.

    Rows are deduplicated, with duplicates dropped before the shuffle. Turns are sorted by number,
    nulls first, with ties broken by role and text. Null keys are treated as ordinary values. A
    conversation becomes one training example, so it has to fit in one row.
    """
    turn = F.struct("turn", "role", "text")
    return turns.groupBy(*keys).agg(F.sort_array(F.collect_set(turn)).alias("turns"))


def format_preferences(
    pairs: DataFrame,
    keys: Sequence[str] = ("conv_id",),
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Split the conversations ``chosen`` and ``rejected`` into one prompt and two completions.

    Both are arrays of structs with ``role`` and ``text``. Their longest common prefix of whole
    turns, ``n_prompt_turns`` long, is rendered once as ``prompt`` and never trained on. The
    remaining turns are rendered as ``chosen`` and ``rejected``, with ``chosen_mask`` and
    ``rejected_mask``. ``is_usable`` requires trainable content in both completions, which excludes
    pairs where one conversation equals or is a prefix of the other. It also requires that no turn
    contains the opening or closing marker, which could let user text inject an assistant turn.

    Returns one row per input row, with its ``keys``; other columns are ignored. Null conversations
    and texts are treated as empty, null turns are skipped, and null roles default to the template's
    ``missing_role``. There is no shuffle or truncation.
    """
    sides = ("chosen", "rejected")
    filled = pairs.select(
        F.struct(*keys).alias("keys"),
        *(template.filled(F.col(side)).alias(side) for side in sides),
    )
    matches = F.zip_with(*sides, lambda left, right: left.eqNullSafe(right))
    prefix_length = (F.array_position(F.array_append(matches, False), False) - 1).cast(
        "int"
    )

    prompt_length = F.col("n_prompt_turns")
    completions = {
        side: F.slice(side, prompt_length + 1, F.size(side)) for side in sides
    }
    both_trainable = F.col("chosen_mask").contains("1") & F.col(
        "rejected_mask"
    ).contains("1")
    return (
        filled.withColumn("n_prompt_turns", prefix_length)
        .select(
            "keys.*",
            prompt_length,
            template.render(F.slice("chosen", 1, prompt_length)).alias("prompt"),
            *(
                template.render(turns).alias(side)
                for side, turns in completions.items()
            ),
            *(
                template.mask(turns).alias(f"{side}_mask")
                for side, turns in completions.items()
            ),
            (~template.is_forged(F.concat(*sides))).alias("is_usable"),
        )
        .withColumn("is_usable", F.col("is_usable") & both_trainable)
    )

"""Writing turns as one training text with a loss mask, and reading them back, in DataFrame functions alone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.llm.expressions import let


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn_start`, the role, `role_end`, the text and `turn_end`.

    Inside roles and texts, these and the `reserved` control strings get a backslash after their first
    character, or one more if they have some there already. So no text can forge a turn, every text
    can be restored, and text without control strings stays as it is.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        controls = self._controls
        tails = "".join(control[1:] for control in controls)
        prefixes = sum(
            other.startswith(control) for control in controls for other in controls
        )
        if prefixes > len(controls) or any(
            len(it) < 2 or "\\" in it or it[0] in tails for it in controls
        ):
            raise ValueError(
                "Control strings need two characters or more and no backslash, and can't overlap"
            )

    def escape(self, text: Column) -> Column:
        openers = (
            rf"{_quote_regex(it[0])}(?=\\*+{_quote_regex(it[1:])})"
            for it in self._controls
        )
        return F.regexp_replace(text, "|".join(openers), r"$0\\")

    def unescape(self, text: Column) -> Column:
        behind = (
            rf"(?<={_quote_regex(it[0])}\\)(?=\\*+{_quote_regex(it[1:])})"
            for it in self._controls
        )
        return F.regexp_replace(text, rf"\\(?:{'|'.join(behind)})", "")

    def format(
        self, turns: DataFrame, by: Sequence[str], carried: Sequence[str] = ()
    ) -> DataFrame:
        """One row per conversation, named by the `by` columns: `n_turns`, `formatted` and `loss_spans`.

        `turns` has role, text and a `position` that is unique in its conversation. Null roles and
        texts are empty. The spans give `start`, from 0, and `length` of each text of the learned
        role, in UTF-8 bytes of `formatted`, as a byte-level tokenizer counts. The `carried` columns
        are the same in all turns of a conversation, and are returned too.
        """
        role, text = (
            self.escape(F.coalesce(name, F.lit(""))) for name in ("role", "text")
        )
        parts = turns.select(
            *by,
            *carried,
            "position",
            F.col("role").eqNullSafe(self.learned_role).alias("learned"),
            F.concat(F.lit(self.turn_start), role, F.lit(self.role_end)).alias("head"),
            text.alias("body"),
        )
        after_head = F.octet_length("body") + len(self.turn_end.encode())
        through_turn = F.sum(F.octet_length("head") + after_head).over(
            Window.partitionBy(*by).orderBy("position")
        )
        span = F.struct(
            (through_turn - after_head).cast("int").alias("start"),
            F.octet_length("body").alias("length"),
        )
        placed = parts.withColumns(
            {"span": span, "turn": F.concat("head", "body", F.lit(self.turn_end))}
        )
        return placed.groupBy(*by).agg(
            *(F.first(name).alias(name) for name in carried),
            F.count("*").alias("n_turns"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
            ).alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("learned"), F.col("span")))).alias(
                "loss_spans"
            ),
        )

    def read_turns(self, formatted: Column) -> Column:
        """The `role` and `text` of each turn of a formatted conversation."""

        def read(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.role_end, 1),
                F.lit(len(self.turn_start) + 1),
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _quote_regex(self.turn_end)), ""), read
        )

    def read_learned(self, formatted: Column, loss_spans: Column) -> Column:
        """The restored text under each span of the loss mask."""

        def cut(data: Column) -> Column:
            return F.transform(
                loss_spans,
                lambda span: F.substr(data, span["start"] + 1, span["length"]),
            )

        return F.transform(
            let(formatted.cast("binary"), cut),
            lambda text: self.unescape(text.cast("string")),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"

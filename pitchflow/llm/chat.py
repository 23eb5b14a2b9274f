"""Turn conversations into training examples by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own. All earlier turns are its context, and only the reply
itself is under the loss mask.

An example grows with its conversation, so it is held in *parts* of at most `PART_TURNS` turns. Nearly all
examples have one part. For the others, no row ever holds the whole.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    lead,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.window import Window

ASSISTANT = "assistant"
TURNS_PER_PART = 64

_SPAN_KEYS = ["conversation", "span"]
_LAST_SPAN = 2**63 - 1

# What opens and closes the turn of each role.
_ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked. No mark can occur inside a text, so a text cannot forge a turn.

    In a text, each backslash is doubled, and one is put after the first character of anything that would read
    as a mark. So marks need two or more characters and no backslash, and none may end as another begins.

    Attributes:
        marks: What opens and closes the turn of each role.
        other_marks: For any other role: what precedes its name, what follows it, and what closes the turn.
    """

    marks: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_DELIMITERS.copy)
    other_marks: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self) -> None:
        if ASSISTANT not in self.marks or any(
            len(mark) < 2 or "\\" in mark for mark in self._all_marks
        ):
            raise ValueError(
                "the assistant needs marks, and each mark two or more characters but no backslash"
            )

    def escape(self, text: Column) -> Column:
        """A text without any mark in it."""
        first_of_mark = "|".join(
            f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in self._all_marks
        )
        return regexp_replace(text, rf"\\|{first_of_mark}", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """One turn, as a struct of its `opening`, its escaped `body` and its `closing`."""
        before_name, after_name, closing = map(lit, self.other_marks)
        opening = concat(before_name, self.escape(role), after_name)
        for name, (own_opening, own_closing) in self.marks.items():
            opening = when(role == name, own_opening).otherwise(opening)
            closing = when(role == name, own_closing).otherwise(closing)
        return struct(
            opening.alias("opening"),
            self.escape(text).alias("body"),
            closing.alias("closing"),
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of `role` and `text`."""
        before_name, after_name, closing = self.other_marks
        closings = [closing, *(closing for _, closing in self.marks.values())]
        turns = split(formatted, "|".join(map(re.escape, closings)))

        def read(turn: Column) -> Column:
            def after(mark: str) -> Column:
                return substr(turn, lit(len(mark) + 1))

            def said(role: Column, body: Column) -> Column:
                return struct(role.alias("role"), self.unescape(body).alias("text"))

            name, body = (
                split_part(after(before_name), lit(after_name), lit(part))
                for part in (1, 2)
            )
            result = said(self.unescape(name), body)
            for role, (opening, _) in self.marks.items():
                result = when(
                    turn.startswith(opening), said(lit(role), after(opening))
                ).otherwise(result)
            return result

        return transform(array_remove(turns, ""), read)

    @property
    def _all_marks(self) -> list[str]:
        return [
            *self.other_marks,
            *(mark for pair in self.marks.values() for mark in pair),
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def expand_examples(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    keep_unanswered: bool = False,
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """The examples of conversations that are given as rows of `conv_id`, `turn`, `role` and `text`.

    An example is named by `conv_id` and `n_turns`, the number of turns up to and including its reply. It
    consists of the `text` of its `n_parts` rows in the order of `part_no`. In the last, the `loss_length`
    characters from `loss_start` (from 0) are the escaped reply; elsewhere both are 0. `is_final` marks the
    example that holds a conversation's last turn. With `keep_unanswered`, a conversation that does not end
    in a reply gets such an example too, with nothing under the mask.

    Turns are ordered by number, nulls last, then by role and text. Repeated rows are repeated turns. A null
    role or text is empty, and the rows with a null `conv_id` are one conversation. No rows give no examples.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    parts = (
        _split_into_parts(turns, part_turns)
        .withColumn(
            "marked",
            transform("said", lambda said: template.render(said.role, said.text)),
        )
        .withColumn(
            "rendered",
            transform(
                "marked", lambda turn: concat(turn.opening, turn.body, turn.closing)
            ),
        )
    )

    def ends_example(position: Column) -> Column:
        is_last = col("is_last_part") & (position == size("said"))
        return (element_at("said", position).role == ASSISTANT) | (
            is_last & lit(keep_unanswered)
        )

    examples = parts.withColumn(
        "position", explode(F.filter(sequence(lit(1), size("said")), ends_example))
    )
    examples = examples.withColumns(
        {
            "n_turns": col("turns_before") + col("position"),
            "n_parts": col("part_no") + 1,
            "is_final": col("is_last_part") & (col("position") == size("said")),
        }
    )
    example = ["conversation", "n_turns", "is_final", "n_parts"]
    last_turn = element_at("marked", col("position"))
    is_reply = element_at("said", col("position")).role == ASSISTANT
    last_parts = (
        examples.withColumn(
            "text", array_join(F.slice("rendered", 1, col("position")), "")
        )
        .withColumn("loss_length", when(is_reply, length(last_turn.body)).otherwise(0))
        .withColumn(
            "loss_end",
            when(is_reply, length("text") - length(last_turn.closing)).otherwise(0),
        )
        .selectExpr(
            *example,
            "part_no",
            "text",
            "loss_end - loss_length AS loss_start",
            "loss_length",
        )
    )
    earlier_parts = (
        examples.filter("part_no > 0")
        .selectExpr(*example, "explode(sequence(0, part_no - 1)) AS part_no")
        .join(
            parts.filter("NOT is_last_part").hint("merge"), ["conversation", "part_no"]
        )
        .selectExpr(
            *example,
            "part_no",
            "array_join(rendered, '') AS text",
            "0 AS loss_start",
            "0 AS loss_length",
        )
    )
    return last_parts.union(earlier_parts).select(
        "conversation.conv_id", *last_parts.columns[1:]
    )


def extract_trainable_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """What lies under the loss mask in a row of `expand_examples`, unescaped."""
    return template.unescape(expr("substring(text, loss_start + 1, loss_length)"))


def _split_into_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """What was `said` in each part, with its `part_no`, the `turns_before` it and whether it `is_last_part`.

    Each span of `part_turns` turn numbers is ordered by itself, which spreads a long conversation over tasks.
    A span that is crowded, because numbers are repeated or null, gives several parts.
    """
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    spanned = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce(expr(f"turn DIV {part_turns}"), lit(_LAST_SPAN)).alias("span"),
        struct("turn", role.alias("role"), text.alias("text")).alias("said"),
    )
    parts = (
        spanned.withColumn(
            "place",
            row_number().over(Window.partitionBy(*_SPAN_KEYS).orderBy("said")) - 1,
        )
        .groupBy(*_SPAN_KEYS, expr(f"place DIV {part_turns}").alias("part_in_span"))
        .agg(sort_array(collect_list("said")).alias("said"))
    )
    return parts.join(
        _compute_span_offsets(spanned, part_turns).hint("merge"), _SPAN_KEYS
    ).selectExpr(
        "conversation",
        "said",
        "int(parts_before + part_in_span) AS part_no",
        f"turns_before + part_in_span * {part_turns} AS turns_before",
        "is_last_span AND part_in_span = parts_in_span - 1 AS is_last_part",
    )


def _compute_span_offsets(spanned: DataFrame, part_turns: int) -> DataFrame:
    """How many turns and parts precede each span in its conversation, from one small row per span."""
    in_order = Window.partitionBy("conversation").orderBy("span")
    sizes = (
        spanned.groupBy(*_SPAN_KEYS)
        .count()
        .withColumn("parts_in_span", ceil(col("count") / part_turns))
    )
    return sizes.select(
        *_SPAN_KEYS,
        "parts_in_span",
        (F.sum("parts_in_span").over(in_order) - col("parts_in_span")).alias(
            "parts_before"
        ),
        (F.sum("count").over(in_order) - col("count")).alias("turns_before"),
        lead("span").over(in_order).isNull().alias("is_last_span"),
    )

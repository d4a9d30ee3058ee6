"""Convert conversations into one training example per reply, using only Spark built-ins."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.llm.text import empty_if_null

ASSISTANT_ROLE = "assistant"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, its role, ``role_end``, its text and ``turn_end``.

    Inside a role or text, these markers and the ``reserved`` strings are escaped with a backslash
    after their first character, which prevents turn injection. An occurrence that already has
    backslashes there gets one more, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        for control in self._controls:
            suffixes = tuple(control[i:] for i in range(1, len(control)))
            has_overlap = any(other.startswith(suffixes) for other in self._controls)
            is_nested = sum(control in other for other in self._controls) > 1
            if len(control) < 2 or "\\" in control or has_overlap or is_nested:
                raise ValueError(
                    f"the control string {control!r} could not be told from text"
                )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def _openings(self, quantifier: str) -> str:
        """Build a regex that matches the first character of any control string.

        ``quantifier`` sets how many backslashes may follow that character.
        """
        return "|".join(
            rf"{re.escape(control[0])}(?=\\{quantifier}{re.escape(control[1:])})"
            for control in self._controls
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openings("*"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._openings('+')})\\", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of (role, text) structs."""
        turns = F.split(formatted, re.escape(self.turn_end))

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(
                F.substring_index(turn, self.role_end, 1), self.turn_start, -1
            )
            text = F.substring_index(turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(F.array_remove(turns, ""), parse_turn)


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    train_on_turn_end: bool = True,
    task_examples: int = 64,
) -> DataFrame:
    """Build one example per assistant turn, with all prior turns and loss on that reply only.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, ``n_turns`` (which identifies an
    example within its conversation), ``is_last`` (whether it includes every turn), ``text``, and
    ``loss_start`` and ``loss_end`` as 0-based code point offsets, end exclusive. With
    ``keep_unanswered``, turns after the last reply produce an extra example with an empty loss
    range, so that no turn is dropped.

    Rows are ordered by turn (nulls last), then role and text. A null role or text is treated as
    empty, duplicate rows are separate turns, and rows with a null conv_id form one conversation.
    Nothing is truncated.

    The last example contains the whole conversation, so a conversation must fit in one row. Output
    size is quadratic in conversation length, so a long conversation is spread across tasks in
    blocks of ``task_examples`` examples. Empty input returns no rows.
    """
    short_examples, long_examples = expand_replies_by_length(
        turns, template, keep_unanswered, train_on_turn_end, task_examples
    )
    return short_examples.unionByName(long_examples)


def expand_replies_by_length(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
    train_on_turn_end: bool = True,
    task_examples: int = 64,
) -> tuple[DataFrame, DataFrame]:
    """Return the examples of ``expand_replies`` separately for short and long conversations.

    The first DataFrame is still partitioned by conv_id, which a union would hide from Spark.
    Grouping each one by conv_id therefore shuffles only the examples of long conversations.
    """
    role = empty_if_null("role").alias("role")
    text = empty_if_null("text").alias("text")
    header = template.header(F.col("role"))
    formatted_turn = F.concat(
        header, template.escape(F.col("text")), F.lit(template.turn_end)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Format turns after the shuffle so that each text is shuffled only once.
    turns_with_offsets = (
        turns.select("conv_id", "turn", role, text)
        .withColumn("n_turns", F.row_number().over(turn_window).cast("long"))
        .withColumn("is_last", F.lead("role").over(turn_window).isNull())
        .withColumn("piece", formatted_turn)
        .withColumn(
            "end", F.sum(F.length("piece")).over(cumulative_window.orderBy("n_turns"))
        )
    )

    end = F.col("end")
    is_reply = F.col("role") == ASSISTANT_ROLE
    loss_start = end - F.length("piece") + F.length(header)
    loss_end = end if train_on_turn_end else end - len(template.turn_end)
    target = F.struct(
        "n_turns",
        "end",
        "is_last",
        F.when(is_reply, loss_start).otherwise(end).alias("loss_start"),
        F.when(is_reply, loss_end).otherwise(end).alias("loss_end"),
    )
    is_target = is_reply | (F.col("is_last") & F.lit(keep_unanswered))
    sorted_turns = F.sort_array(F.collect_list(F.struct("n_turns", "piece")))
    conversations = turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(sorted_turns["piece"], "").alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
    )
    is_long = F.size("targets") > task_examples
    blocks = _repartition_targets(conversations.filter(is_long), task_examples)
    return _build_examples(conversations.filter(~is_long)), _build_examples(blocks)


def _build_examples(conversations: DataFrame) -> DataFrame:
    return (
        conversations.select("conv_id", "transcript", F.inline("targets"))
        .withColumn("text", F.left("transcript", F.col("end")))
        .select("conv_id", "n_turns", "is_last", "text", "loss_start", "loss_end")
    )


def _repartition_targets(conversations: DataFrame, task_examples: int) -> DataFrame:
    """Split each conversation's targets into blocks and distribute them across partitions."""
    block_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(task_examples))
    blocks = conversations.withColumn("first", F.explode(block_starts)).withColumn(
        "targets", F.slice("targets", F.col("first"), task_examples)
    )
    # An explicit count stops AQE from coalescing these small but compute-heavy partitions.
    num_partitions = int(
        conversations.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return blocks.repartition(num_partitions, "conv_id", "first").drop("first")

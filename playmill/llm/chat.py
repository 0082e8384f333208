r"""Fine-tuning examples from conversations: one per assistant turn, with all earlier turns as its context.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. Inside roles and
texts every backslash is doubled and ``<|`` becomes ``<\|``, so nothing a speaker says can open or close a turn, and
the original can be restored. Everything here is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmill.llm.tasks import text_or_empty
from playmill.operators.sizing import task_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# The examples of a long conversation are written by several tasks, this many at a time.
_TARGETS_PER_GROUP = 16


def escape(text: Column) -> Column:
    """A text without control strings."""
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escape_role(role: Column) -> Column:
    # The first line break ends the role, so those inside it are spelled out, in a way that no escaped text is.
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _build_transcripts(turns: DataFrame) -> DataFrame:
    """Per conversation, its ``turns`` in order, each with its ``role``, its escaped ``head`` and ``body``."""
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )

    def render(found: Column) -> Column:
        head = F.concat(F.lit(TURN_START), _escape_role(found["role"]), F.lit("\n"))
        return F.struct(
            found["role"].alias("role"),
            head.alias("head"),
            escape(found["text"]).alias("body"),
        )

    return turns.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list(turn)), render).alias("turns")
    )


def expand_replies(
    turns: DataFrame, trained_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """An example for each turn of ``trained_role``, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    An example has ``conv_id``, ``n_turns``, the formatted ``text`` of that many turns, and the loss mask as the code
    points from ``loss_start`` up to ``loss_end``, counted from 0. The mask covers the text of the last turn only.
    With ``keep_unanswered``, a conversation that doesn't end in a reply also appears whole, with an empty mask.

    The last example holds its whole conversation, which must therefore fit in one row. The examples themselves,
    whose size is quadratic in the conversation's, are shared out between tasks.

    Null texts and roles are empty. Turns without a number come last, and equal numbers go by role and text.
    Repeated rows are separate turns, and the rows without a ``conv_id`` form one conversation. Other columns are
    ignored, and an empty table gives no rows.
    """
    count = F.size("turns")

    def is_target(number: Column) -> Column:
        return (F.element_at("turns", number)["role"] == trained_role) | (
            (number == count) & F.lit(keep_unanswered)
        )

    conversations = _build_transcripts(turns).withColumn(
        "targets", F.filter(F.sequence(F.lit(1), count), is_target)
    )
    group_starts = F.sequence(
        F.lit(1), F.greatest(F.size("targets"), F.lit(1)), F.lit(_TARGETS_PER_GROUP)
    )
    groups = F.transform(
        group_starts, lambda start: F.slice("targets", start, _TARGETS_PER_GROUP)
    )
    grouped = conversations.select(
        "conv_id", "turns", F.posexplode(groups).alias("group", "targets")
    )
    examples = grouped.repartition(task_count(turns), "conv_id", "group").withColumn(
        "n_turns", F.explode("targets")
    )

    def written(found: Column) -> Column:
        return F.concat(found["head"], found["body"], F.lit(TURN_END))

    text = F.concat_ws("", F.transform(F.slice("turns", 1, F.col("n_turns")), written))
    last = F.element_at("turns", F.col("n_turns"))
    trained = F.when(last["role"] == trained_role, F.length(last["body"])).otherwise(0)
    formatted = examples.select(
        "conv_id", "n_turns", text.alias("text"), trained.alias("trained")
    )
    end = F.length("text") - len(TURN_END)
    return formatted.withColumns(
        {"loss_start": end - F.col("trained"), "loss_end": end}
    ).drop("trained")


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted example, as they were given."""

    def parse(block: Column) -> Column:
        head = F.substring_index(block, "\n", 1)
        body = F.substring(
            block,
            F.length(head) + 2,
            F.length(block) - F.length(head) - 1 - len(TURN_END),
        )
        role = unescape(F.replace(head, F.lit("<|n|>"), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    blocks = F.filter(F.split(text, rf"\Q{TURN_START}\E"), lambda block: block != "")
    return F.transform(blocks, parse)


def trained_text() -> Column:
    """The text under an example's loss mask, as it was given."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )

"""Turn conversations into training examples by prefix-target expansion, with built-in Spark functions only.

Each assistant turn produces one example: all earlier turns are the context, and only the reply is trainable.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>[ROLE]tool[/ROLE]42[/TURN]

Control strings in the input are escaped by inserting a backslash after their first character, even if they are already
escaped. Escaping is reversible and leaves all other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.expressions import quoted_col, sanitize_text
from tallyfold.operators.joins import shuffle_join, join_lookup
from tallyfold.operators.ordering import with_row_numbers
from tallyfold.session import materialize

START = "<s>"
ASSISTANT = "assistant"
# Opening and closing markers for each known role. OTHER_MARKERS delimits the name and text of any other role.
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
OTHER_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")
CONTROL_STRINGS = (
    START,
    *(marker for pair in MARKERS.values() for marker in pair),
    *OTHER_MARKERS,
)

_TURN_ORDER = ["unnumbered", "turn", "role", "rendered"]


def build_training_examples(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    keep_unanswered: bool = False,
    train_end_marker: bool = False,
    part_turns: int = 512,
) -> DataFrame:
    """Build one example per assistant turn, with conversation ID, ``n_turns``, ``part``, ``text`` and a loss mask.

    ``n_turns`` counts turns up to and including the reply. The loss mask is the code point range
    ``[loss_start, loss_end)`` and covers the reply, plus its ``</s>`` if ``train_end_marker`` is set. Each example is
    one row unless it exceeds ``part_turns`` turns. Longer examples are split into rows of at most that many turns, to
    be concatenated in ``part`` order, with the mask on the last row. This way no row or task holds a conversation of
    unbounded length. With ``keep_unanswered``, a conversation that does not end in a reply produces an extra example
    containing all its turns and an empty mask.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are kept as separate turns, rows with a null conversation ID form a single conversation, and
    empty input produces empty output.
    """
    role = sanitize_text(role_col)
    turn = quoted_col(turn_col)
    rendered_turns = turns.select(
        quoted_col(conversation_col).alias("conversation"),
        turn.isNull().alias("unnumbered"),
        turn.alias("turn"),
        role.alias("role"),
        _render_turn(role, sanitize_text(text_col)).alias("rendered"),
    )
    turn_counts = rendered_turns.groupBy("conversation").agg(
        F.count("*").alias("length")
    )
    long_conversations = materialize(turn_counts.filter(F.col("length") > part_turns))
    if long_conversations.count():
        parts = _collect_parts(
            _split_into_parts(rendered_turns, long_conversations, part_turns),
            keep_unanswered,
        )
        examples = _build_final_parts(parts, part_turns, train_end_marker).unionByName(
            _build_context_parts(parts, part_turns)
        )
    else:
        parts = _collect_parts(
            _assign_single_part(rendered_turns.repartition("conversation")),
            keep_unanswered,
        )
        examples = _build_final_parts(parts, part_turns, train_end_marker)
    text = (
        F.when(F.col("part") == 0, F.concat(F.lit(START), "text"))
        .otherwise(F.col("text"))
        .alias("text")
    )
    mask_offset = F.when(F.col("part") == 0, len(START)).otherwise(0)
    mask_cols = [
        F.coalesce(F.col(name) + mask_offset, F.lit(0)).alias(name)
        for name in ("loss_start", "loss_end")
    ]
    return examples.select(
        F.col("conversation").alias(conversation_col),
        "n_turns",
        "part",
        text,
        *mask_cols,
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(r"\\*+"), r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _control_prefix_pattern(r"\\++") + r"\\", "$1")


def trainable_text() -> Column:
    """Return the unescaped text covered by the loss mask of a :func:`build_training_examples` row."""
    return unescape(
        F.col("text").substr(
            F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse the ``role`` and ``text`` of each turn from a :func:`build_training_examples` row."""
    role_open, role_close, turn_close = OTHER_MARKERS

    def parse_turn(turn: Column) -> Column:
        def strip_markers(opening: str, closing: str) -> Column:
            return turn.substr(
                F.lit(len(opening) + 1), F.length(turn) - len(opening + closing)
            )

        role, content = (
            F.substring_index(strip_markers(role_open, turn_close), role_close, side)
            for side in (1, -1)
        )
        for name, (opening, closing) in MARKERS.items():
            role = F.when(turn.startswith(opening), name).otherwise(role)
            content = F.when(
                turn.startswith(opening), strip_markers(opening, closing)
            ).otherwise(content)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    turn_pattern = "|".join(
        ".*?".join(map(re.escape, pair))
        for pair in [*MARKERS.values(), (role_open, turn_close)]
    )
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )


def _control_prefix_pattern(backslashes: str) -> str:
    """Build a regex that captures the first character of a control string when ``backslashes`` follows it."""
    suffixes = (
        f"(?<={re.escape(marker[0])}){backslashes}{re.escape(marker[1:])}"
        for marker in CONTROL_STRINGS
    )
    return rf"([<\[])(?={'|'.join(suffixes)})"


def _render_turn(role: Column, text: Column) -> Column:
    role_open, role_close, turn_close = map(F.lit, OTHER_MARKERS)
    opening = F.concat(role_open, escape(role), role_close)
    closing = turn_close
    for name, markers in MARKERS.items():
        opening = F.when(role == name, markers[0]).otherwise(opening)
        closing = F.when(role == name, markers[1]).otherwise(closing)
    return F.concat(opening, escape(text), closing)


def _assign_single_part(turns: DataFrame) -> DataFrame:
    return turns.withColumns({"part": F.lit(0), "is_last": F.lit(True)})


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add a null-safe join ``key`` by wrapping the conversation ID in a struct."""
    return df.withColumn("key", F.struct("conversation"))


def _split_into_parts(
    turns: DataFrame, long_conversations: DataFrame, part_turns: int
) -> DataFrame:
    """Assign each turn to a part. Only long conversations need row numbers, which come from a distributed sort."""
    turns = _with_join_key(turns)
    long_conversations = _with_join_key(long_conversations).drop("conversation")
    numbered = with_row_numbers(
        join_lookup(turns, long_conversations, ["key"]), ["key"], _TURN_ORDER, "place"
    )
    part, last_part = (
        F.expr(f"int(({name} - 1) div {part_turns})") for name in ("place", "length")
    )
    split_turns = numbered.withColumns(
        {"part": part, "is_last": part == last_part}
    ).drop("place", "length")
    return _assign_single_part(
        join_lookup(turns, long_conversations, ["key"], "left_anti")
    ).unionByName(split_turns)


def _collect_parts(assigned_turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Collect each part's turns in order. ``targets`` holds the 1-based positions of turns that end an example."""
    turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    parts = assigned_turns.groupBy("conversation", "part").agg(
        turns, F.max("is_last").alias("is_last")
    )

    def is_target(position: Column) -> Column:
        is_final_turn = F.col("is_last") & (position == F.size("turns"))
        return (F.element_at("turns", position)["role"] == ASSISTANT) | (
            is_final_turn & F.lit(keep_unanswered)
        )

    return parts.withColumn(
        "targets", F.filter(F.sequence(F.lit(1), F.size("turns")), is_target)
    )


def _build_final_parts(
    parts: DataFrame, part_turns: int, train_end_marker: bool
) -> DataFrame:
    """Build the final part of each example, which is usually its only part."""
    opening, closing = MARKERS[ASSISTANT]
    examples = parts.select("*", F.explode("targets").alias("place")).select(
        "conversation",
        (F.col("part").cast("long") * part_turns + F.col("place")).alias("n_turns"),
        "part",
        F.array_join(F.slice("turns", 1, F.col("place"))["rendered"], "").alias("text"),
        F.element_at("turns", F.col("place")).alias("target"),
    )
    is_reply = F.col("target.role") == ASSISTANT
    text_length = F.length("text")
    mask_cols = {
        "loss_start": F.when(
            is_reply, text_length - F.length("target.rendered") + len(opening)
        ),
        "loss_end": F.when(
            is_reply, text_length if train_end_marker else text_length - len(closing)
        ),
    }
    return examples.withColumns(mask_cols).drop("target")


def _build_context_parts(parts: DataFrame, part_turns: int) -> DataFrame:
    """Replicate each full part as context for every example that ends in a later part."""
    parts = _with_join_key(parts)
    part_texts = parts.filter("not is_last").select(
        "key", "part", F.array_join("turns.rendered", "").alias("text")
    )
    required_parts = parts.filter("part > 0").selectExpr(
        "key", "conversation", "part as later", "targets"
    )
    required_parts = required_parts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("later") - 1))
    )
    context_parts = shuffle_join(
        required_parts, part_texts, ["key", "part"]
    ).repartition("key", "part", "later")
    return context_parts.withColumn("place", F.explode("targets")).selectExpr(
        "conversation",
        f"bigint(later) * {part_turns} + place as n_turns",
        "part",
        "text",
        "int(null) as loss_start",
        "int(null) as loss_end",
    )

r"""Build one chat training example per assistant turn, with loss computed on that turn only.

Each turn is rendered as `### role: text</turn>` followed by a newline. In roles and texts,
backslashes are doubled and a backslash is inserted into every `##` and `</turn>`; in roles, `: ` is
escaped too. Delimiters therefore never appear in content, and unescaping restores the original.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopheat.functions.columns import floor_div
from shopheat.llm.tables import skew_aware_left_join, explode_indices, store
from shopheat.operators.counting import null_safe_join, union_by_name
from shopheat.operators.ranking import rank_all

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

_ESCAPE_PATTERN = r"\\|(?<=#)#|(?<=<)/(?=turn>)"
_MAX_INT64 = (1 << 63) - 1


def _escape(text: Column, pattern: str = _ESCAPE_PATTERN) -> Column:
    return F.regexp_replace(text, pattern, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted transcript back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_end = F.instr(turn, ROLE_END)
        role = F.substr(
            turn, F.lit(1 + len(TURN_START)), role_end - 1 - len(TURN_START)
        )
        text = F.substr(turn, role_end + len(ROLE_END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_trainable_text(
    text: str = "text", start: str = "loss_start", end: str = "loss_end"
) -> Column:
    """Return the unescaped text covered by the loss mask, or null if the row has no mask."""
    return unescape(F.substr(F.col(text), F.col(start) + 1, F.col(end) - F.col(start)))


def _render_turn_prefix(turn: Column) -> Column:
    role = _escape(turn.role, f"{_ESCAPE_PATTERN}|(?<=:) ")
    return F.concat(F.lit(TURN_START), role, F.lit(ROLE_END))


def _render_turn(turn: Column) -> Column:
    return F.concat(_render_turn_prefix(turn), _escape(turn.text), F.lit(TURN_END))


def _build_target_rows(
    parts: DataFrame, keep_unanswered: bool, target_role: str
) -> DataFrame:
    """Build the row for the final part of each example."""
    turns = parts.select("*", F.posexplode("turns").alias("index", "turn"))
    n_turns = F.col("turns_before") + F.col("index") + 1
    is_target = F.col("turn.role") == target_role
    is_last_turn = n_turns == F.col("all_turns")
    tail_length = F.length(_escape(F.col("turn.text"))) + len(TURN_END)
    examples = turns.filter(is_target | (is_last_turn & F.lit(keep_unanswered))).select(
        "conv_id",
        n_turns.alias("n_turns"),
        is_last_turn.alias("is_whole"),
        "is_split",
        "part",
        F.array_join(F.slice("rendered", 1, F.col("index") + 1), "").alias("text"),
        F.when(is_target, tail_length).alias("tail"),
    )
    text_length = F.when(F.col("tail").isNotNull(), F.length("text"))
    loss_mask = {
        "loss_start": text_length - F.col("tail"),
        "loss_end": text_length - len(TURN_END),
    }
    return examples.withColumns(loss_mask).drop("tail")


def _build_context_rows(target_rows: DataFrame, parts: DataFrame) -> DataFrame:
    """Build rows for each example's preceding parts. Each part is replicated by its own task."""
    multipart_targets = target_rows.filter("part > 0").drop(
        "text", "loss_start", "loss_end"
    )
    required_parts = multipart_targets.withColumn(
        "part", explode_indices(F.col("part"))
    )
    part_texts = parts.select(
        "conv_id", "part", F.array_join("rendered", "").alias("text")
    )
    return null_safe_join(required_parts, part_texts.hint("merge"), ["conv_id", "part"])


def _collect_turns(turns: DataFrame, *keys: str) -> DataFrame:
    parts = turns.groupBy(*keys).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return parts.withColumn("rendered", F.transform("turns", _render_turn))


def expand_prefix_targets(
    turns: DataFrame,
    keep_unanswered: bool = False,
    turns_per_part: int = 128,
    target_role: str = "assistant",
) -> DataFrame:
    """Build one example per assistant turn, with all preceding turns as context.

    `turns` has columns `conv_id`, `turn`, `role` and `text`. Examples are keyed by `conv_id` and
    turn count, `n_turns`. Each has the formatted `text` and a loss mask given by the code point
    offsets `loss_start` and `loss_end`, which span the reply and exclude its delimiters.

    Examples are chunked into one row per `turns_per_part` turns. Concatenating the texts in `part`
    order gives the full example, and only the last row has a mask. Typical examples fit in one row,
    while very long conversations are numbered by a distributed sort and never held by a single
    task. `is_split` flags all rows of conversations that have more than one part.

    Turns after the last reply are dropped by default. With `keep_unanswered`, they end an extra
    example with no mask, so every conversation has an example with `is_whole` set.

    Null roles and texts become empty strings, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows count as separate turns. Rows with a
    null `conv_id` form one conversation. Other columns are ignored, and empty input produces empty
    output.
    """
    turn_number = F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_INT64)).alias(
        "number"
    )
    text_cols = (
        F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x)
        for x in ("role", "text")
    )
    keyed_turns = turns.select(
        F.struct("conv_id"), F.struct(turn_number, *text_cols)
    ).toDF("conversation", "turn")
    turn_counts = keyed_turns.groupBy("conversation").agg(F.count("*").alias("weight"))
    long_convs = store(turn_counts.filter(F.col("weight") > turns_per_part))
    joined = skew_aware_left_join(
        keyed_turns, long_convs, ["conversation"], ["turn"]
    ).select("*", "conversation.conv_id")

    zero = F.lit(0).cast("bigint")
    short_convs = _collect_turns(
        joined.filter("weight IS NULL"), "conv_id"
    ).withColumns({"part": zero, "turns_before": zero, "all_turns": F.size("turns")})
    examples = _build_target_rows(
        short_convs.withColumn("is_split", F.lit(False)), keep_unanswered, target_role
    )
    if long_convs.count:
        ranked = rank_all(
            joined.filter("weight IS NOT NULL"), [F.col("turn")], ["conversation"]
        )
        chunked = ranked.withColumn(
            "part", floor_div(F.col("rank") - 1, turns_per_part)
        )
        parts = store(
            _collect_turns(chunked, "conv_id", "part", "weight")
        ).rows.withColumns(
            {
                "turns_before": F.col("part") * turns_per_part,
                "all_turns": F.col("weight"),
            }
        )
        split_parts = parts.withColumn("is_split", F.lit(True))
        target_rows = _build_target_rows(split_parts, keep_unanswered, target_role)
        examples = union_by_name(
            examples, target_rows, _build_context_rows(target_rows, parts)
        )
    return examples

"""Compute each message's depth-first position from turn numbers, for conversations of any length and depth.

A depth-first traversal enters and exits every message once, and each step's predecessor can be derived from the
message's parent, siblings and replies. The traversal therefore forms a linked list (an Euler tour), which pointer
doubling ranks in O(log n) iterations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.llm.corpus import freeing_shuffles, save
from toolcrib.operators.numbering import get_block_id
from toolcrib.sources.scratch import IterationCheckpointer


def _with_previous_turn(
    df: DataFrame, group_keys: list[str], output_col: str
) -> DataFrame:
    """Add each row's previous turn in its group as ``output_col``. The group-wide window sees one row per block."""
    df = df.withColumn("_block", get_block_id("turn"))
    block_keys = [*group_keys, "_block"]
    prev_block_max = F.lag(F.max("turn")).over(
        Window.partitionBy(*group_keys).orderBy("_block")
    )
    prev_in_block = F.lag("turn").over(Window.partitionBy(*block_keys).orderBy("turn"))
    joined = df.join(
        df.groupBy(*block_keys).agg(prev_block_max.alias("_carried")),
        block_keys,
        "left",
    )
    return joined.withColumn(output_col, F.coalesce(prev_in_block, "_carried")).drop(
        "_block", "_carried"
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Return each tour ``step``, its predecessor (``before``) and the number of messages ``entered`` since then."""

    def make_step(turn_col: str, is_exit: bool) -> Column:
        return F.when(
            F.col(turn_col).isNotNull(),
            F.struct(F.col(turn_col).alias("turn"), F.lit(is_exit).alias("leaves")),
        )

    with_previous = _with_previous_turn(messages, ["conv_id"], "previous")
    tree = save(
        with_previous.selectExpr(
            "conv_id", "turn", "coalesce(reply_to, previous) AS parent"
        ),
        "reply-tree",
    )
    entry_steps = _with_previous_turn(tree, ["conv_id", "parent"], "sibling").select(
        "conv_id",
        make_step("turn", False),
        F.coalesce(make_step("sibling", True), make_step("parent", False)),
        F.expr("1L"),
    )
    last_replies = (
        tree.groupBy("conv_id", "parent")
        .agg(F.max("turn"))
        .toDF("conv_id", "turn", "last_reply")
    )
    exit_steps = tree.join(last_replies, ["conv_id", "turn"], "left").select(
        "conv_id",
        make_step("turn", True),
        F.coalesce(make_step("last_reply", True), make_step("turn", False)),
        F.expr("0L"),
    )
    return entry_steps.union(exit_steps).toDF("conv_id", "step", "before", "entered")


def compute_reply_positions(messages: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``turn`` and the zero-based depth-first ``position`` of each message.

    ``messages`` must have distinct rows of ``conv_id``, ``turn`` and ``reply_to``. ``reply_to`` is an earlier turn in
    the conversation; null means the previous turn. Sibling replies are ordered by turn.
    """
    checkpointer = IterationCheckpointer("reply-tour")
    tour = _build_euler_tour(messages)
    with freeing_shuffles(messages.sparkSession):
        steps = checkpointer.save(tour)
        while (
            not (pending := steps.filter("before IS NOT NULL"))
            .filter("NOT step.leaves")
            .isEmpty()
        ):
            predecessors = steps.toDF("conv_id", "before", "further", "entered_earlier")
            doubled = pending.join(predecessors, ["conv_id", "before"]).selectExpr(
                "conv_id", "step", "further", "entered + entered_earlier"
            )
            steps = checkpointer.save(steps.filter("before IS NULL").union(doubled))
    return steps.filter("NOT step.leaves").selectExpr(
        "conv_id", "step.turn", "entered - 1 AS position"
    )

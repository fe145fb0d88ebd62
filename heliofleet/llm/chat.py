"""Convert reply trees into formatted training conversations using only DataFrame operations.

*Messages* have columns ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Paths are found by
pointer-doubling self-joins, so a thread of n replies takes log2(n) passes. These joins exclude the text column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc,
    desc_nulls_last,
    expr,
    lag,
    length,
    lit,
    md5,
    row_number,
    struct,
    substring,
    unhex,
)

from heliofleet.functions.columns import alias_exprs
from heliofleet.functions.frames import union_all
from heliofleet.llm.chat_template import ChatTemplate
from heliofleet.scaling.checkpoints import (
    Measured,
    checkpoint_with_stats,
    stage_table_with_stats,
    scratch_table,
)
from heliofleet.scaling.joins import join_lookup, broadcast_if_small

# Conversations with at most this many rows (messages plus steps of selected paths) are formatted in a single task.
SMALL_CONVERSATION_ROWS = 512


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert a flat log (``conv_id``, ``turn``, ``role``, ``text``) to messages, each replying to the previous row.

    Duplicate rows are kept and null turns sort last. Ties are broken by role, text prefix and then text hash, so that
    computing the ids does not shuffle the full text.
    """
    tiebreakers = ["role", substring("text", 1, 16), unhex(md5("text"))]
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), *tiebreakers
    )
    numbered = turns.select(
        "conv_id", row_number().over(turn_window).alias("message_id"), "role", "text"
    )
    return numbered.select(
        "*",
        *alias_exprs(
            parent_id="nullif(message_id - 1, 0)", score="CAST(NULL AS DOUBLE)"
        ),
    )


def format_reply_trees(
    messages: DataFrame,
    branches: int | None = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format the best ``branches`` root-to-leaf paths of each conversation (``None`` for all) as one string per path.

    Returns ``conv_id``, ``leaf_id``, ``score``, ``n_turns``, ``text`` and ``loss_spans``: the zero-based ``start`` and
    ``length``, in code points, of each message text from ``loss_role``. See :func:`select_best_paths` for how paths are
    found and ranked. Null roles and texts become empty strings. Rows are deduplicated by message id, keeping the first
    by role and text. Other columns are ignored, and empty input returns an empty result.

    Text is shuffled once, by conversation, or reuses the shuffle from :func:`turns_to_messages`. The messages and
    branches of large conversations are distributed across tasks instead, but each path must still fit in a single row.
    """
    # Wrap the join key in a struct to make joins null-safe.
    conv_key = struct("conv_id").alias("tree")
    texts = messages.select(
        "conv_id",
        conv_key,
        *alias_exprs(
            node="struct(conv_id, message_id)",
            role="nvl(role, '')",
            text="nvl(text, '')",
        ),
    )
    paths = (
        select_best_paths(messages, branches)
        .select("*", "leaf.conv_id")
        .select("*", conv_key)
    )
    sizes = texts.select("tree").union(paths.select("tree")).groupBy("tree").count()
    large_convs = checkpoint_with_stats(
        sizes.filter(
            f"count > {SMALL_CONVERSATION_ROWS} OR tree.conv_id IS NULL"
        ).select("tree")
    )
    if not large_convs.n_rows:
        return _format_paths(_join_by_conversation(texts, paths), template, loss_role)

    def filter_by_size(how: str) -> list[DataFrame]:
        return [
            join_lookup(df, large_convs, ["tree"], how, "node").drop("tree")
            for df in (texts, paths)
        ]

    joined = [
        _join_by_conversation(*filter_by_size("left_anti")),
        _join_by_message(*filter_by_size("left_semi")),
    ]
    return union_all(_format_paths(steps, template, loss_role) for steps in joined)


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return one row per message on each selected path: ``leaf``, path ``score``, ``node`` and one-based ``depth``.

    ``leaf`` and ``node`` are structs of ``conv_id`` and ``message_id``, in which null is a valid id. A path's score is
    the mean of its message scores, ignoring null and NaN. Unscored paths rank last; ties go to the longer path, then to
    the lower leaf id. A message whose parent is null, missing or itself is a root. Messages whose parent chain leads to
    a cycle have no root and are excluded. Duplicate ids are merged using the minimum parent id and the maximum score.
    """
    levels = _build_ancestor_levels(_build_nodes(messages))
    parents = (
        levels[0]
        .rows.filter("above IS NOT NULL")
        .selectExpr("above AS node")
        .distinct()
    )
    leaves = _union_rooted_nodes(levels).join(parents, "node", "left_anti")
    leaves = leaves.selectExpr(
        "node AS leaf", "try_divide(total, n_scored) AS score", "node", "depth"
    )
    if branches is not None:
        rank_window = Window.partitionBy("leaf.conv_id").orderBy(
            desc_nulls_last("score"), desc("depth"), "leaf"
        )
        leaves = leaves.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= branches
        )
    # Binary lifting: given a leaf's nearest 2**k ancestors, jumping 2**k from each of them gives the next 2**k.
    paths = scratch_table(leaves.drop("rank"))
    for k, level in enumerate(levels[:-1]):
        jumps = level.rows.filter("above IS NOT NULL").select("node", "above")
        ancestors = join_lookup(
            paths.filter(f"depth > {2**k}"),
            level.narrowed(jumps),
            ["node"],
            "inner",
            "leaf",
        )
        paths = paths.union(
            scratch_table(
                ancestors.selectExpr(
                    "leaf", "score", "above", f"depth - {2**k} AS depth"
                )
            )
        )
    return paths


def _join_by_conversation(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Join each path step to its role and text, collecting the steps into one row per conversation for the join."""
    conv_steps = paths.groupBy("conv_id").agg(
        *alias_exprs(steps="collect_list(struct(leaf, score, depth, node AS visited))")
    )
    matching_steps = "inline(filter(steps, step -> step.visited = node))"
    # An inner join would push a null filter down to the scan, so large conversations could not reuse the text shuffle.
    return texts.join(conv_steps.hint("merge"), "conv_id", "left").selectExpr(
        "conv_id", "role", "text", matching_steps
    )


def _join_by_message(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Like :func:`_join_by_conversation`, but join on the message key to support conversations of any size."""
    return join_lookup(texts, paths.drop("conv_id"), ["node"], "inner", "text")


def _format_paths(
    steps: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    """One formatted row per path. Naming the conversation among the keys lets Spark keep a layout by conversation."""
    path_window = Window.partitionBy("conv_id", "leaf").orderBy("depth")
    turns = (
        steps.withColumn(
            "repeated",
            lag("depth").over(path_window.orderBy("depth", "role", "text"))
            == col("depth"),
        )
        .filter("repeated IS NOT TRUE")
        .select(
            *("conv_id", "leaf", "score", "depth"),
            (col("role") == loss_role).alias("learned"),
            template.header(col("role")).alias("header"),
            template.escape(col("text")).alias("body"),
        )
    )
    turn_length = length("header") + length("body") + len(template.turn_end)
    end = F.sum(turn_length).over(path_window.rowsBetween(Window.unboundedPreceding, 0))
    start = end - len(template.turn_end) - length("body")
    formatted = turns.select(
        "*",
        start.alias("start"),
        concat("header", "body", lit(template.turn_end)).alias("turn"),
    )
    return (
        formatted.groupBy("conv_id", "leaf")
        .agg(
            *alias_exprs(score="first(score)", n_turns="count(*)"),
            *alias_exprs(
                text="array_join(sort_array(collect_list(struct(depth, turn))).turn, '')"
            ),
            *alias_exprs(
                loss_spans="sort_array(collect_list(if(learned, struct(start, length(body) AS length), NULL)))"
            ),
        )
        .selectExpr(
            "conv_id",
            "leaf.message_id AS leaf_id",
            "score",
            "n_turns",
            "text",
            "loss_spans",
        )
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and represent each as a path segment of length one, with its parent node in ``above``."""
    parent = expr("min(nullif(parent_id, message_id))").cast(
        messages.schema["message_id"].dataType
    )
    deduplicated = messages.groupBy("conv_id", "message_id").agg(
        parent.alias("parent_id"),
        *alias_exprs(score="max(nanvl(CAST(score AS DOUBLE), NULL))"),
    )
    return deduplicated.select(
        *alias_exprs(node="struct(conv_id, message_id)"),
        *alias_exprs(
            above="if(parent_id IS NULL, NULL, struct(conv_id, parent_id AS message_id))"
        ),
        *alias_exprs(
            depth="1L", total="nvl(score, 0)", n_scored="if(score IS NULL, 0L, 1L)"
        ),
    )


def _build_ancestor_levels(nodes: DataFrame) -> list[Measured]:
    """Build one table per level k with each node's 2**k-th ancestor (``above``) and the path totals up to it.

    A level contains only nodes that no earlier level resolved to a root. Every pass resolves at least one node unless
    all remaining nodes lead to cycles, in which case the loop terminates.
    """
    levels = [stage_table_with_stats(nodes, n_open="count(above)")]
    while levels[-1].figures["n_open"] and (
        len(levels) < 2 or levels[-1].figures != levels[-2].figures
    ):
        unresolved = levels[-1].rows.filter("above IS NOT NULL")
        ancestors = unresolved.union(_union_rooted_nodes(levels)).selectExpr(
            "node AS above", "struct(* EXCEPT (node)) AS upper"
        )
        # Only long threads remain after a few passes, so filter the lookup to their nodes before joining.
        ancestor_keys = broadcast_if_small(
            levels[-1].narrowed(unresolved.select("above").distinct())
        )
        ancestors = levels[-1].narrowed(
            ancestors.join(ancestor_keys, "above", "left_semi")
        )
        joined = join_lookup(unresolved, ancestors, ["above"], "left", "node")
        sums = (
            f"{name} + nvl(upper.{name}, 0) AS {name}"
            for name in ("depth", "total", "n_scored")
        )
        levels.append(
            stage_table_with_stats(
                joined.selectExpr("node", "upper.above", *sums), n_open="count(above)"
            )
        )
    return levels


def _union_rooted_nodes(levels: list[Measured]) -> DataFrame:
    return union_all(level.rows.filter("above IS NULL") for level in levels)

"""Convert reply trees into training conversations.

A message has a `conv_id`, a `message_id` within that conversation, the `parent_id` it replies to, a
`role`, a `text` and a `score`. Iterative self-joins (pointer doubling) resolve each message to its
root, so the number of joins is logarithmic in the path length. This enumerates and scores every
root-to-leaf path. Ancestor arrays are capped in size, and longer paths are reconstructed from
several arrays. Only the selected paths are joined with the message text.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    nanvl,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from milepost.llm.chat_template import ChatTemplate
from milepost.operators.joins import salted_join, union_all
from milepost.operators.ordering import number_rows, running_totals
from milepost.sources.scratch import materialize_parquet

# Each message stores its own id and its nearest ancestors' ids, up to 2**_LISTED_POWER in total.
_LISTED_POWER = 5
# For top-k limits up to this threshold, Spark applies the limit in each task before the shuffle.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def _message_key(id_col: str) -> Column:
    """Build a message's composite key. Using a struct makes joins null-safe on `conv_id`."""
    return struct("conv_id", col(id_col).cast("long").alias("message_id"))


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into linear reply chains.

    Duplicate rows are kept as separate turns. Turns are ordered by `turn` with nulls last, then by
    role and text. Rows with a null `conv_id` form one conversation.
    """
    sort_cols = [asc_nulls_last(name) for name in ("conv_id", "turn", "role", "text")]
    numbered = number_rows(
        turns.select("conv_id", "turn", "role", "text"), sort_cols, "message_id"
    )
    return numbered.withColumns({"parent_id": col("message_id") - 1, "score": lit(0.0)})


def _deduplicate_messages(messages: DataFrame, *content_cols: str) -> DataFrame:
    """Keep one row per `node`. Content is the last tiebreaker, so it cannot change the tree."""
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("score")
    version = struct(score, _message_key("parent_id").alias("parent"), *content_cols)
    return (
        messages.filter(col("message_id").isNotNull())
        .groupBy(_message_key("message_id").alias("node"))
        .agg(F.max(version).alias("version"))
        .select("node", "version.*")
    )


def _traverse_to_roots(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return a summary of each `node`'s path to its root, and the jump tables.

    A summary has the `nearest` ids, the number of `turns` and the `total` score. The k-th jump
    table holds the `ancestor` 2**k steps above each node that might have one.
    """
    pending = nodes.selectExpr(
        "node",
        "parent AS ancestor",
        "array(node.message_id) AS nearest",
        "1L AS turns",
        "score AS total",
    )
    merged_ids = coalesce(concat("nearest", "more_nearest"), "nearest")
    resolved, jump_tables = [], []
    while True:
        jump_tables.append(pending.select("node", "ancestor"))
        ancestors = union_all([*resolved, pending])
        ancestors = ancestors.toDF(
            "ancestor", *(f"more_{name}" for name in ancestors.columns[1:])
        )
        extended = materialize_parquet(
            salted_join(pending, ancestors, ["ancestor"], "left").select(
                "node",
                col("more_ancestor").alias("ancestor"),
                F.slice(merged_ids, 1, 2**_LISTED_POWER).alias("nearest"),
                (col("turns") + zeroifnull("more_turns")).alias("turns"),
                (col("total") + zeroifnull("more_total")).alias("total"),
            )
        )
        resolved.append(extended.filter("ancestor IS NULL"))
        pending = extended.filter("ancestor IS NOT NULL")
        # Each iteration resolves some nodes while any can reach a root. The rest lead into cycles.
        num_before, num_pending = extended.agg(count("*"), count("ancestor")).first()
        if num_pending in (0, num_before):
            return union_all(resolved), jump_tables


def _select_top_leaves(leaves: DataFrame, limit: int | None) -> DataFrame:
    """Return the top `limit` leaves per conversation, ranked as `branch`, for any group size."""
    sort_key = struct(
        (-col("score")).alias("worse"), (-col("turns")).alias("shorter"), "node"
    )
    leaves = leaves.withColumns(
        {"conversation": struct("node.conv_id"), "merit": sort_key}
    )
    if limit is not None and limit < int(
        leaves.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)
    ):
        rank = row_number().over(Window.partitionBy("conversation").orderBy("merit"))
    else:
        leaves = running_totals(
            leaves.withColumn("n", lit(1)), "conversation", "merit", ["n"]
        )
        rank = col("running_n")
    ranked = leaves.withColumn("branch", rank)
    top_leaves = ranked if limit is None else ranked.filter(col("branch") <= limit)
    return top_leaves.withColumn("branch", col("branch").cast("long"))


def _expand_paths(
    leaves: DataFrame, paths: DataFrame, jump_tables: list[DataFrame]
) -> DataFrame:
    """Return one row per `node` on each leaf's path, with its `position` from the root."""
    segments = leaves.selectExpr(
        "node", "branch", "score", "turns - 1 AS position", "nearest"
    )
    # Any distance from a leaf is a sum of distinct powers of two; `nearest` covers the small ones.
    if jump_powers := range(_LISTED_POWER, len(jump_tables)):
        segments = materialize_parquet(segments.drop("nearest"))
        for power in reversed(jump_powers):
            ancestors = segments.withColumn("position", col("position") - 2**power)
            ancestors = salted_join(
                ancestors.filter("position >= 0"), jump_tables[power], ["node"]
            )
            ancestors = ancestors.drop("node").withColumnRenamed("ancestor", "node")
            segments = materialize_parquet(segments.unionByName(ancestors))
        segments = salted_join(segments, paths.select("node", "nearest"), ["node"])

    exploded_ids = posexplode("nearest").alias("steps_up", "message_id")
    position = (col("position") - col("steps_up")).alias("position")
    turns = segments.select("node.conv_id", "branch", "score", "position", exploded_ids)
    return materialize_parquet(
        turns.select(
            _message_key("message_id").alias("node"), "branch", "score", position
        )
    )


def select_best_paths(
    messages: DataFrame, per_conversation: int | None = 1
) -> DataFrame:
    """Return the turns of each conversation's best root-to-leaf paths, or of all paths for None.

    A path's `score` is its mean message score (null and NaN count as 0). Ties go to the longer
    path, then to the smaller leaf id. Returns `conv_id`, `branch` (the 1-based rank), `score`,
    `position` (0-based), `message_id`, `role` and `text`; other columns are ignored.

    A message whose parent is null or missing is a root. Messages that have a null id or descend
    from a cycle are dropped. Duplicate ids are resolved by keeping the highest-scoring row.
    """
    nodes = materialize_parquet(_deduplicate_messages(messages))
    paths, jump_tables = _traverse_to_roots(nodes)
    parents = nodes.select(col("parent").alias("node")).distinct()

    leaves = paths.join(parents, "node", "left_anti").withColumn(
        "score", expr("total / turns")
    )
    leaves = _select_top_leaves(leaves, per_conversation)

    contents = _deduplicate_messages(messages, "role", "text").select(
        "node", "role", "text"
    )
    return salted_join(
        _expand_paths(leaves, paths, jump_tables), contents, ["node"]
    ).select(
        "node.conv_id", "branch", "score", "position", "node.message_id", "role", "text"
    )


def format_paths(
    paths: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_row: int = 4096,
) -> DataFrame:
    """Format each path from `select_best_paths` as one conversation `text`, with its `loss_spans`.

    The spans (`start`, `end`; code points, end exclusive) cover the escaped text of turns with a
    role in `loss_roles`. A null role or text is treated as empty. To bound task memory, a path with
    more than `turns_per_row` turns is split across rows, numbered by `part` from 0.
    """
    group_cols = ["conv_id", "branch", "part"]
    formatted_turns = paths.withColumns(
        {
            "part": expr(f"position div {turns_per_row:d}"),
            "header": template.header(col("role")),
            "text": template.escaped(col("text")),
        }
    )
    turn_length = length("header") + length("text") + len(template.footer)
    end = F.sum(turn_length).over(
        Window.partitionBy(*group_cols).orderBy("position")
    ) - len(template.footer)
    span = struct((end - length("text")).alias("start"), end.alias("end"))
    turn = struct(
        "position",
        concat("header", "text", lit(template.footer)).alias("piece"),
        when(col("role").isin(*loss_roles), span).alias("span"),
    )
    return (
        formatted_turns.select(*group_cols, "score", turn.alias("turn"))
        .groupBy(*group_cols, "score")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            *group_cols,
            "score",
            array_join("turns.piece", "").alias("text"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )

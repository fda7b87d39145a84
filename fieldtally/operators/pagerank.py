"""PageRank on an undirected bipartite graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fieldtally.operators.joins import lookup_join
from fieldtally.sources.scratch import materialize

# Nodes with more edges than this are salted so that their edges are joined across multiple tasks.
LINKS_PER_SALT_BUCKET = 10_000
CHECKPOINT_INTERVAL = 7

_OTHER_SIDE = {"left": "right", "right": "left"}


def bipartite_pagerank(
    edges_df: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_lane: int = LINKS_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``left`` node in a (``left``, ``right``) edge list.

    All scores start at 1 and are updated synchronously. Each side depends only on the other side's previous
    scores, so only one side is computed per iteration. Degree-1 left nodes attached to the same right node
    always have equal scores, so they are collapsed into one weighted node until the final iteration.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    graph_df = _with_degrees(
        materialize(edges_df.select("left", "right").distinct(), "links")
    )
    collapsed_df = materialize(
        graph_df.groupBy(
            "right",
            "right_degree",
            "left_degree",
            when(col("left_degree") > 1, col("left")),
        )
        .agg(F.min("left").alias("left"), count("*").alias("weight"))
        .select(*graph_df.columns, "weight"),
        "pooled-links",
    )

    def count_salt_buckets(side: str) -> Column:
        return ceil(col(f"{side}_degree") / links_per_lane)

    scores_df = None
    for remaining_steps in reversed(range(iterations)):
        dst = "right" if remaining_steps % 2 else "left"
        src = _OTHER_SIDE[dst]
        step_edges_df = collapsed_df if remaining_steps else graph_df
        if scores_df is None:
            scored_edges_df = step_edges_df.withColumn("score", lit(1.0))
        else:
            replicated_df = scores_df.select(
                src,
                "score",
                explode(sequence(lit(0), count_salt_buckets(src) - 1)).alias("lane"),
            )
            salt = pmod(xxhash64(dst), count_salt_buckets(src))
            scored_edges_df = step_edges_df.withColumn("lane", salt).join(
                replicated_df, [src, "lane"]
            )
        src_weight = col("weight") if src == "left" else lit(1)
        contributions = F.sum(src_weight * col("score") / col(f"{src}_degree"))
        scores_df = scored_edges_df.groupBy(dst, f"{dst}_degree").agg(
            (1 - damping + damping * contributions).alias("score")
        )
        if remaining_steps and remaining_steps % CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df, "scores")
    return scores_df.withColumnRenamed("left_degree", "degree")


def _with_degrees(edges_df: DataFrame) -> DataFrame:
    graph_df = edges_df
    for side in _OTHER_SIDE:
        degrees_df = edges_df.groupBy(side).agg(count("*").alias(f"{side}_degree"))
        graph_df = lookup_join(graph_df, degrees_df, [side], sample_from=edges_df)
    return materialize(graph_df, "graph")

"""Identify opinion leaders by their centrality in the surgeon-hospital graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldtally.functions.text import fold, has_text, is_npi
from fieldtally.operators.pagerank import bipartite_pagerank


def compute_influence_scores(
    staged: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each NPI's hospital count and PageRank, scaled so that the mean node score is 1.

    The graph is bipartite, so a large hospital adds one edge per surgeon instead of one per
    pair of colleagues.
    """
    edges = staged.filter(is_npi("npi") & has_text("hospital_name")).select(
        col("npi").alias("left"), fold("hospital_name").alias("right")
    )
    return bipartite_pagerank(edges, iterations, damping).select(
        col("left").alias("npi"),
        col("degree").alias("hospitals"),
        col("score").alias("influence"),
    )

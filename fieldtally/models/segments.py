"""Segment surgeons by payment mix into groups such as royalty earners, advisers and meal-only contacts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, lit, sqrt, try_divide

from fieldtally.functions.money import sum_amount, sum_amount_or_zero
from fieldtally.rules import DEFAULT_RULES, CleaningRules
from fieldtally.sources.scratch import materialize


def build_payment_profiles(
    facts: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each paid surgeon's total and a ``profile`` of shares by payment type. The last type is a catch-all."""
    type_totals = [
        sum_amount_or_zero(where=col("payment_type") == name)
        for name in rules.payment_types[:-1]
    ]
    other_total = sum_amount_or_zero(
        where=~col("payment_type").isin(rules.payment_types[:-1]).eqNullSafe(True)
    )
    # Whole cents are exact as doubles, so identical payment mixes produce identical shares.
    shares = (
        try_divide((amount * 100).cast("double"), (sum_amount() * 100).cast("double"))
        for amount in [*type_totals, other_total]
    )
    return (
        facts.groupBy("surgeon_key")
        .agg(sum_amount().alias("total_usd"), array(*shares).alias("profile"))
        .filter(col("total_usd") > 0)
    )


def segment_surgeons(
    facts: DataFrame,
    num_segments: int = 5,
    seed: int = 0,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster payment profiles with k-means. ``distance`` is the Euclidean distance to the segment centroid."""
    profiles = materialize(build_payment_profiles(facts, rules), "profiles")
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        assignments = features_df.withColumn("segment", lit(0))
    else:
        # The block solver fails when there are fewer distinct profiles than segments.
        k_means = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=1e-3,
            solver="row",
            predictionCol="segment",
        )
        assignments = k_means.fit(features_df).transform(features_df)

    dims = range(len(rules.payment_types))
    profile = col("profile")
    centroid = col("centre")
    centroids = assignments.groupBy("segment").agg(
        array(*(avg(profile[dim]) for dim in dims)).alias("centre")
    )
    distance = sqrt(sum((profile[dim] - centroid[dim]) ** 2 for dim in dims))
    # Safe to broadcast: there is one centroid per segment, regardless of the number of surgeons.
    return assignments.join(broadcast(centroids), "segment").select(
        "surgeon_key", "total_usd", "segment", distance.alias("distance")
    )

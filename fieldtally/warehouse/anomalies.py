"""Detect anomalous payments that should be reviewed before they affect rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from fieldtally.functions.text import normalized_key, has_text
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import with_previous_row
from fieldtally.operators.ranking import lower_median
from fieldtally.sources.scratch import materialize


def find_staged_differences(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return staged rows whose record id has no fact row (``unloaded``) or none with the same amount (``changed``)."""
    fact_amounts = facts.select("record_id", "payment_usd").filter(
        isnotnull("record_id")
    )
    max_amounts = fact_amounts.groupBy("record_id").agg(
        F.max("payment_usd").alias("stored_usd")
    )
    payments = staged.select("record_id", "payment_usd")
    unmatched = lookup_join(
        payments, fact_amounts.distinct(), ["record_id", "payment_usd"], "left_anti"
    )
    status = when(isnull("stored_usd"), "unloaded").otherwise("changed")
    return lookup_join(
        unmatched, max_amounts, ["record_id"], "left", sample_from=payments
    ).select("record_id", "payment_usd", status.alias("status"), "stored_usd")


def find_duplicate_payments(staged: DataFrame, within_days: int = 1) -> DataFrame:
    """Return records that follow another with the same company, surgeon, state and amount within ``within_days``.

    Each record is compared only with the previous one, so n consecutive duplicates yield n - 1 rows, not all pairs.
    """
    payments = (
        staged.filter((col("payment_usd") > 0) & has_text("surgeon_name"))
        .dropna(subset=["record_id", "company_name", "state", "payment_date"])
        .withColumn(
            "parties", normalized_key(["company_name", "surgeon_name", "state"])
        )
        .select("payment_usd", "parties", "record_id", "payment_date")
        .withColumn("look", xxhash64("payment_usd", "parties"))
    )
    # Most payments have a unique hash and can be filtered out before the sort.
    duplicate_hashes = materialize(
        payments.groupBy("look").count().filter("count > 1"), "look-alikes"
    )
    candidates = (
        lookup_join(
            payments,
            duplicate_hashes,
            ["look"],
            "left_semi",
            key_counts=duplicate_hashes,
        )
        .groupBy("payment_usd", "parties", "record_id")
        .agg(F.min("payment_date").alias("payment_date"))
    )
    previous = col("previous")
    return (
        with_previous_row(
            candidates, ["payment_usd", "parties", "payment_date", "record_id"]
        )
        .filter(
            (previous["payment_usd"] == col("payment_usd"))
            & (previous["parties"] == col("parties"))
        )
        .filter(datediff("payment_date", previous["payment_date"]) <= within_days)
        .select(
            "record_id",
            "parties.*",
            "payment_usd",
            "payment_date",
            previous["record_id"].alias("previous_record_id"),
        )
    )


def find_outliers(facts: DataFrame, factor: int = 20) -> DataFrame:
    """Return payments that exceed ``factor`` times the exact median for their year and payment type."""
    group_keys = ["payment_year", "payment_type"]
    medians = lower_median(facts, "payment_usd", group_keys, "median_usd").filter(
        col("median_usd") > 0
    )
    # A struct join key is null-safe, so rows with a null payment type still match.
    join_key = struct(*group_keys).alias("peers")
    payments = facts.select("payment_key", *group_keys, "payment_usd", join_key)
    joined = lookup_join(
        payments,
        materialize(medians.select(join_key, "median_usd"), "medians"),
        ["peers"],
    )
    return joined.filter(col("payment_usd") > col("median_usd") * factor).drop("peers")

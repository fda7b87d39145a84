"""Correction notices: inserts, updates and deletes of staged payments, keyed by record id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, max_by, struct

from fieldtally.functions.money import sum_amount_or_zero
from fieldtally.functions.text import fold
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.joins import lookup_join
from fieldtally.tables import RAW_PAYMENTS, TOTAL

DELETED = "DELETED"


def get_latest_notices(notices: DataFrame) -> DataFrame:
    """Return the latest published notice per record, breaking ties by highest change id. Also works on a stream."""
    payload_columns = [name for name in RAW_PAYMENTS.columns if name != "record_id"]
    latest = max_by(
        struct("change_type", *payload_columns), struct("published_at", "change_id")
    )
    return (
        notices.groupBy("record_id")
        .agg(latest.alias("notice"))
        .select("record_id", "notice.*")
    )


def get_corrected_rows(latest_notices: DataFrame) -> DataFrame:
    """Return the staging rows to upsert from the latest notices, excluding deletes."""
    return latest_notices.filter(col("change_type") != DELETED).select(
        *RAW_PAYMENTS.columns
    )


def restatement_impact(staged: DataFrame, notices: DataFrame) -> DataFrame:
    """Compare record counts and totals per company and year before and after the notices, without applying them."""
    affected_ids = (
        notices.select("record_id").distinct().withColumn("noticed", lit(True))
    )
    amounts = staged.select("record_id", "company_name", "payment_year", "payment_usd")
    existing = lookup_join(amounts, affected_ids, ["record_id"], "left")
    combined = union_by_name(
        [
            existing.withColumns({"before": lit(True), "after": isnull("noticed")}),
            get_corrected_rows(get_latest_notices(notices)).withColumns(
                {"before": lit(False), "after": lit(True)}
            ),
        ]
    )
    usd_before = sum_amount_or_zero(where=col("before"))
    usd_after = sum_amount_or_zero(where=col("after"))
    return combined.groupBy(
        fold("company_name").alias("company_name"), "payment_year"
    ).agg(
        count_if("before").alias("records_before"),
        count_if("after").alias("records_after"),
        usd_before.alias("usd_before"),
        usd_after.alias("usd_after"),
        (usd_after - usd_before).cast(TOTAL).alias("change_usd"),
    )

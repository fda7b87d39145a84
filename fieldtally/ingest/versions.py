"""Handle late-arriving disclosures and corrected versions republished by manufacturers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from fieldtally.functions.dates import calendar_month_diff, to_utc_date
from fieldtally.functions.measures import percent
from fieldtally.functions.money import sum_amount
from fieldtally.ingest import cleaning
from fieldtally.operators.joins import lookup_join
from fieldtally.rules import DEFAULT_RULES, CleaningRules
from fieldtally.sources.scratch import materialize


def get_latest_disclosures(disclosures: DataFrame) -> DataFrame:
    """Return the most recently received row per record id, with its distinct row count in ``versions``.

    Ties on ``received_at`` are broken by the remaining columns, so the result is independent of input order.
    Most records appear only once, so duplicate ids are found first and only their rows are deduplicated.
    """
    with_id = disclosures.filter(col("record_id").isNotNull())
    duplicate_ids = materialize(
        with_id.groupBy("record_id").count().filter("count > 1").drop("count"),
        "repeated-ids",
    )
    value_columns = [
        name for name in disclosures.columns if name not in ("record_id", "received_at")
    ]
    deduplicated = (
        lookup_join(with_id, duplicate_ids, ["record_id"], "left_semi")
        .distinct()
        .groupBy("record_id")
        .agg(
            F.max(struct("received_at", *value_columns)).alias("latest"),
            count("*").alias("versions"),
        )
        .select("record_id", "latest.*", "versions")
    )
    single_version = lookup_join(
        with_id, duplicate_ids, ["record_id"], "left_anti"
    ).withColumn("versions", lit(1))
    return single_version.unionByName(deduplicated).select(
        *disclosures.columns, "versions"
    )


def compute_reporting_lag(
    disclosures: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate each company's valid disclosures by the number of calendar months from payment to receipt.

    ``received_pct`` is the cumulative share of the company's dollars reported within that lag, which indicates how
    complete a recent month's total is. Each record counts once, as first received. Every row without an id counts.
    """
    valid = cleaning.validate_and_label(
        disclosures.filter(cleaning.is_tracked(rules)), rules
    ).filter(isnull("reason"))
    receipt = struct("received_at", "company_name", "payment_date", "payment_usd")
    id_is_null = isnull("record_id")
    first_receipts = (
        valid.groupBy("record_id", when(id_is_null, receipt).alias("anonymous"))
        .agg(
            F.min(receipt).alias("first"),
            when(id_is_null, count("*")).otherwise(1).alias("records"),
        )
        .select("first.*", "records")
    )
    months_late = calendar_month_diff("payment_date", to_utc_date("received_at")).alias(
        "months_late"
    )
    company_window = Window.partitionBy("company_name")
    cumulative_usd = F.sum("total_usd").over(company_window.orderBy("months_late"))
    return (
        first_receipts.groupBy("company_name", months_late)
        .agg(
            F.sum("records").alias("records"),
            sum_amount(col("payment_usd") * col("records")).alias("total_usd"),
        )
        .withColumn(
            "received_pct",
            percent(cumulative_usd, F.sum("total_usd").over(company_window)),
        )
    )

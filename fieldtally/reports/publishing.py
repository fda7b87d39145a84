"""Atomic publishing of reports and dashboard pages.

Publishing alternates between two directories (blue/green). A new snapshot is written to the inactive one and, once
complete, activated by a single state file write. Readers therefore always see a complete snapshot, old or new.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from fieldtally.operators.frames import union_by_name
from fieldtally.reports import accounts, dashboards, market, territories, trends
from fieldtally.sources import files


def publish_reports(
    facts: DataFrame,
    surgeons: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    folder: str,
) -> DataFrame:
    """Publish a new snapshot to ``folder`` and return each written table's row count and control total.

    A DataFrame's input files are fixed when it is created, so all reports read a consistent state of the warehouse.
    """
    spark = facts.sparkSession
    star_tables = (facts, companies, geography)
    reports = {
        "territory_scorecard": (
            territories.territory_scorecard(*star_tables),
            "total_usd",
        ),
        "surgeon_leaderboard": (
            accounts.surgeon_leaderboard(facts, surgeons, companies, geography),
            "payment_count",
        ),
        "monthly_trend": (trends.monthly_trend(facts, companies), "monthly_total"),
        "payment_mix": (market.payment_mix(facts, companies), "total_usd"),
        "quota_attainment": (territories.quota_attainment(*star_tables), "actual_usd"),
        "dashboard_executive_scorecard": (
            dashboards.executive_scorecard(facts, companies),
            "total_usd",
        ),
        "dashboard_territory_map": (
            dashboards.territory_map(facts, geography),
            "total_usd",
        ),
        "dashboard_surgeon_page": (
            dashboards.surgeon_page(facts, surgeons),
            "total_usd",
        ),
        "dashboard_trend_page": (dashboards.trend_page(*star_tables), "total_usd"),
    }
    inactive_dir = (
        "set-b"
        if files.read_state(spark, folder).get("current") == "set-a"
        else "set-a"
    )
    for name, (report_df, _) in reports.items():
        report_df.write.mode("overwrite").parquet(
            f"{folder}/{inactive_dir}/{name}.parquet"
        )
    files.write_state(spark, folder, {"current": inactive_dir})

    return union_by_name(
        read_report(spark, folder, name).agg(
            lit(name).alias("table_name"),
            count("*").alias("stored_rows"),
            zeroifnull(F.sum(control_col))
            .cast("decimal(34, 2)")
            .alias("control_total"),
        )
        for name, (_, control_col) in reports.items()
    )


def get_published_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the current snapshot. It survives the next publish and is overwritten by the one after."""
    state = files.read_state(spark, folder)
    if "current" not in state:
        raise FileNotFoundError(f"No reports have been published in {folder}")
    return f"{folder}/{state['current']}"


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{get_published_path(spark, folder)}/{name}.parquet")

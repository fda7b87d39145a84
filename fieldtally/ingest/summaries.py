"""Summaries for reviewing the staging table before it is loaded into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fieldtally.functions.measures import sum_counts
from fieldtally.functions.money import sum_amount, sum_amount_or_zero
from fieldtally.functions.text import fold
from fieldtally.operators.frames import union_by_name
from fieldtally.sources.literals import create_literal_df
from fieldtally.tables import TEXT, build_schema

# Maps each null-count metric in the verification report to the column it checks.
KEY_COLUMNS = {
    "null_company": "company_name",
    "null_usd": "payment_usd",
    "null_state": "state",
    "null_date": "payment_date",
}


def verify_by_company(staged_df: DataFrame) -> DataFrame:
    """Summarize row count, total, year range and key nulls per company (scope ``company``) and overall (scope ``all``).

    Names that differ only in case or trailing spaces are grouped under the spelling that sorts first.
    """
    name_stats_df = staged_df.groupBy("company_name").agg(
        count("*").alias("records"),
        sum_amount().alias("total_usd"),
        F.min("payment_year").alias("earliest_year"),
        F.max("payment_year").alias("latest_year"),
        *(count_if(isnull(column)).alias(name) for name, column in KEY_COLUMNS.items()),
    )
    scoped_df = name_stats_df.withColumn(
        "scope", explode(lit(["company", "all"]))
    ).withColumn("company_name", when(col("scope") == "company", col("company_name")))
    total_placeholder_df = create_literal_df(
        staged_df.sparkSession, [("all",)], build_schema(scope=TEXT)
    )
    return (
        union_by_name([scoped_df, total_placeholder_df])
        .groupBy("scope", fold("company_name").alias("company"))
        .agg(
            F.min("company_name").alias("company_name"),
            sum_counts("records").alias("records"),
            sum_amount("total_usd").alias("total_usd"),
            F.min("earliest_year").alias("earliest_year"),
            F.max("latest_year").alias("latest_year"),
            *(sum_counts(name).alias(name) for name in KEY_COLUMNS),
        )
        .drop("company")
        .orderBy(desc("total_usd"), "scope", "company_name")
    )


def summarize_staged(staged_df: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct counts, date range and whole-dollar total. Text is not normalized."""
    surgeon_stats_df = staged_df.groupBy("company_name", "surgeon_name", "state").agg(
        count("*").alias("records"),
        F.min("payment_date").alias("first_date"),
        F.max("payment_date").alias("last_date"),
        sum_amount().alias("total_usd"),
    )
    return surgeon_stats_df.agg(
        sum_counts("records").alias("clean_rows"),
        count_distinct("company_name").alias("companies"),
        count_distinct("surgeon_name").alias("unique_surgeons"),
        count_distinct("state").alias("states"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        bround(sum_amount_or_zero("total_usd"), 0).cast("long").alias("total_usd"),
    )


def top_companies(staged_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` companies by total payment amount, ranked from 1. Ties are broken by name."""
    ranked_df = (
        staged_df.filter(col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(sum_amount_or_zero().alias("total_usd"))
        .select(struct(-col("total_usd"), "company_name", "total_usd").alias("entry"))
        .orderBy("entry")
        .limit(top_n)
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .select(posexplode("entries").alias("place", "entry"))
    )
    return ranked_df.select(
        (col("place") + 1).alias("position"), "entry.company_name", "entry.total_usd"
    )

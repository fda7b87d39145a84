"""Audit the results and coverage gaps of the disclosure cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, upper

from fieldtally.functions.measures import sum_counts, percent_to_tenth
from fieldtally.functions.text import strip
from fieldtally.ingest import cleaning
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.fuzzy import match_within_two_edits
from fieldtally.rules import DEFAULT_RULES, CleaningRules
from fieldtally.sources.literals import create_literal_df
from fieldtally.sources.scratch import materialize
from fieldtally.tables import TEXT, build_schema


def audit_company_mapping(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the company label and record count for each manufacturer name in the tracked disclosures."""
    name_counts_df = (
        disclosures_df.filter(cleaning.is_tracked(rules))
        .groupBy("maker_name")
        .agg(count("*").alias("records"))
    )
    return cleaning.with_company_name(name_counts_df, rules).select(
        "maker_name", "company_name", "records"
    )


def audit_payment_type_mapping(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the payment type and record count for each nature of payment, including null."""
    nature_counts_df = disclosures_df.groupBy("nature").agg(count("*").alias("records"))
    return cleaning.with_payment_type(nature_counts_df, rules).select(
        "nature", "payment_type", "records"
    )


def summarize_cleaning(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count tracked, clean and rejected records by company, by payment type and overall."""
    counts_df = (
        cleaning.validate_and_label(
            disclosures_df.filter(cleaning.is_tracked(rules)), rules
        )
        .groupBy("company_name", "payment_type")
        .agg(count("*").alias("records"), count("reason").alias("rejected"))
    )
    unpivoted_df = counts_df.withColumn("all", lit("all")).unpivot(
        ["records", "rejected"],
        ["all", "company_name", "payment_type"],
        "dimension",
        "category",
    )
    total_placeholder_df = create_literal_df(
        counts_df.sparkSession,
        [("all", "all")],
        build_schema(dimension=TEXT, category=TEXT),
    )
    record_count = sum_counts("records")
    rejected_count = sum_counts("rejected")
    return (
        union_by_name([unpivoted_df, total_placeholder_df])
        .groupBy("dimension", "category")
        .agg(
            record_count.alias("records"),
            (record_count - rejected_count).alias("clean_records"),
            rejected_count.alias("rejected_records"),
            percent_to_tenth(rejected_count, record_count).alias("rejected_pct"),
        )
        .orderBy("dimension", desc("records"), "category")
    )


def find_misspelled_manufacturers(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return untracked manufacturer names within edit distance 2 of a tracked name, each with its best match.

    The best match has the smallest edit distance. Ties are broken by highest frequency, then by name.
    """
    name_counts_df = materialize(
        disclosures_df.filter(col("maker_name").isNotNull())
        .groupBy(strip(upper("maker_name")).alias("maker_name"))
        .agg(count("*").alias("records")),
        "maker-names",
    )
    is_tracked = cleaning.is_tracked_manufacturer("maker_name", rules)
    matches_df = match_within_two_edits(
        name_counts_df.filter(~is_tracked),
        "maker_name",
        name_counts_df.filter(is_tracked).toDF("nearest_name", "usage"),
        "nearest_name",
    )
    best_match = F.min(struct("edits", (-col("usage")).alias("rarity"), "nearest_name"))
    return (
        matches_df.groupBy("maker_name", "records")
        .agg(
            best_match["nearest_name"].alias("nearest_name"),
            best_match["edits"].alias("edits"),
        )
        .withColumn("company_name", cleaning.company_label(col("nearest_name"), rules))
    )

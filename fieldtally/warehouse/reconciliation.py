"""Reconciliation reports for rows that a load drops or duplicates.

Dropped and duplicated rows can cancel out in a plain row count, so they are measured separately. The previews
compute the effect of a load joined on name and state from per-name counts, without building its fact rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from fieldtally.functions.measures import sum_counts, percent_to_tenth
from fieldtally.functions.money import null_to_zero, sum_amount, sum_amount_or_zero
from fieldtally.functions.text import fold, normalized_key
from fieldtally.operators.frames import merge_summaries, union_by_name
from fieldtally.rules import ALERT_THRESHOLD_PCT
from fieldtally.sources.literals import create_literal_df
from fieldtally.tables import LOAD_VALIDATION, LONG, SURGEON_ATTRIBUTES, build_schema
from fieldtally.warehouse.calendar import calendar
from fieldtally.warehouse.facts import (
    FACT_VALUE_COLUMNS,
    is_loadable,
    get_load_checks,
    get_loadable_payments,
    with_dimension_keys,
)
from fieldtally.warehouse.star import with_geography


def row_counts(**dfs: DataFrame) -> DataFrame:
    """Return one row with each DataFrame's row count, in a column named after its keyword argument."""
    tagged_rows = union_by_name(
        df.select(lit(index).alias("source")) for index, df in enumerate(dfs.values())
    )
    return tagged_rows.agg(
        *(
            count_if(col("source") == index).alias(name)
            for index, name in enumerate(dfs)
        )
    )


def validate_load(
    staged: DataFrame,
    facts: DataFrame,
    surgeons: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Reconcile a fully reloaded warehouse against its staging table and return a one-row summary.

    A staged row is unmatched if its record ID is null or missing from the fact table.
    """
    record_flags = union_by_name(
        [
            with_dimension_keys(staged, companies, geography).select(
                "record_id", is_loadable().alias("loadable")
            ),
            facts.select("record_id", lit(True).alias("in_fact")),
        ]
    )
    table_counts = row_counts(
        fact_rows=facts,
        surgeon_rows=surgeons,
        company_rows=companies,
        geography_rows=geography,
        date_rows=dates,
    )
    return _summarize_validation(record_flags, table_counts)


def validate_delivery(
    staged: DataFrame,
    facts: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    keep_repeats: bool = False,
) -> DataFrame:
    """Reconcile the fact table against an upserted batch (or a streamed one, with ``keep_repeats``) in one row.

    For each record ID in the batch, the fact table must hold exactly the incoming payments. Absent rows count as
    ``missing`` and extra rows as ``excess``, so a row with a wrong value counts as both. Fact rows with other IDs
    come from earlier loads, and incoming rows without an ID cannot be traced. Neither triggers the ``alarm``.
    """
    value_columns = [
        name for name in FACT_VALUE_COLUMNS if name not in ("surgeon_key", "record_id")
    ]
    row_hash = xxhash64(*value_columns, *map(isnull, value_columns)).alias("content")
    keyed_payments = with_dimension_keys(staged, companies, geography)
    has_id = isnotnull("record_id")
    incoming = get_loadable_payments(staged.filter(has_id), companies, geography)
    incoming = incoming.select(
        "record_id",
        row_hash,
        normalized_key(SURGEON_ATTRIBUTES),
        lit(True).alias("expected"),
    )
    payment_counts = (
        union_by_name(
            [
                incoming if keep_repeats else incoming.distinct(),
                facts.select("record_id", row_hash),
            ]
        )
        .groupBy("record_id", "content")
        .agg(
            count("expected").alias("expected"),
            count_if(isnull("expected")).alias("stored"),
        )
    )
    expected = col("expected")
    stored = col("stored")
    found = col("found")
    record_counts = (
        payment_counts.withColumn("found", least(expected, stored))
        .groupBy("record_id")
        .agg(*(F.sum(name).alias(name) for name in ("expected", "stored", "found")))
    )
    batch_summary = keyed_payments.agg(
        count("*").alias("delivered_rows"),
        count_if(~is_loadable()).alias("unloadable_rows"),
        count_if(is_loadable() & ~has_id).alias("rows_without_id"),
    )
    match_summary = record_counts.agg(
        sum_counts(expected).alias("expected_fact_rows"),
        sum_counts(expected - found).alias("missing_fact_rows"),
        sum_counts(stored - found, where=expected > 0).alias("excess_fact_rows"),
        sum_counts(stored, where=expected == 0).alias("other_fact_rows"),
    )
    return merge_summaries(batch_summary, match_summary).withColumn(
        "alarm", expr("missing_fact_rows + excess_fact_rows > 0")
    )


def preview_load(
    staged: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Compute the :func:`validate_load` summary for a load joined on name and state, without running the load."""
    keyed_payments = with_dimension_keys(staged, companies, geography)
    record_flags = keyed_payments.select(
        "record_id", is_loadable().alias("loadable"), is_loadable().alias("in_fact")
    )
    expected_counts = _aggregate_by_name_and_state(keyed_payments).agg(
        sum_counts(col("payments") * col("surgeon_rows")).alias("fact_rows"),
        sum_counts("surgeon_rows").alias("surgeon_rows"),
    )
    static_dim_counts = row_counts(
        company_rows=companies,
        geography_rows=geography,
        date_rows=calendar(staged.sparkSession),
    )
    return _summarize_validation(record_flags, expected_counts, static_dim_counts)


def surgeon_fanout(
    staged: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return each name and state with multiple dimension rows, and the excess fact rows and amount it causes."""
    ambiguous_names = _aggregate_by_name_and_state(
        with_dimension_keys(staged, companies, geography)
    ).filter(col("surgeon_rows") > 1)
    extra_copies = col("surgeon_rows") - 1
    return with_geography(ambiguous_names, geography).select(
        "name_key",
        "state",
        "surgeon_rows",
        "payments",
        (col("payments") * extra_copies).alias("excess_rows"),
        null_to_zero(col("loadable_usd") * extra_copies).alias("excess_usd"),
    )


def company_reconciliation(
    staged: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Reconcile row counts and amounts per company: staged - dropped + duplicated = loaded.

    An additional row with a null company name covers staged rows that match no known company.
    """
    keyed_payments = with_dimension_keys(staged, companies, geography)
    subtotals = keyed_payments.groupBy(
        "company_key", _name_key(), "geo_key", is_loadable().alias("loadable")
    ).agg(count("*").alias("rows"), sum_amount().alias("usd"))
    subtotals_with_fanout = subtotals.join(
        _aggregate_by_name_and_state(keyed_payments), ["name_key", "geo_key"], "left"
    )
    unknown_company = create_literal_df(
        staged.sparkSession, [(None,)], build_schema(company_key=LONG)
    )

    loadable = col("loadable")
    fanout = col("surgeon_rows")
    weights = {
        "raw": lit(1),
        "dropped": when(~loadable, 1),
        "excess": when(loadable, fanout - 1),
        "fact": when(loadable, fanout),
    }
    measures = []
    for name, weight in weights.items():
        measures.append(sum_counts(col("rows") * weight).alias(f"{name}_rows"))
        measures.append(sum_amount_or_zero(col("usd") * weight).alias(f"{name}_usd"))
    return (
        union_by_name(
            [
                subtotals_with_fanout,
                companies.select("company_key", "company_name"),
                unknown_company,
            ]
        )
        .groupBy("company_key")
        .agg(F.max("company_name").alias("company_name"), *measures)
        .drop("company_key")
    )


def payments_by_surgeon(facts: DataFrame, surgeons: DataFrame) -> DataFrame:
    """Return every surgeon with normalized attributes, fact row count and total amount (null if no payments)."""
    payment_totals = facts.groupBy("surgeon_key").agg(
        count("*").alias("payment_records"), sum_amount().alias("total_usd")
    )
    return surgeons.withColumns({name: fold(name) for name in SURGEON_ATTRIBUTES}).join(
        payment_totals, "surgeon_key", "left"
    )


def _name_key() -> Column:
    return fold("surgeon_name").alias("name_key")


def _aggregate_by_name_and_state(keyed_payments: DataFrame) -> DataFrame:
    """Compute the dimension row count and the loadable payment count and amount per surgeon name and state."""
    checks = get_load_checks()
    return (
        keyed_payments.filter(checks["surgeon"] & checks["state"])
        .groupBy(_name_key(), "geo_key")
        .agg(
            count_distinct(normalized_key(SURGEON_ATTRIBUTES)).alias("surgeon_rows"),
            count_if(is_loadable()).alias("payments"),
            sum_amount(where=is_loadable()).alias("loadable_usd"),
        )
    )


def _summarize_validation(
    record_flags: DataFrame, *table_counts: DataFrame
) -> DataFrame:
    """Build the one-row load validation summary.

    Each row of ``record_flags`` represents a staged row (``loadable`` is non-null), marks its record ID as
    present in the fact table (``in_fact`` is true), or both.
    """
    record_counts = record_flags.groupBy("record_id").agg(
        count("loadable").alias("staged"),
        count_if("loadable").alias("loadable"),
        count_if("in_fact").alias("loaded"),
    )
    match_summary = record_counts.agg(
        sum_counts("staged").alias("raw_rows"),
        sum_counts("loadable").alias("loadable_rows"),
        sum_counts("staged", where=isnull("record_id") | (col("loaded") == 0)).alias(
            "unmatched_raw_rows"
        ),
    )
    return (
        merge_summaries(match_summary, *table_counts)
        .withColumn("unmatched_pct", percent_to_tenth("unmatched_raw_rows", "raw_rows"))
        .withColumn(
            "alarm", (col("unmatched_pct") > ALERT_THRESHOLD_PCT).eqNullSafe(True)
        )
        .withColumn("excess_fact_rows", col("fact_rows") - col("loadable_rows"))
        .select(*LOAD_VALIDATION.columns)
    )

"""Database-style integrity constraints, audited after loading because Parquet does not enforce them on write."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    rtrim,
    struct,
)

from fieldtally.functions.logic import any_of, first_failed_check
from fieldtally.functions.measures import sum_counts
from fieldtally.functions.money import sum_amount, sum_amount_or_zero
from fieldtally.functions.text import fold
from fieldtally.operators.frames import union_by_name
from fieldtally.operators.joins import broadcast_if_small
from fieldtally.tables import (
    DIM_COMPANY,
    DIM_GEOGRAPHY,
    DIM_SURGEON,
    FACT_PAYMENTS,
    LONG,
    TEXT,
)
from fieldtally.warehouse.calendar import calendar

NOT_NULL_COLUMNS = ("company_name", "state", "payment_date", "payment_usd")
# Maximum lengths of the warehouse's string columns, in characters.
MAX_LENGTHS = {
    "company_name": 100,
    "surgeon_name": 200,
    "npi": 20,
    "specialty": 500,
    "city": 100,
    "state": 2,
    "hospital_name": 300,
    "payment_type": 50,
    "device_name": 300,
    "record_id": 50,
}


def audit_foreign_keys(
    facts: DataFrame, surgeons: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Report orphan row counts, distinct missing keys and orphan amounts for each of the fact table's foreign keys."""
    constraints = {
        "FK_pay_company": ("company_key", companies),
        "FK_pay_surgeon": ("surgeon_key", surgeons),
        "FK_pay_geo": ("geo_key", geography),
        "FK_pay_date": ("date_key", calendar(facts.sparkSession)),
    }
    # Union fact and dimension keys into one aggregation, so the fact table is scanned once and never joined.
    fact_keys = facts.select(
        posexplode(
            array(*(col(key).cast(LONG) for key, _ in constraints.values()))
        ).alias("position", "value"),
        "payment_usd",
        lit(False).alias("defines"),
    )
    dimension_keys = (
        dimension.select(
            lit(position).alias("position"),
            col(key).alias("value"),
            lit(True).alias("defines"),
        )
        for position, (key, dimension) in enumerate(constraints.values())
    )
    orphans = (
        union_by_name([fact_keys, *dimension_keys])
        .groupBy("position", "value")
        .agg(
            count("*").alias("rows"),
            sum_amount().alias("usd"),
            bool_or("defines").alias("known"),
        )
        .filter(~col("known"))
    )

    def build_metrics(name: str, is_violation: Column) -> Column:
        return struct(
            lit(name).alias("constraint_name"),
            sum_counts("rows", where=is_violation).alias("violations"),
            count_if(is_violation).alias("missing_keys"),
            sum_amount_or_zero("usd", where=is_violation).alias("orphan_usd"),
        )

    return _aggregate_and_unpivot(
        orphans,
        [
            build_metrics(name, col("position") == position)
            for position, name in enumerate(constraints)
        ],
    )


def audit_unique_key(
    df: DataFrame, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Summarize a key's nulls and duplicates in one row. Strings other than the record id are case-insensitive."""
    group_keys = [
        (
            fold(name).alias(name)
            if df.schema[name].dataType == TEXT and name != "record_id"
            else name
        )
        for name in key_columns
    ]
    has_null = any_of(map(isnull, key_columns))
    row_count = col("count")
    null_rows = sum_counts(row_count, where=has_null)
    duplicate_keys = count_if(~has_null & (row_count > 1))
    return (
        df.groupBy(*group_keys)
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            lit(",".join(key_columns)).alias("key_name"),
            sum_counts(row_count).alias("total_rows"),
            null_rows.alias("null_rows"),
            duplicate_keys.alias("repeated_values"),
            sum_counts(row_count - 1, where=~has_null).alias("excess_rows"),
            ((null_rows == 0) & (duplicate_keys == 0)).alias("passed"),
        )
    )


def audit_unique_keys(
    facts: DataFrame, surgeons: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Check each table's primary key, and the natural key that the load treats as unique."""
    tables = (
        (DIM_COMPANY, companies, ["company_key"], ["company_name"]),
        (DIM_GEOGRAPHY, geography, ["geo_key"], ["state"]),
        (DIM_SURGEON, surgeons, ["surgeon_key"], ["surgeon_name", "state"]),
        (FACT_PAYMENTS, facts, ["payment_key"], ["record_id"]),
    )
    return union_by_name(
        audit_unique_key(df, table.name, key)
        for table, df, *keys in tables
        for key in keys
    )


def audit_column_rules(
    staged: DataFrame,
    not_null: Sequence[str] = NOT_NULL_COLUMNS,
    max_lengths: Mapping[str, int] = MAX_LENGTHS,
) -> DataFrame:
    """Count the staged rows that violate each not-null and max-length rule. Length excludes trailing spaces."""

    def build_metrics(
        column: str, rule: str, limit: int | None, is_violation: Column
    ) -> Column:
        return struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            lit(limit).cast("int").alias("max_length"),
            count_if(is_violation).alias("violations"),
        )

    null_checks = [
        build_metrics(name, "not_null", None, isnull(name)) for name in not_null
    ]
    length_checks = [
        build_metrics(name, "max_length", limit, length(rtrim(name)) > limit)
        for name, limit in max_lengths.items()
    ]
    return _aggregate_and_unpivot(staged, null_checks + length_checks)


def audit_fact_grain(facts: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows and dollars that violate the fact table's grain of one row per record id."""
    records = facts.groupBy("record_id").agg(
        count("*").alias("copies"),
        (sum_amount() - F.max("payment_usd")).alias("excess_usd"),
    )
    has_id = col("record_id").isNotNull()
    row_count = col("copies")
    return records.agg(
        sum_counts(row_count).alias("fact_rows"),
        sum_counts(row_count, where=~has_id).alias("null_id_rows"),
        count_if(has_id & (row_count > 1)).alias("duplicated_ids"),
        sum_counts(row_count - 1, where=has_id).alias("excess_rows"),
        sum_amount_or_zero("excess_usd", where=has_id).alias("excess_usd"),
    )


def audit_fact_dates(facts: DataFrame) -> DataFrame:
    """Return fact rows whose ``date_key`` is not in the date dimension or conflicts with their year, month or quarter.

    Some reports use the key and others use the three columns, so these rows can make reports disagree.
    ``reason`` is the first failed check among ``day``, ``year``, ``month`` and ``quarter``.
    """
    checks = {
        "day": isnotnull("full_date"),
        **{
            part: col(part) == col(f"payment_{part}")
            for part in ("year", "month", "quarter")
        },
    }
    return (
        facts.join(broadcast_if_small(calendar(facts.sparkSession)), "date_key", "left")
        .withColumn("reason", first_failed_check(checks))
        .filter(isnotnull("reason"))
        .select(
            "payment_key",
            "date_key",
            "payment_year",
            "payment_month",
            "payment_quarter",
            "payment_usd",
            "reason",
        )
    )


def _aggregate_and_unpivot(
    df: DataFrame, metric_structs: Sequence[Column]
) -> DataFrame:
    """Compute several structs of aggregates in one pass and return one row per struct, even for empty input."""
    return df.agg(array(*metric_structs).alias("outcomes")).select(inline("outcomes"))

"""Build fact table rows from staged payments."""

from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from fieldtally.functions.dates import is_in_calendar, to_date_key
from fieldtally.functions.logic import all_of, first_failed_check
from fieldtally.functions.text import fold, has_text
from fieldtally.operators.joins import broadcast_if_small, lookup_join
from fieldtally.tables import FACT_PAYMENTS
from fieldtally.warehouse.surgeons import (
    FINGERPRINT_COLUMNS,
    build_fingerprint_lookup,
    with_natural_key,
    with_fingerprint,
)

FACT_VALUE_COLUMNS = [name for name in FACT_PAYMENTS.columns if name != "payment_key"]


class SurgeonMatch(Enum):
    """The attributes used to join payments to the surgeon dimension.

    Name and state are not unique in the dimension, so joining on them duplicates a payment for every
    matching row and inflates totals. Joining on all attributes keeps one row per payment.
    """

    NAME_AND_STATE = auto()
    ALL_ATTRIBUTES = auto()


def with_dimension_keys(
    staged: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Add ``company_key`` and ``geo_key``, null where the name or state is unknown."""
    company_keys = broadcast_if_small(
        companies.select(fold("company_name").alias("_company"), "company_key")
    )
    geo_keys = broadcast_if_small(
        geography.select(fold("state").alias("_state"), "geo_key")
    )
    return (
        staged.join(company_keys, fold("company_name") == col("_company"), "left")
        .join(geo_keys, fold("state") == col("_state"), "left")
        .drop("_company", "_state")
    )


def get_load_checks() -> dict[str, Column]:
    """Return the checks a row from :func:`with_dimension_keys` must pass to be loaded, keyed by rejection reason."""
    return {
        "company": col("company_key").isNotNull(),
        "state": col("geo_key").isNotNull(),
        "surgeon": has_text("surgeon_name"),
        "date": is_in_calendar("payment_date"),
        "amount": col("payment_usd") > 0,
    }


def is_loadable() -> Column:
    return all_of(get_load_checks().values()).eqNullSafe(True)


def get_loadable_payments(
    staged: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return the staged rows that pass all load checks, with their company, geography and date keys."""
    keyed_payments = with_dimension_keys(staged, companies, geography)
    return keyed_payments.filter(all_of(get_load_checks().values())).withColumn(
        "date_key", to_date_key("payment_date")
    )


def get_dropped_payments(
    staged: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Return the staged rows rejected by the load, with the first failed check as ``reason``."""
    return (
        with_dimension_keys(staged, companies, geography)
        .withColumn("reason", first_failed_check(get_load_checks()))
        .filter(col("reason").isNotNull())
        .select(
            "record_id",
            "company_name",
            "surgeon_name",
            "state",
            "payment_date",
            "payment_usd",
            "reason",
        )
    )


def build_fact_values(
    payments: DataFrame,
    surgeons: DataFrame,
    match: SurgeonMatch,
    surgeon_counts: DataFrame,
) -> DataFrame:
    """Build one fact row per loadable payment and matching surgeon, without ``payment_key``.

    ``surgeon_counts`` holds each surgeon's payment ``count``, used to detect skewed keys without another scan.
    """
    surgeon_counts = with_natural_key(surgeon_counts)
    if match is SurgeonMatch.ALL_ATTRIBUTES:
        return with_surgeon_keys(
            payments,
            build_fingerprint_lookup(surgeons),
            with_fingerprint(surgeon_counts),
        )
    join_keys = ["folded_surgeon_name", "folded_state"]
    return _join_surgeon_keys(
        with_natural_key(payments),
        with_natural_key(surgeons),
        join_keys,
        surgeon_counts,
    )


def with_surgeon_keys(
    payments: DataFrame, surgeon_keys: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    """Look up ``surgeon_key`` by fingerprint and return one fact row per loadable payment, without ``payment_key``."""
    return _join_surgeon_keys(
        with_fingerprint(with_natural_key(payments)),
        surgeon_keys,
        FINGERPRINT_COLUMNS,
        key_counts,
    )


def with_payment_keys(fact_values: DataFrame, after: int = 0) -> DataFrame:
    """Add unique surrogate keys greater than ``after``. Gaps are allowed so tasks can assign keys independently."""
    return fact_values.select(
        (monotonically_increasing_id() + (after + 1)).alias("payment_key"),
        *FACT_VALUE_COLUMNS
    )


def cluster_facts(facts: DataFrame) -> DataFrame:
    """Range-partition by year, company and date so each output file covers a narrow range.

    Including ``payment_key`` lets a high-volume date span several partitions.
    """
    return facts.repartitionByRange(
        FACT_PAYMENTS.partition_by, *FACT_PAYMENTS.sort_by, "payment_key"
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Remove join fan-out duplicates, keeping the largest amount per record ID, then the lowest payment key.

    Rows with a null record ID cannot be identified as duplicates and are all kept.
    """
    value_columns = [
        name for name in facts.columns if name not in ("record_id", "payment_key")
    ]
    preferred_row = F.min(
        struct((-col("payment_usd")).alias("_order"), "payment_key", *value_columns)
    )
    has_id = col("record_id").isNotNull()
    deduplicated = (
        facts.filter(has_id)
        .groupBy("record_id")
        .agg(preferred_row.alias("kept"))
        .select("record_id", "kept.*")
    )
    return deduplicated.select(*facts.columns).union(facts.filter(~has_id))


def _join_surgeon_keys(
    payments: DataFrame,
    surgeons: DataFrame,
    join_keys: list[str],
    key_counts: DataFrame | None,
) -> DataFrame:
    payment_values = payments.select(
        *join_keys, *(name for name in FACT_VALUE_COLUMNS if name != "surgeon_key")
    )
    return lookup_join(
        payment_values,
        surgeons.select(*join_keys, "surgeon_key"),
        join_keys,
        key_counts=key_counts,
    ).select(*FACT_VALUE_COLUMNS)

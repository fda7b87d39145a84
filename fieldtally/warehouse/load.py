"""Warehouse initialization and full reload. Each step overwrites its tables, so it is safe to rerun."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fieldtally.functions.measures import sum_counts
from fieldtally.functions.money import sum_amount_or_zero
from fieldtally.operators.frames import cached, union_by_name
from fieldtally.operators.ordering import to_consecutive_ids, with_monotonic_id
from fieldtally.sources.literals import create_literal_df
from fieldtally.sources.store import Store
from fieldtally.tables import (
    DIM_COMPANY,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_SURGEON,
    FACT_PAYMENTS,
)
from fieldtally.warehouse import facts
from fieldtally.warehouse.calendar import calendar
from fieldtally.warehouse.facts import SurgeonMatch
from fieldtally.warehouse.reconciliation import row_counts
from fieldtally.warehouse.surgeons import (
    deduplicate_and_sort_surgeons,
    get_staged_surgeon_variants,
)

log = logging.getLogger(__name__)


def create_dimensions(
    store: Store, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Write the three static dimensions and empty surgeon and fact tables; return the stored date dimension."""
    static_dims = (
        (DIM_COMPANY, companies),
        (DIM_GEOGRAPHY, geography),
        (DIM_DATE, calendar(store.spark)),
    )
    with store.replacing(FACT_PAYMENTS, DIM_SURGEON):
        stored_dims = {
            table.name: store.replace(table, df) for table, df in static_dims
        }
        for table in (FACT_PAYMENTS, DIM_SURGEON):
            store.replace(table, create_literal_df(store.spark, [], table.schema))
    log.info("Stored dimension rows: %s", row_counts(**stored_dims).first().asDict())
    return stored_dims[DIM_DATE.name]


def load_star(
    store: Store,
    staged: DataFrame,
    companies: DataFrame,
    geography: DataFrame,
    match: SurgeonMatch = SurgeonMatch.NAME_AND_STATE,
) -> DataFrame:
    """Rebuild the surgeon dimension and the fact table from staging; return the stored fact table.

    Each load reassigns surgeon keys, so neither table is readable until both are written and any reconciliation
    check has passed. The fact table takes its surgeon keys from the stored dimension.
    """
    sorted_surgeons = with_monotonic_id(
        deduplicate_and_sort_surgeons(get_staged_surgeon_variants(staged, geography))
    )
    with cached(sorted_surgeons) as surgeon_counts, store.replacing(
        FACT_PAYMENTS, DIM_SURGEON
    ):
        surgeons = store.replace(
            DIM_SURGEON, to_consecutive_ids(surgeon_counts, "surgeon_key")
        )
        fact_values = facts.build_fact_values(
            facts.get_loadable_payments(staged, companies, geography),
            surgeons,
            match,
            surgeon_counts,
        )
        stored_facts = store.replace(
            FACT_PAYMENTS, facts.with_payment_keys(fact_values)
        )
        if match is SurgeonMatch.ALL_ATTRIBUTES:
            assert_totals_reconcile(
                staged,
                stored_facts,
                facts.get_dropped_payments(staged, companies, geography),
            )
    log.info(
        "Loaded rows: %s",
        row_counts(dim_surgeon=surgeons, fact_payments=stored_facts).first().asDict(),
    )
    return stored_facts


def assert_totals_reconcile(
    staged: DataFrame, loaded: DataFrame, dropped: DataFrame
) -> None:
    """Raise unless loaded plus dropped payments equal staged payments in both row count and total amount."""
    signed_payments = union_by_name(
        df.select(
            lit(sign).alias("rows"), (col("payment_usd") * sign).alias("payment_usd")
        )
        for df, sign in ((staged, 1), (loaded, -1), (dropped, -1))
    )
    row_diff, amount_diff = signed_payments.agg(
        sum_counts("rows"), sum_amount_or_zero()
    ).first()
    if row_diff or amount_diff:
        raise RuntimeError(
            f"The load does not balance: {row_diff} rows and {amount_diff} dollars are unaccounted for"
        )

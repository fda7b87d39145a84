"""Incremental updates to stored tables. Each update writes only the affected rows and is safe to rerun."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fieldtally.operators.joins import lookup_join
from fieldtally.sources.scratch import materialize
from fieldtally.sources.store import CommitMarker, Store
from fieldtally.tables import (
    DIM_SURGEON,
    FACT_PAYMENTS,
    GOLD_PAYMENTS,
    RAW_PAYMENTS,
    SURGEON_KEYS,
)
from fieldtally.warehouse import facts, surgeons
from fieldtally.warehouse.changes import get_corrected_rows
from fieldtally.warehouse.load import assert_totals_reconcile
from fieldtally.warehouse.serving import gold_payments
from fieldtally.warehouse.star import filter_years


def replace_year(store: Store, year: int, payments: DataFrame) -> None:
    """Overwrite one year of the staging table with that year's ``payments``, clearing it if there are none."""
    store.change(RAW_PAYMENTS, add=filter_years(payments, year), clear=year)


def apply_notices(
    store: Store, latest_notices: DataFrame, **commit_markers: CommitMarker
) -> DataFrame:
    """Apply one change notice per record to the staging table and return the materialized notices."""
    latest_notices = materialize(latest_notices, "notices")
    store.change(
        RAW_PAYMENTS,
        add=get_corrected_rows(latest_notices),
        remove=latest_notices,
        **commit_markers
    )
    return latest_notices


def propagate_notices(
    store: Store, latest_notices: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Apply one change notice per record to the staging, surgeon, fact and gold tables; return the fact table.

    The fact table must have one row per payment. Every step replaces whole records, so a failed run can be retried.
    """
    latest_notices = apply_notices(store, latest_notices)
    corrected = get_corrected_rows(latest_notices)
    surgeon_keys = add_surgeons(
        store, surgeons.get_staged_surgeon_variants(corrected, geography)
    )
    add_facts(
        store,
        facts.with_surgeon_keys(
            facts.get_loadable_payments(corrected, companies, geography), surgeon_keys
        ),
        latest_notices,
    )
    store.change(
        GOLD_PAYMENTS, add=gold_payments(corrected, companies), remove=latest_notices
    )

    staged = store.read(RAW_PAYMENTS)
    stored_facts = store.read(FACT_PAYMENTS)
    assert_totals_reconcile(
        staged, stored_facts, facts.get_dropped_payments(staged, companies, geography)
    )
    return stored_facts


def add_surgeons(store: Store, variants: DataFrame) -> DataFrame:
    """Insert new surgeons into the dimension and return the ``surgeon_key`` for each variant's fingerprint.

    Surgeons are matched against a narrow fingerprint lookup table. The dimension's string columns are read only
    to rebuild that table when another operation last wrote the dimension.
    """
    store.finish_rewrite(DIM_SURGEON)
    store.finish_rewrite(SURGEON_KEYS)
    dim_version = store.state(DIM_SURGEON).version
    if store.state(SURGEON_KEYS).marks.get("dimension") != dim_version:
        store.replace(
            SURGEON_KEYS,
            surgeons.build_fingerprint_lookup(store.read(DIM_SURGEON)),
            dimension=dim_version,
        )

    variants = materialize(surgeons.with_fingerprint(variants), "spellings")
    fingerprints = variants.select(*surgeons.FINGERPRINT_COLUMNS)
    existing_keys = materialize(
        lookup_join(
            store.read(SURGEON_KEYS),
            fingerprints,
            surgeons.FINGERPRINT_COLUMNS,
            "left_semi",
        ),
        "known-keys",
    )
    new_surgeons = surgeons.assign_keys(
        variants.join(existing_keys, surgeons.FINGERPRINT_COLUMNS, "left_anti"),
        store.last_key(DIM_SURGEON),
    )
    if new_surgeons.isEmpty():
        return existing_keys
    new_keys = surgeons.build_fingerprint_lookup(new_surgeons)
    store.change(DIM_SURGEON, add=new_surgeons)
    store.change(SURGEON_KEYS, add=new_keys, dimension=store.state(DIM_SURGEON).version)
    return existing_keys.unionByName(new_keys)


def add_facts(
    store: Store,
    fact_values: DataFrame,
    replaced: DataFrame | None = None,
    **commit_markers: CommitMarker
) -> None:
    """Write fact rows with new surrogate keys, removing existing rows whose record IDs are in ``replaced``."""
    new_facts = facts.with_payment_keys(
        fact_values, after=store.last_key(FACT_PAYMENTS)
    )
    store.change(FACT_PAYMENTS, add=new_facts, remove=replaced, **commit_markers)


def upsert_surgeons(store: Store, staged: DataFrame, geography: DataFrame) -> DataFrame:
    """Insert new staged surgeons and return the full dimension, with inserted rows flagged by ``is_new``."""
    last_key = store.last_key(DIM_SURGEON)
    add_surgeons(store, surgeons.get_staged_surgeon_variants(staged, geography))
    return store.read(DIM_SURGEON).withColumn("is_new", col("surgeon_key") > last_key)


def upsert_facts(
    store: Store, staged: DataFrame, companies: DataFrame, geography: DataFrame
) -> DataFrame:
    """Upsert a batch into the fact table by record ID and return the table with each row's ``origin``.

    New surgeons are written first to preserve referential integrity. Staged rows without
    a record ID are skipped, since a rerun could not match them.
    """
    surgeon_keys = add_surgeons(
        store, surgeons.get_staged_surgeon_variants(staged, geography)
    )
    incoming = facts.get_loadable_payments(
        staged.filter(col("record_id").isNotNull()), companies, geography
    )
    last_key = store.last_key(FACT_PAYMENTS)
    add_facts(
        store,
        facts.with_surgeon_keys(incoming, surgeon_keys).distinct(),
        replaced=incoming,
    )
    origin = when(col("payment_key") > last_key, "incoming").otherwise("stored")
    return store.read(FACT_PAYMENTS).withColumn("origin", origin)

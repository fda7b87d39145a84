"""Streaming loads for the staging table and the star schema. They write to the same tables as the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fieldtally.ingest import cleaning
from fieldtally.operators.frames import cached
from fieldtally.rules import DEFAULT_RULES, CleaningRules
from fieldtally.sources.store import Store
from fieldtally.streaming.feed import Feed
from fieldtally.tables import (
    DIM_SURGEON,
    FACT_PAYMENTS,
    GENERAL_PAYMENTS,
    PAYMENT_CHANGES,
    RAW_PAYMENTS,
    REJECTED_PAYMENTS,
)
from fieldtally.warehouse import facts, surgeons, upserts
from fieldtally.warehouse.changes import get_latest_notices

# Each fact-writing task consumes a large range of payment keys. At this cap, the key space lasts half a million batches.
TASKS_PER_BATCH = 2_048


def clean_payments(
    feed: Feed, store: Store, rules: CleaningRules = DEFAULT_RULES
) -> StreamingQuery:
    """Append each micro-batch's valid disclosures to the staging table and rejected ones to the quarantine table."""

    def write_batch(disclosures: DataFrame, batch_id: str) -> None:
        with cached(
            cleaning.validate_and_label(
                disclosures.filter(cleaning.is_tracked(rules)), rules
            )
        ) as validated:
            rejected = cleaning.rename_to_published_names(
                validated.filter("reason IS NOT NULL")
            )
            store.change(
                RAW_PAYMENTS,
                add=cleaning.select_valid_payments(validated, rules),
                cleaned_batch=batch_id,
            )
            store.change(REJECTED_PAYMENTS, add=rejected, cleaned_batch=batch_id)

    store.create_if_absent(RAW_PAYMENTS, REJECTED_PAYMENTS)
    disclosure_stream = cleaning.rename_to_short_names(
        feed.read(store.spark, GENERAL_PAYMENTS)
    )
    return feed.start(disclosure_stream, store, "clean_payments", write_batch)


def apply_changes(feed: Feed, store: Store) -> StreamingQuery:
    """Apply correction notices to the staging table, handling late, duplicate and out-of-order notices.

    The query's state holds the latest notice for each record, including deletes. Each batch applies that
    notice rather than the one that just arrived, so an older notice can never overwrite a newer one.
    """

    def write_batch(notices: DataFrame, batch_id: str) -> None:
        upserts.apply_notices(store, notices, notice_batch=batch_id)

    latest_notices = get_latest_notices(feed.read(store.spark, PAYMENT_CHANGES))
    return feed.start(latest_notices, store, "apply_changes", write_batch, "update")


def load_star(
    feed: Feed, store: Store, companies: DataFrame, geography: DataFrame
) -> StreamingQuery:
    """Load staged payments incrementally: insert new surgeons, then append one fact row per payment."""

    def write_batch(staged: DataFrame, batch_id: str) -> None:
        loadable = facts.get_loadable_payments(staged, companies, geography)
        surgeon_keys = upserts.add_surgeons(store, surgeons.spellings(loadable))
        fact_rows = facts.with_surgeon_keys(loadable, surgeon_keys)
        upserts.add_facts(
            store, fact_rows.coalesce(TASKS_PER_BATCH), loaded_batch=batch_id
        )

    store.create_if_absent(DIM_SURGEON, FACT_PAYMENTS)
    return feed.start(
        feed.read(store.spark, RAW_PAYMENTS), store, "load_star", write_batch
    )

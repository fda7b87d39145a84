"""Detect changes in republished yearly extracts for incremental loading."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, when

from fieldtally.functions.logic import first_matching_label
from fieldtally.functions.measures import sum_counts
from fieldtally.ingest import cleaning
from fieldtally.ingest.extract_audits import tracked_lines
from fieldtally.operators.frames import union_by_name
from fieldtally.rules import DEFAULT_RULES, CleaningRules
from fieldtally.sources.extracts import Extract, require_columns, scan_with_sources
from fieldtally.sources.literals import create_literal_df
from fieldtally.sources.scratch import materialize
from fieldtally.sources.store import Store
from fieldtally.tables import (
    INT,
    RAW_PAYMENTS,
    REVISION_CHANGES,
    REVISION_COUNTS,
    build_schema,
)

# Maps each count column to its change type.
OUTCOMES = {
    "added": "ADD",
    "changed": "CHANGED",
    "deleted": "DELETED",
    "unchanged": "UNCHANGED",
    "rows_without_id": "NO_ID",
}

log = logging.getLogger(__name__)


def derive_changes(
    new_extracts: Sequence[Extract],
    old_extracts: Sequence[Extract],
    store: Store,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return the clean records added, changed or deleted between each year's old and new extracts.

    If a year has no old extract, all its records are additions. Rows sharing a record ID in a file are deduplicated
    to the maximum by struct ordering. Rows without an ID cannot be compared. Yearly counts go to ``revision_counts``.
    """
    diff_df = materialize(
        _compare_snapshots(new_extracts, old_extracts, rules), "revisions"
    )
    changes_df = store.replace(
        REVISION_CHANGES, diff_df.filter("change_type IN ('ADD', 'CHANGED', 'DELETED')")
    )

    years_df = create_literal_df(
        store.spark,
        [(extract.year,) for extract in new_extracts],
        build_schema(source_year=INT),
    )
    count_exprs = (
        sum_counts("records", col("change_type") == change_type).alias(name)
        for name, change_type in OUTCOMES.items()
    )
    counts_df = store.replace(
        REVISION_COUNTS,
        union_by_name([diff_df, years_df]).groupBy("source_year").agg(*count_exprs),
    )
    for row in sorted(counts_df.collect()):
        log.info("Revision: %s", row.asDict())
    return changes_df


def _compare_snapshots(
    new_extracts: Sequence[Extract],
    old_extracts: Sequence[Extract],
    rules: CleaningRules,
) -> DataFrame:
    """Diff the snapshots in a single aggregation, which also combines duplicate IDs map-side before the shuffle."""

    def read_clean_snapshot(extracts: Sequence[Extract], side: str) -> DataFrame:
        require_columns(extracts)
        valid_df = cleaning.validate_and_label(
            tracked_lines(scan_with_sources(extracts), rules), rules
        ).filter(isnull("reason"))
        payload = struct(
            *(name for name in RAW_PAYMENTS.columns if name != "record_id")
        )
        return cleaning.with_recipient_fields(valid_df, rules).select(
            "source_year", "record_id", payload.alias(side)
        )

    new_df = read_clean_snapshot(new_extracts, "new")
    old_df = (
        read_clean_snapshot(old_extracts, "old")
        if old_extracts
        else new_df.withColumnRenamed("new", "old").limit(0)
    )
    records_df = (
        union_by_name([new_df, old_df])
        .groupBy("source_year", "record_id")
        .agg(
            F.max("new").alias("new"),
            F.max("old").alias("old"),
            count("new").alias("new_rows"),
        )
    )
    is_changed = ~col("new").eqNullSafe(col("old"))
    is_missing_id = isnull("record_id")
    change_cases = [
        (is_missing_id, "NO_ID"),
        (isnull("old"), "ADD"),
        (isnull("new"), "DELETED"),
        (is_changed, "CHANGED"),
    ]
    return records_df.select(
        "source_year",
        first_matching_label(change_cases, "UNCHANGED").alias("change_type"),
        when(is_missing_id, col("new_rows")).otherwise(1).alias("records"),
        *(when(is_changed, col(name)).alias(name) for name in ("record_id", "new")),
    ).select("source_year", "change_type", "records", "record_id", "new.*")

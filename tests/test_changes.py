"""Tests that table updates write only the affected rows, are idempotent and can be retried after an interruption."""

from contextlib import contextmanager, suppress
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error

from fieldtally import cli
from fieldtally.plans import staging, warehouse
from fieldtally.sources import files
from fieldtally.sources.store import SESSION_CATALOG, Store
from fieldtally.tables import (
    DIM_COMPANY,
    DIM_GEOGRAPHY,
    DIM_SURGEON,
    FACT_PAYMENTS,
    GOLD_PAYMENTS,
    PAYMENT_CHANGES,
    RAW_PAYMENTS,
)
from fieldtally.warehouse import upserts
from fieldtally.warehouse.changes import get_latest_notices
from fieldtally.warehouse.load import load_star
from fieldtally.warehouse.reconciliation import validate_delivery
from tests.support import (
    assert_results_equal,
    fact,
    collect_rows,
    staged_payment,
    create_table_df,
)

INITIAL_ROWS = [
    staged_payment("untouched", day=date(2020, 1, 1)),
    staged_payment("deleted", day=date(2021, 1, 1)),
    staged_payment("moved", day=date(2022, 1, 1)),
    staged_payment("neighbour", day=date(2022, 1, 1)),
    staged_payment("moved", payment_date=None, payment_year=None),
    staged_payment(None, payment_date=None, payment_year=None),
]
EXPECTED_AFTER_MERGE = {
    ("untouched", 2020),
    ("neighbour", 2022),
    ("moved", 2024),
    (None, None),
}


def notice(change_id: int, change_type: str, row: dict) -> dict:
    return {
        **row,
        "change_id": change_id,
        "change_type": change_type,
        "published_at": datetime(2025, 1, 1, tzinfo=UTC),
    }


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


@pytest.fixture
def staged(spark):
    return create_table_df(spark, RAW_PAYMENTS, INITIAL_ROWS)


@pytest.fixture
def notices(spark):
    rows = [
        notice(1, "DELETED", {"record_id": "deleted"}),
        notice(2, "CHANGED", staged_payment("moved", day=date(2024, 1, 1))),
    ]
    return get_latest_notices(create_table_df(spark, PAYMENT_CHANGES, rows))


def assert_records_equal(df, expected: set):
    actual = collect_rows(df.select("record_id", "payment_year"))
    assert set(actual) == expected and len(actual) == len(expected)


def stored_files(store: Store) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(store.folder).rglob("part-*.parquet")
    }


def count_rows_written_since(files_before: dict[Path, int], store: Store) -> int:
    """Count the rows in new files, asserting that no existing file was modified or deleted."""
    assert files_before.items() <= stored_files(store).items()
    return sum(
        pq.read_metadata(path).num_rows
        for path in stored_files(store).keys() - files_before.keys()
    )


def test_merge_writes_only_changed_rows_and_is_idempotent(store, staged, notices):
    store.replace(RAW_PAYMENTS, staged)
    for _ in range(2):
        files_before = stored_files(store)
        upserts.apply_notices(store, notices)
        assert_records_equal(store.read(RAW_PAYMENTS), EXPECTED_AFTER_MERGE)
        # One corrected row plus delete markers for two record IDs.
        assert count_rows_written_since(files_before, store) == 3


def test_compaction_leaves_plain_parquet_without_duplicate_data(
    spark, store, staged, notices
):
    store.replace(RAW_PAYMENTS, staged)
    upserts.apply_notices(store, notices)
    cli.main(["compact", "--target", store.folder])
    assert_records_equal(store.read(RAW_PAYMENTS), EXPECTED_AFTER_MERGE)
    assert_records_equal(
        spark.read.parquet(store.path(RAW_PAYMENTS)), EXPECTED_AFTER_MERGE
    )
    assert count_rows_written_since({}, store) == len(EXPECTED_AFTER_MERGE)


def test_auto_compaction_preserves_last_batch_id(spark, store, staged, monkeypatch):
    monkeypatch.setattr("fieldtally.sources.store.COMPACT_AT_CHANGES", 2)
    store.create_if_absent(RAW_PAYMENTS)
    for batch_id in (0, 1, 1):
        store.change(RAW_PAYMENTS, add=staged, batch=batch_id)
    assert (
        spark.read.parquet(store.path(RAW_PAYMENTS)).count()
        == store.read(RAW_PAYMENTS).count()
        == 12
    )


def test_catalog_reflects_every_change(spark, tmp_path, staged, notices):
    store = Store(spark, str(tmp_path / "a folder"))
    Store(spark, store.folder, SESSION_CATALOG).replace(RAW_PAYMENTS, staged)
    assert spark.table("raw.raw_payments").count() == len(INITIAL_ROWS)
    upserts.replace_year(store, 2020, staged.limit(0))
    assert spark.table("raw.raw_payments").count() == len(INITIAL_ROWS) - 1
    upserts.apply_notices(store, notices)
    assert_records_equal(
        spark.table("raw.raw_payments"), EXPECTED_AFTER_MERGE - {("untouched", 2020)}
    )
    store.compact(RAW_PAYMENTS)
    assert_records_equal(
        spark.table("raw.raw_payments"), EXPECTED_AFTER_MERGE - {("untouched", 2020)}
    )


def test_dry_run_does_not_modify_existing_catalog_table(
    spark, tmp_path, staged, empty_dir
):
    Store(spark, str(tmp_path), SESSION_CATALOG).replace(RAW_PAYMENTS, staged)
    assert staging.replace_raw_table(spark, empty_dir).first().stored_rows == 0
    assert spark.table("raw.raw_payments").count() == len(INITIAL_ROWS)


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that allows ``writes`` state file writes, then interrupts the next one halfway."""

    @contextmanager
    def interrupt_after(writes: int):
        def write_or_interrupt(spark, path, text):
            should_interrupt = next(counter) == writes
            original_write(
                spark, path, text[: len(text) // 2] if should_interrupt else text
            )
            if should_interrupt:
                raise InterruptedError

        original_write = files.write_note
        counter = count()
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "write_note", write_or_interrupt)
            yield

    return interrupt_after


def test_interrupted_merge_is_never_committed_and_can_be_retried(
    store, staged, notices, stopping
):
    store.replace(RAW_PAYMENTS, staged)
    with stopping(0):
        upserts.apply_notices(store, notices)
    assert_results_equal(store.read(RAW_PAYMENTS), staged)
    store.change(RAW_PAYMENTS, add=staged.limit(0))
    assert_results_equal(store.read(RAW_PAYMENTS), staged)
    upserts.apply_notices(store, notices)
    assert_records_equal(store.read(RAW_PAYMENTS), EXPECTED_AFTER_MERGE)


def test_interrupted_compaction_fails_reads_and_recovers_without_data_loss(
    store, staged, notices, stopping
):
    store.replace(RAW_PAYMENTS, staged)
    upserts.apply_notices(store, notices)
    with stopping(1):
        store.compact(RAW_PAYMENTS)
    # Simulate the worst case: the old files are deleted but the new ones are not yet written.
    staged.limit(0).write.mode("overwrite").parquet(store.path(RAW_PAYMENTS))
    with pytest.raises(RuntimeError, match="run it again"):
        store.read(RAW_PAYMENTS)
    store.compact(RAW_PAYMENTS)
    assert_records_equal(store.read(RAW_PAYMENTS), EXPECTED_AFTER_MERGE)


@pytest.mark.parametrize("writes", range(4))
def test_read_after_interrupted_load_returns_previous_data_or_raises(
    spark, store, companies, geography, stopping, writes
):
    def load_payments(*surgeon_names: str) -> None:
        payments = [staged_payment(name, surgeon_name=name) for name in surgeon_names]
        load_star(
            store, create_table_df(spark, RAW_PAYMENTS, payments), companies, geography
        )

    def get_payment_surgeons() -> list[tuple]:
        joined_df = store.read(FACT_PAYMENTS).join(
            store.read(DIM_SURGEON), "surgeon_key"
        )
        return sorted(collect_rows(joined_df.select("record_id", "surgeon_name")))

    load_payments("Zed")
    with stopping(writes):
        load_payments("Zed", "Abe")
    with suppress(RuntimeError):
        assert get_payment_surgeons() == [("Zed", "Zed")]
    load_payments("Zed", "Abe")
    assert get_payment_surgeons() == [("Abe", "Abe"), ("Zed", "Zed")]


def test_read_after_failed_write_raises_instead_of_returning_empty_table(store, staged):
    store.replace(RAW_PAYMENTS, staged)
    with pytest.raises(Exception, match="stopped on purpose"):
        store.replace(
            RAW_PAYMENTS,
            staged.repartition(1).withColumn("city", raise_error("stopped on purpose")),
        )
    with pytest.raises(RuntimeError, match="run it again"):
        store.read(RAW_PAYMENTS)


def test_replace_year_writes_only_target_partition_and_replaces_merged_rows(
    spark, store, staged, notices
):
    store.replace(RAW_PAYMENTS, staged)
    upserts.apply_notices(store, notices)
    files_before = stored_files(store)
    incoming_df = create_table_df(
        spark,
        RAW_PAYMENTS,
        [staged_payment("new", day=date(2024, 2, 2)), staged_payment("other")],
    )
    for year in (2024, 2022):
        upserts.replace_year(store, year, incoming_df)
    assert_records_equal(
        store.read(RAW_PAYMENTS), {("untouched", 2020), ("new", 2024), (None, None)}
    )
    assert count_rows_written_since(files_before, store) == 1


def test_corrections_propagate_to_fact_and_gold_tables_after_interruption(
    spark, store, companies, geography, stopping
):
    source = Store(spark, f"{store.folder}/source")
    corrections = [
        notice(1, "DELETED", {"record_id": "deleted"}),
        notice(
            2,
            "CHANGED",
            staged_payment("moved", surgeon_name="Abe", company_name="Axomere"),
        ),
        notice(3, "CHANGED", staged_payment("neighbour", "0")),
    ]
    source.replace(RAW_PAYMENTS, create_table_df(spark, RAW_PAYMENTS, INITIAL_ROWS))
    source.replace(
        PAYMENT_CHANGES, create_table_df(spark, PAYMENT_CHANGES, corrections)
    )
    source.replace(DIM_COMPANY, companies)
    source.replace(DIM_GEOGRAPHY, geography)
    with stopping(12):
        warehouse.propagate_corrections(spark, source.folder, store.folder)
    unchanged_row = store.read(FACT_PAYMENTS).filter("record_id = 'untouched'").first()

    facts_df = warehouse.propagate_corrections(spark, source.folder, store.folder)
    assert sorted(collect_rows(facts_df.select("record_id", "surgeon_key"))) == [
        ("moved", 2),
        ("untouched", 1),
    ]
    assert unchanged_row in facts_df.collect() and store.read(DIM_SURGEON).count() == 2
    assert_records_equal(
        store.read(GOLD_PAYMENTS),
        {("untouched", 2020), ("neighbour", 2023), (None, None)},
    )


def test_delivery_validation_ignores_historical_facts(spark, companies, geography):
    def run_validation(*stored_rows: dict, **options) -> tuple:
        facts_df = create_table_df(
            spark, FACT_PAYMENTS, [*map(fact, range(100, 200)), *stored_rows]
        )
        return tuple(
            validate_delivery(
                delivery_df, facts_df, companies, geography, **options
            ).first()
        )

    payments = [
        *[staged_payment("1")] * 3,
        staged_payment("2"),
        staged_payment("3", "0"),
        staged_payment(None),
    ]
    delivery_df = create_table_df(
        spark, RAW_PAYMENTS, [payment | {"state": "AK"} for payment in payments]
    )
    assert run_validation(fact(1), fact(2)) == (6, 1, 1, 2, 0, 0, 100, False)
    assert run_validation(fact(1)) == (6, 1, 1, 2, 1, 0, 100, True)
    assert run_validation(fact(1), fact(2), fact(2)) == (6, 1, 1, 2, 0, 1, 100, True)
    assert run_validation(fact(1), fact(2, "11")) == (6, 1, 1, 2, 1, 1, 100, True)
    assert run_validation(*[fact(1)] * 3, fact(2), keep_repeats=True) == (
        6,
        1,
        1,
        4,
        0,
        0,
        100,
        False,
    )


def test_initial_copy_is_retried_if_interrupted_and_skipped_if_complete(
    spark, store, staged, notices, monkeypatch
):
    def save_one_row_and_interrupt(_, path):
        staged.limit(1).write.partitionBy("payment_year").parquet(path)
        raise InterruptedError

    source = Store(spark, f"{store.folder}/source")
    source.replace(RAW_PAYMENTS, staged)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "save", save_one_row_and_interrupt)
        store.start_from(RAW_PAYMENTS, source)
    store.start_from(RAW_PAYMENTS, source)
    upserts.apply_notices(store, notices)
    store.start_from(RAW_PAYMENTS, source)
    assert_records_equal(store.read(RAW_PAYMENTS), EXPECTED_AFTER_MERGE)


def test_upsert_facts_is_idempotent(spark, store, companies, geography):
    store.replace(
        DIM_SURGEON,
        create_table_df(
            spark, DIM_SURGEON, [{**staged_payment(None), "surgeon_key": 40}]
        ),
    )
    store.replace(
        FACT_PAYMENTS,
        create_table_df(
            spark,
            FACT_PAYMENTS,
            [fact(1, surgeon_key=40), fact(2, day=date(2019, 1, 1))],
        ),
    )
    incoming_rows = [
        staged_payment("2", surgeon_name="ANN LEE "),
        *[staged_payment("3", city="Elko")] * 2,
        staged_payment(None),
    ]
    for _ in range(2):
        facts_df = upserts.upsert_facts(
            store,
            create_table_df(spark, RAW_PAYMENTS, incoming_rows),
            companies,
            geography,
        )
        assert sorted(
            collect_rows(
                facts_df.select("record_id", "surgeon_key", "payment_year", "origin")
            )
        ) == [
            ("1", 40, 2023, "stored"),
            ("2", 40, 2023, "incoming"),
            ("3", 41, 2023, "incoming"),
        ]
        assert store.read(DIM_SURGEON).count() == 2


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (warehouse.repair_fact_grain, [2, 3]),
        (warehouse.partition_fact_by_year, [1, 2, 3]),
    ],
)
def test_fact_table_can_be_rewritten_in_place(spark, store, job, keys):
    rows = [
        fact(1, "5", date(2019, 1, 1), record_id="twice"),
        fact(2, "9", record_id="twice"),
        fact(3, record_id=None),
    ]
    store.replace(FACT_PAYMENTS, create_table_df(spark, FACT_PAYMENTS, rows))
    job(spark, store.folder, target=store.folder)
    assert sorted(
        collect_rows(store.read(FACT_PAYMENTS).select("payment_key"))
    ) == list(zip(keys))

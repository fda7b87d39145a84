"""Test that streaming results match batch results when every run is a restart and one micro-batch is replayed."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from fieldtally import cli, tables
from fieldtally.ingest import cleaning
from fieldtally.session import settings
from fieldtally.sources.store import Store
from fieldtally.streaming import loading, monitoring
from fieldtally.streaming.feed import Feed
from fieldtally.warehouse import upserts
from fieldtally.warehouse.load import load_star
from tests.awkward import EdgeCaseTableGenerator
from tests.support import (
    assert_results_equal,
    fact,
    collect_rows,
    staged_payment,
    create_table_df,
    write_parquet,
)


class FailBeforeCommitFeed(Feed):
    """Feed that fails after writing a batch but before the checkpoint commit, so a restart replays the batch."""

    def start(self, rows, store, name, write_batch, mode="append"):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise InterruptedError("stopped on purpose")

        return super().start(rows, store, name, write_then_fail, mode)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(store, tmp_path) -> Callable:
    """Return a helper that runs a stream once per input batch, failing and then replaying the last batch."""

    def run_stream(start_stream, table, batches, *dimensions):
        input_dir = tmp_path / "inbox"
        for batch_number, records in enumerate(batches, 1):
            write_parquet(input_dir / f"{batch_number}.parquet", table, records)
            if batch_number == len(batches):
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    start_stream(
                        FailBeforeCommitFeed(str(input_dir), partitions=2),
                        store,
                        *dimensions,
                    ).awaitTermination()
            start_stream(
                Feed(str(input_dir), partitions=2), store, *dimensions
            ).awaitTermination()

    return run_stream


def test_disclosures_are_cleaned_or_quarantined_exactly_once_and_support_corrections(
    spark, store, deliver
):
    generator = EdgeCaseTableGenerator(2)
    records = [generator.disclosure() for _ in range(200)]
    deliver(
        loading.clean_payments, tables.GENERAL_PAYMENTS, [records[:120], records[100:]]
    )
    input_df = cleaning.rename_to_short_names(
        create_table_df(spark, tables.GENERAL_PAYMENTS, records + records[100:120])
    )
    assert_results_equal(
        store.read(tables.RAW_PAYMENTS), cleaning.clean_payments(input_df)
    )
    assert_results_equal(
        cleaning.rename_to_short_names(store.read(tables.REJECTED_PAYMENTS)),
        cleaning.rejected_payments(input_df),
    )

    record_id = store.read(tables.RAW_PAYMENTS).dropna().first().record_id
    notice_df = create_table_df(
        spark,
        tables.PAYMENT_CHANGES,
        [{"record_id": record_id, "change_type": "DELETED"}],
    )
    upserts.apply_notices(store, notice_df)
    expected_df = cleaning.clean_payments(
        input_df.filter(~input_df.record_id.eqNullSafe(record_id))
    )
    assert_results_equal(store.read(tables.RAW_PAYMENTS), expected_df)


def test_quality_monitor_counts_late_rows_by_utc_received_date(spark, store, deliver):
    def make_disclosure(day: int, hour: int, amount: str) -> dict:
        return {
            "applicable_manufacturer_or_applicable_gpo_making_payment_name": "Veltrana",
            "covered_recipient_specialty_1": "Spine",
            "recipient_state": "NV",
            "date_of_payment": "1/1/2023",
            "total_amount_of_payment_usdollars": amount,
            "received_at": datetime(2024, 1, day, hour, tzinfo=UTC),
        }

    first_batch = [make_disclosure(1, 0, "5")] * 9 + [make_disclosure(20, 1, "none")]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        deliver(
            monitoring.quality_monitor,
            tables.GENERAL_PAYMENTS,
            [first_batch, [make_disclosure(1, 23, "0")]],
        )
    assert sorted(collect_rows(store.read(tables.DAILY_QUALITY))) == [
        (date(2024, 1, 1), 10, 10, 1, 10, False),
        (date(2024, 1, 20), 1, 1, 1, 1, True),
    ]


def test_out_of_order_notices_do_not_overwrite_newer_changes(spark, store, deliver):
    def make_notice(change_id: int, day: int, change_type: str, record_id: str) -> dict:
        metadata = {
            "change_id": change_id,
            "published_at": datetime(2025, 1, day, tzinfo=UTC),
            "change_type": change_type,
        }
        return staged_payment(record_id, str(change_id)) | metadata

    store.replace(
        tables.RAW_PAYMENTS,
        create_table_df(spark, tables.RAW_PAYMENTS, map(staged_payment, "abc")),
    )
    first_batch = [
        make_notice(1, 9, "DELETED", "a"),
        make_notice(2, 1, "DELETED", "b"),
        make_notice(6, 5, "ADD", "d"),
    ]
    second_batch = [
        make_notice(3, 8, "CHANGED", "a"),
        make_notice(4, 2, "CHANGED", "b"),
        make_notice(5, 5, "DELETED", "d"),
        first_batch[1],
    ]
    deliver(loading.apply_changes, tables.PAYMENT_CHANGES, [first_batch, second_batch])
    payments_df = store.read(tables.RAW_PAYMENTS).select("record_id", "payment_usd")
    assert sorted(collect_rows(payments_df)) == [("b", 4), ("c", 10), ("d", 6)]


def test_surgeon_surrogate_keys_are_stable_across_batches(
    store, deliver, companies, geography
):
    first_batch = [
        staged_payment("1", surgeon_name="Zed"),
        staged_payment("unloadable", "0", surgeon_name="Nobody"),
    ]
    second_batch = [
        staged_payment("2", surgeon_name="ZED "),
        *[staged_payment("3", surgeon_name="Abe", npi=None)] * 2,
    ]
    deliver(
        loading.load_star,
        tables.RAW_PAYMENTS,
        [first_batch, second_batch],
        companies,
        geography,
    )
    assert sorted(
        collect_rows(
            store.read(tables.DIM_SURGEON).select("surgeon_key", "surgeon_name")
        )
    ) == [(1, "Zed"), (2, "Abe")]
    facts_df = store.read(tables.FACT_PAYMENTS)
    assert sorted(collect_rows(facts_df.select("record_id", "surgeon_key"))) == [
        ("1", 1),
        ("2", 1),
        ("3", 2),
        ("3", 2),
    ]
    assert facts_df.select("payment_key").distinct().count() == 4


def test_stream_resumes_from_full_load_and_reads_surgeon_attributes_only_once(
    spark, store, deliver, companies, geography, monkeypatch
):
    def spy_on_read(self, table):
        tables_read.append(table)
        return original_read(self, table)

    initial_rows, *batches = (
        [staged_payment(name, surgeon_name=name) for name in names]
        for names in ("Z", "ZA", "AB")
    )
    load_star(
        store,
        create_table_df(spark, tables.RAW_PAYMENTS, initial_rows),
        companies,
        geography,
    )
    original_read, tables_read = Store.read, []
    monkeypatch.setattr(Store, "read", spy_on_read)
    deliver(loading.load_star, tables.RAW_PAYMENTS, batches, companies, geography)
    # Of the three batch executions, the second batch and its replay read only the narrow surgeon key table.
    assert (
        tables_read.count(tables.SURGEON_KEYS) == 3
        and tables_read[-2:] == [tables.SURGEON_KEYS] * 2
    )
    facts_df = store.read(tables.FACT_PAYMENTS)
    assert sorted(collect_rows(facts_df.select("record_id", "surgeon_key"))) == [
        *[("A", 2)] * 2,
        ("B", 3),
        *[("Z", 1)] * 2,
    ]
    assert facts_df.select("payment_key").distinct().count() == 5


def test_monthly_totals_count_distinct_surgeons_across_batches(
    store, deliver, companies
):
    first_batch = [fact(1), fact(2, company_key=99)]
    second_batch = [fact(3), fact(4, surgeon_key=2), fact(5, day=date(2018, 1, 9))]
    deliver(
        monitoring.monthly_totals,
        tables.FACT_PAYMENTS,
        [first_batch, second_batch],
        companies,
    )
    assert sorted(collect_rows(store.read(tables.MONTHLY_TOTALS))) == [
        ("Veltrana", date(2018, 1, 1), 10, 1, 1),
        ("Veltrana", date(2023, 5, 1), 30, 3, 2),
    ]


def test_quota_progress_deduplicates_payments_and_raises_quota_on_late_data(
    store, deliver, companies, geography
):
    resent_payments = [staged_payment("1", "34"), staged_payment(None)]
    late_payment = staged_payment("2", "100", date(2022, 1, 1))
    deliver(
        monitoring.quota_progress,
        tables.RAW_PAYMENTS,
        [resent_payments, [*resent_payments, late_payment]],
        companies,
        geography,
    )
    progress = {
        district: metrics
        for district, *metrics in collect_rows(store.read(tables.QUOTA_PROGRESS))
    }
    assert len(progress) == 8
    assert (progress["Mountain West"], progress["Pacific"]) == (
        [54, 108, 50.0],
        [0, None, None],
    )


def test_competitor_alert_fires_once_with_total_at_threshold_crossing(
    store, deliver, companies
):
    first_batch = [
        fact(1, "10000", company_key=2),
        fact(2, "9999.99", company_key=3),
        fact(3, "50000"),
    ]
    second_batch = [
        fact(4, "7", company_key=2),
        fact(5, "1", company_key=3),
        fact(6, "1", date(2022, 1, 1), company_key=3),
    ]
    deliver(
        monitoring.competitor_alerts,
        tables.FACT_PAYMENTS,
        [first_batch, second_batch],
        companies,
    )
    assert sorted(collect_rows(store.read(tables.COMPETITOR_ALERTS))) == [
        ("Jaskell Group", 1, 2023, Decimal("10000.99")),
        ("Quorrel Bexmet", 1, 2023, Decimal(10_000)),
    ]


def test_cli_processes_backlog_in_multiple_batches_and_restores_session_config(
    spark, store, tmp_path, companies
):
    store.replace(tables.DIM_COMPANY, companies)
    for key in range(2):
        write_parquet(
            tmp_path / "inbox" / f"{key}.parquet",
            tables.FACT_PAYMENTS,
            [fact(key, "6000", company_key=2)],
        )
    original_conf = spark.conf.getAll
    input_args = ["--inbox", str(tmp_path / "inbox"), "--files-per-batch", "1"]
    cli.main(["stream", "competitor_alerts", *input_args, "--target", store.folder])
    assert collect_rows(store.read(tables.COMPETITOR_ALERTS)) == [
        ("Quorrel Bexmet", 1, 2023, 12_000)
    ]
    assert spark.conf.getAll == original_conf

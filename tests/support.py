"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldtally.plans.sql import expand_subqueries
from fieldtally.sources.literals import create_literal_df
from fieldtally.tables import Table

# Make small tables use the same execution plans as large ones, in a non-UTC session time zone.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def create_table_df(
    spark: SparkSession, table: Table, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the table's schema from dictionaries. Missing columns are null."""
    return create_literal_df(
        spark,
        ([record.get(name) for name in table.columns] for record in records),
        table.schema,
    )


def write_parquet(path: Path, table: Table, records: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(table.schema)), path
    )


def staged_payment(
    record_id: str | None, usd: str = "10", day: date = date(2023, 5, 5), **changes
) -> dict:
    """Build a valid staging row for the focal company, with ``changes`` overriding the defaults."""
    return {
        "company_name": "Veltrana",
        "surgeon_name": "Ann Lee",
        "npi": "",
        "specialty": "Spine",
        "city": "Reno",
        "state": "NV",
        "hospital_name": "",
        "payment_date": day,
        "payment_year": day.year,
        "payment_month": day.month,
        "payment_quarter": (day.month + 2) // 3,
        "payment_usd": Decimal(usd),
        "payment_type": "Travel",
        "device_name": "",
        "record_id": record_id,
        **changes,
    }


def fact(
    payment_key: int, usd: str = "10", day: date = date(2023, 5, 5), **changes
) -> dict:
    """Build a fact row with company, surgeon and geography keys of 1, with ``changes`` overriding the defaults."""
    keys = {
        "payment_key": payment_key,
        "company_key": 1,
        "surgeon_key": 1,
        "geo_key": 1,
    }
    return {
        **staged_payment(str(payment_key), usd, day),
        **keys,
        "date_key": int(f"{day:%Y%m%d}"),
        **changes,
    }


def query_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(expand_subqueries(sql)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    def non_float_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(
        collect_rows(result), key=lambda row: (repr(non_float_key(row)), repr(row))
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _approx_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted

"""Jobs that create, load, update and export the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fieldtally.functions.money import sum_amount
from fieldtally.sources.store import SESSION_CATALOG, Store, read_tables
from fieldtally.tables import (
    DIM_COMPANY,
    DIM_GEOGRAPHY,
    DIM_SURGEON,
    FACT_PAYMENTS,
    GOLD_PAYMENTS,
    PAYMENT_CHANGES,
    RAW_PAYMENTS,
    STAR_SLICE,
)
from fieldtally.warehouse import (
    changes,
    facts,
    identity,
    load,
    serving,
    surgeons,
    upserts,
)

LOAD_INPUTS = (RAW_PAYMENTS, DIM_COMPANY, DIM_GEOGRAPHY)
STAR_TABLES = (FACT_PAYMENTS, DIM_SURGEON, DIM_COMPANY, DIM_GEOGRAPHY)


def create_dimensions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    catalog: str | None = SESSION_CATALOG,
) -> DataFrame:
    """Create the static dimensions and empty surgeon and fact tables, and return the date dimension."""
    store = Store.for_output(spark, target, catalog)
    return load.create_dimensions(
        store, *read_tables(spark, data_dir, DIM_COMPANY, DIM_GEOGRAPHY)
    )


def build_dim_surgeon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the surgeon dimension from the staging table, with consecutive surrogate keys ordered by name."""
    return surgeons.build_dim_surgeon(
        *read_tables(spark, data_dir, RAW_PAYMENTS, DIM_GEOGRAPHY)
    )


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Reload the star schema, joining surgeons on name and state. The join can fan out and duplicate payments."""
    store = Store.for_output(spark, target, catalog)
    return load.load_star(
        store,
        *read_tables(spark, data_dir, *LOAD_INPUTS),
        facts.SurgeonMatch.NAME_AND_STATE
    )


def load_fact_one_per_payment(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Reload the star schema with one fact row per payment, and fail unless it reconciles with the staging table."""
    store = Store.for_output(spark, target, catalog)
    return load.load_star(
        store,
        *read_tables(spark, data_dir, *LOAD_INPUTS),
        facts.SurgeonMatch.ALL_ATTRIBUTES
    )


def upsert_dim_surgeon(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new surgeons into the surgeon dimension, preserving existing surrogate keys."""
    store = Store.for_output(spark, target)
    store.start_from(DIM_SURGEON, Store(spark, data_dir))
    return upserts.upsert_surgeons(
        store, *read_tables(spark, data_dir, RAW_PAYMENTS, DIM_GEOGRAPHY)
    )


def upsert_fact_payments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the staged batch into the fact table, inserting new records and replacing existing ones."""
    store = Store.for_output(spark, target)
    for table in (DIM_SURGEON, FACT_PAYMENTS):
        store.start_from(table, Store(spark, data_dir))
    return upserts.upsert_facts(store, *read_tables(spark, data_dir, *LOAD_INPUTS))


def propagate_corrections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the correction notices to the staging, star schema and gold tables, and return the fact table."""
    source = Store(spark, data_dir)
    store = Store.for_output(spark, target)
    companies = source.read(DIM_COMPANY)
    geography = source.read(DIM_GEOGRAPHY)
    store.start_from(RAW_PAYMENTS, source)
    if not store.is_complete(DIM_SURGEON, FACT_PAYMENTS):
        load.load_star(
            store,
            store.read(RAW_PAYMENTS),
            companies,
            geography,
            facts.SurgeonMatch.ALL_ATTRIBUTES,
        )
    if not store.is_complete(GOLD_PAYMENTS):
        store.replace(
            GOLD_PAYMENTS, serving.gold_payments(store.read(RAW_PAYMENTS), companies)
        )
    return upserts.propagate_notices(
        store,
        changes.get_latest_notices(source.read(PAYMENT_CHANGES)),
        companies,
        geography,
    )


def repair_fact_grain(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate and rewrite the fact table with one row per payment record, without rereading the source files."""
    store = Store.for_output(spark, target)
    store.finish_rewrite(FACT_PAYMENTS)
    return store.replace(
        FACT_PAYMENTS,
        facts.deduplicate_facts(Store(spark, data_dir).read(FACT_PAYMENTS)),
    )


def partition_fact_by_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fact table partitioned by year and sorted by company and date for data skipping; return a summary."""
    store = Store.for_output(spark, target)
    store.finish_rewrite(FACT_PAYMENTS)
    partitioned = store.replace(
        FACT_PAYMENTS, facts.cluster_facts(Store(spark, data_dir).read(FACT_PAYMENTS))
    )
    return partitioned.groupBy("payment_year", "company_key").agg(
        count("*").alias("records"),
        sum_amount().alias("total_usd"),
        F.min("date_key").alias("min_date_key"),
        F.max("date_key").alias("max_date_key"),
    )


def publish_gold_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Publish the focal company's payments, with a year-quarter label, for dashboards to read directly."""
    gold = serving.gold_payments(
        *read_tables(spark, data_dir, RAW_PAYMENTS, DIM_COMPANY)
    )
    return Store.for_output(spark, target, catalog).replace(GOLD_PAYMENTS, gold)


def export_star_slice(
    spark: SparkSession, data_dir: str, target: str | None = None, **options
) -> DataFrame:
    """Export the focal company's payments for the selected years, denormalized with all dimension attributes."""
    denormalized = serving.build_star_slice(
        *read_tables(spark, data_dir, *STAR_TABLES), **options
    )
    return Store.for_output(spark, target).replace(STAR_SLICE, denormalized)


def resolve_surgeon_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run entity resolution on the surgeon dimension, linking rows by shared identifiers and addresses."""
    return identity.resolve_person_keys(Store(spark, data_dir).read(DIM_SURGEON))


def find_similar_surgeons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find surgeon names in the same city with an edit distance of one."""
    return identity.find_similar_names(Store(spark, data_dir).read(DIM_SURGEON))


def surgeon_practice_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each surgeon's practice locations."""
    return identity.build_practice_history(Store(spark, data_dir).read(RAW_PAYMENTS))

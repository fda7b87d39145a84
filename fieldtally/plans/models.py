"""Jobs that fit a model and return its scores."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.models import forecast, influence, lapse, payment_type, segments
from fieldtally.plans.reports import MARKET_TABLES
from fieldtally.sources.store import Store, read_disclosures, read_tables
from fieldtally.tables import FACT_PAYMENTS, RAW_PAYMENTS


def surgeon_influence_scores(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find opinion leaders by scoring each surgeon's centrality in the graph of shared hospitals."""
    return influence.compute_influence_scores(
        Store(spark, data_dir).read(RAW_PAYMENTS), **options
    )


def segment_surgeons(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cluster surgeons into segments by payment mix."""
    return segments.segment_surgeons(
        Store(spark, data_dir).read(FACT_PAYMENTS), **options
    )


def predict_account_lapse(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict the probability that each company-surgeon relationship lapses (churns) next year."""
    return lapse.predict_lapse(Store(spark, data_dir).read(FACT_PAYMENTS), **options)


def forecast_district_payments(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Forecast next year's monthly payments by company and district from trend and seasonality."""
    return forecast.forecast_districts(
        *read_tables(spark, data_dir, *MARKET_TABLES), **options
    )


def infer_payment_type(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Predict the payment type from a disclosure's other fields when its nature of payment is missing."""
    return payment_type.infer_payment_types(
        read_disclosures(spark, data_dir), **options
    )

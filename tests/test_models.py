"""Evaluate the models on held-out data and check their behaviour with insufficient training data."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, when

from fieldtally.models import forecast, lapse, payment_type, segments
from fieldtally.plans import models
from fieldtally.rules import DEFAULT_RULES
from fieldtally.sources.store import Store, read_disclosures
from fieldtally.tables import FACT_PAYMENTS
from tests.support import (
    assert_results_equal,
    fact,
    query_duckdb,
    collect_rows,
    create_table_df,
)


def test_segments_are_compact_and_report_distance_to_centroid(spark, data_dir):
    shares = ", ".join(
        f"sum(if(payment_type = '{name}', payment_usd, 0)) / usd"
        for name in DEFAULT_RULES.payment_types[:-1]
    )
    profiles_sql = f"SELECT surgeon_key, sum(payment_usd) AS usd, {shares} FROM fact_payments GROUP BY 1 HAVING usd > 0"
    surgeons = sorted(collect_rows(query_duckdb(data_dir, profiles_sql)))
    result = sorted(collect_rows(models.segment_surgeons(spark, data_dir)))
    assert [row[:2] for row in result] == [row[:2] for row in surgeons]
    if not result:
        return

    profiles = np.array([[*row[2:], 1 - sum(row[2:])] for row in surgeons])
    labels = np.array([row[2] for row in result])
    distances = np.array([row[3] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [profiles[labels == segment].mean(axis=0) for segment in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(result)), labels], abs=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.95
    assert (distances**2).sum() <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2


def test_identical_profiles_share_segment_with_fewer_than_five_distinct_profiles(spark):
    rows = [
        fact(
            key, str(key), surgeon_key=key, payment_type="Royalty" if key < 4 else None
        )
        for key in range(1, 7)
    ]
    result = sorted(
        collect_rows(
            segments.segment_surgeons(create_table_df(spark, FACT_PAYMENTS, rows))
        )
    )
    assert [row[2] for row in result] in ([0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0])


def test_lapse_model_returns_label_and_probability_for_every_account(spark, data_dir):
    predictions = models.predict_account_lapse(spark, data_dir).toArrow()
    expected_sql = """
        SELECT company_key, surgeon_key, NOT bool_or(payment_year = 2023) AS lapsed
        FROM fact_payments GROUP BY ALL HAVING bool_or(payment_year = 2022)
    """
    assert_results_equal(
        predictions.drop_columns("lapse_probability"),
        query_duckdb(data_dir, expected_sql),
    )
    assert all(
        0 <= probability <= 1
        for probability in predictions["lapse_probability"].to_pylist()
    )


def test_lapse_model_meets_auc_threshold_without_data_leakage(spark, sample_dir):
    facts = Store(spark, sample_dir).read(FACT_PAYMENTS)
    predictions = lapse.predict_lapse(facts).toArrow()
    lapsed = predictions["lapsed"].to_numpy()
    scores = predictions["lapse_probability"].to_numpy()
    assert (np.sign(scores[lapsed, None] - scores[~lapsed]).mean() + 1) / 2 >= 0.62

    predictions_without_holdout = lapse.predict_lapse(
        facts.filter("payment_year <= 2022")
    )
    assert_results_equal(
        predictions_without_holdout.drop("lapsed"), predictions.drop_columns("lapsed")
    )


@pytest.mark.parametrize(("years", "probability"), [([2022], 0.5), ([2021, 2022], 0.0)])
def test_lapse_model_falls_back_to_base_rate_without_both_classes(
    spark, years, probability
):
    facts = create_table_df(
        spark, FACT_PAYMENTS, [fact(year, day=date(year, 1, 1)) for year in years]
    )
    assert collect_rows(lapse.predict_lapse(facts)) == [(1, 1, True, probability)]


def test_payment_type_is_predicted_for_every_held_out_or_unlabelled_disclosure(
    spark, data_dir
):
    predictions = models.infer_payment_type(spark, data_dir).toArrow()
    expected_sql = """
        SELECT record_id, if(nature IS NULL, NULL, {{type_of_nature}}) AS known_type
        FROM {{disclosures}} WHERE nature IS NULL OR program_year = '2023'
    """
    assert_results_equal(
        predictions.drop_columns("predicted_type"), query_duckdb(data_dir, expected_sql)
    )
    assert set(predictions["predicted_type"].to_pylist()) <= set(
        DEFAULT_RULES.payment_types
    )


def test_payment_type_model_beats_majority_baseline_without_label_leakage(
    spark, sample_dir
):
    disclosures = read_disclosures(spark, sample_dir)
    predictions = payment_type.infer_payment_types(disclosures).toArrow()
    labelled = [
        (known, predicted) for _, known, predicted in collect_rows(predictions) if known
    ]
    majority_count = max(Counter(known for known, _ in labelled).values())
    assert sum(
        known == predicted for known, predicted in labelled
    ) >= majority_count + 0.10 * len(labelled)

    masked_nature = when(
        (col("program_year") == "2023") & isnotnull("nature"), "Gift"
    ).otherwise(col("nature"))
    masked_predictions = payment_type.infer_payment_types(
        disclosures.withColumn("nature", masked_nature)
    )
    assert_results_equal(
        masked_predictions.drop("known_type"), predictions.drop_columns("known_type")
    )


@pytest.mark.parametrize("first_year", [2020, 2021])
def test_forecast_matches_least_squares_fit(spark, companies, geography, first_year):
    steps = np.arange((2024 - first_year) * 12)
    amounts = (
        np.random.default_rng(0).integers(0, 900, len(steps))
        * (steps % 7 > 0)
        * (steps < len(steps) - 5)
    )
    rows = [
        fact(step, str(usd), date(first_year + step // 12, step % 12 + 1, 1))
        for step, usd in enumerate(amounts)
        if usd
    ]
    facts = create_table_df(spark, FACT_PAYMENTS, rows)
    result = sorted(
        forecast.forecast_districts(
            facts, companies, geography, (first_year, 2023)
        ).collect()
    )

    *intercepts, slope = np.linalg.lstsq(
        np.column_stack([np.eye(12)[steps % 12], steps]), amounts
    )[0]
    assert [row.monthly_slope for row in result] == pytest.approx([slope] * 12)
    assert [row.forecast_usd for row in result] == pytest.approx(
        np.maximum(intercepts + slope * (len(steps) + np.arange(12)), 0)
    )

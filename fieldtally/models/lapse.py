"""Predict which company-surgeon relationships are likely to lapse next year."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, isnull, lit, log, log1p

from fieldtally.functions.measures import count_active_months
from fieldtally.functions.money import sum_amount
from fieldtally.operators.joins import lookup_join
from fieldtally.rules import REPORT_YEAR
from fieldtally.sources.scratch import materialize
from fieldtally.warehouse.star import filter_years

ACCOUNT_KEY = ["company_key", "surgeon_key"]


def build_account_features(
    facts: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Build features (``signals``) and a next-year ``lapsed`` label for each account and year with payments.

    Features use only that year's data, so they are comparable regardless of how much history is available.
    They cover payment frequency, amount and recency, the surgeon's activity with other companies, and
    the company's average number of active months per account.
    """
    accounts = materialize(
        filter_years(facts, first_year, last_year + 1)
        .groupBy(*ACCOUNT_KEY, "payment_year")
        .agg(
            sum_amount().alias("usd"),
            count_active_months().alias("months"),
            F.max("payment_month").alias("last_month"),
        ),
        "accounts",
    )
    account_stats = filter_years(accounts, first_year, last_year)
    renewals = accounts.select(
        *ACCOUNT_KEY,
        (col("payment_year") - 1).alias("payment_year"),
        lit(True).alias("renewed")
    )
    surgeon_stats = account_stats.groupBy("surgeon_key", "payment_year").agg(
        F.sum("months").alias("surgeon_months")
    )
    company_stats = account_stats.groupBy("company_key", "payment_year").agg(
        avg("months").alias("company_months")
    )

    with_surgeon_stats = lookup_join(
        account_stats, surgeon_stats, ["surgeon_key", "payment_year"]
    )
    enriched = lookup_join(
        with_surgeon_stats,
        company_stats,
        ["company_key", "payment_year"],
        sample_from=account_stats,
    )
    features = array(
        log("months"),
        log1p("usd"),
        col("last_month") / 12,
        log1p(col("surgeon_months") - col("months")),
        log("company_months"),
    )
    return enriched.join(renewals, [*ACCOUNT_KEY, "payment_year"], "left").select(
        *ACCOUNT_KEY,
        "payment_year",
        features.alias("signals"),
        isnull("renewed").alias("lapsed")
    )


def predict_lapse(facts: DataFrame, year: int = REPORT_YEAR - 1) -> DataFrame:
    """Score the accounts active in ``year`` with a logistic regression trained on the previous year.

    ``lapsed`` is the actual outcome in the following year. It is returned for evaluation and never seen by the model.
    """
    examples = materialize(
        build_account_features(facts, year - 1, year), "examples"
    ).withColumns(
        {"features": array_to_vector("signals"), "label": col("lapsed").cast("double")}
    )
    training_df = filter_years(examples, year - 1)
    scoring_df = filter_years(examples, year)
    base_rate = training_df.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        probability = lit(0.5 if base_rate is None else base_rate)
    else:
        model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(training_df)
        weighted_features = (
            col("signals")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + exp(-(sum(weighted_features) + model.intercept)))
    return scoring_df.select(
        *ACCOUNT_KEY, "lapsed", probability.alias("lapse_probability")
    )

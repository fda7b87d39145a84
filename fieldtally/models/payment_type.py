"""Infer a disclosure's payment type from its other fields when the nature of payment is missing."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    floor,
    isnotnull,
    lit,
    log2,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from fieldtally.functions.money import clean_amount_text
from fieldtally.ingest.cleaning import with_payment_type
from fieldtally.rules import DEFAULT_RULES, REPORT_YEAR, CleaningRules

NUM_HASHED_FEATURES = 1 << 14


def hash_features() -> Column:
    """Hash a disclosure's amount bucket, round-amount flag, payment form, device flag and each word of its note."""
    amount = when(col("amount").between(0.01, 1e12), col("amount"))
    categorical_features = {
        "size": floor(log2(amount) * 2),
        "even": amount % 50 == 0,
        "form": lower("payment_form"),
        "device": isnotnull("device_name"),
    }
    categorical_hashes = array(
        *(F.hash(lit(name), value) for name, value in categorical_features.items())
    )
    words = regexp_extract_all(lower("contextual_information"), lit(r"\p{L}+"), 0)
    return concat(
        categorical_hashes,
        coalesce(transform(words, lambda word: F.hash(word)), array()),
    )


def infer_payment_types(
    disclosures: DataFrame,
    holdout_year: int = REPORT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict payment types for disclosures with a null ``nature`` and for a program year held out for evaluation.

    A naive Bayes model is trained on all other labelled rows in a single pass.
    """
    labelled = (
        with_payment_type(disclosures, rules)
        .withColumn("known_type", when(isnotnull("nature"), col("payment_type")))
        .withColumn(
            "amount",
            clean_amount_text("total_amount_of_payment_usdollars").try_cast("double"),
        )
        .withColumn("clues", hash_features())
    )
    hasher = HashingTF(
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
        inputCol="clues",
        outputCol="features",
    )
    examples = hasher.transform(labelled)
    is_training_row = isnotnull("nature") & ~col("program_year").eqNullSafe(
        str(holdout_year)
    )
    training_df = examples.filter(is_training_row)
    scoring_df = examples.filter(~is_training_row)

    classes = sorted(
        row.known_type for row in training_df.select("known_type").distinct().collect()
    )
    if len(classes) < 2:
        predicted_type = lit(classes[0] if classes else rules.other_payment_type)
    else:
        label = array_position(lit(classes), col("known_type")) - 1
        scoring_df = (
            NaiveBayes(smoothing=0.01)
            .fit(training_df.withColumn("label", label))
            .transform(scoring_df)
        )
        predicted_type = lit(classes)[col("prediction").cast("int")]
    return scoring_df.select(
        "record_id", "known_type", predicted_type.alias("predicted_type")
    )

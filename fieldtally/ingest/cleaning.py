"""Filter, clean and validate disclosures.

Every step is a row-level transformation, so the pipeline needs no shuffle and supports both batch and streaming input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    month,
    quarter,
    upper,
    year,
)

from fieldtally.functions.dates import parse_us_date
from fieldtally.functions.logic import ColumnOrName, any_of, first_failed_check
from fieldtally.functions.money import clean_amount_text, parse_amount
from fieldtally.functions.text import label_by_rules, null_to_empty, strip, title_case
from fieldtally.operators.frames import evaluate_once
from fieldtally.rules import DEFAULT_RULES, CleaningRules
from fieldtally.tables import RAW_PAYMENTS, SHORT_NAMES


def rename_to_short_names(published_df: DataFrame) -> DataFrame:
    """Rename the published columns to the short names used throughout this package."""
    return published_df.withColumnsRenamed(SHORT_NAMES)


def rename_to_published_names(disclosures_df: DataFrame) -> DataFrame:
    return disclosures_df.withColumnsRenamed(
        {short: published for published, short in SHORT_NAMES.items()}
    )


def is_tracked_manufacturer(
    manufacturer_name: ColumnOrName, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    if not rules.maker_patterns:
        return lit(False)
    # (?d) enables UNIX_LINES mode, so a dot matches every character except a line feed.
    return upper(manufacturer_name).rlike("(?d)" + "|".join(rules.maker_patterns))


def is_tracked(
    rules: CleaningRules = DEFAULT_RULES, has_specialty: Column | None = None
) -> Column:
    """Check whether a disclosure has a tracked manufacturer and a relevant specialty. Null values do not match.

    Where ``has_specialty`` is false, the source has no specialty column and only the manufacturer is checked.
    """
    specialty_matches = any_of(
        col("covered_recipient_specialty_1").contains(term)
        for term in rules.specialty_terms
    )
    if has_specialty is not None:
        specialty_matches = ~has_specialty | specialty_matches
    return specialty_matches & is_tracked_manufacturer("maker_name", rules)


def company_label(
    upper_manufacturer_name: Column, rules: CleaningRules = DEFAULT_RULES
) -> Column:
    return label_by_rules(
        upper_manufacturer_name, rules.company_rules, rules.other_company, str.upper
    )


def with_company_name(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Map the manufacturer's legal entity name to a canonical ``company_name``."""
    uppercased_df = disclosures_df.withColumn("company_name", upper("maker_name"))
    return uppercased_df.withColumn(
        "company_name", company_label(col("company_name"), rules)
    )


def with_payment_type(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Map the nature of payment to a ``payment_type`` category."""
    category = label_by_rules(
        col("payment_type"),
        rules.payment_type_rules,
        rules.other_payment_type,
        str.lower,
    )
    return disclosures_df.withColumn("payment_type", lower("nature")).withColumn(
        "payment_type", category
    )


def with_date_and_amount(disclosures_df: DataFrame) -> DataFrame:
    """Add ``payment_usd``, ``payment_date`` and its year, month and quarter. Unparseable values become null."""
    parsed_df = evaluate_once(
        disclosures_df.withColumn(
            "_number", clean_amount_text("total_amount_of_payment_usdollars")
        ),
        payment_date=parse_us_date("date_of_payment"),
        payment_usd=parse_amount("_number"),
    )
    return parsed_df.drop("_number").withColumns(
        {
            "payment_year": year("payment_date"),
            "payment_month": month("payment_date"),
            "payment_quarter": quarter("payment_date"),
        }
    )


def with_recipient_fields(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the six surgeon attributes and trim the device name. These columns are never null."""
    stripped_df = disclosures_df.withColumns(
        {
            "surgeon_name": strip(
                concat_ws(
                    " ", "covered_recipient_first_name", "covered_recipient_last_name"
                )
            ),
            "npi": null_to_empty("physician_npi"),
            "specialty": strip(
                coalesce("covered_recipient_specialty_1", lit(rules.unknown_specialty))
            ),
            "city": strip(null_to_empty("recipient_city")),
            "state": _normalize_state_code(),
            "hospital_name": strip(null_to_empty("teaching_hospital_name")),
            "device_name": strip(null_to_empty("device_name")),
        }
    )
    return stripped_df.withColumn("city", title_case("city"))


def build_validation_checks(rules: CleaningRules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the validation checks for :func:`with_date_and_amount` output, keyed by rejection reason."""
    return {
        "amount": col("payment_usd") > 0,
        "date": col("payment_date").isNotNull(),
        "state": length(_normalize_state_code()) == 2,
        "year": col("payment_year").between(*rules.valid_years),
    }


def validate(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add the parsed columns and ``reason``, which names the first failed check and is null for valid rows."""
    return with_date_and_amount(disclosures_df).withColumn(
        "reason", first_failed_check(build_validation_checks(rules))
    )


def validate_and_label(
    tracked_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Validate and label disclosures without dropping rows or modifying source columns."""
    return with_payment_type(
        with_company_name(validate(tracked_df, rules), rules), rules
    )


def select_valid_payments(
    validated_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Select the valid rows from :func:`validate_and_label` output and project them to the clean table's schema."""
    return with_recipient_fields(
        validated_df.filter(col("reason").isNull()), rules
    ).select(*RAW_PAYMENTS.columns)


def clean_payments(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one clean row per tracked, valid disclosure. Duplicates and republished versions are retained."""
    return select_valid_payments(
        validate_and_label(disclosures_df.filter(is_tracked(rules)), rules), rules
    )


def rejected_payments(
    disclosures_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the tracked disclosures rejected by :func:`clean_payments`, with their original columns and ``reason``."""
    validated_df = validate(disclosures_df.filter(is_tracked(rules)), rules)
    return validated_df.filter(col("reason").isNotNull()).select(
        *disclosures_df.columns, "reason"
    )


def _normalize_state_code() -> Column:
    return upper(strip(null_to_empty("recipient_state")))

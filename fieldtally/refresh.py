"""End-to-end pipeline: CSV extracts, staging table, star schema, validation, gold table and leaderboard."""

import logging

from pyspark.sql import DataFrame

from fieldtally.ingest.load import ingest_extracts
from fieldtally.reports.accounts import surgeon_leaderboard
from fieldtally.rules import DEFAULT_RULES, CleaningRules, YearRange
from fieldtally.sources.extracts import (
    DEFAULT_LAYOUT,
    ExtractLayout,
    extracts_in_folder,
)
from fieldtally.sources.store import Store
from fieldtally.tables import (
    DIM_COMPANY,
    DIM_GEOGRAPHY,
    DIM_SURGEON,
    FACT_PAYMENTS,
    GOLD_PAYMENTS,
    LOAD_VALIDATION,
)
from fieldtally.warehouse.facts import SurgeonMatch
from fieldtally.warehouse.load import create_dimensions, load_star
from fieldtally.warehouse.reconciliation import validate_load
from fieldtally.warehouse.seeds import company_seed, geography_seed
from fieldtally.warehouse.serving import gold_payments

log = logging.getLogger(__name__)


def refresh(
    extract_folder: str,
    years: YearRange,
    target: Store,
    companies: DataFrame | None = None,
    geography: DataFrame | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    layout: ExtractLayout = DEFAULT_LAYOUT,
    match: SurgeonMatch = SurgeonMatch.NAME_AND_STATE,
) -> DataFrame:
    """Run a full refresh of ``target`` from the extracts and return the leaderboard for the last year in ``years``.

    ``companies`` and ``geography`` default to the built-in seeds. Each stage reads the previous stage's
    stored output and overwrites its own tables, so an interrupted run can be recovered by rerunning it.
    A stage failure aborts the run; a validation alarm is logged and stored but does not stop it.
    """
    spark = target.spark
    staged = ingest_extracts(
        extracts_in_folder(spark, extract_folder, years, layout), target, rules
    )

    # The fact table is empty between these two steps; reports must not read that intermediate state.
    with target.replacing(FACT_PAYMENTS, DIM_SURGEON):
        dates = create_dimensions(
            target,
            company_seed(spark, rules) if companies is None else companies,
            geography_seed(spark) if geography is None else geography,
        )
        companies, geography = target.read(DIM_COMPANY), target.read(DIM_GEOGRAPHY)
        facts = load_star(target, staged, companies, geography, match)
    surgeons = target.read(DIM_SURGEON)

    validation = validate_load(staged, facts, surgeons, companies, geography, dates)
    validation_row = target.replace(LOAD_VALIDATION, validation).first()
    log.log(
        logging.WARNING if validation_row.alarm else logging.INFO,
        "Load validation: %s",
        validation_row.asDict(),
    )

    target.replace(GOLD_PAYMENTS, gold_payments(staged, companies))
    return surgeon_leaderboard(facts, surgeons, companies, geography, year=years[1])

"""Seed data for the company and geography dimensions, used when a warehouse does not provide its own."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldtally.rules import DEFAULT_RULES, CleaningRules
from fieldtally.sources.literals import create_literal_df
from fieldtally.tables import DIM_COMPANY, DIM_GEOGRAPHY

# Size tier of each default company. Unlisted companies fall back to OTHER_TIER.
COMPANY_TIERS = {
    "Veltrana": "Large Cap",
    "Quorrel Bexmet": "Large Cap",
    "Jaskell Group": "Large Cap",
    "Thrale+Fennow": "Large Cap",
    "Axomere": "Mid Size",
    "Pellorin Medical": "Mid Size",
}
OTHER_TIER = "Niche"

# The fifty states by region and sales district. Mid-Atlantic spans two regions.
TERRITORIES = {
    ("Northeast", "New England"): {
        "CT": "Connecticut",
        "MA": "Massachusetts",
        "ME": "Maine",
        "NH": "New Hampshire",
        "RI": "Rhode Island",
        "VT": "Vermont",
    },
    ("Northeast", "Mid-Atlantic"): {
        "DE": "Delaware",
        "MD": "Maryland",
        "NJ": "New Jersey",
        "NY": "New York",
        "PA": "Pennsylvania",
    },
    ("South", "Mid-Atlantic"): {"VA": "Virginia", "WV": "West Virginia"},
    ("South", "Southeast"): {
        "AL": "Alabama",
        "FL": "Florida",
        "GA": "Georgia",
        "KY": "Kentucky",
        "NC": "North Carolina",
        "SC": "South Carolina",
        "TN": "Tennessee",
    },
    ("South", "South Central"): {
        "AR": "Arkansas",
        "LA": "Louisiana",
        "MS": "Mississippi",
        "OK": "Oklahoma",
        "TX": "Texas",
    },
    ("Midwest", "Great Lakes"): {
        "IL": "Illinois",
        "IN": "Indiana",
        "MI": "Michigan",
        "OH": "Ohio",
        "WI": "Wisconsin",
    },
    ("Midwest", "Plains"): {
        "IA": "Iowa",
        "KS": "Kansas",
        "MN": "Minnesota",
        "MO": "Missouri",
        "ND": "North Dakota",
        "NE": "Nebraska",
        "SD": "South Dakota",
    },
    ("West", "Mountain West"): {
        "AZ": "Arizona",
        "CO": "Colorado",
        "ID": "Idaho",
        "MT": "Montana",
        "NM": "New Mexico",
        "NV": "Nevada",
        "UT": "Utah",
        "WY": "Wyoming",
    },
    ("West", "Pacific"): {
        "AK": "Alaska",
        "CA": "California",
        "HI": "Hawaii",
        "OR": "Oregon",
        "WA": "Washington",
    },
}


def company_seed(
    spark: SparkSession,
    rules: CleaningRules = DEFAULT_RULES,
    focal: str | None = None,
    tiers: Mapping[str, str] = COMPANY_TIERS,
) -> DataFrame:
    """Build one row per company in ``rules``. ``focal`` is the company under study and defaults to the first."""
    names = rules.company_names
    focal = focal or names[0]
    if focal not in names:
        raise ValueError(f"The focal company {focal!r} is none of {', '.join(names)}")
    rows = [
        (key, name, tiers.get(name, OTHER_TIER), name == focal, name != focal)
        for key, name in enumerate(names, 1)
    ]
    return create_literal_df(spark, rows, DIM_COMPANY.schema)


def geography_seed(
    spark: SparkSession,
    territories: Mapping[tuple[str, str], Mapping[str, str]] = TERRITORIES,
) -> DataFrame:
    """Build one row per state, with keys assigned in state code order."""
    states = sorted(
        (code, name, *territory)
        for territory, state_names in territories.items()
        for code, name in state_names.items()
    )
    return create_literal_df(
        spark,
        [(key, *state) for key, state in enumerate(states, 1)],
        DIM_GEOGRAPHY.schema,
    )

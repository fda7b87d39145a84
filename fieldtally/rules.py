"""Business rules for filtering and labelling disclosures and setting quotas.

The defaults describe the fictional market in the sample data. To track a real market, pass custom
rules to a job or load them with :meth:`CleaningRules.from_toml`.
"""

import tomllib
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import Self

# Both bounds are inclusive.
YearRange = tuple[int, int]

REPORT_YEAR = 2023
REPORT_YEARS: YearRange = (2021, 2023)
TOP_ACCOUNTS = 25

CALENDAR_START = date(2018, 1, 1)
CALENDAR_END = date(2025, 12, 31)

# Alert when a stage drops more than this percentage of rows.
ALERT_THRESHOLD_PCT = 10


@dataclass(frozen=True)
class LabelRule:
    """Assigns ``label`` to text that contains any of ``terms``, or all of them if ``match_all`` is set."""

    label: str
    terms: tuple[str, ...]
    match_all: bool = False


@dataclass(frozen=True)
class CleaningRules:
    """Filtering and labelling rules for ingestion. The first matching label rule applies."""

    # Regex patterns, matched anywhere in the uppercased manufacturer name.
    maker_patterns: tuple[str, ...] = (
        "VELTRANA",
        "KORNADYNE",
        "OSSIVAR",
        "QUORREL",
        "BEXMET",
        "DRUVANE",
        "SYLTHOR",
        "THRALE.*FENNOW",
        "AXOMERE",
        "PELLORIN MEDICAL",
        "EXUVANT",
        "CORMIDEX",
        "MEDRAVO",
    )
    # Case-sensitive substrings that identify the relevant specialties.
    specialty_terms: tuple[str, ...] = (
        "Orthopaedic",
        "Orthopedic",
        "Hand",
        "Spine",
        "Physical Medicine",
    )
    # Map legal entity names to companies.
    company_rules: tuple[LabelRule, ...] = (
        LabelRule("Veltrana", ("VELTRANA", "KORNADYNE", "OSSIVAR")),
        LabelRule("Quorrel Bexmet", ("QUORREL", "BEXMET")),
        LabelRule("Jaskell Group", ("DRUVANE", "SYLTHOR", "JASKELL")),
        LabelRule("Thrale+Fennow", ("THRALE", "FENNOW"), match_all=True),
        LabelRule("Axomere", ("AXOMERE",)),
        LabelRule("Pellorin Medical", ("PELLORIN",)),
    )
    other_company: str = "Other Makers"
    # Map word stems in the nature-of-payment field to payment types.
    payment_type_rules: tuple[LabelRule, ...] = (
        LabelRule("Royalty", ("royalt",)),
        LabelRule("Consulting", ("consult",)),
        LabelRule("Speaking / Education", ("speaker", "educ")),
        LabelRule("Research", ("research",)),
        LabelRule("Meals & Events", ("food", "beverage")),
        LabelRule("Travel", ("travel",)),
    )
    other_payment_type: str = "Other"
    unknown_specialty: str = "Unknown"
    valid_years: YearRange = (2018, 2024)

    @property
    def company_names(self) -> list[str]:
        """All company labels, in rule order."""
        return _distinct_labels(self.company_rules, self.other_company)

    @property
    def payment_types(self) -> list[str]:
        """All payment types, in rule order."""
        return _distinct_labels(self.payment_type_rules, self.other_payment_type)

    @classmethod
    def from_toml(cls, text: str) -> Self:
        """Parse rules from TOML whose keys match this class's fields. Missing keys use their defaults."""
        return cls(
            **{
                name: _to_immutable(value)
                for name, value in tomllib.loads(text).items()
            }
        )


@dataclass(frozen=True)
class QuotaPlan:
    """Sets quota to the prior-year total times ``1 + growth``. ``tiers`` holds (minimum attainment %, name) pairs."""

    growth: Decimal = Decimal("0.08")
    tiers: tuple[tuple[int, str], ...] = (
        (110, "President's Club"),
        (100, "At Quota"),
        (90, "Near Quota"),
    )
    lowest_tier: str = "Below Quota"


def _distinct_labels(rules: tuple[LabelRule, ...], fallback: str) -> list[str]:
    return list(dict.fromkeys([*(rule.label for rule in rules), fallback]))


def _to_immutable(value):
    if isinstance(value, list):
        return tuple(_to_immutable(item) for item in value)
    if isinstance(value, dict):
        return LabelRule(**{name: _to_immutable(item) for name, item in value.items()})
    return value


DEFAULT_RULES = CleaningRules()
DEFAULT_QUOTA_PLAN = QuotaPlan()

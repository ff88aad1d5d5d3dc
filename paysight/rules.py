"""Thresholds, rates and switches of the analyses.

The defaults are the standard rules of the reports. Each analysis takes its
rule set as an argument, so a team can tune a threshold or opt into a
corrected behaviour without touching the plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

COMPLETED = "Completed"

# Reporting date of the payment snapshot the scheduled reports run on.
SNAPSHOT_DATE = dt.date(2024, 6, 30)


@dataclass(frozen=True)
class VelocityRules:
    window_micros: int = 3_600_000_000          # trailing frame: one hour
    # (threshold, points): payments in the frame
    count_bands: tuple = ((10, 30), (5, 20), (3, 10))
    # (multiple of the wallet mean, points): payment size
    size_bands: tuple = ((5, 30), (3, 20), (2, 10))
    # (threshold, points): sum of the frame
    sum_bands: tuple = ((10000, 25), (5000, 15))
    # (minimum score, category), first match wins
    categories: tuple = ((50, "High Risk - Block"), (30, "Medium Risk - Review"),
                         (15, "Low Risk - Monitor"))
    default_category: str = "Normal"
    # "all": the wallet mean over all its payments, later ones included;
    # "prior": only payments strictly earlier than the scored one.
    baseline: str = "all"


@dataclass(frozen=True)
class TravelRules:
    impossible_micros: int = 4 * 3_600_000_000   # under 4 hours
    suspicious_micros: int = 12 * 3_600_000_000  # under 12 hours
    # Payment times are bucketed into slots of this width so that one busy
    # user's sequence is spread over many tasks.
    slot_micros: int = 3_600_000_000


@dataclass(frozen=True)
class RevenueRules:
    fee_rate: Decimal = Decimal("0.015")
    interest_statuses: tuple = ("Disbursed", "Repaid")
    tier_prices: tuple = (("Premium", 10), ("Business", 25))
    as_of: dt.date | None = None     # None: the current date
    # "component": the month field of the age (wraps every year);
    # "total": whole months of the age.
    tenure: str = "component"


@dataclass(frozen=True)
class CreditRules:
    lookback_days: int = 90
    # "open": from the cutoff onward, later transactions included;
    # "bounded": from the cutoff up to the start of the application date.
    lookback: str = "open"
    credit_bands: tuple = ((550, 40), (600, 30), (650, 20), (700, 10))
    pti_bands: tuple = ((Decimal("0.50"), 30), (Decimal("0.40"), 20), (Decimal("0.30"), 10))
    employment_points: tuple = (("Unemployed", 20), ("Self-Employed", 10))
    low_activity_below: int = 5
    low_activity_points: int = 10
    recommendations: tuple = ((60, "High Risk - Reject"), (40, "Medium Risk - Manual Review"),
                              (20, "Low Risk - Approve with Conditions"))
    default_recommendation: str = "Low Risk - Auto Approve"
    # "fail": a zero income or term fails the job; "null": gives NULL ratios.
    on_zero: str = "fail"


@dataclass(frozen=True)
class EngagementRules:
    # "rows": compare with the row seven rows earlier;
    # "calendar": with the date exactly seven days earlier.
    lag: str = "rows"
    lag_days: int = 7


@dataclass(frozen=True)
class CorridorRules:
    fx_rate: Decimal = Decimal("0.03")
    arrow: str = " → "
    # "fail": a corridor with zero volume fails the job (its FX rate divides
    # by the volume); "null": its rate is NULL instead.
    on_zero: str = "fail"


@dataclass(frozen=True)
class Rules:
    velocity: VelocityRules = field(default_factory=VelocityRules)
    travel: TravelRules = field(default_factory=TravelRules)
    revenue: RevenueRules = field(default_factory=RevenueRules)
    credit: CreditRules = field(default_factory=CreditRules)
    engagement: EngagementRules = field(default_factory=EngagementRules)
    corridors: CorridorRules = field(default_factory=CorridorRules)

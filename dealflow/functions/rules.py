"""Business rules: every threshold, label and weight in one frozen object.

The defaults are the CRM model's published definitions; pass a modified copy
(``dataclasses.replace(DEFAULT_RULES, ...)``) to explore alternatives without
touching the operators.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Funnel stage names as they appear in the source system, in funnel order.
PROSPECTING = "Prospecting"
ENGAGING = "Engaging"
WON = "Won"
LOST = "Lost"
ACCEPTED_STAGES = (PROSPECTING, ENGAGING, WON, LOST)

# Stage ordinal: Prospecting 1, Engaging 2, Won 3, Lost 3, anything else 0.
STAGE_ORDER = {PROSPECTING: 1, ENGAGING: 2, WON: 3, LOST: 3}

# Account size tiers by headcount and revenue tiers by revenue, smallest first.
SIZE_TIERS = ("SMB", "Mid-Market", "Enterprise")
REVENUE_TIERS = ("Small", "Medium", "Large")

# Deal tiers from the weighted score.
DEAL_TIERS = ("Hot", "Warm", "Cold")

# Labels of the two funnel leaks (U+2192 RIGHTWARDS ARROW between stages).
LEAK_PROSPECTING_TO_ENGAGING = "Prospecting → Engaging"
LEAK_ENGAGING_TO_WON = "Engaging → Won"

DEFAULT_AS_OF = dt.date(2026, 1, 1)


@dataclass(frozen=True)
class Rules:
    # Size tier: employees < 100 SMB, 100..999 Mid-Market, else Enterprise.
    smb_max_employees: int = 99
    mid_market_max_employees: int = 999
    # Revenue tier: < 10M Small, 10M..100M inclusive Medium, else Large.
    small_revenue_below: float = 10_000_000.0
    medium_revenue_max: float = 100_000_000.0
    # An open deal older than this many days is stalled.
    stalled_after_days: int = 30
    # Closed-deal cycle bands: (inclusive upper bound in days, label); longer or null -> last.
    cycle_bands: tuple = ((30, "0-30 days"), (60, "31-60 days"), (90, "61-90 days"), (180, "91-180 days"))
    cycle_band_rest: str = "180+ days"
    # Rep tenure bands: (exclusive upper bound in days, label); longer or null -> last.
    tenure_bands: tuple = ((365, "0-1 year"), (730, "1-2 years"), (1095, "2-3 years"))
    tenure_band_rest: str = "3+ years"
    # Scoring components.
    stage_points: tuple = (("Engaging", 70), ("Prospecting", 30))
    recency_points: tuple = ((14, 100), (30, 75), (60, 40), (90, 15))
    account_points: tuple = (("Large", 100), ("Medium", 60), ("Small", 30))
    # Weights of stage, recency, account quality and history, added in this order.
    score_weights: tuple = (0.35, 0.30, 0.20, 0.15)
    hot_min_score: float = 70.0
    warm_min_score: float = 45.0
    # Multiplier applied to stored account revenue before tiering in the scaled reading.
    revenue_unit: float = 1.0
    # Dimension joins: broadcast a dimension only below both bounds, checked per run.
    broadcast_max_rows: int = 2_000_000
    broadcast_max_bytes: int = 64 * 1024 * 1024
    # Sub-groups used to split a hot group in two-phase top-k selection.
    topk_salt_buckets: int = 32


DEFAULT_RULES = Rules()

"""Plan tier ranks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier rank of each plan, lowest to highest. Any other plan text (a trial, or a
# plan spelled with other case or spaces) is unranked.
PLAN_RANKS: dict[str, int] = {"Mobile": 1, "Basic": 2, "Standard": 3, "Premium": 4}


def plan_rank(plan: Column | str, ranks: Mapping[str, int] = PLAN_RANKS) -> Column:
    """Rank of the plan text, compared exactly; null when the plan is unranked."""
    c = F.col(plan) if isinstance(plan, str) else plan
    pairs = []
    for name, rank in ranks.items():
        pairs += [F.lit(name), F.lit(rank)]
    return F.try_element_at(F.create_map(*pairs), c).cast("int")

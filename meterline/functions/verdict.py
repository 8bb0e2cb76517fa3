"""Quota verdict labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels written to the quota tables. The negative one really starts with a
# space; downstream readers match it as is.
OVER_QUOTA = "fraude"
WITHIN_QUOTA = " no fraude"


def quota_label(
    total: str | Column = "total_bytes",
    quota: str | Column = "quota",
    over: str = OVER_QUOTA,
    within: str = WITHIN_QUOTA,
) -> Column:
    """``over`` when total > quota, ``within`` when total <= quota, else NULL.

    Usage equal to the quota is within it; a NULL on either side gives NULL.
    """
    t = F.col(total) if isinstance(total, str) else total
    q = F.col(quota) if isinstance(quota, str) else quota
    return F.when(t > q, F.lit(over)).when(t <= q, F.lit(within))

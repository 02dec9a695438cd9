"""Default reference timestamps for the built-in jobs.

They target datasets ending in January 2024 and make every run reproducible.
"""

from datetime import datetime, timezone

from barograph.functions.times import DAY

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)

# Topics are replayed in three batches: all older messages, then each of the last two days.
DELIVERY_CUTOFFS = (NOW - 2 * DAY, NOW - DAY)

# The last week is held out for evaluation; models are trained on earlier data.
HOLDOUT_START = NOW - 7 * DAY

# Day 0 of fitted trends.
TREND_ORIGIN = NOW - 30 * DAY

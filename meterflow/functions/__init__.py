"""Column expressions used across the jobs; all are JVM built-ins."""

from meterflow.functions.readings import (
    add_time_keys,
    channel_view,
    exact_sum,
    scale_by_constant,
    scale_by_multiplier,
    split_channels,
    stamp_batch,
)
from meterflow.functions.time import (
    day_interval,
    instant,
    minute_interval,
    seconds_between,
    utc_date,
    utc_datetime,
    utc_hour,
)

__all__ = [
    "add_time_keys",
    "channel_view",
    "day_interval",
    "exact_sum",
    "instant",
    "minute_interval",
    "scale_by_constant",
    "scale_by_multiplier",
    "seconds_between",
    "split_channels",
    "stamp_batch",
    "utc_date",
    "utc_datetime",
    "utc_hour",
]

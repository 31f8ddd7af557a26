"""Valid IANA time-zone names.

A location's zone is used as given only when it is an ``Area/Location`` name of the
IANA time-zone database, matched exactly. The list comes from the tz database that
Python ships with (``zoneinfo``); it has about 600 names, so it travels inside the
plan as one hashed ``IN`` set and never needs a join.
"""

from __future__ import annotations

import zoneinfo
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def iana_zone_names() -> tuple[str, ...]:
    names = tuple(sorted(z for z in zoneinfo.available_timezones() if "/" in z))
    if not names:
        raise RuntimeError("no IANA time-zone database found: install the system's tz data or the tzdata package")
    return names


def valid_zone_or_null(tz: Column | str) -> Column:
    """The zone name itself when it is a valid IANA ``Area/Location`` name, else NULL."""
    col = F.col(tz) if isinstance(tz, str) else tz
    return F.when(col.isin(list(iana_zone_names())), col)

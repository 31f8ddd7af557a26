"""Column expressions shared by the operators; all run inside Spark's codegen."""

from skyrisk.functions.time import (
    DEFAULT_AS_OF,
    instant,
    instant_lit,
    local_date,
    utc_date,
    utc_hour,
    utc_wall_clock,
    whole_units_between,
)
from skyrisk.functions.zones import iana_zone_names, valid_zone_or_null

__all__ = [
    "DEFAULT_AS_OF",
    "instant",
    "instant_lit",
    "local_date",
    "utc_date",
    "utc_hour",
    "utc_wall_clock",
    "whole_units_between",
    "iana_zone_names",
    "valid_zone_or_null",
]

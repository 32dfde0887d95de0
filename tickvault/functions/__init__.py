"""Column functions: time conversions and code checks."""

from tickvault.functions.codes import unknown_code_rows
from tickvault.functions.time import (
    bound_to_store_time,
    from_store_time,
    instant_to_utc_wall,
    ntz_literal,
    to_store_time,
    wall_to_wall,
)

__all__ = [
    "bound_to_store_time",
    "from_store_time",
    "instant_to_utc_wall",
    "ntz_literal",
    "to_store_time",
    "unknown_code_rows",
    "wall_to_wall",
]

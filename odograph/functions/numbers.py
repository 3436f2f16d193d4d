"""Numeric parsing, unit conversions and speed thresholds."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Speed reports use this rounded factor to convert metres per second to miles per hour.
MPH_PER_MPS = 2.237
METRES_PER_NAUTICAL_MILE = 1852

# Thresholds in m/s: a vehicle is stationary below MOVING_SPEED, and readings above MAX_PLAUSIBLE_SPEED are invalid.
MOVING_SPEED = 0.5
MAX_PLAUSIBLE_SPEED = 70.0

_DECIMAL_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"


def mph(speed_mps: Column) -> Column:
    return speed_mps * MPH_PER_MPS


def is_finite(number: Column) -> Column:
    return F.abs(number) <= sys.float_info.max


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN``, ``1d`` and ``0x1p3``."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & is_finite(number), number)

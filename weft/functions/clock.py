"""Clock arithmetic on HHMM integers and minute offsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def hhmm_minutes(t: Column) -> Column:
    """Minutes since midnight of an HHMM integer: (t div 100) * 60 + t mod 100."""
    return F.floor(t / 100).cast("int") * 60 + t % 100


def normalize_shift(shift: Column) -> Column:
    """Bring a time-zone shift into [-720, 720): ((shift + 720) mod 1440) - 720 with a non-negative mod."""
    return F.pmod(shift + 720, F.lit(MINUTES_PER_DAY)) - 720

"""Deterministic pseudo-random column expressions.

``rand(seed)`` depends on partitioning. These expressions hash the seed, a tag and the row ID
instead, so each row gets the same values on any cluster and across retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.functions.clock import interpolate_timestamp, timestamp_ntz_literal

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generates random values keyed by ``row_id``. Different tags give independent values."""

    seed: int
    row_id: Column

    def bits(self, tag: str) -> Column:
        """Return 64 random bits."""
        return F.xxhash64(F.lit(f"{self.seed}/{tag}"), self.row_id)

    def fraction(self, tag: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        return F.shiftrightunsigned(self.bits(tag), 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def integer(self, tag: str, low: int, high: int) -> Column:
        """Return a uniform random integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self.bits(tag), F.lit(high - low + 1)) + low

    def timestamp(self, tag: str, start: datetime, end: datetime) -> Column:
        """Return a uniform random timestamp from ``start`` to ``end``, at microsecond precision."""
        return interpolate_timestamp(
            timestamp_ntz_literal(start), timestamp_ntz_literal(end), self.fraction(tag)
        )

    def choice(self, tag: str, values: Sequence[str]) -> Column:
        """Return one of ``values``, chosen uniformly at random."""
        return F.get(
            F.lit(list(values)), self.integer(tag, 0, len(values) - 1).cast("int")
        )

    def digits(self, tag: str, length: int) -> Column:
        """Return a string of ``length`` uniform random digits. ``length`` must be at most 18."""
        return F.lpad(self.integer(tag, 0, 10**length - 1).cast("string"), length, "0")

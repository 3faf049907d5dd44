"""Java's ``String.hashCode`` bucket, as a Spark expression.

The hash runs over UTF-16 code units, ``h = 31 * h + unit`` with 32-bit
wrap-around.  Since the bucket width is a power of two dividing 2^32, the
bucket ``h mod width`` made non-negative equals the unsigned hash mod width,
so the whole computation can run modulo the width and never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_WIDTH = 1 << 18


def java_hash_bucket(term: Column, width: int = HASH_WIDTH) -> Column:
    """Bucket of ``term`` under Java's string hash, non-negative, modulo ``width`` (a power of two)."""
    if width & (width - 1):
        raise ValueError("width must be a power of two")
    hx = F.hex(F.encode(term, "UTF-16BE"))
    n_units = F.length(hx) / 4
    units = F.transform(F.sequence(F.lit(0), (n_units - 1).cast("int")),
                        lambda j: F.conv(F.substring(hx, j * 4 + 1, 4), 16, 10).cast("long"))
    units = F.when(n_units > 0, units).otherwise(F.array().cast("array<long>"))
    return F.aggregate(units, F.lit(0).cast("long"),
                       lambda h, u: F.pmod(h * 31 + u, F.lit(width).cast("long"))).cast("int")

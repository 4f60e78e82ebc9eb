"""Decimal Z-order keys for latitude/longitude points, as Spark column expressions.

A key interleaves the decimal digits of ``trunc((lat + 90) * 1e5)`` and
``trunc((lon + 180) * 1e5)``, each zero-padded to 8 digits, latitude digit first.
Nearby points share key prefixes, so a bounding box maps to one contiguous key range
between the keys of its two corners (a superset that is refined after decoding).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolution of the key: five decimal digits of a degree.
SCALE = 100000
WIDTH = 8


def _padded(value: Column) -> Column:
    return F.lpad((value * F.lit(SCALE)).cast("long").cast("string"), WIDTH, "0")


def z_key(lat: Column, lon: Column) -> Column:
    """16-character Z key of a point (double arithmetic, truncation towards zero)."""
    la = _padded(lat.cast("double") + F.lit(90.0))
    lo = _padded(lon.cast("double") + F.lit(180.0))
    parts = []
    for i in range(1, WIDTH + 1):
        parts += [F.substring(la, i, 1), F.substring(lo, i, 1)]
    return F.concat(*parts)


def z_key_literal(lat: float, lon: float) -> str:
    """The same key for a literal corner, computed on the driver for range bounds."""
    la = f"{int((float(lat) + 90.0) * SCALE):0{WIDTH}d}"
    lo = f"{int((float(lon) + 180.0) * SCALE):0{WIDTH}d}"
    return "".join(a + b for a, b in zip(la, lo))


def decode_lat(z: Column) -> Column:
    """Latitude of a key: its even-position digits / 1e5 - 90."""
    digits = F.concat(*[F.substring(z, i, 1) for i in range(1, 2 * WIDTH, 2)])
    return digits.cast("double") / F.lit(float(SCALE)) - F.lit(90.0)


def decode_lon(z: Column) -> Column:
    """Longitude of a key: its odd-position digits / 1e5 - 180."""
    digits = F.concat(*[F.substring(z, i, 1) for i in range(2, 2 * WIDTH + 1, 2)])
    return digits.cast("double") / F.lit(float(SCALE)) - F.lit(180.0)

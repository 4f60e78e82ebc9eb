"""Located records, the decimal Z-order index and bounding-box search.

A box search scans the single Z-key range between the keys of its two corners (a
range filter on a sorted, range-partitioned index, so Parquet statistics prune most
files), decodes each candidate key and keeps those inside the box. Membership uses the
decoded, quantised position while results show the stored coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.zorder import SCALE, WIDTH, decode_lat, decode_lon, z_key, z_key_literal


@dataclass(frozen=True)
class Box:
    """An inclusive latitude/longitude box given by its lower-left and upper-right corners."""

    ll_lat: float
    ll_lon: float
    ur_lat: float
    ur_lon: float

    def __post_init__(self) -> None:
        for lat in (self.ll_lat, self.ur_lat):
            if not -90.0 <= lat <= 90.0:
                raise ValueError(f"latitude out of range: {lat}")
        for lon in (self.ll_lon, self.ur_lon):
            if not -180.0 <= lon <= 180.0:
                raise ValueError(f"longitude out of range: {lon}")
        if self.ll_lat > self.ur_lat or self.ll_lon > self.ur_lon:
            raise ValueError("inverted box: the lower-left corner must not exceed the upper-right one")

    @property
    def z_range(self) -> tuple[str, str]:
        return z_key_literal(self.ll_lat, self.ll_lon), z_key_literal(self.ur_lat, self.ur_lon)

    def contains(self, lat: Column, lon: Column) -> Column:
        return lat.between(self.ll_lat, self.ur_lat) & lon.between(self.ll_lon, self.ur_lon)


def located_records(cells: DataFrame, lat_q=("tweet", "lat"), lon_q=("tweet", "lon")) -> DataFrame:
    """``(id, lat, lon)`` for rows with both coordinate cells as in-range doubles.

    ``cells`` are live cells. Pairing is by row id through one grouped aggregation.
    """
    wanted = ((F.col("family") == lat_q[0]) & (F.col("qualifier") == lat_q[1])) | (
        (F.col("family") == lon_q[0]) & (F.col("qualifier") == lon_q[1])
    )
    pairs = (
        cells.where(wanted)
        .groupBy(F.col("row_id").alias("id"))
        .agg(
            F.max(F.when(F.col("qualifier") == lat_q[1], F.col("value"))).alias("lat_text"),
            F.max(F.when(F.col("qualifier") == lon_q[1], F.col("value"))).alias("lon_text"),
        )
    )
    lat = F.col("lat_text").try_cast("double")
    lon = F.col("lon_text").try_cast("double")
    return pairs.select("id", lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)
    )


def geo_keys(points: DataFrame) -> DataFrame:
    """``(z, id)`` for a table of ``(id, lat, lon)`` points."""
    return points.select(z_key(F.col("lat"), F.col("lon")).alias("z"), "id")


def box_candidates(index: DataFrame, box: Box) -> DataFrame:
    """Index entries in the Z range of the box, with their decoded position and an ``inside`` flag."""
    lo, hi = box.z_range
    return (
        index.where(F.col("z").between(lo, hi))
        .withColumn("dlat", decode_lat(F.col("z")))
        .withColumn("dlon", decode_lon(F.col("z")))
        .withColumn("inside", box.contains(F.col("dlat"), F.col("dlon")))
    )


def box_hits(index: DataFrame, box: Box) -> DataFrame:
    """Ids whose decoded position lies inside the box."""
    return box_candidates(index, box).where("inside").select("id")


def box_scan_stats(index: DataFrame, box: Box) -> DataFrame:
    """One row: candidates read from the Z range, kept inside the box, and discarded."""
    cands = box_candidates(index, box)
    return cands.agg(
        F.count("*").alias("n_read"),
        F.count_if(F.col("inside")).alias("n_kept"),
        F.count_if(~F.col("inside")).alias("n_discarded"),
    )


def _inside(low: float, high: float, offset: float) -> tuple[int, int]:
    """The least and greatest key numbers that decode to a degree between the two, both included."""
    first, last = max(int((low + offset) * SCALE) - 2, 0), int((high + offset) * SCALE) + 2
    while first / SCALE - offset < low:
        first += 1
    while last / SCALE - offset > high:
        last -= 1
    return first, last


def tight_ranges(box: Box, digits: int = 8) -> list[tuple[str, str]]:
    """Key ranges that together hold every key of the box and few others, within its single range.

    Digit by digit the map falls into ten strips. Strips beside the box are dropped, those
    wholly inside are kept as they are, and others are divided again, down to ``digits``, so the
    number of ranges grows with the outline of the box and not with its area.
    """
    bounds = _inside(box.ll_lat, box.ur_lat, 90.0), _inside(box.ll_lon, box.ur_lon, 180.0)
    low, high = box.z_range
    found: list[tuple[str, str]] = []

    def divide(prefix: str) -> None:
        spans = [(int(prefix[i::2].ljust(WIDTH, "0")), int(prefix[i::2].ljust(WIDTH, "9"))) for i in (0, 1)]
        if any(last < a or b < first for (first, last), (a, b) in zip(spans, bounds)):
            return
        if len(prefix) == digits or all(a <= first and last <= b for (first, last), (a, b) in zip(spans, bounds)):
            first, last = max(prefix.ljust(2 * WIDTH, "0"), low), min(prefix.ljust(2 * WIDTH, "9"), high)
            if found and int(found[-1][1]) + 1 == int(first):
                found[-1] = (found[-1][0], last)
            elif first <= last:
                found.append((first, last))
            return
        for digit in "0123456789":
            divide(prefix + digit)

    if all(a <= b for a, b in bounds):
        divide("")
    return found


def in_ranges(z: Column, ranges: list[tuple[str, str]]) -> Column:
    """Whether a key lies in one of the ranges; a scan of a sorted index skips what lies between them."""
    if len(ranges) < 2:
        return z.between(*ranges[0]) if ranges else F.lit(False)
    half = len(ranges) // 2
    return in_ranges(z, ranges[:half]) | in_ranges(z, ranges[half:])

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.functions.zorder import decode_lat, z_key, z_key_literal
from tessella.operators import geo

POINTS = [
    (-90.0, -180.0, "0000000000000000", "not read"),
    (0.0, 0.0, "0198000000000000", "not read"),
    (38.0, -78.0, "1120820000000000", "kept"),
    (38.5, -77.25, "1120825705000000", "kept"),
    (39.0, -70.5, "1120990500000000", "discarded"),
    (38.1, 0.0, "1128801000000000", "discarded"),
    (40.000005, -77.0, "1130030000000000", "kept"),
    (40.0, -76.0, "1130040000000000", "kept"),
    (90.0, 180.0, "1386000000000000", "not read"),
]
BOX = geo.Box(38.0, -78.0, 40.0, -76.0)


@pytest.fixture(scope="module")
def index(spark):
    rows = [(str(i), lat, lon) for i, (lat, lon, _, _) in enumerate(POINTS)]
    pts = spark.createDataFrame(rows, "id string, lat double, lon double")
    return geo.geo_keys(pts).cache()


def test_keys(index):
    got = dict((r.id, r.z) for r in index.collect())
    assert [got[str(i)] for i in range(len(POINTS))] == [p[2] for p in POINTS]


def test_literal_keys_match_column_keys():
    for lat, lon, key, _ in POINTS:
        assert z_key_literal(lat, lon) == key


def test_decoding_quantises(spark):
    df = spark.createDataFrame([("1128801000000000",)], "z string")
    assert df.select(decode_lat(F.col("z"))).first()[0] == 38.099999999999994


def test_box_hits_and_stats(index):
    kept = sorted(int(r.id) for r in geo.box_hits(index, BOX).collect())
    assert kept == [i for i, p in enumerate(POINTS) if p[3] == "kept"]
    stats = geo.box_scan_stats(index, BOX).first()
    assert (stats.n_read, stats.n_kept, stats.n_discarded) == (6, 4, 2)


def test_stats_row_even_without_candidates(index):
    stats = geo.box_scan_stats(index, geo.Box(-10.0, -10.0, -9.0, -9.0)).first()
    assert (stats.n_read, stats.n_kept, stats.n_discarded) == (0, 0, 0)


@pytest.mark.parametrize("box", [(91, 0, 92, 1), (0, -181, 1, 0), (40, -78, 38, -76), (38, -76, 40, -78)])
def test_invalid_boxes(box):
    with pytest.raises(ValueError):
        geo.Box(*box)


def test_located_records_pair_by_row(spark):
    cells = spark.createDataFrame(
        [
            ("1", "tweet", "lat", "38.5"), ("1", "tweet", "lon", "-77.25"),
            ("2", "tweet", "lon", "10.0"),
            ("3", "tweet", "lat", "91.5"), ("3", "tweet", "lon", "0.0"),
            ("4", "tweet", "lat", "4.0E-4"), ("4", "tweet", "lon", "-180.0"),
            ("5", "tweet", "lat", "abc"), ("5", "tweet", "lon", "1.0"),
        ],
        "row_id string, family string, qualifier string, value string",
    )
    got = sorted(tuple(r) for r in geo.located_records(cells).collect())
    assert got == [("1", 38.5, -77.25), ("4", 0.0004, -180.0)]


def test_tight_ranges_hold_the_box_and_only_squares_that_touch_it(spark):
    rng = random.Random(8)
    for _ in range(12):
        lat, lon = rng.uniform(-90, 88), rng.uniform(-180, 177)
        box = geo.Box(lat, lon, lat + rng.choice([0, 0.01, 0.7, 2]), lon + rng.choice([0, 0.05, 1.3, 3]))
        ranges = geo.tight_ranges(box, 8)
        assert ranges == sorted(ranges) and all(a <= b for a, b in ranges) and all(b < c for (_, b), (c, _) in zip(ranges, ranges[1:]))
        points = [(rng.uniform(box.ll_lat - 0.3, box.ur_lat + 0.3), rng.uniform(box.ll_lon - 0.3, box.ur_lon + 0.3)) for _ in range(400)]
        low, high = box.z_range
        for a, b in points:
            if not (-90 <= a <= 90 and -180 <= b <= 180):
                continue
            z = z_key_literal(a, b)
            square = [int(z[i:8:2]) for i in (0, 1)]
            # A square is kept if some key number in it decodes to a place in the box.
            degrees = [np.arange(n * 10000, n * 10000 + 10000) / 100000 - offset for n, offset in zip(square, (90.0, 180.0))]
            touches = all(((lo <= d) & (d <= hi)).any() for d, lo, hi in zip(degrees, (box.ll_lat, box.ll_lon), (box.ur_lat, box.ur_lon)))
            assert any(x <= z <= y for x, y in ranges) == (touches and low <= z <= high)
    world = geo.tight_ranges(geo.Box(-90, -180, 90, 180))
    assert len(world) < 2 * (1800 + 3600)  # as many as squares along its outline at most

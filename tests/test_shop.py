"""Online-shop jobs and listings near each other, against brute-force versions."""

from __future__ import annotations

import math
import statistics
import unicodedata

import numpy as np
import pytest
from cartwheel.plans import listings


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text):
    return unicodedata.normalize("NFC", text or "").strip().casefold()


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def brute_force_comparables(rows):
    found = {}
    for r in rows:
        prices = [
            o["price"] for o in rows
            if o["listing_id"] != r["listing_id"] and o["price"] is not None and o["room_type"] == r["room_type"]
            and r["accommodates"] is not None and o["accommodates"] == r["accommodates"]
            and metres((r["latitude"], r["longitude"]), (o["latitude"], o["longitude"])) <= 500
        ]
        found[r["listing_id"]] = (r["price"], len(prices), statistics.median(prices) if prices else None)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_comparable_listings(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    rows = {r["listing_id"]: r for r in spark.read.parquet(f"{data_dir}/listings.parquet").collect()}
    found = listings.comparable_listings(spark, data_dir).collect()
    assert len(found) == len(rows)
    assert {r["listing_id"]: (r["price"], r["comparables"], r["median_price"]) for r in found} == brute_force_comparables(list(rows.values()))

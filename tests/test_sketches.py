"""Approximate queries stay within their stated error of the exact answers."""

import collections
import math
import os

import pytest

from stayaudit import queries as Q

import bruteforce


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _scan_rows(spark, folder, cols):
    return Q.avro_booking_scan(spark, folder).select(*cols).collect()


def test_distinct_hotels_by_city(spark, folder):
    exact = collections.defaultdict(set)
    for r in Q.hotel_weather_load(spark, folder).where("Id IS NOT NULL").collect():
        exact[(r.Country, r.City)].add(r.Id)
    got = {(r.Country, r.City): r.hotels_estimate for r in Q.approx_distinct_hotels_by_city(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= max(0.05 * len(ids), 2)


def test_distinct_users_by_hotel(spark, folder):
    rows = collections.defaultdict(list)
    for r in _scan_rows(spark, folder, ["hotel_id", "user_id"]):
        if r.hotel_id is not None:
            rows[r.hotel_id].append(r.user_id)
    got = {r.hotel_id: r for r in Q.approx_distinct_users_by_hotel(spark, folder).collect()}
    assert set(got) == set(rows)
    for h, users in rows.items():
        assert got[h].bookings == len(users)
        exact = len(set(users))
        assert abs(got[h].users_estimate - exact) <= max(0.05 * exact, 2)


def _rank_ok(values, v, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(positions) and any(abs(r - target) <= slack * n + 1 for r in positions)


def test_gap_quantiles(spark, folder):
    gaps = collections.defaultdict(list)
    for r in Q.booking_gaps(spark, folder).collect():
        if r.hotel_id is not None and r.date_diff_col is not None:
            gaps[r.hotel_id].append(r.date_diff_col)
    got = {r.hotel_id: r for r in Q.approx_gap_quantiles_by_hotel(spark, folder).collect()}
    assert set(got) == set(gaps)
    for h, vals in gaps.items():
        assert got[h].gaps == len(vals)
        assert _rank_ok(vals, got[h].p50_gap, 0.5, 0.01)
        assert _rank_ok(vals, got[h].p90_gap, 0.9, 0.01)


def test_lead_time_quantiles(spark, folder):
    lead = collections.defaultdict(list)
    for r in _scan_rows(spark, folder, ["channel", "date_time", "srch_ci"]):
        ci = bruteforce.read_date(r.srch_ci)
        if ci is not None:
            booked = r.date_time.astimezone(__import__("datetime").timezone.utc).date()
            lead[r.channel].append((ci - booked).days)
    got = {r.channel: r for r in Q.approx_lead_time_quantiles(spark, folder).collect()}
    assert set(got) == set(lead)
    for c, vals in lead.items():
        assert got[c].bookings == len(vals)
        for q, v in ((0.5, got[c].p50_lead_days), (0.9, got[c].p90_lead_days), (0.99, got[c].p99_lead_days)):
            assert _rank_ok(vals, v, q, 0.005)


def test_heavy_hitters(spark, folder):
    counts = collections.Counter(r.hotel_id for r in _scan_rows(spark, folder, ["hotel_id"]) if r.hotel_id is not None)
    n = sum(counts.values())
    got = {r.hotel_id: r.bookings_estimate for r in Q.approx_heavy_hitter_hotels(spark, folder).collect()}
    for h, c in counts.items():
        if c > 0.01 * n:
            assert h in got
        if c < 0.009 * n:
            assert h not in got
    for h, est in got.items():
        assert abs(est - counts[h]) <= 0.001 * n


def test_components_match_union_find(spark, folder):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in Q.hotel_weather_load(spark, folder).where("Id IS NOT NULL AND Name IS NOT NULL AND GeoHash IS NOT NULL").collect():
        parent.setdefault(r.Id, r.Id)
        key = (r.GeoHash, r.Name.strip().lower())
        if key in by_key:
            a, b = find(r.Id), find(by_key[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_key[key] = r.Id
    groups = collections.defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.Id: (r.component, r.component_size) for r in Q.hotel_record_components(spark, folder).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_geohash_mismatch_matches_python(spark, folder):
    from test_geohash import _python_geohash

    expected = collections.Counter()
    for r in Q.hotel_weather_load(spark, folder).collect():
        if r.lat is None or r.lng is None or r.GeoHash is None or r.Precision is None or not 1 <= r.Precision <= 12:
            continue
        g = _python_geohash(r.lat, r.lng, r.Precision)
        if g != r.GeoHash:
            expected[(r.Id, r.GeoHash, g)] += 1
    got = collections.Counter((r.Id, r.GeoHash, r.expected_geohash) for r in Q.geohash_mismatch(spark, folder).collect())
    assert got == expected and expected

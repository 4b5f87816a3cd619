"""Each query with reference SQL gives the rows DuckDB gives over the same tables."""

import collections
import contextlib
import io
import math
import os

import duckdb
import pytest

from stayaudit import queries as Q
from stayaudit.plans.reference_sql import available, reference_sql


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["bookings", "hotel_weather_topic", "weather_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, tables, name):
    folder, con = tables
    with contextlib.redirect_stderr(io.StringIO()):
        got = collections.Counter(tuple(_norm(x) for x in r) for r in getattr(Q, name)(spark, folder).collect())
    expected = collections.Counter(tuple(_norm(x) for x in r) for r in con.execute(reference_sql(name)).fetchall())
    assert got == expected

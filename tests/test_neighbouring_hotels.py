"""Queries over properties, areas and the loader's records give what plain statements of their rules give."""

import collections
import datetime
import os
import unicodedata

import duckdb
import pytest
from bruteforce import ALL_FIELDS, decode, gaps, geohash, groups, hotel_key, read_date

from stayaudit import queries as Q
from stayaudit.plans.areas import checkin_weather_by_area, idle_gap_evidence
from stayaudit.plans.bookings import booking_gaps
from stayaudit.plans.hotels import RECORD_ORDER, hotel_weather
from stayaudit.plans.publish import new_records
from golden import booking_df, topic_df

Point = collections.namedtuple("Point", [*ALL_FIELDS, "arrival"])


class Tables:
    """The rows of an inputs folder, decoded and read in plain Python."""

    def __init__(self, folder):
        self.folder = folder
        rows = lambda columns, table: duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')").fetchall()
        booked = rows("id, hotel_id, srch_ci, srch_co, source_file", "bookings")
        self.scan = [r[:4] for r in booked if r[4].endswith(".avro")]
        self.skipped = [r[:4] for r in booked if not r[4].endswith(".avro")]
        records = rows('"value", epoch_us("timestamp"), "partition", "offset"', "hotel_weather_topic")
        self.hotels = [Point(*decode(value)[1].values(), tuple(arrival)) for value, *arrival in records]
        self.lines = [r[0] for r in rows("value", "weather_lines")]

    def points(self):
        """(day, point) of records with a temperature, a place and a day."""
        for p in self.hotels:
            if p.avg_tmpr_c is None or p.lat is None or p.lng is None or not (-90 <= p.lat <= 90 and -180 <= p.lng <= 180):
                continue
            try:
                yield datetime.date(p.year, p.month, p.day), p
            except (TypeError, ValueError):
                pass

    def places(self):
        latest = {}
        for _, p in self.points():
            key = hotel_key(p.Id)
            if key is not None and (key not in latest or latest[key].arrival < p.arrival):
                latest[key] = p
        return latest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return Tables(os.path.join(data_dir, request.param))


def same(found, expected):
    """Equal as multisets, with real numbers rounded."""
    plain = lambda rows: collections.Counter(tuple(round(v, 8) if isinstance(v, float) else bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rows)
    assert plain(found) == plain(expected)


def test_known_and_unknown_hotels_add_up_to_the_valid_bookings(spark, tables):
    valid = Q.booking_split(spark, tables.folder).where("validity = 'valid'").count()
    assert Q.valid_bookings_with_hotel(spark, tables.folder).count() + Q.unknown_hotel_bookings(spark, tables.folder).count() == valid


def test_changes_turn_the_old_export_into_the_new_one(spark, tables):
    from stayaudit.plans.bookings import booking_gaps, valid_bookings
    from stayaudit.plans.export import EXPORT_COLUMNS, export_rows

    scan = Q.avro_booking_scan(spark, tables.folder)
    file = sorted({r.source_file for r in scan.select("source_file").distinct().collect()})[0]
    export = lambda rows: collections.Counter(map(tuple, export_rows(valid_bookings(booking_gaps(rows))).collect()))
    state = export(scan.where(scan.source_file != file))
    for *row, change, copies in Q.export_changes(spark, tables.folder, newest=file).select(*EXPORT_COLUMNS, "change", "copies").collect():
        state[tuple(row)] += copies if change == "added" else -copies
    assert min(state.values()) >= 0 and +state == export(scan)


def test_weather_by_area(spark, tables):
    places = tables.places()
    by_cell = collections.defaultdict(list)
    for day, p in {(day, p._replace(arrival=None)) for day, p in tables.points()}:
        for precision in (5, 4, 3):
            by_cell[day, geohash(p.lat, p.lng, precision)].append(p.avg_tmpr_c)
    expected = []
    for hotel, day in {(r[1], read_date(r[2])) for r in tables.scan}:
        if day and hotel in places:
            at = places[hotel]
            near = next(((n, found) for n in (5, 4, 3) if (found := by_cell.get((day, geohash(at.lat, at.lng, n))))), (None, []))
            expected.append((hotel, day, near[0], sum(near[1]) / len(near[1]) if near[1] else None, len(near[1])))
    same(Q.checkin_weather_by_area(spark, tables.folder).collect(), expected)


def test_weather_of_a_larger_cell_when_the_smaller_has_none(spark):
    record = '{"Id":"%s","lat":%s,"lng":2.0,"avg_tmpr_c":%s,"year":2017,"month":1,"day":%s}'
    decoded = hotel_weather(topic_df(spark, [record % v for v in (("1", 48.0, 5.0, 1), ("2", 48.0, 7.0, 2), ("2", 48.1, 9.0, 3), ("1", 48.0, 5.0, 1))]), keep=RECORD_ORDER)
    bookings = booking_df(spark, [(i, 1, f"2017-01-0{i}", None) for i in (1, 2, 3, 4)])
    found = {r.weather_date.day: (r.matched_precision, r.avg_tmpr_c, r.points) for r in checkin_weather_by_area(bookings, decoded).collect()}
    near = max(n for n in (5, 4, 3) if geohash(48.0, 2.0, n) == geohash(48.1, 2.0, n))
    assert found == {1: (5, 5.0, 1), 2: (5, 7.0, 1), 3: (near, 9.0, 1), 4: (None, None, 0)} and near < 5


def test_records_that_differ_in_a_text_are_two_points(spark):
    record = '{"Id":"1","Name":%s,"lat":%s,"lng":2.0,"avg_tmpr_c":%s,"year":2017,"month":1,"day":1}'
    values = [('"a"', "0.0", 4.0), ('"a"', "-0.0", 4.0), ('"b"', "0.0", 4.0), ("null", "0.0", 4.0), ("null", "0.0", 4.0), ('"null"', "0.0", 9.0)]
    decoded = hotel_weather(topic_df(spark, [record % v for v in values]), keep=RECORD_ORDER)
    bookings = booking_df(spark, [(1, 1, "2017-01-01", None), (2, 1, "2017-1-1", None), (3, None, "2017-01-01", None), (4, 1, None, None), (5, 2, "2017-01-01", None)])
    assert [r[2:] for r in checkin_weather_by_area(bookings, decoded).collect()] == [(5, 5.25, 4)]


def test_evidence_on_idle_gaps(spark, tables):
    cells = {hotel: geohash(p.lat, p.lng, 3) for hotel, p in tables.places().items()}
    arrivals = lambda rows: collections.Counter((r[1], read_date(r[2])) for r in rows)
    own, skipped = arrivals(tables.scan), arrivals(tables.skipped)
    nights = set()
    for _, hotel, ci, co in tables.scan:
        ci, co = read_date(ci), read_date(co)
        if ci and co and hotel is not None:
            nights |= {(hotel, ci + datetime.timedelta(n)) for n in range((co - ci).days)}
    booked = {r[1] for r in tables.scan}
    expected = []
    for hotel, ci, gap in {(g[0], read_date(g[2]), g[4]) for g in gaps(tables.scan) if g[0] is not None and g[4] is not None and 2 <= g[4] <= 30}:
        idle = [ci - datetime.timedelta(n) for n in range(1, gap)]
        others = [h for h in booked if h != hotel and h in cells and cells[h] == cells.get(hotel)]
        around = (len(others), sum(own[h, d] for h in others for d in idle)) if hotel in cells else (None, None)
        expected.append((hotel, ci - datetime.timedelta(gap), ci, sum(own[hotel, d] for d in idle), sum(skipped[hotel, d] for d in idle), sum((hotel, d) in nights for d in idle), *around))
    same(Q.idle_gap_evidence(spark, tables.folder).collect(), expected)


def test_gaps_of_properties(spark, tables):
    links = []
    for p in tables.hotels:
        if p.Id is not None:
            if p.Name is not None and p.GeoHash is not None:
                links.append((("id", p.Id), ("like", p.GeoHash, p.Name.strip(" \t\n\r\f\v").lower())))
            if hotel_key(p.Id) is not None:
                links.append((("id", p.Id), ("hotel", hotel_key(p.Id))))
    together, booked = groups(links), {r[1] for r in tables.scan}
    named = lambda h: min(x[1] for x in together.get(("hotel", h), {("hotel", h)}) if x[0] == "hotel" and x[1] in booked)
    verdict = lambda gap: None if gap is None else "invalid" if 2 <= gap <= 30 else "valid"
    joint = collections.defaultdict(list)
    for order, row in enumerate(gaps(tables.scan)):
        if row[0] is not None:
            joint[named(row[0])].append((order, row))
    expected, first = [], lambda v: (v is not None, v or "")
    for property_id, rows in joint.items():
        rows.sort(key=lambda r: (first(r[1][2]), first(r[1][3]), r[1][1], r[1][0], r[0]))
        for before, (_, row) in zip([None, *rows], rows):
            days = read_date(row[2]), before and read_date(before[1][2])
            gap = (days[0] - days[1]).days if all(days) else None
            if verdict(gap) != verdict(row[4]):
                expected.append((*row, verdict(row[4]), property_id, gap, verdict(gap)))
    assert expected
    same(Q.property_gap_corrections(spark, tables.folder).collect(), expected)


def test_clean_record_of_each_property(spark, tables):
    rows = {p._replace(arrival=None) for p in tables.hotels if p.Id is not None}
    links = [(("id", p.Id), ("like", p.GeoHash, p.Name.strip(" \t\n\r\f\v").lower())) for p in rows if p.Name is not None and p.GeoHash is not None]
    together = groups([*links, *((("id", p.Id), ("id", p.Id)) for p in rows)])
    spelled = lambda v: unicodedata.normalize("NFC", v).strip(" \t\n\r\f\v") if v else None
    columns = ["Name", "Country", "City", "Address"]
    often = collections.Counter((c, spelled(getattr(p, c))) for p in rows for c in columns)
    written = {}
    for (c, text), n in sorted(often.items(), key=lambda i: (-i[1], i[0][1] or "")):
        if text:
            written.setdefault((c, text.lower()), text)
    held = collections.defaultdict(collections.Counter)
    for p in rows:
        name = min(x[1] for x in together["id", p.Id] if x[0] == "id")
        held[name]["ids"] = sum(x[0] == "id" for x in together["id", p.Id])
        for c in columns:
            if text := spelled(getattr(p, c)):
                held[name][c, written[c, text.lower()]] += 1
    best = lambda counts, c: min(((-n, k[1]) for k, n in counts.items() if k[0] == c), default=(0, None))[1]
    same(Q.property_master(spark, tables.folder).collect(), [(name, counts["ids"], *(best(counts, c) for c in columns)) for name, counts in held.items()])


def test_only_new_records_are_published(spark, tables):
    held, sent = {p._replace(arrival=None) for p in tables.hotels}, {}
    for line in tables.lines:
        text = line.removeprefix("﻿").strip(" \t\n\r\f\v")
        reason, fields = decode(text.encode())
        record = Point(*fields.values(), None)
        if reason is None and (record not in held or not any(fields.values())):
            sent[record] = min(text, sent.get(record, text))
    found = Q.publish_new_records(spark, tables.folder)
    same(found.collect(), [("hotel-weather", b"0", text.encode()) for text in sent.values()])
    topic, lines = Q.topic_table(spark, tables.folder), Q.line_table(spark, tables.folder)
    assert new_records(lines, topic.select("value").union(found.select("value"))).isEmpty()


def test_loading_before_the_audit_adds_the_lines_to_the_topic(spark, tables, tmp_path, capsys):
    import io

    from stayaudit.plans.audit import publish_and_audit

    scan, topic, lines = Q.avro_booking_scan(spark, tables.folder), Q.topic_table(spark, tables.folder), Q.line_table(spark, tables.folder)
    sent = []

    def send(records):
        sent.append(records)
        return records.count()

    out = io.StringIO()
    none = publish_and_audit(spark, lines.limit(0), scan, send, lambda: topic, f"{tmp_path}/e1", f"{tmp_path}/r1", out=out)
    plain = Q.audit_job(spark, tables.folder).collect()
    same(none.where("report != 'published'").collect(), plain)
    assert [r.row_count for r in none.where("report = 'published'").collect()] == [0] and out.getvalue().count("==") == 3

    loaded = Q.load_and_audit(spark, tables.folder).collect()
    assert [r.row_count for r in loaded if r.report == "published"] == [len(tables.lines)]
    total = lambda rows, report: sum(r.row_count for r in rows if r.report == report)
    assert total(loaded, "country") == total(loaded, "city") >= total(plain, "country")

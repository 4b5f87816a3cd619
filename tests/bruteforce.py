"""Plain-Python statements of the decoding and gap rules, for comparison."""

import datetime
import json
import re

INT_FIELDS = {"year", "month", "day", "Precision"}
DOUBLE_FIELDS = {"avg_tmpr_c", "lng", "lat"}
TEXT_FIELDS = ["Id", "Name", "Country", "City", "Address", "Latitude", "Longitude", "GeoHash"]
ALL_FIELDS = TEXT_FIELDS + ["year", "month", "day", "avg_tmpr_c", "lng", "lat", "Precision"]


def _reject(token):
    raise ValueError(f"{token} is not JSON")


def decode(value):
    """(reason, fields) for a topic value, fields all None when it fails."""
    empty = {f: None for f in ALL_FIELDS}
    if value is None:
        return "null_value", empty
    text = bytes(value).decode("utf-8", errors="replace")
    try:
        obj = json.loads(text, parse_constant=_reject)
    except ValueError:
        return "not_json", empty
    if not isinstance(obj, dict):
        return "not_json", empty
    out = dict(empty)
    for k, v in obj.items():
        if k not in out or v is None:
            continue
        if k in INT_FIELDS:
            if isinstance(v, bool) or not isinstance(v, int) or not -2**31 <= v < 2**31:
                return "wrong_type", empty
            out[k] = v
        elif k in DOUBLE_FIELDS:
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return "wrong_type", empty
            out[k] = float(v)
        else:
            out[k] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return None, out


_DATE = re.compile(r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?$")


def read_date(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not _DATE.match(t):
        return None
    parts = [int(p) for p in t.split("-")] + [1, 1]
    try:
        return datetime.date(parts[0], parts[1], parts[2])
    except ValueError:
        return None


def _key(v):
    return (v is not None, v if v is not None else "")


def gaps(rows):
    """rows: (id, hotel_id, srch_ci, srch_co) -> list of (hotel_id, id, srch_ci, srch_co, gap)."""
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    out = []
    for hotel, items in groups.items():
        items.sort(key=lambda r: (_key(r[2]), _key(r[3]), r[0]))
        prev = None
        for i, r in enumerate(items):
            gap = None
            if i > 0:
                a, b = read_date(r[2]), read_date(prev[2])
                gap = (a - b).days if a and b else None
            out.append((hotel, r[0], r[2], r[3], gap))
            prev = r
    return out


def geohash(lat, lng, precision):
    """The textbook algorithm: halve the longitudes and latitudes in turn."""
    bounds, bits = {0: [-180.0, 180.0], 1: [-90.0, 90.0]}, ""
    for i in range(precision * 5):
        low, high = bounds[i % 2]
        middle = (low + high) / 2
        up = (lng, lat)[i % 2] >= middle
        bounds[i % 2] = [middle, high] if up else [low, middle]
        bits += "01"[up]
    return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5))


def hotel_key(text):
    """The hotel that an Id names, if it does."""
    text = (text or "").strip(" \t\n\r\f\v")
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) and -2**63 <= int(text) < 2**63 else None


def groups(links):
    """Nodes of a graph to the set of nodes they are connected with; ``links`` are pairs."""
    found = {}
    for a, b in links:
        one, two = found.setdefault(a, {a}), found.setdefault(b, {b})
        if one is not two:
            one |= two
            found.update(dict.fromkeys(two, one))
    return found

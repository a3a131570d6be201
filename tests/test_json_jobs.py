"""JSON jobs against a brute-force reading of the same rows with Python's json module."""

import json
import os

import pytest
from tidewater.plans import readings
from tidewater.sources.tables import read_source


def _obj(text):
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        return repr(value)
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_attrs_key_lookup(spark, folder):
    raw = read_source(spark, folder, "device_readings").select("reading_id", "attrs").toPandas()
    want = []
    for rid, attrs in raw.itertuples(index=False):
        obj = _obj(attrs)
        value = "n/a" if obj is None or "mode" not in obj else _text(obj["mode"])
        want.append((int(rid), value, obj is not None))
    got = [tuple(r) for r in readings.attrs_key_lookup(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_battery_low_days(spark, folder):
    import pandas as pd
    raw = read_source(spark, folder, "device_readings").toPandas().drop_duplicates("reading_id")
    want = {}
    for row in raw.itertuples(index=False):
        if row.device_id is None:
            continue
        day = readings_day(row.event_date)
        obj = _obj(row.attrs)
        if day is None or obj is None or not isinstance(obj.get("battery"), (int, float)) or isinstance(obj.get("battery"), bool):
            continue
        b = obj["battery"]
        if b < 15:
            key = (row.device_id, day)
            lo, n = want.get(key, (b, 0))
            want[key] = (min(lo, b), n + 1)
    expected = sorted([(k[0], k[1], int(v[0]), v[1]) for k, v in want.items()], key=str)
    got = sorted([tuple(r) for r in readings.battery_low_days(spark, folder).collect()], key=str)
    assert got == expected
    assert pd is not None


def readings_day(text):
    import datetime as dt
    import re
    if text is None or not re.match(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", text.strip(" ")):
        return None
    y, m, d = (int(x) for x in text.strip(" ").split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None

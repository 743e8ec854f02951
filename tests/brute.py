"""A plain-Python model of the reading and point rules, used to check the jobs.

It reads the stored tables with pyarrow and walks rows one by one with the
standard ``json`` module, the simplest possible statement of the rules.
"""

from __future__ import annotations

import json
import math
import re
import unicodedata
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
NAME_RE = re.compile(r"^([^-]+)-(.+)-([0-9]+)\.json$")


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def loads(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def kind(v):
    if isinstance(v, bool):
        return "other"
    if isinstance(v, float):
        return "float" if math.isfinite(v) else "nan"
    if isinstance(v, int):
        return "int"
    if isinstance(v, str):
        return "string"
    if v is None:
        return "null"
    return "other"


def parse_ts(v):
    if isinstance(v, str) and TS_RE.match(v):
        try:
            return datetime.strptime(v, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc)
        except ValueError:
            return None
    return None


def typed(row_json):
    _, v = loads(row_json)
    if not isinstance(v, list) or len(v) < 6:
        return dict(element=None, ts=None, value_kind="bad_row", value=None, quality_ok=False)
    k = kind(v[-3])
    q = v[-1]
    el = v[1]
    return dict(
        element=el if isinstance(el, str) or el is None else json.dumps(el),
        ts=parse_ts(v[-4]),
        value_kind=k,
        value=float(v[-3]) if k in ("float", "int") else None,
        quality_ok=(q is False) or (is_num(q) and q == 0),
    )


def lookup_key(s):
    s = s.rstrip(" ")
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    return s.casefold()


def good_files(root):
    rows_by_file = {}
    for r in table(root, "reading_rows"):
        rows_by_file.setdefault(r["file_id"], []).append(r)
    good = {}
    for f in table(root, "landed_files"):
        rows = rows_by_file.get(f["file_id"], [])
        if f["status"] != 200 or not f["n_bytes"] or f["header"] is None:
            continue
        if not all(loads(r["row_json"])[0] for r in rows):
            continue
        m = NAME_RE.match(f["file_name"])
        f = dict(f, wsi=m.group(2) if m else None, rows=rows)
        good[f["file_id"]] = f
    return good


def registry_lookup(root):
    out = {}
    for s in sorted(table(root, "station_registry"), key=lambda s: s["id"]):
        out.setdefault(lookup_key(s["wsi"]), s["gh_id"])
    return out


def hourly_points(root, as_of):
    reg = registry_lookup(root)
    start = as_of.replace(minute=0, second=0, microsecond=0) - timedelta(hours=1)
    end = start + timedelta(minutes=50)
    best = {}
    for f in good_files(root).values():
        if f["as_of"] != as_of or f["wsi"] is None or lookup_key(f["wsi"]) not in reg:
            continue
        gh = reg[lookup_key(f["wsi"])]
        for r in f["rows"]:
            t = typed(r["row_json"])
            if t["value_kind"] == "float" and t["ts"] is not None and start <= t["ts"] <= end:
                key = (t["element"], gh, t["ts"])
                prio = (f["fetched_at"], f["file_id"], r["row_pos"])
                if key not in best or prio > best[key][0]:
                    best[key] = (prio, t["value"])
    return {k: v[1] for k, v in best.items()}


def monthly_points(root, folder, element=None):
    reg = registry_lookup(root)
    best = {}
    for f in good_files(root).values():
        if f["folder"] != folder or f["wsi"] is None or lookup_key(f["wsi"]) not in reg:
            continue
        gh = reg[lookup_key(f["wsi"])]
        for r in f["rows"]:
            t = typed(r["row_json"])
            if t["value_kind"] == "float" and t["quality_ok"] and t["ts"] is not None:
                if element is not None and t["element"] != element:
                    continue
                key = (t["element"], gh, t["ts"])
                prio = (f["fetched_at"], f["file_id"], r["row_pos"])
                if key not in best or prio > best[key][0]:
                    best[key] = (prio, t["value"])
    return {k: v[1] for k, v in best.items()}

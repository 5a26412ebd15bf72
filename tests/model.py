"""A sequential, pure-Python model of ingestion used as a brute-force check.

It processes messages one at a time in (publish_time, message_id) order with
Python's strict JSON parser, exactly as the rules read, and is compared with
the parallel Spark implementation on small inputs.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]{0,127}")
DAY_FIRST = re.compile(r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}")
YEAR_FIRST = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}")
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"-?(0|[1-9][0-9]*)")
MISSING = object()


class WrittenFloat(float):
    """A number that keeps the text it was written as."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.written = text
        return number


class WrittenInt(int):
    """A whole number that keeps the text it was written as."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.written = text
        return number


def parse_time(s):
    if not isinstance(s, str):
        return None
    try:
        if DAY_FIRST.fullmatch(s):
            d, rest = s.split("-", 1)
            m, rest = rest.split("-", 1)
            return datetime.strptime(f"{int(d):02d}-{int(m):02d}-{rest}", "%d-%m-%Y %H:%M:%S.%f").replace(tzinfo=timezone.utc)
        if YEAR_FIRST.fullmatch(s):
            return datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return None


def strict_json(text):
    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def bad_constant(_):
        raise ValueError("constant")
    try:
        return True, json.loads(text, object_pairs_hook=hook, parse_constant=bad_constant,
                                parse_float=WrittenFloat, parse_int=WrittenInt)
    except (ValueError, RecursionError):
        return False, None


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def scalar_type(v, integers):
    k = kind(v)
    if k == "string":
        return "STRING"
    if k == "boolean":
        return "BOOL"
    if k == "number":
        if integers and isinstance(v, int) and -2**63 <= v < 2**63:
            return "INT64"
        return "FLOAT64"
    return None


def analyze(payload, exclude=(), integers=False):
    """Return dict(reason, location, table, cells) for one payload."""
    out = {"reason": None, "location": None, "table": None, "cells": None}
    if payload is None:
        out["reason"] = "malformed_json"
        return out
    try:
        text = bytes(payload).decode("utf-8")
    except UnicodeDecodeError:
        out["reason"] = "bad_encoding"
        return out
    ok, root = strict_json(text)
    if not ok:
        out["reason"] = "malformed_json"
        return out
    if not isinstance(root, dict) or not isinstance(root.get("data", MISSING), dict):
        out["reason"] = "bad_envelope"
        return out
    tn = root.get("table_name", MISSING)
    if not isinstance(tn, str) or not NAME.fullmatch(tn):
        out["reason"] = "bad_table_name"
        return out
    table = tn.lower()
    out["table"] = table
    data = {k: v for k, v in root["data"].items() if k != "table_name"}
    lkeys = [k.lower() for k in data]
    bad_names = [k.lower() for k in data
                 if not NAME.fullmatch(k) or k.lower() in ("ingest_batch_id", "table_name") or lkeys.count(k.lower()) > 1]
    if bad_names:
        out.update(reason="bad_field_name", location=min(bad_names))
        return out
    present = {k: v for k, v in data.items() if v is not None and v != []}
    is_time = {k: ("time" in k and k not in exclude) for k in present}
    bad_ts = [k.lower() for k, v in present.items() if is_time[k] and parse_time(v) is None]
    if bad_ts:
        out.update(reason="bad_timestamp", location=min(bad_ts))
        return out
    unsupported = [k.lower() for k, v in present.items() if not is_time[k] and (
        isinstance(v, dict) or (isinstance(v, list) and any(e is None or isinstance(e, (list, dict)) for e in v)))]
    if unsupported:
        out.update(reason="unsupported_type", location=min(unsupported))
        return out
    cells = {}
    for k, v in present.items():
        if is_time[k]:
            cells[k.lower()] = ("TIMESTAMP", "NULLABLE", v)
        elif isinstance(v, list):
            cells[k.lower()] = (scalar_type(v[0], integers), "REPEATED", v)
        else:
            cells[k.lower()] = (scalar_type(v, integers), "NULLABLE", v)
    cells["table_name"] = ("STRING", "NULLABLE", table)
    out["cells"] = cells
    return out


def convert_scalar(v, t):
    k = kind(v)
    if t == "STRING":
        if k == "string":
            return v
        if k == "boolean":
            return "true" if v else "false"
        if k == "number":
            return v.written
        return None
    if t == "FLOAT64":
        if k == "number":
            return float(v)
        if k == "string" and NUMBER.fullmatch(v):
            return float(v)
        return None
    if t == "INT64":
        if k == "number":
            if isinstance(v, int):
                return v if -2**63 <= v < 2**63 else None
            return int(v) if v == int(v) and abs(v) < 2**63 else None
        if k == "string" and NUMBER.fullmatch(v):
            if INTEGER.fullmatch(v):
                n = int(v)
                return n if -2**63 <= n < 2**63 else None
            d = float(v)
            return int(d) if d == int(d) and abs(d) < 2**63 else None
        return None
    if t == "BOOL":
        if k == "boolean":
            return v
        if k == "string" and v in ("true", "false"):
            return v == "true"
        return None
    if t == "TIMESTAMP":
        return parse_time(v) if k == "string" else None
    raise ValueError(t)


def convert(v, t, mode):
    if mode == "REPEATED":
        if not isinstance(v, list):
            return None
        out = [convert_scalar(e, t) for e in v]
        return None if any(e is None for e in out) else out
    if isinstance(v, list):
        return None
    return convert_scalar(v, t)


# Per-message facts of the last ``ingest`` call: table existence, schema comparison, new fields.
details: dict = {}


def ingest(messages, known=(), atomic=False, integers=False, exclude=()):
    """messages: iterable of (message_id, publish_time, payload); known: (table, column, type, mode).

    Returns ({message_id: (table, route, outcome, reason, location)}, columns) where
    columns maps table -> list of (column, type, mode) in table order.
    """
    columns: dict[str, dict[str, tuple]] = {}
    order: dict[str, list[str]] = {}
    for t, c, ty, mo in known:
        t, c = t.lower(), c.lower()
        if c not in columns.setdefault(t, {}):
            columns[t][c] = (ty, mo)
            order.setdefault(t, []).append(c)
    seen = {}
    for mid, pt, payload in messages:
        seen.setdefault(mid, (pt, payload))
    result = {}
    details.clear()
    for mid in sorted(seen, key=lambda m: (seen[m][0], m)):
        pt, payload = seen[mid]
        a = analyze(payload, exclude, integers)
        table = a["table"]
        if table is not None:
            details[mid] = {"exists": table in columns}
        if a["reason"]:
            result[mid] = (table, "invalid", "dead_letter", a["reason"], a["location"])
            continue
        cells = a["cells"]
        if table in columns:
            cols = columns[table]
            details[mid].update(
                n_fields=len(cells), n_columns=len(cols),
                same=sorted(f for f, (t, m, _) in cells.items() if cols.get(f) == (t, m)),
                new=sorted(f for f in cells if f not in cols),
                retyped=sorted(f for f, (t, m, _) in cells.items() if f in cols and cols[f] != (t, m)))
        else:
            details[mid].update(created=sorted(cells))
        if table not in columns:
            route = "create"
            columns[table] = {}
            order[table] = []
            for f in sorted(cells):
                columns[table][f] = cells[f][:2]
                order[table].append(f)
        else:
            cols = columns[table]
            retyped = [f for f, (t, m, _) in cells.items() if f in cols and cols[f] != (t, m)]
            new = sorted(f for f in cells if f not in cols)
            route = "conflict" if retyped else ("evolve" if new else "direct")
            if not (atomic and route == "conflict"):
                for f in new:
                    cols[f] = cells[f][:2]
                    order[table].append(f)
        cols = columns[table]
        bad = sorted(f for f, (_, _, v) in cells.items() if f in cols and convert(v, *cols[f]) is None)
        unknown = [f for f in cells if f not in cols]
        if bad:
            result[mid] = (table, route, "dead_letter", "type_mismatch", bad[0])
        elif atomic and route == "conflict" and unknown:
            result[mid] = (table, route, "dead_letter", "unknown_field", None)
        else:
            result[mid] = (table, route, "stored", None, None)
    table_columns = {t: [(c, *columns[t][c]) for c in order[t]] for t in columns}
    return result, table_columns

"""A plain-Python decoder of a whole store, record by record.

It restates the decoding rules as directly as possible (str.split, json,
datetime) so the Spark jobs can be checked against it on small stores.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

TAG = "X-Amz-Meta-User.datasourceclass"
INT_TEXT = re.compile(r"[+-]?[0-9]+")
DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def tags(base: str) -> dict[int, str | None]:
    out = {}
    for o in table(base, "store_objects"):
        hits = [m["value"] for m in (o["meta"] or []) if m["name"] == TAG]
        out[o["object_id"]] = hits[0] if hits else None
    return out


def loaders(base: str) -> dict[str, dict]:
    return {r["loader"]: r for r in table(base, "loaders")}


def kept_lines(base: str) -> dict[int, list[str]]:
    """Per object, its non-blank lines in line order with one trailing CR removed."""
    per: dict[int, list[tuple[int, str]]] = {}
    seen = set()
    for r in table(base, "object_lines"):
        key = (r["object_id"], r["line_no"])
        if key in seen:
            continue
        seen.add(key)
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if line != "":
            per.setdefault(r["object_id"], []).append((r["line_no"], line))
    return {k: [line for _, line in sorted(v)] for k, v in per.items()}


def parquet_records(base: str) -> dict[int, list[tuple[int, list]]]:
    per: dict[int, dict[int, list]] = {}
    for r in table(base, "parquet_rows"):
        per.setdefault(r["object_id"], {})[r["row_index"]] = r["vals"]
    return {k: sorted(v.items()) for k, v in per.items()}


def _delimited(spec: dict, line: str):
    n = int(spec["fixed_fields"])
    parts = line.split(spec["separator"], n)
    if len(parts) < n:
        return None
    d, t, a, r, i = spec["positions"][:5]
    return [parts[d], parts[t], parts[a], parts[r], parts[i], parts[n] if len(parts) > n else ""]


def _json_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def _json(spec: dict, line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    d, t, a, r, i, m = spec["json_fields"]
    ident = obj.get(i)
    if ident is not None and (isinstance(ident, bool) or not isinstance(ident, int)):
        return None
    return [
        _json_text(obj.get(d)),
        _json_text(obj.get(t)),
        _json_text(obj.get(a)),
        _json_text(obj.get(r)),
        None if ident is None else str(ident),
        _json_text(obj.get(m)),
    ]


def _parquet(vals: list):
    if len(vals) < 6:
        return None
    return list(vals[:6])


def _typed(fields):
    """Six typed values and the malformed flag of one record's text fields."""
    if fields is None:
        return [None] * 6, True
    date_text, time_text, action, role, id_text, desc = fields
    date = None
    if date_text is not None:
        if not DATE_TEXT.fullmatch(date_text):
            return [None] * 6, True
        y, m, d = (int(x) for x in date_text.split("-"))
        try:
            date = dt.date(y, m, d)
        except ValueError:
            return [None] * 6, True
    ident = None
    if id_text is not None:
        if not INT_TEXT.fullmatch(id_text):
            return [None] * 6, True
        ident = int(id_text)
        if not -(2**31) <= ident < 2**31:
            return [None] * 6, True
    return [date, time_text, action, role, ident, desc], False


def decode(base: str, given: dict[int, str] | None = None) -> dict[tuple[int, int], tuple[list, bool]]:
    """(object_id, row_index) -> (six typed values, malformed) for every known-loader object.

    ``given`` replaces the store's tags.
    """
    regs = loaders(base)
    lines = kept_lines(base)
    prows = parquet_records(base)
    out = {}
    for oid, tag in (tags(base) if given is None else given).items():
        spec = regs.get(tag) if tag is not None else None
        if spec is None:
            continue
        if spec["read_type"] == "parquet":
            for idx, vals in prows.get(oid, []):
                out[(oid, idx)] = _typed(_parquet(vals))
            continue
        recs = lines.get(oid, [])
        if spec["has_header"]:
            recs = recs[1:]
        for idx, line in enumerate(recs):
            fields = _json(spec, line) if spec["json_fields"] is not None else _delimited(spec, line)
            out[(oid, idx)] = _typed(fields)
    return out


def truncation(decoded) -> dict[int, tuple[int, int, int | None]]:
    """object_id -> (records, kept, first_bad_row) under the truncate policy."""
    per: dict[int, list[tuple[int, bool]]] = {}
    for (oid, idx), (_, bad) in decoded.items():
        per.setdefault(oid, []).append((idx, bad))
    out = {}
    for oid, recs in per.items():
        recs.sort()
        first = next((pos for pos, (_, bad) in enumerate(recs) if bad), None)
        out[oid] = (len(recs), len(recs) if first is None else first, None if first is None else recs[first][0])
    return out

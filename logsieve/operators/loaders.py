"""Loader registry and record decoding.

A loader turns the records of an object into six positional text fields
(date, time, action, role, action id, description).  The built-in loaders
are *data*: the store's loader table says, per loader, whether it reads text
lines or Parquet rows, its separator, how many fixed fields come before the
free-text description, the positions of the five named fields, whether each
object starts with a header, and for JSON-line loaders the six keys.  From
those rows this module builds one Spark expression per output field, a CASE
over the loader name, so every format is decoded in the same single pass over
the lines with no Python in the hot path.

Users can add loaders of their own with :func:`register_loader`; those are
DataFrame transforms applied to the records of objects carrying their name.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Internal names of the six text fields (kept distinct from the typed log
# columns, since Spark resolves column names case-insensitively).
FIELDS = ("date_text", "time_text", "action_text", "role_text", "action_id_text", "description_text")

# Names under which the per-format loads publish the six text fields.
PUBLIC_FIELDS = ("date_text", "time_text", "action", "role", "action_id_text", "description")

# Variant type names that hold a JSON integer or null.
_INT_VARIANT = r"^(VOID|BIGINT|INT|SMALLINT|TINYINT|DECIMAL\([0-9]+,0\))$"


@dataclass(frozen=True)
class LoaderSpec:
    """One registered loader as declared in the loader table."""

    name: str
    read_type: str
    separator: str | None = None
    fixed_fields: int | None = None
    positions: tuple[int, ...] | None = None
    has_header: bool = False
    json_fields: tuple[str, ...] | None = None

    @property
    def is_json(self) -> bool:
        return self.json_fields is not None

    @property
    def is_delimited(self) -> bool:
        return self.read_type == "text" and self.separator is not None and not self.is_json


@dataclass
class Registry:
    """The loaders a read may route to, keyed by exact tag value."""

    specs: dict[str, LoaderSpec] = field(default_factory=dict)
    transforms: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return sorted(set(self.specs) | set(self.transforms))

    def of_type(self, read_type: str) -> list[LoaderSpec]:
        return [s for s in self.specs.values() if s.read_type == read_type]

    def header_loaders(self) -> list[str]:
        return [s.name for s in self.specs.values() if s.has_header]

    def json_loaders(self) -> list[str]:
        return [s.name for s in self.specs.values() if s.is_json]


_USER_LOADERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {}


def register_loader(name: str, read_type: str, transform: Callable[[DataFrame], DataFrame]) -> None:
    """Register a user loader.

    ``transform`` receives the records of the objects tagged ``name``: for
    ``text`` loaders columns object_id, row_index, line; for ``parquet``
    loaders object_id, row_index, vals, column_names.  It must return the
    same rows with the six text fields of :data:`FIELDS` and a boolean
    ``fields_ok``.  It may use any DataFrame operation.
    """
    if read_type not in ("text", "parquet"):
        raise ValueError("read_type must be 'text' or 'parquet'")
    _USER_LOADERS[name] = (read_type, transform)


def unregister_loader(name: str) -> None:
    _USER_LOADERS.pop(name, None)


def load_registry(loaders: DataFrame, extra: dict | None = None) -> Registry:
    """Build the registry from the loader table (a fixed, small table) plus user loaders."""
    specs = {}
    for r in loaders.collect():
        specs[r["loader"]] = LoaderSpec(
            name=r["loader"],
            read_type=r["read_type"],
            separator=r["separator"],
            fixed_fields=r["fixed_fields"],
            positions=tuple(r["positions"]) if r["positions"] is not None else None,
            has_header=bool(r["has_header"]),
            json_fields=tuple(r["json_fields"]) if r["json_fields"] is not None else None,
        )
    transforms = dict(_USER_LOADERS)
    if extra:
        transforms.update(extra)
    return Registry(specs, transforms)


# --------------------------------------------------------------------------- #
# Expression builders
# --------------------------------------------------------------------------- #


def _case(loader: Column, branches: list[tuple[str, Column]], default: Column | None = None) -> Column:
    expr = None
    for name, value in branches:
        expr = F.when(loader == F.lit(name), value) if expr is None else expr.when(loader == F.lit(name), value)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


# Intermediate columns computed once per record before the fields are cut:
# the limited split of a delimited line and the parsed value of a JSON line.
PARTS = "_parts"
JSON_VALUE = "_json"


def _json_path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def _json_value(spec: LoaderSpec, line: Column) -> Column:
    """The record of a line that holds one JSON object and nothing else, else null."""
    # Inside brackets, text after the object is an error rather than ignored.
    only = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    alone = line.rlike(r"\}\s*$") & F.try_variant_get(only, "$[1]", "variant").isNull()
    # Parsing turns an id written as 5.0 into 5, so the way it is written is looked at here: first
    # whether any such value is in the line, then whether it is the record's own.
    name = spec.json_fields[FIELDS.index("action_id_text")]
    some = line.rlike(re.escape(json.dumps(name)) + r"\s*:\s*-?[0-9]+[.eE]")
    own = F.coalesce(F.get_json_object(line, _json_path(name)).rlike("[.eE]"), F.lit(False))
    return F.when(alone & ~(some & own), F.try_variant_get(only, "$[0]", "variant"))


def parse_line(spec: LoaderSpec, line: Column) -> Column:
    """First decode stage under one loader: the parts of a delimited line, or the value of a JSON line."""
    if spec.is_json:
        return _json_value(spec, line)
    return F.split(line, re.escape(spec.separator), int(spec.fixed_fields) + 1)


def fields_of(spec: LoaderSpec, parsed: Column) -> dict[str, Column]:
    """Second decode stage under one loader: six text fields and fields_ok."""
    ok, values = _cut(spec, parsed)
    return {**{name: F.when(ok, value) for name, value in values.items()}, "fields_ok": ok}


def _cut(spec: LoaderSpec, parsed: Column) -> tuple[Column, dict[str, Column]]:
    """Whether a record's fields can be cut, and the six fields, which only hold if they can."""
    return _json_fields(spec, parsed) if spec.is_json else _delimited_fields(spec, parsed)


def text_split_exprs(registry: Registry, loader: Column, line: Column) -> dict[str, Column]:
    """First decode stage: split or parse each line once, by its loader.

    Keeping these as their own columns lets every field below refer to them
    without repeating the split or the JSON parse in generated code.
    """
    specs = registry.of_type("text")
    parts = _case(loader, [(s.name, parse_line(s, line)) for s in specs if s.is_delimited])
    value = _case(loader, [(s.name, parse_line(s, line)) for s in specs if s.is_json])
    return {PARTS: parts.cast("array<string>"), JSON_VALUE: value.cast("variant")}


def _delimited_fields(spec: LoaderSpec, parts: Column) -> tuple[Column, dict[str, Column]]:
    """Fields of a line split at most fixed+1 times; the rest is the description, verbatim."""
    n = int(spec.fixed_fields)
    d, t, a, r, i = spec.positions[:5]
    return F.size(parts) >= n, {
        "date_text": F.get(parts, d),
        "time_text": F.get(parts, t),
        "action_text": F.get(parts, a),
        "role_text": F.get(parts, r),
        "action_id_text": F.get(parts, i),
        "description_text": F.coalesce(F.get(parts, n), F.lit("")),
    }


def _json_fields(spec: LoaderSpec, v: Column) -> tuple[Column, dict[str, Column]]:
    """Fields of a line parsed as a JSON object; the id must be a JSON integer."""
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    paths = {name: _json_path(key) for name, key in zip(FIELDS, spec.json_fields)}
    number = F.try_variant_get(v, paths["action_id_text"], "variant")
    absent_or_int = F.coalesce(F.schema_of_variant(number), F.lit("VOID")).rlike(_INT_VARIANT)
    values = {name: F.try_variant_get(v, path, "string") for name, path in paths.items()}
    return is_obj & absent_or_int, {**values, "action_id_text": number.cast("string")}


def text_fields(registry: Registry, loader: Column) -> Column:
    """Second decode stage: a struct of the six text fields by the record's loader, null if they can't be cut.

    One expression keeps the generated code small enough to be compiled.
    Refers to the columns made by :func:`text_split_exprs`.
    """
    cut = []
    for spec in registry.of_type("text"):
        if spec.is_json or spec.is_delimited:
            ok, values = _cut(spec, F.col(JSON_VALUE if spec.is_json else PARTS))
            cut.append((spec.name, F.when(ok, F.struct(*[values[f].cast("string").alias(f) for f in FIELDS]))))
    return _case(loader, cut)


def text_field_exprs(registry: Registry, loader: Column) -> dict[str, Column]:
    """The six text fields and fields_ok as columns of their own."""
    fields = text_fields(registry, loader)
    return {**{name: fields[name] for name in FIELDS}, "fields_ok": fields.isNotNull()}


def parquet_field_exprs(registry: Registry, loader: Column, vals: Column) -> dict[str, Column]:
    """Six text fields and fields_ok for built-in Parquet loaders, bound by position."""
    per_loader = {}
    for spec in registry.of_type("parquet"):
        pos = spec.positions or (0, 1, 2, 3, 4, 5)
        n = int(spec.fixed_fields or len(pos))
        ok = F.size(vals) >= n
        exprs = {f_name: F.when(ok, F.get(vals, p)) for f_name, p in zip(FIELDS, pos)}
        exprs["fields_ok"] = ok
        per_loader[spec.name] = exprs
    return {
        f_name: _case(loader, [(n, e[f_name]) for n, e in per_loader.items()]) for f_name in (*FIELDS, "fields_ok")
    }

"""How many records of an object each loader would decode.

All loaders are tried on a line side by side, as columns, so the content is
read once and never copied, and each object shrinks to one row inside the
tasks that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import parse_action_id, parse_log_date
from logsieve.operators.loaders import fields_of, parquet_field_exprs, parse_line
from logsieve.operators.records import prepared_lines, registry_of, restrict
from logsieve.sources.store import LogStore


def _is_valid(fields: dict[str, Column]) -> Column:
    """Whether a record with these fields is well-formed; never null."""
    date, number = fields["date_text"], fields["action_id_text"]
    sound = (date.isNull() | parse_log_date(date).isNotNull()) & (number.isNull() | parse_action_id(number).isNotNull())
    return F.coalesce(fields["fields_ok"] & sound, F.lit(False))


def text_fit(store: LogStore, objects: DataFrame) -> DataFrame:
    """(object_id, loader, records, valid) of the given objects' lines under every built-in text loader."""
    specs = [s for s in registry_of(store).of_type("text") if s.is_json or s.is_delimited]
    objects = objects.select("object_id")
    lines = restrict(prepared_lines(store, objects), objects, None)
    parsed = lines.select("object_id", "line_no", *[parse_line(s, F.col("line")).alias(f"_{i}") for i, s in enumerate(specs)])
    valid = parsed.select("object_id", "line_no", *[_is_valid(fields_of(s, F.col(f"_{i}"))).alias(f"_{i}") for i, s in enumerate(specs)])
    results = []
    for i, spec in enumerate(specs):
        first = F.min_by(F.col(f"_{i}").cast("int"), "line_no") if spec.has_header else F.lit(0)  # a header is no record
        records = F.count(F.lit(1)) - int(spec.has_header)
        results.append(F.struct(F.lit(spec.name).alias("loader"), records.alias("records"), (F.count_if(f"_{i}") - first).alias("valid")))
    return valid.groupBy("object_id").agg(F.array(*results).alias("results")).select("object_id", F.inline("results"))


def parquet_fit(store: LogStore, objects: DataFrame) -> DataFrame:
    """(object_id, loader, records, valid) of the given objects' Parquet records under every built-in Parquet loader."""
    registry = registry_of(store)
    objects = objects.select("object_id")
    rows = restrict(store.rows_of(objects), objects, None)
    results = []
    for spec in registry.of_type("parquet"):
        valid = _is_valid(parquet_field_exprs(registry, F.lit(spec.name), F.col("vals")))
        results.append(F.struct(F.lit(spec.name).alias("loader"), F.count(F.lit(1)).alias("records"), F.count_if(valid).alias("valid")))
    return rows.groupBy("object_id").agg(F.array(*results).alias("results")).select("object_id", F.inline("results"))

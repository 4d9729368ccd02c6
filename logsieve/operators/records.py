"""From selected objects to typed log records.

``decode_records`` is the heart of every read: it takes the objects to read
(object_id plus the loader that decodes each) and returns one row per record
with the loader's six text fields, the conformed typed columns and a
malformed flag with its reason.  Text objects and Parquet objects are each
decoded in one pass; positions are computed with the skew-safe block scheme
of :mod:`logsieve.operators.positions`.

Policies for malformed records:

* ``"keep"``     -- every record, flagged (what reports and quarantine need)
* ``"drop"``     -- only well-formed records (a UNION ALL of all formats)
* ``"truncate"`` -- per object, the records before its first malformed one
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import parse_action_id, parse_log_date, strip_one_cr, tag_of_meta
from logsieve.operators.loaders import (
    FIELDS,
    Registry,
    load_registry,
    parquet_field_exprs,
    text_fields,
    text_split_exprs,
)
from logsieve.operators.positions import BLOCK, FIRST, OFFSET, block_offsets, join_blocks, rank_in_blocks, with_block
from logsieve.sources.store import LogStore

LOG_COLUMNS = ("Date", "Time", "Action", "Role", "ActionID", "Description")

# Raw Parquet values are joined with this separator when a record is set aside.
RAW_VALUE_SEPARATOR = "\u0001"

# Objects selected for a read are used to pre-filter the lines with a
# broadcast semi-join only when there are at most this many of them;
# beyond it the decode join itself drops the other lines.
PREFILTER_MAX_OBJECTS = 1_000_000


def registry_of(store: LogStore) -> Registry:
    """The store's loader registry plus user loaders, read once per store handle."""
    return store.registry(load_registry)


def tagged_objects(store: LogStore) -> DataFrame:
    """object_id, bucket, key, etag, modified_at, size_bytes, loader (the tag, may be unknown)."""
    return store.objects.select(
        "object_id", "bucket", "key", "etag", "modified_at", "size_bytes", tag_of_meta("meta").alias("loader")
    ).filter(F.col("loader").isNotNull())


def known_objects(store: LogStore, registry: Registry | None = None) -> DataFrame:
    """Tagged objects whose tag names a registered loader."""
    registry = registry or registry_of(store)
    return tagged_objects(store).filter(F.col("loader").isin(registry.names))


def prepared_lines(store: LogStore, objects: DataFrame | None = None) -> DataFrame:
    """Text lines with one trailing CR removed and blank lines dropped."""
    lines = store.lines if objects is None else store.lines_of(objects)
    lines = lines.select("object_id", "line_no", strip_one_cr("line").alias("line"))
    return lines.filter(F.col("line") != "")


def is_small(objects: DataFrame) -> bool:
    """Whether a selection holds few enough objects to be sent to all tasks."""
    return objects.limit(PREFILTER_MAX_OBJECTS + 1).count() <= PREFILTER_MAX_OBJECTS


def restrict(df: DataFrame, objects: DataFrame, bounded: bool | None) -> DataFrame:
    """Drop rows of unselected objects early when the selection is provably small.

    The selection is broadcast only after counting shows it holds at most
    PREFILTER_MAX_OBJECTS ids (8 bytes each); beyond that the decode join on
    (object, block) drops the other rows instead, with no broadcast.
    """
    if bounded is None:
        bounded = is_small(objects)
    if bounded:
        return df.join(F.broadcast(objects.select("object_id")), "object_id", "left_semi")
    return df


def positioned_lines(store: LogStore, objects: DataFrame, registry: Registry, bounded: bool | None = None):
    """Prepared lines of the given text objects with their record position.

    Returns (records, offsets): records carry object_id, loader, line_no,
    row_index (position among records, a header line removed), line and the
    block column; offsets is the small (object, block) table, reused by
    truncation so that it never reshuffles the records.

    A header is told by its line number and not by its rank, so Spark leaves
    the ranking out, with its sort, where nobody asks for row_index.
    """
    sel = objects.select("object_id", "loader")
    blocked = with_block(restrict(prepared_lines(store, sel), sel, bounded), "line_no")
    offsets = block_offsets(blocked, "object_id", "line_no").join(sel, "object_id")
    ranked = rank_in_blocks(join_blocks(blocked, offsets, "object_id"), "object_id", "line_no", "_pos")
    header = F.col("loader").isin(registry.header_loaders()) if registry.header_loaders() else F.lit(False)
    recs = ranked.filter(~(header & (F.col("line_no") == F.col(FIRST)))).withColumn(
        "row_index", F.col("_pos") - F.when(header, 1).otherwise(0)
    )
    return recs.drop("_pos", OFFSET, FIRST), offsets.select("object_id", BLOCK)


def lines_in_place(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Lines of a small selection of objects with what is known of their object, without moving them."""
    return lines.filter(F.col("line_no").isNotNull()).join(F.broadcast(objects), "object_id")


def unpositioned_lines(store: LogStore, objects: DataFrame, registry: Registry) -> DataFrame:
    """Prepared lines of a small selection of text objects with their loader, header lines removed.

    Only the first line number of objects with a header is looked up, so the
    lines are decoded where they are read.
    """
    sel = objects.select("object_id", "loader")
    header = F.col("loader").isin(registry.header_loaders())
    headed = sel.filter(header)
    first = restrict(prepared_lines(store, headed), headed, True).groupBy("object_id").agg(F.min("line_no").alias(FIRST))
    lines = lines_in_place(prepared_lines(store, sel), sel.join(first, "object_id", "left"))
    return lines.filter(~(header & (F.col("line_no") == F.col(FIRST)))).drop(FIRST)


def positioned_rows(store: LogStore, objects: DataFrame, bounded: bool | None = None):
    """Parquet rows of the given objects with their dense position ``seq``."""
    sel = objects.select("object_id", "loader")
    rows = store.rows_of(sel).select("object_id", "row_index", "vals")
    blocked = with_block(restrict(rows, sel, bounded), "row_index")
    offsets = block_offsets(blocked, "object_id", "row_index").join(sel, "object_id")
    ranked = rank_in_blocks(join_blocks(blocked, offsets, "object_id"), "object_id", "row_index", "seq")
    return ranked.drop(OFFSET, FIRST), offsets.select("object_id", BLOCK)


def conform(df: DataFrame, json_loaders: list[str] | None = None) -> DataFrame:
    """Name and type the six fields; flag malformed records and give the reason.

    A record is malformed when its fields could not be cut, its action id is
    not a 32-bit decimal, or its date is not a real yyyy-[m]m-[d]d date.  A
    malformed record keeps none of its values.

    The columns leave through a generator of one row, as Spark would rewrite a
    later filter on ``malformed`` into copies of the whole decode expression,
    which are slow and too large to be compiled.
    """
    parsed = df.select(
        "*",
        parse_log_date(F.col("date_text")).alias("_date"),
        parse_action_id(F.col("action_id_text")).alias("_aid"),
    )
    bad_fields = ~F.col("fields_ok")
    bad_id = F.col("action_id_text").isNotNull() & F.col("_aid").isNull()
    bad_date = F.col("date_text").isNotNull() & F.col("_date").isNull()
    is_json = F.col("loader").isin(json_loaders) if json_loaders else F.lit(False)
    reason = (
        F.when(bad_fields & is_json, F.lit("bad_json"))
        .when(bad_fields, F.lit("too_few_fields"))
        .when(bad_id, F.lit("bad_action_id"))
        .when(bad_date, F.lit("bad_date"))
    )
    flagged = parsed.withColumn("reason", reason).withColumn("malformed", F.col("reason").isNotNull())
    good = ~F.col("malformed")
    typed = F.struct(
        F.when(good, F.col("_date")).alias("Date"),
        F.when(good, F.col("time_text")).alias("Time"),
        F.when(good, F.col("action_text")).alias("Action"),
        F.when(good, F.col("role_text")).alias("Role"),
        F.when(good, F.col("_aid")).alias("ActionID"),
        F.when(good, F.col("description_text")).alias("Description"),
        "malformed",
        "reason",
    )
    return flagged.select(*df.columns, F.inline(F.array(typed)))


def _with_fields(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.select("*", *[e.alias(n) for n, e in exprs.items()])


RECORD_COLUMNS = (
    "object_id",
    "loader",
    "row_index",
    "seq",
    BLOCK,
    "raw",
    *FIELDS,
    "fields_ok",
)


RECORD_OUTPUT = (*RECORD_COLUMNS, *LOG_COLUMNS, "malformed", "reason")

# What is left of a record that is read without its position.
VALUE_OUTPUT = ("object_id", "loader", *LOG_COLUMNS)


def decode_lines(lines: DataFrame, registry: Registry) -> DataFrame:
    """Typed records of prepared lines that carry their loader; lines of other than built-in text loaders are dropped."""
    lines = lines.filter(F.col("loader").isin(builtin_text_loaders(registry))).withColumn("raw", F.col("line"))
    split = _with_fields(lines, text_split_exprs(registry, F.col("loader"), F.col("line")))
    fields = split.withColumn("_fields", text_fields(registry, F.col("loader")))
    fields = fields.select(*lines.columns, "_fields.*", F.col("_fields").isNotNull().alias("fields_ok"))
    return conform(fields, registry.json_loaders())


def builtin_text_loaders(registry: Registry) -> list[str]:
    return [s.name for s in registry.of_type("text") if s.is_json or s.is_delimited]


def _text_records(store, objects, registry, bounded):
    objects = objects.filter(F.col("loader").isin(builtin_text_loaders(registry)))
    lines, offsets = positioned_lines(store, objects, registry, bounded)
    return decode_lines(lines, registry).withColumn("seq", F.col("row_index")).select(*RECORD_OUTPUT), offsets


def _parquet_records(store, objects, registry, bounded):
    builtin = [s.name for s in registry.of_type("parquet")]
    rows, offsets = positioned_rows(store, objects.filter(F.col("loader").isin(builtin)), bounded)
    return _decode_rows(rows, registry).select(*RECORD_OUTPUT), offsets


def _decode_rows(rows, registry):
    raw = F.array_join(F.transform("vals", lambda x: F.coalesce(x, F.lit(""))), RAW_VALUE_SEPARATOR)
    fields = _with_fields(rows.withColumn("raw", raw), parquet_field_exprs(registry, F.col("loader"), F.col("vals")))
    return conform(fields, registry.json_loaders())


def _user_records(store, objects, registry, bounded):
    """Records of objects tagged with a user-registered loader, decoded by its transform."""
    parts = []
    for name, (read_type, transform) in sorted(registry.transforms.items()):
        objs = objects.filter(F.col("loader") == name)
        if read_type == "text":
            recs, offsets = positioned_lines(store, objs, registry, bounded)
            base = recs.select("object_id", "loader", "row_index", F.col("row_index").alias("seq"), BLOCK, "line")
            decoded = transform(base).withColumn("raw", F.col("line"))
        else:
            recs, offsets = positioned_rows(store, objs, bounded)
            names = store.footers.select("object_id", "column_names")
            base = recs.join(names, "object_id", "left").select(
                "object_id", "loader", "row_index", "seq", BLOCK, "vals", "column_names"
            )
            raw = F.array_join(F.transform("vals", lambda x: F.coalesce(x, F.lit(""))), RAW_VALUE_SEPARATOR)
            decoded = transform(base).withColumn("raw", raw)
        parts.append((decoded.select(*RECORD_COLUMNS), offsets))
    return parts


def truncate_records(recs: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep each object's records before its first malformed one.

    The first bad position is aggregated per object (map-side combined),
    spread onto the small (object, block) table and joined back on
    (object, block): the records are already partitioned that way by the
    decode join, so only the small side moves.
    """
    first_bad = recs.filter(F.col("malformed")).groupBy("object_id").agg(F.min("seq").alias("_first_bad"))
    per_block = offsets.join(first_bad, "object_id")
    joined = join_blocks(recs, per_block, "object_id", "left")
    return joined.filter(F.col("_first_bad").isNull() | (F.col("seq") < F.col("_first_bad"))).drop("_first_bad")


def decode_records(
    store: LogStore,
    objects: DataFrame,
    registry: Registry | None = None,
    policy: str = "keep",
    bounded: bool | None = None,
) -> DataFrame:
    """Decode the records of ``objects`` (object_id, loader) with their loaders.

    Objects whose loader is not registered are ignored here; callers decide
    whether that is an error.  ``bounded`` says whether the selection is
    small enough to pre-filter the content with a broadcast (measured when
    left as None).
    """
    if policy not in ("keep", "drop", "truncate"):
        raise ValueError(f"unknown malformed-record policy {policy!r}")
    registry = registry or registry_of(store)
    objects = objects.select("object_id", "loader").filter(F.col("loader").isin(registry.names))
    if bounded is None:
        bounded = is_small(objects)
    branches = []
    if registry.of_type("text"):
        branches.append(_text_records(store, objects, registry, bounded))
    if registry.of_type("parquet"):
        branches.append(_parquet_records(store, objects, registry, bounded))
    for recs, offsets in _user_records(store, objects, registry, bounded):
        branches.append((conform(recs, registry.json_loaders()).select(*RECORD_OUTPUT), offsets))

    out = None
    for typed, offsets in branches:
        if policy == "drop":
            typed = typed.filter(~F.col("malformed"))
        elif policy == "truncate":
            typed = truncate_records(typed, offsets)
        out = typed if out is None else out.unionByName(typed)
    return out


def decode_values(store: LogStore, objects: DataFrame, registry: Registry | None = None) -> DataFrame:
    """Well-formed records of ``objects`` without their positions: object_id, loader and the six columns.

    The records are those of ``decode_records`` under the policy ``"drop"``.
    Those of built-in loaders are decoded where they are read, unless the
    selection is too large to be sent there.
    """
    registry = registry or registry_of(store)
    objects = objects.select("object_id", "loader").filter(F.col("loader").isin(registry.names))
    if not is_small(objects):
        return decode_records(store, objects, registry, "drop", bounded=False).select(*VALUE_OUTPUT)
    branches = []
    if registry.of_type("text"):
        text = objects.filter(F.col("loader").isin(builtin_text_loaders(registry)))
        branches.append(decode_lines(unpositioned_lines(store, text, registry), registry))
    if registry.of_type("parquet"):
        parquet = objects.filter(F.col("loader").isin([s.name for s in registry.of_type("parquet")]))
        rows = store.rows_of(parquet).filter(F.col("row_index").isNotNull()).select("object_id", "vals")
        branches.append(_decode_rows(rows.join(F.broadcast(parquet), "object_id"), registry))
    branches += [conform(recs, registry.json_loaders()) for recs, _ in _user_records(store, objects, registry, True)]
    valid = [records.filter(~F.col("malformed")).select(*VALUE_OUTPUT) for records in branches]
    return reduce(DataFrame.unionByName, valid)


def log_rows(records: DataFrame) -> DataFrame:
    """The public six-column log rows of decoded records, with object and position."""
    return records.select("object_id", "row_index", *LOG_COLUMNS)

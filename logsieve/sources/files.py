"""Log objects as real Parquet files.

``write_parquet_log`` rewrites a decoded log as Parquet log objects of six
string columns, in parallel (one file per task, never funnelled through one
writer), tags every written object with the ``parquet_log`` loader in a
manifest, and ``read_parquet_log_files`` reads such objects back the way the
``parquet_log`` loader reads any Parquet log: the first six columns by
position, never by name.  Files of different physical schemas are scanned
as separate groups, so names or types that differ between files never turn
into silent nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.operators.loaders import LoaderSpec, Registry, parquet_field_exprs
from logsieve.operators.records import LOG_COLUMNS, conform

PARQUET_LOG = "parquet_log"


def as_log_strings(df: DataFrame) -> DataFrame:
    """The six log columns as strings: Date as yyyy-mm-dd, ActionID as decimal, nulls kept."""
    return df.select(
        F.date_format("Date", "yyyy-MM-dd").alias("Date"),
        F.col("Time").cast("string").alias("Time"),
        F.col("Action").cast("string").alias("Action"),
        F.col("Role").cast("string").alias("Role"),
        F.col("ActionID").cast("string").alias("ActionID"),
        F.col("Description").cast("string").alias("Description"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """path and size of every data file under a folder, without reading content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(folder)
        .select("path", F.col("length").alias("size_bytes"))
    )


def write_parquet_log(df: DataFrame, folder: str, bucket: str = "rewritten") -> DataFrame:
    """Write the log under ``folder``/objects, replacing it, and tag every file.

    Returns the manifest (bucket, key, path, size_bytes, loader), also written
    to ``folder``/manifest.  Keys are the file paths relative to the objects
    folder.
    """
    spark = df.sparkSession
    objects = f"{folder.rstrip('/')}/objects"
    as_log_strings(df).write.mode("overwrite").parquet(objects)
    files = list_files(spark, objects)
    root = files.select(F.min("path")).first()[0]
    prefix = root[: root.index("/objects/") + len("/objects/")] if root else ""
    manifest = files.select(
        F.lit(bucket).alias("bucket"),
        F.col("path").substr(F.lit(len(prefix) + 1), F.length("path")).alias("key"),
        "path",
        "size_bytes",
        F.lit(PARQUET_LOG).alias("loader"),
    )
    manifest.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/manifest")
    return spark.read.parquet(f"{folder.rstrip('/')}/manifest")


def _footer_schemas(files: DataFrame) -> DataFrame:
    """path and physical schema text of each Parquet file, read from its footer on executors."""

    def read_footers(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        for batch in batches:
            schemas = []
            for path in batch["path"]:
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as fh:
                    schema = pq.read_schema(fh)
                schemas.append(",".join(f"{f.name}:{f.type}" for f in schema))
            yield pd.DataFrame({"path": batch["path"], "schema": schemas})

    return files.select("path").mapInPandas(read_footers, "path string, schema string")


def read_parquet_log_files(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Decode Parquet log files tagged parquet_log, six columns bound by position.

    The manifest is a list of files (one row each, never their content).
    Files are grouped by physical schema, read from each file's footer; each
    group is one native, vectorised Parquet scan.
    """
    tagged = manifest.filter(F.col("loader") == PARQUET_LOG).select("path")
    per_schema = _footer_schemas(tagged).groupBy("schema").agg(F.collect_list("path").alias("paths"))
    spec = LoaderSpec(name=PARQUET_LOG, read_type="parquet", fixed_fields=6, positions=(0, 1, 2, 3, 4, 5))
    registry = Registry({PARQUET_LOG: spec})
    out = None
    for group in per_schema.collect():
        raw = spark.read.parquet(*group["paths"])
        cols = raw.columns[:6]
        vals = F.array(*[F.col(f"`{c}`").cast("string") for c in cols])
        recs = raw.select(F.lit(PARQUET_LOG).alias("loader"), vals.alias("vals"))
        fields = parquet_field_exprs(registry, F.col("loader"), F.col("vals"))
        decoded = conform(recs.select("*", *[e.alias(n) for n, e in fields.items()]), []).select(*LOG_COLUMNS)
        out = decoded if out is None else out.unionByName(decoded)
    if out is None:
        schema = "Date date, Time string, Action string, Role string, ActionID int, Description string"
        return spark.createDataFrame([], schema)
    return out

"""Records of objects that reads skip or refuse, because their tag is missing or unknown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.catalog import catalog
from logsieve.operators.fit import parquet_fit, text_fit
from logsieve.operators.records import decode_records
from logsieve.plans.ingest import UNION_COLUMNS
from logsieve.sources.store import LogStore


def unread_objects(store: LogStore) -> DataFrame:
    """Objects that no loader is named for, each content once, without copies of objects that are read."""
    objects = catalog(store).select("object_id", "bucket", "key", "etag", "tag", "known")
    unread = objects.filter(F.col("tag").isNull() | ~F.col("known"))
    new = unread.join(objects.filter("known").select("etag"), "etag", "left_anti")
    return new.groupBy("etag").agg(F.min_by(F.struct("object_id", "bucket", "key", "tag"), "object_id").alias("_o")).select("_o.*")


def recover_unread_logs(store: LogStore, folder: str) -> DataFrame:
    """Valid records of unread objects, each decoded by the loader that finds most of them in it.

    They become the part ``run_from=recovered`` of the log table
    ``folder``/log, which a rerun replaces as a whole.  Objects in which no
    loader finds a record are listed in ``folder``/unfit_objects.  No tag is
    changed.
    """
    objects = unread_objects(store).checkpoint()
    fits = text_fit(store, objects).unionByName(parquet_fit(store, objects)).filter("valid > 0")
    best = F.min_by("loader", F.struct(-F.col("valid"), "loader"))
    chosen = fits.groupBy("object_id").agg(best.alias("loader")).checkpoint()
    objects.join(chosen, "object_id", "left_anti").write.mode("overwrite").parquet(f"{folder}/unfit_objects")
    part = f"{folder}/log/run_from=recovered"
    decode_records(store, chosen, policy="drop").select(*UNION_COLUMNS).write.mode("overwrite").parquet(part)
    return store.spark.read.parquet(part)

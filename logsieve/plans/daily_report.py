"""The daily role and action report as a stored table that new objects bring up to date.

Under its folder each refresh writes one numbered version: the whole report,
with the counts before and after, and then a line in ``commits`` with the
mark up to which objects are counted.  A version without that line doesn't
count and is replaced by the next run, so a run that failed counts nothing
twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.columns import action_upper
from logsieve.operators.records import decode_records, known_objects, registry_of
from logsieve.sources.store import LogStore

GROUP = ("Date", "Role", "Action")


def _counts(store: LogStore, after: datetime | None, until: datetime | None) -> DataFrame:
    """Actions per day, role and action in the objects modified after one mark and until another."""
    registry = registry_of(store)
    objects = known_objects(store, registry)
    if after is not None:
        objects = objects.filter(F.col("modified_at") > F.lit(after))
    objects = objects.filter(F.col("modified_at") <= F.lit(until))
    log = decode_records(store, objects, registry, policy="truncate")
    return log.groupBy("Date", "Role", action_upper("Action").alias("Action")).agg(F.count(F.lit(1)).alias("added"))


def last_commit(store: LogStore, folder: str) -> tuple[int, datetime] | None:
    """Number and mark of the latest version of the report; None before the first."""
    try:
        commits = store.spark.read.parquet(f"{folder}/commits")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    last = commits.agg(F.max(F.struct("version", "mark")).alias("last")).first()["last"]
    return None if last is None else (last["version"], last["mark"])


def report(store: LogStore, folder: str) -> DataFrame:
    """The report as it stands: Date, Role, Action, actions, and before (its count in the version before)."""
    version, _ = last_commit(store, folder)
    return store.spark.read.parquet(f"{folder}/version={version}")


def _publish(store: LogStore, folder: str, version: int, mark: datetime, rows: DataFrame) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/version={version}")
    _commit(store, folder, version, mark)


def _commit(store: LogStore, folder: str, version: int, mark: datetime) -> None:
    commit = store.spark.createDataFrame([(version, mark)], "version int, mark timestamp_ntz")
    commit.coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def refresh_daily_report(store: LogStore, folder: str, first_mark: datetime) -> DataFrame:
    """Count the objects that are new since the last refresh, and return the groups that changed.

    Without a stored report one is made first, from the objects modified until
    ``first_mark``.  Only new objects are decoded.  Columns: Date, Role,
    Action (upper case), old_actions and new_actions; nulls form groups of
    their own.  Objects are taken as they were when they were counted: one
    that is replaced later must come under a new key.
    """
    last = last_commit(store, folder)
    if last is None:
        rows = _counts(store, None, first_mark).select(*GROUP, F.col("added").alias("actions"), F.lit(0).cast("long").alias("before"))
        _publish(store, folder, 0, first_mark, rows)
        last = (0, first_mark)
    version, mark = last
    newest = store.objects.agg(F.max("modified_at")).first()[0]
    if newest is None or newest <= mark:
        return report(store, folder).limit(0).select(*GROUP, F.col("before").alias("old_actions"), F.col("actions").alias("new_actions"))
    old = report(store, folder).select(*GROUP, F.col("actions").alias("before"), F.lit(0).alias("added"))
    new = _counts(store, mark, newest).select(*GROUP, F.lit(0).alias("before"), "added")
    rows = old.unionByName(new).groupBy(*GROUP).agg(F.sum("before").alias("before"), F.sum("added").alias("added"))
    _publish(store, folder, version + 1, newest, rows.select(*GROUP, (F.col("before") + F.col("added")).alias("actions"), "before"))
    changed = report(store, folder).filter("actions <> before")
    return changed.select(*GROUP, F.col("before").alias("old_actions"), F.col("actions").alias("new_actions"))

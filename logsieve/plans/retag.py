"""What bulk tagging would change, before it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.operators.catalog import tag_drift
from logsieve.operators.fit import parquet_fit, text_fit
from logsieve.sources.store import LogStore


def retag_dry_run(store: LogStore) -> DataFrame:
    """Objects whose loader would change, with their valid records under the old and the new one.

    A loader that is missing or unknown gives no records.  ``effect`` is
    loses, gains or same.  Nothing is tagged.
    """
    changed = tag_drift(store).join(store.objects.select("object_id", "bucket"), "object_id").checkpoint()
    valid = text_fit(store, changed).unionByName(parquet_fit(store, changed)).select("object_id", "loader", "valid").checkpoint()
    out = changed.select("object_id", "bucket", "key", "stored_tag", "rule_loader")
    for tag, name in (("stored_tag", "current_records"), ("rule_loader", "new_records")):
        counts = valid.withColumnsRenamed({"loader": tag, "valid": name})
        out = out.join(counts, ["object_id", tag], "left").withColumn(name, F.coalesce(name, F.lit(0)))
    effect = F.when(F.col("new_records") < F.col("current_records"), "loses").when(F.col("new_records") > F.col("current_records"), "gains")
    columns = ("object_id", "bucket", "key", "stored_tag", "rule_loader", "current_records", "new_records")
    return out.select(*columns, F.coalesce(effect, F.lit("same")).alias("effect"))

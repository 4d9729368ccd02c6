"""Labelled texts to learn from, and the numbers that decide who may be learnt from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts that a classifier is fitted on at most; chosen by a hash of
# the key, so the sample does not follow the order of the rows.
SAMPLE_ROWS = 12_000


def fold_of(key: str, folds: int) -> F.Column:
    """Remainder of the CRC-32 of the key as text, to set rows aside for evaluation."""
    return F.crc32(F.col(key).cast("string")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, usable: F.Column, key: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS
) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents whose label row is ``usable``.

    Rows with a null key or label are left out.  The chosen labels are few by
    their bound and are broadcast, so the texts are not shuffled.
    """
    chosen = labels.filter(usable & F.col(key).isNotNull() & F.col(label).isNotNull())
    chosen = chosen.select(key, F.col(label).cast("int").alias("label")).dropDuplicates([key])
    chosen = chosen.orderBy(F.xxhash64(key), key).limit(rows)
    return docs.select(key, text).join(F.broadcast(chosen), key).select(F.coalesce(text, F.lit("")).alias("text"), "label")

"""From raw documents to training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns it was given; the last returns the packed pieces.  ``run`` writes
what each stage returns as Parquet under the shared checkpoint folder and hands
it, read again, to the next, so a lost executor never costs more than one
stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.labelled import labelled_sample
from logsieve.llm.language import UNKNOWN, identify_languages, learn_languages
from logsieve.llm.line_spread import remove_widespread_lines
from logsieve.llm.near_texts import keep_one_of_each_group
from logsieve.llm.packing import pack_texts
from logsieve.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS
from logsieve.llm.toxicity import learn_lexicon, score_toxicity
from logsieve.sources.workspace import checkpoint_root


# Natural logarithm of how much likelier than its languages chance must make a text before it is rejected.
# A few short words or names can't reach it.
LEAST_EVIDENCE = -20.0


def _whole_rows(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, whose columns then can't clash with those of an operator."""
    return docs.select("text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents with a toxicity of one half or more, learnt from the labels in the folder."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    lexicon = learn_lexicon(labelled_sample(docs, labels, "toxic", F.lit(True)))
    return score_toxicity(_whole_rows(docs), lexicon, ["row"]).filter("score < 0.5").select("row.*")


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents without a letter, and those that no mixture of the corpus's languages explains."""
    told = identify_languages(_whole_rows(docs), learn_languages(docs), ["row"])
    return told.filter((F.col("lang_pred") != UNKNOWN) & (F.col("evidence") >= LEAST_EVIDENCE)).select("row.*")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many sources carry; n_chars follows the text."""
    cleaned = remove_widespread_lines(docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near copies of each other, keep the one with the smallest id."""
    return keep_one_of_each_group(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return pack_texts(docs, ranks, END_OF_DOCUMENT, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs

"""The operators of this package, applied to the tables of a folder with production parameters.

Every function takes the session and the folder that holds ``documents``,
``labels`` and ``embeddings`` as Parquet, works on whole tables and whole
texts, and returns a DataFrame.  The tokenizer files are taken from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.byte_pairs import encode_and_decode
from logsieve.llm.labelled import fold_of, labelled_sample
from logsieve.llm.language import identify_languages, learn_languages
from logsieve.llm.licences import scan_licences
from logsieve.llm.line_spread import remove_widespread_lines
from logsieve.llm.near_texts import near_duplicate_groups
from logsieve.llm.near_vectors import near_duplicate_vectors
from logsieve.llm.neighbours import nearest_neighbours
from logsieve.llm.packing import pack_texts
from logsieve.llm.quality import learn_quality, score_quality
from logsieve.llm.toxicity import learn_lexicon, score_toxicity
from logsieve.llm.winnowing import edited_fingerprints

END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer_file(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_texts(_documents(spark, folder), _tokenizer_file("byte_bpe_50k.tiktoken"), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    columns = ("doc_tokens", "sequence_id", "offset")
    return pieces.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), *columns)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and hash of every document's token ids, and the hash of the bytes they decode to."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return encode_and_decode(docs, _tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles are alike by 0.8 or more."""
    return near_duplicate_groups(_documents(spark, folder), words=2)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents, and how they hold up when a third of the text is replaced."""
    return edited_fingerprints(_documents(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    fold = fold_of("doc_id", 5)
    scores = score_toxicity(docs, learn_lexicon(labelled_sample(docs, labels, "toxic", fold != 0)))
    return _judged(scores, fold == 0, 0.5)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out."""
    docs, fold = _documents(spark, folder), fold_of("doc_id", 4)
    model = learn_languages(docs.filter(F.col("doc_id").isNotNull() & (fold != 2)))
    return identify_languages(docs, model).select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score", "languages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    fold = fold_of("doc_id", 5)
    scores = score_quality(docs, learn_quality(labelled_sample(docs, labels, "quality", fold != 0)))
    return _judged(scores, fold == 0, 0.3)


def _judged(scores: DataFrame, held_out: F.Column, least: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document."""
    return scan_licences(_documents(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 0.95)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(rows, rows.filter("vec_id % 20 = 0"), 20)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that stand on ten sources or more."""
    return remove_widespread_lines(_documents(spark, folder)).select("doc_id", "removed_lines", "text")

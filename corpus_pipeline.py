"""Turn a table of documents into token files for training.

``run(spark, folder)`` reads the tables ``documents``, ``labels`` and
``benchmark`` of the folder and applies the stages in order: toxic documents
go, one document of each group of near-duplicates stays, documents with
benchmark passages go, sources are mixed to their target weights, and the mix
is encoded into token files.  Each stage's result is written to the session's
shared folder before the next one reads it, so a lost executor never repeats
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavereg.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from wavereg.llm.common import load, stored
from wavereg.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return toxicity.without_toxic(docs, load(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark(docs, load(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.take_mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The table of the files: each document's file, place, length and checksum."""
    table = token_files.write_tokens(docs, work_dir(spark, "tokens"), token_files.default_tokenizer())
    return token_files.read_tokens(table)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one near-duplicate", drop_near_duplicates),
    ("drop benchmark copies", drop_benchmark_copies),
    ("mix sources", mix),
    ("write token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = load(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

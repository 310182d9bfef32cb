"""Prepare a corpus for training: from the table of documents to token ids, in five stages.

Documents in no known language go; of each group of near duplicates one stays; documents that
hold benchmark items go; secrets are masked; what is left is encoded.  Each stage reads what the
stage before it wrote, so a lost machine or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.decontamination import remove_leaks
from riskframe.llm.documents import read
from riskframe.llm.languages import fit_languages, keep_languages
from riskframe.llm.near_duplicates import drop_near_duplicates
from riskframe.llm.pieces import encode_documents
from riskframe.llm.secrets import redact
from riskframe.llm.stages import Stages


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told, learned from those that are labelled."""
    return keep_languages(docs, fit_languages(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return remove_leaks(docs, read(spark, tables, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with credentials masked."""
    return redact(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("known language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``tables``; returns doc_id and ids."""
    docs, written = read(spark, tables, "documents"), Stages(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = written.write(f"stage-{number}", stage(spark, docs, tables))
        written.remove(f"stage-{number - 1}")
    return docs

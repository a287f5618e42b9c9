"""Training corpus from raw documents: five stages, each stored before the next begins.

``run`` applies the stages to the ``documents`` table of a folder: quality
rules, language, near duplicates, benchmark overlaps and token ids. Each stage
takes (spark, docs, folder) and works on all documents the stage before kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clinstar.llm import decontamination, language_id, line_quality, simhash_dedup
from clinstar.llm.byte_bpe import encode_documents
from clinstar.llm.queries import token_digests
from clinstar.llm.storage import read_table, staged


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with enough words that neither repeat themselves nor consist of boilerplate, without boilerplate lines."""
    return line_quality.keep_good_documents(docs)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach."""
    return language_id.keep_known_language(docs, language_id.fit_languages(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids' count and digests of every document, decoded again as proof."""
    return token_digests(encode_documents(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", good_quality),
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace("_", "-"))
    return docs

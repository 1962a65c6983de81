"""Prepare the documents of a folder for training: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stages before
it kept.  ``run`` writes every stage's result to the shared work folder and
reads it again for the next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import decontamination, jobs, near_duplicates, packing, quality, toxicity
from eventflow.llm.common import stored
from eventflow.sources.tables import read_table


def _where(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for which ``condition`` holds on the columns that ``operator`` adds.

    Columns other than doc_id and text get neutral names meanwhile, so none clashes with those of the operator.
    """
    own = [c if c in ("doc_id", "text") else f"own column {i}" for i, c in enumerate(docs.columns)]
    return operator(docs.toDF(*own)).where(condition).select(*[f"`{c}`" for c in own]).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't call toxic.

    Null and empty texts have no toxic passage and score lowest; repeated rows are judged alike.
    """
    model = jobs.toxicity_model(spark, tables_dir)
    return _where(docs, lambda d: toxicity.score_toxicity(d, model), f"toxicity < {jobs.TOXIC}")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept.

    Null and empty texts are judged by their statistics, which are all 0; repeated rows are judged alike.
    """
    rules = jobs.quality_rules(spark, tables_dir)
    return _where(docs, lambda d: quality.score_quality(d, rules, keep_text=True), f"quality >= {jobs.GOOD}")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Repeated rows are copies, whatever their doc_id; texts without words, null ones included, all stay.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Null and empty texts hold none; an empty benchmark removes nothing.
    """
    items = jobs.benchmark_items(spark, tables_dir)
    return _where(docs, lambda d: decontamination.find_leaks(d, items), "size(leaks) = 0")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The remaining documents' places in training sequences.

    A null or empty text takes the one place of its end mark; repeated rows are packed one by one.
    """
    return packing.pack_documents(docs, jobs.tokenizer_source())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

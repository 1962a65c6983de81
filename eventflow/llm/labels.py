"""Labelled documents that a model may learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import held_out


#: Most labelled documents that a model is fitted on.
FIT_DOCUMENTS = 20_000


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int = FIT_DOCUMENTS) -> DataFrame:
    """doc_id, text and ``label`` of up to ``limit`` labelled documents outside the held-out quarter.

    The ids are chosen by a hash, so any size of input gives an even choice.
    Where a document has several labels, the largest counts.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
                    .groupBy("doc_id").agg(F.max(label).alias(label))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    # At most ``limit`` pairs of numbers, so the texts needn't be shuffled.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

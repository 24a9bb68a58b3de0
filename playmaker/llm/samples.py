"""Folds of documents and bounded samples of labelled ones, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds


def even_choice(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Of each label the rows with the smallest id hashes, up to a quota that keeps all within ``max_rows``.

    Labels with fewer rows leave their part of the bound to the others. With more labels than
    ``max_rows``, the most frequent ones have a row each.
    """
    sizes = labelled.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label").limit(max_rows).collect()
    quota, left = 0, max_rows
    for at, row in enumerate(reversed(sizes)):
        quota = max(quota, min(row["n"], left // (len(sizes) - at)))
        left -= min(row["n"], left // (len(sizes) - at))
    # Hashes are spread evenly, so a bound on them leaves somewhat more rows than the quota to be ranked.
    some = 2 * quota + 100
    bounds = [(r["label"], 2 ** 64 * min(some, r["n"]) // r["n"] - 2 ** 63 - 1) for r in sizes]
    kind = labelled.schema["label"].dataType.simpleString()
    bounded = labelled.join(F.broadcast(labelled.sparkSession.createDataFrame(bounds, f"label {kind}, bound bigint")), "label")
    place = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return (bounded.filter(F.xxhash64("doc_id") <= F.col("bound")).withColumn("place", place)
            .filter(F.col("place") <= quota).select("doc_id", "label"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn_from: Column,
                    max_rows: int, even: bool = False) -> DataFrame:
    """Texts with their label, for at most ``max_rows`` labelled documents.

    ``learn_from`` says which ids may be learned from. The rows are those of the smallest id
    hashes, so the choice doesn't depend on how the tables are laid out. Only their ids are
    broadcast, and ``max_rows`` bounds them. ``even``: draw them label by label, so that rare labels
    are there too. Columns: text, label.
    """
    labelled = labels.select("doc_id", F.col(label).alias("label")).filter(F.col("label").isNotNull() & learn_from)
    chosen = (even_choice(labelled, max_rows) if even
              else labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (documents.select("doc_id", "text").filter(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))

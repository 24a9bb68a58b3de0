"""From raw documents to token ids: drop toxic and poor documents, copies and benchmark leaks, then encode.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_folder)`` and works on what the
stage before it kept; all but the last return the columns of ``documents``. ``run`` applies them to the
``documents`` table and writes what each keeps to the shared folder before the next one reads it, so
a lost executor costs no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmaker.llm import decontamination, host_rules, queries, simhash, toxicity
from playmaker.operators.stage import materialize


def whole(docs: DataFrame):
    """A row as one struct, so that no result column clashes with the document's own."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxic passages are too many to be chance go."""
    model = queries.fit_toxicity(docs, queries.read(spark, root, "labels"))
    scored = docs.select(whole(docs).alias("doc"), toxicity.toxicity("text", model).alias("found"))
    return scored.filter("found.score < 0.5").select("doc.*")


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that fail the quality rules go, and all those of sources that fail as a whole."""
    return host_rules.apply_rules(docs, whole(docs), "source").filter("kept").select("key.*")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id stays, once."""
    found = simhash.near_duplicates(docs, shingle=3, max_bits=3, carry=whole(docs))
    return found.filter("doc_id <=> component_id").dropDuplicates(["group"]).select("carry.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    scanned = decontamination.leaks(docs, queries.read(spark, root, "benchmark"), whole(docs), window=10)
    return scanned.filter("found.n_hit = 0").select("carry.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of the text decoded from them."""
    return docs.select("doc_id", queries.tokens_with_ids("text").alias("tokens")).select("doc_id", "tokens.*")


STAGES = [("toxicity", drop_toxic), ("quality rules", drop_poor), ("near-duplicates", drop_copies),
          ("benchmark leaks", drop_leaks), ("token ids", encode)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    docs = queries.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

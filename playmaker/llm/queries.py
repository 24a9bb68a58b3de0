"""The operators applied to the ``documents`` table of a data folder.

Every function takes ``(spark, data_folder)`` and returns one row per document, from its whole text.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from playmaker.llm import (bpe, collocations, decontamination, host_rules, language, language_model, licences,
                           manifest, minhash, quality, sharding, simhash, toxicity)
from playmaker.llm.samples import fold, labelled_sample
from playmaker.sources.tables import table_path

#: Labelled documents that the classifiers are fitted on at most.
TOXICITY_ROWS, QUALITY_ROWS, LANGUAGE_ROWS = 20_000, 6_000, 4_000
DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                      StructField("decoded_sha256", StringType())])


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from four of five folds; the fifth is held out to measure accuracy."""
    return toxicity.fit(labelled_sample(documents, labels, "toxic", fold("doc_id", 5) != 0, TOXICITY_ROWS))


def codec(folder: str | None = None) -> bpe.BytePairCodec:
    """The codec of ``byte_bpe_50k.json`` in a folder of tokenizer files, by default $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return bpe.BytePairCodec(file.read())


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each text is, word by word, under a masked language model of the whole table."""
    texts = language_model.word_ids(read(spark, root, "documents"))
    counts = language_model.word_counts(texts)
    return language_model.pseudo_likelihood(texts, language_model.fit(texts, counts), counts)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each text, and how many toxic passages it has."""
    documents = read(spark, root, "documents")
    model = fit_toxicity(documents, read(spark, root, "labels"))
    scored = documents.select("doc_id", toxicity.toxicity("text", model).alias("found"))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.size("found.passages").alias("n_passages"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each text, and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, root, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each text from its lines, and how many of them are bad."""
    documents = read(spark, root, "documents")
    model = quality.fit(labelled_sample(documents, read(spark, root, "labels"), "quality", fold("doc_id", 5) != 0,
                                        QUALITY_ROWS))
    scored = documents.select("doc_id", quality.quality("text", model).alias("found"))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "found.score",
                         (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.n_lines",
                         "found.n_bad_lines")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents in 24 shards of equal row counts, with equal texts on the same shard where they fit."""
    raw = F.col("text").cast("binary")
    key = F.struct("doc_id", (F.coalesce(F.octet_length(raw), F.lit(0)) + 8).cast("long").alias("size"),
                   F.coalesce(F.crc32(raw), F.lit(0).cast("long")).alias("text_crc32"))
    documents = read(spark, root, "documents").select(key.alias("key"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("link"))
    return sharding.balanced_shards(documents, shards=24).select(
        "key.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_digests(ids: np.ndarray, decoded: str) -> tuple[int, str, str]:
    """How many tokens, and digests of the ids (little-endian, 32 bits each) and of the decoded text."""
    return (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
            hashlib.sha256(decoded.encode("utf-8")).hexdigest())


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of each text with digests of its token ids and of the text decoded from them."""
    tokens = bpe.round_trip("text", codec(), token_digests, DIGESTS)
    return read(spark, root, "documents").select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def tokens_with_ids(text: str) -> Column:
    """As ``token_round_trip``, together with the token ids themselves."""
    returns = StructType([StructField("ids", ArrayType(IntegerType())), *DIGESTS.fields])
    return bpe.round_trip(text, codec(), lambda ids, decoded: (ids.astype(np.int32), *token_digests(ids, decoded)), returns)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each text, learned from two of three folds of the labelled texts."""
    documents = read(spark, root, "documents")
    model = language.fit(labelled_sample(documents, documents, "lang", fold("doc_id", 3) != 1, LANGUAGE_ROWS, even=True))
    scored = documents.select("doc_id", language.language("text", model).alias("found"))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                         "found.score")


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Where each text names a licence, and which licences' notices it holds."""
    found = licences.licences("text", licences.LicenceScanner())
    starts = F.col("found.phrase_starts")
    return read(spark, root, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", "found.n_words", F.size(starts).cast("long").alias("n_base"), F.get(starts, F.lit(0)).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join("found.phrase_labels", ",").alias("base_labels"),
        F.array_join("found.labels", ",").alias("labels"), "found.score")


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of each text, and whether it is kept after a look at its whole source."""
    return host_rules.apply_rules(read(spark, root, "documents"), "doc_id", "source").select(
        F.col("key").alias("doc_id"), "counts.*", "base_failed", "kept", "host_rate")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each text lie in passages of benchmark items, and which items these are."""
    found = decontamination.leaks(read(spark, root, "documents"), read(spark, root, "benchmark"), F.col("doc_id"), window=10)
    return found.select(
        F.col("carry").alias("doc_id"), "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def shingle_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share most of their three-word shingles, grouped; the smallest id of a group is kept."""
    found = minhash.near_duplicates(read(spark, root, "documents"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together far more often than apart."""
    return collocations.collocations(read(spark, root, "documents"), min_count=100, max_words=5, top=2000)


def tampered(text: Column) -> Column:
    """A change that a manifest must notice: capitals A-Z turned into small letters."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def manifest_audit(spark: SparkSession, root: str, lift: int = manifest.LIFT) -> DataFrame:
    """Each document's place in the dataset's Merkle manifest, and whether it still verifies.

    The text of every third document, by the hash of its id, is changed first, so that the audit has something to find.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.when(fold("doc_id", 3) == 0, manifest.row_digest(*fields, tampered(F.col("text"))))
    rows = read(spark, root, "documents").select(
        "doc_id", "lang", manifest.row_digest(*fields, "text").alias("leaf"), changed.alias("changed"))
    top, proofs = manifest.manifest(rows, "lang", ["doc_id"], "leaf", F.struct("doc_id", "changed"), lift)
    now = F.coalesce("carry.changed", "digest")
    return (proofs.withColumn("folded_root", manifest.folded(now, "siblings", "turns"))
            .select("carry.doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(top).cast("string").alias("root"),
                    F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.lit(top)).alias("verified")))

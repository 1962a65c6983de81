"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import byte_pairs, decontamination, licenses, main_text, near_duplicates, packing, quality, sharding, top_k, toxicity, warc, whitening
from eventflow.llm.common import held_out
from eventflow.llm.labels import training_rows
from eventflow.sources.tables import read_table

#: A document is toxic from this score on, and good from that.
TOXIC, GOOD = 0.3, 0.7


def tokenizer_source(path: str | None = None) -> str:
    """The packing vocabulary's JSON; by default the file in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def merge_ranks(path: str | None = None) -> bytes:
    """A byte-pair vocabulary's rank file; by default the one for many languages in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as fh:
        return fh.read()


def token_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of byte-pair tokens, with digests of its ids and of the text decoded from them."""
    ranks = merge_ranks()
    encoded = byte_pairs.encode_texts(read_table(spark, tables_dir, "documents"), ranks)
    decoded = byte_pairs.decode_texts(encoded, ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_source())


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their distinct four-word shingles."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), width=4)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents of a folder."""
    rows = training_rows(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), "toxic")
    return toxicity.fit_toxicity(rows)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, the decision and its toxic passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "toxic_passages")


def quality_rules(spark: SparkSession, tables_dir: str) -> quality.QualityRules:
    """The quality rules learned from the labelled documents of a folder."""
    rows = training_rows(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), "quality")
    return quality.fit_quality(rows)


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality and the decision."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_rules(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= GOOD).cast("int").alias("predicted"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark's items; its texts are questions without separate answers."""
    return read_table(spark, tables_dir, "benchmark").select("item_id", F.col("text").alias("question"))


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its score, overlap and place."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, benchmark_items(spark, tables_dir))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return top_k.top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def whitening_job(spark: SparkSession, tables_dir: str, components: int = 32) -> DataFrame:
    """Every whole vector on each principal component, scaled to unit variance."""
    vectors = whitening.whole_vectors(read_table(spark, tables_dir, "embeddings"))
    model = whitening.fit_whitening(vectors)
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:components]]).cast("array<double>")
    rows = whitening.whiten(vectors, model, components)
    return (rows.select("vec_id", F.col("deviation").cast("bigint").alias("deviation"),
                        F.posexplode("whitened").alias("place", "whitened"))
                .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
                        "whitened", F.get(explained, F.col("place")).alias("explained"),
                        F.lit(model.identity_error).alias("identity_error")))


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    shards = sharding.shard_documents(read_table(spark, tables_dir, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def warc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All web pages written to WARC archives and read back through the index."""
    pages = read_table(spark, tables_dir, "pages")
    folder = warc.archive_folder(pages)
    return warc.read_records(warc.write_archives(pages, folder), folder, with_payload=False).drop("payload", "url")

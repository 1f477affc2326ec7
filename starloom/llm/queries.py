"""Corpus jobs: every operator applied to the whole tables of a corpus folder.

``docs_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import clusters, decontamination, languages, licenses, main_text, manifest, mixing, passages, quality, sharding, warc
from starloom.llm import near_duplicates as duplicates
from starloom.llm.storage import checkpointed
from starloom.session import checkpoint_root


def _table(spark: SparkSession, docs_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{docs_dir.rstrip('/')}/{name}.parquet")


def mix_sources(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Words that a mix by source weights 1, 2, 3 takes from each document, at most thrice each."""
    docs = _table(spark, docs_dir, "documents").select("doc_id", "text", "source")
    taken, sources = mixing.mix(docs, F.array("source"))
    return taken.join(F.broadcast(sources.withColumnRenamed("source", "s")), F.col("source").eqNullSafe(F.col("s"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def judge_quality(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Text counts and verdict of the quality rules learned from ``labels``, for each document."""
    docs = _table(spark, docs_dir, "documents").select("doc_id", "text")
    return quality.judge(docs, _table(spark, docs_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def shard_corpus(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Shard and place of each document after an external shuffle into 24 shards.

    ``grown_shard`` is the shard that it has once there are 25.
    """
    shards = 24
    docs = _table(spark, docs_dir, "documents").select("doc_id", "text")
    body = F.coalesce(F.col("text"), F.lit(""))
    return sharding.shuffle_into_shards(docs, shards).select(
        "doc_id",
        (F.octet_length(body) + 8).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def find_contamination(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, in any order, with the item."""
    return decontamination.contaminated(_table(spark, docs_dir, "documents"), _table(spark, docs_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, docs_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    kept = passages.without_repeats(_table(spark, docs_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Class of near duplicates of each document, with its links and copies."""
    return duplicates.near_duplicates(_table(spark, docs_dir, "documents"))


def identify_languages(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Language of each document, by profiles learned from three quarters of the labelled ones."""
    docs = _table(spark, docs_dir, "documents")
    known = languages.profiles(docs.where(~languages.held_out(F.col("doc_id"))))
    found = languages.identify(docs, known)
    return found.select("doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def scan_licenses(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.scan(_table(spark, docs_dir, "documents"))


def extract_main_text(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Main text of each web page."""
    pages = main_text.extract(_table(spark, docs_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def prove_documents(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Merkle manifest of the documents by language, held against a copy with some texts in lower case."""
    docs = _table(spark, docs_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = manifest.digest(*values, F.col("text"))
    # The copy is made up: where 3 divides the id's checksum, A-Z are lower-cased.
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    proven = manifest.prove(docs, leaf, F.when(changed, manifest.digest(*values, lower)).otherwise(leaf))
    return proven.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "lang")


def archive_pages(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Write the pages to compressed WARC archives and list the records read back from them."""
    folder = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    written = warc.write(_table(spark, docs_dir, "pages"), folder)
    return warc.read(written, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def cluster_embeddings(spark: SparkSession, docs_dir: str) -> DataFrame:
    """Cluster of each embedding after ten exact k-means rounds, with the clusters' inertia."""
    assigned, centroids = clusters.cluster(_table(spark, docs_dir, "embeddings"))
    assigned = checkpointed(assigned)
    spread = {r["cluster"]: r["spread"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    rows = [(c, spread.get(c, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in centroids.items()]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

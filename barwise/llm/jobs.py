"""The corpus operators applied to the corpus tables, each a job of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import byte_tokens, clusters, decontaminate, language, mixing, neighbours, repeats, simhash, token_files, toxicity, warc
from barwise.llm.tables import read_table
from barwise.session import work_path

#: Id that ends every document in token files.
END_OF_DOCUMENT = 2


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to ``part`` of ``parts`` reproducible shares of the corpus."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents and report each from the files: its place, length and checksum."""
    folder = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_json(), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mixing.taken_words(mixing.mix_sources(read_table(spark, tables_dir, "documents")))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = in_part(F.col("doc_id"), 5, 0)
    scores = toxicity.score_toxicity(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with up to a fifth of their words edited."""
    return decontaminate.benchmark_matches(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that name theirs."""
    docs, held_out = read_table(spark, tables_dir, "documents"), in_part(F.col("doc_id"), 4, 2)
    found = language.identify_languages(docs, language.fit_language_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def derive_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text records of every captured page."""
    return warc.derived_records(warc.responses(read_table(spark, tables_dir, "pages")))


def cluster_embeddings(spark: SparkSession, tables_dir: str, k: int = 40, rounds: int = 5) -> DataFrame:
    """Cluster, distance and inertia of every embedding of 64 finite components, in steps of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), clusters.integer_vectors(F.col("embedding"), 64, 256).alias("vector")).dropna(subset="vector")
    found, centroids = clusters.cluster_vectors(vectors, clusters.hashed_seeds(vectors, k, seed=2), rounds)
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, places string")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row for each cluster
    of_clusters = inertia.join(digests, "cluster").select(
        "cluster", "cluster_inertia", "inertia", F.sha2("places", 256).alias("centroid_sha256"))
    return found.join(F.broadcast(of_clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token ids of every document, and what they decode to, as digests."""
    docs = read_table(spark, tables_dir, "documents")
    tokenizer = byte_tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_tokens.decode(byte_tokens.encode(docs, tokenizer), tokenizer)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that repeat anywhere."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=400).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

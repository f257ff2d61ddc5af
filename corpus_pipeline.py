"""Training corpus from raw documents: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage
before it kept; all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import decontaminate, jobs, mixing, simhash, token_files, toxicity
from barwise.llm.tables import kept, read_table
from barwise.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents more likely toxic than not."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, edited or not."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and thin out documents, block by block, so that sources reach their target weights."""
    rows = mixing.numbered(docs)
    return mixing.mixed_documents(rows, mixing.mix_sources(rows)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token files and return each document's place in them."""
    folder = work_path(spark, "corpus-tokens")
    token_files.write_token_files(docs, folder, jobs.tokenizer_json(), jobs.END_OF_DOCUMENT)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each one's result written before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs

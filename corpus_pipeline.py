"""From raw documents to token files for language-model training.

Each stage takes the session, the documents that the stage before kept and the
data folder, and returns its result, which ``run`` writes and reads again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import benchmark_passages, mixing, near_duplicates, quality, token_files
from transitlake.llm.queries import TOKENIZER, good
from transitlake.llm.storage import stored


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model expects to be of the best grade."""
    grader = quality.fit_grader(documents, quality.grades(spark.read.parquet(f"{data_dir}/labels.parquet")))
    # The grader's columns may be named like the documents' own.
    own = [c for c in documents.columns if c not in ("doc_id", "text")]
    graded = quality.graded(documents.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *own).alias("own")), grader)
    return graded.where(good()).select(*[F.col("own")[c].alias(c) if c in own else c for c in documents.columns])


def keep_distinct(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicates(documents)
    return documents.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def drop_benchmark(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return benchmark_passages.without_benchmark(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the sources' weights ask for."""
    return mixing.mixed(documents)


def write_tokens(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in compressed segments."""
    return token_files.encoded_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token files' segments from all stages over the folder's documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents

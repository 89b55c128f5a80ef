"""The operations of this package over whole tables of a data folder.

Each function takes the session and the folder with the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm import benchmark_passages, licences, mixing, near_duplicates, personal, quality, repeated_lines, search, token_files, vector_links, whitening
from transitlake.llm.vectors import finite_vectors
from transitlake.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts by kind, a digest of the values' places, all places."""
    found = personal.personal_spans(_table(spark, data_dir, "documents"))
    place = lambda kind, s: F.concat_ws(":", kind, s["start"], s["end"])
    base = F.array_join(F.transform("spans", lambda s: place(s["kind"], s)), ",")
    words = F.transform("words", lambda s: place(F.lit("word"), s))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_join(F.concat(F.transform("spans", lambda s: place(s["kind"], s)), words), ",")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(base, 256).alias("base_sha256"), every.alias("spans"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written as compressed segments and read back: place, number and checksum by document."""
    path = new_run_dir(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.encoded_documents(_table(spark, data_dir, "documents"), tokenizer).write.parquet(path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licences.licence_spans(_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    words = F.col("places.word")
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"), joined(F.concat("places.label", "spans.label")).alias("labels"), score.alias("score"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has too."""
    return repeated_lines.without_repeated_lines(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold benchmark items."""
    return benchmark_passages.benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    mix = mixing.mixture(_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source", "times")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, and whether training should keep it."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    grader = quality.fit_grader(documents, quality.grades(_table(spark, data_dir, "labels")))
    return quality.graded(documents, grader).drop("text").withColumn("kept", good())


def good() -> Column:
    return F.col("top_chance") >= 0.5


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shingles of four words."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), length=4)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicates of each embedding: how many it has, and the group it belongs to."""
    return vector_links.vector_links(_table(spark, data_dir, "embeddings"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the eight leading components, in steps of 1/1024, with measures of the fit."""
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    rows = finite_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding")).select("vec_id", steps.cast("array<double>").alias("steps"))
    model = whitening.fit_whitening(rows, "steps", 8)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    squares = F.transform(F.arrays_zip(F.col("steps").cast("array<long>").alias("x"), sums.alias("s")), lambda d: (model.n * d["x"] - d["s"]) * (model.n * d["x"] - d["s"]))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances], F.lit(0.0))
    whitened = whitening.with_whitened(rows, "steps", model).withColumn("deviation", F.aggregate(squares, F.lit(0).cast("long"), lambda a, x: a + x))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(whitening.identity_error(rows, "steps", model)).alias("identity_error"),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents nearest to each benchmark item by their words."""
    return search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))

"""The whole corpus pipeline on odd documents with columns named like its own."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from transitlake.llm import mixing, token_files


def test_columns_and_rows_survive_every_stage(spark, odd, tmp_path, monkeypatch):
    given = spark.read.parquet(f"{odd}/documents.parquet")
    given = given.withColumns({"time": F.lit(7), "key": F.col("doc_id"), "taken": F.lit("t"), "score": F.lit(-1.5), "own": F.lit("o"), "source": F.when(F.col("doc_id") % 5 > 0, F.col("source"))})
    given.unionByName(given.where("doc_id < 20")).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        os.symlink(f"{odd}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    rows = {tuple(r) for r in given.collect()}
    seen, plain_stored = [], corpus_pipeline.stored

    def stored(df, name):
        seen.append(plain_stored(df, name))
        return seen[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", stored)
    out = corpus_pipeline.run(spark, str(tmp_path))
    for kept in seen[:-1]:
        assert kept.columns == given.columns
        assert {tuple(r) for r in kept.collect()} <= rows
    path = f"{tmp_path}/tokens"
    out.write.parquet(path)
    assert token_files.read_tokens(spark, path).count() == seen[-2].count() > 0


def test_nulls_are_no_values_of_other_columns(spark):
    rows = [(1, "a", None), (1, None, "a"), (1, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.mixture(documents).select("key").distinct().count() == 3
    assert {tuple(r) for r in mixing.mixed(documents).collect()} <= set(rows)

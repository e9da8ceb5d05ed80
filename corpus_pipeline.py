"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. `run`
writes each result as Parquet in the shared work folder and hands the reread
rows to the next stage. All stages but the last return the columns of
`documents`. Stages pass null texts and rows without a doc_id on as their
operators define.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.decontamination import leaked_items
from tidemark.llm.mixture import Mixture
from tidemark.llm.near_duplicates import duplicate_classes
from tidemark.llm.text_quality import quality_scores
from tidemark.llm.token_files import token_file_contents, write_token_files
from tidemark.session import new_run_folder
from tidemark.sources.tables import Tables


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` whose doc_id is not in `dropped`; rows without a doc_id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = quality_scores(docs, Tables(spark, tables_dir).table("labels"))
    return _without(docs, scores.where("predicted = 0"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates, that with the smallest doc_id."""
    kept = _without(docs, duplicate_classes(docs).where("doc_id <> class_id"))
    repeats = Window.partitionBy("doc_id").orderBy("text")
    numbered = kept.select(F.struct(*docs.columns).alias("doc"), F.row_number().over(repeats).alias("row"))
    return numbered.where("row = 1 or doc.doc_id is null").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, leaked_items(docs, Tables(spark, tables_dir).table("benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the shares that their sources' weights ask for; some come twice, some in part."""
    return Mixture(docs).mixed_documents()


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents, and what they hold per document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_contents(write_token_files(docs, tokenizer, new_run_folder(spark, "corpus")))


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`; returns the last stage's result."""
    docs = Tables(spark, tables_dir).table("documents")
    folder = new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

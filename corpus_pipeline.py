"""From raw documents to subword ids for language-model training.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept, and the folder that holds ``labels`` and ``benchmark``. ``run``
writes every step's result as Parquet under the shared folder and reads it
again, so a lost executor never costs more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.contamination import remove_contamination
from tiffin.llm.passages import remove_repeats
from tiffin.llm.shingles import keep_one_of_each
from tiffin.llm.subwords import encode_texts, read_model
from tiffin.llm.toxicity import TOXIC_FROM, score_toxicity, toxicity_model
from tiffin.session import new_run_folder


def _count_characters(documents: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    scored = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs, size=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of 20 or more words that an earlier document has held."""
    return _count_characters(remove_repeats(docs)).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove what documents share with benchmark items, and documents that are mostly that."""
    return _count_characters(remove_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))).select(docs.columns)


def encode_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of every remaining text, with the bytes each id stands for."""
    return encode_texts(docs, read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("subwords", encode_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

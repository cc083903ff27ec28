"""From raw documents to a training mix, in five stages.

1. Language identification rejects documents without any recognisable language.
2. Of each group of near duplicates, one document stays.
3. Documents that hold benchmark items go.
4. Personal data is replaced by surrogates.
5. Sources are mixed to their target weights.

Each stage is a function of ``(spark, docs, data_dir)``. ``run`` writes each
result to the shared checkpoint folder and hands it to the next stage, so a
lost executor costs no more than the stage at work. A stage's input is deleted
once its output is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import remove_scratch, scratch_path, table_path
from upliftkit.llm.decontaminate import without_leaks
from upliftkit.llm.language import UNKNOWN, identify, learn_languages
from upliftkit.llm.mixing import mixed_documents
from upliftkit.llm.simhash import keep_one_per_group
from upliftkit.llm.surrogates import surrogate_key, with_surrogates


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters of some language; the language labels at hand train the model."""
    if docs.where("text IS NOT NULL AND lang IS NOT NULL").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), identify(learn_languages(docs), F.col("text")).alias("found"))
    return found.where(F.col("found.lang") != UNKNOWN).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaced texts; ``n_chars`` follows where a text changed."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    changed = with_surrogates(rows, surrogate_key(spark))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return changed.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("source mix", to_target_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, before = spark.read.parquet(table_path(data_dir, "documents")), None
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_scratch(spark, before)
        before = path
    return docs

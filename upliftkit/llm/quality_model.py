"""Text quality by a sparse ensemble of rules learned from labelled documents.

Shallow trees are grown on statistics of the labelled texts. Each path from a
root to an inner node or leaf is a rule: a conjunction of thresholds such as
"many symbols and few distinct words". A logistic regression with an L1
penalty weighs the rules and drops most of them. What is left is compiled into
one SQL expression over the statistics, so scoring needs no model on the
executors and no Python.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root, table_path
from upliftkit.llm.words import sql_words

#: Labelled documents that a model learns from, about; they are drawn by a hash of their id.
LEARN_DOCS = 20_000

#: Statistics of a text by name, as SQL over ``text``, ``words`` and ``n`` (words, at least 1).
STATISTICS = {
    "log_words": "ln(1D + size(words))",
    "word_length": "length(array_join(words, '')) / n",
    "distinct_words": "size(array_distinct(words)) / n",
    "symbols": "(length(text) - length(regexp_replace(text, '[#*$%&|<>{}=~^]', ''))) / n",
    "exclamations": "(length(text) - length(replace(text, '!', ''))) / n",
    "capitals": "(length(text) - length(regexp_replace(text, r'\\p{Lu}', ''))) / greatest(length(text), 1)",
    "digits": "(length(text) - length(regexp_replace(text, '[0-9]', ''))) / greatest(length(text), 1)",
    "sentence_ends": "(length(text) - length(replace(text, '.', ''))) / n",
    "repeated_lines": "1D - size(array_distinct(split(text, '\\n'))) / size(split(text, '\\n'))",
}


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``stats`` of the text's statistics; a null text counts as empty."""
    fields = ", ".join(f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in STATISTICS.items())
    rows = docs.withColumn("_t", F.expr(f"named_struct('text', coalesce(CAST(`{text_col}` AS STRING), ''), 'words', {sql_words(f'`{text_col}`')})"))
    fields = re.sub(r"\bwords\b", "t.words", re.sub(r"(?<!')\btext\b", "t.text", fields))
    fields = re.sub(r"\bn\b(?!')", "greatest(size(t.words), 1)", fields.replace("'\\n'", "chr(10)"))
    return rows.withColumn("stats", F.expr(f"transform(array(_t), t -> struct({fields}))[0]")).drop("_t")


def tree_rules(description: str, names: list[str]) -> list[str]:
    """Every path of the trees in Spark's model ``description``, as SQL over ``stats``; each rule once."""
    rules, path = {}, []
    for line in description.splitlines():
        if re.match(r"\s*Tree \d+", line):
            path = []
        if found := re.match(r"( *)(If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, f"stats.{names[int(found[3])]} {found[4]} {float(found[5])!r}D"))
            rules[" AND ".join(sorted(p for _, p in path))] = None
    return list(rules)


def learn_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", trees: int = 20, depth: int = 3) -> str:
    """SQL for the probability of label 1, over the struct ``stats``.

    Learns from all rows of ``labelled`` that have a label; the caller bounds
    their number. Without any, every text scores 0.5. The sample is cut from its
    lineage, since the learners pass over it many times.
    """
    checkpoint_root(labelled.sparkSession)
    names = list(STATISTICS)
    rows = with_statistics(labelled.where(F.col(label_col).isNotNull()), text_col)
    rows = rows.select(F.col(label_col).cast("double").alias("label"), "stats")
    rows = rows.withColumn("features", array_to_vector(F.array(*[f"stats.{n}" for n in names]))).repartition(4).checkpoint()
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return "0.5D"
    if len(sizes) == 1:
        return f"{min(1.0, max(0.0, next(iter(sizes))))!r}D"
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, minInstancesPerNode=5)
    rules = tree_rules(forest.fit(rows).toDebugString, names)
    if not rules:
        return f"{sizes.get(1.0, 0) / sum(sizes.values())!r}D"
    ruled = rows.select("label", array_to_vector(F.expr(f"array({', '.join(f'IF({r}, 1D, 0D)' for r in rules)})")).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=0.002, maxIter=30, standardization=False)
    model = lasso.fit(ruled.checkpoint())
    terms = [f"IF({r}, {float(w)!r}D, 0D)" for r, w in zip(rules, model.coefficients) if w]
    return f"1D / (1D + exp(-({' + '.join([f'{float(model.intercept)!r}D', *terms])})))"


def score_quality(docs: DataFrame, score: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality; empty and null texts are scored like any other.

    All columns stay, whatever their names; a table that has a ``score`` already is refused.
    """
    if "score" in docs.columns:
        raise ValueError("The table has a column score already.")
    rows = with_statistics(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    return rows.select("row.*", F.expr(score).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out of the training."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    fold = "pmod(crc32(CAST(doc_id AS STRING)), 4)"
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(f"{fold} <> 2 AND quality IS NOT NULL")
    share = LEARN_DOCS / max(labels.count(), 1)
    drawn = labels.where(f"pmod(xxhash64(doc_id), 1000000) < {share} * 1000000").select("doc_id", "quality")
    # About LEARN_DOCS rows of two numbers.
    score = learn_quality(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    scored = score_quality(docs.select("doc_id", "text"), score)
    return scored.selectExpr("doc_id", f"{fold} = 2 AS held_out", "score", "IF(score >= 0.7, 1, 0) AS predicted")

"""Quality rules for web text: counts on each text, and lines that a host repeats on its documents.

Menus, footers and notices stand on many documents of one host. Lines are
normalised and hashed, and the distinct documents of the host that hold each
are counted. A line above the limits is boilerplate and is removed. A document
that loses most of its words with such lines is depleted and is rejected.

Copies of one text count once, so a text that was delivered many times does
not make its own lines boilerplate. Everything is a DataFrame expression: a
first pass reduces the texts to line hashes, and a second one removes the lines
found and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from upliftkit.config import checkpoint_root, table_path
from upliftkit.llm.words import GAP, sql_words

#: A line is boilerplate when it stands in more than this share of its host's distinct documents ...
LINE_SHARE = 0.1

#: ... and in more than this many of them ...
LINE_DOCS = 10

#: ... or in more than this many, whatever their share: a large host has footers on a small part of its documents.
MANY_DOCS = 40

#: A document is depleted when less than this share of its words is left, or fewer than ``LEAST_WORDS``.
LEFT_SHARE = 0.3

LEAST_WORDS = 10

#: Words of the windows in which repetition inside a text is counted.
WINDOW = 5


def _line_sql(line: str) -> str:
    """SQL for the hash of a line of a ``host``, without regard to case and white space."""
    return f"xxhash64(host IS NULL, host, trim(regexp_replace(lower({line}), r'{GAP}', ' ')))"


def _boilerplate(docs: DataFrame, text_col: str, host_col: str) -> DataFrame:
    """The boilerplate lines of each distinct text of a host that has any, as hashes."""
    contents = (
        docs.selectExpr(f"CAST(`{host_col}` AS STRING) AS host", f"coalesce(CAST(`{text_col}` AS STRING), '') AS text")
        .selectExpr(
            "host",
            "xxhash64(host IS NULL, host, text) AS content",
            rf"""array_distinct(transform(filter(split(text, '\n'), l -> l RLIKE r'[^\x20\x09-\x0D]'), l -> {_line_sql('l')})) AS lines""",
        )
        .groupBy("host", "content")
        .agg(F.first("lines").alias("lines"))
        .checkpoint()
    )
    held = contents.select("host", "content", F.explode("lines").alias("line"))
    spread = held.groupBy("host", "line").count().where(F.col("count") > LINE_DOCS)
    sizes = contents.groupBy("host").agg(F.count(F.lit(1)).alias("docs"))
    repeated = (
        spread.join(sizes, spread.host.eqNullSafe(sizes.host))
        .where((F.col("count") > MANY_DOCS) | (F.col("count") > LINE_SHARE * F.col("docs")))
        .select("line")
    )
    return held.select("content", "line").join(repeated, "line").groupBy("content").agg(F.collect_set("line").alias("gone"))


def _text_counts(texts: DataFrame) -> DataFrame:
    """``texts(id, text, clean_text)`` with counts, in array expressions that stay inside the row."""
    window = ", ".join(f"words[i + {k}]" for k in range(WINDOW))
    return (
        texts.selectExpr("id", "clean_text", "coalesce(text, '') AS text", f"{sql_words('text')} AS words")
        .selectExpr(
            "*",
            r"filter(split(text, '\n'), l -> l RLIKE r'[^\x20\x09-\x0D]') AS lines",
            f"""IF(size(words) < {WINDOW}, CAST(array() AS ARRAY<BIGINT>),
                transform(sequence(0, size(words) - {WINDOW}), i -> xxhash64({window}))) AS windows""",
        )
        # Only texts in which some window repeats need the windows' places, ordered by hash.
        .selectExpr(
            "*",
            """IF(size(array_distinct(windows)) < size(windows),
                sort_array(transform(windows, (h, i) -> struct(h, i))), NULL) AS placed""",
        )
        .selectExpr(
            "*",
            """sort_array(transform(filter(transform(placed, (x, k) -> struct(x.i AS i,
                coalesce(get(placed, k - 1).h = x.h, false) OR coalesce(get(placed, k + 1).h = x.h, false) AS again)),
                x -> x.again), x -> x.i)) AS repeated""",
        )
        .selectExpr(
            "id",
            "clean_text",
            "CAST(size(words) AS BIGINT) AS n_words",
            "CAST(length(array_join(words, '')) AS BIGINT) AS word_chars",
            "CAST(length(text) - length(regexp_replace(text, '[#*$%&|<>]', '')) AS BIGINT) AS n_symbols",
            "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
            # Each repeated window covers its words up to the next repeated one.
            f"""coalesce(aggregate(transform(repeated, (p, k) -> least({WINDOW}, coalesce(get(repeated, k + 1) - p, {WINDOW}))),
                0L, (a, n) -> a + n), 0L) AS n_repeat_words""",
            f"CAST(size(words) - size({sql_words('clean_text')}) AS BIGINT) AS n_boilerplate_words",
        )
    )


def quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Every document's text without boilerplate lines (``clean_text``), its counts, and whether it is kept.

    ``base_failed`` marks texts of fewer than ten words and texts with over a
    fifth of their words in repeated five-word windows. ``kept`` also needs the
    document not to be depleted. A null text has no words and fails; rows
    without a host form one host; repeated rows each get the same result.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.selectExpr(f"`{id_col}` AS id", f"CAST(`{host_col}` AS STRING) AS host", f"CAST(`{text_col}` AS STRING) AS text")
    texts = texts.withColumn("content", F.expr("xxhash64(host IS NULL, host, coalesce(text, ''))"))
    clean = rf"""IF(gone IS NULL, text,
        array_join(filter(split(text, '\n'), l -> NOT array_contains(gone, {_line_sql('l')})), '\n')) AS clean_text"""
    out = _text_counts(texts.join(_boilerplate(docs, text_col, host_col), "content", "left").selectExpr("id", "text", clean))
    failed = f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > 20 * n_words"
    left = "n_words - n_boilerplate_words"
    return out.selectExpr(
        "id",
        "clean_text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_boilerplate_words",
        f"{failed} AS base_failed",
        f"NOT ({failed}) AND {left} >= {LEAST_WORDS} AND {left} >= {LEFT_SHARE} * n_words AS kept",
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    rules = quality_rules(spark.read.parquet(table_path(data_dir, "documents")))
    return rules.drop("clean_text").withColumnRenamed("id", "doc_id")

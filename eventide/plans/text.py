"""Word counts over lines of text: final and running forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens
from eventide.operators import sequence as sq
from eventide.sources.tables import read_table

_TOKENS_SQL = """
tokens AS (
  SELECT line_id,
         CASE WHEN line IS NULL THEN []::VARCHAR[]
              WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM word_lines
),
flat AS (
  SELECT line_id, unnest(range(1, len(words) + 1)) AS position, unnest(words) AS word
  FROM tokens
)
"""

# Occurrences of each case-sensitive space-separated word over all lines.
WORD_COUNT_SQL = "WITH " + _TOKENS_SQL + """
SELECT word, count(*) AS count FROM flat GROUP BY word
"""

# For every token in file order, the occurrences of its word so far.
WORD_COUNT_RUNNING_SQL = "WITH " + _TOKENS_SQL + """
SELECT line_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM flat
"""


def tokens(lines: DataFrame) -> DataFrame:
    """One row per token: line_id, position (1-based), word."""
    return lines.select("line_id", F.posexplode(space_tokens(F.col("line"))).alias("pos", "word")) \
        .select("line_id", (F.col("pos") + 1).cast("int").alias("position"), "word")


def count_words(lines: DataFrame) -> DataFrame:
    """Final count per word; partial aggregation keeps very common words cheap."""
    return tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_counts(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Per token in (line_id, position) order, the count of its word so far.

    Common words are split by line ranges, so a word that makes up a large
    share of the text is spread over many tasks.
    """
    toks = sq.bucketed(tokens(lines), F.col("line_id"), width=width)
    out = sq.scan(toks, ["word"], ["line_id", "position"], {"count": ("count", F.lit(1))})
    return out.select("line_id", "position", "word", "count")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count every word over all lines of the ``word_lines`` table."""
    return count_words(read_table(spark, folder, "word_lines"))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of each word occurrence in file order."""
    return running_word_counts(read_table(spark, folder, "word_lines"))


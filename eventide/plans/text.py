"""Word counts over `text_lines`.

Tokens come from splitting each line on the single space character only,
with Java split semantics (trailing empty tokens dropped, '' is one empty
token). Case, punctuation and Unicode are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import split_tokens
from eventide.operators import scan
from eventide.sources.tables import read_table

# Finest block width in line ids (a line is never split between blocks).
LINE_BLOCK = 1


def tokens(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token with its 1-based position `pos` in the line."""
    return lines.select(*keep, F.posexplode(split_tokens(F.col(line), " ")).alias("_p", "word")) \
        .withColumn("pos", (F.col("_p") + 1).cast("int")).drop("_p")


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each distinct token (map-side combined before the shuffle)."""
    return tokens(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token over all text lines (single-space split, case kept)."""
    return word_count(read_table(spark, data_dir, "text_lines"))


_TOKENS_SQL = """
WITH t AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
w AS (SELECT line_id, unnest(toks) AS word, unnest(generate_series(1, len(toks))) AS pos FROM t)
"""

WORD_COUNT_FILE_SQL = _TOKENS_SQL + "SELECT word, count(*) AS count FROM w GROUP BY word"


def word_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each token, how many times its word has appeared so far (line_id, pos order)."""
    t = tokens(read_table(spark, data_dir, "text_lines"), keep=("line_id",))
    out = scan.running(t, ["word"], ["line_id", "pos"], scan.HotKeyBlocks("line_id", LINE_BLOCK, timestamp=False),
                       {"running_count": ("count", F.lit(1))})
    return out.select("line_id", "pos", "word", "running_count")


WORD_RUNNING_COUNTS_SQL = _TOKENS_SQL + """
SELECT line_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count FROM w
"""

"""Jobs over the text topic (``line_messages``), reading a folder of tables.

Each job takes a session and the folder holding the stored tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import reports, text
from eventflow.plans import sketches
from eventflow.sources.tables import read_table

TEXT_TOPIC_TABLE = "line_messages"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_TOPIC_TABLE)


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message and token with its 0-based position."""
    return text.tokenize(_lines(spark, tables_dir))


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over the whole topic."""
    return text.token_counts(_lines(spark, tables_dir))


def token_counts_by_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.token_counts_by(_lines(spark, tables_dir), ["partition"]).select(
        "partition", text.TOKEN, text.COUNT)


def filter_equals_job(spark: SparkSession, tables_dir: str, value: str | None = "yellow") -> DataFrame:
    return reports.filter_equals(token_counts_job(spark, tables_dir), value)


def global_sum_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.global_sum(token_counts_job(spark, tables_dir))


def top_values_job(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.top_values(token_counts_job(spark, tables_dir), n)


def sort_desc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tokens in descending byte order, with their 1-based position.

    The position comes from a range-partitioned sort, not a single-task window.
    """
    from eventflow.operators.keys import dense_number
    tokens = token_counts_job(spark, tables_dir).select(text.TOKEN)
    return dense_number(tokens, [text.TOKEN], alias="position", descending=True) \
        .select(F.col("position").cast("int").alias("position"), text.TOKEN)


def upper_case_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts with the token upper-cased as ``fave``; 'red' and 'Red' stay apart."""
    return token_counts_job(spark, tables_dir).select(
        text.TOKEN, F.upper(text.TOKEN).alias("fave"), text.COUNT)


def batch_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total of the count table through SQL over a temporary view."""
    return reports.batch_sql(token_counts_job(spark, tables_dir),
                             "SELECT SUM(num) AS total FROM count")


def interval_counts_job(spark: SparkSession, tables_dir: str, width_seconds: float = 10.0) -> DataFrame:
    return text.window_token_counts(_lines(spark, tables_dir), width_seconds)


def sliding_token_counts_job(spark: SparkSession, tables_dir: str, length_seconds: float = 60.0,
                             slide_seconds: float = 10.0) -> DataFrame:
    return text.sliding_token_counts(_lines(spark, tables_dir), length_seconds, slide_seconds)


def line_length_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.line_length_stats(_lines(spark, tables_dir))


def approx_distinct_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.distinct_tokens_per_hour(_lines(spark, tables_dir))


def approx_top_tokens_job(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return sketches.heavy_hitters(text.token_rows(text.valid_text(_lines(spark, tables_dir))), share)


def approx_line_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.length_quantiles_per_hour(_lines(spark, tables_dir))


# Reference SQL (DuckDB) stating what the text-topic jobs return, used by the
# tests to check them.  Tables are registered as views under their names.

DISTINCT_VALID_TEXT_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset",
       "timestamp", decode(value) AS text
FROM line_messages
WHERE try(decode(value)) IS NOT NULL
"""

TOKEN_COUNTS_SQL = f"""
SELECT tok AS favorite_color, count(*) AS num
FROM (SELECT unnest(string_split(text, ' ')) AS tok FROM ({DISTINCT_VALID_TEXT_SQL}))
GROUP BY tok
"""

TOKENIZE_SQL = f"""
SELECT "partition", "offset", CAST(pos - 1 AS INTEGER) AS position, toks[pos] AS token
FROM (SELECT "partition", "offset", string_split(text, ' ') AS toks
      FROM ({DISTINCT_VALID_TEXT_SQL})) m,
     range(1, len(toks) + 1) r(pos)
"""

TOKEN_COUNTS_BY_PARTITION_SQL = f"""
SELECT "partition", tok AS favorite_color, count(*) AS num
FROM (SELECT "partition", unnest(string_split(text, ' ')) AS tok FROM ({DISTINCT_VALID_TEXT_SQL}))
GROUP BY ALL
"""

FILTER_EQUALS_SQL = f"""
SELECT * FROM ({TOKEN_COUNTS_SQL}) WHERE favorite_color = 'yellow'
"""

GLOBAL_SUM_SQL = f"""
SELECT CAST(sum(num) AS BIGINT) AS total FROM ({TOKEN_COUNTS_SQL})
"""

INTERVAL_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, "timestamp"::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 10 SECOND, "timestamp"::TIMESTAMP) + INTERVAL 10 SECOND AS window_end,
       tok AS favorite_color, count(*) AS num
FROM (SELECT "timestamp", unnest(string_split(text, ' ')) AS tok FROM ({DISTINCT_VALID_TEXT_SQL}))
GROUP BY ALL
"""

LINE_LENGTH_STATS_SQL = """
SELECT date_trunc('hour', "timestamp"::TIMESTAMP) AS hour, count(*) AS messages,
       CAST(min(octet_length(value)) AS INTEGER) AS min_bytes,
       CAST(max(octet_length(value)) AS INTEGER) AS max_bytes,
       avg(octet_length(value)) AS mean_bytes,
       avg(len(string_split(try(decode(value)), ' '))) AS mean_tokens
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM line_messages)
GROUP BY 1
"""

SLIDING_TOKEN_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, tok AS favorite_color,
       count(*) AS num
FROM (SELECT time_bucket(INTERVAL 10 SECOND, "timestamp"::TIMESTAMP) - i * INTERVAL 10 SECOND
             AS window_start, tok
      FROM (SELECT "timestamp", unnest(string_split(text, ' ')) AS tok
            FROM ({DISTINCT_VALID_TEXT_SQL})), range(0, 6) r(i))
GROUP BY ALL
"""

SORT_DESC_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY favorite_color DESC) AS INTEGER) AS position, favorite_color
FROM ({TOKEN_COUNTS_SQL})
"""

BATCH_SQL_SQL = GLOBAL_SUM_SQL

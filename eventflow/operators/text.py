"""Tokens of text messages and the counts built from them.

A token is a piece of a message value split at every single space U+0020:
empty pieces, tabs, carriage returns, case and punctuation are all kept, so
a value with k spaces gives k + 1 tokens and the empty value one empty token.
Values that are not valid UTF-8 are set aside before tokenizing.

All of it is built from JVM-side expressions (``split``/``explode`` and hash
aggregates with a map-side partial step), so no Python runs in these plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.columns import bucket_start, is_valid_utf8, utf8_text
from eventflow.sources.topics import distinct_messages

TOKEN = "favorite_color"
COUNT = "num"


def valid_text(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct messages whose value is valid UTF-8, with the value as ``text``."""
    df = distinct_messages(messages) if dedupe else messages
    return (df.where(is_valid_utf8("value"))
              .withColumn("text", utf8_text("value")))


def invalid_text(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """The complement of ``valid_text``: messages whose value is not UTF-8."""
    df = distinct_messages(messages) if dedupe else messages
    return df.where(~is_valid_utf8("value"))


def split_tokens(text_col: str = "text"):
    return F.split(F.col(text_col), " ", -1)


def tokenize(messages: DataFrame) -> DataFrame:
    """One row per message and token: partition, offset, position, token."""
    return (valid_text(messages)
            .select("partition", "offset",
                    F.posexplode(split_tokens()).alias("position", "token"))
            .withColumn("position", F.col("position").cast("int")))


def token_rows(texts: DataFrame, keep: list[str] | None = None,
               token_col: str = TOKEN) -> DataFrame:
    """Explode ``text`` into one row per token, keeping the ``keep`` columns."""
    keep = keep or []
    return texts.select(*keep, F.explode(split_tokens()).alias(token_col))


def count_tokens(tokens: DataFrame, by: list[str] | None = None,
                 token_col: str = TOKEN, count_col: str = COUNT) -> DataFrame:
    """Occurrences of each token, optionally within groups ``by``."""
    by = by or []
    return tokens.groupBy(*by, token_col).agg(F.count(F.lit(1)).alias(count_col))


def token_counts(messages: DataFrame) -> DataFrame:
    """favorite_color, num over the whole topic."""
    return count_tokens(token_rows(valid_text(messages)))


def token_counts_by(messages: DataFrame, by: list[str]) -> DataFrame:
    return count_tokens(token_rows(valid_text(messages), keep=by), by=by)


def window_token_counts(messages: DataFrame, width_seconds: float = 10.0,
                        start_col: str = "window_start",
                        end_col: str | None = "window_end") -> DataFrame:
    """Token counts per tumbling event-time window of ``timestamp``.

    Late messages count in the window of their own timestamp, so the result
    is replayable from the stored topic and needs no watermark.
    """
    texts = valid_text(messages).withColumn(start_col, bucket_start("timestamp", width_seconds))
    counts = count_tokens(token_rows(texts, keep=[start_col]), by=[start_col])
    if end_col:
        width = int(round(width_seconds * 1_000_000))
        counts = counts.withColumn(
            end_col, F.timestamp_micros(F.unix_micros(start_col) + F.lit(width)))
        counts = counts.select(start_col, end_col, TOKEN, COUNT)
    return counts


def sliding_token_counts(messages: DataFrame, length_seconds: float = 60.0,
                         slide_seconds: float = 10.0) -> DataFrame:
    """Token counts over windows of ``length`` sliding every ``slide``.

    Tokens are first counted per slide-sized bucket (one partial aggregate),
    and only those bucket counts are fanned out to the length/slide windows
    that contain the bucket, so the fan-out multiplies count rows, not tokens.
    """
    length = int(round(length_seconds * 1_000_000))
    slide = int(round(slide_seconds * 1_000_000))
    if length % slide != 0:
        raise ValueError("window length must be a multiple of the slide")
    per_bucket = window_token_counts(messages, slide_seconds, "bucket", None)
    k = length // slide
    windows = per_bucket.select(
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"), "bucket", TOKEN, COUNT)
    start_micros = F.unix_micros("bucket") - F.col("i") * F.lit(slide)
    return (windows
            .withColumn("window_start", F.timestamp_micros(start_micros))
            .groupBy("window_start", TOKEN).agg(F.sum(COUNT).alias(COUNT))
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(length)).alias("window_end"),
                    TOKEN, COUNT))


def line_length_stats(messages: DataFrame) -> DataFrame:
    """Per hour: messages, byte-length extremes and mean, mean tokens per valid message."""
    df = distinct_messages(messages)
    nbytes = F.octet_length("value")
    valid = is_valid_utf8("value")
    text = utf8_text("value")
    spaces = F.length(text) - F.length(F.regexp_replace(text, " ", ""))
    tokens = F.when(valid, spaces + 1)
    return (df.select(bucket_start("timestamp", 3600).alias("hour"),
                      nbytes.alias("nbytes"), tokens.alias("ntokens"))
              .groupBy("hour")
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.min("nbytes").cast("int").alias("min_bytes"),
                   F.max("nbytes").cast("int").alias("max_bytes"),
                   F.avg("nbytes").alias("mean_bytes"),
                   F.avg("ntokens").alias("mean_tokens")))


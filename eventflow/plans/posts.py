"""Captured social posts: landed JSON lines -> typed posts, filters and reports.

A line is a *post* when it is a JSON object with an integer ``id`` and no
``delete`` key, a *delete notice* when it is an object with a ``delete`` key,
and is rejected otherwise (blank, truncated, not JSON, not an object).
Parsing is ``from_json`` with an explicit schema plus ``json_object_keys``
for the object test, all JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventflow.functions.columns import bucket_start, is_one_json_value
from eventflow.session import new_run_dir

LINE_SCHEMA = (
    "id long, created_at string, "
    "user struct<id: long, screen_name: string>, text string, lang string, "
    "in_reply_to_status_id long, "
    "entities struct<hashtags: array<struct<text: string>>, user_mentions: array<struct<id: long>>>, "
    "retweeted_status struct<id: long>, "
    "delete struct<status: struct<id: long, user_id: long>, timestamp_ms: string>")

POST_COLUMNS = ["file", "line_no", "post_id", "created_at", "user_id", "screen_name", "lang",
                "text", "reply_to_id", "hashtags", "mention_ids", "retweet_of"]

DAY_NAMES = "(Mon|Tue|Wed|Thu|Fri|Sat|Sun)"


def parse_created_at(c: Column) -> Column:
    """'EEE MMM dd HH:mm:ss +0000 yyyy' in UTC; null when absent or unreadable."""
    # The offset is parsed too, so the session's time zone has no say.
    ts = F.try_to_timestamp(c.substr(F.lit(5), F.length(c)), F.lit("MMM dd HH:mm:ss Z yyyy"))
    return F.when(c.rlike(f"^{DAY_NAMES} "), ts)


def classify(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('post', 'delete' or 'reject') and the parsed struct ``p``."""
    keys = F.when(is_one_json_value(F.col("line")), F.json_object_keys("line"))
    # Exploded, so that a filter on the kind stays here: moved before the shuffle that spreads the lines,
    # it would parse each of them twice.
    parsed = F.explode(F.array(F.from_json("line", LINE_SCHEMA)))
    kind = (F.when(keys.isNull(), F.lit("reject"))
             .when(F.array_contains(keys, "delete"), F.lit("delete"))
             .when(F.col("p.id").isNotNull(), F.lit("post"))
             .otherwise(F.lit("reject")))
    return lines.select("*", parsed.alias("p")).withColumn("kind", kind)


def posts_of(classified: DataFrame) -> DataFrame:
    p = "p."
    return classified.where(F.col("kind") == "post").select(
        "file", "line_no",
        F.col(p + "id").alias("post_id"),
        parse_created_at(F.col(p + "created_at")).alias("created_at"),
        F.col(p + "user.id").alias("user_id"),
        F.col(p + "user.screen_name").alias("screen_name"),
        F.col(p + "lang").alias("lang"),
        F.col(p + "text").alias("text"),
        F.col(p + "in_reply_to_status_id").alias("reply_to_id"),
        F.coalesce(F.transform(F.col(p + "entities.hashtags"), lambda h: h["text"]),
                   F.array().cast("array<string>")).alias("hashtags"),
        F.coalesce(F.transform(F.col(p + "entities.user_mentions"), lambda m: m["id"]),
                   F.array().cast("array<bigint>")).alias("mention_ids"),
        F.col(p + "retweeted_status.id").alias("retweet_of"))


def deletes_of(classified: DataFrame) -> DataFrame:
    """Delete notices: post id, user id and notice time."""
    ms = F.col("p.delete.timestamp_ms")
    return classified.where(F.col("kind") == "delete").select(
        "file", "line_no",
        F.col("p.delete.status.id").alias("post_id"),
        F.col("p.delete.status.user_id").alias("user_id"),
        F.when(ms.rlike("^[0-9]+$"), F.timestamp_millis(ms.cast("bigint"))).alias("notice_time"))


def rejects_of(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "reject").select("file", "line_no", "line")


def parse_posts(lines: DataFrame) -> DataFrame:
    return posts_of(classify(lines))


DEDUPED_COLUMNS = ["created_at", "user_id", "lang", "text", "reply_to_id", "hashtags", "mention_ids"]


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per post_id; the copy with the smallest (file, line_no) wins.

    A hash aggregate keyed on post_id (many distinct keys, so no hot group);
    ``min_by`` keeps the winning row as one struct.  Jobs that need few of the
    columns leave out the others beforehand, so they aren't moved.
    """
    rest = [c for c in DEDUPED_COLUMNS if c in posts.columns]
    best = F.min_by(F.struct(*rest), F.struct("file", "line_no"))
    return posts.groupBy("post_id").agg(best.alias("w")).select("post_id", *[F.col("w." + c).alias(c) for c in rest])


def text_words(text: Column) -> Column:
    """Lower-cased words of a text: runs of letters, digits or underscore."""
    return F.array_compact(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"),
                                    lambda w: F.length(w) > 0))


def phrase_words(phrase: str) -> list[str]:
    return [w for w in phrase.lower().split(" ") if w]


def phrase_match(text: Column, phrase: str) -> Column:
    words = phrase_words(phrase)
    if not words:
        return F.lit(False)
    tw = text_words(text)
    return F.when(text.isNull(), F.lit(False)).otherwise(
        F.size(F.array_except(F.array(*[F.lit(w) for w in words]), tw)) == 0)


def lang_in(lang: Column, langs: list[str]) -> Column:
    return F.coalesce(lang.isin(list(langs)), F.lit(False)) if langs else F.lit(False)


def filter_phrases(posts: DataFrame, phrases: list[str]) -> DataFrame:
    words = F.col("_words")
    cond = F.lit(False)
    for ph in phrases:
        pw = phrase_words(ph)
        if pw:
            cond = cond | (F.size(F.array_except(F.array(*[F.lit(w) for w in pw]), words)) == 0)
    return (posts.where(F.col("text").isNotNull())
                 .withColumn("_words", text_words(F.col("text")))
                 .where(cond).drop("_words"))


def filter_language(posts: DataFrame, langs: list[str]) -> DataFrame:
    return posts.where(lang_in(F.col("lang"), langs))


def captured_lines(lines: DataFrame, phrases: list[str], langs: list[str]) -> DataFrame:
    """file, line_no, line and kind of the lines that a capture passes on: its rejects, and the posts it
    keeps (text present, language listed exactly and at least one phrase matched)."""
    wanted = (F.col("kind") == "post") & F.col("p.text").isNotNull() & lang_in(F.col("p.lang"), langs)
    found = classify(lines).withColumn("_words", F.when(wanted, text_words(F.col("p.text"))))
    cond = F.lit(False)
    for ph in phrases:
        pw = phrase_words(ph)
        if pw:
            cond = cond | (F.size(F.array_except(F.array(*[F.lit(w) for w in pw]), F.col("_words"))) == 0)
    kept = F.col("_words").isNotNull() & cond
    return found.where((F.col("kind") == "reject") | kept).select("file", "line_no", "line", "kind")


def kept_of(captured: DataFrame) -> DataFrame:
    return captured.where(F.col("kind") == "post").select("file", "line_no", "line")


def capture(lines: DataFrame, phrases: list[str], langs: list[str]) -> tuple[DataFrame, DataFrame]:
    """(kept lines, rejected lines) of a capture."""
    captured = captured_lines(lines, phrases, langs)
    return kept_of(captured), rejects_of(captured)


def matching_texts(posts: DataFrame, phrases: list[str], langs: list[str]) -> DataFrame:
    """``posts`` without the texts that match no phrase or are in other languages; their rows stay."""
    matches = F.lit(False)
    for ph in phrases:
        matches = matches | phrase_match(F.col("text"), ph)
    return posts.withColumn("text", F.when(lang_in(F.col("lang"), langs) & matches, F.col("text")))


def phrase_hourly(posts: DataFrame, phrases: list[str], langs: list[str]) -> DataFrame:
    """Per hour and phrase: distinct posts matching it in a listed language."""
    base = (posts.where(F.col("created_at").isNotNull() & F.col("text").isNotNull())
                 .where(lang_in(F.col("lang"), langs))
                 .withColumn("_words", text_words(F.col("text"))))
    matched = F.array(*[F.when(F.size(F.array_except(F.array(*[F.lit(w) for w in phrase_words(ph)]),
                                                       F.col("_words"))) == 0, F.lit(ph))
                        for ph in phrases if phrase_words(ph)])
    return (base.select("post_id", bucket_start("created_at", 3600).alias("hour"),
                        F.explode(F.array_compact(matched)).alias("phrase"))
                .groupBy("hour", "phrase").agg(F.countDistinct("post_id").alias("posts")))


def phrase_companions(posts: DataFrame, phrase: str, langs: list[str]) -> DataFrame:
    """Per word of the posts that match ``phrase``: how many of them use it, how many posts do
    at all, and the lift, by which factor it is commoner in matching posts.

    ``posts`` has one row per post; those without text or in other languages don't count.
    """
    spark, wanted = posts.sparkSession, phrase_words(phrase)
    known = (posts.where(F.col("text").isNotNull() & lang_in(F.col("lang"), langs))
                  .select(F.array_distinct(text_words(F.col("text"))).alias("words")))
    matches = F.size(F.array_except(F.array(*[F.lit(w) for w in wanted]), "words")) == 0 if wanted else F.lit(False)
    # The null word stands for the post itself, so its counts are the totals.
    words = known.select(matches.alias("matches"), F.explode(F.array_append("words", F.lit(None))).alias("word"))
    path = new_run_dir(spark, "word-counts")
    (words.groupBy("word").agg(F.count_if("matches").alias("together"), F.count(F.lit(1)).alias("posts"))
          .where("together > 0").write.parquet(path))
    counts = spark.read.parquet(path)
    total = counts.where("word IS NULL").first() or {"together": 1, "posts": 1}
    lift = (F.col("together") / F.lit(total["together"])) / (F.col("posts") / F.lit(total["posts"]))
    return counts.where(F.col("word").isNotNull() & ~F.col("word").isin(wanted)).withColumn("lift", lift)


def hashtag_top(posts: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, the n hashtags used by the most distinct posts."""
    tags = (posts.where(F.col("created_at").isNotNull())
                 .select("post_id", F.to_date(bucket_start("created_at", 86400)).alias("day"),
                         F.explode(F.array_distinct(F.transform("hashtags", lambda t: F.lower(t))))
                         .alias("hashtag"))
                 .where(F.col("hashtag").isNotNull()))
    counts = tags.groupBy("day", "hashtag").agg(F.countDistinct("post_id").alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= n).select("day", "rank", "hashtag", "posts"))


def lang_share(posts: DataFrame) -> DataFrame:
    per = (posts.where(F.col("created_at").isNotNull())
                .groupBy(bucket_start("created_at", 3600).alias("hour"), "lang")
                .agg(F.count(F.lit(1)).alias("posts")))
    hours = per.groupBy("hour").agg(F.sum("posts").alias("_all"))
    return per.join(hours, "hour").select(
        "hour", "lang", "posts", (F.col("posts") / F.col("_all")).alias("share"))


def author_activity(posts: DataFrame) -> DataFrame:
    authored = posts.where(F.col("user_id").isNotNull())
    per = authored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count("reply_to_id").alias("replies"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    # The total comes from the per-author table, so the posts are read once.
    total = per.agg(F.sum("posts").alias("_all")).withColumn("_k", F.lit(0))
    return (per.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
               .select("user_id", "posts", "replies", "first_at", "last_at",
                       (F.col("posts") / F.col("_all")).alias("share")))


def author_sessions(posts: DataFrame, gap_seconds: float = 1800.0) -> DataFrame:
    """Activity sessions per author, split where the gap exceeds ``gap_seconds``.

    An author's posts within a span as long as the gap always share a session,
    so each span is summed up first.  Only these sums are put in order, so a
    very busy account is no more work for one task than a steady one.
    """
    gap = int(gap_seconds * 1_000_000)
    t = F.col("t")
    spans = (posts.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
                  .select("user_id", F.unix_micros("created_at").alias("t"))
                  .groupBy("user_id", (t - F.pmod(t, F.lit(max(gap, 1)))).alias("span"))
                  .agg(F.min("t").alias("first"), F.max("t").alias("last"), F.count(F.lit(1)).alias("posts")))
    w = Window.partitionBy("user_id").orderBy("span")
    before = F.lag("last").over(w)
    opens = before.isNull() | (F.col("first") - before > F.lit(gap))
    start = F.max(F.when(F.col("opens"), F.col("first"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (spans.withColumn("opens", opens).withColumn("s", start)
                 .groupBy("user_id", "s").agg(F.max("last").alias("e"), F.sum("posts").alias("posts"))
                 .select("user_id", F.timestamp_micros("s").alias("session_start"),
                         F.timestamp_micros("e").alias("session_end"), "posts"))

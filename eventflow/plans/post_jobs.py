"""Jobs over the landed post capture (``post_lines``)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.columns import bucket_start
from eventflow.plans import posts
from eventflow.plans.sketches import approx_distinct
from eventflow.session import new_run_dir, spread
from eventflow.sources.tables import read_table

DEFAULT_PHRASES = ["data science"]
DEFAULT_LANGS = ["en"]


def _lines(spark, tables_dir):
    return spread(read_table(spark, tables_dir, "post_lines"))


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.parse_posts(_lines(spark, tables_dir))


def deduped(spark: SparkSession, tables_dir: str,
            needed: Callable[[DataFrame], DataFrame] = lambda p: p) -> DataFrame:
    """One row per post id; ``needed`` picks what a job uses of the parsed posts before copies are brought together."""
    return posts.dedupe_posts(needed(parsed(spark, tables_dir)))


def post_parse_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed posts; delete notices and rejected lines are written beside them."""
    out_dir = out_dir or new_run_dir(spark, "post-parse")
    # Parsed lines are kept for all three outputs; only rejects still need their raw text.
    raw = F.when(F.col("kind") == "reject", F.col("line"))
    classified = posts.classify(_lines(spark, tables_dir)).withColumn("line", raw).persist()
    posts.deletes_of(classified).write.mode("errorifexists").parquet(f"{out_dir}/deletes")
    posts.rejects_of(classified).write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    posts.posts_of(classified).write.mode("errorifexists").parquet(f"{out_dir}/posts")
    classified.unpersist()
    return spark.read.parquet(f"{out_dir}/posts").select(*posts.POST_COLUMNS)


def post_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduped(spark, tables_dir)


def filter_phrases_job(spark: SparkSession, tables_dir: str,
                       phrases: list[str] | None = None) -> DataFrame:
    return posts.filter_phrases(parsed(spark, tables_dir), phrases or DEFAULT_PHRASES).select(
        "file", "line_no", "post_id")


def filter_language_job(spark: SparkSession, tables_dir: str,
                        langs: list[str] | None = None) -> DataFrame:
    return posts.filter_language(parsed(spark, tables_dir), langs or DEFAULT_LANGS).select(
        "file", "line_no", "post_id", "lang")


def post_phrase_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    def needed(p: DataFrame) -> DataFrame:
        return posts.matching_texts(p, DEFAULT_PHRASES, DEFAULT_LANGS).select(
            "file", "line_no", "post_id", "created_at", "lang", "text")

    return posts.phrase_hourly(deduped(spark, tables_dir, needed), DEFAULT_PHRASES, DEFAULT_LANGS)


def post_hashtag_top_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.hashtag_top(deduped(spark, tables_dir))


def post_lang_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.lang_share(deduped(spark, tables_dir))


def post_author_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.author_activity(deduped(spark, tables_dir))


def post_author_sessions_job(spark: SparkSession, tables_dir: str, gap_seconds: float = 1800.0) -> DataFrame:
    def needed(p: DataFrame) -> DataFrame:
        return p.select("file", "line_no", "post_id", "created_at", "user_id")

    return posts.author_sessions(deduped(spark, tables_dir, needed), gap_seconds)


def approx_distinct_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = deduped(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    return (p.groupBy(bucket_start("created_at", 3600).alias("hour"))
             .agg(approx_distinct(F.col("user_id")).cast("bigint").alias("authors")))


def apply_deletes(current: DataFrame, notices: DataFrame) -> DataFrame:
    """Remove every post a notice names (a left anti join on post_id)."""
    named = notices.select("post_id").where(F.col("post_id").isNotNull()).distinct()
    return current.join(named, "post_id", "left_anti")


def _latest_version(spark: SparkSession, folder: str) -> int | None:
    """Highest ``v=<k>`` sub-folder of ``folder`` (a metadata listing on the driver)."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = [int(st.getPath().getName()[2:]) for st in fs.listStatus(path)
                if st.isDirectory() and st.getPath().getName().startswith("v=")]
    return max(versions) if versions else None


CURRENT_COLUMNS = ["post_id", "created_at", "user_id", "lang", "text"]


def post_deletes_apply(spark: SparkSession, lines: DataFrame, store_dir: str) -> DataFrame:
    """Merge a capture's posts and deletions into the stored current post table.

    The store keeps the current table as versions ``posts/v=<k>`` and every
    notice ever applied in ``applied_notices``.  A run unions the newest
    version with the capture's deduplicated posts (stored rows win), adds
    the capture's notices to the applied ones, removes every post any
    applied notice names, and writes the next version.  Notices may come
    before or after their post; applying the same capture again changes
    nothing.
    """
    classified = posts.classify(lines)
    incoming = posts.dedupe_posts(posts.posts_of(classified)).select(*CURRENT_COLUMNS)
    notices = posts.deletes_of(classified).select("post_id", "user_id", "notice_time") \
        .where(F.col("post_id").isNotNull())
    version = _latest_version(spark, f"{store_dir}/posts")
    applied_dir = f"{store_dir}/applied_notices"
    if version is None:
        merged = incoming
        known = spark.createDataFrame([], notices.schema)
    else:
        current = spark.read.parquet(f"{store_dir}/posts/v={version}").select(*CURRENT_COLUMNS)
        merged = current.unionByName(incoming.join(current.select("post_id"), "post_id", "left_anti"))
        known = spark.read.parquet(applied_dir)
    # A notice may lack its user or time; those compare as equal too.
    same = [notices[c].eqNullSafe(known[c]) for c in ("post_id", "user_id", "notice_time")]
    fresh = notices.join(known, same, "left_anti").distinct()
    fresh.write.mode("append").parquet(applied_dir)
    applied = spark.read.parquet(applied_dir)
    remaining = apply_deletes(merged, applied)
    target = f"{store_dir}/posts/v={(version or 0) + 1}"
    remaining.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def post_deletes_apply_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_deletes_apply(spark, _lines(spark, tables_dir), new_run_dir(spark, "posts-current"))


def post_reply_threads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventflow.plans.graphs import reply_threads
    return reply_threads(deduped(spark, tables_dir))


def hashtag_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventflow.plans.graphs import hashtag_components
    return hashtag_components(deduped(spark, tables_dir))


def mention_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from eventflow.plans.graphs import mention_rank
    return mention_rank(deduped(spark, tables_dir))


def post_lang_identify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label posts without a language; the model and accuracy report are saved."""
    from eventflow.plans import langid
    out = new_run_dir(spark, "langid")
    p = deduped(spark, tables_dir).persist()
    model, report = langid.train(p)
    model.write().save(f"{out}/model")
    report.write.mode("errorifexists").parquet(f"{out}/accuracy")
    preds = langid.predict(model, p)
    preds.write.mode("errorifexists").parquet(f"{out}/predictions")
    p.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def post_lang_reuse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label a later capture's posts with the language model stored from the first capture."""
    from pyspark.ml import PipelineModel

    from eventflow.plans import langid
    path = f"{new_run_dir(spark, 'langid')}/model"
    langid.fit(deduped(spark, tables_dir)).write().save(path)
    later = posts.dedupe_posts(posts.parse_posts(spread(read_table(spark, tables_dir, "later_post_lines"))))
    return langid.label(PipelineModel.load(path), later)


def phrase_companions_job(spark: SparkSession, tables_dir: str, phrase: str = DEFAULT_PHRASES[0],
                          langs: list[str] | None = None) -> DataFrame:
    """Words that go with a tracked phrase, as candidates for further phrases."""
    return posts.phrase_companions(deduped(spark, tables_dir), phrase, langs or DEFAULT_LANGS)


def text_to_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed post line as UTF-8 message bytes."""
    return _lines(spark, tables_dir).select("file", "line_no", F.encode("line", "UTF-8").alias("value"))


# Reference SQL (DuckDB): post lines as message bytes.
TEXT_TO_BYTES_SQL = """
SELECT file, line_no, encode(line) AS value FROM post_lines
"""

"""Balanced shards that keep linked documents together.

Documents with equal texts are linked.  Label propagation moves the members of
a group towards the shard that holds most of them, as far as that shard's
quota has room.  The last step settles the quotas exactly: documents are numbered
by shard and group and cut into even runs, so at most one group is cut at each border
and shard sizes differ by one row at most.  Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.common import stored
from eventflow.operators.keys import dense_number

#: Rows that a shard may hold above the mean while documents still move.
SLACK = 0.02
#: Most rounds of moves; they end earlier when nothing moves.
ROUNDS = 6


def propagate(groups: DataFrame, other_rows: DataFrame, shards: int) -> DataFrame:
    """The shard of each group after its members moved together.

    ``groups`` has link, shard and n (its members there); ``other_rows`` has
    shard and n for documents that are linked with nothing.
    """
    total = groups.select("n").unionByName(other_rows.select("n")).agg(F.sum("n")).collect()[0][0] or 0
    quota = total * (1 + SLACK) / shards
    members = Window.partitionBy("link").orderBy(F.desc("open"), F.desc("n"), "shard")
    for _ in range(ROUNDS):
        # One row per shard.
        room = (groups.select("shard", "n").unionByName(other_rows).groupBy("shard").agg(F.sum("n").alias("held"))
                      .select("shard", F.greatest(F.lit(0.0), F.lit(quota) - F.col("held")).alias("room")))
        placed = (groups.join(F.broadcast(room), "shard")
                        .withColumn("open", F.col("room") > 0)
                        .withColumn("home", F.first("shard").over(members))
                        .withColumn("home_open", F.first("open").over(members)))
        wants = F.col("home_open") & ~F.col("open") | F.col("home_open") & (F.col("shard") != F.col("home"))
        placed = placed.select("link", "shard", "n", "home", wants.alias("wants"))
        demand = placed.where("wants").groupBy("home").agg(F.sum("n").alias("asked"))
        share = (demand.join(F.broadcast(room.withColumnRenamed("shard", "home")), "home")
                       .select("home", F.least(F.lit(1.0), F.col("room") / F.col("asked")).alias("share")))
        moves = placed.join(F.broadcast(share), "home", "left").withColumn(
            "moved", F.when(F.col("wants"), F.floor(F.col("n") * F.coalesce("share", F.lit(0.0)))).otherwise(F.lit(0)))
        moves = stored(moves.select("link", "shard", "home", "n", "moved"), "shard-moves")
        groups = (moves.select("link", "shard", (F.col("n") - F.col("moved")).alias("n"))
                       .unionByName(moves.select("link", F.col("home").alias("shard"), F.col("moved").alias("n")))
                       .where("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n")))
        if not moves.where("moved > 0").limit(1).count():
            break
    return groups.groupBy("link").agg(F.max_by("shard", F.struct("n", -F.col("shard"))).alias("home"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) in one of ``shards`` even shards.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, shard and slot, the row's gapless
    number within its shard.  A null text has no bytes.  Repeated rows are linked documents like any
    others, and a group larger than a shard fills several.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                              (F.octet_length(text) + 8).cast("bigint").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"),
                              F.monotonically_increasing_id().alias("row_key")), "shard-rows")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row_key"), F.lit(shards)).cast("int"))
    counts = stored(rows.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n")), "shard-groups")
    linked = counts.groupBy("link").agg(F.sum("n").alias("all")).where(F.col("all") > 1).select("link")
    groups = counts.join(linked, "link")
    alone = counts.join(linked, "link", "left_anti").groupBy("shard").agg(F.sum("n").alias("n"))
    home = propagate(groups, alone, shards)
    ordered = rows.join(home, "link", "left").withColumn("home", F.coalesce("home", "shard")).drop("shard")
    numbered = dense_number(ordered, ["home", "link", "row_key"])
    total = rows.count()
    place = F.col("n") - 1
    shard = F.expr(f"(n - 1) * {shards} div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (numbered.withColumn("shard", shard.cast("int")).withColumn("slot", place - first)
                    .select("doc_id", "size", "text_crc32", "shard", "slot"))

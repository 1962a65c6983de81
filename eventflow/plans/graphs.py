"""Graph jobs over captured posts, as iterated DataFrame joins.

Every iteration is a join plus an aggregate keyed on node ids, followed by a
reliable ``checkpoint()`` into the shared folder, which cuts the lineage so
plans stay small and a lost executor only recomputes one iteration.

* ``reply_threads``: pointer jumping (each round doubles the distance every
  post has followed towards its root), so chains of length L need about
  log2(L) rounds.  Chains that end in a cycle are detected when a round adds
  no finished post; each cycle is then cut at its smallest post id, found by
  a second doubling pass that carries the minimum id along each path.
* ``hashtag_components``: each post links its tags to the smallest of them
  (a star, never all pairs), then alternating large-star / small-star rounds
  (Kiveris et al., 2014) shrink every cluster to a star around its smallest
  tag.
* ``mention_rank``: PageRank with dangling-node mass spread evenly, iterated
  until the total change of all ranks falls below a tolerance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cp(df: DataFrame) -> DataFrame:
    from eventflow.session import work_dir
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ------------------------------------------------------------------ reply threads

def _jump_round(state: DataFrame) -> DataFrame:
    """One doubling step: follow the ancestor's own pointer."""
    ahead = state.select(F.col("node").alias("anc"), F.col("anc").alias("anc2"),
                         F.col("dist").alias("d2"), F.col("minp").alias("m2"),
                         F.col("at_root").alias("r2"))
    return (state.join(ahead, "anc")
                 .select("node", F.col("anc2").alias("anc"),
                         (F.col("dist") + F.col("d2")).alias("dist"),
                         F.least("minp", "m2").alias("minp"), F.col("r2").alias("at_root")))


def _initial(links: DataFrame) -> DataFrame:
    """node, anc (parent, or itself at a root), dist, minp, at_root."""
    return links.select(
        "node", F.coalesce("parent", "node").alias("anc"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("dist"),
        F.col("node").alias("minp"), F.col("parent").isNull().alias("at_root"))


def _jump_until_done(state: DataFrame) -> DataFrame:
    """Jump until every post reached a root or a round finishes no new post."""
    state = _cp(state)
    done = state.where("at_root").count()
    total = state.count()
    while done < total:
        state = _cp(_jump_round(state))
        now = state.where("at_root").count()
        if now == done:
            break
        done = now
    return state


def reply_threads(posts: DataFrame) -> DataFrame:
    """post_id, root_id, depth for every post."""
    nodes = posts.select(F.col("post_id").alias("node"), "reply_to_id").dropDuplicates(["node"])
    present = nodes.select(F.col("node").alias("reply_to_id"))
    links = (nodes.join(present.withColumn("_p", F.lit(True)), "reply_to_id", "left")
                  .select("node", F.when(F.col("_p"), F.col("reply_to_id")).alias("parent")))
    links = _cp(links)
    state = _jump_until_done(_initial(links))
    finished = state.where("at_root").select("node", "anc", "dist")
    stuck = state.where(~F.col("at_root")).select("node")
    n_stuck = stuck.count()
    if n_stuck:
        # Posts whose chain ends in a cycle.  After K rounds with 2^K >= n_stuck
        # every pointer lies on its cycle and the path of 2^K posts from a
        # cycle post covers the whole cycle, so its minimum is the cycle's root.
        sub = _cp(links.join(stuck, "node"))
        cyc = _cp(_initial(sub).withColumn("at_root", F.lit(False)))
        for _ in range(max(1, math.ceil(math.log2(n_stuck))) + 1):
            cyc = _cp(_jump_round(cyc))
        root_of = cyc.select(F.col("node").alias("anc"), F.col("minp").alias("root"))
        roots = cyc.join(root_of, "anc").select("root").distinct()
        cut = (sub.join(roots.select(F.col("root").alias("node"), F.lit(True).alias("_r")), "node", "left")
                  .select("node", F.when(F.col("_r"), F.lit(None)).otherwise(F.col("parent"))
                          .cast("bigint").alias("parent")))
        rest = _jump_until_done(_initial(cut)).select("node", "anc", "dist")
        finished = finished.unionByName(rest)
    return finished.select(F.col("node").alias("post_id"), F.col("anc").alias("root_id"),
                           F.col("dist").cast("int").alias("depth"))


# ------------------------------------------------------------------ hashtag clusters

def _undirected(edges: DataFrame) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    return (edges.where(a != b)
                 .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Links may repeat, but are never more than before; the small star that follows removes repeats."""
    sym = _both_ways(edges)
    m = sym.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return sym.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    out = down.join(m, "u").select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
    return _undirected(out)


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and combined hashes of distinct links, which tell whether a round changed any."""
    link = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(link), F.sum(F.shiftrightunsigned(link, 32))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node of its component) of every linked node but the smallest ones."""
    e = _cp(_undirected(edges))
    before = _fingerprint(e)
    while before[0]:
        e = _cp(_small_star(_cp(_large_star(e))))
        now = _fingerprint(e)
        if now == before:
            break
        before = now
    # Converged: every component is a star around its smallest node.
    return e.select(F.col("b").alias("node"), F.col("a").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (smallest node of its component), size."""
    labelled = (nodes.select("node").distinct().join(component_stars(edges), "node", "left")
                     .select("node", F.coalesce("component", "node").alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


def hashtag_components(posts: DataFrame) -> DataFrame:
    tags = posts.select("post_id", F.array_distinct(
        F.transform("hashtags", lambda t: F.lower(t))).alias("tags"))
    tags = tags.select("post_id", F.filter("tags", lambda t: t.isNotNull()).alias("tags"))
    hub = tags.select("post_id", F.array_min("tags").alias("hub"), F.explode("tags").alias("tag"))
    nodes = hub.select(F.col("tag").alias("node")).distinct()
    edges = hub.where(F.col("tag") != F.col("hub")).select(F.col("tag").alias("a"), F.col("hub").alias("b"))
    cc = connected_components(nodes, edges)
    return cc.select(F.col("node").alias("hashtag"), "component", F.col("size").cast("bigint"))


# ------------------------------------------------------------------ mention rank

def mention_graph(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, weighted edges a -> b) from mentions and replies between authors.

    Whoever a post mentions is a node, even if the post names no author and so gives no edge.
    """
    p = posts.select("post_id", "user_id", "reply_to_id", "mention_ids")
    mentions = (p.where(F.col("user_id").isNotNull())
                 .select("post_id", F.col("user_id").alias("a"),
                         F.explode(F.array_distinct("mention_ids")).alias("b"))
                 .where(F.col("b").isNotNull())
                 .groupBy("a", "b").agg(F.count(F.lit(1)).alias("w")))
    parents = p.select(F.col("post_id").alias("reply_to_id"), F.col("user_id").alias("b"))
    replies = (p.where(F.col("user_id").isNotNull() & F.col("reply_to_id").isNotNull())
                .join(parents, "reply_to_id")
                .where(F.col("b").isNotNull())
                .groupBy(F.col("user_id").alias("a"), "b").agg(F.count(F.lit(1)).alias("w")))
    edges = (mentions.unionByName(replies).groupBy("a", "b").agg(F.sum("w").alias("w"))
                     .where(F.col("a") != F.col("b")))
    nodes = (p.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("node"))
              .unionByName(p.select(F.explode("mention_ids").alias("node")).where(F.col("node").isNotNull()))
              .unionByName(replies.select(F.col("b").alias("node"))).distinct())
    return nodes, edges


NODES_PER_BUCKET = 1_000_000


def _bucketed(df: DataFrame, key: str, buckets: int, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` under ``folder`` and read it back.

    Joins between tables bucketed on their join keys with the same bucket
    count need no shuffle, and the written table cuts the lineage.
    """
    spark = df.sparkSession
    (df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key)
       .option("path", f"{folder}/{name}").saveAsTable(name))
    return spark.table(name)


# Edge count from which the edge table is kept bucketed across iterations.
BUCKETED_MIN_EDGES = 50_000_000


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 1e-10,
             co_partition: bool | None = None) -> DataFrame:
    """node, rank; ranks sum to 1.

    With ``co_partition`` (by default when the graph has at least
    ``BUCKETED_MIN_EDGES`` edges) the weighted edge table is written once,
    bucketed by source node, and every iteration writes the new ranks
    bucketed by node with the same bucket count: the join of edges with
    ranks then moves no edge data, and only per-target partial sums are
    shuffled.  Smaller graphs checkpoint the ranks instead, which costs less
    per iteration.  Either way the written table cuts the lineage, and one
    aggregate per iteration yields both the change and the dangling mass for
    the next iteration.  Ranks are merged with the edges where they lie: small
    enough to be broadcast, they would pass through the driver in every iteration.
    """
    import itertools
    import uuid

    from eventflow.session import new_run_dir, shuffle_partitions

    spark = nodes.sparkSession
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("a").agg(F.sum("w").alias("ow"))
    weighted = _cp(edges.join(out_w, "a").select("a", "b", (F.col("w") / F.col("ow")).alias("share")))
    if co_partition is None:
        co_partition = weighted.count() >= BUCKETED_MIN_EDGES
    # About one bucket per million nodes, at most the shuffle partitions.
    buckets = max(1, min(shuffle_partitions(spark), n // NODES_PER_BUCKET + 1))
    folder = new_run_dir(spark, "pagerank")
    tag = uuid.uuid4().hex[:10]
    tables: list[str] = []

    def keep(df: DataFrame, key: str, name: str) -> DataFrame:
        if not co_partition:
            return _cp(df)
        tables.append(f"pagerank_{name}_{tag}")
        return _bucketed(df, key, buckets, folder, tables[-1])

    links = keep(weighted, "a", "links")
    has_out = out_w.select(F.col("a").alias("node"), F.lit(True).alias("has_out"))
    ranks = keep(nodes.join(has_out, "node", "left")
                      .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                              F.lit(1.0 / n).alias("rank")), "node", "ranks_0")
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank").alias("d")).collect()[0]["d"] or 0.0
    # Each round shrinks the change by the damping at least, so this ends.
    for i in itertools.count(1):
        incoming = (links.join(ranks.select(F.col("node").alias("a"), "rank").hint("merge"), "a")
                         .groupBy("b").agg(F.sum(F.col("rank") * F.col("share")).alias("inc")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(incoming.withColumnRenamed("b", "node").hint("merge"), "node", "left")
                    .select("node", "has_out", "rank",
                            (F.lit(base) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("next")))
        new = keep(new, "node", f"ranks_{i}")
        stats = new.agg(F.sum(F.abs(F.col("next") - F.col("rank"))).alias("c"),
                        F.sum(F.when(~F.col("has_out"), F.col("next"))).alias("d")).collect()[0]
        ranks = new.select("node", "has_out", F.col("next").alias("rank"))
        dangling = stats["d"] or 0.0
        if stats["c"] < tol:
            break
    result = _cp(ranks.select("node", "rank"))
    for t in tables:
        # Only the catalog entries go; the files stay in this run's folder.
        spark.sql(f"DROP TABLE IF EXISTS {t}")
    return result


def mention_rank(posts: DataFrame, co_partition: bool | None = None) -> DataFrame:
    # Nodes, edges and their weights all come from these columns; stored, they are parsed once.
    nodes, edges = mention_graph(_cp(posts.select("post_id", "user_id", "reply_to_id", "mention_ids")))
    return pagerank(nodes, edges, co_partition=co_partition).select(
        F.col("node").alias("user_id"), "rank")

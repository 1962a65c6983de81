"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct word shingles.  Equal sets form one class,
and the join runs between classes only.  Each of several independent trees
deals every class by one minwise value of its set.  Small nodes are compared exhaustively:
signatures rule pairs out with a wide margin, and the full sets decide.  A node too large for that is compared
with its most typical set, which connects the copies of one original.

What is connected needs no further search.  Only large nodes that still hold several components go on: their
members start afresh in trees of longer paths, and paths on which only one component is left are
dropped.  Where many sets stay apart, the path is branched again by minwise values that the node itself
selects, so similar sets keep meeting while others part.  At the end of each path, what is apart is
compared with all of the node.  So a group of copies yields a spanning forest and not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import arrow_batch, map_batches, mix64, spaced_words, stored, utf8
from eventflow.plans.graphs import component_stars
from eventflow.session import ship_package

#: Minwise values in a signature.
SIGNATURE = 64
#: Independent trees, those for members of large nodes, the branches of a node that is still large, and the
#: values that a path gains in them.  Sets with a similarity of 0.8 never meet in 1 of 10**5 cases.
TREES, LONG_TREES, BRANCHES, VALUES = 8, 16, 4, 3
#: How often a long path is branched again where many sets stay apart.
DEPTH = 2
#: Most sets that one node compares, and about how many of a larger node's sets are compared with as many others at once.
NODE_SETS, CELL_SETS = 64, 256
#: Signatures must agree within so many standard deviations of the wanted similarity.
MARGIN = 4.5

_MULTIPLIERS = mix64(np.arange(1, SIGNATURE + 1)) | np.uint64(1)
_ROLL = [np.uint64(m) for m in mix64(np.arange(101, 133)) | np.uint64(1)]


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    A text of fewer than ``width`` words has its whole sequence as its one
    shingle, and a text without words has none.
    """
    words = spaced_words(text)
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    total = hashes[:n] * _ROLL[0]
    for k in range(1, width):
        total = mix64(total) + hashes[k:k + n] * _ROLL[k % len(_ROLL)]
    return np.unique(mix64(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SIGNATURE`` hash functions."""
    out = np.full(SIGNATURE, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(shingles), 4096):  # bounds the memory of very long texts
        part = shingles[at:at + 4096, None] * _MULTIPLIERS
        np.minimum(out, (part >> np.uint64(32)).min(axis=0).astype(np.uint32), out=out)
    return out.view(np.int32)


def shingle_signatures(docs: DataFrame, width: int) -> DataFrame:
    """row_key (unique), doc_id, n_shingles, set_id (equal for equal sets, null if empty), values, sketch.

    The sketch holds the lowest byte of each value.  Nodes are compared by it, since candidates are copied into every tree.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 33
        for batch in batches:
            sizes, ids, values, sketches = [], [], [], []
            for text in utf8(batch.column(1)):
                found = shingle_set(text, width)
                sizes.append(len(found))
                ids.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                values.append(signature(found) if len(found) else None)
                sketches.append(values[-1].astype(np.uint8).tobytes() if len(found) else None)
            yield arrow_batch(row_key=pa.array(range(key, key + len(sizes)), pa.int64()), doc_id=batch.column(0),
                              n_shingles=pa.array(sizes, pa.int64()), set_id=pa.array(ids, pa.binary()),
                              values=pa.array(values, pa.list_(pa.int32())), sketch=pa.array(sketches, pa.binary()))
            key += len(sizes)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                .mapInArrow(run, "row_key bigint, doc_id bigint, n_shingles bigint, set_id binary, "
                                 "values array<int>, sketch binary"))


# ------------------------------------------------------------------ trees

def _branch(nodes: DataFrame, level: int) -> DataFrame:
    """Children of (tree, node, row_key, component, values): each branch joins values that the node selects."""
    chosen = F.explode(F.sequence(F.lit(0), F.lit(BRANCHES - 1))).alias("branch")
    picks = [F.get("values", F.pmod(F.xxhash64("node", "branch", F.lit(v)), F.lit(SIGNATURE)).cast("int"))
             for v in range(VALUES)]
    return (nodes.select("tree", "node", "row_key", "component", "values", chosen)
                 .select("tree", F.xxhash64("node", "branch", F.lit(level), *picks).alias("node"), "row_key", "component"))


def _long_paths(sets: DataFrame) -> DataFrame:
    """(tree, node, row_key, component): every set in every one of the trees that deal by several values."""
    picks = [F.get("values", F.pmod(F.xxhash64("tree", F.lit(v)), F.lit(SIGNATURE)).cast("int")) for v in range(VALUES)]
    return (sets.select("row_key", "component", "values", F.explode(F.sequence(F.lit(0), F.lit(LONG_TREES - 1))).alias("tree"))
                .select("tree", F.xxhash64("tree", *picks).alias("node"), "row_key", "component"))


def _typical_sets(large: DataFrame, sets: DataFrame) -> DataFrame:
    """node and hub, the member that agrees best with the commonest signature values of the node."""
    members = large.select("node", "row_key", "size").join(sets, "row_key")
    some = members.where(F.pmod(F.xxhash64("row_key", "node"), F.ceil(F.col("size") / NODE_SETS)) == 0)
    common = some.groupBy("node").agg(F.array(*[F.mode(F.get("values", F.lit(i))) for i in range(SIGNATURE)]).alias("common"))
    agreeing = sum((F.get("values", F.lit(i)) == F.get("common", F.lit(i))).cast("int") for i in range(SIGNATURE))
    best = F.max(F.struct(agreeing.alias("agreeing"), "row_key")).alias("best")
    return members.join(common, "node").groupBy("node").agg(best).select("node", F.col("best.row_key").alias("hub"))


def root_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tree, node, row_key) with 2 to about ``NODE_SETS`` members for each node, and the same of the nodes too large for that.

    The first result holds the large nodes too, in parts that share the node's most typical set.
    ``sets`` holds row_key and values, one row per distinct set.
    """
    roots = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), F.xxhash64(F.lit(t), F.get("values", F.lit(t)))
                                         .alias("node")) for t in range(TREES)])).alias("n")
    members = sets.select(roots, "row_key").select("n.tree", "n.node", "row_key")
    sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("size"))
    sized = stored(members.join(sizes.where("size > 1"), "node"), "path-roots")
    small = sized.where(F.col("size") <= NODE_SETS).select("tree", "node", "row_key")
    large = sized.where(F.col("size") > NODE_SETS)
    # Every part of a large node holds the typical set, so all of its copies are connected.
    parts = F.ceil(F.col("size") / (NODE_SETS // 2))
    part = F.when(F.col("row_key") == F.col("hub"), F.sequence(F.lit(0).cast("bigint"), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("row_key", "node"), parts)))
    dealt = (large.join(_typical_sets(large, sets), "node", "left").select("tree", "node", "row_key", F.explode(part).alias("part"))
                  .select("tree", F.xxhash64("node", "part").alias("node"), "row_key"))
    return small.unionByName(dealt), large.select("tree", "node", "row_key")


def _apart(members: DataFrame) -> DataFrame:
    """``members`` (node, component and more) of the nodes that hold several components.

    Adds the node's largest component (main), its size and the number of members outside it (waiting).
    """
    counts = members.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
    nodes = (counts.groupBy("node").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
                   .select("node", F.col("main.component").alias("main"), F.col("main.n").alias("linked"),
                           (F.col("size") - F.col("main.n")).alias("waiting")).where("waiting > 0"))
    return members.join(nodes, "node")


def unlinked_paths(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Cells (tree, node, row_key, component) in which the sets that are still apart in large nodes meet on longer paths.

    ``large`` has the columns tree, node, row_key and component, ``sets`` row_key and values.
    """
    open_sets = _apart(large).select("row_key", "component").distinct()
    members, cells = _long_paths(open_sets.join(sets, "row_key")), []
    for level in range(DEPTH + 1):
        members = stored(_apart(members), f"path-nodes-{level}")
        done = F.lit(True) if level == DEPTH else F.col("waiting") <= CELL_SETS
        cells.append(_cells(members.where(done)))
        if level < DEPTH:
            members = _branch(members.where(~done).select("tree", "node", "row_key", "component").join(sets, "row_key"), level)
    out = cells[0]
    for rows in cells[1:]:
        out = out.unionByName(rows)
    return out


def _cells(members: DataFrame) -> DataFrame:
    """The members of ``_apart`` in cells where all unconnected pairs of each node meet.

    A small node is one cell.  In others, what waits is cut into parts that meet each other and the parts of the main component.
    """
    size = F.col("linked") + F.col("waiting")
    apart, linked = F.ceil(F.col("waiting") / CELL_SETS), F.ceil(F.col("linked") / CELL_SETS)
    waits, dealt = F.col("component") != F.col("main"), F.xxhash64("row_key")
    part = F.when(size <= CELL_SETS, F.lit(0)).when(waits, F.pmod(dealt, apart)).otherwise(apart + F.pmod(dealt, linked))
    others = F.when(size <= CELL_SETS, F.lit(1)).when(waits, apart + linked).otherwise(apart)
    return (members.select("tree", "node", "row_key", "component", part.alias("part"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), others - 1)).alias("other"))
                   .select("tree", F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node"),
                           "row_key", "component"))


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by node so that no node is split between two tables."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        node = table["node"].to_numpy()
        cut = int(np.flatnonzero(node != node[-1])[-1]) + 1 if len(node) and node[0] != node[-1] else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def _likely_pairs(table: pa.Table, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the rows of a node that belong to different components and whose sketches agree in ``least`` of their values."""
    node, component = table["node"].to_numpy(), table["component"].to_numpy()
    values = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    rows, step = np.arange(len(node)), 0
    while True:
        step += 1
        rows = rows[rows + step < len(node)]
        rows = rows[node[rows] == node[rows + step]]
        if not len(rows):
            break
        apart = rows[component[rows] != component[rows + step]]
        for at in range(0, len(apart), 65536):
            some = apart[at:at + 65536]
            hit = some[(values[some] == values[some + step]).mean(axis=1) >= least]
            yield hit, hit + step


def _least_agreement(similarity: float) -> float:
    return similarity - MARGIN * (similarity * (1 - similarity) / SIGNATURE) ** 0.5


def _sketched(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """``members`` with their sketches, node by node."""
    return (members.join(sketches, "row_key").select("tree", "node", "row_key", "component", "sketch")
                   .repartition("node").sortWithinPartitions("node", "row_key"))


def likely_members(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Rows of ``members`` whose sketch comes near that of another component's set in the node.

    Different values share their lowest byte in 1 of 256 cases, which adds candidates but never loses one.
    """
    least = _least_agreement(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            near = np.zeros(table.num_rows, bool)
            for a, b in _likely_pairs(table, least):
                near[a] = near[b] = True
            yield from table.select(["tree", "node", "row_key", "component"]).filter(pa.array(near)).to_batches()

    return _sketched(members, sketches).mapInArrow(run, "tree int, node bigint, row_key bigint, component bigint")


def uncompared_members(members: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """(node, row_key, component) in which each likely pair of ``members`` that did not meet in tree 0 meets once.

    Similar sets share most trees.  Their ids and sketches are small, so repeats are found before full sets are moved.
    """
    least = _least_agreement(similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            tree, node = table["tree"].to_numpy(), table["node"].to_numpy()
            key, component = table["row_key"].to_numpy(), table["component"].to_numpy()
            for a, b in _likely_pairs(table, least):
                yield arrow_batch(tree=tree[a], node=node[a], a=key[a], a_component=component[a], b=key[b], b_component=component[b])

    pairs = _sketched(members, sketches).mapInArrow(
        run, "tree int, node bigint, a bigint, a_component bigint, b bigint, b_component bigint")
    once = (pairs.groupBy("a", "a_component", "b", "b_component").agg(F.min("tree").alias("tree"), F.min("node").alias("node"))
                 .where("tree > 0"))
    both = F.array(*[F.struct(F.col(x).alias("row_key"), F.col(f"{x}_component").alias("component")) for x in ("a", "b")])
    return once.select("node", F.inline(both)).distinct()


# ------------------------------------------------------------------ exact links

def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _similar_pairs(known: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each two of many sets are similar, from the product of their membership matrix with itself."""
    sizes = np.array([len(s) for s in known])
    found, at, holding = np.unique(np.concatenate(known), return_inverse=True, return_counts=True)
    owner, place = np.repeat(np.arange(len(known)), sizes), np.cumsum(holding > 1) - 1
    often = holding[at] > 1  # what only one set holds is shared with none
    owner, at = owner[often], place[at[often]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    shared = np.zeros((len(known), len(known)), np.int64)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, 4096):  # bounds the memory of very long texts
        some = slice(*np.searchsorted(at, [low, low + 4096]))
        holds = np.zeros((len(known), 4096), np.float32)
        holds[owner[some], at[some] - low] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def exact_links(members: DataFrame, full_sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that connect each node's sets as far as their exact similarity allows.

    ``members`` holds node, row_key and component; rows of one component are
    connected already and aren't compared.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            node, keys = table["node"].to_numpy(), table["row_key"].to_pylist()
            groups, known = table["component"].to_pylist(), [np.frombuffer(s, "<u8") for s in table["shingles"].to_pylist()]
            links: list[tuple[int, int]] = []
            for rows in np.split(np.arange(len(node)), np.flatnonzero(np.diff(node)) + 1):
                group = {i: groups[i] for i in rows.tolist()}
                if len(rows) > NODE_SETS:
                    own = np.array(list(group.values()))
                    near = _similar_pairs([known[i] for i in group], percent) & (own[:, None] != own)
                    for a, b in np.argwhere(np.triu(near)).tolist():
                        a, b = int(rows[a]), int(rows[b])
                        if group[a] != group[b]:
                            links.append((keys[a], keys[b]))
                            old, new = group[b], group[a]
                            group = {i: new if g == old else g for i, g in group.items()}
                    continue
                waiting = list(group)
                while waiting:
                    a = waiting.pop(0)
                    for b in waiting:
                        if group[a] != group[b] and _similar(known[a], known[b], percent):
                            links.append((keys[a], keys[b]))
                            old, new = group[b], group[a]
                            group = {i: new if g == old else g for i, g in group.items()}
            if links:
                a, b = zip(*links)
                yield arrow_batch(a=pa.array(a, pa.int64()), b=pa.array(b, pa.int64()))

    return (members.join(full_sets, "row_key").select("node", "row_key", "component", "shingles")
                   .repartition("node").sortWithinPartitions("node", "row_key")
                   .mapInArrow(run, "a bigint, b bigint"))


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """row_key and shingles of the ``wanted`` rows (row_key, doc_id, set_id), from their texts."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text, width) for text in utf8(batch["text"])]
        own = [xxhash.xxh3_128_digest(s.tobytes()) == i for s, i in zip(sets, batch["set_id"].to_pylist())]
        return arrow_batch(row_key=batch["row_key"], shingles=pa.array([s.tobytes() for s in sets], pa.binary())
                           ).filter(pa.array(own, pa.bool_()))

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = map_batches(texts.join(wanted, "doc_id").select("row_key", "set_id", "text"), run,
                        "row_key bigint, shingles binary")
    return found


def _components(links: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """row_key and component of every linked set but the first of each component, whose row_key names it.

    ``found`` holds an earlier result, which ``links`` extend.
    """
    if found is not None:
        links = links.unionByName(found.select(F.col("row_key").alias("a"), F.col("component").alias("b")))
    return component_stars(links).withColumnRenamed("node", "row_key")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose shingle sets share ``percent`` of their union, and group what is linked.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles,
    component_id (the smallest doc_id that links reach) and kept (whether the
    row is that document).  Documents without words are linked with nothing.
    A null doc_id can't be anyone's smallest; when a whole group has none,
    component_id is null and kept false.  Repeated rows are copies of each other and
    are returned one by one.  Other columns of ``docs`` are ignored.
    """
    rows = stored(shingle_signatures(docs, width), "shingle-signatures")
    classes = stored(rows.where("set_id IS NOT NULL").groupBy("set_id")
                         .agg(F.min("row_key").alias("row_key"), F.min("doc_id").alias("smallest")), "shingle-classes")
    sets = stored(rows.join(classes.select("row_key"), "row_key").select("row_key", "doc_id", "set_id", "values", "sketch"),
                  "distinct-sets")
    values, sketches = sets.select("row_key", "values"), sets.select("row_key", "sketch")
    nodes, large = root_nodes(values)
    members = stored(likely_members(nodes.withColumn("component", F.col("row_key")), sketches, percent / 100), "likely-members")

    def wanted(keys: DataFrame) -> DataFrame:
        return sets.join(keys.distinct(), "row_key").select("row_key", "doc_id", "set_id")

    def full_sets(some: DataFrame) -> DataFrame:
        return stored(_full_sets(docs, some, width).groupBy("row_key").agg(F.first("shingles").alias("shingles")), "full-sets")

    full = full_sets(wanted(members.select("row_key")))
    # The first tree connects most groups; the others compare only what it left apart and did not compare.
    first = members.where("tree = 0")
    links = stored(exact_links(first, full, percent), "links")
    found = _components(links)
    later = (members.drop("component").join(found, "row_key", "left")
                    .withColumn("component", F.coalesce("component", "row_key")))
    apart = later.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    later = uncompared_members(later.join(apart.select("node"), "node"), sketches, percent / 100)
    found = _components(stored(exact_links(later, full, percent), "links"), found)
    # Large nodes were compared with their typical sets only; what is still apart there meets on longer paths.
    large = large.join(found, "row_key", "left").withColumn("component", F.coalesce("component", "row_key"))
    cells = stored(likely_members(unlinked_paths(large, values), sketches, percent / 100), "unlinked-cells")
    # Few sets if any are still missing.  Stored, their number is known, so that no texts are moved for a short list.
    missing = stored(wanted(cells.select("row_key").join(full, "row_key", "left_anti")), "missing-sets")
    full = full.unionByName(full_sets(missing))
    last = stored(exact_links(cells, full, percent), "links")
    if not last.isEmpty():
        found = _components(last, found)

    labels = classes.join(found, "row_key", "left").withColumn("component", F.coalesce("component", "row_key"))
    smallest = labels.groupBy("component").agg(F.min("smallest").alias("component_id"))
    labels = labels.join(smallest, "component").select("set_id", "component_id")
    out = rows.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; texts without words all stay.

    Rows are told apart by their place and not by doc_id, so null and repeated ids lose no text.
    """
    row = "_".join(["row", *docs.columns])  # no column of docs can have this name
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicate_groups(keyed.select(F.col(row).alias("doc_id"), "text"), width, percent)
    return keyed.join(groups.where("kept").select(F.col("doc_id").alias(row)), row, "left_semi").drop(row)

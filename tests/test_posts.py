"""Post parsing, filters and the graph jobs, checked against brute force."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventflow.plans import graphs, posts, post_jobs


def _lines(spark, items):
    return spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(items)],
                                 "file string, line_no bigint, line string")


def _post(i, text, lang="en", **extra):
    # Made-up post objects for the test.
    obj = {"id": i, "created_at": "Mon Nov 02 00:00:17 +0000 2026",
           "user": {"id": 1, "screen_name": "a"}, "text": text, "lang": lang}
    obj.update(extra)
    return json.dumps(obj)


def test_phrase_and_language_filter(spark):
    items = [_post(1, "Data Science is fun"), _post(2, "science needs #data!"),
             _post(3, "data only"), _post(4, "data science für alle", "de"),
             _post(5, "#datascience"), _post(6, "database sciences"),
             _post(7, None), _post(8, "data science", None), _post(9, "data-science")]
    kept, _ = posts.capture(_lines(spark, items), ["data science"], ["en"])
    assert sorted(r["line_no"] for r in kept.collect()) == [1, 2, 9]


def test_classification(spark):
    items = [_post(1, "x"), '{"delete":{"status":{"id":1,"user_id":2}},"timestamp_ms":"1793577600000"}',
             '{"id": 3, "text": "trunc', "", "not json", "[1, 2]", '{"id": "4", "text": "y"}',
             _post(5, "y", entities={"hashtags": [{"text": "A"}, {"text": "b"}], "user_mentions": [{"id": 9}]})]
    c = posts.classify(_lines(spark, items))
    kinds = {r["line_no"]: r["kind"] for r in c.select("line_no", "kind").collect()}
    assert kinds == {1: "post", 2: "delete", 3: "reject", 4: "reject", 5: "reject", 6: "reject",
                     7: "reject", 8: "post"}
    p = {r["post_id"]: r for r in posts.posts_of(c).collect()}
    assert p[1]["created_at"] == dt.datetime(2026, 11, 2, 0, 0, 17)
    assert p[1]["hashtags"] == [] and p[5]["hashtags"] == ["A", "b"] and p[5]["mention_ids"] == [9]
    d = posts.deletes_of(c).first()
    assert d["post_id"] == 1 and d["user_id"] == 2


def test_dedupe_keeps_smallest_line(spark):
    items = [_post(1, "first"), _post(1, "second")]
    out = posts.dedupe_posts(posts.parse_posts(_lines(spark, items))).collect()
    assert len(out) == 1 and out[0]["text"] == "first"


def test_dedupe_moves_only_what_it_returns(spark):
    out = posts.dedupe_posts(posts.parse_posts(_lines(spark, [_post(1, "x")])))
    assert out.columns == ["post_id", "created_at", "user_id", "lang", "text", "reply_to_id", "hashtags", "mention_ids"]
    moved = next(x for x in out._jdf.queryExecution().optimizedPlan().toString().splitlines() if "min_by" in x)
    assert "mention_ids" in moved and "screen_name" not in moved and "retweet_of" not in moved


@pytest.fixture(scope="module")
def deduped(spark, small):
    return post_jobs.deduped(spark, small).persist()


def test_sessions_match_brute_force(deduped):
    got = {(r["user_id"], r["session_start"]): (r["session_end"], r["posts"])
           for r in posts.author_sessions(deduped).collect()}
    by_user = defaultdict(list)
    for r in deduped.where("user_id is not null and created_at is not null").collect():
        by_user[r["user_id"]].append(r["created_at"])
    want = {}
    gap = dt.timedelta(minutes=30)
    for u, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                want[(u, start)] = (prev, n)
                start, n = t, 0
            n += 1
            prev = t
        want[(u, start)] = (prev, n)
    assert got == want


def _brute_threads(pairs):
    parent = {p: r for p, r in pairs}
    out = {}
    for node in parent:
        path, seen, cur = [node], {node}, node
        while parent.get(cur) in parent:
            cur = parent[cur]
            if cur in seen:
                cycle = path[path.index(cur):]
                root = min(cycle)
                out[node] = (root, path.index(root))
                break
            seen.add(cur)
            path.append(cur)
        else:
            out[node] = (cur, len(path) - 1)
    return out


def test_reply_threads_match_brute_force(spark, deduped):
    got = {r["post_id"]: (r["root_id"], r["depth"]) for r in graphs.reply_threads(deduped).collect()}
    pairs = [(r["post_id"], r["reply_to_id"]) for r in deduped.select("post_id", "reply_to_id").collect()]
    assert got == _brute_threads(pairs)


def test_reply_threads_with_cycle(spark):
    # Made-up reply links: 1<-2<-3 chain, a cycle 10->11->12->10 with a tail 13->12,
    # and a reply to a post outside the capture.
    pairs = [(1, None), (2, 1), (3, 2), (10, 12), (11, 10), (12, 11), (13, 12), (20, 99)]
    df = spark.createDataFrame(pairs, "post_id bigint, reply_to_id bigint")
    got = {r["post_id"]: (r["root_id"], r["depth"]) for r in graphs.reply_threads(df).collect()}
    assert got == _brute_threads(pairs)


def test_hashtag_components_match_union_find(deduped):
    got = {r["hashtag"]: (r["component"], r["size"]) for r in graphs.hashtag_components(deduped).collect()}
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in deduped.select("hashtags").collect():
        tags = sorted({t.lower() for t in r["hashtags"] if t is not None})
        for t in tags:
            parent.setdefault(t, t)
        for t in tags[1:]:
            a, b = find(tags[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {}
    for members in groups.values():
        comp = min(members, key=lambda s: s.encode("utf-8"))
        for t in members:
            want[t] = (comp, len(members))
    assert got == want


@pytest.mark.parametrize("co_partition", [False, True])
def test_mention_rank_matches_power_iteration(deduped, co_partition):
    import numpy as np
    got = {r["user_id"]: r["rank"] for r in graphs.mention_rank(deduped, co_partition).collect()}
    rows = deduped.select("post_id", "user_id", "reply_to_id", "mention_ids").collect()
    author = {r["post_id"]: r["user_id"] for r in rows}
    nodes, w = set(), defaultdict(float)
    for r in rows:
        if r["user_id"] is not None:
            nodes.add(r["user_id"])
    for r in rows:
        a = r["user_id"]
        if a is None:
            continue
        for b in set(m for m in r["mention_ids"] if m is not None):
            nodes.add(b)
            if a != b:
                w[(a, b)] += 1
        b = author.get(r["reply_to_id"]) if r["reply_to_id"] is not None else None
        if b is not None:
            nodes.add(b)
            if a != b:
                w[(a, b)] += 1
    ids = sorted(nodes)
    idx = {u: i for i, u in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for (a, b), x in w.items():
        m[idx[b], idx[a]] += x
        out[idx[a]] += x
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        nr = 0.15 / n + 0.85 * (m @ share + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-14:
            r = nr
            break
        r = nr
    assert set(got) == set(ids)
    assert max(abs(got[u] - r[idx[u]]) for u in ids) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_language_model_held_out_accuracy(spark, mid):
    from eventflow.plans import langid
    p = post_jobs.deduped(spark, mid)
    _, report = langid.train(p)
    row = report.first()
    assert row["held_out"] > 0 and row["accuracy"] >= 0.9


def test_deletes_merge_incrementally(spark, small):
    import tempfile

    from eventflow.sources.tables import read_table
    lines = read_table(spark, small, "post_lines")
    files = sorted(r[0] for r in lines.select("file").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    store = tempfile.mkdtemp(prefix="posts-store-")
    post_jobs.post_deletes_apply(spark, lines.where(F.col("file").isin(first)), store)
    two_step = post_jobs.post_deletes_apply(spark, lines.where(F.col("file").isin(second)), store)
    again = post_jobs.post_deletes_apply(spark, lines.where(F.col("file").isin(second)), store)
    one_shot = post_jobs.post_deletes_apply(spark, lines, tempfile.mkdtemp(prefix="posts-store-"))
    ids = {r["post_id"] for r in one_shot.collect()}
    assert {r["post_id"] for r in two_step.collect()} == ids
    assert {r["post_id"] for r in again.collect()} == ids


def test_notice_times_junk_and_session_time_zone(spark, small):
    lines = spark.read.parquet(f"{small}/post_lines.parquet")
    notices = posts.deletes_of(posts.classify(lines))
    assert notices.count() > 0 and notices.where("notice_time IS NULL").count() == 0
    # Made-up lines.
    odd = ['{"id":1} junk', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1}] x', '{"id":1},0] x', ' {"id":3} ']
    kinds = posts.classify(spark.createDataFrame([("f", i, t) for i, t in enumerate(odd)], "file string, line_no long, line string"))
    assert [r.kind for r in kinds.orderBy("line_no").collect()] == ["reject"] * 5 + ["post"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    one = spark.createDataFrame([("Mon Nov 02 00:00:17 +0000 2026",)], "c string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = one.select(posts.parse_created_at(F.col("c")).cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert seconds == 1793577617


def test_accounts_mentioned_without_an_author_are_ranked(spark):
    posts = spark.createDataFrame([(1, 10, None, [20]), (2, None, 1, [30, None]), (3, None, None, None)],
                                  "post_id long, user_id long, reply_to_id long, mention_ids array<long>")
    nodes, edges = graphs.mention_graph(posts)
    assert {r.node for r in nodes.collect()} == {10, 20, 30}
    assert [(r.a, r.b, r.w) for r in edges.collect()] == [(10, 20, 1)]


def _job_over(spark, monkeypatch, job, items):
    """Rows of ``job`` over made-up lines, and the parsed posts it brings together by id."""
    moved, dedupe = [], posts.dedupe_posts
    monkeypatch.setattr(post_jobs, "_lines", lambda *_: _lines(spark, items))
    monkeypatch.setattr(posts, "dedupe_posts", lambda p: moved.append(p) or dedupe(p))
    return job(spark, "").collect(), moved[0]


def test_only_matching_texts_are_moved_for_hourly_phrases(spark, monkeypatch):
    items = [_post(1, "data science"), _post(1, "another text"), _post(2, "another text"), _post(2, "data science"),
             _post(3, "science of data", "de"), _post(4, "data science", created_at=None), _post(5, None), _post(6, "Science, data", None),
             _post(7, "big DATA science"), _post(7, "big DATA science"), "", '{"text": "data science"}']
    rows, moved = _job_over(spark, monkeypatch, post_jobs.post_phrase_hourly_job, items)
    # Of post 2 the first copy counts, which doesn't match.
    assert [(r.hour, r.phrase, r.posts) for r in rows] == [(dt.datetime(2026, 11, 2), "data science", 2)]
    assert sorted(r.line_no for r in moved.where("text IS NOT NULL").collect()) == [1, 4, 6, 9, 10]


def test_sessions_need_no_texts_and_no_join(spark, monkeypatch):
    def at(i, minute, second, user=1):
        return _post(i, "x", created_at=f"Mon Nov 02 {minute // 60:02}:{minute % 60:02}:{second:02} +0000 2026", user={"id": user})

    items = [at(1, 0, 0), at(2, 30, 0), at(3, 60, 1), at(3, 200, 0), at(4, 60, 1), at(5, 89, 59), at(6, 119, 59), at(7, 150, 0),
             at(8, 5, 0, None), _post(9, "x", created_at=None), at(10, 5, 0, 2)]
    rows, moved = _job_over(spark, monkeypatch, post_jobs.post_author_sessions_job, items)
    assert "text" not in moved.columns
    found = sorted((r.user_id, r.session_start.strftime("%H:%M:%S"), r.session_end.strftime("%H:%M:%S"), r.posts) for r in rows)
    assert found == [(1, "00:00:00", "00:30:00", 2), (1, "01:00:01", "01:59:59", 4), (1, "02:30:00", "02:30:00", 1),
                     (2, "00:05:00", "00:05:00", 1)]
    plan = posts.author_sessions(posts.dedupe_posts(moved))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


@pytest.mark.parametrize("gap, sessions", [(0, 3), (0.5, 2), (7200, 1)])
def test_sessions_of_other_gaps(spark, gap, sessions):
    rows = spark.sql("SELECT 1L AS user_id, id AS post_id, timestamp_micros(x) AS created_at FROM VALUES "
                     "(1L, -1L), (2L, -1L), (3L, 499999L), (4L, 5000000L) AS t(id, x)")
    assert posts.author_sessions(rows, gap).count() == sessions

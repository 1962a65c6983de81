"""Post parsing against Python's json module, line by line."""

import datetime as dt
import json
import os

import pytest

from eventflow.plans import posts
from eventflow.sources.tables import read_table


def _expected(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return "reject", None
    if not isinstance(obj, dict):
        return "reject", None
    if "delete" in obj:
        return "delete", None
    pid = obj.get("id")
    if not isinstance(pid, int) or isinstance(pid, bool) or not -(1 << 63) <= pid < (1 << 63):
        return "reject", None
    return "post", obj


def _created(s):
    if not isinstance(s, str):
        return None
    try:
        return dt.datetime.strptime(s, "%a %b %d %H:%M:%S +0000 %Y")
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_parse_matches_python_json(spark, data_root, which):
    folder = os.path.join(data_root, which)
    lines = read_table(spark, folder, "post_lines")
    c = posts.classify(lines)
    kinds = {(r["file"], r["line_no"]): r["kind"] for r in c.select("file", "line_no", "kind").collect()}
    parsed = {(r["file"], r["line_no"]): r for r in posts.posts_of(c).collect()}
    for r in lines.collect():
        key = (r["file"], r["line_no"])
        kind, obj = _expected(r["line"])
        assert kinds[key] == kind, (key, r["line"][:200])
        if kind != "post":
            continue
        p = parsed[key]
        assert p["post_id"] == obj["id"]
        if isinstance(obj.get("text"), str) or obj.get("text") is None:
            assert p["text"] == obj.get("text"), key
        if isinstance(obj.get("lang"), str) or obj.get("lang") is None:
            assert p["lang"] == obj.get("lang"), key
        assert p["created_at"] == _created(obj.get("created_at")), key
        ents = obj.get("entities") or {}
        tags = [h.get("text") for h in ents.get("hashtags") or []]
        assert p["hashtags"] == tags, key
        mentions = [m.get("id") for m in ents.get("user_mentions") or []]
        assert p["mention_ids"] == mentions, key
        assert p["reply_to_id"] == obj.get("in_reply_to_status_id"), key
        assert p["user_id"] == (obj.get("user") or {}).get("id"), key


def _python_posts(spark, folder):
    """Deduplicated posts and deleted ids, parsed in Python."""
    rows = read_table(spark, folder, "post_lines").collect()
    best, deleted = {}, set()
    for r in sorted(rows, key=lambda r: (r["file"], r["line_no"])):
        kind, obj = _expected(r["line"])
        if kind == "delete":
            d = obj if obj else json.loads(r["line"])
            sid = ((d.get("delete") or {}).get("status") or {}).get("id") if isinstance(d.get("delete"), dict) else None
            if isinstance(sid, int):
                deleted.add(sid)
        if kind == "post" and obj["id"] not in best:
            best[obj["id"]] = obj
    return best, deleted


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def _words(text):
    import re
    return {w for w in re.split(r"[^\w]+", text.lower()) if w}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_post_reports_match_python(spark, data_root, which):
    from collections import Counter, defaultdict

    from eventflow.plans import post_jobs
    folder = os.path.join(data_root, which)
    best, deleted = _python_posts(spark, folder)

    # Language shares per hour.
    per = Counter()
    for o in best.values():
        t = _created(o.get("created_at"))
        if t is not None:
            per[(_hour(t), o.get("lang"))] += 1
    got = {(r["hour"], r["lang"]): r["posts"] for r in post_jobs.post_lang_share_job(spark, folder).collect()}
    assert got == dict(per)

    # Phrase counts per hour.
    want = Counter()
    for o in best.values():
        t = _created(o.get("created_at"))
        if t is not None and isinstance(o.get("text"), str) and o.get("lang") == "en" \
                and {"data", "science"} <= _words(o["text"]):
            want[_hour(t)] += 1
    got = {r["hour"]: r["posts"] for r in post_jobs.post_phrase_hourly_job(spark, folder).collect()}
    assert got == dict(want)

    # Top hashtags per day.
    tags = defaultdict(Counter)
    for o in best.values():
        t = _created(o.get("created_at"))
        if t is None:
            continue
        hs = {h.get("text").lower() for h in ((o.get("entities") or {}).get("hashtags") or [])
              if isinstance(h.get("text"), str)}
        for h in hs:
            tags[t.date()][h] += 1
    want_top = {}
    for day, c in tags.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        for i, (h, n) in enumerate(ranked, 1):
            want_top[(day, i)] = (h, n)
    got = {(r["day"], r["rank"]): (r["hashtag"], r["posts"]) for r in post_jobs.post_hashtag_top_job(spark, folder).collect()}
    assert got == want_top

    # Author activity.
    acts = defaultdict(lambda: [0, 0])
    for o in best.values():
        uid = (o.get("user") or {}).get("id")
        if uid is not None:
            acts[uid][0] += 1
            acts[uid][1] += o.get("in_reply_to_status_id") is not None
    got = {r["user_id"]: [r["posts"], r["replies"]] for r in post_jobs.post_author_activity_job(spark, folder).collect()}
    assert got == dict(acts)

    # Deletions applied.
    remaining = {r["post_id"] for r in post_jobs.post_deletes_apply_job(spark, folder).collect()}
    assert remaining == set(best) - deleted


def test_post_stream_counts_match_python(spark, small):
    from collections import defaultdict

    from eventflow.streaming import jobs as stream_jobs
    seen, deleted = defaultdict(set), set()
    for r in read_table(spark, small, "post_lines").collect():
        kind, obj = _expected(r["line"])
        if kind == "post":
            lang = obj.get("lang") if isinstance(obj.get("lang"), str) else None
            seen[lang].add(obj["id"])
        elif kind == "delete":
            sid = ((json.loads(r["line"]).get("delete") or {}).get("status") or {}).get("id")
            if isinstance(sid, int):
                deleted.add(sid)
    want = {lang: (len(ids), len(ids & deleted)) for lang, ids in seen.items()}
    got = {r["lang"]: (r["posts"], r["deleted"]) for r in stream_jobs.post_stream_counts_job(spark, small).collect()}
    assert got == want

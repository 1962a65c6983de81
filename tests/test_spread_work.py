"""Work that must stay spread over tasks, or be done once, however large the input; all rows are made up."""

from eventflow.plans import graphs, langid, posts
from eventflow.session import spread


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_grow_with_the_splits_of_the_input(spark):
    few, many = (spread(spark.range(100).repartition(n)).rdd.getNumPartitions() for n in (8, 16))
    assert 8 < few < many


def test_each_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("f", 1, '{"id": 1}'), ("f", 2, "no post")], "file string, line_no long, line string")
    ids = posts.parse_posts(spread(lines)).select("post_id")
    assert _plan(ids).count("from_json") == 1
    assert [r.post_id for r in ids.collect()] == [1]


def test_ranks_do_not_pass_through_the_driver(spark, monkeypatch):
    kept, checkpoint = [], graphs._cp
    monkeypatch.setattr(graphs, "_cp", lambda df: kept.append(df) or checkpoint(df))
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1)], "a long, b long, w long")
    graphs.pagerank(nodes, edges)
    rounds = [_plan(df) for df in kept if "next" in df.columns]
    assert rounds and not any("Broadcast" in plan for plan in rounds)


def test_terms_of_a_text_are_counted_once(spark):
    rows = [(i, lang, text) for i, (lang, text) in enumerate([("en", "the cat sat"), ("de", "die Katze saß")] * 20)]
    _, report = langid.train(spark.createDataFrame(rows, "post_id long, lang string, text string"))
    assert "split(" not in _plan(report)
    assert report.first().accuracy == 1.0

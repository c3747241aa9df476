"""URL, page and embedding operators. All pages and vectors are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.llm import near_vectors, nearest, pages, urls


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("http://WWW.Example.com/en/1?x", "www.example.com", "/en/1", "www.example.com/en/"),
        ("https://blog.example.com/en/1", "blog.example.com", "/en/1", "example.com/en/"),
        ("https://example.com/de", "example.com", "/de", "com/"),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://a.net/fr/#top", "a.net", "/fr/", "net/fr/"),
        ("http://a.com?x=/en/", "a.com", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
    ],
)
def test_rules(spark, url, host, path, rule):
    model = urls.UrlModel(["http://a-b.com/", "http://ab.com/"] * 20, np.array([1, 0] * 20))
    row = urls.judge_urls(spark.createDataFrame([(url, "x")], "url string, rule string"), model).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == (urls.RULES[rule] if rule else row.verdict) and row.verdict in ("allow", "block")


def test_the_model_blocks_unlisted_hosts(spark, tables_dir):
    rows = urls.page_url_verdicts(spark, tables_dir).where("rule IS NULL AND host <> ''").collect()
    unwanted = [any(t in r.host.replace("-", ".").split(".") for t in urls.UNWANTED_TERMS) for r in rows]
    assert sum(u == (r.verdict == "block") for u, r in zip(unwanted, rows)) > 0.95 * len(rows)


def test_main_text_of_another_layout(spark, tables_dir):
    page = """<body><div id=top><a href=/>Home</a> <a href=/a>About us</a></div><div class="cookie-bar"><p>We use cookies.</p></div>
    <div class="story"><h2>Why rivers bend</h2><p>Water on the outside of a curve runs faster, and it carries off more&nbsp;soil.
    <p>Over many years, the curve grows &amp; grows, until the river cuts through its neck.</p></div>
    <div id="comments"><div class=comment><p>Thanks for sharing this, I learned a lot from it.</p></div></div>
    <form><label>Your mail</label><input></form><div class=footer>River News</div><script>var a="</p>"</script>"""
    given = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    odd = spark.createDataFrame([(-1, None, page), (-2, None, None), (-3, "u", ""), (-4, "u", "<p")], given.schema)
    found = {r.page_id: r for r in pages.extract_main_text(given.union(odd)).where("page_id < 0").collect()}
    assert found[-1].text.split("\n") == [
        "Why rivers bend",
        "Water on the outside of a curve runs faster, and it carries off more soil.",
        "Over many years, the curve grows & grows, until the river cuts through its neck.",
    ]
    assert found[-1].n_chars == len(found[-1].text)
    assert found[-2].text == found[-3].text == "" and found[-2].n_chars == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * rng.uniform(0.05, 0.5, (60, 1))
    rows = [(i, [float(x) for x in v], i % 2 if i < 150 else (i - 150) % 2) for i, v in enumerate(np.vstack([base, near]))]
    rows += [(300 + i, rows[0][1], 0) for i in range(5)] + [rows[3], rows[3]]
    return rows + [(400, None, 0), (401, [0.0] * 16, 0), (402, [float("nan")] * 16, 0), (403, [None] * 16, 0), (404, rows[0][1], None)]


def test_near_vectors_match_brute_force(spark, vectors):
    usable = [i for i, (_, v, label) in enumerate(vectors) if label is not None and v and v[0] and v[0] == v[0]]
    unit = {i: np.array(vectors[i][1]) / np.linalg.norm(vectors[i][1]) for i in usable}
    links, group = Counter(), [v[0] for v in vectors]
    for a in usable:
        for b in usable:
            if a != b and vectors[a][2] == vectors[b][2] and unit[a] @ unit[b] >= 0.93:
                links[a] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    expected = sorted((v[0], links[i], group[i], v[0] == group[i]) for i, v in enumerate(vectors))
    rows = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit("x"))
    for part_rows in (20_000, 25):
        found = near_vectors.near_vectors(rows, part_rows=part_rows).collect()
        assert sorted(tuple(r) for r in found) == expected


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(12_000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    found = nearest.nearest(rows, F.col("vec_id") % 100 == 0, count=10).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10]) & set(part.vec_id))
        assert part["rank"].tolist() == list(range(1, 11)) and np.allclose(part.score, scores[part.vec_id])
    assert hits >= 0.9 * 10 * 120


def test_nearest_with_few_candidates_and_ties(spark, vectors):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (2, [1.0, 0.0]), (1, [1.0, 0.0]), (3, None), (4, [0.0, 0.0])], "vec_id long, embedding array<double>")
    found = nearest.nearest(rows, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert nearest.nearest(rows.limit(0), F.lit(True)).count() == 0
    assert near_vectors.near_vectors(rows.limit(0).withColumn("label", F.lit(1))).count() == 0


def test_repeated_rows_take_one_place_each(spark):
    data = np.random.default_rng(3).normal(size=(60, 8))
    once = [(i, v.tolist()) for i, v in enumerate(data)]
    rows = spark.createDataFrame(once * 2 + once[:1] * 20 + [(0, (-data[0]).tolist())], "vec_id long, embedding array<double>")
    found = [tuple(r)[:3] for r in nearest.nearest(rows, F.col("vec_id") < 2, count=10, recall=1.0).collect()]
    best = lambda i, v: [int(j) for j in np.argsort(-(data @ v)) if j != i][:10]
    expected = [(i, n, j) for i, v in ((0, data[0]), (0, -data[0])) for n, j in enumerate(best(i, v), 1)]
    assert sorted(f for f in found if f[0] == 0) == sorted(expected)
    assert len({f[2] for f in found if f[0] == 1}) == 10


def test_vectors_of_each_length_find_each_other(spark):
    data = {i: np.random.default_rng(i).normal(size=8 if i < 40 else 5) for i in range(60)} | {60: np.ones(9)}
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in data.items()], "vec_id long, embedding array<double>")
    found = nearest.nearest(rows, F.col("vec_id") % 20 == 0, count=10, recall=1.0).collect()
    expected = []
    for query in (0, 20, 40, 60):
        scores = {i: v @ data[query] for i, v in data.items() if i != query and len(v) == len(data[query])}
        expected += [(query, n, i) for n, i in enumerate(sorted(scores, key=scores.get, reverse=True)[:10], 1)]
    assert sorted(tuple(r)[:3] for r in found) == expected

"""URL verdicts on whole tables, and on hosts that the model has not seen. Hosts are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.llm import urls


def plainly_judged(url):
    """Host, path and rule of a URL, by string operations only."""
    _, mark, rest = (url or "").partition("://")
    ends = [rest.index(c) for c in "?#" if c in rest]
    place = rest[: min(ends, default=len(rest))] if mark else ""
    host, slash, path = place.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = []
    for rule in urls.RULES:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rules_on_whole_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()
    found = urls.page_url_verdicts(spark, folder).collect()
    assert sorted(repr((r.page_id, r.host, r.path, r.rule)) for r in found) == sorted(repr((p.page_id, *plainly_judged(p.url))) for p in pages)
    assert all(r.verdict == urls.RULES[r.rule] if r.rule else r.verdict in ("allow", "block") for r in found)


def test_hosts_that_the_model_has_not_seen(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.1", "pages.parquet")).select("url", F.lit(0).alias("unwanted"))
    known = pages.where(~F.col("url").rlike("|".join(urls.UNWANTED_TERMS)))
    model = urls.fit_urls(known, terms=urls.UNWANTED_TERMS)
    wanted = ["well-known-news.example.org", "city-library.example.org", "my-garden-tips.co.uk", "example.org"]
    unwanted = ["porn.example.org", "bets.example.org", "best-casino.example.org"]
    assert model.unwanted([f"https://{h}/a" for h in wanted + unwanted]).tolist() == [False] * 4 + [True] * 3
    made, labels = urls.composed_urls([r.url for r in known.where("url IS NOT NULL").collect()], urls.UNWANTED_TERMS, np.random.default_rng(1))
    right = model.unwanted(made) == np.array(labels, bool)
    assert right.mean() > 0.95


def test_pages_without_urls(spark):
    rows = spark.createDataFrame([(None, 1), (None, 1), ("", 2)], "url string, host int")
    model = urls.fit_urls(rows.limit(0).select("url", F.lit(0).alias("unwanted")), terms=urls.UNWANTED_TERMS)
    assert [(r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(rows, model).collect()] == [("", "", None, "allow")] * 3
    assert urls.judge_urls(rows.limit(0), model).count() == 0

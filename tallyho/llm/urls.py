"""URL filtering: curated host and path rules first, boosted trees over lexical features for the rest.

The trees learn from labelled URLs what unwanted addresses look like, so that they also
catch hosts that no list names yet. Their strongest evidence are suffix statistics: how often
URLs were unwanted whose host ends alike, or has a name that ends alike.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyho.llm.boosting import BoostedTrees
from tallyho.llm.sampling import hashed_sample
from tallyho.plans.tables import read_table

#: Host and path prefixes with their verdicts. A host stands for its subdomains too; the longest fitting rule wins.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: Words in a host name that mark a URL as unwanted when the training labels are made.
UNWANTED_TERMS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "torrent", "warez", "xxx")
#: URLs that the trees are fitted on, at most, before others are composed of them.
TRAINING_URLS = 20_000
#: Letters at the end of a name that its statistics go by.
ENDING = 5
#: Wanted URLs that each ending is credited with, so that few sightings prove little; unknown ones count as wanted.
_CREDIT = 4

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The host of a URL in lower case (A-Z); empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule whose host is ``host`` or a parent of it and whose path begins ``path``; else null."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = (host == name) | host.endswith("." + name)
        found.append(F.when(fits & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path as :func:`url_host` and :func:`url_path` give them."""
    host, path = re.match(_PARTS, url or "").groups() if "://" in (url or "") else ("", "")
    return host.lower(), path


def endings(host: str) -> list[str]:
    """The host's top-level domain, and the ends of the names before it."""
    names = host.split(".")
    return ["." + names[-1], *(name[-ENDING:] for label in names[:-1] for name in label.split("-") if name)]


def lexical_features(url: str | None, suffixes: dict[str, float]) -> list[float]:
    """Length, depth, digits, entropy and parameters of a URL, and how often URLs of such ``suffixes`` were unwanted."""
    url = url or ""
    host, path = split_url(url)
    top, *names = (suffixes.get(end, 0.0) for end in endings(host))
    counts = Counter(url)
    entropy = -sum(n / len(url) * math.log2(n / len(url)) for n in counts.values())
    letters = max(1, len(host))
    return [
        len(url),
        len(host),
        path.count("/"),
        host.count("."),
        sum(c.isdigit() for c in url) / max(1, len(url)),
        sum(c.isdigit() for c in host) / letters,
        entropy,
        url.count("=") + url.count("&"),
        top,
        max(names, default=0.0),
        min(names, default=0.0),
    ]


def composed_urls(urls: Sequence[str], terms: Sequence[str], rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """URLs made of the names in ``urls``, in all shapes of hosts, and whether one of the unwanted ``terms`` is among them."""
    names = sorted({n for url in urls for n in re.findall("[a-z]{3,}", " ".join(split_url(url)).lower())} - set(terms)) or ["site"]

    def pick() -> str:
        """A name of the given URLs or, as often, one that no URL has: its letters in another order."""
        name = names[rng.integers(len(names))]
        return name if rng.random() < 0.5 else "".join(rng.permutation(list(name)))

    made, labels = [], []
    for url in urls:
        host, path = split_url(url)
        top = host.rpartition(".")[2] or "org"
        for unwanted in (0, 1):
            last = terms[rng.integers(len(terms))] if unwanted else pick()
            name = (last, f"{pick()}-{last}", f"{last}-{pick()}", f"{pick()}{last}", f"{pick()}-{pick()}-{last}")[rng.integers(5)]
            made.append(f"https://{name}.{pick()}.{top}{path}" if rng.random() < 0.5 else f"https://{name}.{top}{path}")
            labels.append(unwanted)
    return made, labels


class UrlModel:
    """Boosted trees over lexical features, with the suffix statistics of their training URLs."""

    def __init__(self, urls: Sequence[str | None], unwanted: np.ndarray):
        # The trees are fitted on one half of the URLs with the statistics of the other, as new URLs will meet them.
        half = np.random.default_rng(0).random(len(unwanted)) < 0.5
        fitted = [self.features(np.array(urls, object)[~part], self._shares(urls, unwanted, part)) for part in (half, ~half)]
        labels = [np.asarray(unwanted, float)[~part] for part in (half, ~half)]
        self.trees = BoostedTrees.fit(np.concatenate(fitted), np.concatenate(labels))
        self.suffixes = self._shares(urls, unwanted, half | ~half)

    def _shares(self, urls: Sequence[str | None], unwanted: np.ndarray, part: np.ndarray) -> dict[str, float]:
        seen, bad = Counter(), Counter()
        for at in np.flatnonzero(part):
            for end in set(endings(split_url(urls[at])[0])):
                seen[end] += 1
                bad[end] += int(unwanted[at])
        return {end: bad[end] / (n + _CREDIT) for end, n in seen.items()}

    def features(self, urls: Iterable[str | None], suffixes: dict[str, float] | None = None) -> np.ndarray:
        suffixes = self.suffixes if suffixes is None else suffixes
        return np.array([lexical_features(u, suffixes) for u in urls], float).reshape(-1, 11)

    def unwanted(self, urls: Iterable[str | None]) -> np.ndarray:
        """Whether each URL looks unwanted."""
        return self.trees.margin(self.features(urls)) > 0


def fit_urls(labelled: DataFrame, limit: int = TRAINING_URLS, terms: Sequence[str] = ()) -> UrlModel:
    """A model fitted on up to ``limit`` rows of ``labelled(url, unwanted)``, chosen by a hash of the URL.

    With ``terms``, hosts with and without these unwanted names are composed of the sampled URLs and
    fitted on as well. Without any row, the model allows every URL.
    """
    known = labelled.where(F.col("url").isNotNull() & F.col("unwanted").isNotNull()).select("url", "unwanted")
    rows = hashed_sample(known, "url", limit).toArrow()
    urls, unwanted = rows["url"].to_pylist(), rows["unwanted"].to_numpy()
    if terms:
        made, labels = composed_urls([u for u, bad in zip(urls, unwanted) if not bad], terms, np.random.default_rng(0))
        urls, unwanted = urls + made, np.concatenate([unwanted, np.array(labels, int)])
    return UrlModel(urls, unwanted)


def judge_urls(pages: DataFrame, model: UrlModel, rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each ``url``.

    The verdict is that of the longest fitting rule, else the model's. Null and malformed URLs
    have an empty host and path and are judged by the model. Columns of those four names are replaced.
    """

    @arrow_udf("boolean")
    def unwanted(urls: pa.Array) -> pa.Array:
        return pa.array(model.unwanted(urls.to_pylist()))

    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    listed = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    guessed = F.when(unwanted("url"), F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("verdict", F.coalesce(listed, guessed))


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict on the URL of every row of ``pages``.

    The table has no labels for URLs, so training URLs are labelled by whether their host
    holds one of ``UNWANTED_TERMS`` as a word, and further hosts are composed with these terms.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    term = rf"(^|[.-])({'|'.join(UNWANTED_TERMS)})([.-]|$)"
    labelled = pages.select("url", url_host(F.col("url")).rlike(term).cast("int").alias("unwanted"))
    return judge_urls(pages, fit_urls(labelled, terms=UNWANTED_TERMS))

"""Inputs that need special care. All texts, pages and labels are made up for the tests."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyho.llm import packing, pages, quality, repeats, simhash, tokens
from tallyho.llm.components import connected_components


def test_words_end_where_the_tokenizer_ends_them():
    path = tokens.default_tokenizer()
    whole = Tokenizer.from_file(path)
    encoder = tokens.WordIds(path)
    for text in ("BELEDİYESİ.", "İ,", "Ankara.", "OKUL.", "i̇.", "á. b", "5. x", "été,", "ΑΣ.", "ß.", "Ǆ,"):
        ids = whole.encode(text, add_special_tokens=False).ids
        assert encoder.text(text) == b"".join(i.to_bytes(4, "little") for i in ids), text


@pytest.mark.parametrize("last", ["\u2028", "\u2029", "\u0085", "end\u2028"])
def test_a_line_separator_is_a_last_word_like_any_other(spark, tmp_path, last):
    spark.createDataFrame([(1, f" one two  {last} "), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in repeats.document_repeats(spark, str(tmp_path)).collect()}
    assert found[1].kept_sha256 == hashlib.sha256(f"one two {last}".encode()).hexdigest() and found[1].n_words == 3
    assert found[2].kept_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("rows", [[], [(1, 1), (2, 0)]])
def test_quality_without_usable_labels_is_undecided(spark, tmp_path, rows):
    long = "word " * quality.TRAINING_CHARS
    docs = spark.createDataFrame([(1, long), (2, long), (3, None), (4, ""), (4, "")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = quality.document_quality(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.score, r.predicted) for r in found) == [(i, 0.5, 1) for i in (1, 2, 3, 4, 4)]
    assert quality.good_documents(spark, docs, str(tmp_path)).count() == 5


PARTS = {
    "<noscript><p>Turn on scripts to read this page.</p></noscript>": [],
    "<select><option>Choose a country<option>France</select>": [],
    "<template><div><p>Template text that is never shown.</p></div></template>": [],
    "<object><param name=a><p>Your browser shows no films.</p></object>": [],
    "<svg><title>Chart</title><text>label</text></svg>": [],
    "<div><button>Send it</div>": [],
    '<form class="newsletter"><label>Your mail</label><input><button>Send</button></form>': [],
    "<figure><img src=a.png><figcaption>The river in spring, seen from the bridge.</figcaption></figure>": [
        "The river in spring, seen from the bridge."
    ],
    "<table><thead><tr><th>Year<th>Depth<tbody><tr><td>2001</td><td>3 m</td></tr></table>": ["Year", "Depth", "2001", "3 m"],
    "<blockquote>Rivers never stop.</blockquote>": ["Rivers never stop."],
    "<ul><li>First reason<li>Second <b>reason</b></ul>": ["First reason", "Second reason"],
}


def test_parts_of_an_article(spark, data_root):
    article = [
        "Why rivers bend",
        "Water on the outside of a curve runs faster, and it carries off more soil.",
        "Over many years, the curve grows and grows, until the river cuts through its neck.",
    ]
    page = """<nav class=menu><ul><li><a href=/>Home</a></li><li><a href=/a>About us</a></li><li><a href=/b>News</a></li></ul></nav>
    <article class="content"><h1>{}</h1><p>{}</p>%s<p>{}</p></article><footer class=footer><p>Copyright River News</p></footer>""".format(*article)
    given = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).select("page_id", "url", "html")
    made = spark.createDataFrame([(-1 - i, None, page % part) for i, part in enumerate(PARTS)] * 2, given.schema)
    found = pages.extract_main_text(given.union(made)).where("page_id < 0").collect()
    assert len(found) == 2 * len(PARTS)
    for row in found:
        part, inner = list(PARTS.items())[-1 - row.page_id]
        assert row.text.split("\n") == [*article[:2], *inner, article[2]], part


def test_packing_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string").withColumn("pack", F.lit(1))
    assert packing.pack_documents(docs).count() == 0


def test_crowded_shards_lose_no_link(spark):
    rng = np.random.default_rng(7)
    # Many fingerprints that share a block with all others, and near pairs among them.
    block = int(rng.integers(0, 2**21))
    base = (rng.integers(0, 2**43, 700, dtype=np.uint64) << np.uint64(21)) | np.uint64(block)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, rng.integers(1, 7), replace=False).astype(np.uint64)) for _ in base])
    bits = np.unique(np.concatenate([base, base[:300] ^ flips[:300]]))
    group = np.arange(bits.size)
    for a in range(bits.size):
        near = np.flatnonzero(np.bitwise_count(bits[a] ^ bits) <= 4)
        group[np.isin(group, group[near])] = group[near].min()
    expected = {frozenset(bits[group == g].view(np.int64).tolist()) for g in set(group) if (group == g).sum() > 1}
    table = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long")
    for shard_rows, part_rows in ((1024, 1 << 15), (64, 100), (5000, 90)):
        found = connected_components(simhash.near_links(table, 4, shard_rows, part_rows)).collect()
        groups = {}
        for row in found:
            groups.setdefault(row.component, set()).add(row.node)
        assert set(map(frozenset, groups.values())) == expected

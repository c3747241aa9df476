"""Fill-in-the-middle and benchmark passages against plain versions. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tallyho.llm import contamination, infilling


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeéßZ") for _ in range(rng.randint(1, 6)))
    docs = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(120)]
    docs += [None, "", " ", "a", "é", "\n\n", "has <S> inside", "ends <P>", "<", "<P", "a" * 9000, "日本語 text " * 900, "x1 " * 7000, docs[0], docs[0]]
    return list(enumerate(docs)) + [(5, "another text of row five"), (None, "no id at all")]


def plainly_cut(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    n, digits = len(units), hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]
    if not n or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None, sha(text or ""), sha(text or ""))
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, n, form, len(prefix), len(middle), sha(output), sha(text))


@pytest.mark.parametrize("frame_bytes", [1, 7, 100, 1 << 16])
def test_middles_match_a_plain_version(spark, texts, frame_bytes):
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("units", F.lit("clash"))
    cut = infilling.fill_in_middle(infilling.framed(docs, frame_bytes))
    found = cut.select(*cut.columns[:-1], infilling.frames_sha256("output"), infilling.original_sha256("output", "form")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(plainly_cut(*row)) for row in texts)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(infilling.framed(docs.limit(0))).count() == 0


def plainly_scanned(docs, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at : at + 10]), set()).add(item)
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if (window := tuple(own[at : at + size])) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[window]
        yield doc_id, len(own), len(hit), sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("scan_windows", [3, 1000])
def test_benchmark_passages_match_a_plain_version(spark, scan_windows):
    rng = random.Random(9)
    fresh = lambda n: " ".join(rng.choice(["the", "of", "Cat", "é", "x9", "dog's", "a-b", "Σ"]) for _ in range(n))
    question = fresh(25)
    items = [(1, question), (2, fresh(12)), (10, question[5:]), (3, "Short one"), (4, "..."), (5, None), (5, fresh(11)), (None, fresh(10)), (6, "a " * 30)]
    docs = [
        (0, "Before: " + question.upper().replace("É", "é") + "! after"),
        (1, question.replace(" ", "\n--")),
        (2, " ".join(question.split()[:8])),
        (3, "a short ONE, a short one, a shortone"),
        (4, None), (5, ""), (6, "?!"),
        (7, "a " * 500 + question + " " + question),
        (7, items[6][1]), (None, items[7][1] + " and more"), (8, "日本 " + items[1][1]),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("spans", F.lit(1))
    found = contamination.benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string"), scan_windows=scan_windows).collect()
    got = sorted(repr((r.doc_id, r.n_words, sum(s.words for s in r.spans), r["items"])) for r in found)
    assert got == sorted(map(repr, plainly_scanned(docs, items)))
    text = docs[0][1]
    (span,) = next(r for r in found if r.doc_id == 0).spans
    assert text[span.start : span.start + span.length] == text[len("Before: ") : -len("! after")]


def test_empty_tables_have_no_benchmark_passages(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.spans, r["items"]) for r in contamination.benchmark_passages(docs, items).collect()] == [(2, [], [])]
    assert contamination.benchmark_passages(docs.limit(0), items).count() == 0

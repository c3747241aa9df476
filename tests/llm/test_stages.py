"""Stages that take documents and hand them on. All texts are made up for the tests."""

from tallyho.llm.packing import packed
from tallyho.llm.repeats import without_repeats


def test_shared_passages_go_and_what_stays_is_packed(spark):
    passage = " ".join(f"shared{i}" for i in range(40))
    own = {n: " ".join(f"own{n}x{i}" for i in range(50)) for n in (1, 2, 3)}
    rows = [(1, f"{own[1]} {passage}", 0), (2, f"{passage} {own[2]}", 0), (3, own[3], len(own[3])), (4, None, None), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = without_repeats(spark, docs, "")
    assert kept.columns == docs.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert {n: r.text.split() for n, r in found.items()} == {**{n: t.split() for n, t in own.items()}, 4: [], 5: []}
    assert found[3].text == own[3] and all(r.n_chars == len(r.text) for r in found.values())

    pieces = packed(spark, docs, "").collect()
    assert sorted(r.doc_id for r in pieces) == [1, 2, 3, 4, 5]
    assert all(r.start == 0 and r.length == r.doc_tokens for r in pieces)

"""Text operators against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from tallyho.llm import packing, quality, repeats, simhash, token_files, tokens, transducer
from tallyho.llm.components import connected_components
from tallyho.llm.sampling import hashed_sample

DOCS = "doc_id long, text string, n_words string, rest string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    passage, other = [[word() for _ in range(60)] for _ in range(2)]
    fresh = lambda n: [word() for _ in range(n)]
    docs = [
        " ".join(fresh(50) + passage + fresh(20)),
        "\n".join(passage[5:55] + fresh(40)),
        "  ".join(fresh(10) + passage[:34]) + "\t",
        " ".join(other + fresh(3) + other),
        " ".join(["the"] * 80),
        " ".join(fresh(5) * 12),
        " ".join(fresh(90)),
        " ".join(fresh(20000)),
        "", None, " \n ", "One", "one", "x\x1cy z  w",
    ]
    near = fresh(300)
    docs += [" ".join(near), " ".join(near[:-1]), " ".join(near).upper(), docs[6], docs[6]]
    rows = [(i, t, "kept", "as it is") for i, t in enumerate(docs)]
    return rows + [rows[6], (None, " ".join(fresh(40)), None, None)]


def test_repeated_words_match_brute_force(spark, texts):
    count = Counter(tuple(w[i : i + 35]) for w in (words_of(t[1]) for t in texts) for i in range(len(w) - 34))
    expected = []
    for doc_id, text, *_ in texts:
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - 34):
            if count[tuple(words[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        rest = " ".join(w for w, g in zip(words, gone) if not g)
        expected.append((str(doc_id), len(words), sum(gone), hashlib.sha256(rest.encode()).hexdigest()))
    cut = repeats.remove_repeats(spark.createDataFrame(texts, DOCS))
    assert cut.columns == ["doc_id", "text", "rest", "n_words", "n_removed"]
    got = [(str(r.doc_id), r.n_words, r.n_removed, hashlib.sha256(" ".join(words_of(r.text)).encode()).hexdigest()) for r in cut.collect()]
    assert sorted(got) == sorted(expected)


def test_texts_without_repeats_are_unchanged(spark):
    rows = [(1, " a  b\nc "), (2, "é\t")]
    cut = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in cut.collect()) == rows


def slow_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, texts):
    prints = [slow_fingerprint(t[1]) for t in texts]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    ids = [t[0] for t in texts]
    lowest = {g: min((i for i, h in zip(ids, group) if h == g and i is not None), default=None) for g in group}
    expected = [(str(i), f"{p:016x}", str(lowest[g])) for i, p, g in zip(ids, prints, group)]
    found = simhash.near_duplicates(spark.createDataFrame(texts, DOCS)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in found) == sorted(expected)


def test_vantage_trees_find_every_pair(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 400, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)) for _ in base], np.uint64)
    bits = np.concatenate([base, base ^ flips]).view(np.int64)
    links = simhash.near_links(spark.createDataFrame([(int(b),) for b in bits], "bits long"), 4, shard_rows=20)
    found = {r.node: r.component for r in connected_components(links).collect()}
    for a, b, flip in zip(bits, bits[400:], flips):
        assert (found.get(int(a), int(a)) == found.get(int(b), int(b))) == (int(flip).bit_count() <= 4)


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(500, 501), (7, 7)], "a long, b long"))).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_packing_places_every_token_once(spark, texts):
    plain = tokens.word_ids(tokens.default_tokenizer())._tokenizer
    rows = packing.pack_documents(spark.createDataFrame(texts, DOCS), capacity=512).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    import zlib

    expected = Counter()
    for doc_id, text, *_ in texts:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        for at in range(0, ids.size, 512):
            part = ids[at : at + 512]
            expected[doc_id, at, part.size, zlib.crc32(part.tobytes()), ids.size] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == expected
    assert len(sequences) * 512 < 1.1 * sum(r.length for r in rows) + 512


@pytest.mark.parametrize("text", ["It's 12.5%, ΣΑΣ İ <|endoftext|> <|ENDOFTEXT|>", "é a\x1cb c", "", " , .", "naïve. Straße,"])
def test_word_ids_are_those_of_the_whole_text(text):
    words = tokens.word_ids(tokens.default_tokenizer())
    assert list(np.frombuffer(words.text(text), "<u4")) == words._tokenizer.encode(text, add_special_tokens=False).ids


def test_transducer_matches_the_library(spark, texts):
    library = token_files._processor(transducer.default_model())
    machine = transducer.transducer(transducer.default_model())
    rng = random.Random(1)
    bits = ["a", "the", " ", "  ", "\n", "é", "日", "🙂", "<s>", "<0x0A>", ",", "▁", "aaa", "ing", "\t", "00", "\x00"]
    samples = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(3000)] + [" " * 700 + "x", "ab" * 3000]
    for text in samples:
        assert np.frombuffer(machine.encode(text), "<i4").tolist() == library.encode(text)
    docs = spark.createDataFrame(texts, DOCS)
    for tokens_and_texts in (transducer.decode_ids(transducer.encode_texts(docs)), transducer.encode_texts(docs, decoded=True)):
        assert sorted((str(r.doc_id), r.text) for r in tokens_and_texts.collect()) == sorted((str(t[0]), t[1] or "") for t in texts)


@pytest.mark.parametrize("rules, trim", [("nmt_nfkc", True), ("nmt_nfkc_cf", False), ("identity", True), ("own", True)])
def test_models_with_a_normaliser_match_the_library(tmp_path, rules, trim):
    model = sentencepiece_model_pb2.ModelProto()
    with open(transducer.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    if rules == "own":
        # Rules made up for the test: th -> z, the -> blank, a -> nothing, o -> two letters, x y -> u.
        given = [("74 68", "7A"), ("74 68 65", "20"), ("61", ""), ("6F", "65 75"), ("78 20 79", "75")]
        (tmp_path / "rules.tsv").write_text("".join(f"{a}\t{b}\n" for a, b in given))
        source = SentencePieceNormalizer(rule_tsv=str(tmp_path / "rules.tsv"))
    else:
        source = SentencePieceNormalizer(rule_name=rules)
    rule_model = sentencepiece_model_pb2.ModelProto()
    rule_model.ParseFromString(source.serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rule_model.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = trim
    path = tmp_path / "own.model"
    path.write_bytes(model.SerializeToString())
    library, machine = SentencePieceProcessor(model_file=str(path)), transducer.PieceTransducer(str(path))
    rng = random.Random(2)
    bits = ["a", "the", "th", "o", "x y", " ", "  ", "\n", "e\u0301", "A\u030a", "\u0301", "½", "ﬁ", "Ｗ", "ß", "각", "각"]
    bits += ["㍿", "\u3000", "\xa8", "▁", "🙂", "\u200b", "\x01", "ing", ",", "İ", "Σ"]
    for text in ["", " ", "▁", " ▁ ", "\x01", *("".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(4000))]:
        assert np.frombuffer(machine.encode(text), "<i4").tolist() == library.encode(text), text


@pytest.mark.parametrize("block", [7, 1000, 1 << 20])
def test_token_counts_across_blocks(spark, texts, tmp_path, block):
    library = token_files._processor(token_files.default_tokenizer())
    rows = texts + [(-5, "minus", None, None), (2**62, "large", None, None)]
    token_files.write_token_files(spark.createDataFrame(rows, DOCS), f"{tmp_path}/ids")
    found = token_files.count_tokens(spark, f"{tmp_path}/ids", block=block).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in found) == Counter((r[0], len(library.encode(r[1] or ""))) for r in rows)
    assert len({(r.file, r.document) for r in found}) == len(rows)


@pytest.mark.parametrize("range_bytes, block", [(None, 50), (1001, 7), (3000, 1 << 20), (10**6, 100)])
def test_one_token_file_is_read_in_ranges(spark, tmp_path, range_bytes, block):
    rng = np.random.default_rng(4)
    # Ids made up for the test, with empty documents, a very long one and a last one without a separator.
    docs = [rng.integers(3, 60_000, n).tolist() for n in [0, 5, 0, 0, 3000, *rng.integers(0, 40, 60).tolist(), 9]]
    ids = [i for n, doc in enumerate(docs) for i in [*token_files.key_ids(n - 3 if n else None).tolist(), *doc, 2]][:-1]
    (tmp_path / "ids").mkdir()
    np.array(ids, "<u2").tofile(tmp_path / "ids" / "a file.bin")
    (tmp_path / "ids" / "empty.bin").touch()
    found = token_files.count_tokens(spark, f"{tmp_path}/ids", block=block, range_bytes=range_bytes).collect()
    expected = [(n, n - 3 if n else None, len(doc)) for n, doc in enumerate(docs)]
    assert sorted(((r.document, r.doc_id, r.n_tokens) for r in found), key=lambda r: r[0]) == expected
    plain = token_files.count_tokens(spark, f"{tmp_path}/ids", keyed=False, block=block, range_bytes=range_bytes).collect()
    assert sorted((r.document, r.doc_id, r.n_tokens) for r in plain) == [(n, None, len(doc) + 5) for n, doc in enumerate(docs)]


def test_line_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    evidence, bond = rng.normal(size=4), 0.7
    weight = np.array([np.exp(evidence @ [s >> i & 1 for i in range(4)] + bond * sum((s >> i & 1) == (s >> i + 1 & 1) for i in range(3))) for s in range(16)])
    good, _ = quality.marginals(evidence, np.array([4]), bond)
    assert np.allclose(good, [weight[[s for s in range(16) if s >> i & 1]].sum() / weight.sum() for i in range(4)])


def test_quality_separates_held_out_documents(spark, tables_dir):
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = quality.document_quality(spark, tables_dir).join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert sum(r.predicted == r.quality for r in scored) > 0.95 * len(scored) > 0
    field = quality.LineField.fit(pa.array(["a b.\nc d.", "! ! !"] * 4), np.array([1, 0] * 4))
    scores = field.score(pa.array([None, "", "\n\n", "x" * 100_000, "a b."]))
    assert ((scores >= 0) & (scores <= 1)).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    for run in (repeats.remove_repeats, simhash.near_duplicates, packing.pack_documents, transducer.encode_texts):
        assert run(none).count() == 0


def test_copies_do_not_shrink_a_sample(spark):
    rows = spark.range(10_000).select((F.col("id") % 50).cast("string").alias("text"))
    assert hashed_sample(rows, "text", 100).count() == 50
    assert 20 <= hashed_sample(rows, "text", 40).count() <= 40


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(str(rng.random()) for _ in range(30)) for _ in range(5))
    rows = [(1, a), (2, a), (2, b), (2, c), (2, c), (3, c), (4, d), (None, d), (None, e), (None, e), (5, a)]
    found = simhash.first_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(tuple(r) for r in found.collect()) == Counter([(1, a), (2, b), (2, c), (4, d), (None, e)])
    found = simhash.first_of_each_group(spark, spark.createDataFrame([(1, a), (2, a), (3, b)], "doc_id long, text string"), "")
    assert sorted(tuple(r) for r in found.collect()) == [(1, a), (3, b)]

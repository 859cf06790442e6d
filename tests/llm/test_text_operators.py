"""Operators on texts against plain versions of themselves, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stellate.llm import language_id, toxicity
from stellate.llm.decontamination import find_items
from stellate.llm.exact_copies import CopyIndex
from stellate.llm.fm_index import FMIndex
from stellate.llm.near_copies import join_roots, near_copies
from stellate.llm.packing import pack_documents
from stellate.llm.personal_data import disguised_spans, find_personal_data
from stellate.llm.queries import tokenizer_file
from stellate.llm.repeated_passages import remove_repeats
from stellate.llm.suffix_array import repeats
from stellate.llm.token_counts import count_tokens, document_lengths, write_flat_tokens
from stellate.llm.token_files import from_planes, read_token_files, to_planes, write_token_files
from stellate.llm.token_ids import encoder
from stellate.llm.texts import blocks
from stellate.session import run_folder

SCHEMA = "doc_id long, text string, document string, score double"  # the last two clash with result columns
LONG = " ".join(f"word{i % 997}x{i % 13}" for i in range(30_000))
ROWS = [
    (5, "One two three four five six seven eight nine ten eleven twelve.", "x", 1.0),
    (3, "One  two three four five\tsix seven eight nine ten eleven twelve.", None, None),
    (3, "One  two three four five\tsix seven eight nine ten eleven twelve.", None, None),
    (None, "one two three four five six seven eight nine ten eleven twelve", "x", 2.0),
    (7, None, None, None), (8, "", "y", 0.0), (9, "  \n ", "y", 0.0), (10, "123 !?", "y", 0.0),
    (11, LONG, "z", 0.0), (12, LONG + " end", "z", 0.0), (13, "Déjà vu 'tis <|endoftext|> ٣٤ 日本", "z", 0.0),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_ids_equal_the_tokenizer_s():
    whole = Tokenizer.from_file(tokenizer_file())
    texts = [r[1] or "" for r in ROWS] + ["It's 'sat' rock'. DON'T", "É ß İ ŉ × ÷", "a\x1cb ﬁ “q”..", "''s's"]
    for first, end, data, offsets in blocks(pa.array(texts), 1000):
        ids, ends = encoder(tokenizer_file(), 2).encode(data, offsets)
        for i, text in enumerate(texts[first:end]):
            assert ids[ends[i]:ends[i + 1]].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_token_ids_of_random_latin_texts():
    """Also of a tokenizer with other rules than those the encoder knows."""
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcİIıŞşéßÅ.,!'’- 12\n") for _ in range(rng.randrange(30))) for _ in range(3000)] + ["SERGİ."]
    data = pa.array(texts)
    for name, fast in (("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)):
        path = os.path.join(os.path.dirname(tokenizer_file()), name)
        assert encoder(path, 2).cuts == fast
        whole = Tokenizer.from_file(path)
        for first, end, block, offsets in blocks(data, 5000):
            ids, ends = encoder(path, 2).encode(block, offsets)
            for i, text in enumerate(texts[first:end]):
                assert ids[ends[i]:ends[i + 1]].tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2], text


def test_token_planes_round_trip():
    for n in (0, 1, 65_536, 70_001):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
        assert (from_planes(*to_planes(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs, none):
    path = run_folder(spark, "test")
    write_token_files(docs, path, tokenizer_file(), 2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 3, 3, 5, 7, 8, 9, 10, 11, 12, 13]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    whole = Tokenizer.from_file(tokenizer_file())
    assert np.frombuffer(rows[3]["ids"], "<u4").tolist() == [*whole.encode(ROWS[0][1], add_special_tokens=False).ids, 2]
    path = run_folder(spark, "test")
    write_token_files(none, path, tokenizer_file(), 2)
    assert read_token_files(spark, path).count() == 0


def test_flat_files_are_counted_without_an_index(spark, docs):
    path = run_folder(spark, "test")
    write_flat_tokens(docs.coalesce(1), path, tokenizer_file(), 49407)
    counts = [r["n_tokens"] for r in count_tokens(spark, path, 49407).orderBy("file", "position").collect()]
    whole = Tokenizer.from_file(tokenizer_file())
    whole.encode_special_tokens = True
    assert counts == [len(whole.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in ROWS]


def test_documents_may_cross_blocks_and_files(spark, tmp_path):
    ids = np.array([5, 5, 9, 5, 9, 9, 5, 5, 5, 5, 5, 9, 5], "<u2")
    lengths, rest = document_lengths(ids, 9, block=2)
    assert (lengths.tolist(), rest) == ([3, 2, 1, 6], 1)
    for k, (a, b) in enumerate([(0, 4), (4, 7), (7, 9), (9, 13)]):
        (tmp_path / f"part-{k}").write_bytes(ids[a:b].tobytes())
    rows = count_tokens(spark, str(tmp_path), 9).orderBy("file", "position").collect()
    assert [r["n_tokens"] for r in rows] == [3, 2, 1, 6]


def test_packing_places_each_id_once(spark, docs, none):
    rows = pack_documents(docs, tokenizer_file(), 2, length=512).collect()
    tokens, filled = {}, {}
    for r in rows:
        tokens[(r["doc_id"], r["doc_tokens"])] = tokens.get((r["doc_id"], r["doc_tokens"]), 0) + r["length"]
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    assert all(n % total == 0 for (_, total), n in tokens.items())  # twice for the repeated row
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] <= 512 and ends[-1] & (ends[-1] - 1) == 0
    assert pack_documents(none, tokenizer_file(), 2).count() == 0


def test_exact_copies_over_two_loads(spark, docs):
    index = CopyIndex(spark, run_folder(spark, "test"))
    index.add(docs)
    index.add(spark.createDataFrame([(1, ROWS[0][1], None, None), (2, "new", None, None)], SCHEMA))
    rows = index.marked().select("document.doc_id", "keep_id", "group_size", "kept").collect()
    found = {(r[0], r[1], r[2]) for r in rows}
    assert {(5, 1, 4), (3, 1, 4), (1, 1, 4), (2, 2, 1), (7, 7, 2), (8, 7, 2), (9, 9, 1), (None, None, 1)} <= found
    assert sum(r["kept"] for r in rows) == len({re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in ROWS}) + 1


def test_texts_that_share_a_digest_are_no_copies(spark):
    """A digest of only the length makes different texts meet."""
    docs = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "aa"), (4, "bb"), (5, "c")], "doc_id long, text string")
    index = CopyIndex(spark, run_folder(spark, "test"), digest=lambda text: F.length(text).cast("string").cast("binary"))
    index.add(docs)
    rows = index.marked().select("document.doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2, True), (2, 2, 2, True), (3, 1, 2, False), (4, 2, 2, False), (5, 5, 1, True)]


def test_repeats_equal_a_search_by_hand():
    rng = random.Random(2)
    for _ in range(300):
        depth = rng.choice([3, 4, 6])
        parts = ["".join(rng.choice("ab\0") for _ in range(rng.randint(depth, 25))).encode() for _ in range(rng.randint(1, 6))]
        starts = np.array([len(p) - depth + 1 for p in parts])
        ranks = np.array(rng.sample(range(len(parts)), len(parts)))
        first: dict = {}
        for i in np.argsort(ranks):
            for j in range(starts[i]):
                first.setdefault(parts[i][j:j + depth], (i, j))
        expected = [[first[p[j:j + depth]] != (i, j) for j in range(n)] for i, (p, n) in enumerate(zip(parts, starts))]
        assert [x.tolist() for x in repeats(parts, starts, ranks, depth)] == expected


@pytest.mark.parametrize("hot", [50_000, 2])
def test_repeated_strings_go_and_first_ones_stay(spark, none, hot):
    rng = random.Random(4)
    shared = "".join(rng.choice("abcdefgh ") for _ in range(300))
    texts = {i: "".join(rng.choice("ijkl é") for _ in range(rng.randint(0, 200))) + shared[i * 7:200 + i * 9] for i in range(12)}
    texts |= {20: "For " * 60, 21: None, 22: ""}
    docs = spark.createDataFrame([*texts.items(), (20, texts[20])], "doc_id long, text string")
    seen, expected = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone[j:j + 100] = True
            seen.add(data[j:j + 100])
        expected[doc] = bytes(b for b, g in zip(data, gone) if not g)
    rows = remove_repeats(docs, hot=hot).collect()
    assert len(rows) == len(texts) + 1
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == expected
    assert remove_repeats(none).count() == 0


def test_near_copies_equal_all_pairs(spark, none):
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(80)]
    texts = {0: None, 1: "", 2: "one two", 3: "One, two!"}
    for i in range(4, 60):
        own = list(base) if i % 3 else [f"v{rng.randrange(400)}" for _ in range(30)]
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = f"n{i}"
        texts[i] = " ".join(own)
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"\w+", (text or "").lower())
        sets[i] = frozenset(zip(*[words[k:] for k in range(5)])) or (frozenset([tuple(words)]) if words else None)
    links, group = {i: set() for i in sets}, {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(texts[b].lower()) if texts[a].lower() != texts[b].lower() and sets[a] != sets[b] else None
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == group
    assert {r["doc_id"]: r["n_links"] for r in rows} == {i: len(x) for i, x in links.items()}
    assert near_copies(none).count() == 0


def test_links_of_earlier_chunks_stay():
    """The first links are such that the second chunk moves a root and a row below it apart."""
    root = join_roots(np.arange(15), np.array([1, 2, 2, 0]), np.array([10, 12, 14, 13]))
    root = join_roots(root, np.array([10, 13]), np.array([12, 14]))
    assert (root[[0, 1, 2, 10, 12, 13, 14]] == 0).all()
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = rng.integers(0, 40, (2, 30))
        root, group = np.arange(40), np.arange(40)
        for x, y in zip(a, b):
            group[group == max(group[x], group[y])] = min(group[x], group[y])
        for at in range(0, 30, 5):
            root = join_roots(root, a[at:at + 5], b[at:at + 5])
        assert (root == group).all()


def test_near_copies_take_odd_rows(docs):
    rows = {(r["doc_id"], r["class_id"]) for r in near_copies(docs).collect()}
    assert {(5, 3), (3, 3), (None, 3), (7, 7), (8, 8), (9, 9), (11, 11), (12, 11)} <= rows


def test_index_finds_all_phrases():
    rng = np.random.default_rng(1)
    for n in (1, 40, 500):
        text = rng.integers(1, 5, n)
        phrases = rng.integers(1, 7, (30, 3))
        found = sorted(zip(*(x.tolist() for x in FMIndex(text).search(phrases))))
        assert found == [(p, i) for p, row in enumerate(phrases) for i in range(n - 2) if (text[i:i + 3] == row).all()]


def test_passages_of_items(spark, docs, none):
    items = spark.createDataFrame(
        [("a", "TWO three four five six seven eight nine ten eleven"), ("b", "déjà vu"), ("c", None), ("d", "?"), (None, "123")],
        "item_id string, text string")
    rows = [(r["document"]["doc_id"], r["n_hit"], r["items"], [tuple(s) for s in r["spans"]]) for r in find_items(docs, items).collect()]
    assert (5, 10, ["a"], [(4, 55)]) in rows and (13, 2, ["b"], [(0, 7)]) in rows
    assert (10, 1, [], [(0, 3)]) in rows and (7, 0, [], []) in rows and len(rows) == len(ROWS)
    assert find_items(none, items).count() == 0
    assert find_items(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_disguised_personal_data(spark):
    """All addresses and numbers are made up for the test."""
    texts = {
        "mail a.b@c.example or john (at) example (dot) com": ["a.b@c.example", "john (at) example (dot) com"],
        "call plus one nine eight eight five five five two four eight five": ["plus one nine eight eight five five five two four eight five"],
        "call plus 44 20 7946 0958": ["plus 44 20 7946 0958"],
        "+1 2o2 555 0143": ["+1 2o2 555 0143"], "+1 202 555 zero one 43": ["+1 202 555 zero one 43"],
        "+44 20 7946 095 eight": ["+44 20 7946 095", "+44 20 7946 095 eight"],
        "host 10.0.0.256 and 10.0.0.25": ["10.0.0.25"],
        "jоhn@exаmple.com": ["jоhn@exаmple.com"],
        "see us at example.com, look at the dot product": [], "": [], None: [],
    }
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, plain string")
    for row in find_personal_data(docs).collect():
        text = row["document"]["text"]
        assert [text[s["start"]:s["end"]] for s in row["spans"]] == texts[text]


def test_long_white_space_is_read_once():
    for text in (" " * 1_000_000, "(" + " " * 1_000_000 + "at", "dot" + "\n" * 1_000_000 + "dot"):
        start = time.monotonic()
        assert not disguised_spans(text, []) and time.monotonic() - start < 1


def test_language_of_unseen_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language_id.train(docs.where("doc_id % 3 != 0"), "lang")
    rows = language_id.identify(docs.where("doc_id % 3 = 0"), model).selectExpr("document.lang = language as right", "score").collect()
    assert np.mean([r["right"] for r in rows]) > 0.97 and all(0 <= r["score"] <= 1 for r in rows)


def test_languages_take_odd_rows(docs, none):
    assert language_id.train(none.withColumn("lang", F.lit("en")), "lang") is None
    model = language_id.train(docs.withColumn("lang", F.when(F.col("doc_id") > 4, "en")), "lang")
    rows = language_id.identify(docs, model).selectExpr("document.doc_id", "language").collect()
    assert {r[0] for r in rows if r[1] == "und"} == {7, 8, 9, 10}
    signs = docs.sparkSession.createDataFrame([("½ ² Ⅷ",), ("ª",)], "text string")
    assert [r["language"] != "und" for r in language_id.identify(signs, model).collect()] == [False, True]


def test_toxicity_of_unseen_texts(spark):
    """The texts are made up: random words, and one of two marked words in the toxic ones."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["badword", "Worseword"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    network = toxicity.train(docs.where("doc_id < 600"), "toxic")
    scored = toxicity.score_texts(docs.where("doc_id >= 600"), network).selectExpr("document.toxic = 1 as said", "score >= 0.3 as found").collect()
    assert np.mean([r[0] == r[1] for r in scored]) > 0.95


def test_toxicity_learns_from_every_labelled_text(spark):
    """The texts are made up: each of 60 marked words is in few toxic texts, most of them in none of the first sample."""
    rng = random.Random(8)
    rows = []
    for i in range(3600):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 30))]
        if i % 3 == 0:
            words[rng.randrange(len(words))] = f"{i // 3 % 60 * 7919 % 1000:03d}bad"
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3, "doc_id")
    network = toxicity.train(docs.where("doc_id < 2700"), "toxic", per_label=40)
    scored = toxicity.score_texts(docs.where("doc_id >= 2700"), network).selectExpr("document.toxic = 1 as said", "score >= 0.3 as found").collect()
    assert np.mean([r[0] == r[1] for r in scored]) > 0.9


def test_toxicity_depends_on_the_text_alone():
    """The network has random weights, large ones."""
    network = toxicity.Network.new()
    network.words[:-1] *= 100
    texts = ["", "one two", "three", None, "four five six seven", "", "eight nine"]

    def scores(chosen):
        parts = [network.score(*toxicity.word_rows(data, offsets)) for _, _, data, offsets in blocks(pa.array(chosen, pa.string()))]
        return np.concatenate(parts)

    together = scores(texts)
    assert np.allclose(together, [scores([t])[0] for t in texts], atol=1e-5)
    assert np.allclose(together[::-1], scores(texts[::-1]), atol=1e-5) and len(set(together.round(4))) > 3


def test_toxicity_takes_odd_rows(docs, none):
    network = toxicity.train(none.withColumn("toxic", F.lit(1)), "toxic")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_texts(docs, network).collect())
    assert toxicity.score_texts(none, network).count() == 0

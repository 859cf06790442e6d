"""The operators as applied to a folder of tables, against plain versions, checksums included."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stellate.llm import decontamination, queries
from stellate.session import run_folder


@pytest.fixture(scope="module")
def texts(spark, request):
    folder = request.getfixturevalue("odd")
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df) -> set:
    found = df.collect()
    assert len(set(found)) == len(found)
    return set(map(tuple, found))


def test_exact_copies(spark, odd, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc)
    want = {(doc, min(g), len(g), doc == min(g), sha(text)) for text, g in groups.items() for doc in g}
    assert rows(queries.exact_copies(spark, odd)) == want


def test_token_files_and_packed_sequences(spark, odd, texts):
    whole = Tokenizer.from_file(queries.tokenizer_file())
    ids = {d: np.array([*whole.encode(t, add_special_tokens=False).ids, queries.END_ID], "<u4") for d, t in texts.items()}
    order = sorted(ids)
    starts = dict(zip(order, np.cumsum([0, *(len(ids[d]) for d in order)]).tolist()))
    want = {(d, starts[d], len(ids[d]), zlib.crc32(ids[d].tobytes())) for d in order}
    assert rows(queries.token_file_round_trip(spark, odd)) == want

    pieces, filled = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, odd).collect():
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes())
        pieces[r.doc_id].append((r.start, r.length))
        filled[r.sequence_id].append((r.offset, r.length))
    for parts in [*pieces.values(), *filled.values()]:  # without gaps from 0
        assert [a for a, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
    assert {d: sum(n for _, n in p) for d, p in pieces.items()} == {d: len(x) for d, x in ids.items()}
    assert all(sum(n for _, n in p) <= 4096 for p in filled.values())


@pytest.mark.parametrize("group", [decontamination.ITEM_BYTES, 4000])
def test_benchmark_passages(spark, odd, texts, monkeypatch, group):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", group)

    def words(text: str) -> list:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        own = words(r.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(None if r.item_id is None else str(r.item_id))
    want = set()
    for doc, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i:i + n])):
                    hit |= set(range(i, i + n))
                    items |= found - {None}
        want.add((doc, len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert rows(queries.benchmark_passages(spark, odd)) == want


def test_repeated_passages(spark, odd, texts):
    seen, want = set(), set()
    for doc in sorted(texts):
        data = texts[doc].encode()
        keep = np.ones(len(data), bool)
        for i in range(len(data) - 99):
            part = data[i:i + 100]
            if part in seen:
                keep[i:i + 100] = False
            seen.add(part)
        runs = int(np.count_nonzero(np.diff(np.append(True, keep).astype(int)) < 0))
        kept = np.frombuffer(data, np.uint8)[keep].tobytes()
        want.add((doc, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    assert rows(queries.repeated_passages(spark, odd)) == want


def test_personal_data_written_openly(spark, odd, texts):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
            return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    want = {}
    for doc, text in texts.items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if valid(kind, m[0])]
        open_ = [f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)]
        want[doc] = (*(sum(s[2] == kind for s in spans) for kind in patterns), sha(",".join(open_)), set(open_))
    for r in queries.personal_data(spark, odd).collect():
        *counts, checksum, spans = want.pop(r.doc_id)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256] == [*counts, checksum]
        assert spans <= set(r.spans.split(","))
    assert not want


def test_classifiers_set_documents_aside(spark, odd, texts):
    """A quarter of the documents is held out by its id; scores and decisions agree."""
    held = {doc: zlib.crc32(str(doc).encode()) % 4 == 2 for doc in texts}
    toxic = queries.toxic_texts(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in toxic} == held and len(toxic) == len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in toxic)
    named = queries.languages(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in named} == held and len(named) == len(held)
    known = {r.lang for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang").collect()} - {None}
    for r in named:
        assert 0 <= r.score <= 1
        assert r.lang_pred in known if any(c.isalpha() for c in texts[r.doc_id]) else r.lang_pred == "und"


def test_middles_to_fill(spark, odd, texts):
    want = set()
    for doc, text in texts.items():
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        h = [int(sha(f"1:{doc}")[i:i + 8], 16) for i in (0, 8, 16, 24)]
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            want.add((doc, len(units), "plain", None, None, sha(text), sha(text)))
            continue
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
        form = "spm" if h[3] % 100 < 20 else "psm"
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        want.add((doc, len(units), form, len(prefix), len(middle), sha(output), sha(text)))
    assert rows(queries.middles_to_fill(spark, odd)) == want


def test_empty_tables_give_no_rows(spark, odd):
    folder = run_folder(spark, "empty")
    for table in ("documents", "benchmark", "labels", "embeddings"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    for query in (
        queries.languages, queries.toxic_texts, queries.exact_copies, queries.repeated_passages, queries.packed_sequences,
        queries.personal_data, queries.near_copy_classes, queries.benchmark_passages, queries.token_file_round_trip,
        queries.hard_negatives, queries.middles_to_fill, queries.mixed_sources,
    ):
        assert query(spark, folder).count() == 0, query.__name__

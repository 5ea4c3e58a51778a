import os

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tripscope.llm.packing import LENGTHS, pack, pack_documents
from tripscope.llm.subwords import SPLIT_PATTERN, Subwords, default_ranks


def encoder() -> tiktoken.Encoding:
    with open(default_ranks(), "rb") as f:
        return Subwords(f.read()).encoder


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=80))
def test_pack_fits_and_downsizes(sizes):
    lengths = (16, 32, 64)
    sequence, length = pack(np.array(sizes, np.int64), lengths)
    used = np.bincount(sequence, sizes, len(length)) if sizes else np.zeros(0)
    assert all(n == min(x for x in lengths if x >= u) for n, u in zip(length, used, strict=True))


def test_every_token_is_placed_once(docs_of, documents):
    odd = [(-1, None), (-2, ""), (-3, " \n\n  two  spaces\t\n"), (-4, "it's  5  \x1c x's "), (-5, "lang " * 9000), (-6, "  ")]
    docs = documents.select("doc_id", "text").union(docs_of(odd).select("doc_id", "text"))
    encode = encoder().encode_ordinary
    want = {r["doc_id"]: len(encode(r["text"] or "")) for r in docs.collect()}
    rows = pack_documents(docs, lot_pieces=150).collect()
    spans: dict[int, list] = {}
    for r in rows:
        assert sum(p["n_tokens"] for p in r["pieces"]) == r["used"] <= r["length"]
        assert r["length"] == min(n for n in LENGTHS if n >= r["used"])
        for p in r["pieces"]:
            spans.setdefault(p["doc_id"], []).append((p["start"], p["n_tokens"]))
    assert {i: sum(n for _, n in s) for i, s in spans.items()} == {i: n for i, n in want.items() if n}
    for s in spans.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(s), sorted(s)[1:], strict=False))
    assert sum(r["used"] for r in rows) > 0.9 * sum(r["length"] for r in rows)


def test_sequences_carry_the_ids_of_their_pieces(docs_of, documents):
    odd = [(-3, " \n\n  two  spaces\t\n"), (-4, "it's  5  \x1c x's "), (-5, "lang " * 9000), (-6, "  "), (-7, None)]
    docs = documents.select("doc_id", "text").union(docs_of(odd).select("doc_id", "text"))
    encode = encoder().encode_ordinary
    ids = {r["doc_id"]: encode(r["text"] or "") for r in docs.collect()}
    for r in pack_documents(docs).collect():
        assert r["tokens"] == [t for p in r["pieces"] for t in ids[p["doc_id"]][p["start"]:p["start"] + p["n_tokens"]]]


def test_empty_table(docs_of):
    assert pack_documents(docs_of([])).count() == 0
    assert os.path.exists(default_ranks()) and SPLIT_PATTERN

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from tripscope.llm.substring import _least_in_window, remove_repeats


def expected(rows, size):
    """Kept words and counts by comparing all windows."""
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for p in range(len(words) - size + 1):
            key = tuple(words[p:p + size])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for p in range(len(words) - size + 1):
            if first[tuple(words[p:p + size])] < i:
                gone |= set(range(p, p + size))
        out.append((i, [w for k, w in enumerate(words) if k not in gone], len(words), len(gone)))
    return sorted(out)


def found(df):
    return sorted((r["doc_id"], (r["text"] or "").split(), r["repeats"]["n_words"], r["repeats"]["n_removed"]) for r in df.collect())


def test_matches_brute_force_on_documents(documents):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert found(remove_repeats(documents)) == expected(rows, 50)


def test_shared_passages_in_different_surroundings(docs_of):
    draw = np.random.default_rng(3)
    words = lambda n: " ".join(f"w{x}" for x in draw.integers(0, 10_000, n))
    passage, other = words(70).split(), words(120)
    rows = [(i, f"{words(30)}\n{' '.join(passage[i % 15:55 + i % 16])} {words(20)}") for i in range(40)]
    rows += [(50, other), (51, other), (51, other), (52, other + " " + other), (53, None), (54, ""), (55, words(49))]
    docs = docs_of(rows)
    result = remove_repeats(docs)
    assert found(result) == expected(rows, 50)
    assert result.columns == [*docs.columns, "repeats"]
    assert remove_repeats(docs_of([])).count() == 0


def test_kept_text_keeps_its_white_space(docs_of):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = docs_of([(1, passage), (2, f"First line.\n\n{passage}\nLast  line.\n"), (3, "two  blanks\tand a tab ")])
    texts = {r["doc_id"]: r["text"] for r in remove_repeats(docs).collect()}
    assert texts == {1: passage, 2: "First line.\nLast  line.", 3: "two  blanks\tand a tab "}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=9, max_size=60), st.integers(2, 9))
def test_anchor_is_the_last_least_value_of_each_window(values, width):
    at = _least_in_window(np.array(values), width)
    want = [max(i for i in range(p, p + width) if values[i] == min(values[p:p + width])) for p in range(len(values) - width + 1)]
    assert at.tolist() == want

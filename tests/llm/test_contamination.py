import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripscope.llm.contamination import alignment, find_leaks


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=9), st.lists(st.integers(0, 3), max_size=14))
def test_alignment_score_matches_full_table(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
    score, begin, end = alignment(np.array(a, int), np.array(b, int))
    assert score == table.max() and 0 <= begin <= end <= len(b)


@pytest.fixture(scope="module")
def words():
    draw = np.random.default_rng(11)
    return lambda n: [f"w{x}" for x in draw.zipf(1.3, n) % 5000]


def test_finds_whole_and_edited_copies(spark, docs_of, words):
    items = [words(40) for _ in range(30)]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, "w1 w2"), (3, " ".join(items[3]))], "item_id long, text string")
    edited = [w if k % 9 else "changed" for k, w in enumerate(items[2])]
    del edited[20]
    rows = [(1, " ".join([*words(300), *items[1], *words(50)])), (2, " ".join(edited).upper() + "!"), (3, "\n".join(items[3])),
            (3, "\n".join(items[3])), (4, None), (5, ""), (6, "w1 w2 " * 20_000)]
    rows += [(i, " ".join(words(400))) for i in range(10, 60)] + [(i, " ".join(items[5] + words(5))) for i in range(100, 400)]
    found = {(r["doc_id"], r["item_id"]): r for r in find_leaks(docs_of(rows), bench).collect()}
    assert set(found) == {(1, 1), (2, 2), (3, 3), *((i, 5) for i in range(100, 400))}
    assert (found[1, 1]["score"], found[1, 1]["first_word"], found[1, 1]["n_words"]) == (1.0, 300, 40)
    assert 0.5 < found[2, 2]["score"] < 1


def test_finds_every_alignment_that_scores_enough(spark, docs_of, words):
    """Items stand whole in one document and with replaced, added and missing words in others."""
    draw = np.random.default_rng(5)
    items = [words(n) for n in (8, 9, 12, 16, 20, 30, 40, 60) for _ in range(3)]
    texts = []
    for item in items:
        texts.append([*words(30), *item, *words(30)])
        for share in (0.1, 0.2, 0.25):
            edits = [([f"x{k}"], [], [w, f"x{k}"])[draw.integers(3)] if draw.random() < share else [w] for k, w in enumerate(item)]
            texts.append([*words(30), *sum(edits, []), *words(30)])
    texts.append([w for k in range(0, 8, 2) for w in (*items[0][k:k + 2], "between")])
    code: dict[str, int] = {}
    numbers = lambda t: np.array([code.setdefault(w, len(code)) for w in t])
    want = {(d, i): s / len(item) for d, t in enumerate(texts) for i, item in enumerate(items)
            if (s := alignment(numbers(item), numbers(t))[0]) >= 0.5 * len(item)}
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = find_leaks(docs_of([(d, " ".join(t)) for d, t in enumerate(texts)]), bench).collect()
    assert {(r["doc_id"], r["item_id"]): r["score"] for r in found} == want


def test_finds_short_items_whole_and_scripts_without_spaces(spark, docs_of):
    # Questions and answers made up for the test.
    items = ["What is osmosis?", "Define entropy", "日本で一番高い山は何ですか？", "水的化学式是什么？",
             "请说明为什么在高山上烧开水需要的温度比在海边低一些", "ที่ไหน", "Gaia"]
    texts = ["Quiz: “what is osmosis” and more", "What is an osmosis", "define entropy!", "Define entropy now", "問題：日本で一番高い山は何ですか。富士山",
             "日本で一番長い山は何ですか", "H2O。水的化学式是什么", "请说明为什么在高山上煮开水需要的温度比海边低一些。因为气压低", "请说明为什么",
             "อยู่ที่ไหนครับ", "Gaia", "Gaia is", "é", "水"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(docs_of(enumerate(texts)), bench).collect()}
    assert set(found) == {(0, 0), (2, 1), (4, 2), (6, 3), (7, 4), (9, 5), (10, 6)}
    assert all((s == 1) == (i != 4) for (_, i), s in found.items())


def test_empty_tables(spark, docs_of):
    bench = spark.createDataFrame([(1, "a b c d e f g h i")], "item_id long, text string")
    assert find_leaks(docs_of([]), bench).count() == 0
    assert find_leaks(docs_of([(1, "a b c d e f g h i")]), bench.limit(0)).count() == 0
    assert find_leaks(docs_of([(1, "a b c d e f g h i")]), bench).count() == 1

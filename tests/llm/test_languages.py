import numpy as np
from pyspark.sql import functions as F

from tripscope.llm.languages import fit_languages, fit_phrase_model, language


def greedy(text, learned):
    """Phrases of a text by longest match; a letter that was never learned ends one."""
    at = n = 0
    while at < len(text):
        end = at
        while end < len(text) and text[at:end + 1] in learned:
            end += 1
        at, n = end + (text[end:end + 1] not in learned), n + 1
    return n


def test_learns_from_short_long_and_copied_texts(spark):
    # Languages made up for the test, each with letters of its own.
    draw = np.random.default_rng(3)
    text = lambda letters, n: " ".join("".join(draw.choice(list(letters), 5)) for _ in range(n))
    rows = [("short", text("abcde", 6)) for _ in range(60)] + [("long", text("fghij", 2000)) for _ in range(4)]
    rows += [("copied", text("klmno", 100))] * 5000 + [("copied", text("klmno", 100)) for _ in range(30)] + [("marks", "?! 12")]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["copied", "long", "short"]
    size = dict(zip(model.languages, 2 ** model.costs, strict=True))
    assert size["copied"] > 15_000 and 10_000 < size["long"] < 20_000
    new = spark.createDataFrame([(k, text(a, 20)) for k, a in (("short", "abcde"), ("long", "fghij"), ("copied", "klmno"))], "lang string, text string")
    assert new.where(language(model, F.col("text"))["lang"] != F.col("lang")).count() == 0


def test_long_texts_are_parsed_by_longest_match():
    model = fit_phrase_model({"x": b"the cat sat on the mat and the dog ate the cat", "y": b"abcabcabdabe" * 30})
    for text in (b"the cat sat on the mat " * 90, b"the dog?" * 200, b"abcabcabdabe" * 100, b"q" * 1100, b"abcabc" * 300 + b"q"):
        data = np.frombuffer(text, np.uint8)
        parts = np.array([0, 7, len(data)])
        got = model.phrases(data, parts)
        for k, learned in enumerate((b"the cat sat on the mat and the dog ate the cat", b"abcabcabdabe" * 30)):
            assert got[:, k].tolist() == [greedy(text[:7], learned), greedy(text[7:], learned)]


def test_symbols_are_no_language(spark, docs_of):
    model = fit_phrase_model({"en": b"the cat sat", "fr": b"le chat dort"})
    texts = docs_of([(1, "100 \u20ac \u2013 \u2026"), (2, None), (3, "\u4f60"), (4, "le chat")])
    got = {r[0]: r[1] for r in texts.select("doc_id", language(model, F.col("text"))["lang"]).collect()}
    assert got[1] == got[2] == "und" and got[4] == "fr" and got[3] != "und"

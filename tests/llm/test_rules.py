import re
from collections import Counter

from tripscope.llm import rules
from tripscope.llm.jobs import quality_rules
from tripscope.llm.rules import MIN_RATIO, apply_rules, separating_ratio


def statistics(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines, seen = 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {p + k for p in range(len(words) - 2) if windows[tuple(words[p:p + 3])] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), lines, len(covered), failed


def test_statistics_match_plain_python(documents, docs_of, labels):
    odd = docs_of([(-1, None), (-2, ""), (-3, "a b c"), (-4, "a a a a"), (-5, "x\ny\nx\n \n \nx\r\n"), (-6, " é  #|"),
                   (-7, "go on " * 9000), (-7, "go on " * 9000), (None, "a b")])
    docs = documents.select("doc_id", "text").union(odd.select("doc_id", "text"))
    trusted = documents.join(labels.where("quality = 1"), "doc_id")
    rows = apply_rules(docs, trusted).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == docs.count()
    for r in rows:
        got = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert got == statistics(texts[r["doc_id"]]), r["doc_id"]
        assert not (r["kept"] and r["base_failed"])


def test_keeps_trusted_and_drops_foreign_text(documents, labels):
    good, bad = (documents.join(labels.where(f"quality = {q}"), "doc_id", "left_semi") for q in (1, 0))
    kept = {r["doc_id"]: r["kept"] for r in apply_rules(documents, good).where("not base_failed").collect()}
    share = lambda docs: [kept[r["doc_id"]] for r in docs.collect() if r["doc_id"] in kept]
    assert sum(share(good)) >= 0.98 * len(share(good))
    assert sum(share(bad)) < sum(share(good))


def test_drops_documents_labelled_bad(spark, smoke, documents, labels):
    rows = quality_rules(spark, smoke).where("not base_failed").join(labels.where("quality is not null"), "doc_id").collect()
    bad, good = ([r["kept"] for r in rows if r["quality"] == q] for q in (0, 1))
    assert bad and sum(bad) <= 0.02 * len(bad)
    assert sum(good) >= 0.98 * len(good)


def test_threshold_lies_in_the_widest_gap(spark):
    scored = spark.createDataFrame([(1, -0.9), (2, -0.4), (3, 0.2), (4, 0.3), (5, -3.0)], "doc_id long, ratio double")
    labels = lambda good, bad: spark.createDataFrame([(i, 1) for i in good] + [(i, 0) for i in bad], "doc_id long, quality int")
    assert abs(separating_ratio(scored, labels([3, 4], [1, 2])) + 0.1) < 0.01
    assert abs(separating_ratio(scored, labels([2, 3, 4], [1, 5])) + 0.65) < 0.01
    assert separating_ratio(scored, labels([3, 4], [])) == MIN_RATIO


def test_all_documents_labelled_good_are_trusted(spark, tmp_path, monkeypatch):
    ids = spark.range(20_050).selectExpr("id as doc_id", "'a b' as text", "1 as quality")
    ids.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    ids.select("doc_id", "quality").union(ids.limit(9).select("doc_id", "quality")).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(rules, "apply_rules", lambda docs, trusted, *_: trusted)
    assert quality_rules(spark, str(tmp_path)).count() == 20_050


def test_empty_tables(docs_of, documents):
    assert apply_rules(docs_of([]), documents).count() == 0
    assert apply_rules(docs_of([(1, "a b")]), documents.limit(0)).count() == 1


def test_plan_is_native(documents):
    plan = apply_rules(documents, documents)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)

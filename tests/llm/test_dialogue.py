import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from tripscope.llm.dialogue import BLANK, DUPLICATE, EDITS, SOUND, TRUNCATED, repair, repair_report, repaired_turns


def every_repair(turns):
    """Cost, letters and turns of all repairs of a short conversation with at most two insertions in a place."""
    roles = {"u": "user", "a": "assistant"}
    for inserted in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("KRD", repeat=len(turns)):
            cost, letters, out, state = 3 * sum(inserted), "", [], ""
            for n, edit, (role, text, fault) in zip(inserted, (*edits, None), (*turns, ("", "", SOUND)), strict=True):
                for _ in range(n):
                    state = "a" if state == "u" else "u"
                    letters, out = letters + "I", [*out, (roles[state], "")]
                if edit is None:
                    break
                letters += edit
                if edit == "D":
                    cost += 4
                    continue
                if fault in (BLANK, DUPLICATE):
                    break
                if edit == "R":
                    role = roles["a" if state == "u" else "u"]
                cost += 3 * (edit == "R") + 3 * (fault == TRUNCATED)
                state = role[:1]
                out.append((role, text))
            else:
                edit = None
            if edit is None and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                yield cost, letters, out


def test_equals_all_possible_repairs():
    draw = random.Random(4)
    for _ in range(150):
        # Invented turns: every role and fault, in any order.
        turns = [(draw.choice(["user", "assistant", "system", " ", "user", "assistant"]), str(i), draw.choice([SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED]))
                 for i in range(draw.randint(0, 4))]
        cost, letters, out = min(every_repair(turns))
        got = list(repair(iter(turns)))
        assert ("".join(e[0] for e in got), sum(e[3] for e in got)) == (letters, cost), turns
        assert [(r, t) for e, r, t, _ in got if e != "D"] == out


def test_long_conversations_equal_whole_paths():
    draw = random.Random(8)
    for _ in range(60):
        # Invented turns; every state keeps its best repair as a whole.
        turns = [(draw.choice(["user", "assistant", "system", "tool"]), "x", draw.choice([SOUND, SOUND, SOUND, TRUNCATED, BLANK])) for _ in range(60)]
        best = {"": (0, "")}
        for role, _, fault in turns:
            table, new = EDITS[role[0] if role[0] in "sua" else "", fault], {}
            for (before, after), (cost, letters) in table.items():
                if before in best:
                    found = (best[before][0] + cost, best[before][1] + letters)
                    new[after] = min(new.get(after, found), found)
            best = new
        want = min([(c + 3 * n, s + "I" * n) for state, (c, s) in best.items()
                    for n in {"": [0], "a": [0], "u": [1], "s": [2]}[state]])
        got = list(repair(iter(turns)))
        assert (sum(e[3] for e in got), "".join(e[0] for e in got)) == want


def test_settled_edits_leave_before_the_end():
    read = []

    def turns():
        for i in range(1000):
            read.append(i)
            yield ("user", "assistant")[i % 2], f"{i}.", SOUND

    first = next(repair(turns()))
    assert first[0] == "K" and len(read) < 10


def test_report_of_odd_conversations(spark):
    # Invented chats: nulls, repeats, gaps, one without any sound turn.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Yes"), (1, 4, "assistant", "Yes"),
            (2, None, None, None), (3, 5, "user", "A?"), (3, None, "assistant", "B!"), (3, 5, "user", "A?"), (4, 2, "user", "x\n.  \n"),
            (4, 3, "assistant", "é."), (None, 1, "user", "U.")]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4).withColumn("fault", F.lit("own"))
    got = {r[0]: tuple(r)[1:] for r in repair_report(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 1, 1, 7, "KKKD", sha("system:Be kind.\nuser:Hi.\nassistant:Yes")),
        2: (0, 1, 0, 0, 0, 4, "D", sha("")),
        3: (0, 0, 1, 0, 1, 10, "IKKDI", sha("user:\nassistant:B!\nuser:A?\nassistant:")),
        4: (0, 0, 0, 0, 0, 0, "KK", sha("user:x\n.  \n\nassistant:é.")),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:U.\nassistant:"))}
    kept = repaired_turns(docs).where("conv_id = 1 and edit <> 'D'").orderBy("place").collect()
    assert [r["role"] for r in kept] == ["system", "user", "assistant"]
    assert repair_report(docs.limit(0)).count() == 0

"""Language identification by cross-parsing.

A suffix automaton per language holds every substring of some labelled text.
A new text is cut, left to right, into the longest phrases that the automaton
knows; the language that needs the fewest phrases, each weighted by the cost of
pointing into its text, describes the text best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.words import LOWER, text_slices

#: Labelled text per language, and how much of one text is learned from, in characters.
TRAINING_CHARS = 40_000
MAX_TEXT_CHARS = 4_000
UNKNOWN = "und"
#: Long texts are parsed in pieces of this many bytes side by side, and then mended where a phrase spans two.
PIECE_BYTES = 512

#: Bytes of letters; outside ASCII any character may be part of a phrase.
_LETTER = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)) \
    | (np.arange(256) >= 128)


def plain_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with one blank for each run of anything else, and the new offsets."""
    letter = _LETTER[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    sums = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, LOWER[data], np.uint8(32))[keep], sums[offsets]


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether each text holds a letter, in any script."""
    sums = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 128))])
    some = sums[offsets[1:]] > sums[offsets[:-1]]
    for i in np.flatnonzero(~some).tolist():
        some[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace")))
    return some


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions per state; the paths from state 0 spell the substrings of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p < 0:
            continue
        q = moves[p][c]
        if length[q] != length[p] + 1:
            twin = len(moves)
            moves.append(dict(moves[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = twin
            while p >= 0 and moves[p].get(c) == q:
                moves[p][c] = twin
                p = link[p]
            q = twin
        link[new] = q
    return moves


@dataclass
class PhraseModel:
    """Per language a table ``2 * next state + (1 if a new phrase starts)`` by state and letter code."""

    languages: list[str]
    codes: np.ndarray
    tables: list[np.ndarray]
    costs: np.ndarray

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases of each text in each language."""
        size = np.diff(offsets)
        pieces = -(-size // PIECE_BYTES)
        row = np.repeat(np.arange(len(size)), pieces)
        first = np.cumsum(pieces) - pieces
        start = offsets[:-1][row] + PIECE_BYTES * (np.arange(len(row)) - first[row])
        end = np.minimum(start + PIECE_BYTES, offsets[1:][row])
        coded, letters = self.codes[data], int(self.codes.max()) + 1
        later = np.flatnonzero(np.append(False, row[1:] == row[:-1])[:len(row)])
        found = np.zeros((len(size), len(self.languages)), np.int64)
        some = size > 0
        for k, table in enumerate(self.tables):
            moves = np.empty(len(data), np.int32)
            parse = lambda at, state, table=table: table[state * letters + coded[at]]
            order = np.argsort(start - end, kind="stable")
            at, left, state = start[order], (end - start)[order], np.zeros(len(row), np.int32)
            for i in range(int(left.max(initial=0))):
                n = np.searchsorted(-left, -i)
                moves[at[:n] + i] = move = parse(at[:n] + i, state[:n])
                state[:n] = move >> 1
            # Each later piece goes on from the state that the one before ends in, until both ways of parsing meet.
            piece = later
            while len(piece):
                at, state, ends = start[piece], moves[start[piece] - 1] >> 1, end[piece]
                changed = []
                while len(at):
                    move, before = parse(at, state), moves[at]
                    moves[at] = move
                    at, apart = at + 1, move >> 1 != before >> 1
                    changed.append(piece[apart & (at == ends)])
                    go = apart & (at < ends)
                    at, state, ends, piece = at[go], (move >> 1)[go], ends[go], piece[go]
                # Where they don't meet, the next piece begins otherwise than thought.
                piece = np.concatenate(changed) + 1
                piece = piece[np.isin(piece, later)]
            starts = np.append(0, np.cumsum(moves & 1))
            # After a letter that the language never has, the next phrase has not begun.
            found[some, k] = 1 + (starts[offsets[1:]] - starts[offsets[:-1]])[some] - (moves[offsets[1:][some] - 1] >> 1 == 0)
        return found


def fit_phrase_model(texts: dict[str, bytes]) -> PhraseModel:
    """Automata of the labelled text of each language (bytes of ``plain_letters``)."""
    names = sorted(texts)
    alphabet = np.unique(np.frombuffer(b"".join(texts.values()), np.uint8))
    codes = np.zeros(256, np.int32)
    codes[alphabet] = np.arange(1, len(alphabet) + 1)
    letters, tables = len(alphabet) + 1, []
    for name in names:
        moves = suffix_automaton(texts[name])
        table = np.full((len(moves), letters), -1, np.int32)
        for s, to in enumerate(moves):
            table[s, codes[list(to)]] = list(to.values())
        # Where no longer match exists, the letter starts a new phrase.
        again = 2 * np.maximum(table[0], 0) + 1
        tables.append(np.where(table >= 0, 2 * table, again).astype(np.int32).ravel())
    return PhraseModel(names, codes, tables, np.log2([max(len(texts[n]), 2) for n in names]))


def fit_languages(docs: DataFrame, max_chars: int = TRAINING_CHARS) -> PhraseModel:
    """Learn from ``text`` and ``lang`` of the given documents, about ``max_chars`` per language.

    Texts of any length are chosen by a hash of the text, so copies count once
    and a rerun draws the same. Of a long text its first ``MAX_TEXT_CHARS`` are taken.
    """
    place = F.xxhash64("text", F.lit(3))
    fit = (docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
           .select("lang", F.substring("text", 1, MAX_TEXT_CHARS).alias("text"), place.alias("place")))
    once = fit.groupBy("lang", "place").agg(F.max(F.length("text")).alias("n"))
    sizes = {r["lang"]: r["n"] for r in once.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, 3 * max_chars / n))]) if sizes else F.lit(None)
    rows = (fit.where(F.pmod("place", F.lit(1 << 30)) <= share[F.col("lang")] * (1 << 30)) if sizes else fit.limit(0)) \
        .distinct().orderBy("lang", "place").collect()
    texts: dict[str, bytes] = {}
    for r in rows:
        if len(texts.get(r["lang"], b"")) < max_chars:
            raw = np.frombuffer(r["text"].encode(), np.uint8)
            letters = plain_letters(raw, np.array([0, len(raw)]))[0].tobytes()
            if letters.strip():
                texts[r["lang"]] = texts.get(r["lang"], b"") + letters + b" "
    return fit_phrase_model(texts)


def language(model: PhraseModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score``: by how much it beats the next language, 0 to 1.

    Texts that are null or without a letter, and all texts if no language was
    learned, are ``und`` with score 0.
    """
    def judge(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, _, data, offsets in text_slices(texts):
            letters, at = plain_letters(data, offsets)
            some = has_letter(data, offsets)
            if not model.languages:
                names += [UNKNOWN] * len(some)
                scores.append(np.zeros(len(some)))
                continue
            cost = model.phrases(letters, at) * model.costs
            best = np.argmin(cost, axis=1)
            ranked = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), axis=1)
            scores.append(np.where(some, 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9), 0.0))
            names += [model.languages[b] if s else UNKNOWN for b, s in zip(best.tolist(), some.tolist(), strict=True)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else np.zeros(0))], names=["lang", "score"])

    return F.arrow_udf(judge, "lang string, score double")(text)

"""A small causal self-attention model over subword ids, trained and run in numpy.

Subword ids fall into classes: the most frequent ids each have their own, the
others share a class with ids that stand between similar neighbours. The model
predicts the class of the next id from a window of earlier ones; within its class
an id has its share of the class's count. This prediction smooths the counts of
how words with the same beginning go on or end in the corpus. So every text has a
proper probability at a cost that doesn't grow with the vocabulary.

Texts are cut into overlapping windows: each starts with ``CONTEXT`` ids that the
window before has scored, so every id is scored once and with context.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tripscope.llm.words import SpanHashes, mix, powers

CLASSES = 64
#: Classes of a single id.
OWN_CLASSES = 16
WIDTH = 24
WINDOW = 32
CONTEXT = 8
#: Ids scored per window.
STRIDE = WINDOW - CONTEXT
#: Small batches stay in the processor's cache.
BATCH_WINDOWS = 96
#: Weight of the attention's prediction, in counts, where all words with the same beginning are counted.
PRIOR = 4.0


def id_classes(counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], opens: np.ndarray,
               neighbours: int = 128, rounds: int = 10) -> np.ndarray:
    """The class of each id, from the count of each id and of pairs ``(before, after, n)``.

    The last id is the end of a text. Beyond the ``OWN_CLASSES`` most frequent,
    ids are grouped by k-means over how often each frequent id stands before
    and after them; ids that open a word never share a class with others.
    """
    vocabulary = len(counts)
    rank = np.argsort(-counts, kind="stable")
    rank = np.concatenate([[vocabulary - 1], rank[rank != vocabulary - 1]])
    column = np.full(vocabulary, neighbours - 1)
    column[rank[:neighbours - 1]] = np.arange(min(neighbours - 1, vocabulary))
    before, after, n = pairs
    seen = np.bincount(np.concatenate([after * (2 * neighbours) + column[before], before * (2 * neighbours) + neighbours + column[after]]),
                       np.concatenate([n, n]), vocabulary * 2 * neighbours).astype(np.float32)
    seen = seen.reshape(vocabulary, -1)
    usual = seen.sum(axis=0) / max(seen.sum(), 1)
    kind = np.empty(vocabulary, np.int64)
    kind[rank[:OWN_CLASSES]] = np.arange(min(OWN_CLASSES, vocabulary))
    rest, classes = rank[OWN_CLASSES:], (CLASSES - OWN_CLASSES) // 2
    for half, members in enumerate((rest[opens[rest]], rest[~opens[rest]])):
        near = np.sqrt((seen[members] + 2 * usual) / (seen[members].sum(axis=1, keepdims=True) + 2))
        centres, group = near[:classes].copy(), np.zeros(len(members), np.int64)
        for _ in range(rounds if len(members) else 0):
            group = np.argmax(near @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
            for k in np.unique(group):
                centres[k] = np.average(near[group == k], axis=0, weights=counts[members[group == k]] + 0.01)
        kind[members] = OWN_CLASSES + half * classes + group
    return kind


def windows(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts that end at ``ends`` in a flat array: each window's first scored id, text start and text end."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    n = -(-(ends - starts) // STRIDE)
    text = np.repeat(np.arange(len(ends)), n)
    first = starts[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    return first, starts[text], ends[text]


def beginnings(ids: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per id, a hash of the word's ids before it, and one of these with what comes next.

    ``opens`` tells which ids of the vocabulary open a word or end a text. What
    comes next is an id that goes on with the word, or any that opens another.
    """
    size = len(opens)
    # Before the first text stands the end of another.
    ids = np.concatenate([[size - 1], ids]).astype(np.int64)
    start = np.maximum.accumulate(np.where(opens[ids], np.arange(len(ids)), 0))[:-1]
    before = SpanHashes(ids.astype(np.uint64) + np.uint64(1), powers(len(ids) + 1))(start, np.arange(1, len(ids)))
    step = np.where(opens[ids[1:]], size, ids[1:]).astype(np.uint64)
    return before.view(np.int64), mix(before + mix(step + np.uint64(1))).view(np.int64)


class Continuations:
    """How often words that begin with the same ids go on with an id or end, as counted over the corpus.

    Hashes are those of ``beginnings``: ``after`` was seen ``n`` times, each time
    next to ``link``, and ``before`` was seen ``total`` times. Rare ones may be missing.
    """

    def __init__(self, link: np.ndarray, after: np.ndarray, n: np.ndarray, before: np.ndarray, total: np.ndarray):
        order = np.argsort(after)
        self.after, self.n = after[order], np.append(n[order], 0)
        order = np.argsort(before)
        self.before, self.total = before[order], np.append(total[order], 0)
        counted = np.bincount(np.searchsorted(self.before, link), n, len(self.total))
        #: What the missing ones leave to be spread, and a little for what was never seen.
        self.rest = self.total - counted + PRIOR

    def smooth(self, chance: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The chance of each step by these counts, where what they leave open is spread by ``chance``."""
        n, begun = self.n[_find(self.after, after)], _find(self.before, before)
        return (n + self.rest[begun] * chance) / (self.total[begun] + PRIOR)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in sorted ``keys``, or their number."""
    place = np.searchsorted(keys, wanted)
    return np.where(np.append(keys, 0)[place] == wanted, place, len(keys))


def _times(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``rows @ weights`` as one product for all windows."""
    return (rows.reshape(-1, rows.shape[-1]) @ weights).reshape(*rows.shape[:-1], weights.shape[-1])


def forward(w: dict[str, np.ndarray], classes: np.ndarray, first: np.ndarray, start: np.ndarray) -> tuple:
    """Inputs and unscaled class log-probabilities for ``STRIDE`` ids from each ``first``."""
    at = first[:, None] + np.arange(-CONTEXT - 1, STRIDE - 1)
    inside = at >= start[:, None] - 1
    # What stands before the first id of a text is the end of another.
    seen = np.where(at >= start[:, None], classes[np.clip(at, 0, len(classes) - 1)], 0)
    x = w["embed"].take(seen, axis=0)
    x += w["place"]
    xq = np.ascontiguousarray(x[:, CONTEXT:])
    q, k, v = _times(xq, w["query"]), _times(x, w["key"]), _times(x, w["value"])
    q *= np.float32(WIDTH ** -0.5)
    att = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    att += _CAUSAL
    if not inside.all():
        att += np.where(inside, np.float32(0), np.float32(-1e9))[:, None, :]
    np.exp(att, out=att)
    att /= _times(att, np.ones((WINDOW, 1), np.float32))
    mixed = att @ v
    h = _times(mixed, w["out"])
    h += xq
    logits = h.reshape(-1, WIDTH) @ w["classes"]
    logits += w["bias"]
    return seen, x, xq, q, k, v, att, mixed, h, logits


@dataclass
class AttentionModel:
    """Weights by name, the class of every id with its share of it, and what is known of words."""

    weights: dict[str, np.ndarray]
    kind: np.ndarray
    share: np.ndarray
    opens: np.ndarray
    words: Continuations

    def log_probabilities(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Natural logarithm of each text's probability; texts lie end to end in ``ids``."""
        classes = self.kind[ids]
        first, start, end = windows(ends)
        chance, opening = np.zeros(len(ids), np.float32), np.ones(len(ids), np.float32)
        sums = np.ones((CLASSES, 2), np.float32)
        sums[:, 1] = np.bincount(self.kind, self.opens, CLASSES) > 0
        for a in range(0, len(first), BATCH_WINDOWS):
            own = slice(a, a + BATCH_WINDOWS)
            logits = forward(self.weights, classes, first[own], start[own])[-1]
            at = first[own][:, None] + np.arange(STRIDE)
            scored = at < end[own][:, None]
            at[~scored] = 0
            hit = logits.ravel()[np.arange(0, logits.size, CLASSES) + classes[at].ravel()]
            np.exp(logits, out=logits)
            total = logits @ sums
            hit -= np.log(total[:, 0])
            chance[at[scored]] = hit.reshape(at.shape)[scored]
            opening[at[scored]] = (total[:, 1] / total[:, 0]).reshape(at.shape)[scored]
        chance += self.share[ids]
        # First whether the word ends, then which id opens the next.
        new = self.opens[ids]
        step = np.where(new, opening, np.exp(chance))
        chance = np.where(new, chance - np.log(opening), 0) + np.log(self.words.smooth(step, *beginnings(ids, self.opens)))
        sums = np.concatenate([[0], np.cumsum(chance, dtype=np.float64)])[ends]
        return np.diff(sums, prepend=0)


#: A scored position sees itself and what stands before it.
_CAUSAL = np.where(np.arange(WINDOW) <= np.arange(STRIDE)[:, None] + CONTEXT, 0, -1e9).astype(np.float32)


def untrained(counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray, np.ndarray], opens: np.ndarray, words: Continuations,
              seed: int = 7) -> AttentionModel:
    """A model with the corpus's counts of ids and of pairs ``(before, after, n)``, and random weights."""
    kind = id_classes(counts, pairs, opens)
    counts = counts + 0.01
    sums = np.bincount(kind, counts, CLASSES)
    return AttentionModel(_first_weights(sums, seed), kind, np.log(counts / sums[kind]).astype(np.float32), opens, words)


def _first_weights(class_counts: np.ndarray, seed: int) -> dict[str, np.ndarray]:
    draw = np.random.default_rng(seed)
    make = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
    bias = np.log(class_counts + 1.0)
    return {"embed": make(CLASSES, WIDTH), "place": make(WINDOW, WIDTH), "query": make(WIDTH, WIDTH), "key": make(WIDTH, WIDTH),
            "value": make(WIDTH, WIDTH), "out": make(WIDTH, WIDTH), "classes": make(WIDTH, CLASSES),
            "bias": (bias - bias.max()).astype(np.float32)}


class Descent:
    """Adam over windows of texts, changing ``weights`` in place.

    ``done`` counts the steps taken before, which make later ones shorter.
    """

    def __init__(self, weights: dict[str, np.ndarray], done: int = 0, rate: float = 0.01):
        self.weights, self.done, self.rate, self.steps = weights, done, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}

    def learn(self, classes: np.ndarray, first: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """One step for each ``BATCH_WINDOWS`` of the given windows, in their order."""
        w = self.weights
        for a in range(0, len(first), BATCH_WINDOWS):
            own = slice(a, a + BATCH_WINDOWS)
            self.steps += 1
            # The last step of a slice may hold few windows and then counts for less.
            pace = self.rate * len(first[own]) / BATCH_WINDOWS / (1 + (self.done + self.steps) / 200) ** 0.5
            for k, g in _gradients(w, classes, first[own], start[own], end[own]).items():
                m, v = self.moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w[k] -= pace * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-7)


def _gradients(w: dict[str, np.ndarray], classes: np.ndarray, first: np.ndarray, start: np.ndarray, end: np.ndarray) -> dict:
    """Slope of the mean loss of some windows in each weight."""
    seen, x, xq, q, k, v, att, mixed, h, p = forward(w, classes, first, start)
    at = first[:, None] + np.arange(STRIDE)
    scored = (at < end[:, None]).ravel()
    np.exp(p, out=p)
    weight = (scored / max(scored.sum(), 1)).astype(p.dtype)
    p *= (weight / (p @ np.ones(CLASSES, p.dtype)))[:, None]
    p.ravel()[np.arange(0, p.size, CLASSES) + classes[np.minimum(at, len(classes) - 1)].ravel()] -= weight
    flat = lambda a: a.reshape(-1, a.shape[-1])
    dh = (p @ w["classes"].T).reshape(h.shape)
    dmixed = _times(dh, w["out"].T)
    datt = dmixed @ v.transpose(0, 2, 1)
    # The sum of ``datt * att`` over each row.
    datt -= np.einsum("ijk,ijk->ij", dmixed, mixed)[:, :, None]
    datt *= att
    # ``q`` is scaled already.
    dq, dk, dv = (datt @ k) * np.float32(WIDTH ** -0.5), datt.transpose(0, 2, 1) @ q, att.transpose(0, 2, 1) @ dmixed
    dx = _times(dk, w["key"].T)
    dx += _times(dv, w["value"].T)
    dx[:, CONTEXT:] += dh + _times(dq, w["query"].T)
    one = (seen.ravel() == np.arange(CLASSES)[:, None]).astype(p.dtype)
    return {"embed": one @ flat(dx), "place": dx.sum(axis=0), "query": flat(xq).T @ flat(dq), "key": flat(x).T @ flat(dk),
            "value": flat(x).T @ flat(dv), "out": flat(mixed).T @ flat(dh), "classes": flat(h).T @ p, "bias": p.sum(axis=0)}

"""Toxicity scores from a subsequence string kernel and a linear SVM.

A word is compared with a *landmark*, a short fragment such as an insult or
its stem, by the gap-weighted subsequence kernel: every run of four letters
that both hold in the same order counts, and each letter skipped in between
costs a factor. Inserted letters, doubled letters, odd endings and split-up
spellings therefore still match. Landmarks are picked from labelled texts, a
Nystroem map turns the kernel values of a sentence into a short vector, and a
linear SVM on those vectors separates insulting sentences from the rest. A
document scores as its worst sentence.

Training labels belong to documents, so the sentences of a toxic document that
carry the insult are found in turns: train, keep the worst sentence of each
toxic document and all others on the wrong side of the margin, train again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.common import forget, held

#: Letters of the subsequences that are counted.
LETTERS = 4
#: Cost of each letter that a matching subsequence spans.
DECAY = 0.65
#: Kernel values, relative to a full match of the landmark, below which a word counts as unlike it.
FLOOR = 0.45
#: Those that count as a full match at most. For short landmarks it is what one inserted letter leaves of the match.
FULL = 0.8
#: The kernel is raised to this power, so that half a match counts for much less than a full one.
POWER = 4
#: Longer words are scored in overlapping windows of this many letters.
WINDOW = 32
#: Word scores that a task remembers.
REMEMBERED = 300_000

SENTENCE_END = re.compile(r"[\n\r]+|(?<=[.!?…])\s+")
NOT_LETTERS = re.compile(r"[\W_]+")
SPELLED_OUT = re.compile(r"(?<!\S)(?:\w[\W_]+){2,}\w(?!\w)")


def words_of(text: str) -> list[str]:
    """White-space words; letters written apart (``i d i o t``) are one word."""
    words = text.split()
    if sum(map(len, words)) < 2.2 * len(words) or SPELLED_OUT.search(text):
        words += [NOT_LETTERS.sub("", m[0]) for m in SPELLED_OUT.finditer(text)]
    return words


def letters(word: str) -> str:
    """Lower-case letters and digits of a word, between a start and an end mark."""
    return "^" + NOT_LETTERS.sub("", word.lower()) + "$"


def codes(words: list[str], width: int) -> np.ndarray:
    """Words as rows of character codes, padded with zeros."""
    out = np.zeros((len(words), width), np.uint32)
    flat = np.frombuffer("".join(w[:width].ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    out[:] = flat.reshape(len(words), width)
    return out


def pair_mask(rows: np.ndarray, reach: int) -> np.ndarray:
    """64-bit sets of the letter pairs at most ``reach`` places apart in each row."""
    mask = np.zeros(len(rows), np.uint64)
    for step in range(1, reach + 1):
        a, b = rows[:, :-step].astype(np.uint64), rows[:, step:].astype(np.uint64)
        bit = np.uint64(1) << (((a * np.uint64(0x9E3779B1) + b * np.uint64(0x85EBCA77)) >> np.uint64(7)) & np.uint64(63))
        mask |= np.bitwise_or.reduce(np.where((a > 0) & (b > 0), bit, np.uint64(0)), axis=1)
    return mask


def subsequence_kernel(s: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Gap-weighted count of common four-letter subsequences of each pair of rows."""
    n, width, short = len(s), s.shape[1], t.shape[1]
    total = np.zeros(n, np.float32)
    # ends[p][j]: weight of common subsequences of p + 1 letters ending before column j, so far
    ends = [[np.zeros(n, np.float32) for _ in range(short + 1)] for _ in range(LETTERS - 1)]
    for i in range(width):
        new = [[np.zeros(n, np.float32)] for _ in ends]
        for j in range(short):
            match = ((s[:, i] == t[:, j]) & (t[:, j] > 0)).astype(np.float32) * np.float32(DECAY * DECAY)
            found = match
            for p, before in enumerate(ends):
                new[p].append(found + DECAY * before[j + 1] + DECAY * new[p][j] - DECAY * DECAY * before[j])
                found = match * before[j]
            total += found
        ends = new
    return total


@dataclass
class Landmarks:
    """Fragments that words are compared with."""

    fragments: list[str]

    def __post_init__(self) -> None:
        self.rows = codes(self.fragments, max(map(len, self.fragments)))
        self.masks = pair_mask(self.rows, 1)
        self.needed = np.maximum(np.bitwise_count(self.masks).astype(int) - 2, 2)
        self.full = subsequence_kernel(self.rows, self.rows)
        # A letter that no word holds, inserted at each place in turn.
        gapped = [[f[:k] + "\n" + f[k:] for f in self.fragments] for k in range(1, self.rows.shape[1])]
        width = self.rows.shape[1] + 1
        self.enough = np.min([subsequence_kernel(codes(g, width), self.rows) / self.full for g in gapped], axis=0).clip(FLOOR, FULL)

    def similar(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, landmark, value) of the pairs whose kernel value reaches the floor.

        Pairs that share too few neighbouring letters are skipped: with at
        most one letter between neighbours they cannot reach the floor.
        """
        found = []
        order = np.argsort([len(w) for w in words], kind="stable")
        for part in np.array_split(order, max(1, len(words) // 8192)):
            if not len(part):
                continue
            width = min(WINDOW, max(3, max(len(words[i]) for i in part)))
            rows = codes([words[i] for i in part], width)
            near = np.bitwise_count(pair_mask(rows, 2)[:, None] & self.masks[None, :]) >= self.needed
            w, l = np.nonzero(near)
            value = subsequence_kernel(rows[w], self.rows[l]) / self.full[l]
            keep = value >= FLOOR
            found.append((part[w[keep]], l[keep], np.minimum(value[keep] / self.enough[l[keep]], 1.0) ** POWER))
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        return tuple(np.concatenate(x) for x in zip(*found))


def windows(word: str) -> Iterable[str]:
    """A word's letters, cut into overlapping windows if there are very many."""
    word = letters(word)
    if len(word) <= WINDOW:
        return (word,)
    return [word[i : i + WINDOW] for i in range(0, len(word) - WINDOW // 2, WINDOW // 2)]


def fragments(word: str) -> set[str]:
    """Pieces of five to eight letters and marks; words of two letters are one piece."""
    return {word[i : i + n] for n in (5, 6, 7, 8) for i in range(len(word) - n + 1)} | ({word} if len(word) == LETTERS else set())


def pick_landmarks(docs: list[set[str]], labels: np.ndarray, most: int) -> list[str]:
    """Word fragments that occur in many toxic and few clean documents.

    Each turn takes the fragment with the most toxic documents, less the clean
    ones that hold it, and sets the words that it explains aside, so that the
    next turn finds another insult and not a longer piece of the same one.
    """
    holders: dict[str, set[int]] = {}
    for k in np.flatnonzero(labels == 1).tolist():
        for w in docs[k]:
            holders.setdefault(w, set()).add(k)
    words: dict[str, set[str]] = {}
    toxic: Counter[str] = Counter()
    for w, ks in holders.items():
        for f in fragments(w):
            words.setdefault(f, set()).add(w)
            toxic[f] += len(ks)
    # So many toxic documents hold hardly any fragment by chance alone.
    share = (labels == 1).mean()
    least = max(3.0, np.log(len(words) + 1) / max(0.05, -np.log(share)))
    words = {f: ws for f, ws in words.items() if toxic[f] >= least}
    clean: Counter[str] = Counter()
    vocabulary: Counter[str] = Counter(w for k in np.flatnonzero(labels == 0) for w in docs[k])
    for w, n in vocabulary.items():
        for f in fragments(w) & words.keys():
            clean[f] += n
    cost = 4 * max(1.0, (labels == 1).sum() / max(1, (labels == 0).sum()))
    gain = {f: g for f in words if (g := toxic[f] - cost * clean[f]) >= least}
    picked: list[str] = []
    while gain and len(picked) < most:
        best = max(gain, key=lambda f: (gain[f], len(f), f))
        if gain[best] < least:
            break
        picked.append(best)
        for w in list(words[best]):
            for f in fragments(w) & gain.keys():
                words[f].discard(w)
                gain[f] -= len(holders[w])
        del gain[best]
    return picked


def new_words(examples: list[tuple[str, int]]) -> list[set[str]]:
    """The words of each text's sentences, without sentences of an earlier text.

    Copies of a text would otherwise make its chance words look like a sign of
    its class. Clean texts come first: what they hold is no insult.
    """
    seen: set[str] = set()
    out: list[set[str]] = [set() for _ in examples]
    for k in sorted(range(len(examples)), key=lambda k: examples[k][1]):
        sentences = set(SENTENCE_END.split(examples[k][0])) - seen
        seen |= sentences
        out[k] = {s for sentence in sentences for w in words_of(sentence) for s in windows(w)}
    return out


def linear_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, reg: float = 1e-3, steps: int = 400) -> np.ndarray:
    """Weights and, last, the offset of a linear SVM with squared hinge loss."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign, weight = np.where(y == 1, 1.0, -1.0), weight / weight.sum()
    w = np.zeros(x.shape[1])
    ahead, speed = w.copy(), 1.0
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(weight)[:, None], 2) ** 2 + reg)
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (x @ ahead))
        step = reg * np.append(ahead[:-1], 0) - 2 * x.T @ (weight * sign * slack)
        new = ahead - rate * step
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead, w, speed = new + (speed - 1) / faster * (new - w), new, faster
    return w


def probability_line(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    x, w = np.stack([margin, np.ones_like(margin)], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * (w - [1, 0]))
        w = w - np.clip(step, -5, 5)
    return float(w[0]), float(w[1])


class ToxicityModel:
    """Scores texts from 0 to 1; higher means that an insult is likelier."""

    def __init__(self, landmarks: Landmarks | None, weights: np.ndarray, offset: float, slope: float, shift: float):
        self.landmarks, self.weights, self.offset, self.slope, self.shift = landmarks, weights, offset, slope, shift
        self.known: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def learn(self, words: set[str]) -> list[str]:
        """Store what each word adds to the margin of its sentence; the words that were new."""
        new = [w for w in words if w not in self.known] if self.landmarks else []
        if new:
            cut = [windows(w) for w in new]
            distinct = list({s for spans in cut for s in spans})
            at, l, value = self.landmarks.similar(distinct)
            sums = np.bincount(at, self.weights[l] * value, len(distinct))
            score = dict(zip(distinct, sums.tolist()))
            self.known.update((w, sum(map(score.__getitem__, spans))) for w, spans in zip(new, cut))
        return new

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """One score per text; null and empty texts get that of a text without insults."""
        texts = [t or "" for t in texts]
        distinct = [set(words_of(t)) for t in texts]
        new, known = self.learn(set().union(*distinct)), self.known
        margins = []
        for text, seen in zip(texts, distinct):
            worst = 0.0
            if known and any(map(known.__getitem__, seen)):
                sentences = (set(words_of(s)) for s in SENTENCE_END.split(text))
                worst = max(*(sum(known.get(w, 0.0) for w in s) for s in sentences), *map(known.__getitem__, seen))
            margins.append(worst)
        forget(known, new, REMEMBERED)
        z = self.slope * (np.array(margins, float) + self.offset) + self.shift
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(examples: list[tuple[str, int]], max_landmarks: int = 160, turns: int = 3) -> ToxicityModel:
    """A model from (text, label) pairs; label 1 marks texts with an insult.

    Without any toxic example, or without a fragment that tells the classes
    apart, every text scores the share of toxic examples.
    """
    labels = np.array([y for _, y in examples], int)
    chosen = pick_landmarks(new_words(examples), labels, max_landmarks) if len(examples) else []
    if not chosen:
        share = (labels.sum() + 0.0) / max(1, len(labels))
        return ToxicityModel(None, np.zeros(0), 0.0, 0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    landmarks = Landmarks(chosen)

    # Kernel values of every sentence: the sum over its words.
    words = sorted({s for text, _ in examples for w in set(words_of(text)) for s in windows(w)})
    number = {w: k for k, w in enumerate(words)}
    at, l, value = landmarks.similar(words)
    by_word: dict[int, list[tuple[int, float]]] = {}
    for w, k, v in zip(at.tolist(), l.tolist(), value.tolist()):
        by_word.setdefault(w, []).append((k, v))
    rows, owner = [], []
    for k, (text, _) in enumerate(examples):
        mine = []
        for sentence in SENTENCE_END.split(text):
            row = np.zeros(len(chosen))
            for w in set(words_of(sentence)):
                for s in windows(w):
                    for j, v in by_word.get(number.get(s, -1), ()):
                        row[j] += v
            if row.any():
                mine.append(row)
        mine = mine or [np.zeros(len(chosen))]
        rows += mine
        owner += [k] * len(mine)
    kernel, owner = np.array(rows), np.array(owner)

    # Nystroem map: whiten by the kernel between the landmarks themselves.
    a, b, v = landmarks.similar(chosen)
    own = np.zeros((len(chosen),) * 2)
    own[a, b] = v
    values, vectors = np.linalg.eigh((own + own.T) / 2)
    half = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.1))) @ vectors.T
    mapped = kernel @ half

    y = labels[owner]
    strongest = kernel.max(axis=1)
    best = np.zeros(len(examples))
    np.maximum.at(best, owner, strongest)
    use = (y == 0) | (strongest >= np.minimum(best[owner], 0.5))
    for _ in range(turns):
        weight = np.where(y == 1, 0.5 / max(1, (use & (y == 1)).sum()), 0.5 / max(1, (use & (y == 0)).sum()))[use]
        w = linear_svm(mapped[use], y[use], weight)
        margin = mapped @ w[:-1]
        worst = np.full(len(examples), -np.inf)
        np.maximum.at(worst, owner, margin)
        use = (y == 0) | (margin + w[-1] > 0) | (margin >= worst[owner])
    slope, shift = probability_line(np.maximum(worst, 0) + w[-1], labels.astype(float))
    return ToxicityModel(landmarks, half @ w[:-1], float(w[-1]), slope, shift)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of a text column as a column; nulls score as empty texts."""

    key = f"toxicity-{uuid4()}"

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(held(key, lambda: model).scores(texts))

    return score(text)

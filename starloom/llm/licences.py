"""Licence notices in texts, found by their longest matches with licence templates.

A generalised suffix automaton holds all templates, as words. Reading a text word
by word, it tells the longest string that ends there and stands in a template (the
matching statistics). Matches that no further word prolongs are chained in the order
of the template, so a notice with changed, left out or inserted words is still
found, together with the span of the text that it takes up.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Lower-cases A-Z and puts a space for all other ASCII characters but letters and digits.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Words of a match that counts towards a template, and words left out between two matches.
LEAST_MATCH, MOST_GAP = 4, 12
#: Share of a template's words that a span must hold.
LEAST_SHARE = 0.6

FOUND = "n_words long, places array<struct<word: long, label: string>>, spans array<struct<label: string, start: long, end: long, share: double>>, score double"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORDS).split()


def shipped_templates() -> dict[str, str]:
    """Standard notices of common licences by label."""
    return {p.stem: p.read_text() for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))}


@dataclass
class Chain:
    """Matches with one template, in order: span of the text, last template word, words covered."""

    start: int
    end: int
    at: int
    covered: int


class LicenceAutomaton:
    """All substrings of the templates and phrases, with where they end in each."""

    def __init__(self, templates: Mapping[str, str], phrases: Mapping[str, str]):
        self.labels = [*templates, *phrases.values()]
        self.sizes: list[int] = []
        self.n_templates = len(templates)
        self.codes: dict[bytes, int] = {}
        self.follow: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last_states = []
        for text in [*templates.values(), *phrases]:
            words = [self.codes.setdefault(w, len(self.codes)) for w in words_of(text)]
            self.sizes.append(len(words))
            state = 0
            for word in words:
                state = self.extend(state, word)
            last_states.append(words)
        # Every state ends where the longer strings that end like it end.
        self.ends: list[set[tuple[int, int]]] = [set() for _ in self.link]
        for number, words in enumerate(last_states):
            state = 0
            for at, word in enumerate(words):
                state = self.follow[state][word]
                self.ends[state].add((number, at))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        # A phrase also ends where a longer string of a template ends with it.
        self.whole: list[list[tuple[str, int]]] = [[] for _ in self.link]
        for number, words in enumerate(last_states[self.n_templates:], self.n_templates):
            state = 0
            for word in words:
                state = self.follow[state][word]
            if words:
                self.whole[state].append((self.labels[number], self.sizes[number]))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.whole[state] = self.whole[state] + self.whole[self.link[state]]

    def new_state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.follow.append(follow)
        return len(self.length) - 1

    def split(self, state: int, word: int) -> int:
        """The state after ``word`` whose strings are at most one word longer than those of ``state``."""
        old = self.follow[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self.new_state(self.length[state] + 1, self.link[old], dict(self.follow[old]))
        self.link[old] = new
        while state >= 0 and self.follow[state].get(word) == old:
            self.follow[state][word] = new
            state = self.link[state]
        return new

    def extend(self, last: int, word: int) -> int:
        """Add a word after the prefix that ends in state ``last``."""
        if word in self.follow[last]:
            return self.split(last, word)
        new = self.new_state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.follow[last]:
            self.follow[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self.split(last, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length) of the longest match that ends at each word, where there is one."""
        state = length = 0
        for at, code in enumerate(map(self.codes.get, words)):
            if code is None:
                state = length = 0
                continue
            while state and code not in self.follow[state]:
                state = self.link[state]
                length = self.length[state]
            if code in self.follow[state]:
                state, length = self.follow[state][code], length + 1
                yield at, state, length

    def scan(self, text: str | None) -> tuple[int, list, list, float]:
        """(number of words, places of phrases, spans of templates, largest share of a template)."""
        words = words_of(text)
        places, longest = [], []
        for at, state, length in self.matches(words):
            for label, size in self.whole[state]:
                if size <= length:
                    places.append((at - size + 1, label))
            if length >= LEAST_MATCH:
                if longest and longest[-1][0] == at - 1 and longest[-1][2] == length - 1:
                    longest.pop()
                longest.append((at, state, length))
        spans, best = self.chain(longest)
        return len(words), places, spans, 1.0 if places else best

    def chain(self, matches: list[tuple[int, int, int]]) -> tuple[list, float]:
        """Spans of the text that cover enough of a template, and the largest share of all.

        Each match continues the chain that covers most among those that end
        at most ``MOST_GAP`` words earlier and stand before it in the template.
        """
        recent: list[deque[Chain]] = [deque() for _ in range(self.n_templates)]
        spans: list[tuple[str, int, int, float]] = []
        best = 0.0
        for at, state, length in matches:
            start = at - length + 1
            for number, end in sorted(self.ends[state]):
                if number >= self.n_templates:
                    continue
                chains = recent[number]
                while chains and chains[0].end < start - 1 - MOST_GAP:
                    chains.popleft()
                new = Chain(start, at, end, length)
                for c in chains:
                    # Matches may overlap; what they share counts once.
                    fresh = min(length, at - c.end, end - c.at)
                    if fresh > 0 and c.covered + fresh > new.covered:
                        new = Chain(c.start, at, end, c.covered + fresh)
                chains.append(new)
                share = min(1.0, new.covered / self.sizes[number])
                best = max(best, share)
                if share >= LEAST_SHARE:
                    label = self.labels[number]
                    before = next((i for i in range(len(spans) - 1, -1, -1) if spans[i][0] == label), None)
                    if before is not None and spans[before][1] <= new.start <= spans[before][2]:
                        if share > spans[before][3]:
                            spans[before] = (label, spans[before][1], at, share)
                    else:
                        spans.append((label, new.start, at, share))
        return spans, best


def scan_licences(spark: SparkSession, text: Column, phrases: Mapping[str, str], templates: Mapping[str, str] | None = None) -> Column:
    """A struct column: n_words, places, spans, score.

    ``places`` has every place where the words of a phrase stand side by side, with
    the phrase's label. ``spans`` has the stretches of words, first and last
    included, that hold most of a template in order. ``score`` is 1 if there is
    a place, else the largest share of a template that is held, from 0 to 1.
    Both mappings go between texts and labels: ``phrases`` from text to label,
    ``templates`` from label to text (the shipped notices if none are given).

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII; A-Z are lower-cased. Null and empty texts have no words.
    """
    automaton = spark.sparkContext.broadcast(LicenceAutomaton(shipped_templates() if templates is None else templates, phrases))

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [automaton.value.scan(t) for t in texts]
        named = lambda names, items: [dict(zip(names, i)) for i in items]
        return pd.DataFrame({
            "n_words": [r[0] for r in rows], "places": [named(("word", "label"), r[1]) for r in rows],
            "spans": [named(("label", "start", "end", "share"), r[2]) for r in rows], "score": [r[3] for r in rows],
        })

    return scan(text)

"""Licence scans against searching every text for every phrase and template string."""

import random
import re

from pyspark.sql import functions as F

from starloom.llm.licences import LicenceAutomaton, scan_licences, shipped_templates, words_of

PHRASES = {"gnu general public license": "gpl", "cc by": "cc-by", "a a": "twice"}


def test_matching_statistics_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        templates = {str(k): " ".join(rng.choices("abc", k=rng.randrange(1, 14))) for k in range(3)}
        automaton = LicenceAutomaton(templates, {"a b": "x"})
        parts = {tuple(t.split()[i:j]) for t in [*templates.values(), "a b"] for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
        text = rng.choices("abcd", k=30)
        found = {at: (state, n) for at, state, n in automaton.matches([w.encode() for w in text])}
        for at in range(len(text)):
            longest = max((n for n in range(1, at + 2) if tuple(text[at + 1 - n : at + 1]) in parts), default=0)
            assert found.get(at, (0, 0))[1] == longest
            if longest:
                match = text[at + 1 - longest : at + 1]
                ends = {
                    (k, e) for k, t in enumerate([*templates.values(), "a b"]) for e in range(len(t.split()))
                    if t.split()[max(0, e + 1 - longest) : e + 1] == match
                }
                assert automaton.ends[found[at][0]] == ends


def test_every_place_of_a_phrase(spark):
    rng = random.Random(2)
    parts = ["GNU general", "Public", "license", "cc", "BY-NC", "by", "a", "É", "aÉ", "gnu-general/public_license", "CC by", "7"]
    texts = [None, "", "...", "a a a a", *("".join(rng.choice(parts) + rng.choice(" .\n-") for _ in range(40)) for _ in range(60)), "a a " * 50_000]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    rows = docs.select("id", scan_licences(spark, F.col("text"), PHRASES).alias("f")).select("id", "f.*").orderBy("id").collect()
    for text, row in zip(texts, rows, strict=True):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        joined = {p: p.split() for p in PHRASES}
        places = [(i, PHRASES[p]) for i in range(len(words)) for p, w in joined.items() if words[i] == w[0] and words[i : i + len(w)] == w]
        assert row.n_words == len(words)
        assert sorted(map(tuple, row.places)) == sorted(places)
        assert row.score == 1.0 if places else row.score < 1


def test_phrases_within_longer_strings_of_a_template():
    automaton = LicenceAutomaton({"x": "see the cc by terms or the cc by", "y": "by the cc by"}, {"cc by": "cc-by", "by": "by"})
    assert sorted(automaton.scan("See the CC BY terms, by the cc by")[1]) == [(2, "cc-by"), (3, "by"), (5, "by"), (7, "cc-by"), (8, "by")]


def test_changed_notices_are_found_with_their_span():
    automaton = LicenceAutomaton(shipped_templates(), PHRASES)
    before = "these are the words of a page about free software and the copy of a work " * 3
    assert automaton.scan(before)[2] == []
    for label, text in shipped_templates().items():
        words = text.split()
        if len(words) > 30:
            # Made-up changes: one word replaced, one left out, two put in.
            words[9], words[20] = "zzz", "xx yy " + words[20]
            del words[15]
        n, _, spans, score = automaton.scan(before + " ".join(words) + " " + before)
        start, end = len(words_of(before)), n - len(words_of(before)) - 1
        mine = [s for s in spans if s[0] == label]
        assert len(mine) == 1 and abs(mine[0][1] - start) <= 10 and abs(mine[0][2] - end) <= 1 and score >= 0.6


def test_notices_far_apart_are_two_spans():
    automaton = LicenceAutomaton({"x": "one two three four five six seven eight"}, {})
    text = "one two three four five six seven eight"
    assert [s[1:3] for s in automaton.scan(f"{text} {'other ' * 30} {text}")[2]] == [(0, 7), (38, 45)]
    assert automaton.scan("five six seven eight one two three four")[2:] == ([], 0.5)

"""Collocations against counting every phrase of every text."""

import random
import re
from collections import Counter

import pytest

from starloom.llm.phrases import collocations


def counted_one_by_one(rows, most, support, absorbed, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, most + 1):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= support:
            f = lambda part: counts[(lang, *part)]
            cuts = [(1000 * a * totals[lang] // (f(words[:k]) * f(words[k:])), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, tuple(words)] = (a, f(words[:k]), f(words[k:]), totals[lang], score)
    out = []
    for (lang, words), row in found.items():
        around = [
            c[0] for (other, longer), c in found.items()
            if other == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ]
        if not any(100 * c >= absorbed * row[0] for c in around):
            out.append((lang, " ".join(words), *row))
    out.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    places = Counter()
    for lang, *row in out:
        places[lang] += 1
        if places[lang] <= top:
            yield (lang, places[lang], *row)


def made_up_texts():
    """Word salad with set phrases, some of them in every text of a lang."""
    rng = random.Random(3)
    words = ["the", "of", "a", "Red", "wine", "été", "ß", "x'y", "naïve", "İ", "\x00", "one-two", "b c", " "]
    fixed = ["new york city hall", "ad hoc", "of the", "the the the the the the", "Été De Vie"]
    rows = [(None, "und und und und"), ("en", None), ("en", ""), ("de", " \t .,;"), ("en", "a" * 5000 + " b"), ("en", "the the"), ("en", "the the")]
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(1, 60))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "\r\n", ".", "\v"]) for p in parts)
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    return rows


@pytest.mark.parametrize("sampled, absorbed", [(0.5, 100), (0.0, 100), (1.0, 60)])
def test_equals_counting_every_phrase(spark, sampled, absorbed):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    found = collocations(docs, support=8, absorbed=absorbed, top=25, sampled=sampled)
    expected = list(counted_one_by_one(rows, 5, 8, absorbed, 25))
    assert len(expected) > 30
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_products_beyond_64_bits_are_exact(spark):
    text = " ".join(["big number"] * 1000)
    docs = spark.createDataFrame([("en", text)] * 500, "lang string, text string")
    found = collocations(docs, most=2, support=400_000)
    n, a = 1_000_000, 500_000
    assert (found.select("a", "l", "r", "n", "score").orderBy("phrase").first()) == (a, a, a, n, 1000 * a * n // (a * a))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).isEmpty()

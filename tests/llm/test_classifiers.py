"""The toxicity kernel and the quality vote against brute force, and labels that are held out."""

import random
from itertools import combinations, product
from zlib import crc32

import numpy as np
import pytest

from starloom.llm import queries, quality, toxicity


def brute_kernel(s, t):
    """Sum over equal four-letter subsequences of the decay to the power of both their spans."""
    places = {}
    for at in combinations(range(len(t)), toxicity.LETTERS):
        places.setdefault("".join(t[i] for i in at), []).append(at[-1] - at[0] + 1)
    total = 0.0
    for at in combinations(range(len(s)), toxicity.LETTERS):
        for span in places.get("".join(s[i] for i in at), ()):
            total += toxicity.DECAY ** (at[-1] - at[0] + 1 + span)
    return total


def test_kernel_equals_brute_force():
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(0, 9)))
    pairs = [(word(), word()) for _ in range(150)]
    s, t = (toxicity.codes([p[k] for p in pairs], 9) for k in (0, 1))
    expected = [brute_kernel(*p) for p in pairs]
    assert max(expected) > 0
    np.testing.assert_allclose(toxicity.subsequence_kernel(s, t), expected, rtol=1e-4, atol=1e-6)


def made_up_texts(n, seed=1):
    """Plain sentences, and shouting ones that repeat themselves and end with an insult."""
    rng = random.Random(seed)
    words = ["river", "stone", "paper", "garden", "letter", "winter"]
    plain = lambda: " ".join(rng.choice(words) for _ in range(30)).capitalize() + "."
    loud = lambda: "BUY NOW!!! $$$ " * rng.randint(4, 9) + " ".join(rng.choices(words, k=8)) + " blockhead"
    return [(plain(), 1) if k % 2 else (loud(), 0) for k in range(n)]


def test_votes_equal_brute_force():
    model = quality.train(made_up_texts(80), neighbours=7)
    texts = [t for t, _ in made_up_texts(40, seed=2)] + ["", None, "x"]
    latent = model.latent(texts).astype(float)
    got = model.scores(texts, block=8)
    for row, score in zip(latent, got):
        cosines = sorted(((float(row @ v), y) for v, y in zip(model.vectors.astype(float), model.labels)), reverse=True)
        edge = cosines[6][0]
        if cosines[7][0] > edge - 1e-5:  # which of equally near examples vote is not fixed
            continue
        weights = [(np.exp(20 * (c - 1)), y) for c, y in cosines[:7]]
        assert score == pytest.approx(sum(w * y for w, y in weights) / sum(w for w, _ in weights), abs=1e-3)
    assert (got >= 0).all() and (got <= 1).all()


def store(spark, folder, docs, labels):
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


CASES = [(queries.document_toxicity, lambda i: crc32(str(i).encode()) % 4 == 2), (queries.document_quality, lambda i: crc32(str(i).encode()) % 3 == 1)]


def test_held_out_labels_are_never_learned_from(spark, tmp_path):
    docs = [(i, text) for i, (text, _) in enumerate(made_up_texts(120))] + [(500, None), (501, ""), (502, "BUY NOW!!!")]
    for n, (classify, held) in enumerate(CASES):
        true = [(i, 1 - i % 2, i % 2) for i, _ in docs]
        wrong = [(i, 1 - a, 1 - b) if held(i) else (i, a, b) for i, a, b in true]
        results = []
        for name, labels in (("true", true), ("wrong", wrong)):
            rows = classify(spark, store(spark, tmp_path / f"{n}{name}", docs, labels)).orderBy("doc_id").collect()
            results.append([(r.doc_id, r.held_out, round(r.score, 6), r.predicted) for r in rows])
        assert results[0] == results[1]
        assert [r[:2] for r in results[0]] == [(i, held(i)) for i, _ in docs]
        right = [r[3] == true[k][n + 1] for k, r in enumerate(results[0][:120]) if r[1]]
        assert sum(right) > 0.9 * len(right)


@pytest.mark.parametrize("docs, labels", list(product([[], [(1, "a b"), (1, "a b"), (1, "other"), (None, None)]], [[], [(1, 1, 0), (1, 1, 0), (None, None, None)]])))
def test_empty_tables_and_repeated_rows(spark, tmp_path, docs, labels):
    folder = store(spark, tmp_path / "tables", docs, labels)
    for classify, _ in CASES:
        rows = classify(spark, folder).collect()
        assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)

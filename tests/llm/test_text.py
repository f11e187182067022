"""Operators on documents: small made-up texts against brute force and exact round trips."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import packing, pieces, quality, repeats, simhash, toxicity
from starloom.llm.components import connected_components

DOCS = "doc_id long, text string, id long, n long"  # extra columns with names that the operators use inside
# Made-up text parts with unusual white space, scripts and marks.
PARTS = [" ", "  ", "\n", "\t", "a", "the", "in", "er", ".", "!!", "é", " ", "日本", "<s>", "<|endoftext|>", "▁", "𝒳", "'s", "12", "=="]


def random_texts(n, seed, parts=PARTS, most=14):
    pick = random.Random(seed)
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, most))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 7, 7) for i, t in enumerate(texts)], DOCS)


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# --- toxicity and quality ---------------------------------------------------------------


def examples(n=300, seed=1, insults=("blockhead", "dumbcluck", "blockheads")):
    """Made-up sentences; toxic ones hold an insult, some with a letter added."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice(["ta", "ne", "ri", "so", "lu", "mi"]) for _ in range(pick.randint(1, 4)))
    for k in range(n):
        words = [word() for _ in range(pick.randint(3, 30))]
        if k % 3 == 0:
            words.insert(pick.randrange(len(words)), pick.choice(insults))
        yield " ".join(words) + ".", int(k % 3 == 0)


def test_insults_are_found_in_new_texts_also_when_gapped():
    model = toxicity.train(list(examples()))
    held_out = list(examples(seed=2))
    found = model.scores([t for t, _ in held_out]) >= 0.3
    assert np.mean(found == np.array([y for _, y in held_out])) > 0.97
    scores = model.scores(["ta neri blockxhead so", "such a d-u-m-b-c-l-u-c-k", "b l o c k h e a d", "ta neri so", "", None, "x" * 100_000])
    assert (scores[:3] >= 0.3).all() and (scores[3:] < 0.3).all()


def test_short_insults_are_found_also_with_a_letter_inserted():
    model = toxicity.train(list(examples(insults=("dunce", "churl", "oaf"))))  # mild words stand in for insults
    gapped = [f"ta neri {w[:k]}x{w[k:]} so" for w in ("dunce", "churl") for k in range(6)]
    assert (model.scores([*gapped, "ta oaf so"]) >= 0.3).all()
    clean = [t for t, y in examples(seed=2) if not y]
    assert np.mean(model.scores([*clean, "ta neri dance church loaf so"]) >= 0.3) < 0.01


def test_toxicity_without_examples_of_both_classes_is_constant(spark):
    for known in ([], [("fine", 0)] * 5):
        assert len(set(toxicity.train(known).scores(["a", None, "b c"]))) == 1
    df = frame(spark, ["ok", None]).select(toxicity.toxicity(toxicity.train([]), "text").alias("s"))
    assert df.count() == 2


def test_quality_votes_follow_the_nearest_examples(spark):
    def made(n, seed):
        for k, (text, _) in enumerate(examples(n, seed)):
            yield (text, 1) if k % 2 else (text.upper().replace(" ", "!! "), 0)

    model = quality.train(list(made(200, 3)))
    new = list(made(100, 4))
    assert np.mean((model.scores([t for t, _ in new]) >= 0.5) == np.array([y for _, y in new])) > 0.97
    assert (quality.train([]).scores(["a", None]) == 0.5).all() and not len(model.scores([]))
    odd = frame(spark, ["", None, "a" * 3_000_000]).select(quality.quality(model, "text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


# --- near duplicates -------------------------------------------------------------------------


def simhash_by_bits(text, words=4):
    parts = (text or "").encode().lower().split()
    runs = [b" ".join(parts[i : i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    base = [[f"w{pick.randrange(400)}" for _ in range(300)] for _ in range(12)]
    texts = ["", None, "one", "One", " \n"]
    for words in base:
        for _ in range(4):
            copy = list(words)
            copy[pick.randrange(300)] = "new"
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = [simhash_by_bits(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    assert {i: r.component_id for i, r in got.items()} == components_by_hand(range(len(texts)), links)
    kept = simhash.keep_one(frame(spark, [*texts]).union(frame(spark, texts)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got.values()})
    assert kept.columns == ["doc_id", "text", "id", "n"]


def test_one_of_each_component_is_kept_whatever_the_ids(spark):
    pick = random.Random(11)
    texts = [" ".join(f"w{pick.randrange(400)}" for _ in range(60)) for _ in range(9)]
    rows = [(None, t, 7, 7) for t in texts[:4]] + [(5, t, 7, 7) for t in texts[3:8]] + [(6, texts[8], 7, 7), (5, texts[8], 7, 7)]
    kept = simhash.keep_one(spark.createDataFrame(rows + rows, DOCS)).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, [None] * 3 + [5] * 6))


def test_near_pairs_miss_nothing_within_the_radius():
    pick = np.random.default_rng(1)
    fp = np.unique(pick.integers(0, 2**63, 50, dtype=np.int64)[:, None] ^ (1 << pick.integers(0, 63, (1, 9))))
    a, b = simhash.near_pairs(fp, fp, 3)
    links = [(x, y) for x in fp.tolist() for y in fp.tolist() if 0 < (x ^ y).bit_count() <= 3]
    assert components_by_hand(fp.tolist(), zip(a.tolist(), b.tolist())) == components_by_hand(fp.tolist(), links)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, ["x"]).where("false")
    assert simhash.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert packing.pack(empty, path("byte_bpe_50k.tiktoken"), 2).count() == 0


# --- repeated strings -----------------------------------------------------------------------


def removed_by_hand(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = {j for i in range(len(d) - length + 1) if seen[d[i : i + length]] > 1 for j in range(i, i + length)}
        spans = sum(j - 1 not in gone for j in gone)
        yield bytes(b for j, b in enumerate(d) if j not in gone), len(gone), spans


@pytest.mark.parametrize("large", [False, True])
def test_repeats_equal_brute_force(spark, monkeypatch, large):
    if large:  # every bucket is settled by counting
        monkeypatch.setattr(repeats, "LARGE_BUCKET", 1)
    pick = random.Random(6)
    text = lambda n: "".join(pick.choice("abcdefgh é") for _ in range(n))
    passages = [text(n) for n in (99, 100, 101, 180, 400)]
    texts = [None, "", "short", "tick " * 80, text(99), text(700)]
    for _ in range(25):
        texts.append("".join(pick.choice([*passages, text(30), text(200)]) for _ in range(5)))
    texts += [texts[-1], texts[-1]]
    got = {r.doc_id: r for r in repeats.remove_repeats(frame(spark, texts), 100).collect()}
    for i, (kept, removed, spans) in enumerate(removed_by_hand(texts, 100)):
        assert (bytes(got[i].kept_bytes), got[i].n_removed, got[i].n_spans) == (kept, removed, spans)
        assert got[i].n_bytes == len((texts[i] or "").encode())


def test_pipeline_removes_shared_passages_of_51_words(spark):
    pick = random.Random(12)
    prose = lambda n: " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 6))) for _ in range(n))
    passage, own = prose(51), [(prose(80), prose(80)) for _ in range(3)]
    assert len(passage) < 300
    docs = frame(spark, [f"{own[0][0]} {passage} {own[0][1]}", f"{own[1][0]}\n{passage}\n{own[1][1]}", " ".join(own[2])])
    got = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs.withColumn("n_chars", docs.n), "").collect()}
    assert got == {0: "  ".join(own[0]), 1: "\n\n".join(own[1]), 2: " ".join(own[2])}


# --- tokens --------------------------------------------------------------------------------------


def test_pieces_equal_the_library():
    with open(path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    own, library = pieces.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in [*random_texts(3000, 7), *(" " * k + w for k in range(40) for w in ("", "a"))]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == library.decode(ids.tolist())
    pick = random.Random(8)
    for _ in range(2000):
        ids = [pick.choice([1, 2, pick.randint(3, 258), pick.randint(259, 31999)]) for _ in range(pick.randint(0, 6))]
        assert own.decode(np.array(ids, int)) == library.decode(ids)


def test_pieces_of_many_short_lines():
    with open(path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    text = "\n".join(str(k % 97) for k in range(100_000)) + "\n\n"
    assert pieces.PieceCodec(model).encode(text).tolist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(text)


def test_null_text_has_no_pieces(spark):
    df = frame(spark, [None, "a b"]).select("doc_id", pieces.encode_and_decode(spark, path("piece_bpe_32k.model"), "text").alias("x"))
    assert {r.doc_id: (len(r.x.ids), r.x.decoded) for r in df.collect()} == {0: (0, ""), 1: (2, "a b")}


def best_fit_by_hand(counts, capacity):
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [(room, k) for k, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits)[1]] -= length
            else:
                rooms.append(capacity - length)
    return sorted(rooms)


def test_best_fit_runs_equal_placing_one_by_one():
    pick = random.Random(9)
    for _ in range(200):
        capacity = pick.choice([5, 16, 33, 1024])
        counts = {pick.randint(1, capacity): pick.randint(1, 30) for _ in range(pick.randint(1, 12))}
        runs, used = packing.best_fit(counts, capacity), Counter()
        for length, n in counts.items():
            mine = sorted(r[1:] for r in runs if r[0] == length)
            for i in range(n):
                start, first, each, _ = [r for r in mine if r[0] <= i][-1]
                used[first + (i - start) // each] += length
        assert sorted(capacity - u for u in used.values()) == best_fit_by_hand(counts, capacity)


def test_packed_pieces_hold_every_token_without_gaps(spark):
    texts = [None, *random_texts(80, 10, most=60), "word " * 200, "word " * 200]
    rows = packing.pack(frame(spark, texts), path("byte_bpe_50k.tiktoken"), 2, capacity=64).collect()
    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert sum(r.length for r in mine) == len(ids) and all(r.length == 64 for r in mine[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in mine)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


def test_readable_drops_cut_characters(spark):
    df = spark.createDataFrame([(bytearray("aé".encode()[:-1]),), (None,)], "b binary")
    assert [r[0] for r in df.select(repeats.readable("b")).collect()] == ["a", None]

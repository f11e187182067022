"""Encoding and decoding with a merge-type (BPE) SentencePiece vocabulary.

For every prefix of a word, exactly one piece can be the last of its encoding.
An Aho-Corasick automaton lists the pieces that end at a position; the right
one is the piece that may follow the last piece of the shorter prefix before
it. Two pieces may stand side by side if merging their joined text gives back
just these two. With the last piece of each prefix stored, the ids are read off
backwards from the end of the word.
"""

from __future__ import annotations

import codecs
import re
from array import array
from uuid import uuid4

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import forget, held

#: The vocabulary writes spaces as this mark.
SPACE = "▁"
#: Words and pairs of pieces that a task remembers.
REMEMBERED = 400_000
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
#: Stands for a character that no piece covers; its bytes are encoded one by one.
BYTES = -1

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec:
    """Encodes and decodes whole texts; the library is used to read the vocabulary only."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.surface: list[bytes] = []
        self.score: dict[str, float] = {}
        self.number: dict[str, int] = {}
        self.byte_ids = [0] * 256
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.surface.append(bytes([int(piece[3:-1], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i):
                self.surface.append(vocabulary.decode([i]).encode())
            else:
                self.score[piece], self.number[piece] = vocabulary.get_score(i), i
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.piece = {i: p for p, i in self.number.items()}
        self.marked = {i for i, p in self.piece.items() if p[0] == SPACE}
        # Characters that stand side by side in some piece; elsewhere a word can be cut.
        self.joined = {p[k : k + 2] for p in self.number for k in range(len(p) - 1)}
        self.characters = {c for p in self.number for c in p}
        self.control = {i for i in range(vocabulary.get_piece_size()) if vocabulary.is_control(i)}
        self.automaton = ahocorasick.Automaton()
        # How the last and the first part of each piece grow while its characters merge.
        self.endings: dict[int, list[tuple[float, str]]] = {}
        self.beginnings: dict[int, list[tuple[float, str]]] = {}
        for piece, i in self.number.items():
            parts, ending, beginning = list(piece), [], []
            while (step := self.next_merge(parts)) is not None:
                for grown, part in ((ending, parts[-1]), (beginning, parts[0])):
                    if grown and grown[-1][1] == part:
                        grown[-1] = (min(grown[-1][0], step[0]), part)
                    else:
                        grown.append((step[0], part))
                parts[step[1] : step[1] + 2] = [parts[step[1]] + parts[step[1] + 1]]
            if parts == [piece]:
                self.endings[i] = [*ending, (-np.inf, piece)]
                self.beginnings[i] = [*beginning, (-np.inf, piece)]
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def next_merge(self, parts: list[str]) -> tuple[float, int] | None:
        """(score, position) of the next merge: best score first, then leftmost."""
        scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        best = max(scores, default=-np.inf)
        return None if best == -np.inf else (best, scores.index(best))

    def compatible(self, a: int, b: int) -> bool:
        """Whether piece b may directly follow piece a.

        Both grow from their characters, the better merge first. They may not
        stand side by side if a merge across their border comes before.
        """
        found = self.pairs.get((a, b))
        if found is None:
            ending, beginning, score = self.endings[a], self.beginnings[b], self.score
            i = j = 0
            while True:
                left, one = ending[i]
                right, two = beginning[j]
                across = score.get(one + two)
                if across is not None and across > left and across >= right:
                    found = False
                    break
                if left >= right:
                    if left == -np.inf:
                        found = True
                        break
                    i += 1
                else:
                    j += 1
            self.pairs[a, b] = found
        return found

    def encode_word(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of a word with its leading space marks.

        Lines and closing marks that no piece ties to the word are cut off, so
        that the word itself is encoded once, whatever follows it.
        """
        if "\n" in word and "\n" not in self.characters:
            return array("i", [self.byte_ids[10]]).tobytes().join(map(self.encode_word, word.split("\n")))
        end = len(word)
        while end > 1 and word[end - 2 : end] not in self.joined:
            end -= 1
        found = self.parts.get(word[:end])
        if found is None:
            found = self.encode_part(word[:end])
            if len(self.parts) < REMEMBERED:
                self.parts[word[:end]] = found
        return found + self.encode_part(word[end:]) if end < len(word) else found

    def encode_part(self, word: str) -> bytes:
        last = [None] * (len(word) + 1)  # the last piece of each prefix, and its length
        last[0] = (BYTES, 0)
        for end, (piece, length) in self.automaton.iter(word):
            before = last[end + 1 - length]
            if before is None:  # the character before is covered by no piece
                before = last[end + 1 - length] = (BYTES, 1)
            if last[end + 1] is None and (before[0] == BYTES or self.compatible(before[0], piece)):
                last[end + 1] = (piece, length)
        ids: list[int] = []
        at = len(word)
        while at:
            piece, length = last[at] or (BYTES, 1)
            if piece == BYTES:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode("utf-8", "replace"))]
            else:
                ids.append(piece)
            at -= length
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text, without begin and end ids; none for null and empty texts.

        No piece has a space mark after another character, so words are
        encoded on their own, and those of frequent words are remembered.
        """
        if not text:
            return np.zeros(0, np.int32)
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            words = [w[1:] for w in WORDS.findall(SPACE + text.replace(" ", SPACE))]
        else:
            words = text.split(" ")
        known = self.known
        if len(self.pairs) > 2 * REMEMBERED:
            self.pairs.clear()
        new = set(words).difference(known)
        for w in new:
            known[w] = self.encode_word(SPACE + w)
        ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
        forget(known, new, REMEMBERED)
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids, without the space that encoding puts first.

        Bytes that form no character become one replacement mark each.
        """
        ids = ids.tolist()
        if not self.control.isdisjoint(ids):  # they end a run of bytes
            cuts = [k for k, i in enumerate(ids) if i in self.control]
            spans = [ids[a + 1 : b] for a, b in zip([-1, *cuts], [*cuts, len(ids)])]
        else:
            spans = [ids]
        text = "".join(b"".join(map(self.surface.__getitem__, s)).decode("utf-8", "each-byte") for s in spans)
        first = next((i for i in ids if i not in self.control), None)
        return text[1:] if first in self.marked else text


def encode_and_decode(spark: SparkSession, model_path: str, text: Column) -> Column:
    """A struct column of a text's ids and of the text decoded from them.

    Null and empty texts have no ids and decode to an empty text.
    """
    with open(model_path, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    key = f"pieces-{uuid4()}"

    @F.pandas_udf("ids array<int>, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        codec = held(key, lambda: PieceCodec(model.value))
        ids = [codec.encode(t) for t in texts]
        return pd.DataFrame({"ids": ids, "decoded": [codec.decode(i) for i in ids]})

    return both(text)

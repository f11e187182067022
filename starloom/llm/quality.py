"""Quality scores by similarity-weighted votes of labelled neighbours.

A text is described by how often each three-character pattern occurs in it,
with characters reduced to classes (small letter, capital, digit, space, line
end, and the main kinds of marks), and by how often words and lines repeat.
Latent semantic analysis turns these counts into short vectors. The labelled
vectors are few by parameter and travel to every task; each document is
compared with all of them by exact cosine, in blocks, and the nearest ones
vote with weights that grow with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of each class; all others, letters of other scripts included, count as small letters.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\x0b\x0c", b"\n\r", b".,;:", b"!?", b"'\"-()", b"|", b"#*&%$", b"<>{}[]=/\\_~^@+`"]
KINDS = len(CLASSES) + 1
#: Patterns of three classes, then: repeated words, other words, repeated lines, other lines.
TERMS = KINDS**3 + 4
#: Bytes that are turned into patterns at once.
CHUNK = 1 << 20

CLASS_OF = np.zeros(256, np.uint16)
for kind, marks in enumerate(CLASSES, 1):
    CLASS_OF[np.frombuffer(marks, np.uint8)] = kind


def term_counts(text: str | None) -> np.ndarray:
    """Counts of every pattern in the whole text, in pieces so that long texts need little memory."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(TERMS, np.float64)
    for i in range(0, len(data), CHUNK):
        kinds = CLASS_OF[np.frombuffer(data[i : i + CHUNK + 2], np.uint8)]
        if len(kinds) > 2:
            patterns = (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:]
            counts[:-4] += np.bincount(patterns, minlength=KINDS**3)
    for at, parts in ((-4, data.split()), (-2, data.split(b"\n"))):
        same = sum(map(bytes.__eq__, parts, parts[1:]))
        counts[at] = same
        counts[at + 1] = len(parts) - same
    return counts


def term_weights(counts: np.ndarray) -> np.ndarray:
    """Square roots of shares, within the patterns and within words and lines."""
    out = np.sqrt(counts / np.maximum(1, counts[:, :-4].sum(axis=1, keepdims=True)))
    for at in (-4, -2):
        block = counts[:, at : at + 2 or None]
        out[:, at : at + 2 or None] = np.sqrt(block / np.maximum(1, block.sum(axis=1, keepdims=True)))
    return out


class QualityModel:
    """Labelled latent vectors and the map into their space."""

    def __init__(self, centre: np.ndarray, axes: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int):
        self.centre, self.axes, self.vectors, self.labels, self.neighbours = centre, axes, vectors, labels, neighbours

    def latent(self, texts: Iterable[str | None]) -> np.ndarray:
        rows = term_weights(np.array([term_counts(t) for t in texts]).reshape(-1, TERMS))
        return unit(((rows - self.centre) @ self.axes).astype(np.float32))

    def scores(self, texts: Iterable[str | None], block: int = 256) -> np.ndarray:
        """Weighted share of label 1 among each text's nearest labelled vectors.

        Null and empty texts have no patterns and are scored like any other.
        Without labelled vectors every score is 0.5.
        """
        texts = list(texts)
        if not len(self.vectors) or not texts:
            return np.full(len(texts), 0.5)
        k = min(self.neighbours, len(self.vectors))
        out = []
        for i in range(0, len(texts), block):
            near = self.latent(texts[i : i + block]) @ self.vectors.T
            top = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.exp(20 * (np.take_along_axis(near, top, 1).astype(float) - 1))
            out.append((weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(out)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def train(examples: list[tuple[str, int]], dimensions: int = 24, neighbours: int = 15) -> QualityModel:
    """Latent space and labelled vectors from (text, label) pairs."""
    labels = np.array([y for _, y in examples], float)
    if not len(examples):
        return QualityModel(np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1), np.float32), labels, neighbours)
    rows = term_weights(np.array([term_counts(t) for t, _ in examples]))
    rarity = np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0))) + 1
    centre = rows.mean(axis=0)
    weighted = (rows - centre) * rarity
    _, vectors = np.linalg.eigh(weighted.T @ weighted)
    axes = rarity[:, None] * vectors[:, ::-1][:, :dimensions]
    latent = unit(((rows - centre) @ axes).astype(np.float32))
    return QualityModel(centre, axes, latent, labels, neighbours)


def quality(model: QualityModel, text: Column) -> Column:
    """The score of a text column as a column; nulls score as empty texts."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return score(text)

"""A text classifier over averaged word and character n-gram vectors.

Every word and every run of 3 to 5 characters inside a word (its edges count as
characters) falls by hash into one of a fixed number of learned vectors. A
passage is the average of its vectors, and a softmax layer on top gives the
classes; vectors and layer are trained together by stochastic gradient descent.
Misspelt words share most n-grams with the words seen in training.

Since the layer is linear, a trained model needs one number per vector and
class to score a text, so scoring is a sum over the characters of a text.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muleguard.llm.words import batches

BITS = 18
LENGTHS = (3, 4, 5)
BATCH = 1 << 16
_P, _STIR = np.uint32(0x01000193), np.uint32(0x9E3779B1)
_P_INVERSE = np.uint32(pow(0x01000193, -1, 1 << 32))
_tables = {}


def _powers(base: np.uint32, n: int) -> np.ndarray:
    """Powers of ``base`` from 0 to n - 1 modulo 2**32, kept for the next batch."""
    if len(_tables.get(base, ())) < n:
        steps = np.full(max(n, 2 * BATCH), base)
        steps[0] = 1
        _tables[base] = np.multiply.accumulate(steps, dtype=np.uint32)
    return _tables[base][:n]


def _bucket(h: np.ndarray, kind: int) -> np.ndarray:
    return (((h ^ (h >> np.uint32(15))) + np.uint32(kind * 0x5BD1E995 & 0xFFFFFFFF)) * _STIR) >> np.uint32(32 - BITS)


def features(codes: np.ndarray, lengths: tuple[int, ...], pairs: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, vector numbers) of each kind of feature; ``codes`` are code
    points with a space at both ends. With ``pairs``, two neighbouring words are
    a feature as well, and a word that follows itself is always the same one."""
    space = codes == 0x20
    inner, h = ~space[1:-1], codes[:-1] * _P + codes[1:]
    for n in range(3, max(lengths, default=2) + 1):
        h = h[:-1] * _P + codes[n - 1:]
        if n in lengths:
            keep = np.flatnonzero(inner[:len(h)])
            yield keep, _bucket(h[keep], n)
        inner = inner[:-1] & ~space[n - 1:-1]
    change = np.flatnonzero(np.diff(space))
    starts, ends = change[::2] + 1, change[1::2] + 1
    sums = np.concatenate([np.zeros(1, np.uint32), np.cumsum(codes * _powers(_P, len(codes)), dtype=np.uint32)])
    words = (sums[ends] - sums[starts]) * _powers(_P_INVERSE, len(codes))[starts]
    yield starts, _bucket(words, 1)
    if pairs:
        joined = _bucket(words[:-1] * _P ^ words[1:], 2)
        yield starts[1:], np.where(words[:-1] == words[1:], np.uint32(7), joined)


@dataclass
class SubwordClassifier:
    """``passage``: words per averaged passage, where a text is as likely in class 1 as its
    likeliest passage; without it the whole text is one average. ``fold``: ignore case.
    ``steps``: texts to learn from, counting each as often as it is visited."""

    classes: int = 2
    passage: int | None = None
    fold: bool = False
    lengths: tuple[int, ...] = LENGTHS
    pairs: bool = False
    size: int = 8
    steps: int = 20_000
    rate: float = 1.0
    seed: int = 5
    table: np.ndarray | None = None
    bias: np.ndarray | None = None

    def _codes(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Code points of the texts, each between spaces, and where each begins."""
        texts = [(t or "").lower() if self.fold else (t or "") for t in texts]
        codes = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        codes[codes - np.uint32(9) < 5] = 0x20
        return codes, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])

    def _passages(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each passage begins, and which text it belongs to."""
        if not self.passage:
            return first[:-1], np.arange(len(first) - 1)
        starts = np.flatnonzero((codes[:-1] == 0x20) & (codes[1:] != 0x20))
        text = np.searchsorted(first, starts, "right") - 1
        order = np.arange(len(starts)) - np.searchsorted(text, text)
        cuts = starts[(order % self.passage == 0) & (order > 0)]
        begin = np.sort(np.concatenate([first[:-1], cuts]))
        return begin, np.searchsorted(first, begin, "right") - 1

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of every class for every text; an empty text gets what the bias says."""
        out = []
        for a, b in batches(texts, BATCH):
            codes, first = self._codes(texts[a:b])
            begin, owner = self._passages(codes, first)
            sums, counts = np.zeros((len(begin), self.classes - 1)), np.zeros((len(begin), 1))
            for at, number in features(codes, self.lengths, self.pairs):
                cuts = np.searchsorted(at, np.append(begin, len(codes)))
                counts[:, 0] += np.diff(cuts)
                for k, column in enumerate(self.table):
                    sums[:, k] += np.diff(np.concatenate([[0], np.cumsum(column[number], dtype=np.float64)])[cuts])
            logits = sums / np.maximum(counts, 1) + self.bias
            if self.passage:
                logits = np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(b - a)))
            odds = np.exp(np.clip(np.concatenate([np.zeros((b - a, 1)), logits], 1), -30, 30))
            out.append(odds / odds.sum(1, keepdims=True))
        return np.concatenate(out) if out else np.empty((0, self.classes))

    def fit(self, texts: Sequence[str | None], labels: Sequence[int]) -> SubwordClassifier:
        """Each step moves the vectors of one text, or of its likeliest passage, and the layer.

        Without any example nothing speaks for a class other than 0, and every text is in that.
        """
        if not len(texts):
            self.table = np.zeros((self.classes - 1, 1 << BITS), np.float32)
            self.bias = np.full(self.classes - 1, -30.0)
            return self
        random = np.random.default_rng(self.seed)
        bags = [self._bags(t) for t in texts]
        numbers = np.concatenate([b[0] for b in bags])
        edges = np.concatenate([[0], np.cumsum(np.concatenate([b[1] for b in bags]))])
        own = np.concatenate([[0], np.cumsum([len(b[1]) for b in bags])])
        del bags
        vectors = random.uniform(-1, 1, (1 << BITS, self.size)).astype(np.float32) / self.size
        layer, bias = np.zeros((self.classes, self.size), np.float32), np.zeros(self.classes, np.float32)
        epochs, done = max(4, -(-self.steps // len(texts))), 0
        counted = {}  # the distinct vectors of each passage visited, with their shares
        for epoch in range(epochs):
            lead = (vectors @ (layer[1] - layer[0])).astype(np.float32)
            for i in random.permutation(len(texts)):
                rate, done = self.rate * (1 - done / (epochs * len(texts))), done + 1
                j = own[i]
                if own[i + 1] > own[i] + 1:
                    a, b = edges[own[i]], edges[own[i + 1]]
                    cuts = edges[own[i]:own[i + 1] + 1] - a
                    likely = np.add.reduceat(lead[numbers[a:b]], cuts[:-1]) / np.diff(cuts)
                    j += int(np.argmax(likely)) if epoch else int(random.integers(len(likely)))
                if j not in counted:
                    number, n = np.unique(numbers[edges[j]:edges[j + 1]], return_counts=True)
                    share = n.astype(np.float32) / max(n.sum(), 1)
                    counted[j] = number, share, max(np.sqrt((share ** 2).sum()), 1e-6)
                number, share, length = counted[j]
                mean = share @ vectors[number]
                logits = layer @ mean + bias
                error = np.exp(logits - logits.max())
                error /= error.sum()
                error[labels[i]] -= 1
                # Shares are small, so steps are measured by the length of the vector of shares.
                back = (error @ layer) / length
                layer -= rate * np.outer(error, mean)
                bias -= 0.1 * rate * error
                vectors[number] -= rate * np.outer(share, back)
        self.table = np.ascontiguousarray(((layer[1:] - layer[0]) @ vectors.T).astype(np.float32))
        self.bias = (bias[1:] - bias[0]).astype(np.float64)
        return self

    def _bags(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of a text in the order of its passages, and how many each passage has."""
        codes, first = self._codes([text])
        found = list(features(codes, self.lengths, self.pairs))
        at, number = np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])
        begin, _ = self._passages(codes, first)
        part = np.searchsorted(begin, at, "right") - 1
        sizes = np.bincount(part, minlength=1)
        return number[np.argsort(part, kind="stable")], sizes[sizes > 0] if len(at) else sizes[:1]


def fit_labelled(model: SubwordClassifier, docs: DataFrame, labels: DataFrame, label: str, most: int) -> SubwordClassifier | None:
    """``model`` fitted on up to ``most`` labelled texts, chosen by a hash of their doc_id; None if there are none.

    One task learns from this bounded sample, so the driver never holds its texts, only the fitted model."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def learn(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(parts)
        if sum(map(len, parts)):
            rows = pd.concat(parts)
            rows = rows.assign(text=rows.text.fillna("")).sort_values(["doc_id", "text"])
            fitted = model.fit(rows.text.tolist(), rows.label.tolist())
            yield pd.DataFrame({"model": [pickle.dumps(fitted)]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(1)
    found = rows.mapInPandas(learn, "model binary").collect()
    return pickle.loads(found[0].model) if found else None


def scorer(model: SubwordClassifier) -> Callable:
    """The probability of class 1 as a column function of a text column."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist())[:, 1])
    return score

"""Tell the language of a text by error-correcting output codes over character trigrams.

Each language gets a codeword of +1 and -1. For each bit, a linear classifier over hashed
trigrams learns to tell the languages with +1 from those with -1. A text takes the language
whose codeword has the least loss against the classifiers' outputs. Each bit's loss is
weighted by how well its classifier knows that language.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.rows import add_text_columns

#: Slots that trigrams are hashed to.
SLOTS = 4096

#: So many labelled texts are learned from at most, in equal parts per language.
TRAINING_ROWS = 3000

#: A text is ambiguous if the best two languages' scores are closer than this.
MARGIN = 0.2

UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_vector(text: str) -> np.ndarray | None:
    """Hashed trigrams around each letter, as a vector of length 1; None without letters.

    Case is ignored, and everything but letters counts as a space.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, points, 32)
    middle = np.flatnonzero(letter)
    if not len(middle):
        return None
    mixed = points[middle - 1] * np.uint32(0x9E3779B1) + points[middle] * np.uint32(0x85EBCA6B) + points[middle + 1] * np.uint32(0xC2B2AE35)
    counts = np.bincount((mixed ^ (mixed >> 15)) % SLOTS, minlength=SLOTS)
    return np.sqrt(counts / len(middle)).astype(np.float32)


def codewords(n: int) -> np.ndarray:
    """One row of +1 and -1 for each of `n` classes; rows differ in many places.

    Up to seven classes get every split of the classes into two groups, more get the 64
    columns drawn with the widest gap between the closest rows.
    """
    if n <= 7:
        splits = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1)]
        return np.array(splits[1:] or splits, np.float32).T
    draw = np.random.default_rng(0)
    drawn = (draw.choice(np.array([1, -1], np.float32), (n, 64)) for _ in range(200))
    return max(drawn, key=lambda code: -np.max(code @ code.T - 64 * np.eye(n, dtype=np.float32) * 2))


@dataclass
class LanguageModel:
    """What `train` learned; `languages` is empty if there was nothing to learn from."""

    languages: list[str]
    code: np.ndarray  # language x bit
    weights: np.ndarray  # bit x slot, the last slot is the bias
    trust: np.ndarray  # language x bit, each row adds up to 1

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, a score for each language; they add up to 1."""
        outputs = vectors @ self.weights[:, :-1].T + self.weights[:, -1]
        loss = np.logaddexp(0, -outputs[:, None, :] * self.code[None]) * self.trust[None]
        closeness = -loss.sum(axis=2) * self.code.shape[1]
        likely = np.exp(closeness - closeness.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)


def fit(vectors: np.ndarray, names: list[str]) -> LanguageModel:
    """Fit one logistic classifier per bit by accelerated gradient steps."""
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, SLOTS + 1)), np.zeros((0, 0)))
    own = np.searchsorted(languages, names)
    code = codewords(len(languages))
    inputs = np.hstack([vectors, np.ones((len(vectors), 1), np.float32)])
    wanted = code[own]
    weights = ahead = np.zeros((SLOTS + 1, code.shape[1]), np.float32)
    for step in range(300):
        pull = wanted / (1 + np.exp(np.clip(wanted * (inputs @ ahead), -30, 30)))
        new = ahead + 2 * (inputs.T @ pull / len(inputs) - 1e-5 * ahead)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    right = (inputs @ weights) * wanted > 0
    trust = np.array([right[own == i].mean(axis=0) for i in range(len(languages))]) + 1e-3
    return LanguageModel(languages, code, weights.T, trust / trust.sum(axis=1, keepdims=True))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from `text` and `lang`; rows without either, or without a letter, teach nothing.

    Every language gives rows / (number of languages) different whole texts at most, those
    with the smallest hashes. Only their trigram vectors reach the driver.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang", F.xxhash64("text").alias("key"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if not sizes:
        return fit(np.zeros((0, SLOTS), np.float32), [])
    most = max(1, rows // len(sizes))
    # About twice as many texts as are wanted, so that a language's places are soon counted.
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, (2 * most + 100) / n)))
    labelled = labelled.where(F.pmod("key", F.lit(2**30)) / 2**30 < F.element_at(shares, F.col("lang")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    first = labelled.select("lang", "key").distinct().withColumn("place", place).where(F.col("place") <= most)
    last = {r["lang"]: r["key"] for r in first.groupBy("lang").agg(F.max("key").alias("key")).collect()}
    limits = F.create_map(*(F.lit(x) for item in last.items() for x in item))
    chosen = labelled.where(F.col("key") <= F.element_at(limits, F.col("lang"))).groupBy("lang", "key").agg(F.first("text").alias("text"))

    def vectors(texts):
        made = [trigram_vector(t) for t in texts]
        return [[None if v is None else v.astype(np.float16).tobytes() for v in made]]

    found = add_text_columns(chosen, "trigrams binary", vectors)
    found = found.where(F.col("trigrams").isNotNull()).select("lang", "trigrams").collect()
    found.sort(key=lambda r: (r["lang"], bytes(r["trigrams"])))  # the same model whichever task ends first
    inputs = np.array([np.frombuffer(r["trigrams"], np.float16) for r in found], np.float32).reshape(-1, SLOTS)
    return fit(inputs, [r["lang"] for r in found])


def identify(docs: DataFrame, model: LanguageModel, margin: float = MARGIN) -> DataFrame:
    """`docs` with `lang_pred`, `score` (0 to 1) and `ambiguous`, from whole texts alone.

    A NULL text, or one without letters, is `und` with score 0 and ambiguous; so is every
    text if the model has no language. Columns of these names are replaced.
    """

    def predict(texts):
        names, scores, unsure = [], [], []
        for text in texts:
            vector = trigram_vector(text) if model.languages else None
            if vector is None:
                names.append(UNDETERMINED), scores.append(0.0), unsure.append(True)
                continue
            likely = model.scores(vector[None])[0]
            best = int(likely.argmax())
            others = np.delete(likely, best)
            names.append(model.languages[best])
            scores.append(float(likely[best]))
            unsure.append(bool(len(others) and likely[best] - others.max() < margin))
        return names, scores, unsure

    return add_text_columns(docs, "lang_pred string, score double, ambiguous boolean", predict)

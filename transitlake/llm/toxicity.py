"""Score texts for toxicity by multiple-instance learning over their sentences.

Labels are known for whole documents only. A document is taken as toxic if any of its
sentences is: its probability is a noisy-or of the sentences' own. Fitting that to the
documents' labels teaches the sentence model, which then locates the offending sentences.
A leak term takes what the sentences can't explain, such as wrong labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.rows import add_text_columns

#: So many labelled documents are learned from at most.
TRAINING_ROWS = 20_000

#: Word beginnings that the sentence model may weigh, the most telling first.
VOCABULARY = 2000

#: Lengths of word beginnings; they catch a stem whatever ending it takes.
STEMS = range(4, 9)

#: Least log-likelihood ratio for a beginning to be weighed; chance alone rarely reaches it.
MIN_EVIDENCE = 25.0

#: Log-odds of a sentence before any evidence is added.
BIAS = -6.0

#: Beginnings that end up with less weight are left out, so that plain sentences count for nothing.
MIN_WEIGHT = 0.5

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W_]+")


def beginnings(word: str) -> list[str]:
    """What can be weighed of a word: its stems, and the whole word with a space after it."""
    word += " "
    return [*{word[:n] for n in STEMS if n < len(word)}, word]


@dataclass
class ToxicityModel:
    """Log-odds of a sentence: a fixed bias plus the weights of its words' beginnings."""

    weights: dict[str, float]
    leak: float

    def __post_init__(self):
        self.starts = {beginning[:3] for beginning in self.weights}

    def known(self, words: set[str]) -> dict[str, set[str]]:
        """The words with weighed beginnings, and these."""
        near = ((w, self.weights.keys() & beginnings(w)) for w in words if f"{w} "[:3] in self.starts)
        return {w: found for w, found in near if found}

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that holds a weighed beginning."""
        lowered = text.lower()
        if len(lowered) != len(text):  # a few letters change length; keep positions right
            lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        known = self.known(set(WORD.findall(lowered)))
        found = []
        for m in SENTENCE.finditer(lowered) if known else ():
            if parts := set().union(*(known[w] for w in WORD.findall(m[0]) if w in known)):
                found.append((*m.span(), _odds(BIAS + sum(self.weights[x] for x in parts))))
        return found

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or of the sentences and the leak."""
        clean = 1 - self.leak
        for *_, p in sentences:
            clean *= 1 - p
        return 1 - clean


def _odds(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_beginnings(labelled: DataFrame, vocabulary: int, evidence: float) -> list[str]:
    """Word beginnings that are more frequent in toxic documents, judged by distinct sentences.

    A sentence after the same one counts once for each label, however many copies of its
    document there are.
    """
    split = labelled.select("toxic", F.split(F.lower("text"), r"[.!?\n]+").alias("split"))
    after = F.transform("split", lambda s, i: F.struct(s.alias("sentence"), F.xxhash64(F.get("split", i - 1)).alias("before")))
    sentences = split.select("toxic", F.explode_outer(after).alias("found")).select("toxic", "found.*").distinct()
    words = sentences.select("toxic", F.explode_outer(F.array_distinct(F.split("sentence", r"[^\p{L}\p{N}]+"))).alias("word"))
    totals = {r["toxic"]: r["n"] for r in sentences.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return []
    bad, good = F.col("bad"), F.col("good")
    share = totals[1] / (totals[0] + totals[1])
    term = lambda seen, expected: F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)
    ratio = 2 * (term(bad, (bad + good) * share) + term(good, (bad + good) * (1 - share)))
    counted = words.where(F.col("word") != "").groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    stems = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEMS]
    parts = F.array_distinct(F.array(F.concat("word", F.lit(" ")), *stems))
    counted = counted.select(F.explode_outer(parts).alias("part"), "bad", "good").where(F.col("part").isNotNull())
    counted = counted.groupBy("part").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    chosen = counted.where((bad > (bad + good) * share) & (ratio >= evidence)).orderBy(ratio.desc(), "part").limit(vocabulary)
    return [r["part"] for r in chosen.collect()]


def fit(bags: list[tuple[int, list[list[int]]]], parts: list[str]) -> ToxicityModel:
    """Fit the noisy-or to documents given as (label, numbers of the beginnings in each telling sentence)."""
    labels = np.array([label for label, _ in bags], float)
    rows = [(doc, sentence) for doc, (_, sentences) in enumerate(bags) for sentence in sentences]
    owner = np.array([doc for doc, _ in rows], int)
    at = np.array([i for i, (_, s) in enumerate(rows) for _ in s], int)
    part = np.array([w for _, s in rows for w in s], int)
    theta = np.append(np.ones(len(parts)), -3.0)  # weights, log-odds of the leak
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, 601):
        p = _odds(BIAS + np.bincount(at, theta[part], len(rows)))
        leak = _odds(theta[-1])
        clean = np.bincount(owner, np.log1p(-p), len(labels)) + np.log1p(-leak)
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        push = np.where(labels == 1, -np.exp(clean) / toxic, 1.0)  # per unit of a part's probability
        each = push[owner] * p
        slope = np.concatenate([np.bincount(part, each[at], len(parts)), [(push * leak).sum()]])
        slope[:-1] += 0.005 * theta[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        theta[:-1] = np.maximum(theta[:-1], 0)  # evidence adds up, and nothing makes up for it
    weights = {p: float(w) for p, w in zip(parts, theta, strict=False) if w >= MIN_WEIGHT}
    return ToxicityModel(weights, float(min(_odds(theta[-1]), 0.4)))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from `doc_id` and `text`, and `doc_id` and `toxic` (0 or 1).

    Labels other than 0 and 1, labels of absent documents and NULL texts teach nothing. At
    most `rows` labels are used, chosen by a hash of their doc_id. Without any toxic or any
    clean document, every text gets the same low score.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    # At most `rows` pairs of an id and a label, so every executor can hold them.
    labelled = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    parts = telling_beginnings(labelled, VOCABULARY, MIN_EVIDENCE)
    if not parts:
        return ToxicityModel({}, 0.05)
    number = {p: i for i, p in enumerate(parts)}
    model = ToxicityModel(dict.fromkeys(parts, 0.0), 0.0)

    def bags(texts):
        split = ([model.known(set(WORD.findall(s))).values() for s in SENTENCE.findall(t.lower())] for t in texts)
        return [[[sorted({number[p] for found in known for p in found}) for known in sentences if known] for sentences in split]]

    found = add_text_columns(labelled, "sentences array<array<int>>", bags).select("toxic", "sentences").collect()
    return fit(sorted((r["toxic"], r["sentences"]) for r in found), parts)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `score` (0 to 1) and `offending`, the spans of sentences of 0.5 or more.

    An empty or NULL text has no sentences and gets the leak alone, a low score. Columns of
    these names are replaced. Spans count code points, ends exclusive.
    """

    def judge(texts):
        found = [model.sentences(t) for t in texts]
        spans = [[{"start": a, "end": b, "score": float(p)} for a, b, p in s if p >= 0.5] for s in found]
        return [float(model.score(s)) for s in found], spans

    return add_text_columns(docs, "score double, offending array<struct<start:int,end:int,score:double>>", judge)

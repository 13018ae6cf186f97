"""Document quality by attention-based multiple-instance learning.

Only whole documents have labels, but good and bad passages may stand side by
side. Every passage is encoded; gated attention, learned from the document
labels, weighs the passages; the weighted sum is scored. Passages are described
by their form (letters, case, symbols, repetition, stop words), so a score does
not depend on topic or language.
"""

from __future__ import annotations

import math
import operator
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiomart.llm.main_text import STOP_WORDS

#: Words of a passage, and labelled documents that a model is fitted on at most.
PASSAGE_WORDS, TRAINING_DOCUMENTS = 100, 6000
FEATURES = 15


def byte_classes() -> np.ndarray:
    """For each byte: upper case, lower case, digit, comma or stop, other symbol, part of a longer character."""
    kinds = [str.isupper, str.islower, str.isdigit, ",.".__contains__, lambda c: c.isprintable() and c not in " ,." and not c.isalnum()]
    return np.array([[kind(chr(i)) and i < 128 for kind in kinds] + [i >= 128] for i in range(256)], np.float64)


BYTE_CLASSES = byte_classes()


def passage_features(text: str | None) -> np.ndarray:
    """One row of ``FEATURES`` numbers for each passage of a text; an empty text is one empty passage."""
    words = (text or "").split()
    rows = []
    for i in range(0, max(len(words), 1), PASSAGE_WORDS):
        part = words[i:i + PASSAGE_WORDS]
        joined = " ".join(part)
        raw, n = joined.encode("utf-8", "replace"), max(len(part), 1)
        rows.append((
            *(np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ BYTE_CLASSES / max(len(raw), 1)),
            len(set(part)) / n, sum(map(operator.eq, part, part[1:])) / n,
            sum(map(STOP_WORDS.__contains__, joined.lower().split())) / n, sum(map(str.isalpha, part)) / n,
            len(joined) / n / 10, len(max(part, key=len, default="")) / 40, len(zlib.compress(raw, 1)) / max(len(raw), 1),
            math.log1p(len(part)) / 4, math.log1p(len(words)) / 10))
    return np.array(rows)


class AttentionModel:
    """A gated-attention network over passages, fitted by gradient descent (Adam) in numpy."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = {
            "encode": random.normal(0, 0.3, (FEATURES + 1, hidden)), "look": random.normal(0, 0.2, (hidden, gate)),
            "gate": random.normal(0, 0.2, (hidden, gate)), "attend": random.normal(0, 0.2, gate), "score": np.zeros(hidden + 1)}

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Everything computed on the way to one probability per document; ``starts`` has its first passage."""
        w = self.weights
        x = np.clip((passages - self.mean) / self.scale, -6, 6)
        x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
        code = np.tanh(x @ w["encode"])
        look, gate = np.tanh(code @ w["look"]), 1 / (1 + np.exp(-code @ w["gate"]))
        owner = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        pull = (look * gate) @ w["attend"]
        pull = np.exp(pull - np.maximum.reduceat(pull, starts)[owner])
        attention = pull / np.add.reduceat(pull, starts)[owner]
        whole = np.add.reduceat(attention[:, None] * code, starts)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["score"][:-1] + w["score"][-1], -30, 30)))
        return {"x": x, "code": code, "look": look, "gate": gate, "owner": owner, "attention": attention, "whole": whole, "score": score}

    def gradients(self, s: dict[str, np.ndarray], labels: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w = self.weights
        error = (s["score"] - labels) / len(labels)
        to_whole = (error[:, None] * w["score"][:-1])[s["owner"]]
        to_attention = (to_whole * s["code"]).sum(1)
        mean = np.add.reduceat(s["attention"] * to_attention, starts)[s["owner"]]
        to_pull = (s["attention"] * (to_attention - mean))[:, None]
        to_look = to_pull * w["attend"] * s["gate"] * (1 - s["look"] ** 2)
        to_gate = to_pull * w["attend"] * s["look"] * s["gate"] * (1 - s["gate"])
        to_code = s["attention"][:, None] * to_whole + to_look @ w["look"].T + to_gate @ w["gate"].T
        return {"encode": s["x"].T @ (to_code * (1 - s["code"] ** 2)), "look": s["code"].T @ to_look, "gate": s["code"].T @ to_gate,
                "attend": ((s["look"] * s["gate"]) * to_pull).sum(0), "score": np.append(s["whole"].T @ error, error.sum())}

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, epochs: int = 25, batch: int = 64) -> AttentionModel:
        if not documents:
            return self
        everything = np.concatenate(documents)
        self.mean, self.scale = everything.mean(0), everything.std(0) + 1e-6
        random = np.random.default_rng(3)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = 0
        for epoch in range(epochs):
            order = random.permutation(len(documents))
            for i in range(0, len(order), batch):
                chosen = order[i:i + batch]
                passages = [documents[d] for d in chosen]
                starts = np.cumsum([0, *map(len, passages)])[:-1]
                grads = self.gradients(self.forward(np.concatenate(passages), starts), labels[chosen], starts)
                step += 1
                rate = 0.01 * (1 - epoch / epochs)
                for k, g in grads.items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, texts: list[str | None], at_once: int = 256) -> np.ndarray:
        """The probability of each text to be good; few at once, so that memory stays small."""
        scores = [np.zeros(0)]
        for i in range(0, len(texts), at_once):
            passages = [passage_features(t) for t in texts[i:i + at_once]]
            starts = np.cumsum([0, *map(len, passages)])[:-1]
            scores.append(self.forward(np.concatenate(passages), starts)["score"])
        return np.concatenate(scores)


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents, by the CRC-32 of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """A model of ``labels.quality`` from at most ``most`` documents outside the held-out fifth.

    The documents are chosen by a hash of their id. Rows without a text, a
    label or an id teach nothing; without any labelled document every score
    is 0.5.
    """
    chosen = (labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([passage_features(t).astype(np.float32).tobytes() for t in texts])

    rows = (documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", features("text").alias("features")).collect())
    rows = sorted({r["doc_id"]: r for r in sorted(rows, key=lambda r: bytes(r["features"]))}.values(), key=lambda r: r["doc_id"])
    return AttentionModel().fit([np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES).astype(float) for r in rows],
                                np.array([float(r["quality"]) for r in rows]))


def score_quality(documents: DataFrame, model: AttentionModel, into: str = "score") -> DataFrame:
    """Every row of ``documents`` with its score from 0 to 1; a null text scores as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)))

    return documents.withColumn(into, score("text"))

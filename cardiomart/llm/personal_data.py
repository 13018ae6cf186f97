"""Personal data in texts: exact patterns, and a semi-Markov random field for what they miss.

The patterns find well-formed e-mail addresses, IP addresses, payment cards and
phone numbers. The random field scores whole spans of tokens by their form and
chooses borders and kinds together, by dynamic programming over spans of
bounded length. It learns from the patterns' own matches and then adds spans
that look alike but escape the patterns, such as phone numbers without a plus.
Any of this data has a digit or an at sign, so only runs of such tokens are
decoded; a text without them costs one search.
"""

from __future__ import annotations

import bisect
import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Tokens that may belong to personal data, in runs, and a token of a run.
RUN = re.compile(r"(?<!\S)(?:[^\s0-9@]*+[0-9@]\S*+(?:[\x20\t]++(?=[^\s0-9@]*+[0-9@])|))++")
TOKEN = re.compile(r"\S+")
#: The longest span, in tokens.
MOST_TOKENS = 6
#: Texts that the random field learns from at most.
TRAINING_TEXTS = 400
#: Longer runs of tokens, such as tables of numbers, teach nothing.
MOST_LESSON_TOKENS = 30


def digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from the at signs: the local part is all that may stand before one."""
    last, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        if domain:
            start = at
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                yield start, domain.end()
                last = domain.end()
        at = text.find("@", at + 1)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the exact patterns, by kind and start; matches that fail a check are dropped."""
    found = [(0, a, b) for a, b in emails(text)]
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or "0") <= 255 for part in m[0].split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(number := digits(m[0])) <= 19 and luhn(number)]
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return found


def span_features(text: str) -> list[float]:
    """The form of a whole span."""
    n, d = len(text), len(digits(text))
    groups = re.findall(r"[0-9]+", text)
    letters = sum(map(str.isalpha, text))
    return [1.0, "@" in text, text.count("@") > 1, bool(re.search(r"@[\w-]+\.\w", text)), d == 0, 8 <= d <= 15, 16 <= d <= 19,
            d > 19, d < 8, letters > 0, letters / n, text.startswith("+"), text.startswith("("), len(groups) == 4 and text.count(".") == 3,
            len(groups) > 2, max(map(len, groups), default=0) > 6, (n - d - letters) / n, 16 <= d <= 19 and luhn(digits(text)),
            ":" in text or "=" in text or "/" in text or "_" in text, len(text.split()) / MOST_TOKENS]


FEATURES = len(span_features("1"))


class SpanField:
    """A semi-Markov random field: tokens are cut into spans of one kind each, or stand alone without one."""

    def __init__(self):
        self.weights = np.zeros((len(KINDS), FEATURES))

    def candidates(self, text: str, tokens: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], np.ndarray]:
        """All spans of up to ``MOST_TOKENS`` tokens, and their features."""
        spans = [(i, j) for i in range(len(tokens)) for j in range(i + 1, min(i + MOST_TOKENS, len(tokens)) + 1)]
        return spans, np.array([span_features(text[tokens[i][0]:tokens[j - 1][1]]) for i, j in spans], float)

    def learn(self, text: str, tokens: list[tuple[int, int]], truth: dict[tuple[int, int], int], rate: float) -> None:
        """One step up the likelihood of ``truth``: what is there less what the field expects."""
        spans, features = self.candidates(text, tokens)
        scores = features @ self.weights.T
        n = len(tokens)
        into, out = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        into[0] = out[n] = 0
        whole = np.logaddexp.reduce(scores, axis=1)
        for (i, j), s in zip(spans, whole):  # sorted by start: into[i] is complete
            into[i + 1] = np.logaddexp(into[i + 1], into[i]) if j == i + 1 else into[i + 1]
            into[j] = np.logaddexp(into[j], into[i] + s)
        for (i, j), s in zip(reversed(spans), whole[::-1]):
            out[i] = np.logaddexp(out[i], out[j] + s)
            out[i] = np.logaddexp(out[i], out[i + 1]) if j == i + 1 else out[i]
        outside = np.array([into[i] + out[j] for i, j in spans])[:, None]
        expected = np.exp(np.minimum(scores + outside - into[n], 0))
        for at, span in enumerate(spans):
            if span in truth:
                expected[at, truth[span]] -= 1
        self.weights -= rate * (expected.T @ features + 0.001 * self.weights)

    def decode(self, text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best cut of the tokens: ``(kind, start, end)`` of its spans."""
        best, back = [0.0], [None]
        rows = [self.weights @ np.array([span_features(text[tokens[i][0]:tokens[j - 1][1]])
                                         for i in range(max(0, j - MOST_TOKENS), j)], float).T for j in range(1, len(tokens) + 1)]
        for j, scores in enumerate(rows, 1):
            choices = scores + np.array(best[max(0, j - MOST_TOKENS):j])
            kind, i = np.unravel_index(choices.argmax(), choices.shape)
            spanned = choices[kind, i] > best[j - 1]
            best.append(choices[kind, i] if spanned else best[j - 1])
            back.append((int(kind), max(0, j - MOST_TOKENS) + int(i)) if spanned else None)
        found, j = [], len(tokens)
        while j:
            if back[j]:
                kind, i = back[j]
                found.append((kind, tokens[i][0], tokens[j - 1][1]))
                j = i
            else:
                j -= 1
        return found[::-1]


def token_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of tokens with a digit or an at sign, without the punctuation around them."""
    for run in RUN.finditer(text):
        tokens = []
        for token in TOKEN.finditer(text, *run.span()):
            bare = token[0].strip(".,;:!?\"'|")
            start = token.start() + token[0].find(bare) if bare else token.end()
            if bare:
                tokens.append((start, start + len(bare)))
        if tokens:
            yield tokens


def fit_field(documents: DataFrame, text_col: str = "text", most: int = TRAINING_TEXTS, rounds: int = 6) -> SpanField:
    """A field fitted to the patterns' matches in at most ``most`` texts that may have any, chosen by hash."""
    likely = (documents.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("turn"))
              .where(F.col("text").rlike(r"@|[0-9][0-9 .()-]{6,}[0-9]")))
    turns = [r["turn"] for r in likely.select("turn").distinct().orderBy("turn").limit(most).collect()]
    sample = likely.where(F.col("turn") <= max(turns, default=0)).select("turn", "text").distinct().collect()
    lessons = []
    for _, text in sorted(sample):
        base = base_spans(text)
        for tokens in token_runs(text):
            if len(tokens) <= MOST_LESSON_TOKENS:
                starts, ends = {a: i for i, (a, _) in enumerate(tokens)}, {b: i + 1 for i, (_, b) in enumerate(tokens)}
                lessons.append((text, tokens, {(starts[a], ends[b]): k for k, a, b in base if a in starts and b in ends}))
    field = SpanField()
    for step in range(rounds):
        for lesson in lessons:
            field.learn(*lesson, rate=0.2 / (1 + step))
    return field


def added_spans(text: str, base: list[tuple[int, int, int]], field: SpanField) -> list[tuple[int, int, int]]:
    """Spans that the field finds outside the spans of ``base``, by kind and start."""
    taken = sorted((a, b) for _, a, b in base)
    ends = [0]
    for _, b in taken:
        ends.append(max(ends[-1], b))
    found = []
    for tokens in token_runs(text):
        free: list[tuple[int, int]] = []
        for token in [*tokens, None]:
            if token and ends[bisect.bisect_left(taken, (token[1], 0))] <= token[0]:
                free.append(token)
            elif free:
                found += field.decode(text, free)
                free = []
    return sorted(found)


def find_personal_data(documents: DataFrame, field: SpanField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``base`` and ``added`` for every row: arrays of ``kind``, ``start`` and ``end``.

    ``base`` has the exact patterns' matches, ``added`` what the random field
    finds beside them, both by kind in the order of ``KINDS``, then start.
    Positions count code points, ends are exclusive. A null or empty text has
    no spans; rows with equal ids stay apart.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    spans = "array<struct<kind: string, start: long, end: long>>"

    @F.pandas_udf(f"base {spans}, added {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = base_spans(text or "")
            added = added_spans(text, base, shared.value) if text and ("@" in text or DIGIT.search(text)) else []
            rows.append([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in x] for x in (base, added)])
        return pd.DataFrame(rows, columns=["base", "added"])

    return documents.select(F.col(id_col), find(text_col).alias("found")).select(id_col, "found.*")

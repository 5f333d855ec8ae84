"""Personal data in texts: patterns for the regular kinds, and a model for what patterns miss.

Email and IP addresses, card and phone numbers follow fixed patterns.  A
semi-Markov conditional random field looks at the same places as a whole: it
scores segments of neighbouring tokens by features of the entire segment and
picks the best division of a stretch into segments and types.  It learns from
the patterns themselves and from values next to words like "password", and so
also finds such values where no word gives them away.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.llm.common import read_table

KINDS = ["email", "ip", "card", "phone", "secret"]

# The model is fitted to this many stretches of text at most, chosen by hash.
TRAINING_STRETCHES = 3_000
MAX_TOKENS = 5
EPOCHS = 12

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]")
# Neighbouring tokens with a digit or an @.  Each token is read once, so long ones take no longer than their length.
_STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\s[^\s0-9@]*+[0-9@]\S*+)*+")
_NAMED = re.compile(r"(?i)(?:password|passwd|pwd|token|secret|api.?key)\W{0,4}$")
# The public form of a cloud access key's id.
_KEY_ID = re.compile(r"AKIA[0-9A-Z]{16}")
_CONTEXT = 24


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str):
    free = 0
    at = text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        # What stands before this sign can't belong to a later address.
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the patterns find, by kind, then start."""
    if not _SIGN.search(text):
        return []
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


@dataclass
class Stretch:
    """Neighbouring tokens that have a digit or an @ each, with the text just before them."""

    before: str
    text: str
    start: int

    def __post_init__(self):
        self.tokens = [m.span() for m in re.finditer(r"\S+", self.text)]

    def segments(self) -> list[tuple[int, int]]:
        """All segments as (first token, token after the last)."""
        n = len(self.tokens)
        return [(i, j) for i in range(n) for j in range(i + 1, min(n, i + MAX_TOKENS) + 1)]

    def value(self, first: int, end: int) -> tuple[int, int]:
        """Where the value of a segment starts and ends in ``text``, without a name before it and marks around it."""
        low, high = self.tokens[first][0], self.tokens[end - 1][1]
        low += self.text[low:high].rfind("=") + 1
        part = self.text[low:high]
        return low + len(part) - len(part.lstrip("\"'<[{,;:")), high - len(part) + len(part.rstrip("\"'>]}.,;:"))

    def features(self, first: int, end: int) -> list[float]:
        low, high = self.value(first, end)
        value, lead = self.text[low:high], self.before + self.text[:low]
        digits, letters = sum(c.isdigit() for c in value), sum(c.isalpha() for c in value)
        plain = value.isascii() and value.isalnum()
        number = digits and not letters
        return [
            1.0, end - first - 1, "@" in value and "." in value, number and value.count(".") == 3, number and 13 <= digits <= 19,
            number and 13 <= digits <= 19 and passes_luhn("".join(c for c in value if c.isdigit())), value.startswith("+") and 9 <= digits <= 15,
            digits < 7 and not letters, plain and len(value) >= 16 and min(digits, letters) > 0, plain and len(value) >= 16 and value.upper() == value and letters > 0,
            plain and len(set(value)) >= 9 and min(digits, letters) > 0, bool(_NAMED.search(lead[-_CONTEXT:])), len(value) < 8, end - first > 1 and letters > 0,
        ]


FEATURES = 14


def stretches(text: str) -> list[Stretch]:
    if not _SIGN.search(text):
        return []
    return [Stretch(text[max(0, m.start() - _CONTEXT) : m.start()], m[0], m.start()) for m in _STRETCH.finditer(text)]


class SegmentModel:
    """A semi-Markov conditional random field over the segments of a stretch.  Type 0 is no personal data, one token at a time."""

    def __init__(self, weights: np.ndarray | None = None, steps: np.ndarray | None = None):
        self.weights = np.zeros((len(KINDS) + 1, FEATURES)) if weights is None else weights
        self.steps = np.zeros((len(KINDS) + 1,) * 2) if steps is None else steps

    def _scores(self, stretch: Stretch, names: bool = True) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
        segments = stretch.segments()
        features = np.array([stretch.features(*s) for s in segments], float)
        if not names:
            features[:, 11] = 0
        scores = features @ self.weights.T
        scores[[j - i > 1 for i, j in segments], 0] = -np.inf
        return segments, features, scores

    def best(self, stretch: Stretch) -> list[tuple[int, int, int]]:
        """The best division of a stretch: ``(first token, end, type)``."""
        segments, _, scores = self._scores(stretch)
        n = len(stretch.tokens)
        best, back = np.full((n + 1, len(self.steps)), -np.inf), {}
        best[0, 0] = 0
        for (i, j), own in zip(segments, scores, strict=True):
            total = best[i][:, None] + self.steps + own
            better = total.max(axis=0) > best[j]
            for kind in np.flatnonzero(better):
                best[j, kind], back[j, kind] = total[:, kind].max(), (i, int(total[:, kind].argmax()))
        out, at, kind = [], n, int(best[n].argmax())
        while at:
            before, previous = back[at, kind]
            out.append((before, at, kind))
            at, kind = before, previous
        return out[::-1]

    def learn(self, stretch: Stretch, gold: list[tuple[int, int, int]], rate: float, names: bool) -> None:
        """One step up the likelihood of ``gold``: its features, less those that the model expects."""
        segments, features, scores = self._scores(stretch, names)
        n, kinds = len(stretch.tokens), len(self.steps)
        ahead, behind = np.full((n + 1, kinds), -np.inf), np.full((n + 1, kinds), -np.inf)
        ahead[0, 0], behind[n] = 0, 0
        for (i, j), own in zip(segments, scores, strict=True):
            ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.steps, axis=0) + own)
        for (i, j), own in reversed(list(zip(segments, scores, strict=True))):
            behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.steps + own + behind[j], axis=1))
        total = np.logaddexp.reduce(ahead[n])
        weights, steps, at = np.zeros_like(self.weights), np.zeros_like(self.steps), {s: k for k, s in enumerate(segments)}
        for (i, j), own, feature in zip(segments, scores, features, strict=True):
            likely = np.exp(ahead[i][:, None] + self.steps + own + behind[j] - total)
            steps -= likely
            weights -= likely.sum(axis=0)[:, None] * feature
        previous = 0
        for i, j, kind in gold:
            weights[kind] += features[at[i, j]]
            steps[previous, kind] += 1
            previous = kind
        self.weights += rate * (weights - 0.001 * self.weights)
        self.steps += rate * (steps - 0.001 * self.steps)


def _gold(stretch: Stretch) -> list[tuple[int, int, int]]:
    """The division that the patterns and the words before values suggest."""
    spans = [(low, high, KINDS.index(kind) + 1) for kind, low, high in pattern_spans(stretch.text)]
    out, i, n = [], 0, len(stretch.tokens)
    while i < n:
        start, end = stretch.tokens[i]
        covering = next((s for s in spans if start <= s[0] < end), None)
        j = i + 1
        if covering:
            while j < min(n, i + MAX_TOKENS) and stretch.tokens[j][0] < covering[1]:
                j += 1
            out.append((i, j, covering[2]))
        else:
            feature, value = stretch.features(i, j), stretch.text[slice(*stretch.value(i, j))]
            secret = feature[11] and feature[10] or _KEY_ID.fullmatch(value)
            out.append((i, j, KINDS.index("secret") + 1 if secret else 0))
        i = j
    return out


def train(docs: DataFrame, limit: int = TRAINING_STRETCHES) -> SegmentModel:
    """A model fitted to at most ``limit`` different stretches of the texts of ``docs``, those with the smallest hashes."""

    def cut(batches):
        for batch in batches:
            found = [s for text in batch.column("text").to_pylist() for s in stretches(text or "") if len(s.tokens) <= 4 * MAX_TOKENS]
            yield pa.RecordBatch.from_arrays([pa.array([s.before for s in found], pa.string()), pa.array([s.text for s in found], pa.string())],
                                             ["before", "stretch"])

    rows = docs.select("text").mapInArrow(cut, "before string, stretch string").distinct()
    rows = rows.orderBy(F.xxhash64("before", "stretch"), "before", "stretch").limit(limit).collect()
    examples = [(s, _gold(s)) for s in (Stretch(row["before"], row["stretch"], 0) for row in rows)]
    model = SegmentModel()
    for epoch in range(EPOCHS if examples else 0):
        for number, (stretch, gold) in enumerate(examples):
            # Half of the time the model must do without the word before a value.
            model.learn(stretch, gold, 0.2 / (1 + epoch), names=(number + epoch) % 2 == 0)
    return model


def added_spans(text: str, known: list[tuple[str, int, int]], model: SegmentModel) -> list[tuple[str, int, int]]:
    """What the model finds beside the ``known`` spans."""
    out = []
    for stretch in stretches(text):
        inside = [s for s in known if s[1] < stretch.start + len(stretch.text) and s[2] > stretch.start]
        for first, end, kind in model.best(stretch):
            low, high = (stretch.start + x for x in stretch.value(first, end))
            if kind and low < high and not any(s[1] < high and s[2] > low for s in inside):
                out.append((KINDS[kind - 1], low, high))
    return out


def personal_data(docs: DataFrame, model: SegmentModel) -> DataFrame:
    """``(doc_id, base, spans)`` for each row of ``docs (doc_id, text)``.

    Both are arrays of ``(kind, start, end)`` in characters, ``end`` exclusive, by
    kind, then start.  ``base`` has what the patterns find, ``spans`` also what the
    model adds where no pattern matches.  A missing text is an empty one and has
    none.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("base", T.ArrayType(span)), T.StructField("spans", T.ArrayType(span))])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches):
        for batch in batches:
            base = [pattern_spans(text or "") for text in batch.column("text").to_pylist()]
            every = [sorted(known + added_spans(text or "", known, sent.value), key=lambda s: (KINDS.index(s[0]), s[1]))
                     for text, known in zip(batch.column("text").to_pylist(), base, strict=True)]
            rows = ([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in side] for side in (base, every))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(side, arrow) for side in rows)], ["doc_id", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind each document holds, and where."""
    docs = read_table(spark, folder, "documents")
    found = personal_data(docs, train(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))

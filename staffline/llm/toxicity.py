"""Toxicity scores from two language models, one of toxic and one of ordinary documents.

Both are interpolated Kneser-Ney bigram models.  Their lowest level is shared:
how many different words a word follows anywhere, in either class.  So an
expression that is rare in one class is smoothed alike in both and says little,
and a score rests on expressions that are frequent in one class only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.llm.common import broadcast_if_small, read_table, stored
from staffline.llm.shingle_sets import texts_in
from staffline.llm.shingles import words_of

REJECT_AT = 0.3

# A word has a place of its own in the models if the texts that hold it differ
# between the classes beyond chance: by this much in a log-likelihood ratio test,
# where 15 is about 1 in 10,000.  A word that one text repeats counts once there.
# All other words are alike to both models and share one place.  So the models
# grow with the labelled texts, and no expression is too rare for them.
MIN_EVIDENCE = 15.0

DISCOUNT = 0.75

# Average log ratios are counted in steps of this size to fit the final curve.
STEP = 0.0005


@dataclass
class Ratios:
    """Log-likelihood ratios (toxic to ordinary) of words and pairs, ready for lookup."""

    words: np.ndarray  # sorted word hashes; any other word has the number len(words)
    pairs: np.ndarray  # sorted codes first * (len(words) + 1) + second
    pair_ratios: np.ndarray
    backoffs: np.ndarray  # per first word
    word_ratios: np.ndarray  # per class (0 ordinary, 1 toxic): the probability of each word
    slope: float = 1.0
    shift: float = 0.0

    def number(self, hashes: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, at, len(self.words)) if len(self.words) else np.zeros(len(hashes), np.int64)

    def mean_ratio(self, hashes: np.ndarray) -> float:
        """The log-likelihood ratio of a text per word; 0 for fewer than two words of known kind."""
        if not len(hashes):
            return 0.0
        ids = np.append(len(self.words), self.number(hashes))  # a text starts like after an unknown word
        first, second = ids[:-1], ids[1:]
        ratios = self.backoffs[first] + self.word_ratios[second]
        if len(self.pairs):
            codes = first * (len(self.words) + 1) + second
            at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            ratios = np.where(self.pairs[at] == codes, self.pair_ratios[at], ratios)
        return float(ratios.mean())

    def score(self, mean_ratio: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * mean_ratio + self.shift, -30, 30)))


def _counted(docs: DataFrame, codes_of, schema: str = "toxic int, code long, n long") -> DataFrame:
    """Occurrences of what ``codes_of(word hashes)`` gives, by class, summed within each task first."""

    def count(batches):
        for batch in batches:
            toxic = np.array(batch.column("toxic").to_pylist(), np.int64)
            found = [codes_of(words) for words in words_of(texts_in(batch))]
            for label in (0, 1):
                own = [x for x, y in zip(found, toxic, strict=True) if y == label and len(x)]
                if own:
                    codes = np.sort(np.concatenate(own))
                    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(starts), label, np.int32)), pa.array(codes[starts].view(np.int64)),
                        pa.array(np.diff(np.append(starts, len(codes))).astype(np.int64))], ["toxic", "code", "n"])

    return docs.select("toxic", "text").mapInArrow(count, schema).groupBy("toxic", "code").agg(F.sum("n").alias("n"))


def _by_class(counts: DataFrame) -> DataFrame:
    """``(code, ordinary, toxic)``: how often each code was counted in either class."""
    return counts.groupBy("code").pivot("toxic", [0, 1]).agg(F.first("n")).na.fill(0).toDF("code", "ordinary", "toxic")


def _vocabulary(docs: DataFrame) -> np.ndarray:
    """The sorted hashes of the words that have a place of their own."""
    counts = stored(_by_class(_counted(docs, np.unique)))
    totals = [float(n or 0) for n in counts.agg(F.sum("ordinary"), F.sum("toxic")).first()]
    rated = counts.withColumns({"all_ordinary": F.lit(totals[0]), "all_toxic": F.lit(totals[1])}).withColumn(
        "mean", F.expr("(ordinary + toxic) / (all_ordinary + all_toxic)"))
    evidence = F.expr("2 * (if(toxic > 0, toxic * ln(toxic / (all_toxic * mean)), 0) + if(ordinary > 0, ordinary * ln(ordinary / (all_ordinary * mean)), 0))")
    return np.sort(rated.where(evidence > MIN_EVIDENCE).select("code").toPandas()["code"].to_numpy(np.int64).view(np.uint64))


def train(docs: DataFrame) -> Ratios:
    """Models of the rows of ``docs (text, toxic)``, all of which count."""
    words = _vocabulary(docs)
    size = len(words) + 1
    blank = Ratios(words, np.empty(0, np.int64), np.empty(0), np.zeros(size), np.zeros(size))

    def pair_codes(hashes: np.ndarray) -> np.ndarray:
        ids = np.append(len(words), blank.number(hashes)) if len(hashes) else np.empty(0, np.int64)
        return (ids[:-1] * size + ids[1:]).astype(np.uint64)

    counts = stored(_counted(docs, pair_codes).withColumns({"first": F.expr(f"code div {size}"), "second": F.expr(f"code % {size}")}))
    after = counts.groupBy("toxic", "first").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    single = counts.groupBy("toxic", "second").agg(F.sum("n").alias("n")).toPandas()
    follows = counts.groupBy("second").agg(F.countDistinct("first").alias("kinds")).toPandas()
    total = single.groupby("toxic")["n"].sum()
    if set(total.index) != {0, 1}:
        return blank  # nothing to compare
    pairs = _by_class(counts).toPandas().sort_values("code")

    shared = np.full(size, 1.0)
    shared[follows["second"]] += follows["kinds"]
    shared /= shared.sum()
    codes = pairs["code"].to_numpy(np.int64)
    logs, unigram, backoff = [], [], []
    for label in (0, 1):
        own = single[single["toxic"] == label]
        word = np.zeros(size)
        word[own["second"]] = own["n"]
        probability = (np.maximum(word - DISCOUNT, 0) + DISCOUNT * np.count_nonzero(word) * shared) / word.sum()
        own = after[after["toxic"] == label]
        seen, kinds = np.zeros(size), np.zeros(size)
        seen[own["first"]], kinds[own["first"]] = own["n"], own["kinds"]
        weight = np.where(seen > 0, DISCOUNT * kinds / np.maximum(seen, 1), 1.0)
        n = pairs[("ordinary", "toxic")[label]].to_numpy(float)
        first, second = codes // size, codes % size
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / np.maximum(seen[first], 1) + weight[first] * probability[second]))
        unigram.append(np.log(probability))
        backoff.append(np.log(weight))
    return Ratios(words, codes, logs[1] - logs[0], backoff[1] - backoff[0], unigram[1] - unigram[0])


def _mean_ratios(docs: DataFrame, model: Ratios) -> DataFrame:
    """``docs`` with ``mean_ratio`` in place of ``text``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != "text"]

    def score(batches):
        for batch in batches:
            ratios = [sent.value.mean_ratio(words) for words in words_of(texts_in(batch))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(ratios, pa.float64())], [*others, "mean_ratio"])

    return docs.mapInArrow(score, T.StructType([*(docs.schema[c] for c in others), T.StructField("mean_ratio", T.DoubleType())]))


def calibrate(model: Ratios, docs: DataFrame) -> Ratios:
    """Fit the curve from ratios to probabilities on rows of ``docs (text, toxic)`` that ``model`` hasn't seen."""
    steps = _mean_ratios(docs, model).groupBy(F.round(F.col("mean_ratio") / STEP).alias("at")).agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas()
    x, n, y = (steps[c].to_numpy(float) for c in ("at", "n", "toxic"))
    if not 0 < y.sum() < n.sum():
        return model
    x = x * STEP
    scale = max(float(np.sqrt(np.average((x - np.average(x, weights=n)) ** 2, weights=n))), STEP)
    design, weights = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - n * p) - 0.01 * weights
        curve = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return Ratios(model.words, model.pairs, model.pair_ratios, model.backoffs, model.word_ratios, weights[0] / scale, weights[1])


def _fold(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 4


def fit(docs: DataFrame, labels: DataFrame) -> Ratios:
    """A scorer learnt from ``labels (doc_id, toxic)``, without the documents held out for tests.

    Of the four parts into which documents fall by the checksum of their id, two
    train the models, one sets the curve, and part 2 is held out.  A document
    labelled more than once is toxic if any label says so.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(_fold(F.col("doc_id")) != 2)
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    rows = docs.select("doc_id", "text").where(_fold(F.col("doc_id")) != 2).join(broadcast_if_small(known), "doc_id")
    part = _fold(F.col("doc_id"))
    return calibrate(train(rows.where(part != 3).select("text", "toxic")), rows.where(part == 3).select("text", "toxic"))


def toxicity_scores(docs: DataFrame, model: Ratios) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs``, from its whole text.

    A text without words scores what an average log ratio of 0 does.  Repeated
    rows score alike; a row without an id counts as not held out.
    """
    scored = _mean_ratios(docs.select("doc_id", "text"), model)
    power = F.lit(-float(model.slope)) * F.col("mean_ratio") - F.lit(float(model.shift))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), power))))
    scored = scored.select("doc_id", F.coalesce(_fold(F.col("doc_id")) == 2, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_AT).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, folder, "documents")
    return toxicity_scores(docs, fit(docs, read_table(spark, folder, "labels")))


def drop_toxic(docs: DataFrame, model: Ratios) -> DataFrame:
    """``docs`` without the rows that score ``REJECT_AT`` or more."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            ratios = np.array([sent.value.mean_ratio(words) for words in words_of(texts_in(batch))])
            yield batch.filter(pa.array(sent.value.score(ratios) < REJECT_AT))

    return docs.mapInArrow(keep, docs.schema)

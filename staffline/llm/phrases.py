"""Collocations: phrases whose words occur together far more often than apart, per language.

A sketch of counts rules out most phrases: what falls into a bucket with too few occurrences, or contains such a
phrase, can't be frequent.  The remaining candidates go into double-array tries, which are sent to all tasks; each
task moves every word of its texts through the trie at once, character by character, and counts the phrases met.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.common import partitions, read_table, stored
from staffline.llm.shingles import mix

# A-Z count as a-z, the marks that end a piece become line breaks, and tabs become spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")

# Texts are read in stretches of about this many bytes, cut between pieces.
_STRETCH = 1 << 20
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)

# The sketch has about one bucket for eight bytes of text, and never more than 2**31 (256 MB as bits).
_MOST_BITS = 31
_BLOCK_BITS = 16
_SKETCHED = 1 << 23

# Candidates are sent a million at a time, and counts in parts of so many phrases.
_LISTED, _COUNTS = 1 << 20, 1 << 14

# Phrases per trie; further ones go into further tries, each with a pass over the texts.
TRIE_PHRASES = 2_000_000


def _stretches(batches) -> Iterator[tuple[str, np.ndarray]]:
    """``(lang, characters)``: plain texts of one language, with one space between words and breaks between pieces."""
    waiting, sizes = {}, {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            raw, start = text.encode().translate(_PLAIN), 0
            while start < len(raw):
                end = raw.find(b"\n", start + _STRETCH)
                end = len(raw) if end < 0 else end
                waiting.setdefault(lang, []).append(raw[start:end])
                sizes[lang] = sizes.get(lang, 0) + end - start
                start = end
                if sizes[lang] >= _STRETCH:
                    yield lang, _single_spaced(waiting.pop(lang))
                    sizes[lang] = 0
    for lang, parts in waiting.items():
        yield lang, _single_spaced(parts)


def _single_spaced(parts: list[bytes]) -> np.ndarray:
    chars = np.frombuffer(b"\n" + b"\n".join(parts) + b"\n", np.uint8)
    space = chars == 32
    chars = chars[~(space & np.append(False, space[:-1] | (chars[:-1] == 10)))]
    return chars[~((chars == 32) & np.append(chars[1:] == 10, False))]


def _words(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word starts and ends, and whether the next word belongs to the same piece."""
    edges = np.flatnonzero(np.diff((chars == 32) | (chars == 10)))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    return starts, ends, chars[ends] == 32


def _phrase_hashes(chars: np.ndarray, longest: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For phrases of 1, 2, ... words: the number of the first word of each, where the phrase ends, and its hash."""
    starts, ends, joined = _words(chars)
    up = np.full(len(chars), _BASE, np.uint64)
    up[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(chars * np.cumprod(up, dtype=np.uint64), dtype=np.uint64))
    down = np.full(len(chars), _INVERSE, np.uint64)
    down[0] = 1
    down = np.cumprod(down, dtype=np.uint64)
    first = np.arange(len(starts))
    for words in range(1, longest + 1):
        if words > 1:
            first = first[joined[first + words - 2]]
        end = ends[first + words - 1]
        yield first, end, mix((sums[end] - sums[starts[first]]) * down[starts[first]] + np.uint64(seed))


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big")


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with all their first bytes first, then all second ones and so on: mostly zeros if they are small."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(planes: bytes, kind) -> np.ndarray:
    """The numbers that :func:`_planes` wrote."""
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.uint32)


def _possible(lang: str, chars: np.ndarray, longest: int, bits: int, sketches: list) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """As :func:`_phrase_hashes`, without phrases that contain, or are, one that a sketch rules out.

    The first sketch counts words and pairs, each further one the phrases with one more word.
    """
    inner = None
    for words, (first, ends, hashes) in enumerate(_phrase_hashes(chars, longest, _seed(lang)), 1):
        if inner is not None:
            fits = inner[first] & inner[first + 1]
            first, ends, hashes = first[fits], ends[fits], hashes[fits]
        if max(words - 2, 0) < len(sketches):
            bucket = _bucket(hashes, bits)
            fits = (sketches[max(words - 2, 0)].value[bucket >> 3] >> (7 - (bucket & 7)).astype(np.uint8)) & 1 > 0
            first, ends, hashes = first[fits], ends[fits], hashes[fits]
            inner = np.zeros(len(chars), bool)
            inner[first] = True
        yield first, ends, hashes


def _sketch(words: tuple[int, ...], bits: int, least: int, sketches: list):
    """Occurrences per bucket of the hashes of possible phrases of so many words, in blocks of buckets."""
    def flush(waiting):
        buckets, counts = np.unique(np.concatenate(waiting), return_counts=True)
        blocks, at = np.unique(buckets >> _BLOCK_BITS, return_index=True)
        # Gaps between places are small numbers, which compress well.
        gaps = np.diff(buckets, prepend=buckets[:1])
        gaps[at] = buckets[at] & ((1 << _BLOCK_BITS) - 1)
        columns = ((gaps, np.uint16), (np.minimum(counts, least), np.min_scalar_type(least)))
        return pa.RecordBatch.from_arrays(
            [pa.array(blocks.astype(np.int64)), *(pa.array([_planes(x.astype(kind)) for x in np.split(a, at[1:])], pa.binary()) for a, kind in columns)],
            ["block", "places", "counts"])

    def sketch(batches):
        waiting, size = [], 0
        for lang, chars in _stretches(batches):
            for length, (_, _, hashes) in enumerate(_possible(lang, chars, max(words), bits, sketches), 1):
                if length in words and len(hashes):
                    waiting.append(_bucket(hashes, bits))
                    size += len(hashes)
            if size >= _SKETCHED:
                yield flush(waiting)
                waiting, size = [], 0
        if size:
            yield flush(waiting)
    return sketch


def _frequent_bits(least: int):
    def total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BLOCK_BITS, np.int64)
        for batch in batches:
            for places, here in zip(batch.column("places").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                counts[np.cumsum(_numbers(places, np.uint16))] += _numbers(here, np.min_scalar_type(least))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(counts >= least).tobytes()])], ["block", "bits"])
    return total


def _candidates(longest: int, bits: int, sketches: list, lists: int):
    """The phrases that no sketch rules out."""
    def find(batches):
        seen, waiting, size = np.zeros(0, np.uint64), {}, 0
        for lang, chars in _stretches(batches):
            starts, text, phrases = _words(chars)[0], chars.tobytes(), []
            for first, ends, hashes in _possible(lang, chars, longest, bits, sketches):
                found, at = np.unique(hashes, return_index=True)
                new = ~np.isin(found, seen, assume_unique=True)
                seen, at = np.append(seen, found[new]), at[new]
                phrases += [text[s:e].decode() for s, e in zip(starts[first[at]].tolist(), ends[at].tolist(), strict=True)]
            if len(seen) > _SKETCHED:
                seen = seen[:0]
            waiting.setdefault(lang, []).extend(phrases)
            size += len(phrases)
            if size >= _LISTED:
                yield _lists(waiting, lists)
                waiting, size = {}, 0
        yield _lists(waiting, lists)
    return find


def _lists(phrases: dict[str, list[str]], lists: int) -> pa.RecordBatch:
    """Phrases as sorted compressed lists, dealt by a hash: many tasks meet the same ones, and lists are quick to send."""
    dealt = {}
    for lang, some in phrases.items():
        for phrase in some:
            dealt.setdefault((lang, zlib.crc32(phrase.encode()) % lists), []).append(phrase)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang for lang, _ in dealt], pa.string()), pa.array([number for _, number in dealt], pa.int64()),
         pa.array([zlib.compress("\n".join(sorted(some)).encode(), 1) for some in dealt.values()], pa.binary())], ["lang", "list", "phrases"])


def _merged(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different phrases of one number's lists."""
    found = set()
    for batch in batches:
        for phrases in batch.column("phrases").to_pylist():
            found.update(zlib.decompress(phrases).split(b"\n"))
    found.discard(b"")
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()] * len(found), pa.string()), pa.array([p.decode() for p in found], pa.string())], ["lang", "phrase"])


class DoubleArrayTrie:
    """Byte strings as a double array: state ``s`` goes on with ``c`` to ``t = base[s] + c`` if ``owner[t] == s``."""

    def __init__(self, strings: pa.Array):
        """``strings`` must be sorted and differ."""
        self.strings = strings
        strings = strings.cast(pa.large_binary())
        offsets = np.frombuffer(strings.buffers()[1], np.int64, len(strings) + 1, strings.offset * 8)
        text, lengths, offsets = np.frombuffer(strings.buffers()[2] or b"", np.uint8), np.diff(offsets), offsets[:-1]
        # Frequent characters get neighbouring codes, so that siblings lie close together.
        used = np.bincount(text, minlength=256)
        self.codes = np.zeros(256, np.int64)
        self.codes[np.argsort(-used, kind="stable")] = np.arange(1, 257)
        node, alive, nodes = np.zeros(len(strings), np.int64), np.arange(len(strings)), 1
        parents, codes = [], []
        for depth in range(int(lengths.max(initial=0))):
            alive = alive[lengths[alive] > depth]
            char, above = text[offsets[alive] + depth], node[alive]
            new = np.append(True, (above[1:] != above[:-1]) | (char[1:] != char[:-1]))
            node[alive] = nodes - 1 + np.cumsum(new)
            nodes += int(new.sum())
            parents.append(above[new])
            codes.append(self.codes[char[new]])
        parents, codes = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (parents, codes))
        places = self._place(parents, codes, nodes)
        self.ends = places[node]
        self.base, self.owner = np.zeros(places.max() + 258, np.int32), np.full(places.max() + 258, -1, np.int32)
        self.base[places[parents]] = places[1:] - codes
        self.owner[places[1:]] = places[parents]
        self.string = np.full(len(self.base), -1, np.int32)
        self.string[self.ends] = np.arange(len(strings))

    @staticmethod
    def _place(parents: np.ndarray, codes: np.ndarray, nodes: int) -> np.ndarray:
        """A place for each node: siblings keep the distances of their codes, only children fill the gaps."""
        children, low, high = np.bincount(parents, minlength=nodes), np.full(nodes, 999), np.zeros(nodes, np.int64)
        np.minimum.at(low, parents, codes)
        np.maximum.at(high, parents, codes)
        spans = np.where(children > 1, high - low + 1, 0)
        starts = 257 + np.cumsum(spans) - spans
        places = np.zeros(nodes, np.int64)
        several = children[parents] > 1
        places[1:][several] = (starts - low)[parents[several]] + codes[several]
        free = np.ones(int(spans.sum()), bool)
        free[places[1:][several] - 257] = False
        gaps, single = np.flatnonzero(free) + 257, int((~several).sum())
        places[1:][~several] = np.append(gaps, 257 + len(free) + np.arange(max(0, single - len(gaps))))[:single]
        return places

    def walk(self, text: bytes) -> int:
        """The state after ``text`` from the start, -1 if no string begins so."""
        state = 0
        for code in self.codes[np.frombuffer(text, np.uint8)]:
            after = int(self.base[state] + code)
            if self.owner[after] != state:
                return -1
            state = after
        return state

    def count(self, chars: np.ndarray, starts: np.ndarray, state: int, counts: np.ndarray) -> None:
        """Add up in ``counts`` which strings, begun in ``state``, lie at ``starts`` and end at a space or line break."""
        codes = self.codes[chars]
        ends = (chars == 32) | (chars == 10)
        at, states = starts, np.full(len(starts), state, np.int32)
        while len(at):
            met = self.string[states[ends[at]]]
            if len(met):
                counts += np.bincount(met[met >= 0], minlength=len(counts)) if len(met) > len(counts) // 8 else 0
                if len(met) <= len(counts) // 8:
                    np.add.at(counts, met[met >= 0], 1)
            after = self.base[states] + codes[at]
            going = (self.owner[after] == states) & (chars[at] != 10)
            at, states = at[going] + 1, after[going].astype(np.int32)


def _counter(trie):
    def count(batches):
        index = trie.value
        counts = np.zeros(len(index.ends), np.int64)
        for lang, chars in _stretches(batches):
            state = index.walk(lang.encode() + b"\n")
            if state >= 0:
                index.count(chars, _words(chars)[0], state, counts)
        parts = np.split(counts, range(_COUNTS, len(counts), _COUNTS))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([_planes(x) for x in parts], pa.binary())], ["part", "counts"])
    return count


def _summed(trie, least: int):
    """``(lang, phrase, n)`` of the frequent ones among one part of the trie's phrases."""
    def total(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = 0
        for batch in batches:
            for planes in batch.column("counts").to_pylist():
                counts = counts + _numbers(planes, np.int64)
        frequent = np.flatnonzero(counts >= least)
        pairs = [s.rsplit("\n", 1) for s in trie.value.strings.take(pa.array(frequent + key[0].as_py() * _COUNTS)).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)), pa.array(counts[frequent])], ["lang", "phrase", "n"])
    return total


def _frequent_buckets(texts: DataFrame, words: tuple[int, ...], bits: int, least: int, sketches: list) -> np.ndarray:
    """One bit per bucket: whether at least ``least`` phrases fall into it.  At most 256 MB."""
    blocks = texts.mapInArrow(_sketch(words, bits, least, sketches), "block long, places binary, counts binary")
    out = np.zeros((1 << bits - _BLOCK_BITS, (1 << _BLOCK_BITS) // 8), np.uint8)
    for block, here in zip(*(c.to_pylist() for c in blocks.groupBy("block").applyInArrow(_frequent_bits(least), "block long, bits binary").toArrow().columns),
                           strict=True):
        out[block] = np.frombuffer(here, np.uint8)
    return out.reshape(-1)


def phrase_counts(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """``(lang, phrase, n)``: every phrase of up to ``longest`` words that occurs ``least`` times or more.

    ``texts`` has the columns ``lang`` and ``text``, without missing values.
    """
    context = texts.sparkSession.sparkContext
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(_MOST_BITS, max(_BLOCK_BITS, (size // 8).bit_length()))
    sketches = []
    for words in [(1, 2), *((n,) for n in range(3, longest + 1))]:
        sketches.append(context.broadcast(_frequent_buckets(texts, words, bits, least, sketches)))
    lists = texts.mapInArrow(_candidates(longest, bits, sketches, 4 * partitions(texts.sparkSession)), "lang string, list long, phrases binary")
    found = stored(lists.groupBy("lang", "list").applyInArrow(_merged, "lang string, phrase string"))
    tries, counted = found.count() // TRIE_PHRASES + 1, None
    for number in range(tries):
        part = found.where(F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries)) == number)
        strings = part.select(F.concat("lang", F.lit("\n"), "phrase").alias("string")).toArrow().column(0).combine_chunks()
        trie = context.broadcast(DoubleArrayTrie(strings.take(pc.sort_indices(strings.cast(pa.binary())))))
        counts = texts.mapInArrow(_counter(trie), "part long, counts binary").groupBy("part").applyInArrow(
            _summed(trie, least), "lang string, phrase string, n long")
        counted = counts if counted is None else counted.union(counts)
    return stored(counted)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, best: int = 2000, cover: int = 50) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words per language, by how much more often they occur than their parts.

    Words are compared with A-Z in lower case; punctuation and line ends separate pieces, and phrases lie within one.
    Of a phrase with ``a`` occurrences whose parts, at some cut, have ``l`` and ``r``, the score is a million times
    ``a * a / (l * r)``, rounded down, at the cut where that is lowest (the first of several).  A phrase is left out if a
    longer one holds at least ``cover`` per cent of its occurrences.  Ties in the score go to the more frequent phrase, then to
    the first in byte order.  ``n`` is the number of words in the language.  Texts without a language belong to ``und``;
    a missing text is empty; repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = phrase_counts(texts, longest, least)
    totals = texts.mapInArrow(_word_totals, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counts.withColumn("words", F.split("phrase", " ")).where(F.size("words") > 1).withColumnRenamed("n", "a")

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("first"), joined(F.col("cut") + 1, F.size("words")).alias("rest"))
    parts = counts.select("lang", "phrase", "n")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("CAST(1000000 * CAST(a AS DECIMAL(16, 0)) * CAST(a AS DECIMAL(16, 0)) AS DECIMAL(38, 0)) "
                   "div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    # Whatever holds a phrase also holds it with one more word, and is no more frequent than that.
    longer = phrases.where(F.size("words") > 2).select(
        "lang", F.explode(F.array(joined(F.lit(1), F.size("words") - 1), joined(F.lit(2), F.size("words")))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"within IS NULL OR 100 * within < {cover} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", F.col("lowest.score").cast("long").alias("score"))


def _word_totals(batches):
    totals = {}
    for lang, chars in _stretches(batches):
        totals[lang] = totals.get(lang, 0) + len(_words(chars)[0])
    yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["lang", "n"])


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))

"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become placeholders.
Windows of template words find the places where a document follows a question.
There the two are laid side by side, and the stretch in which they agree is
marked.  Stretches a few words apart belong together, as words may have been put in
or left out between them.  A document is contaminated if it has most template words
of a question, or many of its words in one such place, and what stands for a
placeholder is replaced consistently: the same value in the question is always the
same value in the document, and the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.common import WORD, broadcast_if_small, read_table, stored

WINDOW_WORDS = 8

# Document windows start at every fourth word, question windows at every word.
# So any 11 words in a row that follow a question are found.  If a question has
# too few windows to be met wherever it stands, document windows start at every word.
STRIDE = 4

# Of 8 words, this many must be plain words; a row of numbers is no template.
MIN_PLAIN_WORDS = 4

MIN_AGREEMENT = 0.6

# So many unchanged words in one place are a leak, however long the question is.
MIN_WORDS = 13

# Stretches belong together if at most so many words were put in or left out between them.
MAX_SHIFT = 8

# The stretch where agreeing words outnumber others by the most, each of which counts twice: from place ``first`` to before ``past``.
_STRETCH = """aggregate(transform(pairs, p -> p.agrees),
    named_struct('at', 0, 'score', 0, 'start', 0, 'best', 0, 'first', 0, 'past', 0),
    (s, agrees) -> named_struct(
        'at', s.at + 1,
        'score', greatest(s.score, 0) + if(agrees, 1, -2),
        'start', if(s.score > 0, s.start, s.at),
        'best', greatest(s.best, greatest(s.score, 0) + if(agrees, 1, -2)),
        'first', if(greatest(s.score, 0) + if(agrees, 1, -2) > s.best, if(s.score > 0, s.start, s.at), s.first),
        'past', if(greatest(s.score, 0) + if(agrees, 1, -2) > s.best, s.at + 1, s.past)))"""

# Units of measure and money, as they follow or join a number.
UNITS = [
    "%", "$", "€", "£", "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "miles", "mile", "g", "kg", "mg", "grams",
    "pounds", "ounces", "ml", "l", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
    "dollars", "cents", "euros", "percent", "degrees", "meters", "metres", "kilometers", "kilometres", "mph", "kmh",
]


def _words(text: Column) -> Column:
    """The words of a text without the punctuation around them."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.btrim(w, F.lit(".,;:!?()[]\"'")))


def _template(word: Column) -> Column:
    """A word of a template: a placeholder for a number, name or unit, else the word in lower case."""
    first = F.substring(word, 1, 1)
    return (F.when(first.between("0", "9") | first.isin("$", "€", "£", "-", "+") & word.rlike("[0-9]"), F.lit("<number>"))
            .when(F.lower(first) != first, F.lit("<name>"))
            .when(word.isin(UNITS), F.lit("<unit>")).otherwise(word))


def _windows(texts: DataFrame, key: str, stride: int, length: int = WINDOW_WORDS) -> DataFrame:
    """``(key, at, window)``: the hash of each template window with enough plain words, and its first word's place."""
    templates = texts.select(key, F.transform("words", _template).alias("template"))
    last = F.size("template") - length
    at = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(stride)))
    part = lambda i: F.slice("template", i + 1, length)
    windows = templates.select(key, F.explode(F.transform(at, lambda i: F.struct(i.alias("at"), part(i).alias("words")))).alias("w"))
    plain = F.size(F.filter("w.words", lambda w: ~w.startswith("<")))
    return windows.where(plain >= MIN_PLAIN_WORDS).select(key, "w.at", F.xxhash64("w.words").alias("window"))


def _copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, hash, item_id, agreement, replaced)`` of each place where a text, known by its hash, too, contains a question."""
    items = benchmark.select("item_id", "text").distinct().select("item_id", _words(F.col("text")).alias("words"))
    # Rows may share an id, so a text is known by its hash, too.
    key = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    texts = docs.select(key.alias("key"), _words(F.col("text")).alias("words"))
    known = _windows(items, "item_id", 1).withColumnRenamed("at", "item_at").distinct()
    rare = known.groupBy("item_id").agg(F.count_distinct(F.col("item_at") % STRIDE).alias("starts")).where(F.col("starts") < STRIDE)
    places = _windows(texts, "key", STRIDE if rare.isEmpty() else 1).join(broadcast_if_small(known), "window")
    # A question shorter than a window is a window of its own.
    lengths = items.select(F.size("words").alias("n")).where(F.col("n").between(MIN_PLAIN_WORDS, WINDOW_WORDS - 1)).distinct()
    for (n,) in lengths.collect():
        short = _windows(items.where(F.size("words") == n), "item_id", 1, n).withColumnRenamed("at", "item_at").distinct()
        places = places.union(_windows(texts, "key", 1, n).join(broadcast_if_small(short), "window"))
    places = stored(places.select("key.*", "item_id", (F.col("at") - F.col("item_at")).alias("offset")).distinct())
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).alias("d").join(
        broadcast_if_small(places).alias("p"), (F.col("d.hash") == F.col("p.hash")) & F.col("d.doc_id").eqNullSafe(F.col("p.doc_id"))).select(
        "d.doc_id", "d.hash", "item_id", "offset", _words(F.col("text")).alias("own")).dropDuplicates(["doc_id", "hash", "item_id", "offset"])
    beside = found.join(broadcast_if_small(items), "item_id")
    start, skipped = F.greatest("offset", F.lit(0)), F.greatest(-F.col("offset"), F.lit(0))
    beside = beside.select("doc_id", "hash", "item_id", "offset", F.size("words").alias("length"), skipped.alias("skipped"), F.arrays_zip(
        F.slice("own", start + 1, F.size("words") - skipped).alias("own"),
        F.slice("words", skipped + 1, F.size("words")).alias("item")).alias("pairs"))
    beside = beside.withColumn("pairs", F.transform("pairs", lambda p, i: F.struct(
        p["own"].alias("own"), p["item"].alias("item"), (i + F.col("skipped")).alias("place"),
        F.coalesce(_template(p["own"]) == _template(p["item"]), F.lit(False)).alias("agrees"))))
    agreeing = lambda pairs: F.filter(pairs, lambda p: p["agrees"])
    marked = beside.withColumn("stretch", F.expr(_STRETCH)).select(
        "doc_id", "hash", "item_id", "offset", "length", agreeing("pairs").alias("whole"),
        agreeing(F.slice("pairs", F.col("stretch.first") + 1, F.col("stretch.past") - F.col("stretch.first"))).alias("part"))

    # Neighbouring offsets that are close make one chain.
    in_order = Window.partitionBy("doc_id", "hash", "item_id").orderBy("offset")
    apart = F.coalesce(F.col("offset") - F.lag("offset").over(in_order) > MAX_SHIFT, F.lit(True)).cast("int")
    chains = marked.withColumn("apart", apart).withColumn("chain", F.sum("apart").over(in_order)).groupBy("doc_id", "hash", "item_id", "chain", "length").agg(
        F.collect_list("whole").alias("wholes"), F.collect_list("part").alias("parts"))
    # Where the parts of a chain contradict each other, each may still hold on its own.
    options = F.concat(F.transform("wholes", lambda w: F.struct(w.alias("agree"), F.lit(False).alias("close"))),
                       F.transform(F.concat("parts", F.array(F.flatten("parts"))), lambda w: F.struct(w.alias("agree"), F.lit(True).alias("close"))))
    tried = chains.select("doc_id", "hash", "item_id", "length", F.explode(options).alias("o")).select("doc_id", "hash", "item_id", "length", "o.*")
    slots = F.array_distinct(F.transform(F.filter("agree", lambda p: _template(p["own"]).startswith("<")), lambda p: F.struct(p["own"].alias("own"), p["item"].alias("item"))))
    kinds = lambda side: F.size(F.array_distinct(F.transform("slots", lambda p: p[side])))
    places_of = lambda pairs: F.size(F.array_distinct(F.transform(pairs, lambda p: p["place"])))
    rated = tried.withColumn("slots", slots).select(
        "doc_id", "hash", "item_id", (places_of("agree") / F.col("length")).alias("agreement"),
        (F.col("close") & (places_of(F.filter("agree", lambda p: p["own"] == p["item"])) >= MIN_WORDS)).alias("long"),
        F.size(F.filter("slots", lambda p: p["own"] != p["item"])).alias("replaced"),
        ((kinds("own") == F.size("slots")) & (kinds("item") == F.size("slots"))).alias("consistent"))
    return rated.where(F.col("consistent") & (F.col("long") | (F.col("agreement") >= MIN_AGREEMENT)))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, agreement, replaced)``: which questions ``docs (doc_id, text)`` contain.

    ``agreement`` is the share of a question's template words found in place.  It is
    at least ``MIN_AGREEMENT`` unless ``MIN_WORDS`` words are unchanged; ``replaced`` is the number of placeholders with
    another value than in ``benchmark (item_id, text)``, 0 for a literal copy.
    Each pair comes once, with its best place.  Questions with fewer than 4 plain words
    in a row of 8 and empty or missing texts match nothing; one of fewer than 8 words must be there as a whole.  Rows that share a ``doc_id`` count
    as one document, and so do rows without one.
    """
    best = _copies(docs, benchmark).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("agreement", (-F.col("replaced")).alias("kept"))).alias("best"))
    return best.select("doc_id", "item_id", "best.agreement", (-F.col("best.kept")).alias("replaced"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a question; of the rows without an id, only those that contain one go."""
    unnamed = lambda text_hash: F.when(F.col("doc_id").isNull(), text_hash).alias(mark)
    mark = "_".join(["unnamed", *docs.columns])  # no column has this name
    leaks = broadcast_if_small(stored(_copies(docs, benchmark).select("doc_id", unnamed(F.col("hash"))).distinct())).alias("l")
    rows = docs.withColumn(mark, unnamed(F.xxhash64("text"))).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & F.col(f"d.`{mark}`").eqNullSafe(F.col(f"l.`{mark}`"))
    return rows.join(leaks, same, "left_anti").select(*docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark questions that documents contain."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

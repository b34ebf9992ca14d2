"""Find benchmark passages in training text by spaced-seed hashing.

A seed is a fixed mask over a run of words.  Words at its open positions may
differ, so a passage is still hit after some words were replaced.  Hits give
the alignment of a document with a benchmark item; the aligned words are then
joined by their places and compared one by one, so no text is ever copied for
an alignment.  Items shorter than a seed are found by the hash of all their
words and signs.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Masks over 8 words: 1 must agree, 0 is ignored.
SEEDS = ("11011011", "11110011")
#: Most seed hashes, and most alignments, that are broadcast; more are joined by a shuffle.
BROADCAST_HASHES = 1_000_000
#: A passage counts from this many agreeing words on, each differing word taking two off; all words of a shorter item.
LEAST_WORDS = 12
#: Words and signs that a shorter item needs to be told from an ordinary phrase.
LEAST_TOKENS = 4
#: A word, or one other sign.
TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[^\x00-\x20\x7F]"


def _words(text: str):
    """The text's runs of letters and digits, lower-cased."""
    # A text that begins or ends with another sign is split into an empty string there.
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _tokens(text: str, inner: bool = False):
    """The text's words and signs, lower-cased; ``inner``: without the spaces and punctuation around it."""
    text = F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))
    edges = r"""\A[\s.,;:!?"'()]++|[\s.,;:!?"'()]++\z"""
    return F.regexp_extract_all(F.regexp_replace(text, edges, "") if inner else text, F.lit(TOKEN), F.lit(0))


def _pairs(words: str):
    """Hashes of all adjacent words: the open positions of the masks come in pairs."""
    return F.when(F.size(words) >= len(SEEDS[0]), F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda p: F.xxhash64(F.get(F.col(words), p), F.get(F.col(words), p + 1))))


def _seeds(pairs: str):
    """One (at, hash) per mask and position of an array of pair hashes."""
    last = F.size(pairs) - len(SEEDS[0]) + 1

    def at(mask: str, number: int):
        starts = [k for k in range(len(mask)) if mask[:k].count("1") % 2 == 0 and mask[k] == "1"]
        return lambda p: F.struct(p.alias("at"), F.xxhash64(F.lit(number), *[F.get(F.col(pairs), p + k) for k in starts]).alias("hash"))

    return F.when(last >= 0, F.flatten(F.array(*[F.transform(F.sequence(F.lit(0), last), at(mask, k)) for k, mask in enumerate(SEEDS)])))


def _runs(words: str, lengths: list[int]):
    """Hashes of all runs of so many words or signs, each once."""
    run = lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda p: F.xxhash64(F.slice(F.col(words), p, F.lit(n))))
    return F.array_distinct(F.flatten(F.array(*[F.when(F.size(words) >= n, run(n)).otherwise(F.array().cast("array<bigint>")) for n in lengths])))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Return one row per document and benchmark item found in it: the ids, and
    ``words`` (the score of the longest agreeing stretch).

    Words are runs of letters and digits, lower-cased.  A stretch scores one for
    every agreeing word and minus two for every differing one.  An item is found
    if its best stretch scores ``LEAST_WORDS``, or all its words if it has fewer.
    Items shorter than a seed must also agree in their signs, as in "17 + 25",
    but for punctuation around them.  With fewer than ``LEAST_TOKENS`` words and
    signs, that counts too; with too few even so, an item could be any phrase and is
    found only as a whole text.  Null and empty texts hold nothing, and items
    without words are in none; repeated rows and documents of one id give one row.
    """
    every = cut_lineage(benchmark.select(F.col(item_col).alias("item"), _words(item_text_col).alias("item_words")).distinct())
    items = every.where(F.size("item_words") >= len(SEEDS[0])).withColumn("pairs", _pairs("item_words"))
    wanted = cut_lineage(items.select("item", F.explode(_seeds("pairs")).alias("s")).select("item", "s.hash", F.col("s.at").alias("item_at")).distinct())
    # Ids may be null or repeated, so a text is known by the hash of both.
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("row"), _words(text_col).alias("words"))
    found = texts.select("row", _pairs("words").alias("pairs")).select("row", F.explode(_seeds("pairs")).alias("s")).select("row", "s.hash", "s.at")
    few = wanted.count() <= BROADCAST_HASHES
    hits = found.join(F.broadcast(wanted) if few else wanted, "hash")
    shifts = cut_lineage(hits.select("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    leaks = _verified(docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text")), shifts, items)
    leaks = leaks.unionByName(_short_leaks(docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")), benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))))
    return leaks.groupBy("doc", "item").agg(F.max("words").alias("words")).withColumnsRenamed({"doc": id_col, "item": item_col})


def _verified(texts: DataFrame, shifts: DataFrame, items: DataFrame) -> DataFrame:
    """Compare the words along each alignment, joined by their places."""
    hit = shifts.select("row").distinct()
    hit = F.broadcast(hit) if shifts.count() <= BROADCAST_HASHES else hit
    texts = texts.join(hit, "row", "left_semi")
    own = texts.dropDuplicates(["row"]).select("row", F.posexplode(_words("text")).alias("place", "own"))
    words = items.select("item", F.posexplode("item_words").alias("k", "word"))
    aligned = shifts.join(words, "item").withColumn("place", (F.col("k") + F.col("shift")).cast("int"))
    agree = F.when(F.col("own") == F.col("word"), 1).otherwise(-2)
    lines = aligned.join(own, ["row", "place"], "left").groupBy("row", "item", "shift").agg(F.array_sort(F.collect_list(F.struct("k", agree.alias("x")))).alias("line"))
    step = lambda now, best: F.struct(now.alias("now"), F.greatest(best, now).alias("best"))
    score = F.aggregate("line", F.struct(F.lit(0).alias("now"), F.lit(0).alias("best")), lambda s, x: step(F.greatest(s["now"] + x["x"], F.lit(0)), s["best"]), lambda s: s["best"])
    best = lines.select("row", "item", score.alias("words"), F.least(F.size("line"), F.lit(LEAST_WORDS)).alias("least"))
    best = best.where("words >= least").groupBy("row", "item").agg(F.max("words").alias("words"))
    return texts.select("row", "doc").join(best, "row").select("doc", "item", "words")


def _short_leaks(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find items with fewer words than a seed."""
    short = benchmark.select("item", F.size(_words("text")).alias("words"), _tokens("text", inner=True).alias("inner"), _tokens("text").alias("all"))
    short = short.where(F.col("words").between(1, len(SEEDS[0]) - 1))
    run = F.when(F.size("inner") >= LEAST_TOKENS, F.col("inner")).when(F.size("all") >= LEAST_TOKENS, F.col("all"))
    whole = F.xxhash64(F.lit("whole"), "inner")
    short = short.select("item", "words", F.size(run).alias("length"), F.explode(F.array(F.when(run.isNotNull(), F.xxhash64(run)), whole)).alias("hash"))
    short = cut_lineage(short.where("hash is not null").distinct())
    lengths = sorted(r["length"] for r in short.where("length > 0").select("length").distinct().collect())  # few: items are short
    if not short.count():
        return short.select(F.lit(None).cast(texts.schema["doc"].dataType).alias("doc"), "item", "words")
    texts = texts.select("doc", _tokens("text").alias("tokens"), F.xxhash64(F.lit("whole"), _tokens("text", inner=True)).alias("whole"))
    held = F.array("whole")
    if lengths:
        held = F.array_union(held, _runs("tokens", lengths))
    runs = texts.select("doc", F.explode(held).alias("hash"))
    return runs.join(short if short.count() > BROADCAST_HASHES else F.broadcast(short), "hash").select("doc", "item", "words")

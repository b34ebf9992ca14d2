"""Secrets in text: fixed rules, and character Markov models for the rest.

The rules find assigned passwords and tokens, access keys and long hexadecimal
strings.  Any other long string of key characters is scored under two Markov
models of character pairs, one of random strings and one of ordinary
identifiers; the log-likelihood ratio decides.  All work is in DataFrame
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Strings that the Markov models judge.
KEY = r"[A-Za-z0-9+/_=-]{16,}+"
#: Groups of random strings, and of dates, numbers and codes, that the models are trained on.
RANDOM_STRINGS = 1_000
#: Dates, numbers and codes make up this part of the ordinary identifiers.
PATTERNED = 0.2
#: Least log-likelihood ratio, per character pair and in all.
LEAST_MEAN, LEAST_SUM = 0.5, 16.0
#: Signs that join the words of names, slugs and paths.
JOINTS = ("_", "-", "/")
_SIGNS = 96


def _matches(text: Column, pattern: str, kind: int, least: int = 0) -> Column:
    """Spans of all matches as (start, kind, end), from the pieces between them.

    With ``least``, matches whose first group is shorter are left out.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if least else found
    between = F.split(text, pattern)
    step = lambda s, m: F.struct(
        (s["at"] + F.length(m["between"]) + F.length(m["found"])).alias("at"),
        F.when(F.length(m["value"]) >= least, F.concat(s["spans"], F.array(F.struct((s["at"] + F.length(m["between"])).alias("start"), F.lit(kind).alias("kind"), (s["at"] + F.length(m["between"]) + F.length(m["found"])).alias("end"))))).otherwise(s["spans"]).alias("spans"),
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    pairs = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("between"), values.alias("value"))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def _pairs(signs: str) -> Column:
    """Numbers of the adjacent pairs in an array of characters."""
    code = lambda c: F.least(F.greatest(F.ascii(c) - 32, F.lit(0)), F.lit(_SIGNS - 1))
    return F.transform(F.slice(signs, F.lit(1), F.size(signs) - 1), lambda c, k: code(c) * _SIGNS + code(F.get(F.col(signs), k + 1)))


def _patterned(spark: SparkSession, seed: int) -> DataFrame:
    """Dates, round and other numbers, and codes of letters and digits, joined as in ordinary text."""
    some = lambda k, most: F.pmod(F.xxhash64(F.lit(seed + k), "id"), F.lit(most))
    day = F.date_add(F.lit("1990-01-01").cast("date"), some(1, 15_000).cast("int"))
    number = some(2, F.pow(F.lit(10), some(3, 8) + 1).cast("long")).cast("string")
    round_ = F.rpad((some(4, 9) + 1).cast("string"), (some(5, 7) + 1).cast("int"), "0")
    letter = F.char(some(6, 26) + 97)
    code = F.concat(letter, F.element_at(F.array(*map(F.lit, ("", *JOINTS))), (some(7, 4) + 1).cast("int")), number)
    sign = F.element_at(F.array(*map(F.lit, JOINTS)), (some(8, 3) + 1).cast("int"))
    dates = [F.date_format(day, form) for form in ("yyyy-MM-dd", "yyyy/MM/dd", "yyyyMMdd")]
    strings = F.array(F.concat_ws("/", dates[0], dates[1], letter), F.concat_ws("-", dates[2], letter), F.concat(round_, sign, round_, sign, number), F.concat(code, sign, letter), F.upper(F.concat(code, sign, code)))
    return spark.range(RANDOM_STRINGS).select(F.lit(2).alias("random"), F.explode(strings).alias("word"), F.lit(1).alias("times"))


def train_models(texts: DataFrame, text_col: str, seed: int = 23) -> list[float]:
    """Log-ratio of the next character under the two models, for each pair.

    Random strings are drawn here, in base 16, 36 and 64.  Ordinary identifiers
    are the words of all texts, alone, in capitals and joined by ``_``, ``-``,
    ``/`` or a capital as in names, slugs and paths, and the dates, numbers and
    codes of :func:`_patterned`.
    """
    spark = texts.sparkSession
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 512)
    strings = F.array(F.substring(digest, 1, 40), F.base64(F.unhex(F.substring(digest, 1, 60))), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)), F.base64(F.unhex(F.substring(digest, 61, 60))))
    random = spark.range(RANDOM_STRINGS).select(F.lit(1).alias("random"), F.explode(strings).alias("word"), F.lit(1).alias("times"))
    words = F.filter(F.split(F.col(text_col).cast("string"), r"[^A-Za-z]+"), lambda w: F.length(w) > 1)
    used = texts.select(words.alias("words")).select(F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    # Equal words are counted before they are taken apart; the first and the last of a text are joined on one side only.
    used = used.groupBy("word").agg(F.count("*").alias("n"), F.count_if(F.col("at") == 0).alias("first"), F.count_if(F.col("at") == F.col("size") - 1).alias("last"))
    form = lambda word, times: F.struct(word.alias("word"), times.alias("times"))
    word, n, first, last = map(F.col, ("word", "n", "first", "last"))
    joined = [form(F.concat(F.substring(word, -1, 1), F.lit(sign)), n - last) for sign in JOINTS] + [form(F.concat(F.lit(sign), F.substring(word, 1, 1)), n - first) for sign in JOINTS]
    camel = [form(F.initcap(word), n), form(F.concat(F.substring(word, -1, 1), F.upper(F.substring(word, 1, 1))), n)]
    usual = used.select(F.lit(0).alias("random"), F.inline(F.array(form(word, 3 * n - first), form(F.upper(word), n), *joined, *camel)))
    signs = random.unionByName(usual).unionByName(_patterned(spark, seed)).where(F.length("word") > 1).select("random", "times", F.split("word", "").alias("signs"))
    pairs = signs.select("random", "times", F.explode(_pairs("signs")).alias("pair"))
    counts = [[0] * _SIGNS**2 for _ in range(3)]
    for kind, pair, n in pairs.groupBy("random", "pair").agg(F.sum("times")).collect():  # at most two rows per pair of signs
        counts[kind][pair] = n

    def chances(count: list[int]) -> list[float]:
        # A sign seldom seen first is followed by others as often as they occur at all.
        single = [sum(count[k::_SIGNS]) + 0.5 for k in range(_SIGNS)]
        rows = [sum(count[k : k + _SIGNS]) for k in range(0, _SIGNS**2, _SIGNS)]
        return [(n + 5 * single[k % _SIGNS] / sum(single)) / (rows[k // _SIGNS] + 5) for k, n in enumerate(count)]

    words, drawn, patterned = counts
    scale = PATTERNED * sum(words) / sum(patterned) or 1.0
    usual, drawn = chances([a + scale * b for a, b in zip(words, patterned, strict=True)]), chances(drawn)
    return [math.log(a) - math.log(b) for a, b in zip(drawn, usual, strict=True)]


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets``, an array of (start, kind, end, by_rule) by start and then
    kind, to every row; a column of that name is replaced.

    Kinds are numbers in the order of ``KINDS``.  What the rules find always
    stays; the models add strings that overlap none of it, as ``hex`` if they
    have hexadecimal digits only, else as ``assign``.  Offsets count code points, ends
    are exclusive.  Null and empty texts hold nothing.
    """
    ratios = F.split(F.lit(",".join(f"{x:.4f}" for x in train_models(docs, text_col))), ",").cast("array<double>")
    docs = docs.drop("secrets").withColumn("_text", F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    rules = F.concat(_matches(F.col("_text"), ASSIGN, 0, 12), _matches(F.col("_text"), ACCESS, 1), _matches(F.col("_text"), HEX, 2))
    found = docs.withColumn("_rules", rules).withColumn("_keys", _matches(F.col("_text"), KEY, 0))
    apart = lambda k: ~F.exists("_rules", lambda r: (r["start"] < k["end"]) & (k["start"] < r["end"]))
    word = lambda k: F.substring(F.col("_text"), k["start"] + 1, k["end"] - k["start"])
    code = lambda w, i: F.ascii(F.substring(w, i, F.lit(1))) - 32
    ratio = lambda w: F.aggregate(F.sequence(F.lit(1), F.length(w) - 1), F.lit(0.0), lambda s, i: s + F.get(ratios, code(w, i) * _SIGNS + code(w, i + 1)))
    odd = lambda k: ratio(word(k)) >= F.greatest(F.lit(LEAST_SUM), LEAST_MEAN * (k["end"] - k["start"] - 1))
    named = lambda k: F.struct(k["start"].alias("start"), F.when(word(k).rlike("^[0-9a-fA-F]+$"), 2).otherwise(0).alias("kind"), k["end"].alias("end"), F.lit(False).alias("by_rule"))
    ruled = F.transform("_rules", lambda r: F.struct(r["start"].alias("start"), r["kind"].alias("kind"), r["end"].alias("end"), F.lit(True).alias("by_rule")))
    more = F.transform(F.filter(F.filter("_keys", apart), odd), named)
    return found.withColumn("secrets", F.array_sort(F.concat(ruled, more))).drop("_text", "_rules", "_keys")

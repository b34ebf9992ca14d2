"""Fill-in-the-middle examples cut by one counted regular expression.

A text's lines are counted first.  The places of its two cuts then give each
row a pattern of its own: so many lines, so many more, and the rest.  One match
captures prefix, middle and suffix, and its replacement puts them in order.
The counts are possessive, so long texts need no backtracking.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its end, or what is left without one.
LINE = r"(?:[^\n]*+\n|[^\n]++)"


@dataclass(frozen=True)
class Marks:
    """Signs that open the prefix, the suffix and the middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def all(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def _draws(seed: int, doc_id: Column) -> list[Column]:
    """Four unsigned 32-bit numbers that depend on the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 100, suffix_first: int = 50, seed: int = 7, marks: Marks = Marks()) -> DataFrame:
    """Turn ``percent`` hundredths of all texts into fill-in-the-middle examples.

    Texts are cut between lines, at two places drawn from the id.  Form ``psm``
    gives prefix, suffix, middle; ``spm``, which ``suffix_first`` hundredths of
    the examples take, gives suffix, prefix, middle.  The others stay
    ``plain``, as do empty texts and those that hold one of the marks.  Null
    texts are empty; rows of equal or null ids are cut at equal draws.

    Returns one row per input row: the id, ``n`` (lines), ``form``, ``output``,
    and ``prefix_chars`` and ``middle_chars`` (null if plain).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("long"))
    one, two, chance, order = _draws(seed, F.col("id"))
    marked = F.lit(False)
    for mark in marks.all():
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (chance % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.withColumn("form", form)

    first, last = F.least(one % (F.col("n") + 1), two % (F.col("n") + 1)), F.greatest(one % (F.col("n") + 1), two % (F.col("n") + 1))
    pattern = F.format_string(rf"(?s)\A({LINE}{{%d}}+)({LINE}{{%d}}+)(.*+)\z", first, last - first)
    prefix, suffix, middle = (re.sub(r"([\\$])", r"\\\1", mark) for mark in marks.all())
    order_of = F.when(F.col("form") == "psm", f"{prefix}$1{suffix}$3{middle}$2").otherwise(f"{suffix}$3{prefix}$1{middle}$2")
    rows = rows.withColumn("output", F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order_of)))
    rows = rows.withColumn("parts", _parts("output", "form", marks))
    return rows.select(F.col("id").alias(id_col), "n", "form", "output", F.length("parts.prefix").cast("long").alias("prefix_chars"), F.length("parts.middle").cast("long").alias("middle_chars"))


def _parts(output: str, form: str, marks: Marks) -> Column:
    """Prefix, middle and suffix of an example; null if plain."""
    whole = F.col(output)
    after = lambda text, mark: F.substring_index(text, mark, -1)
    until = lambda text, mark: F.substring_index(text, mark, 1)
    psm = F.col(form) == "psm"
    prefix = until(after(whole, marks.prefix), marks.suffix)
    prefix = F.when(psm, prefix).otherwise(until(after(whole, marks.prefix), marks.middle))
    suffix = F.when(psm, until(after(whole, marks.suffix), marks.middle)).otherwise(until(after(whole, marks.suffix), marks.prefix))
    parts = F.struct(prefix.alias("prefix"), after(whole, marks.middle).alias("middle"), suffix.alias("suffix"))
    return F.when(F.col(form) != "plain", parts)


def restored(output: str = "output", form: str = "form", marks: Marks = Marks()) -> Column:
    """The text that an example was made from."""
    parts = _parts(output, form, marks)
    return F.coalesce(F.concat(parts["prefix"], parts["middle"], parts["suffix"]), F.col(output))

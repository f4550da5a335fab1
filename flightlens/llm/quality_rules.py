"""Quality rules whose thresholds adapt to each language and source.

Every document gets a few counts, from which come ratios such as symbols per character.
Sketches of the ratios, counts of documents in small fixed steps, are built for each language and
source and merged for each language by adding; a document fails if a ratio lies far outside what its own language and
source normally show. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.common import stored, words_pattern

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Ratios with the least distance from the middle half that counts as far outside, and the steps
#: of their sketches.
RATIOS = {
    "word_length": ("word_chars / n_words", 2.0, 0.01),
    "symbol_share": ("n_symbols / word_chars", 0.05, 0.0005),
    "dup_line_share": ("n_dup_lines / n_words", 0.05, 0.0005),
    "repeat_share": ("n_repeat_words / n_words", 0.2, 0.0005),
}
SPREADS = 3.0
#: Documents at which a group's own quantiles weigh as much as those of its whole language.
EVEN_DOCUMENTS = 50


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for a row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the array."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.slice(h, 3, F.greatest(F.size(h) - 2, F.lit(0))),
        lambda third, i: F.struct(F.xxhash64(F.get(h, i), F.get(h, i + 1), third).alias("hash"), i.alias("at"))))

    def repeats(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda w, i: (
            F.coalesce(F.get(ordered, i - 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, i + 1)["hash"] == w["hash"], F.lit(False))))
        places = F.flatten(F.transform(twice, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
        return F.size(F.array_distinct(places))

    return let(F.sort_array(windows), repeats)


def text_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                source: str = "source") -> DataFrame:
    """``(key, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``
    for every row. A null text has no words."""
    rows = docs.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counted = let(F.regexp_extract_all("text", F.lit(words_pattern()), F.lit(0)),
                  lambda words: F.struct(F.size(words).alias("n"), repeated_words(words).alias("repeated")))
    return rows.select(
        "key", "lang", "source", counted.alias("words"),
        F.char_length(F.translate("text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("key", "lang", "source", F.col("words.n").cast("long").alias("n_words"), "word_chars", "n_symbols",
             "n_dup_lines", F.col("words.repeated").cast("long").alias("n_repeat_words"))


def sketches(counts: DataFrame) -> DataFrame:
    """``(of_lang, of_source, ratio, step, n)``: the documents whose ratio lies nearest to each step.
    Sketches merge by adding ``n``, so the same documents always give the same sketch."""
    steps = [F.struct(F.lit(name).alias("ratio"), F.round(F.expr(ratio) / step).cast("long").alias("step"))
             for name, (ratio, _, step) in RATIOS.items()]
    found = counts.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.inline(F.array(*steps)))
    return found.groupBy("of_lang", "of_source", "ratio", "step").agg(F.count("*").alias("n"))


def quartiles(sketch: DataFrame, *group: str) -> DataFrame:
    """``(group, documents, <ratio>_q1, <ratio>_q3)`` from merged sketches."""
    merged = sketch.groupBy(*group, "ratio", "step").agg(F.sum("n").alias("n"))
    one = Window.partitionBy(*group, "ratio")
    placed = merged.select(*group, "ratio", "step", F.sum("n").over(one.orderBy("step")).alias("up_to"), F.sum("n").over(one).alias("all"))
    found = [F.min(F.when((F.col("ratio") == name) & (F.col("up_to") >= q * F.col("all") / 4), F.col("step") * step)).alias(f"{name}_q{q}")
             for name, (_, _, step) in RATIOS.items() for q in (1, 3)]
    return placed.groupBy(*group).agg(F.max("all").alias("documents"), *found)


def thresholds(counts: DataFrame) -> DataFrame:
    """``(of_lang, of_source, <ratio>_low, <ratio>_high)`` for each language and source."""
    sketch = stored(sketches(counts), "sketches")
    whole = quartiles(sketch.withColumnRenamed("of_lang", "whole_lang"), "whole_lang").drop("documents")
    whole = whole.select("whole_lang", *[F.col(c).alias(f"whole_{c}") for c in whole.columns[1:]])
    both = quartiles(sketch, "of_lang", "of_source").join(whole, F.col("of_lang").eqNullSafe(F.col("whole_lang")))
    weight = F.col("documents") / (F.col("documents") + EVEN_DOCUMENTS)
    limits = []
    for name, (_, least, _) in RATIOS.items():
        low, high = (weight * F.col(f"{name}_q{q}") + (1 - weight) * F.col(f"whole_{name}_q{q}") for q in (1, 3))
        far = F.greatest(SPREADS * (high - low), F.lit(least))
        limits += [(low - far).alias(f"{name}_low"), (high + far).alias(f"{name}_high")]
    return both.select("of_lang", "of_source", *limits)


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          source: str = "source", least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The counts of :func:`text_counts` with ``base_failed`` and ``kept`` for every row.

    ``base_failed`` marks documents with fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them in repeated windows. The others are kept unless one of
    :data:`RATIOS` lies outside the thresholds of their language and source; null languages
    and sources are groups of their own.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = stored(text_counts(docs, key, text, lang, source).withColumn("base_failed", failed), "text-counts")
    limits = stored(thresholds(counts.where(~F.col("base_failed"))), "thresholds")
    usual = F.lit(True)
    for name, (ratio, _, _) in RATIOS.items():
        usual = usual & F.expr(ratio).between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    joined = counts.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
    return joined.select(F.col("key").alias(key), "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", F.when(F.col("base_failed"), False).otherwise(usual).alias("kept"))

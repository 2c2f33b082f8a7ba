"""Quality rules whose limits follow from the corpus itself.

What is a normal word length or a normal share of symbols depends on the
language and the source of a text.  Each measure is therefore summed up in a
quantile sketch for every language and source.  Sketches merge, so those of a
language, and of the whole corpus, come from the same ones and stand in where a
source has few texts.  A text fails if a measure lies far outside the middle
half of its group.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsfunnel.llm.common import text_or_empty
from newsfunnel.session import stored

_BLANKS = " \t\n\x0b\x0c\r"
_SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Measures with their least spread: groups whose texts hardly differ still allow this much.
MEASURES = {"word_length": 0.4, "symbol_share": 0.05, "line_share": 0.1, "repeat_share": 0.05, "capital_share": 0.04}
#: Measures that may also be too small.
TWO_SIDED = ("word_length",)


def text_measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals) of each row.

    Words are separated by ASCII blanks; NULL counts as the empty text.
    n_dup_lines counts the lines with a word that equal an earlier one,
    n_repeat_words the words in windows of five that the text holds twice or more.
    """
    text = F.col("_text")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), text_or_empty().alias("_text"))
    rows = rows.select(
        "doc_id", "lang", "source",
        F.filter(F.split(text, f"[{_BLANKS}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_BLANKS}]")).alias("lines"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"), F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))

    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("windows", F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, _covered(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_capitals")


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _covered(windows: Column) -> Column:
    """How many words lie in windows whose hash occurs more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def again(found: Column) -> Column:
        same = lambda entry, i: (F.get(found, i - 1)["h"] == entry["h"]) | (F.get(found, i + 1)["h"] == entry["h"])
        return F.sort_array(F.transform(F.filter(found, lambda e, i: F.coalesce(same(e, i), F.lit(False))), lambda e: e["i"]))

    # Each repeated window adds the words up to the next one, at most its own five.
    return _let(_let(placed, again), lambda at: F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))


def base_failed(least_words: int = 10, repeat_percent: int = 20) -> Column:
    """Too few words to judge, or too many of them in repeated windows."""
    return (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))


def shares() -> dict[str, Column]:
    """The measures that do not grow with the length of a text (of at least one word)."""
    part = lambda count, whole: F.col(count) / F.col(whole)
    return {"word_length": part("word_chars", "n_words"), "symbol_share": part("n_symbols", "n_words"), "line_share": part("n_dup_lines", "n_lines"),
            "repeat_share": part("n_repeat_words", "n_words"), "capital_share": part("n_capitals", "word_chars")}


def thresholds(measures: DataFrame, reach: float = 3.0, least_texts: int = 200, sketch_size: int = 1000) -> DataFrame:
    """(lang, source, limits) for every language and source in `measures`, which all have words.

    `limits` has typical_words, the median length, and for each measure the quartile from which it is counted and
    the distance allowed (`low`, `high`, `allowed`): `reach` times the range of
    the middle half.  Groups with fewer than `least_texts` texts take the
    limits of their language, and those of the whole corpus if it has too few.
    Quantiles come from KLL sketches, exact to about 3 / `sketch_size` in rank.
    """
    names = ["n_words", *MEASURES]
    values = measures.select("lang", "source", F.col("n_words").cast("double").alias("n_words"), *(c.alias(k) for k, c in shares().items()))
    fine = stored(values.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *(F.kll_sketch_agg_double(k, F.lit(sketch_size)).alias(k) for k in names)), "quality_sketches")
    merged = [F.sum("texts").alias("texts"), *(F.kll_merge_agg_double(k).alias(k) for k in names)]

    def limits() -> list[Column]:
        quartile = lambda k, rank: F.kll_sketch_get_quantile_double(k, F.lit(rank))
        spread = lambda k, floor: reach * F.greatest(quartile(k, 0.75) - quartile(k, 0.25), F.lit(floor))
        each = [F.struct(quartile(k, 0.25).alias("low"), quartile(k, 0.75).alias("high"), spread(k, floor).alias("allowed")).alias(k)
                for k, floor in MEASURES.items()]
        return [F.col("texts"), F.struct(quartile("n_words", 0.5).alias("typical_words"), *each).alias("limits")]

    own = fine.select("lang", "source", *limits())
    by_lang = fine.groupBy("lang").agg(*merged).select(F.col("lang").alias("_lang"), *limits()).withColumnsRenamed({"texts": "_texts", "limits": "_limits"})
    overall = fine.agg(*merged).where("texts is not null").select(*limits()).select(F.col("limits").alias("_overall"))
    return (own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")), "left").join(F.broadcast(overall))
            .select("lang", "source", F.when(F.col("texts") >= least_texts, F.col("limits"))
                    .when(F.col("_texts") >= least_texts, F.col("_limits")).otherwise(F.col("_overall")).alias("limits")))


def apply_rules(docs: DataFrame, reach: float = 3.0, least_texts: int = 200) -> DataFrame:
    """The measures of every row of `docs`, plus base_failed, failed_rule and kept.

    A text that base_failed is not kept and shapes no limits.  Of the others,
    failed_rule names the first measure beyond its group's limit (NULL: none).
    Texts shorter than the median of their group get wider limits, as a mean
    over few words scatters more.  NULL languages and sources are groups of
    their own; NULL and blank texts fail; repeated rows are judged one by one.
    """
    measures = stored(text_measures(docs).withColumn("base_failed", base_failed()), "text_measures")
    # A stored table has a known size: Spark broadcasts it only if it is small, and can divide hot groups otherwise.
    found = stored(thresholds(measures.where("not base_failed"), reach, least_texts), "quality_limits")
    found = found.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    joined = measures.join(found, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    wider = F.greatest(F.lit(1.0), F.sqrt(F.col("limits.typical_words") / F.col("n_words")))
    failed = []
    for name, value in shares().items():
        limit = F.col(f"limits.{name}")
        beyond = value > limit["high"] + wider * limit["allowed"]
        if name in TWO_SIDED:
            beyond = beyond | (value < limit["low"] - wider * limit["allowed"])
        failed.append(F.when(beyond, F.lit(name)))
    rule = F.when(~F.col("base_failed"), F.coalesce(*failed))
    return (joined.withColumn("failed_rule", rule).withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .drop("_lang", "_source", "limits"))

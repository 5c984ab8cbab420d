"""Rule-based quality filter whose thresholds follow the corpus.

Each document gets a few shape measures. Mergeable quantile sketches of every
measure per language and source give fences: a document fails where it lies far
outside the middle half of its own group, or, for symbols and repetition, far
above it. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.tables import materialize

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: How many times the spread of the middle half a document may lie outside it.
REACH = 3.0
#: Documents with words that a group needs for limits of its own.
MIN_GROUP = 20
#: The counts that are judged per word, each with the least spread that counts
#: as one: groups that are all alike still allow for small differences. Word
#: length is judged by its logarithm, so that half and double are as far off.
MEASURES = {"word_chars": 0.25, "n_symbols": 0.1, "n_dup_lines": 0.05, "n_repeat_words": 0.1}
#: The measures that a document can have too little of. Having few symbols or
#: repeats is no fault, however many the rest of the group has.
TWO_SIDED = {"word_chars"}


def _per_word(count: str) -> Column:
    value = F.try_divide(F.col(count), F.col("n_words"))
    return F.ln(value) if count == "word_chars" else value


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def split_words(text: Column) -> Column:
    """The text's words, divided by ASCII white space; none for NULL."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{SPACE}]+")).otherwise(F.array().cast("array<string>"))


def _covered(windows: Column) -> Column:
    """Words inside windows whose hash occurs more than once."""

    def places(ordered: Column) -> Column:
        def again(w: Column, i: Column) -> Column:
            twin = w.h.eqNullSafe(F.get(ordered, i - 1).h) | w.h.eqNullSafe(F.get(ordered, i + 1).h)
            return F.when(twin, w.at)

        return F.array_sort(F.array_compact(F.transform(ordered, again)))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.coalesce(F.least(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("int"), lambda total, step: total + step)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return _let(_let(ordered, places), covered)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of every row."""
    words, windows = F.col("words"), F.col("windows")
    hashed = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW))),
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return (
        docs.select("doc_id", "lang", "source", "text", split_words(F.col("text")).alias("words"))
        .withColumn("windows", hashed)
        .select(
            "doc_id", "lang", "source",
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).cast("bigint").alias("n_symbols"),
            F.coalesce(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("bigint").alias("n_dup_lines"),
            F.when(F.size(F.array_distinct(windows)) < F.size(windows), _covered(windows)).otherwise(0).cast("bigint").alias("n_repeat_words"),
        )
    )


def fences(measured: DataFrame) -> DataFrame:
    """The highest value of each measure that passes, and the lowest of those in
    ``TWO_SIDED``, per ``lang`` and ``source``, from quantile sketches of
    documents with words. Groups of fewer than ``MIN_GROUP`` documents take the
    merged sketches of their language or, if that has too few, of all."""
    groups = measured.where("n_words > 0").groupBy(F.col("lang").alias("f_lang"), F.col("source").alias("f_source"))
    sketches = materialize(groups.agg(F.count("*").alias("docs"), *(F.kll_sketch_agg_double(_per_word(name)).alias(name) for name in MEASURES)), "quality-sketches")
    merged = [F.sum("docs").alias("docs"), *(F.kll_merge_agg_double(name).alias(name) for name in MEASURES)]
    everywhere = sketches.agg(F.struct(*merged)).scalar()
    by_lang = sketches.groupBy("f_lang").agg(F.struct(*merged).alias("of_lang")).withColumnRenamed("f_lang", "same_lang")
    levels = sketches.join(by_lang, F.col("f_lang").eqNullSafe(F.col("same_lang"))).withColumn("of_all", everywhere)
    own = F.struct("docs", *MEASURES)
    used = F.when(F.col("docs") >= MIN_GROUP, own).when(F.col("of_lang.docs") >= MIN_GROUP, F.col("of_lang")).otherwise(F.col("of_all"))
    limits = []
    for name, least in MEASURES.items():
        low, high = (F.kll_sketch_get_quantile_double(f"used.{name}", F.lit(rank)) for rank in (0.25, 0.75))
        room = F.greatest(high - low, F.lit(least)) * REACH
        limits.append((high + room).alias(f"{name}_high"))
        if name in TWO_SIDED:
            limits.append((low - room).alias(f"{name}_low"))
    return levels.withColumn("used", used).select("f_lang", "f_source", *limits)


def judge(docs: DataFrame) -> DataFrame:
    """The counts of every row with ``base_failed`` (too few words, or too much
    repetition) and ``kept`` (neither that nor outside its group's fences).

    NULL and empty texts have no words and fail. NULL languages and sources
    form groups of their own. Repeated rows are judged alike.
    """
    measured = materialize(measure(docs), "quality-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    inside = F.lit(True)
    for name in MEASURES:
        inside &= _per_word(name) <= F.col(f"{name}_high")
        if name in TWO_SIDED:
            inside &= _per_word(name) >= F.col(f"{name}_low")
    same_group = F.col("lang").eqNullSafe(F.col("f_lang")) & F.col("source").eqNullSafe(F.col("f_source"))
    limits = materialize(fences(measured), "quality-fences")
    verdict = F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(False)))
    return measured.withColumn("base_failed", failed).join(limits, same_group, "left").select(*measured.columns, "base_failed", verdict.alias("kept"))

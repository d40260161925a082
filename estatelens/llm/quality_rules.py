"""Quality rules whose limits follow what is usual for a language and source.

Fixed limits that suit English news reject forum posts or French law. Here each
text is measured (word length, symbols, repeated lines, repeated word windows),
and a text fails if a measure lies far outside what its own language and source
show. What they show is kept in quantile sketches: counts of values in buckets
that grow by a fixed factor. Sketches of parts of a corpus add up to the sketch
of the whole, exactly, so they can be stored and merged with those of later
deliveries, and a group too small to judge by borrows from its language or from
all documents.

Everything here is DataFrame functions. Only measures are shuffled, never texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

# Sketch buckets: each reaches 2 % further than the one below; smaller values share the lowest.
GROWTH = 1.02
SMALLEST = 0.001


@dataclass(frozen=True)
class Rule:
    """How far from the median of its group a measure may lie.

    The distance from the median to the upper (or lower) quartile is stretched
    by ``stretch``. ``margin`` is the least distance allowed, so that groups in
    which nearly all texts are alike don't reject the first that differs.
    """

    measure: str
    margin: float
    stretch: float = 6.0
    below: bool = False

    @property
    def name(self) -> str:
        return f"{self.measure}_{'low' if self.below else 'high'}"


RULES = (Rule("word_length", 2.0), Rule("word_length", 1.5, below=True), Rule("symbol_share", 0.15),
         Rule("repeated_lines", 0.5), Rule("repeated_words", 0.4))

# Texts outside these limits fail in every group and take no part in the sketches.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
# Groups with fewer texts borrow the limits of the next larger group.
LEAST_TEXTS = 100

SHARES = {"word_length": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "n_words"),
          "repeated_lines": ("n_dup_lines", "n_lines"), "repeated_words": ("n_repeat_words", "n_words")}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated(hashes: Column) -> Column:
    """Number of words in windows that occur more than once, from the hashes of all windows in order."""

    def covered(ranked: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(ranked, k - 1).hash == x.hash, F.lit(False)) | F.coalesce(
            F.get(ranked, k + 1).hash == x.hash, F.lit(False))
        places = F.array_sort(F.transform(F.filter(ranked, same), lambda x: x.at))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.coalesce(at - F.get(p, k - 1), F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))),
            F.lit(0), lambda n, new: n + new))

    ranked = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ranked, covered))


def measures_of(text: Column) -> Column:
    """A struct of counts of one whole text: ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    Lines count if they hold a word. Null counts as empty.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))

    def of_words(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
        hashes = F.transform(starts, lambda w, k: F.xxhash64(w, *[F.get(words, k + n) for n in range(1, WINDOW_WORDS)]))
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        _let(hashes, _repeated).alias("n_repeat_words"))

    def joined(words: Column) -> Column:
        return _let(lines, lambda kept: F.struct(
            words.n_words.cast("bigint").alias("n_words"), words.word_chars.cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"), F.size(kept).cast("bigint").alias("n_lines"),
            (F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint").alias("n_dup_lines"),
            words.n_repeat_words.cast("bigint").alias("n_repeat_words")))

    return _let(_let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words), joined)


def _key(column: str) -> Column:
    """A group's name as a text that is never null, so that null is a group like any other."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _measured(docs: DataFrame, kept: Column, text_col: str, groups: Sequence[str]) -> DataFrame:
    """``kept``, the group keys ``_0, _1, ...`` and the counts of each text."""
    found = docs.select(kept.alias("row"), *[_key(g).alias(f"_{k}") for k, g in enumerate(groups)],
                        measures_of(F.col(text_col)).alias("counts"))
    return found.select("*", "counts.*").drop("counts").withColumn(
        "base_failed", (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))


def _share(measure: str) -> Column:
    part, whole = SHARES[measure]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _bucket(value: Column) -> Column:
    return F.greatest(F.lit(0), F.ceil(F.log(F.greatest(value, F.lit(SMALLEST)) / SMALLEST) / math.log(GROWTH))).cast("int")


def _value(bucket: Column) -> Column:
    """The middle of a bucket, at most one per cent from everything in it."""
    return F.when(bucket == 0, 0.0).otherwise(SMALLEST * F.pow(F.lit(GROWTH), bucket) * 2 / (1 + GROWTH))


def _sketches(measured: DataFrame) -> DataFrame:
    """Counts ``n`` of texts per group, measure and bucket. Sketches merge by adding up ``n``."""
    keys = [c for c in measured.columns if c.startswith("_")]
    return (measured.where(~F.col("base_failed"))
            .select(*keys, F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), _bucket(_share(m)).alias("bucket"))
                                              for m in SHARES])))
            .groupBy(*keys, "measure", "bucket").agg(F.count("*").alias("n")))


def sketch(docs: DataFrame, text_col: str = "text", groups: Sequence[str] = ("lang", "source")) -> DataFrame:
    """Quantile sketches of a corpus, to be stored and merged with others.

    Returns ``<groups>, measure, bucket, n``. The union of several results is
    a valid sketch too. Null group names make a group of their own.
    """
    found = _sketches(_measured(docs, F.lit(None), text_col, groups))
    return found.select(*[F.when(F.col(f"_{k}") != "", F.substring(f"_{k}", 2, 1 << 30)).alias(g) for k, g in enumerate(groups)],
                        "measure", "bucket", "n")


def _limits(sketches: DataFrame, rules: Sequence[Rule], least_texts: int) -> DataFrame:
    """One row for each group: its keys and a limit for each rule.

    Sketches are also merged over ever fewer keys. Each group takes its limits
    from the finest merge that holds enough texts.
    """
    keys = [c for c in sketches.columns if c.startswith("_")]
    levels = [F.struct(F.lit(depth).alias("depth"), *[(F.col(c) if k < depth else F.lit("")).alias(f"at{c}")
                                                     for k, c in enumerate(keys)]) for depth in range(len(keys) + 1)]
    own = ["depth", *[f"at{c}" for c in keys]]
    merged = (sketches.select(F.inline(F.array(*levels)), "measure", "bucket", "n")
              .groupBy(*own, "measure", "bucket").agg(F.sum("n").alias("n")))
    group = Window.partitionBy(*own, "measure")
    ranked = merged.withColumn("total", F.sum("n").over(group)).withColumn("below", F.sum("n").over(group.orderBy("bucket")))
    quartile = lambda part: _value(F.min(F.when(F.col("below") >= part * F.col("total"), F.col("bucket"))))
    spread = ranked.groupBy(*own, "measure").agg(F.first("total").alias("total"), *[
        quartile(part).alias(name) for name, part in (("low", 0.25), ("median", 0.5), ("high", 0.75))])

    def limit(rule: Rule) -> Column:
        side, sign = (F.col("median") - F.col("low"), -1) if rule.below else (F.col("high") - F.col("median"), 1)
        value = F.col("median") + sign * F.greatest(F.lit(rule.margin), rule.stretch * side)
        return F.max(F.when(F.col("measure") == rule.measure, value)).alias(rule.name)

    found = spread.groupBy(*own).agg(F.max("total").alias("total"), *[limit(r) for r in rules])
    finest = F.max_by(F.struct(*[r.name for r in rules]),
                      F.when((F.col("total") >= least_texts) | (F.col("depth") == 0), F.col("depth")))
    pairs = sketches.select(*keys).distinct().select(*keys, F.inline(F.array(*levels)))
    return pairs.join(found, own).groupBy(*keys).agg(finest.alias("limits")).select(*keys, "limits.*")


def _judged(measured: DataFrame, limits: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Adds ``failed``, the names of the broken rules, and ``kept``."""
    keys = [c for c in measured.columns if c.startswith("_")]
    broken = [F.when(_share(r.measure) < F.col(r.name) if r.below else _share(r.measure) > F.col(r.name), F.lit(r.name))
              for r in rules]
    return (measured.join(limits, keys, "left").withColumn("failed", F.array_compact(F.array(*broken)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0)))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: Sequence[str] = ("lang", "source"),
          rules: Sequence[Rule] = RULES, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """Measures and verdict for every text.

    Returns ``<id_col>, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words, base_failed, failed, kept``: ``base_failed`` texts are
    shorter than 50 words or repeat half of them, ``failed`` names the rules
    that a text breaks in its group. Null and empty texts have no words and
    fail. Repeated rows and null ids are judged like any other row; null
    languages and sources are groups of their own. Two word windows count as
    equal if their 64-bit hashes are.
    """
    shared_dir(docs.sparkSession)
    measured = _measured(docs, F.col(id_col), text_col, groups).checkpoint()
    found = _judged(measured, _limits(_sketches(measured), rules, least_texts), rules)
    return found.select(F.col("row").alias(id_col), *COUNTS, "base_failed", "failed", "kept")


def keep_good(docs: DataFrame, text_col: str = "text", groups: Sequence[str] = ("lang", "source"),
              rules: Sequence[Rule] = RULES, least_texts: int = LEAST_TEXTS) -> DataFrame:
    """The rows of ``docs`` whose texts pass, with the columns they came with.

    ``docs`` is read twice, once for the sketches and once for the verdicts.
    """
    shared_dir(docs.sparkSession)
    limits = _limits(_sketches(_measured(docs, F.lit(None), text_col, groups)).checkpoint(), rules, least_texts)
    measured = _measured(docs, F.struct(*docs.columns), text_col, groups)
    return _judged(measured, limits, rules).where("kept").select("row.*")

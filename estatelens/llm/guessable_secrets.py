"""Secrets in texts: fixed forms, and credential values that are hard to guess.

What follows a credential word such as "pwd" or "passphrase" may be a password
or an ordinary word. It is judged by the guesses an informed attacker needs: a
dynamic program cuts the value into words (cheap if frequent in the corpus),
dates, repeats, keyboard walks and characters to be tried one by one, so that
the product of the guesses is smallest. Values that stay expensive are secrets.

Every word of the corpus has its rank, however rare. Tasks hold only the most
frequent words, which settle nearly all values: the others cost at least as much
as the first word behind them. Where that leaves a value open, its words are
looked up in the full counts by a join.
"""

from __future__ import annotations

import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import map_texts
from estatelens.llm.frequent import most_frequent
from estatelens.llm.spans import SPANS
from estatelens.session import shared_dir

KINDS = ["assign", "access", "hex", "guess"]
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
ASSIGN_LENGTH, ACCESS_LENGTH = 8, 16

# Words that announce a credential, whatever stands around them in a name such as DB_PWD.
CREDENTIAL = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|credentials?|auth|bearer|token|api_?key|private_?key|access_?key|login)"""
    r"""["']?(?:\x20*[:=]\x20*|\x20+is:?\x20+)["']?([^\s"'<>,;]{6,})""", re.I | re.A)
# Guesses, as a power of ten, from which a value counts as a secret.
LEAST_COST = 8.0

# Words that every task holds in memory; it has no influence on results.
WORDS = 50_000
WORD_LENGTH = range(3, 25)
LETTERS = re.compile(r"[a-z]+")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
DATE_LENGTHS = (4, 6, 7, 8, 10)
KEYBOARD = ["1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./"]
KEYS = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
LOOKALIKES = str.maketrans("4301$5@7", "aeolssat")


def _neighbours(a: str, b: str) -> bool:
    """Keys next to each other on a keyboard, or one character after the other."""
    if a in KEYS and b in KEYS:
        (row, column), (other_row, other_column) = KEYS[a], KEYS[b]
        if a != b and abs(row - other_row) <= 1 and abs(column - other_column) <= 1:
            return True
    return abs(ord(a) - ord(b)) == 1


def _tries(character: str) -> int:
    if character.isdigit():
        return 10
    return 26 if character.isalpha() and character.isascii() else 33


def doubled(value: str) -> list[int]:
    """For every end in ``value``, the size of the shortest part written twice before it, from two characters, or 0.

    Stretches of 2, 4, 8, ... characters are named so that equal ones have equal
    names. A part is doubled if the stretches at its start and at its end recur
    at a distance of its size. Where no shorter part is doubled, few stretches
    recur that near, so that the work grows little faster than the value.
    """
    sizes, names, length = [0] * (len(value) + 1), list(value), 1
    while 4 * length <= len(value):
        numbers: dict[tuple, int] = {}
        names = [numbers.setdefault(pair, len(numbers)) for pair in zip(names, names[length:])]
        length *= 2
        if len(numbers) == len(names):
            break
        last, before = {}, []
        for at, name in enumerate(names):
            other, end = last.get(name, -1), at + length
            before.append(other)
            last[name] = at
            while not sizes[end] and other >= 0 and (size := at - other) < 2 * length and 2 * size <= end:
                if size >= length and names[end - size] == names[end - 2 * size]:
                    sizes[end] = size
                other = before[other]
    return sizes


def guess_cost(value: str, ranks: Mapping[str, int], other: int = 0) -> float:
    """Guesses for ``value`` by its cheapest segmentation, as a power of ten.

    ``ranks`` numbers known words by frequency, from 1. ``other`` is the rank of
    all other letter runs of a word's length; at 0 they are no words. Each
    further segment costs a little for guessing how the value is put together.
    """
    low = value.lower()
    plain = low.translate(LOOKALIKES)
    walk = repeat = letters = 0  # how far back a walk, a repeat and letters ending here reach
    twice = doubled(value)
    firsts = [0] * len(twice)  # where the first of several equal parts ends
    best = [0.0]
    for end in range(1, len(value) + 1):
        last = value[end - 1]
        cost = best[-1] + log10(_tries(last))
        walk = walk + 1 if end > 1 and _neighbours(low[end - 2], low[end - 1]) else 1
        repeat = repeat + 1 if end > 1 and value[end - 2] == last else 1
        if walk >= 3:  # a starting key, then turns
            cost = min(cost, best[end - walk] + log10(47 * 4 * walk) + 0.3)
        if repeat >= 3:
            cost = min(cost, best[end - repeat] + log10(_tries(last) * repeat) + 0.3)
        if size := twice[end]:  # a longer part written twice or more often
            first = firsts[end] = firsts[end - size] if twice[end - size] == size else end - size
            cost = min(cost, best[end - size] + 0.6, best[first] + 0.6 + log10((end - first + size) / size / 2))
        for size in DATE_LENGTHS:
            if size <= end and DATE.fullmatch(value, end - size, end):
                cost = min(cost, best[end - size] + log10(365 * 120 if size > 4 else 120) + 0.3)
        letters = letters + 1 if "a" <= plain[end - 1] <= "z" else 0
        for size in WORD_LENGTH:
            if size > letters:
                break
            start = end - size
            if rank := ranks.get(plain[start:end], other):
                exact = low[start:end]
                rank *= 1 + (exact != plain[start:end])
                cost = min(cost, best[start] + log10(rank + 1) + 0.3 * (1 + (value[start:end] != exact)))
        best.append(cost)
    return best[-1]


def words_in(value: str) -> set[str]:
    """All parts of a credential value that may be words."""
    runs = LETTERS.findall(value.lower().translate(LOOKALIKES))
    return {run[at:at + size] for run in runs for size in WORD_LENGTH for at in range(len(run) - size + 1)}


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` of all lower-case words of 3 to 24 letters.

    Credential values are left out: a password is no word because it leaked.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = Counter()
        for text in batch.column(0).to_pylist():
            text, at = text or "", 0
            for m in CREDENTIAL.finditer(text):
                counts.update(LETTERS.findall(text, at, m.start(1)))
                at = m.end()
            counts.update(LETTERS.findall(text, at))
        kept = [(w, n) for w, n in counts.items() if len(w) in WORD_LENGTH]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                           pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    counted = map_texts(docs.select(F.col(text_col).cast("string").alias("text")), "text", "word string, n bigint", run)
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_ranks(counts: DataFrame, words: int = WORDS) -> dict[str, int]:
    """Ranks of the most frequent words, at most ``words`` of them.

    A word's rank is the number of words at least as frequent, so equally
    frequent ones share the last of their places.
    """
    top = most_frequent(counts, words).toArrow().to_pydict()
    rank, seen = {}, 0
    for n, same in sorted(Counter(top["n"]).items(), reverse=True):
        rank[n] = seen = seen + same
    return {word: rank[n] for word, n in zip(top["word"], top["n"])}


def find_spans(text: str, ranks: Mapping[str, int], other: int = 0) -> Iterator[tuple[int, int, int]]:
    """``start, end, kind number`` of every secret in a text.

    With ``other``, the least rank of words that ``ranks`` lacks, values that
    depend on the exact ranks of such words have the kind number -1.
    """
    taken = []
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= ASSIGN_LENGTH:
            taken.append((*m.span(), 0))
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= ACCESS_LENGTH:
            taken.append((*m.span(), 1))
    taken += [(*m.span(), 2) for m in HEX.finditer(text)]
    yield from taken
    for m in CREDENTIAL.finditer(text):
        start, end = m.span(1)
        if not any(s <= start < e for s, e, _ in taken) and guess_cost(m[1], ranks) >= LEAST_COST:
            yield start, end, -1 if other and guess_cost(m[1], ranks, other) < LEAST_COST else 3


def hard_values(values: DataFrame, counts: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """``key`` of the values that are hard to guess when every word of ``counts`` has its rank.

    ``values`` holds distinct ``key, value``; ``ranks`` are those of the most
    frequent words, which need no lookup.
    """

    def parts(batches):
        for batch in batches:
            for key, value in zip(*(c.to_pylist() for c in batch.columns)):
                words = list(words_in(value) - ranks.keys())
                yield pa.RecordBatch.from_arrays([pa.array([key] * len(words), pa.string()), pa.array(words, pa.string())],
                                                 ["key", "word"])

    def judge(batches):
        for batch in batches:
            hard = [key for key, value, words in zip(*(c.to_pylist() for c in batch.columns))
                    if guess_cost(value, ChainMap({w["word"]: w["rank"] for w in words or []}, ranks)) >= LEAST_COST]
            yield pa.RecordBatch.from_arrays([pa.array(hard, pa.string())], ["key"])

    # One row for each different count: far fewer than words, so that one task can add them up.
    places = counts.groupBy("n").agg(F.count("*").alias("words")).select(
        "n", F.sum("words").over(Window.orderBy(F.desc("n"))).alias("rank"))
    known = (values.select("key", "value").mapInArrow(parts, "key string, word string").join(counts, "word").join(places, "n")
             .groupBy("key").agg(F.collect_list(F.struct("word", "rank")).alias("words")))
    return values.join(known, "key", "left").select("key", "value", "words").mapInArrow(judge, "key string")


def find_secrets(docs: DataFrame, ranks: dict[str, int] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", words: int = WORDS) -> DataFrame:
    """Secrets of every row: ``<id_col>, spans``.

    Kinds are ``assign``, ``access`` and ``hex`` for the fixed forms and
    ``guess`` for credential values that are hard to guess. Without ``ranks``,
    the words of ``docs`` themselves are known, all of them; tasks hold the
    ``words`` most frequent ones. Null and empty texts have no secrets; repeated
    rows and rows without an id are searched like any other.
    """
    shared_dir(docs.sparkSession)
    counts = word_counts(docs, text_col).checkpoint() if ranks is None else None
    held = frequent_ranks(counts, words) if ranks is None else ranks
    other = len(held) + 1 if ranks is None else 0
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    value = pa.struct([("span", span), ("value", pa.string())])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sure, unsure = [], []
        for text in batch.column(1).to_pylist():
            found = [({"start": s, "rank": k % 4, "end": e, "kind": KINDS[k]}, k) for s, e, k in find_spans(text or "", held, other)]
            sure.append([s for s, k in found if k >= 0])
            unsure.append([{"span": s, "value": text[s["start"]:s["end"]]} for s, k in found if k < 0])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(sure, pa.list_(span)), pa.array(unsure, pa.list_(value))],
                                          ["id", "spans", "unsure"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    one = SPANS.removeprefix("array<").removesuffix(">")
    found = map_texts(rows, "text", f"id {kind}, spans {SPANS}, unsure array<struct<span:{one},value:string>>", run)
    if ranks is None:
        found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
        open_values = found.select("row", F.inline("unsure")).withColumn("key", F.sha2("value", 256))
        hard = hard_values(open_values.groupBy("key").agg(F.first("value").alias("value")), counts, held)
        more = open_values.join(hard, "key", "left_semi").groupBy("row").agg(F.collect_list("span").alias("more"))
        found = found.join(more, "row", "left").withColumn(
            "spans", F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more")))
    return found.select(F.col("id").alias(id_col), "spans")

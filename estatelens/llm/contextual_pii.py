"""Personal data in texts: fixed forms, and identifiers that stand in the same contexts.

Emails, IP addresses, card numbers and phone numbers of valid form are the
seeds. The word before or after an identifier is a lexical pattern. Other
number-like tokens are candidates, whatever their form. Patterns are trusted by
the share of their numbers that are known identifiers, and candidates by the
patterns around them. Candidates that trusted patterns agree on are identifiers
from then on, so that in the next round they support patterns that no seed has.
How a number is built only speaks against it: forms that stand mostly in other
contexts, such as dates, are left alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import map_texts
from estatelens.llm.spans import SPANS
from estatelens.session import shared_dir

KINDS = ["email", "ip", "card", "phone"]
# An email is found from its "@", and an address from the start of its first number: long runs are read once.
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# A number-like token has a digit and one of these lengths, without the punctuation around it.
TOKEN = re.compile(r"[^\s\"'!?,;:=()\[\]{}<>#$%&*|]+")
TOKEN_LENGTH = range(6, 65)
# Tokens without small letters belong together when only this divides them, as in "(030) 12 34 56".
GAP = re.compile(r"[\x20()\[\]]{1,3}")
SMALL = re.compile(r"[a-z]")
WORD_BEFORE = re.compile(r"(\w[\w'-]{0,39})\W{1,4}$")
WORD_AFTER = re.compile(r"\W{1,4}(\w[\w'-]{0,39})")
CONTEXT = 48

ROUNDS = 3
PATTERN_SEEDS = 3
TRUST = 0.8
# Least share of a form's numbers that stand in the contexts of identifiers.
FORM_SHARE = 0.1


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at)
        while domain and start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def seeds(text: str) -> Iterator[tuple[int, int, int]]:
    """``start, end, kind number`` of every well-formed email, IP address, card and phone number."""
    yield from ((start, end, 0) for start, end in emails(text))
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield *m.span(), 1
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield *m.span(), 2
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(DIGIT.findall(m[0])) <= 15:
                yield *m.span(), 3


def form(token: str) -> str:
    """Roughly how a token is built: how many digits, whether letters, and which signs."""
    signs = "".join(sorted({c for c in token if not c.isalnum() and c not in " ()[]"}))
    return f"{len(DIGIT.findall(token)) // 3}{'a' * any(map(str.isalpha, token))}{signs}"


def context(text: str, start: int, end: int) -> tuple[str | None, str | None]:
    """The patterns of a token: the word before it and the word after it."""
    before = WORD_BEFORE.search(text[max(0, start - CONTEXT):start])
    after = WORD_AFTER.match(text[end:end + CONTEXT])
    return before and f"{before[1].lower()} []", after and f"[] {after[1].lower()}"


def _whole(text: str, parts: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The number that neighbouring tokens make up, or each token where that gets too long."""
    if not parts:
        return
    start, end = parts[0][0], parts[-1][1]
    if end - start >= TOKEN_LENGTH.stop:
        yield from parts
        return
    inside = text[start:end]
    if start and text[start - 1] in "([" and inside.count(")") + inside.count("]") > inside.count("(") + inside.count("["):
        start -= 1
    yield start, end


def numbers(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Number-like tokens outside the spans in ``taken``, which are sorted."""
    at, parts = 0, []
    for m in TOKEN.finditer(text):
        if not DIGIT.search(m[0]):
            continue
        start, end = m.start(), m.end() - len(m[0]) + len(m[0].rstrip(".-/"))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at < len(taken) and taken[at][0] < end:
            continue
        if not (parts and GAP.fullmatch(text, parts[-1][1], start)
                and not SMALL.search(text, parts[-1][0], parts[-1][1]) and not SMALL.search(text, start, end)):
            yield from _whole(text, parts)
            parts = []
        parts.append((start, end))
    yield from _whole(text, parts)


def mentions(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int | None]]:
    """The seeds, and number-like tokens outside them (kind None)."""
    yield from found
    if DIGIT.search(text):
        for start, end in numbers(text, sorted((start, end) for start, end, _ in found)):
            if end - start in TOKEN_LENGTH:
                yield start, end, None


def _scan(docs: DataFrame, text_col: str, keep: dict[str, str]) -> DataFrame:
    """Seeds and mentions of every text, next to the columns named in ``keep``."""
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    mention = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32()), ("token", pa.string()),
                         ("form", pa.string()), ("before", pa.string()), ("after", pa.string())])

    def mentioned(text: str, start: int, end: int, kind: int | None) -> dict:
        before, after = context(text, start, end)
        return {"start": start, "end": end, "kind": kind, "token": text[start:end], "form": form(text[start:end]),
                "before": before, "after": after}


    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, others = [], []
        for text in batch.column("text").to_pylist():
            found = list(seeds(text or ""))
            spans.append([{"start": s, "rank": k, "end": e, "kind": KINDS[k]} for s, e, k in found])
            others.append([mentioned(text, *m) for m in mentions(text or "", found)])
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(spans, pa.list_(span)), pa.array(others, pa.list_(mention))],
            [*batch.schema.names[:-1], "base", "mentions"])

    rows = docs.select(*[F.expr(e).alias(n) for n, e in keep.items()], F.monotonically_increasing_id().alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return map_texts(rows, "text", f"{schema}, base {SPANS}, mentions array<struct<start:int,end:int,kind:int,"
                                   "token:string,form:string,before:string,after:string>>", run)


def _pattern_trust(edges: DataFrame, found: DataFrame | None) -> DataFrame:
    """``pattern, trust``: for each kind, the share of a pattern's numbers that are known identifiers of it.

    A pattern needs several different identifiers of a kind to be trusted with
    it. One more match that is no identifier keeps rare patterns modest.
    """
    known = edges if found is None else (edges.join(found.withColumnRenamed("kind", "new"), "token", "left")
                                         .withColumn("kind", F.coalesce("kind", "new")))
    kinds = range(len(KINDS))
    counted = known.groupBy("pattern").agg(
        F.sum("n").alias("total"), *[F.count_if(F.col("kind") == k).alias(f"different{k}") for k in kinds],
        *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in kinds])
    enough = [F.col(f"different{k}") >= PATTERN_SEEDS for k in kinds]
    return counted.where(F.greatest(*[F.col(f"different{k}") for k in kinds]) >= PATTERN_SEEDS).select(
        "pattern", F.array(*[F.when(e, F.col(f"n{k}") / (F.col("total") + 1)).otherwise(0.0) for k, e in enumerate(enough)])
        .alias("trust"))


def trusted(seen: DataFrame, rounds: int = ROUNDS, trust: float = TRUST) -> DataFrame:
    """Tokens and the kind that trusted patterns give them: ``token, kind``.

    ``seen`` counts the mentions: ``token, kind, form, before, after, n``, with
    a null kind for tokens not known yet. Where a token is mentioned several
    times, all its contexts count, so that common numbers don't add up trust.
    """
    edges = (seen.select("token", "kind", "n", F.explode(F.array_compact(F.array("before", "after"))).alias("pattern"))
             .groupBy("pattern", "token", "kind").agg(F.sum("n").alias("n")).checkpoint())
    kinds, found = range(len(KINDS)), None
    for _ in range(rounds):
        patterns = _pattern_trust(edges, found).checkpoint()
        left, right = (patterns.select(F.col("pattern").alias(side), F.col("trust").alias(f"{side}_trust"))
                       for side in ("before", "after"))
        of = lambda side, k: F.coalesce(F.col(f"{side}_trust")[k], F.lit(0.0))
        doubt = lambda side: 1 - sum(of(side, k) for k in kinds)
        mean = lambda value: F.sum(F.col("n") * value) / F.sum("n")
        scored = (seen.where("kind is null").join(left, "before", "left").join(right, "after", "left").groupBy("token", "form")
                  .agg(F.sum("n").alias("n"), mean(1 - doubt("before") * doubt("after")).alias("score"),
                       F.array(*[mean(of("before", k) + of("after", k)) for k in kinds]).alias("near")).checkpoint())
        forms = (scored.select("form", "n", "score", F.lit(None).cast("int").alias("kind"))
                 .unionAll(seen.where("kind is not null").select("form", "n", F.lit(1.0), "kind")).groupBy("form")
                 .agg(mean(F.col("score")).alias("share"),
                      F.array(*[mean(F.when(F.col("kind") == k, 1.0).otherwise(0.0)) for k in kinds]).alias("built")))
        # The contexts tell the kind, and seeds of the same form if several kinds share the contexts.
        kind = -F.greatest(*[F.struct((F.col("near")[k] * (F.col("built")[k] + 0.01)).alias("score"), F.lit(-k).alias("kind"))
                             for k in kinds])["kind"]
        found = (scored.where(F.col("score") >= trust).join(forms.where(F.col("share") >= FORM_SHARE), "form")
                 .select("token", kind.alias("kind")).groupBy("token").agg(F.min("kind").alias("kind")).checkpoint())
    return found


def _find(docs: DataFrame, text_col: str, keep: dict[str, str]) -> DataFrame:
    shared_dir(docs.sparkSession)
    scanned = _scan(docs, text_col, keep).checkpoint()
    met = scanned.select("row", F.inline("mentions"))
    seen = met.groupBy("token", "kind", "form", "before", "after").agg(F.count("*").alias("n")).checkpoint()
    names = F.array(*map(F.lit, KINDS))
    more = (met.where("kind is null").drop("kind").join(trusted(seen), "token").groupBy("row")
            .agg(F.collect_list(F.struct("start", F.col("kind").alias("rank"), "end", names[F.col("kind")].alias("kind")))
                 .alias("more")))
    return (scanned.drop("mentions").join(more, "row", "left").drop("row")
            .withColumn("spans", F.concat("base", F.coalesce("more", F.array().cast(SPANS)))).drop("more"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every row: ``<id_col>, base, spans``.

    ``base`` holds the well-formed identifiers, ``spans`` also those found by
    their context. Null and empty texts have none; repeated rows and rows
    without an id are searched like any other.
    """
    return _find(docs, text_col, {"id": f"`{id_col}`"}).withColumnRenamed("id", id_col)


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows with every identifier replaced by its kind in brackets, all other columns unchanged."""
    text_hash = f"xxhash64(`{text_col}`)"
    found = _find(docs, text_col, {"_id": f"`{id_col}`", "_hash": text_hash}).where(F.size("spans") > 0)
    found = found.select("_id", "_hash", F.col("spans").alias("_spans")).dropDuplicates(["_id", "_hash"])
    marked = docs.join(found, F.col(id_col).eqNullSafe(F.col("_id")) & (F.expr(text_hash) == F.col("_hash")), "left")

    columns = docs.columns

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        at, texts = batch.schema.get_field_index(text_col), []
        for text, spans in zip(batch.column(text_col).to_pylist(), batch.column("_spans").to_pylist()):
            parts, end = [], 0
            for s in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= end:
                    parts += [text[end:s["start"]], f"[{s['kind']}]"]
                elif s["end"] <= end:
                    continue
                end = s["end"]
            texts.append("".join([*parts, text[end:]]) if parts else text)
        return batch.set_column(at, text_col, pa.array(texts, pa.string())).select(columns)

    return map_texts(marked.select(*columns, "_spans"), text_col, docs.schema, run)

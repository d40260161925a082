"""Passages that repeat anywhere in a corpus, found by sorting suffixes.

A repeated passage of the least length repeats everything inside it, also the
stretch with the smallest hash, its anchor. So each text is cut into pieces,
one for each anchor: all passages that share it. Pieces whose anchor occurs
once can't hold repeats and are left alone. The others are brought together by
anchor; equal pieces are settled by their order, and where pieces differ, their
suffixes are sorted by induction, which puts equal passages side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import slices
from estatelens.llm.hash_filter import HashFilter
from estatelens.llm.induced_sorting import sorted_suffixes
from estatelens.session import shared_dir

LENGTH = 100
# Shared lengths are kept in one byte each.
MOST_LENGTH = 254
# Bytes of pieces whose suffixes are sorted at once; pieces of one anchor stay together.
SORTED_BYTES = 2 << 20
# Bytes whose passages are compared at once to find those that occur again, and most turns for larger groups.
COMPARED_BYTES, TURNS = 2 << 20, 8
COMPARED_ROWS = 16_384
# An anchor with more different pieces than this is settled without sorting.
LARGE_BYTES = 8 << 20
# Texts whose equal pieces are folded before they travel.
SLICE_BYTES = 4 << 20
BLOCK = 1 << 17
# Anchors are counted by their upper 40 bits, more than the filter of repeated ones looks at: fewer bytes travel.
COUNTED_BITS = np.uint64(0xFFFFFFFFFF000000)
# Repeated anchors that one filter tells apart well. More are dealt to several filters by bits that these don't look at.
FILTERED_ANCHORS, DEALT_SHIFT, DEALT_BITS = 1 << 25, 24, 0x1FFF
# Pieces handed back to Spark at once.
PASSED_ROWS = 8_192
RANGES = "array<struct<start:bigint,end:bigint>>"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _stretch_hashes(data: np.ndarray, doublings: int) -> np.ndarray:
    """Hash of the 2 ** ``doublings`` bytes from each position."""
    hashes, power = data.astype(np.uint64) + np.uint64(1), _BASE
    for k in range(doublings):
        hashes = hashes[:-1 << k] * power + hashes[1 << k:]
        power = power * power  # modulo 2 ** 64
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def _doublings(length: int) -> int:
    """Anchors are stretches of this power of two in bytes, a third of a passage at most."""
    return max(0, (length // 3).bit_length() - 1)


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of texts laid end to end: first and last passage start, place and hash of the anchor.

    Each passage of ``length`` bytes has the leftmost stretch with the smallest
    hash as its anchor, wherever the passage stands.
    """
    doublings = _doublings(length)
    count, width = len(data) - length + 1, length - (1 << doublings) + 1
    low = np.uint64(2 * BLOCK - 1)
    first, last, place, own, before = [], [], [], [], (-1, -1)  # the passage before, and where its anchor is
    with np.errstate(over="ignore"):
        for block in range(0, count, BLOCK):
            part = min(BLOCK, count - block)
            hashes = _stretch_hashes(data[block:block + part + length - 1], doublings)
            smallest, reach = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
            while reach < width:
                step = min(reach, width - reach)
                smallest, reach = np.minimum(smallest[:-step], smallest[step:]), reach + step
            starts = np.arange(block, block + part)
            starts = starts[ends[np.searchsorted(ends, starts, "right")] - starts >= length]
            if not len(starts):
                continue
            found = (smallest[starts - block] & low).astype(np.int64)
            new = (np.diff(starts, prepend=before[0]) > 1) | (np.diff(found + block, prepend=before[1]) != 0)
            closing = starts[np.append(new[1:], True)]
            if not new[0]:  # a piece goes on from one block to the next
                last[-1][-1] = closing[0]
                closing = closing[1:]
            if len(closing):
                first.append(starts[new])
                last.append(closing)
                place.append(found[new] + block)
                # The smallest hashes are alike in their upper bits, which filters look at: spread them.
                own.append(hashes[found[new]] * _BASE)
            before = starts[-1], found[-1] + block
    if not first:
        return *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64)
    return np.concatenate(first), np.concatenate(last), np.concatenate(place), np.concatenate(own)


def _laid_out(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each one ends."""
    texts = [(t or "").encode() for t in part.column("text").to_pylist()]
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def _count_anchors(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, times = np.unique(anchors(*_laid_out(part), length)[3] & COUNTED_BITS, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["anchor", "n"])

    return run


def _runs(text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of one text that touch or overlap; input is sorted by text and start, and so by end."""
    if not len(text):
        return text, start, end
    new = np.append(True, (text[1:] != text[:-1]) | (start[1:] > end[:-1]))
    return text[new], start[new], end[np.append(new[1:], True)]


CUT = ["id", "row", "start", "last", "at", "content"]
PIECES = ["anchor", "id", "row", "start", "last", "content"]


def _cut_pieces(length: int, repeated: HashFilter, share: int, shares: int):
    """Pieces with a repeated anchor, for one share of all anchors.

    Of equal ones in a run of texts the first is passed on whole. The others come without content, joined: they repeat it.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, ends = _laid_out(part)
                first, last, place, anchor = anchors(data, ends, length)
                kept = repeated.passes(anchor)
                kept &= (anchor >> np.uint64(DEALT_SHIFT) & np.uint64(DEALT_BITS)) % np.uint64(shares) == np.uint64(share)
                first, last, place = first[kept], last[kept], place[kept]
                if not len(first):
                    continue
                text = np.searchsorted(ends, first, "right")
                begins = np.append(0, ends)[text]
                ids, rows = (part.column(c).to_numpy() for c in ("id", "row"))
                whole = data.tobytes()
                content = pa.array([whole[a:b] for a, b in zip(first.tolist(), (last + length).tolist())], pa.binary())
                same = content.dictionary_encode().indices.to_numpy()
                ranked = np.lexsort((first, rows[text], ids[text], same))
                leading = ranked[np.append(True, np.diff(same[ranked]) != 0)]
                pieces = pa.RecordBatch.from_arrays(
                    [pa.array(ids[text[leading]]), pa.array(rows[text[leading]]), pa.array((first - begins)[leading]),
                     pa.nulls(len(leading), pa.int64()), pa.array((place - first)[leading]), content.take(pa.array(leading))], CUT)
                for at in range(0, len(leading), PASSED_ROWS):
                    yield pieces.slice(at, PASSED_ROWS)
                copies = np.ones(len(first), bool)
                copies[leading] = False
                places, start, end = _runs(text[copies], first[copies], last[copies] + 1)
                before = np.append(0, ends)[places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[places]), pa.array(rows[places]), pa.array(start - before), pa.array(end - 1 - before),
                     pa.nulls(len(places), pa.int64()), pa.nulls(len(places), pa.binary())], CUT)

    return run


def _laid_end_to_end(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces, and where each one ends."""
    whole = pc.binary_join(pa.ListArray.from_arrays([0, len(content)], content), b"")[0]
    return np.frombuffer(whole.as_buffer(), np.uint8), np.cumsum(pc.binary_length(content).to_numpy(), dtype=np.int64)


def _repeated_starts(data: np.ndarray, ends: np.ndarray, length: int, later: bool = False) -> np.ndarray:
    """Where passages start that occur more than once in texts laid end to end.

    A passage counts as occurring again if the stretches at its two ends do so
    together, by their hashes. With ``later`` the first occurrence is left
    out, and the others are compared with it. Hashes are looked at in turns, so
    that memory stays within a few times the size of the texts.
    """
    doublings, turns = length.bit_length() - 1, min(TURNS, 1 + len(data) // COMPARED_BYTES)
    again = np.zeros(len(data), bool)
    for turn in range(turns):
        values, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for block in range(0, len(data) - length + 1, BLOCK):
            part = data[block:block + BLOCK + length - 1]
            with np.errstate(over="ignore"):
                hashes = _stretch_hashes(part, doublings)
                both = hashes[:len(part) - length + 1] * _MIX + hashes[length - (1 << doublings):]
            at = np.flatnonzero((both >> np.uint64(32)) % np.uint64(turns) == turn) if turns > 1 else np.arange(len(both))
            at = at[ends[np.searchsorted(ends, at + block, "right")] - at - block >= length]
            values.append(both[at])
            places.append(at + block)
        value, place = np.concatenate(values), np.concatenate(places)
        order = np.argsort(value, kind="stable")
        if not len(order):
            continue
        place, equal = place[order], np.diff(value[order]) == 0
        if not later:
            again[place[np.append(equal, False) | np.append(False, equal)]] = True
            continue
        new = np.append(True, ~equal)
        first, passages = place[new][np.cumsum(new) - 1], np.lib.stride_tricks.sliding_window_view(data, length)
        others = np.flatnonzero(~new)
        for at in range(0, len(others), COMPARED_ROWS):
            some = others[at:at + COMPARED_ROWS]
            again[place[some[(passages[place[some]] == passages[first[some]]).all(1)]]] = True
    return np.flatnonzero(again)


def _parts(content: pa.Array, length: int, later: bool = False) -> tuple[np.ndarray, ...]:
    """Parts in which every passage occurs again: piece, first and last start, start of the piece; and the bytes of all."""
    data, ends = _laid_end_to_end(content)
    starts = _repeated_starts(data, ends, length, later)
    text = np.searchsorted(ends, starts, "right")
    text, first, end = _runs(text, starts, starts + 1)
    return text, first, end - 1, np.append(0, ends)[text], data


def repeats_in_pieces(anchor: np.ndarray, ids: np.ndarray, row: np.ndarray, start: np.ndarray, last: np.ndarray,
                      content: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages that another piece holds earlier: the row, and the first and last start."""
    encoded = content.dictionary_encode()
    same = encoded.indices.to_numpy()
    ranked = np.lexsort((start, row, ids))
    rank = np.empty(len(ranked), np.int64)
    rank[ranked] = np.arange(len(ranked))
    by_content = np.lexsort((rank, same))
    leading = by_content[np.append(True, np.diff(same[by_content]) != 0)]  # the first piece of each content
    copies = np.ones(len(row), bool)
    copies[leading] = False
    found = [(row[copies], start[copies], last[copies])]
    # Only anchors with different contents need their suffixes sorted.
    _, group, members = np.unique(anchor[leading], return_inverse=True, return_counts=True)
    mixed = leading[members[group] > 1]
    large = pc.sum(pc.binary_length(content.take(pa.array(mixed)))).as_py() or 0
    if large > LARGE_BYTES:  # one anchor with more than can be sorted at once: passages are compared one by one
        mixed = mixed[np.argsort(rank[mixed])]
    text, first, last, begin, data = _parts(content.take(pa.array(mixed)), length, large > LARGE_BYTES)
    piece = mixed[text]
    if large > LARGE_BYTES:
        found.append((row[piece], start[piece] + first - begin, start[piece] + last - begin))
    elif len(piece):
        texts = [data[a:b + length].tobytes() for a, b in zip(first.tolist(), last.tolist())]
        text, offset, shared = sorted_suffixes(texts, length)
        equal = np.cumsum(shared < length)
        fits = offset <= np.array([len(t) for t in texts])[text] - length
        piece, offset, equal = piece[text[fits]], offset[fits] + (first - begin)[text[fits]], equal[fits]
        by_place = np.lexsort((offset, rank[piece], equal))
        again = by_place[np.append(False, np.diff(equal[by_place]) == 0)]
        at = start[piece[again]] + offset[again]
        found.append((row[piece[again]], at, at))
    return tuple(map(np.concatenate, zip(*found)))


def _settle(length: int):
    """Over pieces sorted by anchor: the ranges of every text that repeat earlier ones."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeats(table: pa.Table) -> pa.RecordBatch:
            copies = table.filter(table.column("content").is_null())
            pieces = table.filter(table.column("content").is_valid()).combine_chunks()
            found = [tuple(copies.column(c).to_numpy() for c in PIECES[2:5])]
            if pieces.num_rows:
                found.append(repeats_in_pieces(*(pieces.column(c).to_numpy() for c in PIECES[:5]),
                                               pieces.column("content").combine_chunks(), length))
            row, start, last = map(np.concatenate, zip(*found))
            ranked = np.lexsort((last, start, row))
            row, start, end = _runs(row[ranked], start[ranked], last[ranked] + 1)
            return pa.RecordBatch.from_arrays([pa.array(row), pa.array(start), pa.array(end + length - 1)],
                                              ["row", "start", "end"])

        held, size = [], 0
        for batch in batches:
            held, size = [*held, batch], size + batch.nbytes
            if size > SORTED_BYTES:
                table = pa.Table.from_batches(held)
                keys = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield repeats(table.slice(0, cut))
                    rest = table.slice(cut).combine_chunks()
                    held, size = rest.to_batches(), rest.get_total_buffer_size()
        if held:
            yield repeats(pa.Table.from_batches(held))

    return run


def _repeated_ranges(rows: DataFrame, length: int) -> DataFrame:
    """``row, start, end`` of the byte ranges that repeat earlier ones; they may overlap."""
    counts = (rows.select("text").mapInArrow(_count_anchors(length), "anchor bigint, n bigint").groupBy("anchor")
              .agg(F.sum("n").alias("n")).where(F.col("n") > 1).checkpoint())
    pieces, repeated = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    shares = 1 + repeated // FILTERED_ANCHORS
    dealt = F.shiftright("anchor", DEALT_SHIFT).bitwiseAND(F.lit(DEALT_BITS)) % shares
    cut = reduce(DataFrame.union, (
        rows.mapInArrow(_cut_pieces(length, HashFilter(counts.where(dealt == share), "anchor"), share, shares),
                        "id bigint, row bigint, start bigint, last bigint, at bigint, content binary")
        for share in range(shares)))
    groups = 1 + pieces * length // SORTED_BYTES
    # The anchor and the last start follow from the content, so they need not travel. Copies have no content and go by row.
    stretch = F.substring("content", F.col("at").cast("int") + 1, F.lit(1 << _doublings(length)))
    anchor = F.when(F.col("content").isNull(), F.col("row")).otherwise(F.xxhash64(stretch))
    return (cut.repartition(groups, anchor).withColumn("anchor", anchor)
            .withColumn("last", F.coalesce("last", F.col("start") + F.octet_length("content") - length)).select(*PIECES).sortWithinPartitions("anchor")
            .mapInArrow(_settle(length), "row bigint, start bigint, end bigint"))


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ranges of each text that touch or overlap.

    No passage is in two ranges, so they end in the order in which they start.
    """
    for batch in batches:
        ranges = batch.column("ranges")
        text, (start, end) = pc.list_parent_indices(ranges).to_numpy(), (c.to_numpy() for c in ranges.flatten().flatten())
        ranked = np.lexsort((end, start, text))
        text, start, end = _runs(text[ranked], start[ranked], end[ranked])
        spans = pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])
        borders = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.ListArray.from_arrays(borders, spans)], ["row", "spans"])


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans of each text out of it."""
    for batch in batches:
        for part in slices(batch, "text"):
            sizes, kept = [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                data = text.encode()
                cuts = [0, *(s[side] for s in spans for side in ("start", "end")), len(data)]
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes, pa.int64()), part.column("spans"),
                                              pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])


def _marked(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """``rows`` with a column ``repeats``: whether ``spans`` has the row. Every task gets one bit for each row."""
    word, bit = F.shiftright("row", 6), F.col("row").bitwiseAND(F.lit(63)).cast("int")
    words = spans.groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits"))
    return (rows.join(F.broadcast(words), word == F.col("word"), "left")
            .withColumn("repeats", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("word", "bits"))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Bytes of every text that lie in a passage which also starts earlier.

    Earlier means in a text with a smaller id or before in the same text; null
    ids come last, and rows with equal ids are ordered by their place in the
    table. Returns ``<id_col>, n_bytes``, the repeated ranges ``spans`` (start
    and end in UTF-8 bytes, as long as can be) and ``kept``, the bytes outside
    them. Null texts count as empty. Ids are integers. ``docs`` is read several
    times and must give its rows in the same order each time, as files and
    stored tables do. ``length`` is at most 254.
    """
    if not 1 <= length <= MOST_LENGTH:
        raise ValueError(f"length must be 1 to {MOST_LENGTH}, not {length}")
    shared_dir(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit((1 << 63) - 1)).alias("id"),
                       F.monotonically_increasing_id().alias("row"), F.col(text_col).cast("string").alias("text"))
    spans = (_repeated_ranges(rows, length).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
             .mapInArrow(_joined, f"row bigint, spans {RANGES}").checkpoint())
    # Only texts with repeats travel to their spans.
    marked = _marked(rows, spans)
    cut = (marked.where("repeats").join(spans, "row").select("id", "text", "spans")
           .mapInArrow(_without, f"id bigint, n_bytes bigint, spans {RANGES}, kept binary"))
    data = F.coalesce("text", F.lit("")).cast("binary")
    whole = marked.where(~F.col("repeats")).select("id", F.octet_length(data).cast("bigint").alias("n_bytes"),
                                                   F.array().cast(RANGES).alias("spans"), data.alias("kept"))
    return cut.union(whole).select(F.when(F.col("id") < (1 << 63) - 1, F.col("id")).alias(id_col), "n_bytes", "spans", "kept")

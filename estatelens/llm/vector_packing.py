"""Packing token sequences by best fit under several capacities at once.

Texts become token pieces, and pieces are packed into sequences that are
limited in tokens, in number of pieces and in attention cost (the sum of the
squared lengths). What a piece takes of each capacity depends on its length
alone, so best fit runs over the counts of each length, a table no longer
than the token limit, and places all pieces of one length in groups of equal
sequences. Spark then numbers the pieces of each length and every piece looks
up its place.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.arrow_text import map_texts
from estatelens.llm.numbering import number_within
from estatelens.session import shared_dir

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
CLOSING_ID = 0


@dataclass(frozen=True)
class Capacities:
    """What one sequence holds, and how much each limit weighs when a sequence is chosen."""

    tokens: int = 2048
    pieces: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)

    def longest_piece(self) -> int:
        return min(self.tokens, int(self.attention ** 0.5))


@functools.cache
def encoder(folder: str):
    """The byte-level vocabulary ``byte_bpe_50k`` of ``folder``."""
    import tiktoken
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@functools.cache
def _plain_encoder(folder: str):
    """The same vocabulary in ``tokenizers``: slower, but without a limit on runs of blanks."""
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> list[int]:
    try:
        return encoder(folder).encode(text, allowed_special="all")
    except ValueError:  # its pattern can't match about a million blanks in a row
        return _plain_encoder(folder).encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, longest: int, folder: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token pieces of every text: ``id, row, piece, start, length, ids_crc32``.

    A text's ids end with a closing id. A longer text is cut into pieces of
    ``longest`` tokens, of which the first may be shorter. ``row`` tells rows
    apart, ``ids_crc32`` is the checksum of the ids as little-endian 32-bit
    numbers.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out, ids, rows = [], batch.column(0), []
        for at, text in enumerate(batch.column(2).to_pylist()):
            tokens = np.array([*token_ids(text or "", folder), CLOSING_ID], "<u4")
            end, piece = len(tokens) % longest or min(longest, len(tokens)), 0
            start = 0
            while start < len(tokens):
                out.append((piece, start, end - start, zlib.crc32(tokens[start:end].tobytes())))
                rows.append(at)
                start, end, piece = end, end + longest, piece + 1
        numbers = np.array(out, np.int64)
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(numbers[:, 0].astype(np.int32)),
             *[pa.array(numbers[:, k]) for k in (1, 2, 3)]], ["id", "row", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                       F.col(text_col).cast("string").alias("text"))
    return map_texts(rows, "text", f"id {kind}, row bigint, piece int, start bigint, length bigint, ids_crc32 bigint", run)


def best_fit(counts: dict[int, int], capacities: Capacities, rule: str = "norm") -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Lengths are placed from the longest down, each piece into a started
    sequence that can take it under every capacity: by ``norm`` the one with
    the smallest weighted residual afterwards, by ``dot`` the one whose
    residual points most in the direction of the piece. Returns rows ``length,
    first rank, copies in a sequence, first sequence, offset``: consecutive
    ranks of a length fill one sequence after the other.
    """
    full = np.array([capacities.tokens, capacities.pieces, capacities.attention], np.int64)
    weights = np.array(capacities.weights)
    # Groups of sequences with equal content: residual capacities, first sequence, number of sequences.
    left, first, size = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, remaining, rank = np.array([length, 1, length * length], np.int64), counts[length], 0
        while remaining:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                residual = left[fits] / full
                score = ((residual - need / full) ** 2 @ weights if rule == "norm"
                         else -(residual * (need / full)) @ weights)
                at = fits[np.argmin(score)]
            else:
                copies = int((full // need).min())
                left = np.vstack([left, full])
                first, size = np.append(first, opened), np.append(size, -(-remaining // copies))
                at, opened = len(left) - 1, opened + int(size[-1])
            copies = int(min((left[at] // need).min(), remaining))
            whole = int(min(size[at], remaining // copies))
            places.append((length, rank, copies, int(first[at]), capacities.tokens - int(left[at][0])))
            if whole < size[at]:  # the rest of the group stays as it was
                left, first = np.vstack([left, left[at]]), np.append(first, first[at] + whole)
                size = np.append(size, size[at] - whole)
            left[at], size[at] = left[at] - copies * need, whole
            rank, remaining = rank + whole * copies, remaining - whole * copies
        keep = left[:, 0] >= 1
        left, first, size = left[keep], first[keep], size[keep]
    return np.array(places, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, folder: str, capacities: Capacities = Capacities(), rule: str = "norm",
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all texts into as few token sequences as best fit finds.

    Returns one row per piece: ``<id_col>, piece, start, length, ids_crc32,
    sequence_id, offset``. Null and empty texts consist of their closing id.
    Repeated rows and null ids are packed like any other row. ``folder`` holds
    the vocabulary and must exist on every executor.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, capacities.longest_piece(), folder, id_col, text_col).checkpoint()
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = best_fit(counts, capacities, rule)
    keys = places[:, 0] << 44 | places[:, 1]
    order = np.argsort(keys)
    keys, places = keys[order], places[order]

    def run(batches):
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = places[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            within = rank - at[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(at[:, 3] + within // at[:, 2]),
                 pa.array(at[:, 4] + within % at[:, 2] * length)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = number_within(pieces, ["length"], ["row", "piece"], "rank").drop("row")
    kind = docs.schema[id_col].dataType.simpleString()
    return ranked.mapInArrow(run, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                  "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)

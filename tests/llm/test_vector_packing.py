"""Packed pieces against the tokenizer itself and against packing piece by piece."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from estatelens.llm.vector_packing import Capacities, best_fit, pack

FOLDER = os.environ["TOKENIZER_DIR"]


def made_up_rows():
    rng = random.Random(5)
    words = ["alpha", "Beta", "été", "don't", "  ", "\n\n", "12345", "###", "<|endoftext|>", "日本", "x" * 50]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 60, 700])))) for i in range(80)]
    rows += [(100, None), (100, None), (None, "no id"), (101, " " * 5000), (102, "a b " * 9000)]
    return rows + [(103 + k, "x" + run * 2_000_000 + "y") for k, run in enumerate([" ", "\n", "a"])]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_pieces_rebuild_every_text(spark, rule):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int").repartition(4)
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    limits = Capacities(tokens=512, pieces=20, attention=512 * 512)
    got = pack(docs, FOLDER, limits, rule).collect()
    expected = []
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range(len(ids) % 512 or 512, len(ids) + 1, 512)] if len(ids) > 512 else [0, len(ids)]
        expected += [(i or -1, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(expected)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512 and len(pieces) <= 20 and sum(n * n for _, n in pieces) <= 512 * 512


def one_by_one(lengths, limits):
    """Best fit of single pieces, longest first."""
    full = np.array([limits.tokens, limits.pieces, limits.attention])
    bins = np.zeros((0, 3), int)
    for n in sorted(lengths, reverse=True):
        need = np.array([n, 1, n * n])
        fits = np.flatnonzero((bins >= need).all(1))
        if not len(fits):
            bins, fits = np.vstack([bins, full]), np.array([len(bins)])
        left = (bins[fits] - need) / full
        bins[fits[np.argmin(left**2 @ np.array(limits.weights))]] -= need
    return len(bins)


@pytest.mark.parametrize("limits", [Capacities(), Capacities(pieces=6), Capacities(attention=1_500_000)])
def test_as_few_sequences_as_piece_by_piece(limits):
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 3000).astype(int) + 1, limits.longest_piece()).tolist()
    counts = {n: lengths.count(n) for n in set(lengths)}
    places = best_fit(counts, limits)
    used = set()
    for n, start, copies, first, _ in places.tolist():
        later = [p[1] for p in places.tolist() if p[0] == n and p[1] > start]
        used |= {first + k // copies for k in range(min(later, default=counts[n]) - start)}
    assert used == set(range(len(used)))
    assert len(used) <= one_by_one(lengths, limits) * 1.01 + 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FOLDER).count() == 0

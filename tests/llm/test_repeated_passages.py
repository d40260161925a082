"""Repeated passages against a set of all passages seen so far, and sorted suffixes against plain sorting."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from estatelens.llm import induced_sorting, repeated_passages


def shared(a, b, cap):
    k = 0
    while k < min(len(a), len(b), cap) and a[k] == b[k]:
        k += 1
    return k


@pytest.mark.parametrize("in_memory", [1 << 20, 5])
def test_suffixes_are_sorted(monkeypatch, in_memory):
    monkeypatch.setattr(induced_sorting.Queues.__init__, "__defaults__", (in_memory,))
    rng = random.Random(1)
    for _ in range(150):
        cap, letters = rng.choice([3, 6, 100]), rng.choice([b"ab", b"abc\0", b"abcdefgh\xff"])
        parts = [bytes(rng.choices(letters, k=rng.randrange(1, 30))) for _ in range(3)]
        texts = [b"".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(1, 8))]
        text, start, prefix = induced_sorting.sorted_suffixes(texts, cap)
        found = [texts[t][s:] for t, s in zip(text, start)]
        assert sorted(found) == sorted(t[s:] for t in texts for s in range(len(t)))
        for one, other, length in zip(found, found[1:], prefix[1:]):
            assert one[:cap] <= other[:cap] and length == shared(one, other, cap)


def plain_result(rows, length):
    seen, out = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            passage = data[k:k + length]
            if passage in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(passage)
        out.append((-1 if i is None else i, len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]),
                    bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


def made_up_rows():
    rng = random.Random(8)
    say = lambda n: "".join(rng.choices("abcdefgh é\n", k=n))
    passages = [say(rng.choice([40, 100, 130, 400])) for _ in range(15)]
    rows = [(i, say(rng.randrange(150)) + rng.choice(passages) + say(rng.randrange(90)) + rng.choice(passages)[:rng.randrange(400)])
            for i in range(150)]
    near = list(say(700))
    for i in range(200, 260):  # copies with one letter changed
        copy = near.copy()
        copy[rng.randrange(700)] = "Z"
        rows.append((i, "".join(copy)))
    rows += [(300 + i, rows[3][1]) for i in range(20)]
    return rows + [(400, "ab" * 900), (401, "x" * 3000), (402, None), (403, ""), (404, say(99)), (None, passages[0] * 3), (405, "ba" * 300)]


@pytest.mark.parametrize("length, sorted_bytes", [(100, 4 << 20), (100, 2000), (7, 4 << 20)])
def test_removed_bytes(spark, monkeypatch, length, sorted_bytes):
    monkeypatch.setattr(repeated_passages, "SORTED_BYTES", sorted_bytes)
    rows = made_up_rows()
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string").repartition(5).checkpoint()
    got = repeated_passages.find_repeats(docs, length=length).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans),
                   bytes(r.kept)) for r in got) == plain_result(rows, length)


def test_repeated_rows_keep_one_copy(spark):
    text = "".join(random.Random(3).choices("abcdef", k=300))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string").checkpoint()
    assert sorted(len(r.kept) for r in repeated_passages.find_repeats(docs).collect()) == [0, 300]


@pytest.mark.parametrize("large_bytes, compared_bytes", [(8 << 20, 2 << 20), (0, 2 << 20), (0, 50_000)])
def test_one_passage_in_many_texts(monkeypatch, large_bytes, compared_bytes):
    """All pieces of one anchor at once: a shared passage between letters that differ everywhere."""
    monkeypatch.setattr(repeated_passages, "LARGE_BYTES", large_bytes)
    monkeypatch.setattr(repeated_passages, "COMPARED_BYTES", compared_bytes)
    rng, length, count = np.random.default_rng(2), 100, 3_000
    shared_part = rng.integers(97, 123, 130).astype(np.uint8)
    texts = rng.integers(97, 123, (count, 190)).astype(np.uint8)
    texts[:, 30:160] = shared_part
    content = pa.array([t.tobytes() for t in texts], pa.binary())
    ids = np.arange(count)
    row, start, last = repeated_passages.repeats_in_pieces(
        np.zeros(count, np.int64), ids, ids, np.full(count, 7), np.full(count, 7 + 90), content, length)
    found = {(r, k) for r, a, b in zip(row.tolist(), start.tolist(), last.tolist()) for k in range(a, b + 1)}
    seen, expected = set(), set()
    for i, text in enumerate(content.to_pylist()):
        for k in range(91):
            passage = hash(text[k:k + length])
            if passage in seen:
                expected.add((i, 7 + k))
            seen.add(passage)
    assert found == expected and len(found) > 30 * count


def test_lengths_that_fit(spark):
    docs = spark.createDataFrame([(1, "ab" * 400)], "doc_id long, text string").checkpoint()
    assert [len(r.kept) for r in repeated_passages.find_repeats(docs, length=254).collect()] == [2]
    with pytest.raises(ValueError):
        repeated_passages.find_repeats(docs, length=255)


def test_empty_table(spark):
    assert repeated_passages.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getPath(): files.apply(i).length() for i in range(files.size()) if "shuffle_" in files.apply(i).getName()}


def test_texts_without_repeats_stay_in_place(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(string.ascii_letters + string.digits, k=20_000)) for _ in range(200)]
    texts[150] += texts[20][:500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).checkpoint()
    before = shuffle_files(spark)
    found = repeated_passages.find_repeats(docs)
    assert {r.doc_id: bytes(r.kept).decode() for r in found.collect()} == dict(enumerate(texts)) | {150: texts[150][:20_000]}
    moved = sum(size for path, size in shuffle_files(spark).items() if path not in before)
    assert 0 < moved < sum(map(len, texts)) / 2


def test_rows_with_spans_are_marked(spark):
    rows = spark.range(0, 200).union(spark.range(5 << 33, (5 << 33) + 200)).toDF("row")
    wanted = {0, 63, 64, 130, (5 << 33) + 63, (5 << 33) + 199}
    spans = spark.createDataFrame([(r,) for r in wanted], "row long")
    assert {r.row for r in repeated_passages._marked(rows, spans).collect() if r.repeats} == wanted


def test_more_anchors_than_one_filter_holds(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FILTERED_ANCHORS", 60)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).checkpoint()
    got = repeated_passages.find_repeats(docs).select("doc_id", "kept").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in got) == [(r[0], r[4]) for r in plain_result(rows, 100)]


def test_anchor_hashes_fill_their_range():
    data = np.random.default_rng(4).integers(97, 123, 200_000).astype(np.uint8)
    hashes = repeated_passages.anchors(data, np.array([len(data)]), 100)[3]
    assert np.histogram(hashes >> np.uint64(60), np.arange(17))[0].min() > len(hashes) / 20

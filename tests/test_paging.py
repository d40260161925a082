"""Pages against slices of the sorted table."""

import random

from estatelens.operators import paging
from estatelens.schemas import struct, L, S


def test_pages_equal_slices(spark, out_dir, monkeypatch):
    monkeypatch.setattr(paging, "SECTION_ROWS", 21)
    schema, ids = struct(("id", L), ("name", S)), random.Random(1).sample(range(-500, 5000), 157)
    table = spark.createDataFrame([(i, f"n{i}") for i in ids], schema).repartition(5)
    stored = paging.write_pages(table, f"{out_dir}/table", "id", limit=7)
    expected = sorted(ids)
    assert sorted((r.page, r.position, r.id) for r in stored.collect()) == [(k // 7 + 1, k % 7 + 1, i) for k, i in enumerate(expected)]
    for page in (1, 3, 4, 23, 24):
        read = paging.read_page(spark, f"{out_dir}/table", schema, page, "id", limit=7)
        assert [r.id for r in read.collect()] == expected[7 * page - 7:7 * page] and len(read.inputFiles()) <= 2
    assert paging.write_pages(table.limit(0), f"{out_dir}/empty", "id").count() == 0

"""Benchmark hits against a plain search for every window in every text."""

import hashlib
import random
import re

from estatelens.llm.winnowing import find_contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_result(docs, items, size=10):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - size + 1)) if words else ():
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    out = []
    for doc, text, *_ in docs:
        words, hit, met = words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                found = windows.get(tuple(words[k:k + n]))
                if found:
                    hit |= set(range(k, k + n))
                    met |= found
        met = sorted(str(m) for m in met if m is not None)
        out.append((-1 if doc is None else doc, len(words), len(hit), len(met), hashlib.sha256(",".join(met).encode()).hexdigest(), bool(hit)))
    return sorted(out)


def made_up_tables():
    rng = random.Random(2)
    vocabulary = ["w%d" % k for k in range(30)] + ["Été", "naïve", "Ω", "X2"]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(rng.choice([10, 14, 40]))) for i in range(30)]
    items += [(40, say(4)), (41, "Only-one"), (42, ""), (43, None), (44, items[0][1]), (None, say(12)), (45, "Solo")]
    docs = [(i, say(rng.choice([0, 3, 9, 200])), "x") for i in range(120)]
    for i in range(120, 200):  # passages of items between other words, in other letters and punctuation
        words = rng.choice(items[:34])[1].split(" ") if i % 4 else ["only", "one"]
        cut = rng.randrange(3)
        docs.append((i, say(30).upper() + " -- " + ",\n".join(words[cut:]) + ". " + say(rng.choice([0, 30])), "y"))
    docs += [(300, None, "z"), (301, "", "z"), (None, "solo", "z"), (302, "solo " * 20_000, "z"), (302, "solo", "z")]
    return docs, items


def test_hits_equal_plain_search(spark):
    docs, items = made_up_tables()
    frame = spark.createDataFrame(docs, "doc_id long, text string, item string").repartition(3)
    got = find_contamination(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = plain_result(docs, items)
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got) == expected
    assert sum(r[-1] for r in expected) > 40


def test_contaminated_documents_go(spark):
    docs, items = made_up_tables()
    frame = spark.createDataFrame(docs[:200], "doc_id long, text string, item string")
    kept = remove_contaminated(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in plain_result(docs[:200], items) if not r[-1]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in find_contamination(docs, items).collect()] == [(1, 2, 0, 0)]
    assert find_contamination(docs.limit(0), items).count() == 0

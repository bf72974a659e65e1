"""Benchmark matches against a plain search of every window in every document."""

import hashlib
import random
import re

from tarmac.llm import decontaminate
from tarmac.llm.decontaminate import benchmark_matches, remove_contaminated


def words_of(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(doc, items, size):
    words, hit, names = words_of(doc), set(), set()
    for name, text in items:
        item = words_of(text)
        n = min(size, len(item))
        for j in range(len(item) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == item[j:j + n]:
                    hit.update(range(i, i + n))
                    names.add(name)
    names.discard(None)
    joined = ",".join(sorted(str(n) for n in names))
    return len(words), len(hit), len(names), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)


def made_up_texts(seed):
    """Documents of few different words with item passages copied into some."""
    r = random.Random(seed)
    words = ["a", "b", "C1", "dé", "éE", "f", "g", "日本"]
    items = [(i, " ".join(r.choices(words, k=r.choice([0, 1, 4, 9, 10, 11, 30])))) for i in range(12)]
    items += [(3, "a b f g a b f g"), (None, "g g g f f f a a a b"), (50, None), (51, "only here")]
    docs = []
    for i in range(60):
        parts = r.choices(["zz", "--", "q\x00r", *words], k=r.choice([0, 3, 40]))
        for _ in range(r.choice([0, 1, 3])):
            item = (r.choice(items)[1] or "").split()
            at = r.randrange(len(parts) + 1)
            parts[at:at] = item[r.randrange(3):]
        docs.append((i, ", ".join(parts)))
    return [*docs, (None, None), (7, "a b f g a b f g"), (7, "a b f g a b f g"), (90, "zz " * 300_000)], items


def test_hits_equal_plain_search(spark, monkeypatch):
    rows, items = made_up_texts(5)
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = sorted(((i, *expected(text, items, 10)) for i, text in rows), key=str)
    for block in (decontaminate.BLOCK_WORDS, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        got = benchmark_matches(docs, benchmark, ["doc_id"]).drop("matches").collect()
        assert sorted((tuple(r) for r in got), key=str) == want


def test_longest_matches_and_removal(spark):
    item = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"x {item} y", "k"), (2, "x " + " ".join(item.split()[5:17]), None), (3, " ".join(item.split()[:9]), "k"), (4, None, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, matches string")
    benchmark = spark.createDataFrame([(8, item)], "item_id long, text string")
    got = {r[0]: [tuple(m) for m in r[1]] for r in benchmark_matches(docs.drop("matches"), benchmark, ["doc_id"]).select("doc_id", "matches").collect()}
    assert got == {1: [(1, 30, "8")], 2: [(1, 12, "8")], 3: [], 4: []}
    clean = remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(tuple(r) for r in clean.collect()) == [rows[2], rows[3]]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 4
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0

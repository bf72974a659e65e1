"""Near-duplicate components against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from tarmac.llm import jaccard, storage
from tarmac.llm.jaccard import near_duplicates


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = [(i, shingles(text, size)) for i, text in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            root[max(find(i), find(j))] = min(find(i), find(j))
    return {(i, len(s), find(i)) for i, s in sets}


def varied_copies(seed):
    """Made-up texts: unrelated ones, exact copies, copies with a few changed words, a passage that many share."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(r.choices(words, k=25))
    rows = []
    for _ in range(12):
        base = r.choices(words, k=r.choice([3, 12, 60, 90]))
        for _ in range(r.choice([1, 2, 14])):
            copy = list(base)
            for _ in range(r.choice([0, 0, 1, 1, 2, 3, 5])):
                at = r.randrange(len(copy))
                copy[at:at + 1] = r.choice([[], [r.choice(words)], [r.choice(words), copy[at].upper()]])
            rows.append(" ".join(copy) + ("\n" + passage if r.random() < 0.3 else ""))
    rows += [None, "", " \t\n", "one", "ONE", "two words", "two\vwords", "É é", "é é", "x" * 200_000]
    r.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size, percent, seed", [(3, 90, 1), (5, 80, 2), (1, 60, 3)])
def test_components_equal_all_pairs(spark, size, percent, seed):
    rows = varied_copies(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, shingle=size, percent=percent).collect()
    assert {tuple(r) for r in got} == expected(rows, size, percent)
    assert len(got) == len(rows)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f", 1), (4, "a b c d e f", 2), (4, "g h i j k l", 3), (7, "a b c d e f", 4), (7, "a b c d e f", 4), (9, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id int")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(4, 2, 4), (4, 2, 4), (7, 2, 4), (7, 2, 4), (9, 0, 9), (None, 2, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_prefixes_are_not_repeated_for_each_of_their_shingles(spark, monkeypatch):
    """Room on disk would grow with the square of a text's length."""
    plans = {}

    def stored(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return storage.stored(df, name)

    monkeypatch.setattr(jaccard, "stored", stored)
    near_duplicates(spark.createDataFrame(varied_copies(4), "doc_id long, text string"), shingle=3, percent=90)
    exploded = re.findall(r"Generate posexplode\(prefix#\d+\), (.*)", plans["hub-postings"])
    assert exploded and all(x.startswith("[") for x in exploded), "the exploded rows keep the prefix"
    assert "Generate" not in plans["postings"], "prefixes are exploded again for each hub"


def test_common_passages_bring_no_comparisons(spark, monkeypatch):
    """Sets that share only a passage would be compared more often the more of them there are."""
    tables = {}

    def stored(df, name):
        tables[name] = storage.stored(df, name)
        return tables[name]

    monkeypatch.setattr(jaccard, "stored", stored)
    passage = " ".join(f"common{i}" for i in range(30))
    texts = [" ".join(f"w{i}-{k}" for k in range(60 + 10 * i)) + f" {passage}" + end for i in range(20) for end in ("", f" end{i}")]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=3, percent=80).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(40)}
    assert tables["hub-overlaps"].count() == 40

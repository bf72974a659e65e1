"""Counts and verdicts against plain Python."""

import random
import re
from collections import Counter

from tarmac.llm.quality import default_rules, judge_quality, keep_good


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_and_base_rule_equal_plain_python(spark):
    r = random.Random(4)
    rows = [(i, r.choice([" ", "\n", "\t \v"]).join(r.choices(["a", "b", "é|", "\u00a0", "#c"], k=r.choice([0, 4, 5, 9, 12, 60])))) for i in range(150)]
    rows += [(None, None), (200, ""), (201, " \n\n "), (202, "x\n" * 5 + "y\r\ny\r"), (203, "word " * 30_000), (203, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = judge_quality(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        want = counts(row.text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row.base_failed and row.kept)


def test_rules_reject_junk_and_keep_prose(spark):
    prose = "The river rises early in spring, and the old mill by the bridge begins to turn again.\nNobody minds the noise."
    bad = [prose.replace(" ", "*** "), prose.upper(), "\n".join(["same words on every line"] * 2 + ["other"] * 2 + [prose]), " ".join("12345678" for _ in range(4)) + " 1 2 3 4 5 6 7 8", None]
    rows = [(1, prose, 5), *((i + 2, text, None) for i, text in enumerate(bad))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    kept = keep_good(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [rows[0]]
    assert keep_good(docs.limit(0)).count() == 0
    for name, rule in default_rules().items():
        alone = judge_quality(docs.select("doc_id", "text"), {name: rule}).where("doc_id = 1 and kept")
        assert alone.count() == 1

"""Line removal against a comparison of every line with all earlier ones."""

import random
import re

from tarmac.llm.line_dedup import dedup_lines


def words_of(line):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))


def within_one_word(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def expected(rows, min_words):
    seen, result = [], []
    for doc, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = words_of(line)
            near = [other for other in seen if min(len(words), len(other)) >= min_words and within_one_word(words, other)]
            if not words or not near and words not in seen:
                kept.append(line)
            seen.append(words)
        result.append((doc, "\n".join(kept), text.count("\n") + 1 - len(kept)))
    return result


def made_up_lines(seed):
    """Documents of lines over few words, many of them one or two words apart."""
    r = random.Random(seed)
    bases = [r.choices("abcdeé", k=n) for n in (0, 2, 3, 4, 5, 6, 7, 12, 13)]
    rows = []
    for i in range(70):
        lines = []
        for _ in range(r.choice([1, 2, 6])):
            line = list(r.choice(bases))
            for _ in range(r.choice([0, 1, 1, 2, 3])):
                at = r.randrange(len(line) + 1)
                line[at:at + r.randrange(2)] = r.choice([[], [r.choice("abcdXYZ")]])
            lines.append("  ".join(line) + r.choice(["", "\t", "\r"]))
        rows.append((i, "\n".join(lines)))
    return rows


def test_removed_lines_equal_plain_comparison(spark):
    for seed, min_words in ((1, 3), (2, 5), (3, 2)):
        rows = made_up_lines(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = sorted(tuple(r) for r in dedup_lines(docs, min_words=min_words).collect())
        assert got == expected(rows, min_words)


def test_short_copies_go_and_short_near_copies_stay(spark):
    rows = [(1, "Read more\n\nShare this page"), (2, "read more\n\nShare that page\nRead"), (3, "Share this page\nRead  more")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(1, rows[0][1], 0), (2, "\nShare that page\nRead", 1), (3, "", 2)]


def test_copies_in_documents_without_id_go(spark):
    text = "one two three four five six seven eight nine ten\nshort line"
    docs = spark.createDataFrame([(None, text)] * 6 + [(None, f"{text}\nnew {i}") for i in range(3)], "doc_id long, text string").repartition(4)
    got = [r.text for r in dedup_lines(docs).collect()]
    lines = [line for text in got for line in text.split("\n") if line]
    assert len(got) == 9 and sorted(lines) == sorted([*text.split("\n"), "new 0", "new 1", "new 2"])


def test_odd_rows(spark):
    a, b = "one two three four five", "six seven eight nine ten"
    rows = [(None, f"{a}\n{b}", 1), (4, a, 2), (4, a, 2), (4, f"{b}\n", 3), (9, None, 4), (10, "", 5), (11, "w " * 200_000, 6), (12, a.upper() + "\nshort", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line int")
    got = dedup_lines(docs, min_words=5)
    assert got.columns == ["doc_id", "text", "line", "n_removed"]
    assert sorted((r.line, r.text, r.n_removed) for r in got.collect()) == [
        (1, "", 2), (2, "", 1), (2, a, 0), (3, f"{b}\n", 0), (4, None, 0), (5, "", 0), (6, "w " * 200_000, 0), (7, "short", 1)]
    assert got.count() == 8 and dedup_lines(docs.limit(0)).count() == 0

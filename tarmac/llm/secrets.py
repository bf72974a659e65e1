"""Credentials left in texts: wide pattern matching, then a random forest that removes false findings.

Every long run of key-like characters is a candidate, and so is whatever a text assigns
to a credential's name or quotes after it. What a pattern can't tell, a
forest judges from its length, how its characters follow each other, how much of it
are dictionary words, whether it looks like a path, and the words around it. The
forest learns from findings that were labelled true or false.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Twelve key-like characters or more, a digit among them, and base64 padding.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.@-])(?=[A-Za-z+/_.@-]*[0-9])[A-Za-z0-9+/_.@-]{12,}={0,2}")
#: What credentials are called.
CREDENTIAL = r"(?:token|secret|password|passwd|passphrase|pwd|(?:api|access|private|secret)[ _-]?key|credential)s?"
#: A value in quotes after a credential's name, or one assigned to it without quotes, less closing punctuation.
NAMED = re.compile(
    CREDENTIAL + r"""["']?(?:\s*(?:=>|:=|[:=])\s*|\s+(?:is\s+)?(?=["']))"""
    r"""(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?([^\s"']*[^\s"',;:)\]}>]))""", re.I)
#: Every credential's name has one of these; most texts have none and need no closer look.
NAME_PARTS = ("token", "secret", "passw", "passphrase", "pwd", "key", "credential")
WORD = re.compile(r"[^\W\d_]+")
#: Characters before and after a candidate in which its neighbouring words lie.
NEAR = 60
#: Neighbouring words are told apart by a hash into this many places.
PLACES = 64
#: Labelled findings of each kind that the forest learns from, at most.
TRAINING_ROWS = 5000
FINDINGS = "doc_id bigint, start bigint, value string, before string, after string, features array<double>"


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def _covered(value: str, words: frozenset[str], longest: int) -> int:
    """Letters of ``value`` inside dictionary words, longest first from the left."""
    covered = 0
    for run in WORD.findall(value.lower()):
        at = 0
        while at < len(run):
            size = next((n for n in range(min(longest, len(run) - at), 3, -1) if run[at:at + n] in words), 0)
            covered += size
            at += size or 1
    return covered


def features(value: str, before: str, after: str, words: frozenset[str], longest: int) -> list[float]:
    """What the forest knows of a candidate between two pieces of text."""
    steps = [0.0] * 16
    for a, b in pairwise(value):
        steps[4 * _kind(a) + _kind(b)] += 1 / (len(value) - 1)
    path = [value.count("/") / len(value), value.count(".") / len(value), float("@" in value), float(value.startswith("//") or before.endswith("://"))]
    near = [0.0] * (2 * PLACES)
    for first, found in ((0, WORD.findall(before.lower())[-2:]), (PLACES, WORD.findall(after.lower())[:1])):
        for word in found:
            near[first + zlib.crc32(word.encode()) % PLACES] = 1.0
    return [float(len(value)), len(set(value)) / len(value), _covered(value, words, longest) / len(value), *steps, *path, *near]


def _spans(text: str) -> list[tuple[int, int]]:
    """Where candidates begin and end, in order."""
    spans, lower = {found.span() for found in CANDIDATE.finditer(text)}, text.lower()
    if any(part in lower for part in NAME_PARTS):
        spans.update(found.span(found.lastindex) for found in NAMED.finditer(text))
    return sorted(spans)


def find_candidates(docs: DataFrame, dictionary: Iterable[str], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per candidate: ``doc_id``, ``start`` (code points before it), ``value``, the text ``before`` and ``after`` it, ``features``.

    ``dictionary`` holds the common words, of four letters or more. It goes to every
    task, so it should be a vocabulary, not all words of a corpus. Null and empty
    texts have no candidates; rows that repeat are searched each on its own.
    """
    words = frozenset(w.lower() for w in dictionary if len(w) > 3)
    shared = docs.sparkSession.sparkContext.broadcast((words, max(map(len, words), default=0)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                for start, end in _spans(text):
                    value, around = text[start:end], (text[max(0, start - NEAR):start], text[end:end + NEAR])
                    rows.append((doc_id, start, value, *around, features(value, *around, *shared.value)))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.float64())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "value", "before", "after", "features"])

    return docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(search, FINDINGS)


def train_forest(findings: DataFrame, label: str = "is_secret", rows: int = TRAINING_ROWS) -> RandomForestClassificationModel | None:
    """Fit the forest to labelled candidates; without a finding of either kind there is nothing to tell apart, and no forest.

    It learns from at most ``rows`` findings of each kind, taken in the order of a hash
    of their place. Findings without label are left out.
    """
    order = F.xxhash64("doc_id", "start", "value")
    known = findings.select(array_to_vector("features").alias("features"), F.col(label).cast("double").alias("label"), order.alias("order"))
    kinds = [known.where(F.col("label") == k).orderBy("order").limit(rows) for k in (0, 1)]
    sample = kinds[0].union(kinds[1]).select("features", "label").persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=40, maxDepth=8, featureSubsetStrategy="onethird", seed=7).fit(sample)
    finally:
        sample.unpersist()


def judge_findings(findings: DataFrame, forest: RandomForestClassificationModel | None) -> DataFrame:
    """Add ``score``, the forest's share for a secret, and ``is_secret``, whether that is half or more.

    Without a forest nothing tells a finding from a false one: all stay, with a null score.
    """
    if forest is None:
        return findings.withColumns({"score": F.lit(None).cast("double"), "is_secret": F.lit(True)})
    kept = [c for c in findings.columns if c not in ("score", "is_secret")]
    judged = forest.transform(findings.select(*kept, array_to_vector("features").alias("_vector")).withColumnRenamed("features", "_list").withColumnRenamed("_vector", "features"))
    score = vector_to_array("probability")[1]
    return judged.select(*("_list" if c == "features" else c for c in kept), score.alias("score"), (score >= 0.5).alias("is_secret")).withColumnRenamed("_list", "features")

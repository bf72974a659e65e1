"""Language identification with a string kernel.

The kernel of two texts is the share of byte n-grams of one to three bytes (a blended
spectrum, each counted once) that both have, scaled by their numbers. A bounded
sample of labelled texts serves as landmarks (Nyström approximation); kernel ridge
regression is fitted once per language against the rest. The landmarks and the
regression fold into one matrix, so batches of texts are scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import chunks

#: n-grams are hashed to so many features.
FEATURES = 1 << 15
#: Texts scored in one product.
ROWS = 64
#: ASCII letters as small ones, all other ASCII characters as a space, other bytes as they are.
LETTERS = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)
LETTERS[128:] = np.arange(128, 256)


def ngrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, presence of each feature per row) of consecutive rows."""
    for first, end, data, bounds in chunks(texts):
        letters = np.append(LETTERS[data], np.zeros(2, np.uint32))
        row = np.repeat(np.arange(end - first), np.diff(bounds))
        left = bounds[1:][row] - np.arange(len(data))
        codes, gram = [], np.zeros(len(data), np.uint32)
        for n in range(3):
            gram = (gram + letters[n:n + len(data)] + np.uint32(1)) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
            codes.append(gram % np.uint32(FEATURES))
        for begin in range(0, end - first, ROWS):
            part = slice(bounds[begin], bounds[min(begin + ROWS, end - first)])
            present = np.zeros((min(ROWS, end - first - begin), FEATURES), np.float32)
            for n, code in enumerate(codes):
                whole = left[part] > n
                present[row[part][whole] - begin, code[part][whole]] = 1
            yield first + begin, present


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        return present @ self.weights / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def train_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
                         per_language: int = 200, landmarks: int = 60, ridge: float = 1e-3) -> LanguageModel:
    """Fit on at most ``per_language`` texts of each language, the first by a hash of their ids; ``landmarks`` of them are landmarks.

    Rows whose text or language is null are left out. Without any, the model knows no language.
    """
    rows = labelled.select(F.xxhash64(id_column).alias("place"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where("text is not null and lang is not null")
    chosen = rows.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place"))).where(F.col("n") <= per_language)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, present in ngrams(batch.column(0)):
                bits = np.packbits(present > 0, axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(bits)), batch.column(2).slice(first, len(bits)), pa.array([b.tobytes() for b in bits], pa.binary())], names=["lang", "n", "bits"])

    sample = chosen.select("text", "lang", "n").mapInArrow(read, "lang string, n int, bits binary").toPandas().sort_values(["lang", "n"])
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    present = np.unpackbits(np.frombuffer(b"".join(sample["bits"]), np.uint8).reshape(len(sample), -1), axis=1).astype(np.float32)
    scaled = present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
    marks = scaled[(sample["n"] <= landmarks).to_numpy()]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values[-1]
    project = vectors[:, used] / np.sqrt(values[used])
    mapped = (scaled @ marks.T) @ project
    # Each language weighs the same, however many of its texts there are.
    weight = 1 / sample.groupby("lang")["n"].transform("size").to_numpy()
    wanted = (sample["lang"].to_numpy()[:, None] == np.array(languages)).astype(np.float64)
    solved = np.linalg.solve((mapped * weight[:, None]).T @ mapped + ridge * np.eye(mapped.shape[1]), (mapped * weight[:, None]).T @ wanted)
    return LanguageModel(languages, (marks.T @ (project @ solved)).astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id as ``doc_id``, ``lang_pred`` and ``score`` (0 to 1), judged on the whole text.

    A null text, or one without letters, is ``und`` with score 0, and so is every
    text for a model without languages. Rows that repeat are judged each on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, "und"], object)
        for batch in batches:
            texts = batch.column(1)
            for first, present in ngrams(texts):
                scores = np.append(shared.value.scores(present), np.full((len(present), 1), -np.inf), axis=1)
                best = scores.argmax(1)
                score = np.clip(scores[np.arange(len(best)), best].astype(np.float64), 0, 1)
                for i in range(len(best)):
                    if not any(map(str.isalpha, texts[first + i].as_py() or "")):
                        best[i], score[i] = len(names) - 1, 0
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(best)), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(read, "doc_id bigint, lang_pred string, score double")

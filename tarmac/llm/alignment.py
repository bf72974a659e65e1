"""Aligning the tokens of two tokenizers over a corpus: which ids stand for the same bytes, and how often.

Where tokens of both end at the same byte, a text falls into groups. Most groups are one
token each with the same bytes, so an array from each id of the first tokenizer to the
id of the second with the same bytes is made once; such links are counted in vectors as
long as the vocabulary. Only the other links are shuffled as pairs.

No token of either reaches into a space after a letter, so a text is the sequence of its
words, each with the white space before it. Every different word of the corpus is encoded
and aligned once, and each block of texts gets back what was found for its words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.blocks import block_number, by_block, with_values
from tarmac.llm.storage import stored

SPACE = "▁"
#: Unicode's white space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_RUN = re.compile(f"[{WHITE}][{WHITE}]")
BREAK = re.compile(f"(?<=[^{WHITE}])(?=[ \n])")
#: Two to these powers rows make a block of texts, and one of words.
BLOCK_BITS, WORD_BITS = 13, 16
BATCH = 4096
#: So many of the most frequent words, which nearly every block has, go to all tasks at once instead of to each block.
FREQUENT = 100_000
#: Groups are written with 13 characters, so two of them fit in a byte.
PACK, UNPACK = str.maketrans(",|;", "abc"), str.maketrans("abc", ",|;", "f")


def words_of(text: str) -> list[str]:
    """A space and the text, cut before each space or line feed that follows other than white space."""
    text = " " + text
    if "\0" in text or WHITE_RUN.search(text):
        return BREAK.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]


class TokenizerPair:
    """A byte-level tokenizer (A) and a SentencePiece model with byte fallback (B)."""

    def __init__(self, a_file: str, b_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write printable characters of Latin-1 as they are and the other bytes from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
        a_bytes = {i: bytes(map(letter.get, token)) for token, i in self.a.get_vocab(with_added_tokens=False).items() if all(c in letter for c in token)}
        b = self.b
        b_bytes = {i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(b.get_piece_size()) if not b.is_control(i)}
        self.n_a, self.n_b = max(a_bytes) + 1, b.get_piece_size()
        self.a_size, self.b_size = ([len(names.get(i, b"")) for i in range(n)] for names, n in ((a_bytes, self.n_a), (b_bytes, self.n_b)))
        by_bytes = {name: i for i, name in sorted(b_bytes.items(), key=lambda x: (not b.is_byte(x[0]), x[0]))}
        #: For each A id the B id of the same bytes, or -1.
        self.same = np.array([by_bytes.get(a_bytes.get(i), -1) for i in range(self.n_a)])

    def keeps(self, text: str) -> bool:
        """Whether both tokenizers' tokens spell a space and the text."""
        return SPACE not in text and self.b.normalize(text) == SPACE + text.replace(" ", SPACE)

    def encode(self, words: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of each word. SentencePiece puts a space before a text; a line feed, which is always a token, keeps it from the word."""
        first = self.a.encode_batch_fast(words, add_special_tokens=False)
        second = self.b.encode(["\n" + word for word in words], num_threads=1)
        for a, b in zip(first, second):
            yield a.ids, b[2:]

    def align(self, a: list[int], b: list[int]) -> tuple[str, list[int]]:
        """The groups as text, and every link of two tokens that share a byte, as A id * ``n_b`` + B id."""
        groups, links, i, j = [], [], 0, 0
        first_i, first_j, a_end, b_end = 0, 0, self.a_size[a[0]], self.b_size[b[0]]
        while True:
            links.append(a[i] * self.n_b + b[j])
            if a_end == b_end:
                groups.append(f"{','.join(map(str, a[first_i:i + 1]))}|{','.join(map(str, b[first_j:j + 1]))}")
                i, j = i + 1, j + 1
                if i == len(a) or j == len(b):
                    break
                first_i, first_j = i, j
                a_end, b_end = a_end + self.a_size[a[i]], b_end + self.b_size[b[j]]
            elif a_end < b_end:
                i += 1
                a_end += self.a_size[a[i]]
            else:
                j += 1
                b_end += self.b_size[b[j]]
        if i < len(a) or j < len(b):
            raise ValueError(f"the tokenizers spell {a} and {b} differently")
        return ";".join(groups), links


def packed_groups(groups: str) -> bytes:
    return bytes.fromhex(groups.translate(PACK) + "f" * (len(groups) % 2))


def unpacked_groups(packed: bytes) -> str:
    return packed.hex().translate(UNPACK)


def _block_words(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """(block, word, n): each block's different words and how often it has them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, current, words = TokenizerPair(a_file, b_file), None, Counter()

        def ended() -> Iterator[pa.RecordBatch]:
            names, counts = list(words), list(words.values())
            for first in range(0, len(names), 50_000):
                some = names[first:first + 50_000]
                yield pa.RecordBatch.from_arrays([pa.repeat(current, len(some)), pa.array(some), pa.array(counts[first:first + 50_000])], names=["block", "word", "n"])

        for number, batch in by_block(batches):
            if number != current:
                yield from ended()
                current, words = number, Counter()
            for text in batch.column("text"):
                if (text := text.as_py()) and pair.keeps(text):
                    words.update(words_of(text))
        yield from ended()

    return docs.mapInArrow(read, "block bigint, word string, n bigint")


def _aligned(words: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Every different word with its groups and links."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(a_file, b_file)
        for batch in batches:
            for first in range(0, len(batch), BATCH):
                some = batch.slice(first, BATCH)
                a, b = zip(*pair.encode(some.column("word").to_pylist()))
                groups, links = zip(*map(pair.align, a, b))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array(map(len, a), pa.int32()), pa.array(map(packed_groups, groups)), pa.array(links, pa.list_(pa.int64()))], names=["word", "n", "n_a", "groups", "links"])

    return words.mapInArrow(read, "word string, n bigint, n_a int, groups binary, links array<bigint>")


def _same_counts(words: DataFrame, same: np.ndarray, n_b: int) -> np.ndarray:
    """How often each A id is linked with the B id of the same bytes, added up in one vector per task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(same), np.int64)
        for batch in batches:
            lists = batch.column("links")
            links, n = lists.flatten().to_numpy(), np.repeat(batch.column("n").to_numpy(), lists.value_lengths().to_numpy())
            a = links // n_b
            fit = same[a] == links % n_b
            np.add.at(counts, a[fit], n[fit])
        a = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(counts[a])], names=["a", "n"])

    counts = np.zeros(len(same), np.int64)
    for x in words.select("n", "links").mapInArrow(read, "a bigint, n bigint").groupBy("a").agg(F.sum("n").alias("n")).collect():
        counts[x.a] = x.n
    return counts


def _other_links(words: DataFrame, same: np.ndarray, n_b: int) -> DataFrame:
    """(block, link, n): each block's links of ids with different bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in by_block(batches):
            lists = batch.column("links")
            links, n = lists.flatten().to_numpy(), np.repeat(batch.column("n").to_numpy(), lists.value_lengths().to_numpy())
            other = same[links // n_b] != links % n_b
            link, which = np.unique(links[other], return_inverse=True)
            total = np.zeros(len(link), np.int64)
            np.add.at(total, which, n[other])
            yield pa.RecordBatch.from_arrays([pa.repeat(number, len(link)), pa.array(link), pa.array(total)], names=["block", "link", "n"])

    found = words.select("block", "n", "links").mapInArrow(read, "block bigint, link bigint, n bigint")
    return found.groupBy("block", "link").agg(F.sum("n").alias("n"))


def _judged(words: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Each word's counts: A tokens, links, links that are their B id's most frequent, and the sum of all links' counts."""
    same, n_b = pair.same, pair.n_b
    same_counts = _same_counts(words, same, n_b)
    listed = stored(_other_links(words, same, n_b), "links-by-block")
    counted = stored(listed.groupBy("link").agg(F.sum("n").alias("count")), "links")
    best = np.zeros(n_b + 1, np.int64)
    np.maximum.at(best, same, same_counts)
    for x in counted.groupBy((F.col("link") % n_b).alias("b")).agg(F.max("count").alias("count")).collect():
        best[x.b] = max(best[x.b], x["count"])
    shared = words.sparkSession.sparkContext.broadcast((same, same_counts, best))

    def prepare(found: pa.Table):
        same, same_counts, best = shared.value
        order = np.argsort(known := found["link"].to_numpy())
        known, counts = np.append(known[order], -1), np.append(found["count"].to_numpy()[order], 0)

        def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = batch.column("links")
            links, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            a, b = links // n_b, links % n_b
            at = np.searchsorted(known[:-1], links)
            count = np.where(same[a] == b, same_counts[a], np.where(known[at] == links, counts[at], 0))
            if (count == 0).any():
                raise ValueError("a link has no count")
            first = np.cumsum(size) - size
            sums = [np.add.reduceat(x, first) for x in ((count == best[b]).astype(np.int64), count)]
            return pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("word", "n", "n_a", "groups")), pa.array(size), *map(pa.array, sums)], names=["word", "n", "n_a", "groups", "n_links", "n_best", "count_sum"])

        return judged

    values = listed.select("block", "link").join(counted, "link")
    return with_values(words.select("block", "word", "n", "n_a", "groups", "links"), values, prepare, "word string, n bigint, n_a int, groups binary, n_links int, n_best bigint, count_sum bigint")


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and how its tokens by two tokenizers match.

    ``a_file`` is a byte-level tokenizer of the ``tokenizers`` library, ``b_file`` a
    SentencePiece model with byte fallback; every executor has both. Both encode a space
    and the text, and take the strings of special tokens for text. ``n_a`` and ``n_b``:
    tokens; ``n_groups``: stretches between bytes where tokens of both end; ``n_links``:
    pairs of tokens that share a byte. A pair of ids counts as often as the corpus links
    it: ``n_best`` links have the highest count of their B id (ties included), and
    ``count_sum`` adds up all links' counts. ``groups_sha256`` is that of the groups
    written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those that SentencePiece spells differently, have no tokens:
    zeros and an empty ``groups_sha256``. Rows that repeat are all returned; other columns
    are ignored. Rows must have the same order each time they are read, as from files.
    """
    pair = TokenizerPair(a_file, b_file)
    docs = docs.select(block_number(BLOCK_BITS).alias("block"), F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    listed = stored(_block_words(docs.select("block", "text"), a_file, b_file), "block-words")
    words = stored(_aligned(listed.groupBy("word").agg(F.sum("n").alias("n")), a_file, b_file), "aligned-words")
    judged = stored(_judged(words.withColumn("block", block_number(WORD_BITS)), pair), "judged-words")
    frequent = judged.orderBy(F.desc("n"), "word").limit(FREQUENT).drop("n").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    rare = listed.select("block", "word").join(F.broadcast(docs.sparkSession.createDataFrame(frequent.select(["word"]))), "word", "left_anti")
    values = rare.join(judged.drop("n"), "word")

    def prepare(found: pa.Table):
        own = TokenizerPair(a_file, b_file)
        found = pa.concat_tables([found.select(shared.value.column_names), shared.value.cast(found.select(shared.value.column_names).schema)])
        number = {word: i for i, word in enumerate(found["word"].to_pylist())}
        groups = [unpacked_groups(x) for x in found["groups"].to_pylist()]
        n_groups = np.array([x.count(";") + 1 for x in groups], np.int64)
        n_a, n_links, n_best, count_sum = (found[k].to_numpy().astype(np.int64) for k in ("n_a", "n_links", "n_best", "count_sum"))
        # From one link of a group to the next, one of its tokens gives way to the following one.
        sums = np.stack([n_a, n_links + n_groups - n_a, n_groups, n_links, n_best, count_sum], axis=1)

        def matched(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, digests = np.zeros((len(batch), 6), np.int64), [""] * len(batch)
            for i, text in enumerate(batch.column("text")):
                if (text := text.as_py()) and own.keeps(text):
                    at = [number[word] for word in words_of(text)]
                    rows[i] = sums[at].sum(0)
                    digests[i] = hashlib.sha256(";".join([groups[k] for k in at]).encode()).hexdigest()
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in rows.T), pa.array(digests)], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

        return matched

    return with_values(docs, values, prepare, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string")

"""SentencePiece encoding by a relational lattice, and decoding.

Texts are cut where no piece of the model can reach across. Each different segment is
encoded once: its substrings up to the longest piece's length are joined to the piece
table, the matches are the edges of the segment's lattice, and Spark's ``aggregate``
folds them into the segment's pieces. Every block of documents gets back the segments
that it has.

The models this serves are byte-pair models. Their encoding is not the path of highest
total score: it joins neighbours in order of the joint piece's rank. As every piece's
own parts rank before it, one pass over the edges by rank gives the same pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.blocks import ROWS, block_number, by_block, with_values
from tarmac.llm.words import hash_strings, spans

SPACE = "▁"
#: Letters or other characters, with the space before them; no piece mixes the two.
SEGMENT = regex.compile(r"▁*(?:[\p{L}\p{M}]+|[^\p{L}\p{M}▁]+|)", regex.V1)
#: Longer segments, and those after several spaces, are encoded where they stand: the fold takes time with the square of the length, and pieces of spaces have no rank.
LONGEST = 48

#: Two to this power consecutive rows make a block, whose different words one task holds.
BLOCK_BITS = 13


def _processor(model_file: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def _pieces(spark: SparkSession, model_file: str) -> DataFrame:
    """(piece, rank) of the model's pieces of two characters or more. Its size is that of the vocabulary."""
    model = _processor(model_file)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    names = [(model.id_to_piece(i), -model.get_score(i)) for i in plain]
    mixed = [name for name, _ in names if not SEGMENT.fullmatch(name)]
    if mixed:
        raise ValueError(f"pieces reach across segments, such as {mixed[:3]}")
    shared = set(_shared(pa.array([name for name, _ in names], pa.string())).to_pylist())
    return spark.createDataFrame([x for x in names if len(x[0]) > 1 and x[0] in shared], "piece string, rank double")


def _folded(segment: Column, edges: Column) -> Column:
    """The segment's pieces: edges (rank, start, end) in order join the two parts that they span, if those are neighbours."""

    def join(cuts: Column, edge: Column) -> Column:
        at = F.array_position(cuts, edge["start"]).cast("int")
        return F.when((at > 0) & (F.get(cuts, at + 1) == edge["end"]), F.array_remove(cuts, F.get(cuts, at))).otherwise(cuts)

    cuts = F.aggregate(edges, F.sequence(F.lit(0), F.length(segment)), join)
    return F.transform(F.array(cuts), lambda c: F.transform(F.slice(c, 1, F.size(c) - 1), lambda start, i: F.substring(segment, start + 1, F.get(c, i + 1) - start)))[0]


def encode_segments(segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """(segment, blocks, pieces) of the different ``segment`` values, which are not empty.

    ``blocks`` travels with each segment's first substring, so no join has to bring it back.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    starts = segments.select("*", F.explode(F.expr("sequence(0, length(segment) - 1)")).alias("start"))
    spans = starts.select("*", F.explode(F.expr(f"sequence(start + 1, least(start + {longest}, length(segment)))")).alias("end"))
    spans = spans.select("segment", "start", "end", F.when(F.col("start") + F.col("end") == 1, F.col("blocks")).alias("blocks"),
                         F.substring("segment", F.col("start") + 1, F.col("end") - F.col("start")).alias("piece"))
    edges = spans.join(F.broadcast(pieces), "piece", "left").where("rank is not null or blocks is not null")
    edge = F.when(F.col("rank").isNotNull(), F.struct("rank", "start", "end"))
    lattices = edges.groupBy("segment").agg(F.sort_array(F.collect_list(edge)).alias("edges"), F.first("blocks", ignorenulls=True).alias("blocks"))
    return lattices.select("segment", "blocks", _folded(F.col("segment"), F.col("edges")).alias("pieces"))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where each text's words end after a zero.

    Words come without the one space before them but with any others; segments don't reach across them.
    """
    filled = pc.fill_null(pc.not_equal(texts, ""), False)
    texts = texts.filter(filled)
    odd = pc.match_substring_regex(texts, f"^ |  |{SPACE}")
    if pc.any(odd).as_py():
        marked = pc.replace_substring(texts.filter(odd), " ", SPACE)
        texts = pc.replace_with_mask(texts, odd, pc.replace_substring_regex(marked, f"([^{SPACE}]){SPACE}", r"\1 "))
    words = pc.split_pattern(texts, " ")
    n = np.zeros(len(filled), np.int64)
    n[filled.to_numpy(zero_copy_only=False)] = pc.list_value_length(words)
    return words.flatten(), np.append(0, np.cumsum(n))


def _segments(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The segments of words with their spaces; where each word's end after a zero, and the place of each word there, as those of letters alone come first."""
    letters = pc.utf8_is_alpha(words)
    others = [SEGMENT.findall(SPACE + x)[:-1] for x in words.filter(pc.invert(letters)).to_pylist()]
    segments = pa.concat_arrays([pc.binary_join_element_wise(SPACE, words.filter(letters), ""), pa.array([x for own in others for x in own], pa.string())])
    whole = letters.to_numpy(zero_copy_only=False)
    place = np.where(whole, np.cumsum(whole), whole.sum() + np.cumsum(~whole)) - 1
    return segments, np.cumsum([0, *[1] * int(whole.sum()), *map(len, others)]), place


def _shared(segments: pa.Array) -> pa.Array:
    """Those that are encoded once for all texts."""
    return segments.filter(pc.and_(pc.less_equal(pc.utf8_length(segments), LONGEST), pc.invert(pc.match_substring_regex(segments, f"^{SPACE}({SPACE}|$)"))))


class _Seen:
    """Strings met so far, as their sorted hashes. Should two share one, the second counts as met."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)

    def new(self, strings: pa.Array) -> pa.Array:
        """The different strings that weren't met before; from now on they are. An empty one is always new."""
        strings = strings.unique()
        filled = strings.filter(pc.not_equal(strings, ""))
        hashes, first = np.unique(hash_strings(filled), return_index=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new[at == len(self.hashes)] = True
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        found = filled.take(pa.array(first[new]))
        return found if len(filled) == len(strings) else pa.concat_arrays([found, pa.array([""])])


class _Lists:
    """Many lists of ids in one array, with where each ends after a zero."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray):
        self.ids, self.ends = ids, ends

    @classmethod
    def of(cls, lists: list[list[int]]) -> _Lists:
        return cls(np.array([i for x in lists for i in x], np.int32), np.cumsum([0, *map(len, lists)]))

    def joined(self, which: np.ndarray, ends: np.ndarray) -> _Lists:
        """The lists at ``which``, those up to each of ``ends`` as one."""
        size = np.diff(self.ends)[which]
        return _Lists(self.ids[spans(self.ends[which], size)], np.append(0, np.cumsum(size))[ends])


class _Encoder:
    """Ids of texts by the encoded segments of their block, which are kept in a few arrays."""

    def __init__(self, model_file: str, encoded: pa.Array):
        """``encoded`` has segments as their pieces with a space between them; characters without piece become bytes."""
        self.model = _processor(model_file)
        first_byte = self.model.piece_to_id("<0x00>")
        pieces = pc.split_pattern(encoded, " ")
        coded = pieces.flatten().dictionary_encode()
        found = [(x, self.model.piece_to_id(x)) for x in coded.dictionary.to_pylist()]
        ids = _Lists.of([[i] if i != self.model.unk_id() else [first_byte + b for b in x.encode()] for x, i in found])
        segments = pc.replace_substring(encoded, " ", "")
        hashes = hash_strings(segments)
        order = np.argsort(hashes)
        self.hashes, self.segments = hashes[order], segments.take(pa.array(order))
        ends = np.append(0, np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False)))
        lists = ids.joined(coded.indices.to_numpy(), ends)
        self.lists = lists.joined(order, np.arange(len(order) + 1))

    def encode(self, texts: pa.Array) -> _Lists:
        words, text_ends = _words(texts)
        words = words.dictionary_encode()
        segments, ends, place = _segments(words.dictionary)
        by_word = self._ids(segments).joined(np.arange(len(segments)), ends)
        return by_word.joined(place[words.indices.to_numpy()], text_ends)

    def _ids(self, segments: pa.Array) -> _Lists:
        """The library encodes those that the block doesn't have."""
        at = np.searchsorted(self.hashes, hash_strings(segments))
        known = pc.equal(self.segments.take(pa.array(at, mask=at == len(self.hashes))), segments)
        other = ~pc.fill_null(known, False).to_numpy(zero_copy_only=False)
        alone = _Lists.of([self._alone(x) for x in segments.filter(pa.array(other)).to_pylist()])
        at[other] = len(self.hashes) + np.arange(other.sum())
        every = _Lists(np.append(self.lists.ids, alone.ids), np.append(self.lists.ends, self.lists.ends[-1] + alone.ends[1:]))
        return every.joined(at, np.arange(len(at) + 1))

    def _alone(self, segment: str) -> list[int]:
        """The library puts a space before a text; a line feed takes it, as no piece has one."""
        return self.model.encode("\n" + segment.replace(SPACE, " "))[2:]


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", check: bool = False) -> DataFrame:
    """One row per document: its id as ``doc_id``, ``n_tokens`` and ``token_ids``.

    The ids are those of the ``sentencepiece`` library for the byte-pair model
    ``model_file``, a file that every executor has. Null and empty texts have no ids.
    Rows that repeat are all returned. ``check`` adds ``decodes``: whether the ids
    give the text again. The library has one character for a space and its own sign
    for it, so these two count as equal.
    """
    docs = docs.select(block_number(BLOCK_BITS).alias("block"), F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, words, segments = None, _Seen(), _Seen()
        for number, batch in by_block(batches):
            if number != current:
                current, words, segments = number, _Seen(), _Seen()
            for first in range(0, len(batch), ROWS):
                new = words.new(_words(batch.column("text").slice(first, ROWS))[0])
                found = segments.new(_shared(_segments(new)[0]))
                yield pa.RecordBatch.from_arrays([found, pa.repeat(number, len(found))], names=["segment", "block"])

    segments = docs.select("block", "text").mapInArrow(different, "segment string, block bigint").groupBy("segment").agg(F.collect_list("block").alias("blocks"))
    known = encode_segments(segments, _pieces(docs.sparkSession, model_file))
    known = known.select(F.explode("blocks").alias("block"), F.concat_ws(" ", "pieces").alias("pieces"))

    def prepare(found: pa.Table):
        encoder = _Encoder(model_file, found["pieces"].combine_chunks())

        def encoded(texts: pa.RecordBatch) -> pa.RecordBatch:
            found = encoder.encode(texts.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(found.ends.astype(np.int32)), pa.array(found.ids))
            columns = {"doc_id": texts.column("doc_id"), "n_tokens": pa.array(np.diff(found.ends)), "token_ids": lists}
            if check:
                columns["decodes"] = pa.array([encoder.model.decode(x.tolist()) == (text.as_py() or "").replace(SPACE, " ") for x, text in zip(np.split(found.ids, found.ends[1:-1]), texts.column("text"))])
            return pa.RecordBatch.from_pydict(columns)

        return encoded

    return with_values(docs, known, prepare, "doc_id bigint, n_tokens bigint, token_ids array<int>" + ", decodes boolean" * check, level=4)


def decode_ids(encoded: DataFrame, model_file: str, column: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids have none. A column of that name is replaced."""

    @F.pandas_udf("string")
    def decoded(ids):
        model = _processor(model_file)
        return ids.map(lambda x: None if x is None else model.decode(x.tolist()))

    return encoded.withColumn("decoded", decoded(column))

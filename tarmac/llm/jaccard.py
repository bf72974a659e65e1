"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. A set that can have a partner shares a shingle with it among
the first few in a fixed order (its prefix). Sets with the same size and prefix
form one group, pairs of groups are filtered by bounds on their overlap, and only
the members of the pairs that remain are compared.

What keeps this linear where a third of all documents are copies of one text:

- documents with equal sets are one set from the start;
- a shingle that no other set has can't be part of an overlap. Sets with too many
  of them are dropped before any join, first by a fixed share of all shingles,
  then by all shingles of the sets that are left;
- shingles that sets of too different sizes share, such as common phrases, come last
  in the order, so few sets have a prefix shingle in common with unlike ones;
- every set is first compared with one hub per prefix shingle. Only pairs of groups
  in different components of those links are compared afterwards, and only if what
  both have in common with the hub leaves room for a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import stored
from tarmac.llm.words import chunks, hash_windows, hash_words, mix


def _sets(texts: pa.Array, shingle: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of rows: first row, end row, distinct shingles by row, their rows, set sizes, set hashes."""
    for first, end, data, bounds in chunks(texts):
        words, _, word_bounds = hash_words(data, bounds)
        value, row = hash_windows(words, word_bounds, shingle)
        order = np.lexsort((value, row))
        value, row = value[order], row[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
        value, row = value[new], row[new]
        size = np.bincount(row, minlength=end - first)
        total = np.append(np.uint64(0), np.cumsum(mix(value), dtype=np.uint64))
        ends = np.cumsum(size)
        yield first, end, value, row, size, mix(total[ends] - total[ends - size] + size.astype(np.uint64))


def _heads(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _, size, name in _sets(batch.column(1), shingle):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(size.astype(np.int64)), pa.array(name.view(np.int64))],
                    names=["doc_id", "n_shingles", "set_id"])

    return docs.mapInArrow(read, "doc_id bigint, n_shingles bigint, set_id bigint")


def _share_of_shingles(docs: DataFrame, shingle: int, share: float) -> DataFrame:
    """(shingle, set_id) for the shingles whose hash lies in the lowest ``share`` of the range."""
    limit = np.uint64(min(2**64 - 1, int(share * 2**64)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, value, row, _, name in _sets(batch.column(0), shingle):
                low = value <= limit
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[low].view(np.int64)), pa.array(name[row[low]].view(np.int64))], names=["shingle", "set_id"])

    return docs.mapInArrow(read, "shingle bigint, set_id bigint")


def _bit_map(ids: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A function that tells which of its ids may be in the only column of ``ids``: all that are, and few others.

    Its size is bounded: where there are more ids, more others pass, none is missed.
    """
    ids = ids.toDF("id")
    bits = 1 << min(27, max(16, (16 * ids.count()).bit_length()))
    bit = F.pmod("id", F.lit(bits))
    filled = ids.groupBy(F.floor(bit / 64).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(pmod(id, {bits}L), 64L)))")).alias("bits"))
    filled = filled.toPandas()
    words = np.zeros(bits // 64, np.int64)
    words[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    shared = ids.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def maybe(values: np.ndarray) -> np.ndarray:
        at = (values % bits).astype(np.uint64)
        return (shared.value[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    return maybe


def _whole_sets(docs: DataFrame, shingle: int, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles) of the ``wanted`` set ids, and of few others, so most sets don't leave their task."""
    maybe = _bit_map(wanted)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, value, _, size, name in _sets(batch.column(0), shingle):
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), pa.array(value.view(np.int64)))
                name = name.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(name), lists], names=["set_id", "shingles"]).filter(pa.array(maybe(name)))

    return docs.mapInArrow(read, "set_id bigint, shingles array<bigint>")


def _common_last(sets: DataFrame, length: Column, percent: int) -> DataFrame:
    """``sets`` (set_id, n, shared) with common shingles at the end of ``shared``, which is in ascending order.

    Common are those that sets of too different sizes for a link have among the first
    three times ``length``, where prefixes come from. Every set has the same order.
    """
    first = sets.select("n", F.explode(F.slice("shared", F.lit(1), 3 * length)).alias("shingle"))
    common = first.groupBy("shingle").agg(F.min("n").alias("low"), F.max("n").alias("high")).where(100 * F.col("low") < percent * F.col("high"))
    maybe = _bit_map(stored(common.select("shingle"), "common-shingles"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = batch.column("shared")
            size, value = shared.value_lengths().to_numpy(), shared.flatten().to_numpy()
            order = np.argsort(2 * np.repeat(np.arange(len(size)), size) + maybe(value), kind="stable")
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)).astype(np.int32)), pa.array(value[order]))
            yield pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("n"), lists], names=["set_id", "n", "shared"])

    return sets.mapInArrow(read, "set_id bigint, n bigint, shared array<bigint>")


def _lone(shingles: DataFrame) -> DataFrame:
    """(set_id, shingle) of the shingles that only one set has."""
    seen = shingles.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    return seen.where("set_id = last").select("set_id", "shingle")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the component of near-duplicates that it belongs to.

    Words are runs of non-white-space, with A-Z lower-cased; a document's set has
    its distinct ``shingle``-word windows, or all its words as one if it has
    fewer. Two documents link when 100 * intersection >= ``percent`` * union.
    Returns ``doc_id``, ``n_shingles`` (set size) and ``component_id`` (smallest
    doc_id reachable by links, itself included).

    Texts that are null or without words have size 0 and link with nothing. A
    null doc_id can't name a component: its row takes that of its copies, or
    null, and links no others. Rows that repeat a doc_id are judged each by
    its own text. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    heads = stored(_heads(docs, shingle), "set-heads")
    units = heads.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    spare = F.floor(F.col("n") * (100 - percent) / 100)

    # Sets with more lone shingles than a partner may lack have none. Twice as many tell for most.
    lone = _lone(_share_of_shingles(docs.select("text"), shingle, min(1.0, 2 * (1 - percent / 100)))).groupBy("set_id").agg(F.count("*").alias("lone"))
    left = units.join(lone, "set_id", "left").where(F.coalesce("lone", F.lit(0)) <= spare).where("doc_id is not null")
    left = stored(left.select("set_id"), "sets-left")
    sets = _whole_sets(docs.select("text"), shingle, left).join(left, "set_id", "left_semi")
    # Every shingle of these sets is shuffled, and small numbers take less room there than ids.
    sets = stored(sets.dropDuplicates(["set_id"]).withColumn("number", F.monotonically_increasing_id()), "sets")

    lone = _lone(sets.select(F.explode("shingles").alias("shingle"), F.col("number").alias("set_id")))
    lone = lone.groupBy(F.col("set_id").alias("number")).agg(F.collect_list("shingle").alias("lone"))
    sets = (
        sets.join(lone, "number", "left")
        .select("set_id", F.size("shingles").cast("bigint").alias("n"), F.sort_array(F.array_except("shingles", F.coalesce("lone", F.array().cast("array<bigint>")))).alias("shared"))
        .where(F.col("n") - F.size("shared") <= spare)
    )
    length = (spare - F.col("n") + F.size("shared") + 1).cast("int")
    sets = _common_last(stored(sets, "shared-sets"), length, percent)
    sets = stored(sets.withColumn("prefix", F.slice("shared", 1, length)), "ordered-sets")

    hubs = _hubs(sets)
    compared = stored(_overlaps(hubs.select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct(), sets), "hub-overlaps")
    links = compared.where(_similar(percent)).select("a", "b")
    roots = connected_components(links)
    roots = stored(connected_components(links.union(_cross_links(sets, hubs, compared, roots, percent))), "roots")

    named = stored(heads.join(roots, F.col("set_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")), "named")
    lowest = stored(named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")), "components")
    alone = named.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return named.where("n_shingles > 0").join(lowest, "root").select("doc_id", "n_shingles", "component_id").union(alone)


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids with their sizes and the number of shingles in common."""
    one = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("shared_a"))
    two = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("shared_b"))
    common = F.size(F.array_intersect("shared_a", "shared_b")).alias("common")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "n_a", "n_b", common)


def _similar(percent: int) -> Column:
    return 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))


def _hubs(sets: DataFrame) -> DataFrame:
    """(shingle, set_id, place, hub): the sets that have a shingle in their prefixes, where, and the one with fewest lone shingles."""
    postings = sets.select(F.posexplode("prefix").alias("place", "shingle"), "set_id", F.struct(F.col("n") - F.size("shared"), "set_id").alias("rank"))
    hubs = postings.groupBy("shingle").agg(F.min("rank")["set_id"].alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    return stored(postings.join(stored(hubs.select("shingle", "hub"), "hubs"), "shingle").select("shingle", "set_id", "place", "hub"), "hub-postings")


def _cross_links(sets: DataFrame, hubs: DataFrame, compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different components, from all pairs of groups that share a prefix shingle.

    A group's sets agree in size, prefix, component and in how many shingles they
    have in common with the hub. Two sets can't have more in common than the hub's
    shingles that both have, and the others that both have.
    """
    rooted = sets.join(roots, F.col("set_id") == F.col("node"), "left").select("set_id", "n", F.size("shared").alias("n_shared"), "prefix", F.coalesce("root", "set_id").alias("root"))
    rooted = stored(rooted, "rooted-sets")
    mixed = hubs.join(rooted, "set_id").groupBy("shingle", "hub").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    mixed = stored(mixed.select("shingle", "hub"), "mixed-shingles")
    keys = ["hub", "n", "n_shared", "prefix", "root", "common"]
    with_hub = compared.join(mixed.select(F.col("hub").alias("b")).distinct(), "b", "left_semi").select(F.col("a").alias("set_id"), F.col("b").alias("hub"), "common")
    members = stored(with_hub.join(rooted, "set_id"), "hub-members")
    groups = stored(members.groupBy(keys).agg(F.min("set_id").alias("group_id")), "groups")
    # A group is named by one of its sets, whose places of mixed shingles are those of the group.
    places = hubs.join(mixed, ["shingle", "hub"]).withColumnRenamed("set_id", "group_id")
    postings = stored(places.join(groups, ["hub", "group_id"]), "postings")
    x, y = postings.alias("x"), postings.alias("y")
    needed = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    from_here = F.least(F.col("x.n_shared") - F.col("x.place"), F.col("y.n_shared") - F.col("y.place"))
    by_hub = F.least("x.common", "y.common") + F.least(F.col("x.n_shared") - F.col("x.common"), F.col("y.n_shared") - F.col("y.common"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root")) & (from_here >= needed) & (by_hub >= needed)
                   & (F.array_intersect("x.prefix", "y.prefix")[0] == F.col("x.shingle")))
    pairs = pairs.select("x.hub", F.col("x.group_id").alias("x"), F.col("y.group_id").alias("y"))
    named = stored(members.join(groups, keys).select("hub", "group_id", "set_id"), "group-members")
    pairs = pairs.join(named.toDF("hub", "x", "a"), ["hub", "x"]).join(named.toDF("hub", "y", "b"), ["hub", "y"]).select("a", "b")
    return _overlaps(pairs, sets).where(_similar(percent)).select("a", "b")


def keep_one_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, with the same columns, with only the document of the smallest id of each near-duplicate component.

    Documents without words and rows without id stay. Rows that repeat an id are one
    document: they stay if any of them does.
    """
    found = near_duplicates(docs, id_column, text_column, shingle, percent).where("doc_id is not null")
    gone = found.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("gone")).where("gone").select("doc_id")
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    own = plain[f"c{docs.columns.index(id_column)}"].cast("bigint")
    return plain.join(stored(gone, "copies"), own == F.col("doc_id"), "left_anti").toDF(*docs.columns)

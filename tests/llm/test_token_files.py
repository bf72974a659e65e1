"""Packed token ids against the tokenizer on whole texts, and exact round trips."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarmac.llm import simple8b, token_files
from tarmac.llm.token_files import read_token_ids, write_token_ids
from tarmac.session import work_dir

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(FILE)
WORD_IDS = token_files._WordIds(FILE)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_000), st.integers(0, 2**64 - 1)), max_size=60), st.integers(1, 70))
def test_packing_round_trip(values, times):
    values = np.array(values * times, np.uint64)
    words, blocks = simple8b.encode(values)
    assert (simple8b.decode(words, blocks, len(values)) == values).all()
    for i, first in enumerate(blocks):
        part = values[i * simple8b.BLOCK:(i + 1) * simple8b.BLOCK]
        last = blocks[i + 1] if i + 1 < len(blocks) else len(words)
        assert (simple8b.decode(words[first:last], np.array([0]), len(part)) == part).all()


@settings(deadline=None, max_examples=400)
@given(st.text(st.one_of(st.sampled_from("aZ é'ß.,\n\ṯ́H<|>sreÀ%9 　日"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_words_have_the_ids_of_the_text(text):
    assert np.frombuffer(WORD_IDS.encode([text])[0], "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_files_hold_every_document_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "RUN_IDS", 30)
    texts = ["The river's edge", "", None, "I'll <|endoftext|> END", "É\n\nẖ 日本 12", "long " * 50_000, "ça, va!!"]
    rows = [(i * 3 % 40, texts[i % 7], "k") for i in range(40)] + [(None, "no id", "k"), (5, "again", "k"), (5, "again", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(6)
    path = work_dir(spark, "token-ids")
    write_token_ids(docs, path, FILE, end_id=1)
    got = sorted(read_token_ids(spark, path).collect(), key=lambda r: r.start)
    want = sorted((-1 if i is None else i, [*TOKENIZER.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.token_ids) for r in got) == want
    assert [r.doc_id for r in got] == [None, *sorted(i for i, _, _ in rows if i is not None)]
    start = 0
    digests = {r.start: r.ids_crc32 for r in read_token_ids(spark, path, digest=True).collect()}
    for r in got:
        assert r.start == start and r.n_tokens == len(r.token_ids)
        assert digests[start] == zlib.crc32(np.array(r.token_ids, "<u4").tobytes())
        start += r.n_tokens


def test_empty_table(spark):
    path = work_dir(spark, "token-ids")
    write_token_ids(spark.createDataFrame([], "doc_id long, text string"), path, FILE, end_id=1)
    assert read_token_ids(spark, path).count() == 0

"""Encoding against the sentencepiece library on whole texts, and exact round trips."""

import os
import random

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tarmac.llm import pieces
from tarmac.llm.pieces import decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The river's edge, 1999: x² = y.", "", None, "  two  spaces ", "\n\nline\n\tend\n", "Ünïcode straße ző 日本語 हिन्दी 😀́", "addEventListener(function() { return; });",
         "bananananana aaaaaaa", " ", "under▁score▁ ▁", "ancellationTokenization of representations", "a" * 60 + " b", "!!!...... ***", "é e"]


def test_ids_equal_the_library(spark):
    r = random.Random(9)
    letters = "theandingrsionbl"
    made_up = [" ".join("".join(r.choices(letters, k=r.randrange(1, 14))) for _ in range(40)) for _ in range(60)]
    rows = list(enumerate([*TEXTS, *made_up, "word " * 30_000])) + [(None, "no id"), (900, "again"), (900, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    model = SentencePieceProcessor(model_file=FILE)
    texts = {i: t or "" for i, t in rows}
    got = decode_ids(encode_texts(docs, FILE, check=True), FILE).collect()
    assert sorted(x.doc_id or -1 for x in got) == sorted(i or -1 for i, _ in rows)
    for x in got:
        text = texts[x.doc_id]
        assert x.token_ids == model.encode(text), text
        assert x.n_tokens == len(x.token_ids)
        assert x.decodes and x.decoded == text.replace("▁", " ")
    assert encode_texts(docs.limit(0), FILE).count() == 0


def test_a_block_keeps_few_bytes_per_segment():
    encoded = pa.array(["▁ " + " ".join(str(i)) for i in range(20_000)])
    kept = pieces._Encoder(FILE, encoded)
    assert len(kept.segments) == len(encoded)
    assert kept.hashes.nbytes + kept.segments.nbytes + kept.lists.ids.nbytes + kept.lists.ends.nbytes < 60 * len(encoded)

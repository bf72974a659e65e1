"""Token alignment against whole texts encoded by both libraries and compared byte by byte."""

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tarmac.llm.alignment import align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
A_FILE, B_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def spans(ids, names):
    end, found = 0, []
    for i in ids:
        found.append((i, end, end + len(names[i])))
        end += len(names[i])
    return found


def brute_force(texts):
    a, b = Tokenizer.from_file(A_FILE), SentencePieceProcessor(model_file=B_FILE)
    a.encode_special_tokens = True
    a_names = {i: token for token, i in a.get_vocab().items()}
    b_names = {i: b"x" if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(b.get_piece_size())}
    rows = []
    for text in texts:
        if not text or "▁" in text:
            rows.append(([], []))
            continue
        x, y = spans(a.encode(" " + text, add_special_tokens=False).ids, a_names), spans(b.encode(text), b_names)
        assert x[-1][2] == y[-1][2] == len(text.encode()) + 1
        links = [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e]
        cuts = sorted({e for *_, e in x} & {e for *_, e in y})
        groups = [",".join(str(i) for i, _, e in x if lo < e <= hi) + "|" + ",".join(str(i) for i, _, e in y if lo < e <= hi) for lo, hi in zip([0, *cuts], cuts)]
        rows.append((links, groups, len(x), len(y)))
    count = Counter(link for links, *_ in rows for link in links)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    for links, groups, *sizes in rows:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield (*(sizes or (0, 0)), len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), digest)


def test_alignment_equals_brute_force(spark):
    """Texts are made up from odd pieces: white space of all kinds, special tokens' strings, rare letters."""
    r = random.Random(7)
    parts = ["the", "Internationalisierung", "naïve", "don't", "x1y22", "...", "<|endoftext|>", "</s>", "<0x0A>", "日本語", "🙂👍🏽", "\x00", "\x1f", "é́", "ﬁ", "==>", "aaaa", "THE"]
    gaps = [" ", " ", " ", " ", "\n", "  ", " \n", "\n ", "\t", "\r\n", "\xa0", " 　", "", "\n\n   "]
    texts = [None, "", " ", "\n", "  ", "a", " a ", "a▁b", "same text", "same text"]
    texts += ["".join(r.choice(parts) + r.choice(gaps) for _ in range(r.choice([1, 3, 12, 60]))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, n_a string").repartition(3).sortWithinPartitions("doc_id")
    got = {x.doc_id: tuple(x)[1:] for x in align_tokenizers(docs, A_FILE, B_FILE).collect()}
    for i, want in enumerate(brute_force(texts)):
        assert got[i] == want, texts[i]
    assert len(got) == len(texts)


def test_no_texts(spark):
    assert align_tokenizers(spark.createDataFrame([(1, None)], "doc_id long, text string"), A_FILE, B_FILE).collect() == [(1, 0, 0, 0, 0, 0, 0, "")]
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), A_FILE, B_FILE).collect() == []

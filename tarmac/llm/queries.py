"""The operators on landed tables: each function takes (spark, tables_dir) and returns the whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.alignment import align_tokenizers
from tarmac.llm.decontaminate import benchmark_matches
from tarmac.llm.html_text import extract_main_text
from tarmac.llm.jaccard import near_duplicates
from tarmac.llm.language import identify_language, train_language_model
from tarmac.llm.line_dedup import dedup_lines
from tarmac.llm.pieces import encode_texts
from tarmac.llm.quality import judge_quality
from tarmac.llm.secrets import CREDENTIAL, find_candidates, judge_findings, train_forest
from tarmac.llm.storage import stored
from tarmac.llm.token_files import read_token_ids, write_token_ids
from tarmac.llm.urls import judge_urls
from tarmac.llm.vector_codes import compress_vectors
from tarmac.session import work_dir

#: (host, path, verdict) of the url rules in force.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: What precedes a value that a text assigns, in quotes, to a credential's name.
ASSIGNED = rf"(?i){CREDENTIAL}[\"']?\s*[:=]\s*[\"']$"
#: What precedes any value that belongs to a credential's name, also without quotes.
NAMED = rf"(?i){CREDENTIAL}[\"']?(\s*[:=]+>?|\s+is)?\s*[\"']?$"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that repeat, or nearly repeat, an earlier line of any document."""
    return dedup_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the quality rules keep it."""
    judged = judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, percent=90)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark passages of ten words or more, and of which items."""
    found = benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "matches")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without markup and what surrounds it."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def packed_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to packed files and describe each document as read back from them."""
    path = work_dir(spark, "token-ids")
    write_token_ids(_table(spark, tables_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_ids(spark, path, digest=True)


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest are held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def leaked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate for a credential in the documents, by place, and whether the forest takes it for one.

    The labelled findings are the corpus's own: values that a text assigns to a
    credential's name in quotes are true; those that follow such a name otherwise may
    be either and teach nothing; the others are false. The values are not returned.
    """
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).get_vocab()
    words = [piece.removesuffix("</w>") for piece in vocabulary if piece.endswith("</w>")]
    found = stored(find_candidates(_table(spark, tables_dir, "documents"), words), "findings")
    label = F.when(F.col("before").rlike(ASSIGNED), True).when(~F.col("before").rlike(NAMED), False)
    forest = train_forest(found.withColumn("is_secret", label))
    return judge_findings(found, forest).select("doc_id", "start", F.length("value").alias("length"), "score", "is_secret")


def sentencepiece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(_table(spark, tables_dir, "documents"), model_file, check=True)


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error."""
    return compress_vectors(_table(spark, tables_dir, "embeddings"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens by a byte-level and by a SentencePiece tokenizer match."""
    a_file, b_file = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(_table(spark, tables_dir, "documents"), a_file, b_file)

"""The operators applied to the tables of a data folder, with compact results.

Each function takes the session and the folder, reads a whole table and returns one row
per input row (per piece for packing), with checksums in place of long texts and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwork.llm.backoff_automaton import score_texts
from loomwork.llm.byte_ids import read_tokenizer
from loomwork.llm.exact_copies import exact_copy_groups
from loomwork.llm.language_spans import label_languages, learn_languages
from loomwork.llm.main_text import extract_main_text
from loomwork.llm.middle_filling import digest_outputs, frame_texts, move_middles
from loomwork.llm.ngram_join import link_texts
from loomwork.llm.piece_merges import encode_pieces
from loomwork.llm.repeated_lines import drop_repeated_lines
from loomwork.llm.secret_ownership import PATTERN_KINDS, find_secrets
from loomwork.llm.token_files import read_token_files, write_token_files
from loomwork.llm.vector_join import link_vectors
from loomwork.llm.window_packing import pack_documents
from loomwork.session import new_work_path, read_table, stage


def fold(parts: int):
    """Which of ``parts`` folds a document belongs to, by the CRC of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def token_file_checksums(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and give, per document,
    its place in the id stream, its length and the CRC of its ids."""
    path = new_work_path(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), path, read_tokenizer(), end_id=2)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language per document; a quarter of the documents is held out of learning."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", fold(4) == 2)
    model = learn_languages(docs.where("not held_out"))
    return label_languages(docs.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the one that stands for all with the same text but for white space."""
    return exact_copy_groups(read_table(spark, base, "documents"))


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability per document under a model of four fifths of the documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    training = "crc32(cast(cast(doc_id as string) as binary)) % 5 != 1"
    return score_texts(docs, training).select(
        "doc_id",
        (fold(5) == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def vector_links(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of 0.93 or more."""
    return link_vectors(read_table(spark, base, "embeddings"), least_cosine=0.93)


def text_links(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of documents that share 80% of their five-word shingles."""
    return link_texts(read_table(spark, base, "documents"))


def piece_checksums(spark: SparkSession, base: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    encoded = encode_pieces(read_table(spark, base, "documents"), model, end_id=2)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of up to 2048 ids, one row per piece."""
    return pack_documents(read_table(spark, base, "documents"), read_tokenizer(), end_id=1)


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text per web page and its length in code points."""
    pages = extract_main_text(read_table(spark, base, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line counts per document and the checksum of what is left without repeated lines."""
    kept = drop_repeated_lines(read_table(spark, base, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def middles_moved_last(spark: SparkSession, base: str) -> DataFrame:
    """All documents as fill-in-the-middle texts: where each was cut, and the checksums of the
    result and of the text put together again from it."""
    stored = stage(frame_texts(read_table(spark, base, "documents")), "text-frames")
    return digest_outputs(move_middles(stored))


def credential_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds credentials: counts and a checksum for the kinds with a fixed
    pattern, and the spans of those together with further ones that only a few owners have."""
    found = find_secrets(read_table(spark, base, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        place = F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]))
        return F.array_join(place, ",")

    def has_pattern(span: Column) -> Column:
        return span["kind"].isin(*PATTERN_KINDS)

    reported = F.filter("spans", lambda span: has_pattern(span) | (span["status"] == "live"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(places(F.filter("spans", has_pattern)), 256).alias("base_sha256"),
        places(reported).alias("spans"),
    )

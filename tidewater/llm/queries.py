"""Each text operator applied to a whole table, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    alignment,
    chat,
    context_mixing,
    filter_audit,
    fingerprints,
    languages,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    token_files,
    toxicity,
)
from tidewater.llm.tokens import tokenizer_path
from tidewater.session import run_folder
from tidewater.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    found = documents(spark, base_dir).select(
        "doc_id", quality_rules.ledger(F.col("text")).alias("l")).select("doc_id", "l.*")
    failed = F.col("failed_rules")
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(failed, quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(failed, quality_rules.FULL_POLICY).alias("kept"),
        "n_lines", "n_capitals", "n_letters", "failed_rules")


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document and its place in a 2048-token sequence."""
    packed = packing.pack(documents(spark, base_dir), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, with their likeness.

    The edit puts the beginning of the next document in place of the second half.
    """
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, base_dir).select("doc_id", text.alias("text")).withColumn(
        "print", fingerprints.fingerprint(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = fingerprints.with_next(docs, ["text", "print"]).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half),
        F.substring("next.text", F.lit(1), half)))
    both = edited.withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next.print")).alias("near_next"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's ids to token files and describe what the files hold."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, base_dir), path,
                                  tokenizer_path("word_bpe_49k.json"))
    return token_files.read_documents(spark, path)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, base_dir), width=3, percent=85)


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that occur elsewhere before it."""
    return line_dedup.remove_repeated_lines(documents(spark, base_dir)).select("doc_id", "text")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, base_dir)
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scored = toxicity.score_documents(docs.select("doc_id", "text"), toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "toxicity.*").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending")


def conversation_perspectives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every conversation as each of its speakers would have it."""
    return chat.perspectives(read_table(spark, base_dir, "conversations"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The slot of every document when sources are mixed to tempered weights."""
    docs = documents(spark, base_dir)
    return mixing.schedule(docs, mixing.tempered_weights(docs)).select(
        "doc_id", "source", "mix_slot", "mix_place")


def document_language_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log-probability of every document; a seventh of them is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = context_mixing.score_texts(documents(spark, base_dir),
                                        F.coalesce(~held_out, F.lit(True)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of the fit.

    ``n_changes`` counts the places where the language changes within a document.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = documents(spark, base_dir)
    labelled = languages.label_texts(docs, languages.fit(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words",
                           F.greatest(F.size("runs") - 1, F.lit(0)).alias("n_changes"))


def document_token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer match in every document."""
    aligned = alignment.align(documents(spark, base_dir), tokenizer_path("byte_bpe_50k.json"),
                              tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five quality filters remove per language, in each of their 120 orders."""
    return filter_audit.audit(documents(spark, base_dir), read_table(spark, base_dir, "labels"))

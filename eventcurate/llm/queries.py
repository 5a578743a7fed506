"""The corpus operators applied to whole tables: functions of a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventcurate.llm.exact_copies import exact_copies
from eventcurate.llm.main_text import extract_main_text
from eventcurate.llm.mixing import mix_to_targets
from eventcurate.llm.near_copies import near_copies
from eventcurate.llm.packing import pack_documents
from eventcurate.llm.quality_network import score_quality
from eventcurate.llm.quality_rules import apply_quality_rules
from eventcurate.llm.ranked_search import ranked_search
from eventcurate.llm.repeated_lines import remove_repeated_lines
from eventcurate.llm.repeated_passages import remove_repeated_passages
from eventcurate.llm.similar_documents import similar_documents
from eventcurate.llm.toxicity import score_toxicity
from eventcurate.llm.whitening import whiten
from eventcurate.sources.tables import load

LANGUAGE_TARGETS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
QUALITY_LIMIT = 0.7
TOXIC_LIMIT = 0.5


def _fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id's digits modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled documents that quality scores may be learned from; the others measure them."""
    return load(spark, root, "labels").where(_fold("doc_id", 4) != 2)


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of each document, and a digest of what is left without repeated runs."""
    kept = remove_repeated_lines(load(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_labels(spark, root))
    return scored.select(
        "row.doc_id", F.coalesce(_fold("row.doc_id", 4) == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, with the nearest labelled examples."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, load(spark, root, "labels").where(_fold("doc_id", 5) != 0))
    return scored.select(
        "row.doc_id", F.coalesce(_fold("row.doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_LIMIT).cast("int").alias("predicted"), "evidence",
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(load(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the copy that stays."""
    return exact_copies(load(spark, root, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of each document, and a digest of what is left without passages of earlier documents."""
    kept = remove_repeated_passages(load(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(load(spark, root, "documents"), words=3, percent=90)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each page."""
    texts = extract_main_text(load(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule counts of each document, and whether it reads like the documents labelled good."""
    trusted = load(spark, root, "labels").where("quality = 1")
    judged = apply_quality_rules(load(spark, root, "documents").select("doc_id", "text"), trusted)
    return judged.select("row.doc_id", *[c for c in judged.columns if c != "row"])


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often to use each document so that languages get their target shares of all tokens."""
    docs = load(spark, root, "documents")
    labelled = docs.select("doc_id", F.col("lang").alias("domain"))
    mixed = mix_to_targets(docs.select("doc_id", "text"), labelled, LANGUAGE_TARGETS)
    return mixed.select("row.doc_id", "tokens", "posteriors", "rate", "copies")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the eight directions in which embeddings differ most, with variance 1 along each."""
    rows, fit = whiten(load(spark, root, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*map(F.lit, fit["explained"])).cast("array<double>")
    return rows.select("row.vec_id", "deviation", F.posexplode(F.arrays_zip("whitened", explained.alias("explained")))).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(fit["n"]).cast("long").alias("n"), "deviation",
        "col.whitened", "col.explained", F.lit(fit["identity_error"]).alias("identity_error"),
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one of each group that stays."""
    return near_copies(load(spark, root, "documents"), words=3, percent=85)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search(load(spark, root, "documents"), load(spark, root, "benchmark"))

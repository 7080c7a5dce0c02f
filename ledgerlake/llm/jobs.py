"""Ready-made jobs ``job(spark, data_dir)`` that prepare the tables of a text corpus for training.

Each applies one operator of this package to the whole ``documents`` or ``pages`` table
and returns a row for every row read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, copied_passages, decontamination, exact_dedup, language, line_dedup, passages, quality, simhash, token_files, toxicity, url_reputation
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.workspace import scratch_path


def read_tokenizer(name: str) -> str:
    """The content of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _fold(folds: int) -> Column:
    """Which of ``folds`` parts a document falls in, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of labelled documents with their labels, written to the shared scratch folder.

    Labels grow with the corpus, so they are never broadcast; models read the
    result several times, and the texts are shuffled once.
    """
    path = scratch_path(docs.sparkSession, "labelled-texts")
    docs.select("doc_id", "text").join(labels.hint("merge"), "doc_id").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy that stays, of all documents with the same text: the one with the largest id."""
    return exact_dedup.mark_copies(read_table(spark, data_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they link, named by their smallest id."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, each with the document it is first met in."""
    return passages.shared_passages(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def passages_from_earlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more copied word for word from a document with a smaller id."""
    found = copied_passages.copied_passages(read_table(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "source_id": "source_doc_id"})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(_fold(4) != 2))
    labels = language.label_languages(docs.select("doc_id", "text"), model)
    return labels.withColumnRenamed("id", "doc_id").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"), "spans"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to fetch again, by rules and host reputation.

    A page counts as bad if over three in a hundred characters of its visible text are symbols of decoration.
    """
    pages = read_table(spark, data_dir, "pages")
    visible = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    symbols = F.length(visible) - F.length(F.translate(visible, "#$%*!|", ""))
    verdicts = url_reputation.judge_urls(
        pages, symbols > 0.03 * F.length(visible), allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"]
    )
    return verdicts.withColumnRenamed("id", "page_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good text, and whether it is worth keeping, learned without labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, quality.fit_quality(docs))
    return scores.select(F.col("id").alias("doc_id"), "score", (F.col("score") >= 0.5).alias("kept"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each text is good, judged without labels; labelled documents are held out, so they can tell how well."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull())
    labelled = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull())
    model = quality.fit_quality(docs.join(labelled, "doc_id", "left_anti"))
    return quality.score_quality(docs, model).select(F.col("id").alias("doc_id"), (F.col("score") >= 0.5).alias("good"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in newly written token-id files, and the checksum of its ids, as read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, read_tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones; the others are held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(with_labels(docs.where(_fold(5) != 0), labels.select("doc_id", "toxic")))
    scores = toxicity.score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes of every document's BPE ids and of the text decoded from them."""
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), read_tokenizer("byte_bpe_50k.json"))
    return encoded.select(F.col("id").alias("doc_id"), "n_tokens", "ids_sha256", "decoded_sha256")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = decontamination.find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "passages",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document others repeat, and a hash of the text without them."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

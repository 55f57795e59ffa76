"""Ready-to-run jobs over stored tables of documents, pages and labels."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import personal_data as pii
from adlens.llm import toxicity
from adlens.llm.collocations import collocations
from adlens.llm.exact_dedup import exact_duplicates
from adlens.llm.line_dedup import drop_repeated_runs
from adlens.llm.mixing import mix
from adlens.llm.packing import pack
from adlens.llm.quality import quality_rules
from adlens.llm.simhash import near_duplicates
from adlens.llm.substring_dedup import drop_repeated_passages
from adlens.llm.token_files import read_token_files, write_token_files
from adlens.llm.warc import read_archives, write_archives
from adlens.llm.whitening import whiten
from adlens.sources.tables import read_table


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def dedup_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document with the group of equal texts it belongs to, and whether it is the one that stays."""
    return exact_duplicates(_documents(spark, base_dir))


def pack_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 4,096 tokens."""
    return pack(_documents(spark, base_dir), vocabulary("word_bpe_49k.json"))


def dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that repeat an earlier document."""
    return drop_repeated_runs(_documents(spark, base_dir))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records found in them."""
    pages = read_table(spark, base_dir, "pages")
    return read_archives(write_archives(pages)).drop("url", "payload")


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    docs = _documents(spark, base_dir)
    found = pii.personal_data(docs, pii.fit(docs))
    counts = [F.regexp_count("matches", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("matches", 256).alias("base_sha256"), "spans")


def dedup_near(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    return near_duplicates(_documents(spark, base_dir))


def tokenize_to_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list the documents found in them."""
    return read_token_files(write_token_files(_documents(spark, base_dir), vocabulary("byte_bpe_50k.json")))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document enter a mix that weighs its sources 1, 2, 3 in turn."""
    return mix(_documents(spark, base_dir))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality_rules(_documents(spark, base_dir))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents is held out from training."""
    docs, labels = _documents(spark, base_dir), read_table(spark, base_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    net = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.toxicity_scores(docs, net).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def whiten_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, a row each."""
    rows = whiten(read_table(spark, base_dir, "embeddings"))
    value = F.posexplode(F.arrays_zip("whitened", "explained"))
    return rows.select("vec_id", "n", F.col("deviation").cast("long"), "identity_error", value).select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened", "col.explained", "identity_error")


def mine_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 most exclusive phrases of each language, with their counts."""
    return collocations(_documents(spark, base_dir))


def dedup_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words found elsewhere, and a digest of the others."""
    return drop_repeated_passages(_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))

"""Turn raw documents into packed training sequences, stage by stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.common import WORD, stored
from adlens.llm.jobs import vocabulary
from adlens.llm.line_dedup import drop_repeated_runs
from adlens.llm.mixing import mix
from adlens.llm.packing import pack
from adlens.llm.quality import good_documents
from adlens.llm.simhash import near_duplicates
from adlens.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring the stored text length up to date."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def _with_key(docs: DataFrame, purpose: str) -> DataFrame:
    """The documents as ``doc``, each with a unique ``row``, stored so that it stays the same.

    Ids can be missing or repeated, and the documents' own columns can have any name.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), purpose)


def fit_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those without a word left go."""
    cleaned = drop_repeated_runs(docs).toDF(*docs.columns, "_deleted").drop("_deleted")
    return _with_length(cleaned.where(F.col("text").rlike(WORD)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, if any has one."""
    keyed = _with_key(docs, "keyed-documents")
    key = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "row").alias("key")
    groups = near_duplicates(keyed.select(key, "doc.text"), id_col="key")
    copies = groups.where("doc_id.row <> component_id.row").select("doc_id.row")
    return keyed.join(copies, "row", "left_anti").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    keyed = _with_key(docs, "keyed-documents")
    taken = mix(keyed.select("row", "doc.doc_id", "doc.text", "doc.source"), row_col="row").where("copies > 0")
    times = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return keyed.join(taken.select("row", "copies"), "row").select("doc", F.explode(times)).select("doc.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents and their places in training sequences."""
    return pack(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality rules", fit_for_training),
    ("line dedup", without_repeated_passages),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents. Each stage's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

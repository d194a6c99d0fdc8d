"""From raw documents to token ids: the stages that turn a crawl into training text.

Each stage takes what the one before it kept and returns the columns of ``documents``; the last returns the token ids of
each document. Documents without text or letters go with the first stage. Rows that are repeated as a whole stay together:
all of them are kept or none. Empty tables give empty results. Stages are written as Parquet and read again, so that a failed stage can be repeated alone and a lost
executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language, near_duplicates, pieces, secrets
from strata.llm.tokenizer_files import tokenizer_path
from strata.tables import read_table
from strata.workspace import fresh_folder


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; the others keep their rows as they are."""
    dictionaries = language.fit_dictionaries(docs)
    identified = language.identify_languages(docs.withColumn("__row", F.struct(*docs.columns)), dictionaries)
    return identified.where(~F.col("rejected")).select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the smallest id."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew. Every document stays."""
    masked = secrets.redact_secrets(docs, secrets.train_models(secrets.training_samples(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, their number, and digests of them and of the text that they decode to."""
    return pieces.piece_digests(docs, tokenizer_path("piece_bpe_32k.model"), keep_ids=True)


STAGES = [
    ("language", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, root)`` and works on all documents that its predecessor kept:
toxic documents go, one document of each group of near duplicates stays, documents that hold
benchmark items go, secrets are masked, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm import decontaminate, minhash, pieces, secrets, toxicity
from tessella.session import cut_lineage
from tessella.sources.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scored below the threshold by a model of the labelled ones, and those without text."""
    model = toxicity.fit(docs, table(spark, root, "labels"))
    own = {"toxicity": "_own_toxicity"}  # a column of that name is kept as it is
    scored = toxicity.score(docs.withColumnsRenamed(own), model)
    kept = (F.col("toxicity") < toxicity.THRESHOLD) | (F.coalesce(F.length("text"), F.lit(0)) == 0)
    return scored.where(kept).drop("toxicity").withColumnsRenamed({b: a for a, b in own.items()}).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs; texts without words stay."""
    return minhash.one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items of five words or more; null and empty texts stay."""
    return decontaminate.without_leaks(docs, table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials masked and the length column brought up to date."""
    masked = secrets.redact(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document; none for an empty text, null for a null one."""
    return pieces.encoded_documents(docs, pieces.read_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written and read again before the next."""
    docs = table(spark, root, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root))
    return docs

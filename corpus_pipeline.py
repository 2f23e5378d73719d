"""From raw documents to training tokens.

Each stage takes (session, documents, folder of the tables) and returns the
documents it keeps, in the same columns; the last returns their token ids.  Each
result is written before the next stage reads it.

A row without text, or whose text has no letter, goes in the first stage.  A row without a
doc_id is judged by its text alone and stays where others are compared.  Of repeated rows one
stays.  Documents may have further columns of any name.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossrun.llm.bpe import encode_documents
from lossrun.llm.decontamination import without_leaks
from lossrun.llm.jaccard_join import one_per_component
from lossrun.llm.language import in_known_language, train
from lossrun.llm.secrets import mask_secrets
from lossrun.llm.tables import read_table, saved


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _any_columns(stage: Stage) -> Stage:
    """Rename the documents' columns that begin with an underscore, as the operators' own do, while ``stage`` runs."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        apart = {name: f"column {i}" for i, name in enumerate(docs.columns) if name.startswith("_")}
        if not apart:
            return stage(spark, docs, root)
        return stage(spark, docs.withColumnsRenamed(apart), root).withColumnsRenamed({new: name for name, new in apart.items()})

    return run_stage


@_any_columns
def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those in none of the languages that the documents' labels name."""
    return in_known_language(docs, train(docs))


@_any_columns
def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_per_component(docs)


@_any_columns
def benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


@_any_columns
def secrets_masked(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the new length."""
    masked = mask_secrets(docs.withColumn("_length", F.length("text")))
    changed = F.col("n_chars") + F.coalesce(F.length("text") - F.col("_length"), F.lit(0))
    return masked.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text."""
    return encode_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("secrets", secrets_masked),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

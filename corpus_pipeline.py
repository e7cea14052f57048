"""From raw documents to token files: identify languages, drop near duplicates and benchmark leaks, mix sources, tokenize.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chamberflux.llm.decontamination import remove_benchmark_documents
from chamberflux.llm.language import UNDETERMINED, fit_languages, identify_languages
from chamberflux.llm.mixing import mix_sources, repeating_weights
from chamberflux.llm.near_duplicates import drop_near_duplicates
from chamberflux.llm.token_files import tokenize_corpus
from chamberflux.session import Workspace

#: Texts whose words are less certain to be in any one language are in none that the labels know.
LEAST_CERTAINTY = 0.4
SOURCE_WEIGHTS = (5, 2, 1)
CORPUS_SHARE = 1.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the languages that the labelled ones teach, one or several to a text; missing labels are filled in.

    Texts that are null or have no letters go. Without any labels all others stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    known = found.filter((F.col("lang_pred") != UNDETERMINED) & (F.col("lang_certainty") >= LEAST_CERTAINTY))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not hold benchmark passages."""
    return remove_benchmark_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or sampled so that the sources have their target weights."""
    return mix_sources(docs, repeating_weights(docs, SOURCE_WEIGHTS), share=CORPUS_SHARE)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents; returns where each stands in them."""
    return tokenize_corpus(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_first_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents. Every stage's result is written before the next one reads it."""
    work = Workspace(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.stage(stage(spark, docs, sf_dir), "stage")
    return docs

"""From raw documents to packed training sequences.

Each stage reads what the one before has kept: toxic documents go, one copy of
equal texts stays, one document of each group of near duplicates stays, secrets
are masked, and what is left is packed into sequences of 1024 tokens, which are
written as a table to train from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.llm.exact_dedup import without_copies
from cartwheel.llm.packing import write_sequences
from cartwheel.llm.secrets import labelled_samples, likelihood_ratios, mask_secrets
from cartwheel.llm.similarity_join import without_near_duplicates
from cartwheel.llm.tables import documents, stored, tokenizer_file
from cartwheel.llm.toxicity import toxicity_model, without_toxic
from cartwheel.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_toxic(docs, toxicity_model(docs, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mask_secrets(docs, likelihood_ratios(labelled_samples(docs)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str, sequences_dir: str | None = None) -> DataFrame:
    return write_sequences(docs, tokenizer_file("byte_bpe_50k.json"), sequences_dir or scratch_path(spark, "training-sequences"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, sequences_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents table; returns the place of every piece in its sequence.

    The sequences themselves are written to ``sequences_dir``, by default a new
    folder ``training-sequences-...`` under the session's shared folder.
    """
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir, sequences_dir)

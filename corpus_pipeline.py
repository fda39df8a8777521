"""Cleans and tokenises a document corpus in five stages.

Each stage takes the session, the documents that the stage before has left,
and the folder of the other tables, and returns the documents it keeps.  The
last one adds the piece ids and the text decoded from them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.llm import decontamination, pieces, quality, simhash, substrings
from encore.session import checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text the quality scorer rejects."""
    return quality.keep_good(docs, quality.fit(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages out of the text that an earlier document has."""
    return substrings.remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat benchmark items to a notable part."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the piece ids of each text and the text decoded from them."""
    return pieces.encode(docs, pieces.PieceVocabulary(), decoded="decoded_text")


STAGES = [
    ("quality", keep_good_text),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("pieces", encode_text),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """All stages over the folder's documents.

    What a stage keeps is written as Parquet under ``work`` and read by the next
    one, so no stage is computed twice.  The last stage runs when its result is
    read.  ``work`` must not hold an earlier run; it is a new folder under the
    shared checkpoint folder if left out, and may be deleted after use.
    """
    work = work or os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        kept = os.path.join(work, f"{name.replace(' ', '_')}.parquet")
        stage(spark, docs, folder).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return STAGES[-1][1](spark, docs, folder)

"""Prepare a corpus for training: five stages, each applied to all that the one before it kept.

``python corpus_pipeline.py TABLES`` needs a folder with ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dropline.llm import stages
from dropline.llm.storage import stored
from dropline.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("toxicity", stages.without_toxic),
    ("near_duplicates", stages.one_of_each_group),
    ("decontamination", stages.without_test_passages),
    ("secrets", stages.without_secrets),
    ("pieces", stages.with_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    from dropline.session import build_session

    run(build_session(), sys.argv[1]).show()

"""From raw documents to packed training sequences, in five stages.

Each stage works on all that its predecessor kept. Its result is written as Parquet before the
next one starts, so a run that loses executors repeats one stage at most. ``run`` returns the last
stage's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm.decontamination import keep_uncontaminated
from courtside.llm.language import keep_known_languages
from courtside.llm.packing import pack_stage
from courtside.llm.secrets import redact_secrets
from courtside.llm.simhash import keep_one_of_each_group
from courtside.llm.texts import documents
from courtside.sources.storage import fresh_folder

STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("packing", pack_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        path = fresh_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

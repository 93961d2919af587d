"""Turns a folder's ``documents`` table into packed training sequences.

Stages run in order; each is written as Parquet and read back before the next,
so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.near_duplicates import keep_one_of_each
from riskframe.llm.packing import pack_documents
from riskframe.llm.quality_rules import keep_good
from riskframe.llm.secret_scans import redact_secrets
from riskframe.llm.words import read_table
from riskframe.session import materialize

#: Each takes (spark, docs, data folder); all but the last return the columns of ``documents``.
STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each kept document lies in the training sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""From raw documents to training batches: the corpus steps in order.

Every stage takes the documents its predecessor kept and returns the columns of
``documents``; the last one returns packed sequences.  Between stages the rows
are written to the cluster's shared folder, so a lost executor or a stopped run
costs one stage at most.  Stages tell rows apart by their place in these files,
since a ``doc_id`` may be null or come twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.corpus import read_documents, stored
from starmart.llm.exact_dedup import drop_exact_copies
from starmart.llm.language_id import keep_known_languages
from starmart.llm.packing import pack_documents
from starmart.llm.repeated_passages import cut_repeats
from starmart.llm.simhash import drop_near_copies

STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("suffix-array dedup", cut_repeats),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; returns the packed sequences."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.lower().replace(' ', '-')}")
    return docs

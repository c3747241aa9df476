"""A training corpus from raw documents: good ones only, one of each near-duplicate group,
without passages repeated elsewhere, packed into sequences.

Each stage takes the session, the documents that the stage before kept, and the folder of
the input tables. Its result is written to the shared scratch folder before the next
stage reads it, so a lost executor costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyho.llm.packing import packed
from tallyho.llm.quality import good_documents
from tallyho.llm.repeats import without_repeats
from tallyho.llm.simhash import first_of_each_group
from tallyho.llm.storage import saved
from tallyho.plans.tables import read_table

STAGES = [
    ("quality", good_documents),
    ("near_duplicates", first_of_each_group),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The table ``documents`` taken through all stages; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

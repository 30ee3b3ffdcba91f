"""From raw documents to packed rows of token ids, in five stages.

Each stage takes (spark, documents, source folder) and returns a table, which is stored and read
again by the next one.  All but the last return the columns of the documents.

Verdicts name documents by doc_id, so rows without one leave in the first stage, and different
documents must have different ones.  A row that repeats as a whole counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from indicia.llm.decontamination import contaminated
from indicia.llm.mixing import mixed_documents
from indicia.llm.ngram_join import similar_documents
from indicia.llm.packing import pack_documents
from indicia.llm.quality_rules import judge
from indicia.llm.screening import screened
from indicia.llm.tokens import read_vocabulary
from indicia.session import load, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = judge(docs, load(spark, sf_dir, "labels")).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each class of near duplicates: five-word shingles, 0.8 or more alike."""
    classes = similar_documents(docs, k=5, percent=80)
    copies = classes.groupBy("doc_id", "component_id").count().filter("count > 1 or doc_id != component_id")
    alone, others = (screened(docs, copies, listed) for listed in (False, True))
    repeated = others.join(copies.filter("doc_id = component_id"), "doc_id", "left_semi").dropDuplicates()
    return alone.union(others.join(copies, "doc_id", "left_anti")).union(repeated)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaked = contaminated(docs, load(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources at their target weights; a document stands in the mix as often as it is to be read."""
    return mixed_documents(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows of token ids."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality rules", keep_good),
    ("n-gram join", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("source mix", mix_sources),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed rows of the documents in ``sf_dir``; each stage's table is kept below the shared
    checkpoint folder, so a lost executor costs one stage at most."""
    docs = load(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

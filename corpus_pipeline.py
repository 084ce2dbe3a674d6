"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of
the input tables. The result of every stage is written to the cluster's shared
folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from farebox.llm import contamination, line_runs, near_duplicates, packing, toxicity
from farebox.llm.store import numbered, stored
from farebox.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the tables ``documents`` and ``labels`` doesn't call toxic."""
    scorer = toxicity.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, scorer)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of words that earlier ones have.

    Those that consist of such runs to the degree of near-duplicates are copies, and go
    as a whole: scraps of them would look like texts of their own.
    """
    # All other columns travel in one, so none can clash with a helper.
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    left = line_runs.drop_repeated_runs(docs.select("doc_id", "text", others.alias("others"), F.length("text").alias("had")))
    whole = F.length("text") * 100 >= F.col("had") * (100 - near_duplicates.PERCENT)
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    found = {c: F.col("text") if c == "text" else length.get(c, F.col("others")[c]) for c in docs.columns}
    return left.where(F.col("text").isNull() | whole).select(*(value.alias(c) for c, value in found.items()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``, each row judged by its own text."""
    rows = numbered(docs.select(F.struct("*").alias("document")), "row", "rows")
    texts = rows.select(F.col("row").alias("doc_id"), "document.text")
    hits = contamination.benchmark_hits(texts, read_table(spark, sf_dir, "benchmark"))
    return rows.join(hits.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 4096, a row per piece."""
    return packing.pack(docs, packing.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

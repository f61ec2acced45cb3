"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the input table directory. All stages but the last preserve the columns of `docs`, whatever their
names. Every stage processes texts of any length without truncation and returns no rows for empty
input. Stages that send text to Python workers first call `use_small_batches` on the session.
"""

from pyspark.sql import DataFrame, SparkSession

from regvault.llm import queries
from regvault.llm.decontamination import drop_contaminated
from regvault.llm.frames import use_small_batches
from regvault.llm.near_duplicates import drop_near_duplicates
from regvault.llm.packing import pack_documents
from regvault.llm.secret_model import generate_labelled_samples, train_randomness_model
from regvault.llm.secret_scan import redact_secrets
from regvault.llm.toxicity import drop_toxic
from regvault.runtime.scratch import materialize
from regvault.runtime.skew import repartition_if_small


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in `sf_dir`.

    Null or empty text is scored as having no informative words. Duplicate rows and null ids are
    scored like any other row. If there are no labels, all documents are kept.
    """
    use_small_batches(spark)
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Null text is treated as empty. Duplicate rows collapse to one, and a row with a null id is kept
    only if its cluster has no other id.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in `sf_dir`.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or
    dropped together.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows, including duplicates and nulls."""
    return redact_secrets(docs, train_randomness_model(generate_labelled_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences that each match the corpus's source distribution.

    Returns the sequence segments with their token ids. Null or empty text yields only the EOS
    token, and null sources are grouped as one source. Duplicate rows are each packed, and extra
    columns are ignored.
    """
    use_small_batches(spark)
    return pack_documents(docs, queries.get_tokenizer_path()).selectExpr(
        "*", "crc32(ids) AS ids_crc32"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_quotes),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs, "doc_id"), sf_dir))
    return docs

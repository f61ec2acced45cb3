"""Queries that run the corpus operators on a directory of tables. Each takes `(spark, data_dir)`.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding), each
stored as `NAME.parquet`.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from regvault.llm import (
    clustering,
    decontamination,
    licenses,
    main_text,
    near_duplicates,
    packing,
    pseudo_likelihood,
    secret_model,
    secret_scan,
    spelling_variants,
    toxicity,
    url_filter,
    warc,
)
from regvault.llm.frames import use_small_batches
from regvault.runtime.scratch import new_scratch_path
from regvault.runtime.skew import repartition_if_small

SITE_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
TOKENIZER_FILENAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path for sequence packing, by default under `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by site rules, falling back to words in its URL."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the record metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    records = read_table(spark, data_dir, "pages").selectExpr(
        "page_id AS record_id", "url AS uri", "CAST(html AS binary) AS payload"
    )
    warc.write_archives(records, archive_dir)
    archived = warc.read_archives(spark, archive_dir).withColumnRenamed(
        "record_id", "page_id"
    )
    return archived.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def masked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked model on the corpus and compute each document's pseudo-likelihood."""
    documents = read_documents(spark, data_dir)
    model = pseudo_likelihood.train_masked_model(documents)
    return pseudo_likelihood.score_documents(documents, model)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of regex matches."""
    documents = read_documents(spark, data_dir)
    model = secret_model.train_randomness_model(
        secret_model.generate_labelled_samples(documents)
    )

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans = format_spans("filter(spans, span -> span.kind != 'random')")
    return secret_scan.find_secrets(
        documents, model, whole_assignments=True
    ).selectExpr(
        "doc_id",
        *map(count_spans, ["assign", "access", "hex"]),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
        count_spans("random"),
    )


def benchmark_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that quote a benchmark item, with the matched item and its position."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license declared in each document, or 'unknown'."""
    model = licenses.train_license_model(spark)
    return licenses.detect_document_licenses(read_documents(spark, data_dir), model)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its group of exact and near duplicates."""
    use_small_batches(spark)
    return near_duplicates.find_near_duplicate_classes(read_documents(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier chain on the labelled documents in `data_dir`."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    return toxicity.train_toxicity_model(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, with a probability for each toxicity category."""
    return toxicity.score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences; return each piece's position and token checksum."""
    documents = read_documents(spark, data_dir)
    return packing.pack_documents(
        documents, get_tokenizer_path(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to the more frequent spelling it is a variant of, if any."""
    words = spelling_variants.extract_words(read_documents(spark, data_dir))
    return spelling_variants.group_spellings(spelling_variants.build_vocabulary(words))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the embeddings (k=16, 3 iterations) and report assignments and compactness."""
    embeddings = repartition_if_small(
        read_table(spark, data_dir, "embeddings"), "vec_id"
    )
    vectors = clustering.quantize(embeddings, dimensions=64, steps_per_unit=64)
    return clustering.cluster_vectors(vectors, n_clusters=16, n_rounds=3).report()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    return main_text.extract_main_text(
        repartition_if_small(read_table(spark, data_dir, "pages"), "page_id")
    )

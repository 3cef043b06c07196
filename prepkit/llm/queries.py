"""Named queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepkit.llm import (
    embeddings, html_text, importance, lines, mixing, packing, personal_data, pieces, quality, search, simhash,
    target_sample,
)
from prepkit.session import read_table

BASE_KINDS = "('email', 'ip', 'card', 'phone')"


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.extract_text(read_table(spark, base_dir, "pages"))


def similar_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line with a word, its group of similar lines and whether it is the one to keep."""
    return lines.similar_lines(read_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data and credentials in every document."""
    docs = read_table(spark, base_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.credential_examples(docs))
    count = lambda kind: f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}"
    joined = lambda spans: f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    return found.selectExpr(
        "doc_id", *map(count, ("email", "ip", "card", "phone")),
        f"sha2({joined(f'filter(spans, s -> s.kind IN {BASE_KINDS})')}, 256) AS base_sha256",
        f"{joined('spans')} AS spans",
    )


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance weight of every document, and whether the sample drawn by it holds the document."""
    return importance.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group that close fingerprints connect."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def piece_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, cut with merge dropout, and a digest of the text that
    they decode to."""
    coded = pieces.encode_pieces(read_table(spark, base_dir, "documents"), decoded=True)
    return coded.select("doc_id", "ids", F.sha2("text", 256).alias("text_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the base and the learned rules keep it."""
    judged = quality.judge(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def embedding_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates and the group that such links connect."""
    return embeddings.near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 1024 token ids."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def search_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and its rank if it is drawn."""
    docs, target = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    return target_sample.draw_like_target(docs, target)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 1, 2 and 3 takes."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents")).drop("source")

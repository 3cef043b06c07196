"""Word-level operators over lines of text.

Input frames carry one line per row (``value``) plus identifying columns such as
``line_id`` or ``file_name``. Counting always aggregates partially before the shuffle,
so very common words ("the") are combined on the map side and do not skew a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepkit.functions.text import DEFAULT_STOPWORDS, clean_stopwords, punct_words, space_tokens


def tokenize_punct(
    df: DataFrame, text_col: str = "value", keep: Sequence[str] = ("line_id",), out: str = "word"
) -> DataFrame:
    """One row per non-empty lowercase word, split on whitespace and common punctuation."""
    return df.select(*keep, F.explode(punct_words(text_col)).alias(out))


def tokenize_space(
    df: DataFrame, text_col: str = "value", keep: Sequence[str] = ("line_id",), out: str = "word"
) -> DataFrame:
    """One row per lowercase token split at single spaces; empty tokens are kept."""
    return df.select(*keep, F.explode(space_tokens(text_col)).alias(out))


def remove_stopwords(df: DataFrame, col: str = "word", stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Drop rows whose ``col`` equals a stopword exactly; an empty or missing list drops nothing."""
    words = clean_stopwords(stopwords)
    if not words:
        return df
    return df.where(~F.col(col).isin(words))


def count_words(tokens: DataFrame, col: str = "word", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per distinct word (optionally per ``by`` columns) as ``count``."""
    return tokens.groupBy(*by, col).agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame, text_col: str = "value", stopwords=None) -> DataFrame:
    """``(word, count)`` over all lines, with optional stopword removal."""
    tokens = tokenize_punct(lines, text_col, keep=())
    return count_words(remove_stopwords(tokens, "word", stopwords))


def top_n_words(df: DataFrame, text_col: str = "value", n: int = 20, stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """The ``n`` most frequent space-separated tokens, ties by word in code point order.

    ``orderBy(...).limit(n)`` plans as a distributed top-k (TakeOrderedAndProject): every
    partition keeps its best ``n`` and only those are merged.
    """
    tokens = remove_stopwords(tokenize_space(df, text_col, keep=()), "word", stopwords)
    return count_words(tokens).orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)


def word_count_by_file(lines: DataFrame, file_col: str = "file_name", text_col: str = "value") -> DataFrame:
    """``(file_name, word, count)`` for every word of every file."""
    return count_words(tokenize_punct(lines, text_col, keep=(file_col,)), by=(file_col,))


def document_frequency(lines: DataFrame, file_col: str = "file_name", text_col: str = "value") -> DataFrame:
    """``(word, files)``: the number of distinct files containing each word."""
    per_file = word_count_by_file(lines, file_col, text_col)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"))


def _ranked(df: DataFrame, part: str, order: Sequence[Column], k: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def tfidf_top_terms(
    lines: DataFrame, k: int = 5, file_col: str = "file_name", text_col: str = "value"
) -> DataFrame:
    """Per file, the ``k`` words of highest tf-idf (tf = share of the file's words,
    idf = ln(files with words / files containing the word)); ties by word ascending."""
    per_file = word_count_by_file(lines, file_col, text_col)
    by_file = Window.partitionBy(file_col)
    tf = per_file.withColumn("tf", F.col("count") / F.sum("count").over(by_file))
    df_ = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_files = per_file.select(F.count_distinct(file_col)).scalar()
    scored = tf.join(df_, "word").withColumn("tfidf", F.col("tf") * F.log(n_files / F.col("df")))
    top = _ranked(scored, file_col, [F.col("tfidf").desc(), F.col("word").asc()], k)
    return top.select(file_col, F.col("rank").cast("int"), "word", "tfidf")


def bigram_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """``(first, second, count)`` for adjacent words within one line."""
    w = punct_words(text_col)
    k = F.size(w) - 1
    pairs = F.when(
        k >= 1,
        F.zip_with(F.slice(w, 1, k), F.slice(w, 2, k), lambda a, b: F.struct(a.alias("first"), b.alias("second"))),
    )
    bigrams = lines.select(F.explode(pairs).alias("p")).select("p.first", "p.second")
    return bigrams.groupBy("first", "second").agg(F.count(F.lit(1)).alias("count"))


def top_words_per_file(
    lines: DataFrame, k: int = 3, stopwords=DEFAULT_STOPWORDS, file_col: str = "file_name", text_col: str = "value"
) -> DataFrame:
    """Per file, the ``k`` most frequent non-stopwords; ties by word ascending."""
    tokens = remove_stopwords(tokenize_punct(lines, text_col, keep=(file_col,)), "word", stopwords)
    counts = count_words(tokens, by=(file_col,))
    top = _ranked(counts, file_col, [F.col("count").desc(), F.col("word").asc()], k)
    return top.select(file_col, F.col("rank").cast("int"), "word", "count")


def repeated_lines(lines: DataFrame, file_col: str = "file_name", text_col: str = "value") -> DataFrame:
    """Exact line texts present in at least two files (blank-only lines excluded)."""
    text = F.col(text_col)
    kept = lines.where(~text.rlike("^[ \\t]*$"))
    stats = kept.groupBy(text_col).agg(
        F.count_distinct(file_col).alias("files"), F.count(F.lit(1)).alias("occurrences")
    )
    return stats.where(F.col("files") >= 2)


def word_file_index(lines: DataFrame, file_col: str = "file_name", text_col: str = "value") -> DataFrame:
    """Inverted index: ``(word, files)`` with the sorted distinct files holding each word."""
    pairs = tokenize_punct(lines, text_col, keep=(file_col,)).distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list(file_col)).alias("files"))


def file_text_profile(
    lines: DataFrame, file_col: str = "file_name", text_col: str = "value", line_no_col: str = "line_no"
) -> DataFrame:
    """Per file: lines, blank lines, words, distinct words and the largest line number."""
    with_words = lines.select(file_col, line_no_col, punct_words(text_col).alias("w"))
    per_line = with_words.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size("w") == 0).alias("blank_lines"),
        F.sum(F.size("w")).cast("bigint").alias("words"),
        F.max(line_no_col).alias("max_line_no"),
    )
    distinct = (
        with_words.select(file_col, F.explode("w").alias("word"))
        .groupBy(file_col)
        .agg(F.count_distinct("word").alias("distinct_words"))
    )
    out = per_line.join(distinct, file_col, "left")
    return out.select(
        file_col, "lines", "blank_lines", "words",
        F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words"),
        F.col("max_line_no").cast("int"),
    )


def heavy_hitter_words(lines: DataFrame, share: float = 0.001, text_col: str = "value") -> DataFrame:
    """Words making up at least ``share`` of all words, with their counts.

    Counts are exact: the partial aggregate keeps one entry per distinct word per task, so
    memory follows the vocabulary, not the text volume.
    """
    counts = word_counts(lines, text_col)
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total).select(
        "word", F.col("count").alias("count_est")
    )


def approx_distinct_words(
    lines: DataFrame, file_col: str = "file_name", text_col: str = "value", lg_config_k: int = 14
) -> DataFrame:
    """Estimated vocabulary size per file, plus a row with NULL file for all files together.

    Each file gets a mergeable HyperLogLog sketch (relative error about 1.04 / sqrt(2^k),
    near exact for small vocabularies); the overall estimate is the union of the per-file
    sketches, so the word rows are read once and never duplicated per grouping level.
    """
    tokens = tokenize_punct(lines, text_col, keep=(file_col,))
    sketches = tokens.groupBy(file_col).agg(F.hll_sketch_agg("word", lg_config_k).alias("s"))
    per_file = sketches.select(file_col, F.hll_sketch_estimate("s").alias("distinct_est"))
    overall = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("s")).alias("distinct_est")).select(
        F.lit(None).cast("string").alias(file_col), "distinct_est"
    )
    return per_file.unionByName(overall).select(file_col, F.col("distinct_est").cast("bigint"))

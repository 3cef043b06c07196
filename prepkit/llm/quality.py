"""Quality rules: text statistics and an ordered list of reject rules learned from labels."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper_words", "n_distinct_words")
STATISTICS = StructType([StructField(name, LongType()) for name in COUNTS])

# Shares that rules put thresholds on; the divisor is never zero once a text has a word.
FEATURES = {
    "n_words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "dup_lines_per_word": "n_dup_lines / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "upper_share": "n_upper_words / n_words",
    "distinct_share": "n_distinct_words / n_words",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    again = np.fromiter((found[w] > 1 for w in windows), dtype=np.int64, count=len(windows))
    return int(np.count_nonzero(np.convolve(again, np.ones(WINDOW, dtype=np.int64))))


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; words are runs without ASCII white space."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(bytes.isupper, words)),
        len(set(words)),
    )


@F.pandas_udf(STATISTICS)
def text_statistics(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in text], columns=list(COUNTS), dtype="int64")


# Otherwise a filter on the statistics would measure each text once more.
text_statistics = text_statistics.asNondeterministic()


def base_failed(stats: Column) -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def __str__(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def covered(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    """Add the condition with the greatest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < most and not bad[inside].all():
        p0, n0 = bad[inside].sum(), inside.sum()
        best, best_gain = None, 0.0
        for feature, v in values.items():
            cuts = np.unique(np.quantile(v[inside], np.linspace(0, 1, 65)[1:-1], method="nearest"))
            for above in (True, False):
                for cut in cuts.tolist():
                    condition = Condition(feature, above, cut)
                    hit = inside & condition.holds(values)
                    p, n = bad[hit].sum(), hit.sum()
                    gain = p * (np.log2(p / n) - np.log2(p0 / n0)) if p else 0.0
                    if gain > best_gain + 1e-9:
                        best, best_gain = condition, gain
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float]:
    """Cut last conditions as long as that separates held-out rows at least as well."""
    def worth(r: Rule) -> tuple[float, float]:
        hit = covered(r, values)
        p, n = bad[hit].sum(), hit.sum()
        return (2 * p - n) / max(n, 1), (p + 1) / (n + 2)

    kept = max((rule[:k] for k in range(len(rule), 0, -1)), key=lambda r: worth(r)[0])
    return kept, worth(kept)[1]


def learn_rules(
    labelled: pd.DataFrame, precision: float = 0.9, most_conditions: int = 4, most_rules: int = 16
) -> list[Rule]:
    """Sequential covering over rows of ``FEATURES`` and a boolean ``bad``.

    A third of the rows is held out: a rule grows on the others, is pruned on these, and enters
    the list only if at least ``precision`` of the held-out rows it covers are bad. Rows that a
    rule covers leave before the next one grows.
    """
    values = {f: labelled[f].to_numpy(dtype=float) for f in FEATURES}
    bad = labelled["bad"].to_numpy(dtype=bool)
    held = np.arange(len(bad)) % 3 == 0
    rules: list[Rule] = []
    left = np.ones(len(bad), dtype=bool)
    part = lambda rows: {f: v[rows] for f, v in values.items()}
    while len(rules) < most_rules and bad[left & ~held].any() and bad[left & held].any():
        rule = _grow(part(left & ~held), bad[left & ~held], most_conditions)
        if not rule:
            break
        rule, right = _prune(rule, part(left & held), bad[left & held])
        if right < precision:
            break
        rules.append(rule)
        left &= ~covered(rule, values)
    return rules


def decision(rules: list[Rule]) -> Column:
    """The first rule that rejects a row, as text, or null; reads the columns of ``COUNTS``."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        text = " AND ".join(map(str, rule))
        verdict = F.when(F.expr(text), F.lit(text)).otherwise(verdict)
    return verdict


def labelled_features(docs: DataFrame, labels: DataFrame, sample: int) -> pd.DataFrame:
    """Features of at most ``sample`` labelled documents that pass the base rules.

    The sample is taken by a hash of the id, so it is the same in every run.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    measured = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", text_statistics("text").alias("s")
    )
    return (
        measured.where(~base_failed(F.col("s")))
        .select("doc_id", (F.col("quality") == 0).alias("bad"), "s.*")
        .selectExpr("doc_id", "bad", *(f"CAST({e} AS DOUBLE) AS {f}" for f, e in FEATURES.items()))
        .toPandas()
        .sort_values(["doc_id", "bad"], ignore_index=True)
    )


def judge(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Measure ``docs(doc_id, text)`` and judge them by the base and the learned rules.

    One row per document: ``doc_id``, the counts, ``base_failed``, ``rule`` (the learned rule
    that rejects it, if any) and ``kept``. A null or empty text has no words and fails the base
    rules. Labels without an id or a quality are left out; without usable labels only the base
    rules count. ``sample`` bounds the labelled rows that rules are learned from.
    """
    rules = learn_rules(labelled_features(docs, labels, sample))
    stats = docs.select("doc_id", text_statistics("text").alias("s"))
    failed = stats.select("doc_id", "s.*", base_failed(F.col("s")).alias("base_failed"))
    return failed.withColumn("rule", F.when(~F.col("base_failed"), decision(rules))).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def keep_good(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are.

    Each row is judged by its own text, so repeated ids and further columns do no harm.
    """
    rules = learn_rules(labelled_features(docs, labels, sample))
    s = F.struct(text_statistics("text").alias("s"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    judged = docs.select(s.alias("j")).select("j.row", "j.s.*", base_failed(F.col("j.s")).alias("base_failed"))
    return judged.where(~F.col("base_failed") & decision(rules).isNull()).select("row.*")

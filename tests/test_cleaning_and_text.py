"""Row cleaning and tokenizer behaviour on small hand-built rows, odd rows included."""

from collections import Counter

from prepkit.functions.text import punct_words
from prepkit.operators import cleaning, text

PASSAGE = [
    "\"The miller's cart--an old cart--stood in a field....\"",
    "In the rain, the farmers' dogs slept; DOGS don't mind: rain? Rain!",
]


def test_filter_active_users_is_exact(spark):
    df = spark.createDataFrame(
        [("k71", None), ("k18", "active "), ("k40", "active"), ("k09", "suspended"), ("k52", "ACTIVE"), ("k33", "active")],
        "user_id string, status string",
    )
    kept = cleaning.filter_active_users(df)
    assert sorted(r.user_id for r in kept.collect()) == ["k33", "k40"]
    assert sorted(kept.collect()) == sorted(cleaning.filter_active_users(kept).collect())


def test_filter_even_numbers_keeps_zero_and_negatives(spark):
    df = spark.createDataFrame([(v,) for v in [17, -8, None, 0, 230, -5, 94, 2**40]], "value bigint")
    assert sorted(r.value for r in cleaning.filter_even_numbers(df).collect()) == [-8, 0, 94, 230, 2**40]


def test_remove_null_or_empty_keeps_values_untrimmed(spark):
    rows = [("  ",), ("Noor",), (None,), ("\t",), ("",), (" x ",)]
    df = spark.createDataFrame(rows, "name string")
    assert sorted(r.name for r in cleaning.remove_null_or_empty(df, "name").collect()) == sorted(
        ["Noor", "\t", " x "]
    )


def test_explode_to_rows(spark):
    df = spark.createDataFrame(
        [("rita", None), ("omar", ["SKU-8", None, "SKU-8", "SKU-2"]), ("lena", []), ("finn", ["SKU-5"])],
        "user_id string, products array<string>",
    )
    out = cleaning.explode_to_rows(df, "products")
    assert out.columns == ["user_id", "products"]
    assert sorted(out.collect(), key=str) == sorted(
        [("omar", "SKU-8"), ("omar", None), ("omar", "SKU-8"), ("omar", "SKU-2"), ("finn", "SKU-5")], key=str
    )


def test_space_tokens_keep_empty_pieces(spark):
    df = spark.createDataFrame([(1, "a  b "), (2, "")], "line_id long, value string")
    toks = [(r.line_id, r.word) for r in text.tokenize_space(df).collect()]
    assert sorted(toks) == [(1, ""), (1, ""), (1, "a"), (1, "b"), (2, "")]


def test_punct_tokens_on_passage(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(PASSAGE)], "line_id long, value string")
    words = [r.word for r in text.tokenize_punct(df).collect()]
    counts = Counter(words)
    assert len(words) == 22 and len(counts) == 15
    assert counts["rain"] == 3 and counts["the"] == 3 and counts["dogs"] == 2
    assert {"miller's", "farmers'", "don't"} <= set(counts)
    without = Counter(r.word for r in text.remove_stopwords(text.tokenize_punct(df)).collect())
    assert len(without) == 11 and sum(without.values()) == 15


def test_unicode_lowercase_is_full_mapping(spark):
    # Made-up words exercising the dotted capital I and a final sigma.
    df = spark.createDataFrame([(1, "İlgaz ΟΔΟΣ\x0bx y")], "line_id long, value string")
    words = [r.word for r in text.tokenize_punct(df).collect()]
    assert words == ["i̇lgaz", "οδος", "x y"]


def test_stopword_lists_that_remove_nothing(spark):
    df = spark.createDataFrame([("the",), ("The",), ("x",)], "word string")
    for stopwords in (None, [], ["The"], [None]):
        kept = sorted(r.word for r in text.remove_stopwords(df, "word", stopwords).collect())
        assert kept == (["the", "x"] if stopwords == ["The"] else ["The", "the", "x"])


def test_top_n_words_tie_break(spark):
    phrases = ["tram bus tram an", "Bus in ferry tram", "the tram", "bus tram a cab"]
    df = spark.createDataFrame([(p,) for p in phrases], "text string")
    top = text.top_n_words(df, "text", 3)
    assert [(r.word, r["count"]) for r in top.collect()] == [("tram", 5), ("bus", 3), ("cab", 1)]


def test_bigrams_never_span_lines(spark):
    df = spark.createDataFrame([("a b c",), ("d",), ("",), ("c d",)], "value string")
    got = {(r.first, r.second): r["count"] for r in text.bigram_counts(df).collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("c", "d"): 1}


def test_heavy_hitters_are_exact_and_complete(spark):
    rows = [("w%d the the" % i,) for i in range(2000)]
    df = spark.createDataFrame(rows, "value string")
    hh = {r.word: r.count_est for r in text.heavy_hitter_words(df, share=0.01).collect()}
    assert hh == {"the": 4000}


def test_sigma_before_apostrophe_is_not_final(spark):
    # Made-up word: the sigma is followed by an apostrophe and a letter, so it is not final.
    df = spark.createDataFrame([(1, "ΟΔΟΣ's ΟΔΟΣ.")], "line_id long, value string")
    assert [r.word for r in text.tokenize_punct(df).collect()] == ["οδοσ's", "οδος"]


def test_separators_and_what_stays_inside_words(spark):
    df = spark.createDataFrame([(1, "a\u00a0b\tc\x0cd\re--f...g (h) 3rd don't")], "line_id long, value string")
    words = [r.word for r in text.tokenize_punct(df).collect()]
    assert words == ["a\u00a0b", "c", "d", "e", "f", "g", "(h)", "3rd", "don't"]


def test_lines_without_words(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " -- ,\t. "), (4, "?a ")], "line_id long, value string")
    assert {r.line_id: r.words for r in df.select("line_id", punct_words("value").alias("words")).collect()} == {
        1: None, 2: [], 3: [], 4: ["a"],
    }
    assert [tuple(r) for r in text.tokenize_punct(df).collect()] == [(4, "a")]


def test_empty_token_can_rank_in_top_words(spark):
    df = spark.createDataFrame([("x  y  z  ",), ("x  ",)], "text string")
    top = [(r.word, r["count"]) for r in text.top_n_words(df, "text", 2).collect()]
    assert top == [("", 6), ("x", 2)]

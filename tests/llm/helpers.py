"""Small made-up documents, odd rows among them, that the tests of several operators share."""

ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, digest int, doc string"


def odd_documents(spark, extra=()):
    """NULLs in every column, empty and long texts, ties, repeated rows and columns with clashing names."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    long = " ".join(words[(i * i + i // 7) % 10] + str(i % 97) for i in range(20_000))
    rows = [
        (1, None, "en", "a", 5, "x", 1, "d"),
        (2, "", None, "a", None, None, None, None),
        (3, " \t\n", "en", None, 3, "x", 1, "d"),
        (4, "one two three", "en", "b", 13, "x", 1, "d"),
        (5, "one  two\nthree", "en", "b", 14, "x", 1, "d"),
        (6, "one two  three", "en", "a", 14, "x", 1, "d"),
        (7, long, "en", "c", len(long), "x", 1, "d"),
        (7, long, "en", "c", len(long), "x", 1, "d"),
        (None, "no id", None, None, None, None, None, None),
        (None, "no id", None, None, None, None, None, None),
        (8, "x" * 50_000, "en", "c", 50_000, "x", 1, "d"),
        (9, "é▁ \U0001f600 \x00 <0x41> end", "fr", "é", 9, "x", 1, "d"),
        *extra,
    ]
    return spark.createDataFrame(rows, ODD_SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], ODD_SCHEMA)

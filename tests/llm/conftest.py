import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, empty and long texts, repeated rows and ids, and columns that operators use themselves."""
    words = ["the", "river", "runs", "of", "stone", "and", "light", "for", "every", "house", "in", "winter"]
    text = lambda seed, n: " ".join(words[(seed * 7 + i * i + i // 5) % 12] for i in range(n))
    rows = [(i, text(i, 30 + i), ["en", "fr", None][i % 3], ["a", "b", None, "c"][i % 4], i) for i in range(40)]
    rows += [(100 + i, "Copied words stand in many places of the same table.", "en", "a", 0) for i in range(30)]
    rows += [(200, None, "en", "a", 0), (201, "", None, None, 0), (202, " \n\t", "en", "b", 0), (203, "?!", "en", "b", 0),
             (None, "A text without an id.", "en", "a", 0), (5, text(5, 35), "fr", "b", 5), (5, text(5, 35), "fr", "b", 5),
             (204, text(3, 30_000), "en", "c", 0), (205, "word", None, "c", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").selectExpr(
        "*", "'x' AS rank", "1 AS size", "2 AS score", "'y' AS held_out", "3 AS bucket").repartition(5)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)

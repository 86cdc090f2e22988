import pytest

DOCUMENTS = ("doc_id bigint, text string, lang string, source string, n_chars int,"
             " text_key string, size int, n_words string")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, lang, source).

    Its last columns are made up and have names that the operators use themselves.
    """

    def build(rows, partitions=3):
        full = [(*r, *("en", "web")[len(r) - 2:], None, "own", 7, "own") if len(r) < 4
                else (*r, None, "own", 7, "own") for r in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Made up: null ids and texts, no words, repeated rows, one id with two texts, words beyond ASCII, a long text."""
    prose = "Ün café près d'ici.\n\n  The MIT License   und\tso weiter\x0b!\nthe mit license"
    return [(1, None), (2, ""), (3, " \t\n"), (4, prose), (4, prose), (4, prose + " x"), (None, prose), (None, None),
            (5, "one"), (6, "one two"), (7, "word " * 30_000), (8, "\x00 nul \x1f İK")]

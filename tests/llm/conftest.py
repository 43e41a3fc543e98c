import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, size long"


@pytest.fixture
def documents(spark):
    """Makes small tables with two extra columns whose names the operators use inside."""

    def make(rows):
        return spark.createDataFrame([(*row, *[None] * (4 - len(row)), "kept", 7) for row in rows], SCHEMA)

    return make


# Made-up odd rows: nulls, empty and wordless texts, repeated rows and ids, one long text.
ODD = [
    (1, "One two three. One two three.", "en", "a"),
    (1, "One two three. One two three.", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "b"),
    (4, " \n\t ", None, "b"),
    (None, "no id here", "en", None),
    (5, "word " * 30_000, "en", "a"),
    (6, "é 漢字 😀 <|endoftext|>", "fr", "ö"),
]


@pytest.fixture
def odd(documents):
    return documents(ODD)


@pytest.fixture
def empty(documents):
    return documents(ODD).limit(0)

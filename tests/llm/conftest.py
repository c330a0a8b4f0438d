import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, count string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, numbered from 0, with two more columns whose names operators use too."""
    def build(texts, sources=None, langs=None):
        rows = [(k, t, langs[k] if langs else "en", sources[k] if sources else "web", 0.5, "x") for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def sentences():
    """Repeatable invented prose: ``sentences(seed, n)`` gives n words."""
    import random

    syllables = "ba ko ri ten mu sal dor pe lin gra vo tis".split()

    def build(seed, n):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(n))

    return build

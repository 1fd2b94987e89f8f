import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
# Names that operators use inside; input columns of the same names must do no harm.
CLASHING = ["fp", "node", "key", "label", "score", "shard", "topic", "curve", "part", "file", "pick", "terms"]


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text[, lang[, source]]) rows, with extra columns."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, r[3] if len(r) > 3 else None, None, *CLASHING)
                for r in rows]
        return spark.createDataFrame(full, DOCUMENT + "".join(f", {c} string" for c in CLASHING))

    return make

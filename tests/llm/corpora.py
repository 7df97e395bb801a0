"""Small test corpora with edge-case documents. All text is synthetic."""

import random
import re

from tests.comparison import make_df

# Column names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = """row name score spans digest salt _salt id part ids words found labelled place member text_hash text_sha256
    keep_id group_size kept lang_pred language draw count tokens size head contaminated n_words""".split()
DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_documents():
    """Return rows with null, empty, blank, very long and non-ASCII text, a duplicate row, a duplicate ID and null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, generate_text("long", 60_000)),
        (9005, "Straße İstanbul ÉCOLE 日本語 😀 x\x00y"),
        (9006, "the very same row, twice over"),
        (9006, "the very same row, twice over"),
        (9007, "one id"),
        (9007, "with two different texts"),
        (None, "a row without an id"),
        (None, None),
    ]


def create_documents_df(spark, rows, partitions=3):
    return with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(partitions)
    )


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *[f"'own {name}' AS {name}" for name in CLASHING_COLUMNS],
        "1 AS `odd.name (x)`",
    )


def assert_columns_untouched(result, source):
    assert result.dtypes == source.dtypes
    assert result.select(CLASHING_COLUMNS).distinct().collect() == [
        tuple(f"own {name}" for name in CLASHING_COLUMNS)
    ]


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def reference_word_matches(text):
    return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_words(text):
    return [match[0] for match in reference_word_matches(text)]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(df))

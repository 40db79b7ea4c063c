"""Synthetic text generators and document DataFrame helpers for tests."""

import random

from pyspark.sql.functions import lit

from starweave.sources.tables import create_literal_table

SYLLABLES = "ka lo mi ren tu vas ön él zor bi na shu qe dil fa gro".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    """salt word bits run best digest node weight line lines leaf shape kept score
    anchor start grams label count row dropped_lines quality payload original""".split()
)


def words(seed, count):
    """Generate `count` synthetic words. Different seeds share no long n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(seed, count):
    return " ".join(words(seed, count))


def make_documents_df(spark, rows):
    """Create a documents DataFrame with extra columns that test for name collisions.

    Each row is an (id, text) pair or a plain text, whose ID is then its 0-based index.
    """
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return with_clashing_columns(
        create_literal_table(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit("in the way") for name in CLASHING_NAMES})


def make_edge_case_rows(first_id=1000):
    """Return null, empty, blank and very long texts, a duplicate, an ID conflict and a null ID."""
    texts = [None, "", " \t\n", "x", "\0 日本語 😀", prose("long", 30_000), "y" * 5000]
    rows = list(enumerate(texts, start=first_id))
    duplicate_row = (2**40, prose("twice", 40))
    conflicting_id = -7
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (conflicting_id, "a"),
        (conflicting_id, "b"),
        (None, duplicate_row[1]),
    ]


def resolve_texts_by_id(rows):
    """Map each ID to its text, sorted by ID, resolving nulls and duplicates as the operators do."""
    texts_by_id = {}
    for i, row in enumerate(rows):
        doc_id, text = row if isinstance(row, tuple) else (i, row)
        if doc_id is not None:
            texts_by_id[doc_id] = max(texts_by_id.get(doc_id, ""), text or "")
    return dict(sorted(texts_by_id.items()))


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def has_python_operator(df):
    """Return whether the DataFrame's physical plan contains a Python, Arrow or Pandas operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Arrow", "Pandas"))

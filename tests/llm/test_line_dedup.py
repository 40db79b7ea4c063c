import random
import re
from collections import Counter, defaultdict

import pytest

from starweave.llm.line_dedup import TemplateTree
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    has_python_operator,
    words,
)


def find_constant_tokens(tokens, support, tree):
    """Return a line's constant (position, token) pairs, or None if there are too few."""
    fields = [field for field in enumerate(tokens) if field[1] != "<*>"]
    min_ratio = tree.min_constant_share
    min_constants = max(
        tree.min_constants,
        min_ratio * len(tokens),
        tree.depth + min_ratio * (len(fields) - tree.depth),
    )
    fields = [field for field in fields if support[field] >= tree.min_docs]
    fields.sort(key=support.get, reverse=True)
    counts = [0, *map(support.get, fields), 0]
    for n in range(1, len(fields) + 1):
        is_gap = counts[n] >= 1.5 * counts[n + 1] and 10 * counts[n] >= counts[n - 1]
        if is_gap and n >= min_constants:
            return frozenset(fields[:n])
    return None


def build_leaf_templates(patterns, tree):
    """Map each line pattern to its template, if any. The input lists a pattern once per document."""
    support = Counter(field for tokens in patterns for field in enumerate(tokens))
    candidates = {
        tokens: find_constant_tokens(tokens, support, tree) for tokens in patterns
    }
    counts = Counter(candidates[tokens] for tokens in patterns)
    matched = {
        pattern: template
        for pattern, template in candidates.items()
        if template and counts[template] >= tree.min_docs
    }
    unmatched = [tokens for tokens in patterns if tokens not in matched]
    return matched | build_leaf_templates(unmatched, tree) if matched else {}


def brute_force_recurring_lines(rows, tree):
    """Build the template tree in memory and return each document's recurring line numbers."""
    lines = {}
    for doc_id, text in resolve_texts_by_id(rows).items():
        for line_no, line in enumerate(text.split("\n")):
            if tokens := re.findall(r"[^ \t-\r]+", line):
                masked = [
                    "<*>" if re.search("[0-9@]|://", token) else token
                    for token in tokens
                ]
                has_enough_constants = (
                    1 - masked.count("<*>") / len(tokens) >= tree.min_constant_share
                )
                lines[doc_id, line_no] = tuple(
                    masked if has_enough_constants else tokens
                )

    patterns = [
        tokens
        for _, tokens in {(doc_id, tokens) for (doc_id, _), tokens in lines.items()}
    ]
    prefix_counts = Counter((len(tokens), tokens[: tree.depth]) for tokens in patterns)

    def get_leaf_key(tokens):
        if prefix_counts[leaf := (len(tokens), tokens[: tree.depth])] >= tree.min_docs:
            return leaf
        return len(tokens), "<*>", tokens[tree.depth : 2 * tree.depth]

    leaves = defaultdict(list)
    for tokens in patterns:
        leaves[get_leaf_key(tokens)].append(tokens)
    templates = {
        leaf: build_leaf_templates(patterns, tree) for leaf, patterns in leaves.items()
    }
    occurrences = defaultdict(list)
    for position, tokens in lines.items():
        leaf = get_leaf_key(tokens)
        occurrences[leaf, templates[leaf].get(tokens, tokens)].append(position)

    dropped = defaultdict(list)
    for positions in occurrences.values():
        if len({doc_id for doc_id, _ in positions}) >= tree.min_docs:
            for doc_id, line_no in positions[tree.keep_first :]:
                dropped[doc_id].append(line_no)
    return {doc_id: sorted(dropped[doc_id]) for doc_id in resolve_texts_by_id(rows)}


def test_removes_boilerplate_with_variable_fields_and_preserves_prose(spark):
    bodies = [
        f"It was the {prose(n, 9)}\n\n{prose(-n - 1, 2)} x{n}\n{n} {n}"
        for n in range(6)
    ]
    # The names and email addresses are synthetic.
    footer = "This was posted by {0} in the forum\n  Write  to\t{0}@example.org\r"
    rows = [
        f"Page {page} of 9\n{body}\n{footer.format(name)}"
        for page, (body, name) in enumerate(zip(bodies, words("names", 6), strict=True))
    ]
    rows += ["my refrain\n" * 20, "Page 12 of 40", *["four times only"] * 4]
    docs_df = make_documents_df(spark, rows)
    cleaned_df = TemplateTree().clean(docs_df)
    assert cleaned_df.columns == [
        *docs_df.columns,
        "dropped_lines_",
    ] and not has_python_operator(cleaned_df)
    result = collect_by_id(cleaned_df)
    assert [result[i].text for i in range(12)] == [*bodies, rows[6], "", *rows[8:]]
    assert result[0].dropped_lines_ == [0, 5, 6] and result[0].lines == "in the way"


def fill_template(template, count):
    """Generate lines by filling each template field with one of 1,000 synthetic names."""
    rng = random.Random(template)
    names = sorted(set(words("names", 3000)))[:1000]
    return [
        template.format(*rng.choices(names, k=template.count("{}")))
        for _ in range(count)
    ]


@pytest.mark.parametrize("n_docs", [500, 20_000])
def test_removes_two_field_template_at_any_corpus_size(spark, n_docs):
    rows = fill_template("This was posted by {} in the forum {}", n_docs)
    assert (
        TemplateTree().clean(make_documents_df(spark, rows)).filter("text = ''").count()
        == n_docs
    )


@pytest.mark.parametrize("n_docs", [500, 20_000])
def test_preserves_shared_prefix_sentences_and_removes_template_with_leading_field(
    spark, n_docs
):
    sentences = fill_template("I do not {} {} {}", n_docs) + fill_template(
        "I do not like {}", 20
    )
    signatures = fill_template("{} wrote this post in the general forum", 8)
    cleaned_df = TemplateTree().clean(make_documents_df(spark, sentences + signatures))
    assert sorted(row.text for row in cleaned_df.select("text").collect()) == [
        ""
    ] * 8 + sorted(sentences)


def test_spare_copies_preserves_duplicate_bodies_but_removes_boilerplate(spark):
    body = [prose(i, 20) for i in range(12)]
    footer = prose("footer", 7)
    near_duplicates = [
        [*body[:i], f"{body[i]} edited", *body[i + 1 :]] for i in range(8)
    ]
    bodies = [
        *map("\n".join, near_duplicates),
        *(prose(-i, 30) for i in range(20, 50)),
        *["so short"] * 6,
    ]
    rows = [f"{text}\n{footer}" for text in bodies[:-6]] + bodies[-6:]
    result = collect_by_id(
        TemplateTree(spare_copies=True).clean(make_documents_df(spark, rows))
    )
    assert [result[i].text for i in range(len(rows))] == bodies


def test_deduplicates_rare_template_in_large_leaf_and_preserves_prose(spark):
    frequent = fill_template("This was posted by {} in the forum {}", 20_000)
    rare = fill_template("This was posted by {} as reply to {}", 6)
    sentences = [f"This was posted {prose(n, 6).upper()}" for n in range(50)]
    sentences += fill_template("It was the {} {} {} {} {}", 10_000)
    cleaned_df = TemplateTree(keep_first=True).clean(
        make_documents_df(spark, [*frequent, *rare, *sentences])
    )
    retained = [
        row.text for row in cleaned_df.filter("text != ''").select("text").collect()
    ]
    assert len(retained) == 2 + len(sentences) and set(retained) == {
        frequent[0],
        rare[0],
        *sentences,
    }


def test_rebuilds_document_with_many_lines_under_downstream_filter(spark):
    rows = ["a footer\nown words\n" * 100_000, *["a footer"] * 4]
    cleaned_df = (
        TemplateTree().clean(make_documents_df(spark, rows)).filter("text != ''")
    )
    assert [row.text for row in cleaned_df.collect()] == ["own words\n" * 100_000]


@pytest.mark.parametrize(
    "tree",
    [
        TemplateTree(),
        TemplateTree(
            min_docs=2,
            depth=1,
            min_constant_share=0.7,
            min_constants=2,
            keep_first=True,
        ),
    ],
)
def test_dropped_lines_match_brute_force(spark, tree):
    rng = random.Random(0)
    vocabulary = ["a", "b", "7", "x9", *words("rare", 40)]
    weights = [30, 12, 3, 3, *[0.3] * 40]

    def make_line():
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(0, 7)))

    rows = [
        "\n".join(make_line() for _ in range(8)) for _ in range(150)
    ] + make_edge_case_rows()
    expected = brute_force_recurring_lines(rows, tree)
    result = collect_by_id(tree.clean(make_documents_df(spark, rows)))
    assert {doc_id: row[-1] for doc_id, row in result.items()} == expected
    for doc_id, text in resolve_texts_by_id(rows).items():
        retained = (
            line for i, line in enumerate(text.split("\n")) if i not in expected[doc_id]
        )
        assert result[doc_id].text == "\n".join(retained)

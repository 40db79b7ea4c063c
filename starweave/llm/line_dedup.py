"""Boilerplate line removal using a fixed-depth tree of line templates, in pure Spark SQL.

As in the Drain log parser (He et al., 2017), obviously variable tokens are masked, and each line is
routed to a leaf by its token count and prefix tokens. Lines with a rare prefix fall back to the
wildcard branch, which routes on the tokens after the prefix. A token's support is its frequency at
that position within the leaf. A line's tokens are ranked by support, and those before the drop in
support are treated as constants. The cutoff is a ratio, so field values do not become constants as
the corpus grows. Unlike Drain's incremental merging, these counts are independent of line order
and can be aggregated in parallel. A line's template consists of its constant tokens, and lines
whose template recurs across documents are removed. Support is then recomputed on each leaf's
remaining lines, so that a frequent template does not hide a rare one.

Lines are shuffled as hashes. Tokens are compared only in leaves that could yield a new recurring
template, and only once per distinct line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    array_repeat,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from starweave.llm.frames import (
    Workspace,
    prefiltered_left_join,
    prefiltered_join,
    deduplicate_by_key,
    split_by_bitmap,
    select_texts,
    union_all,
    unique_column_name,
    with_group_totals,
    workspace,
)
from starweave.operators.joins import shuffle_join, salted_join
from starweave.sources.storage import materialize

WILDCARD = "<*>"

# Tokens containing a digit, email addresses and URLs are variable fields at any position.
_VARIABLE_TOKEN = "(?<![^ ])(?:[^ 0-9@:]++|:(?!//))*+[^ ]++"
_OTHER_SPACES = "\t\x0b\x0c\r"

# Minimum support ratio between a line's rarest constant and any of its variable fields.
_FIELD_GAP = 1.5

# A token whose support is lower than the previous ranked token's by more than this factor is
# treated as a high-cardinality field value, unless further constants accompany it.
_HIGH_CARDINALITY = 10

# Word trigrams per document sketch, and the sketch overlap at which documents are near-duplicates.
_SKETCH_SIZE, _COPY_OVERLAP = 16, 0.5


@dataclass(frozen=True)
class TemplateTree:
    """Finds the lines whose template occurs in at least `min_docs` documents.

    Text is split into lines on line feeds and into tokens on whitespace. The tree branches on the
    first `depth` tokens. Sentences often share a prefix, so that alone is not a match: a word is a
    variable field only if `min_constant_share` of the other tokens are also constant, with at least
    `min_constants` constants in total. Otherwise a line matches only itself. Blank lines and lines
    repeated only within one document are kept.

    `keep_first` also keeps each template's first occurrence, ordered by document id and line
    number. `spare_copies` keeps lines that recur only because the whole document is duplicated, so
    that a later step can still detect and deduplicate near-duplicate documents.
    """

    min_docs: int = 5
    depth: int = 3
    min_constant_share: float = 0.5
    min_constants: int = 5
    keep_first: bool = False
    spare_copies: bool = False

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove recurring lines from `text`, preserving all other columns.

        Appends a `dropped_lines` column with the zero-based numbers of the removed lines, adding
        underscores to the name if it already exists. The text becomes empty if it is null or all
        its lines are removed. Texts are processed in full and in linear time, regardless of length
        or line count.
        """
        dropped_col = unique_column_name(docs, "dropped_lines")
        text = coalesce("text", lit(""))
        cleaned_text = when(
            isnotnull(dropped_col), _remove_lines(text, col(dropped_col))
        )
        return (
            prefiltered_left_join(
                deduplicate_by_key(docs),
                self.recurring_lines(docs).toDF("doc_id", dropped_col),
            )
            .withColumn("text", cleaned_text.otherwise(text))
            .withColumn(dropped_col, coalesce(dropped_col, array().cast("array<int>")))
        )

    def recurring_lines(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and sorted `line_numbers` for each document with lines to remove."""
        texts = select_texts(docs)
        with workspace(docs.sparkSession) as ws:
            lines = ws.store(self._parse(texts))
            shapes = lines.groupBy("shape", "leaf", "wildcard_leaf").agg(
                count_distinct("doc_id").alias("n_docs"),
                F.min(_position()).alias("example"),
            )
            shapes = ws.store(shapes)
            repeated = shapes.filter(col("n_docs") >= self.min_docs).select("shape")
            templates = shuffle_join(
                self._generalise(ws, shapes, texts), repeated, "shape", "full"
            )
            templates = ws.store(
                templates.selectExpr("shape", "coalesce(template, shape) AS template")
            )

            candidates, _ = split_by_bitmap(
                lines.select("doc_id", "line_no", "shape"), templates, "shape"
            )
            lines = ws.store(
                salted_join(candidates, templates, ["shape"], "inner", "doc_id").drop(
                    "shape"
                )
            )
            aggs = {"n_docs": count_distinct("doc_id"), "first": F.min(_position())}
            recurring = with_group_totals(
                lines, ["template"], "doc_id", f"n_docs >= {self.min_docs}", **aggs
            )
            if self.spare_copies:
                recurring = _exclude_near_duplicates(ws, ws.store(recurring), texts)
            if self.keep_first:
                recurring = recurring.filter(_position() != col("first"))
            line_numbers = sort_array(collect_list("line_no")).alias("line_numbers")
            return materialize(recurring.groupBy("doc_id").agg(line_numbers))

    def _parse(self, texts: DataFrame) -> DataFrame:
        """Return one row per non-blank line, with hashes of its masked `shape` and its two leaves.

        The leaves are null for lines too short to contain a variable field.
        """
        lines = texts.select(
            "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        lines = self._masked(lines.filter(col("line").rlike(r"\S")))
        prefix, long_prefix = (
            substring_index("line", " ", n * self.depth) for n in (1, 2)
        )
        next_tokens = substr(long_prefix, length(prefix) + 1)

        def hash_leaf(tokens: Column) -> Column:
            return when(
                col("n_tokens") > self.min_constants, xxhash64("n_tokens", tokens)
            )

        return lines.withColumn(
            "n_tokens", _count_occurrences(col("line"), " ") + 1
        ).select(
            *("doc_id", "line_no", xxhash64("line").alias("shape")),
            *(
                hash_leaf(prefix).alias("leaf"),
                hash_leaf(next_tokens).alias("wildcard_leaf"),
            ),
        )

    def _masked(self, lines: DataFrame) -> DataFrame:
        """Normalise whitespace in `line` and mask its variable tokens."""
        line, masked = col("line"), col("masked")
        # Most lines need neither rewrite, and simple searches are much faster than regexp_replace.
        has_irregular_spaces = reduce(or_, map(line.contains, ["  ", *_OTHER_SPACES]))
        normalised = when(
            has_irregular_spaces, regexp_replace(line, r"\s+", " ")
        ).otherwise(line)
        has_variables = line.rlike("[0-9@]") | line.contains("://")
        constant_share = 1 - _count_occurrences(masked, WILDCARD) / (
            _count_occurrences(masked, " ") + 1
        )
        output_line = when(constant_share >= self.min_constant_share, masked).otherwise(
            line
        )
        return (
            lines.withColumn("line", trim(normalised))
            .withColumn(
                "masked",
                when(has_variables, regexp_replace(line, _VARIABLE_TOKEN, WILDCARD)),
            )
            .withColumn("line", output_line)
            .drop("masked")
        )

    def _routed(self, ws: Workspace, shapes: DataFrame) -> DataFrame:
        """Assign each shape its final `leaf`, keeping only leaves where a template could recur."""

        def find_frequent_leaves(df: DataFrame, condition: str = "true") -> DataFrame:
            leaf_stats = df.groupBy("leaf").agg(
                F.sum("n_docs").alias("support"), count("*").alias("n")
            )
            return ws.store(
                leaf_stats.filter(f"support >= {self.min_docs} AND {condition}")
            )

        shapes = shapes.dropna(subset="leaf")
        candidates, rare = split_by_bitmap(
            shapes, frequent_leaves := find_frequent_leaves(shapes), "leaf"
        )
        candidates = salted_join(candidates, frequent_leaves, ["leaf"], "left", "shape")
        leaf = expr("IF(support IS NULL, wildcard_leaf, leaf) AS leaf")
        shapes = candidates.unionByName(rare, allowMissingColumns=True)
        shapes = ws.store(shapes.select(leaf, "shape", "n_docs", "example"))
        candidates, _ = split_by_bitmap(
            shapes, active_leaves := find_frequent_leaves(shapes, "n > 1"), "leaf"
        )
        return salted_join(
            candidates, active_leaves.select("leaf"), ["leaf"], "inner", "shape"
        )

    def _generalise(
        self, ws: Workspace, shapes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Return (`leaf`, `shape`, `template`) for the shapes whose constant tokens may recur."""
        shapes = self._routed(ws, shapes)
        shapes_by_doc = shapes.groupBy("example.doc_id").agg(
            collect_list(struct("leaf", "shape", "n_docs", "example.line_no")).alias(
                "shapes"
            )
        )
        examples = prefiltered_join(ws.store(shapes_by_doc), texts).withColumn(
            "text", split("text", "\n")
        )
        examples = examples.select("text", inline("shapes"))
        examples = self._masked(examples.withColumn("line", get("text", "line_no")))
        tokens = transform(
            split("line", " "),
            lambda token, i: when(token != WILDCARD, xxhash64(i, token)),
        )
        shapes = ws.store(
            examples.select("leaf", "shape", "n_docs", tokens.alias("tokens"))
        )

        template_dfs = []
        while True:
            template_dfs.append(ws.store(self._templates(shapes)))
            labelled = shuffle_join(shapes, template_dfs[-1], ["leaf", "shape"], "left")
            shapes = ws.store(self._left_over(labelled))
            if shapes.isEmpty():
                return union_all(template_dfs)

    def _left_over(self, shapes: DataFrame) -> DataFrame:
        """Return unmatched shapes from leaves that yielded a `template` and may yield another."""
        is_unmatched = isnull("template")
        is_active = f"changed AND n_shapes > 1 AND support >= {self.min_docs}"
        aggs = {
            "changed": bool_or(~is_unmatched),
            "n_shapes": count_if(is_unmatched),
            "support": F.sum(when(is_unmatched, col("n_docs"))),
        }
        shapes = with_group_totals(shapes, ["leaf"], "shape", is_active, **aggs)
        return shapes.filter(is_unmatched).drop("template", *aggs)

    def _templates(self, shapes: DataFrame) -> DataFrame:
        """Count `tokens` once and return (`leaf`, `shape`, `template`) for frequent templates."""
        is_frequent = f"support >= {self.min_docs}"
        support = F.sum("n_docs")
        keys = ["leaf", "shape", "n_docs", "n_needed"]
        min_share = self.min_constant_share
        min_with_prefix = self.depth + min_share * (
            size(array_compact("tokens")) - self.depth
        )
        n_needed = greatest(
            lit(self.min_constants), min_share * size("tokens"), min_with_prefix
        )
        tokens = shapes.withColumn("n_needed", ceil(n_needed))
        tokens = tokens.select(*keys, explode("tokens").alias("token")).dropna(
            subset="token"
        )
        # A token below the minimum support cannot be part of a recurring template.
        tokens = with_group_totals(
            tokens, ["leaf", "token"], "shape", is_frequent, support=support
        )
        ranked = sort_array(collect_list(struct("support", "token")), asc=False)
        n_constants = _count_constant_tokens(col("ranked"), col("n_needed"))
        template = xxhash64("leaf", F.slice("ranked.token", 1, "n_constants")).alias(
            "template"
        )
        candidates = (
            tokens.groupBy(*keys)
            .agg(ranked.alias("ranked"))
            .withColumn("n_constants", n_constants)
            .filter(isnotnull("n_constants"))
            .select("leaf", "shape", "n_docs", template)
        )
        candidates = with_group_totals(
            candidates, ["leaf", "template"], "shape", is_frequent, support=support
        )
        return candidates.select("leaf", "shape", "template")


def _exclude_near_duplicates(
    ws: Workspace, recurring: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the recurring lines whose document differs from most others with the same template.

    Counting documents per template and sketch hash gives each document's mean overlap with the
    others, avoiding pairwise comparisons.
    """
    docs = recurring.groupBy("doc_id").agg(collect_set("template").alias("templates"))
    trigrams = "transform(words, (word, at) -> hash(word, get(words, at + 1), get(words, at + 2)))"
    sketch = F.slice(sort_array(array_distinct(expr(trigrams))), 1, _SKETCH_SIZE)
    docs = prefiltered_join(ws.store(docs), texts).withColumn(
        "words", split(lower("text"), r"\s+")
    )
    docs = ws.store(docs.select("doc_id", "templates", sketch.alias("sketch")))
    hashes = docs.selectExpr("doc_id", "sketch", "explode(templates) AS template")
    hashes = hashes.selectExpr(
        "doc_id", "template", "size(sketch) AS size", "explode(sketch) AS hash"
    )
    hashes = with_group_totals(
        hashes, ["template", "hash"], "doc_id", "n > 1", n=count("*")
    )
    overlaps = hashes.groupBy("doc_id", "template").agg(
        expr("sum(n - 1) / max(size) AS overlap")
    )
    is_dissimilar = coalesce("overlap", lit(0)) < _COPY_OVERLAP * (col("n_docs") - 1)
    return shuffle_join(recurring, overlaps, ["doc_id", "template"], "left").filter(
        is_dissimilar
    )


def _count_constant_tokens(ranked: Column, min_count: Column) -> Column:
    """Count the `ranked` tokens before the first support gap at or after `min_count` tokens.

    Returns null if there is no such gap.
    """

    def count_if_last(token: Column, i: Column) -> Column:
        prev_support = coalesce(get(ranked, i - 1)["support"], lit(0))
        next_support = coalesce(get(ranked, i + 1)["support"], lit(0))
        support = token["support"]
        is_last = (support >= next_support * _FIELD_GAP) & (
            support * _HIGH_CARDINALITY >= prev_support
        )
        return when(is_last & (i + 1 >= min_count), i + 1)

    return array_min(transform(ranked, count_if_last))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text` in linear time. `line_numbers` must be sorted."""

    def build_mask_segment(line_no: Column, i: Column) -> Column:
        n_kept = line_no - coalesce(get(line_numbers, i - 1) + 1, lit(0))
        return array_append(array_repeat(lit(False), n_kept), True)

    drop_mask = flatten(transform(line_numbers, build_mask_segment))
    lines = zip_with(
        split(text, "\n"),
        drop_mask,
        lambda line, drop: when(drop, None).otherwise(line),
    )
    return array_join(lines, "\n")


def _position() -> Column:
    return struct("doc_id", "line_no")


def _count_occurrences(text: Column, substring: str) -> Column:
    """Count the occurrences of an ASCII `substring` in `text`."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring)).cast("int")

"""Detect licence notices with a trained paragraph classifier, without Python on the executors.

Texts are split into paragraphs and hard line wraps are removed. The features are word unigrams and
bigrams. Out-of-vocabulary words still form bigrams with their neighbours, which lets the model
detect unfamiliar licence names. A multinomial logistic regression predicts a licence family or
`unknown`. It is trained on augmented templates, hard negatives (negated grants and unsupported
licences) and background paragraphs from the corpus. Its temperature and `unknown` bias are then
calibrated on held-out examples.

Each paragraph is scored by joining its features to the weights. A second join verifies the
prediction: the paragraph must contain most of the bigrams of one of that family's templates.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    lit,
    log,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starweave.llm.frames import (
    literal_dataframe,
    prefiltered_join,
    split_by_bitmap,
    select_texts,
)
from starweave.llm.licence_templates import (
    LOOKALIKES,
    HARD_NEGATIVES,
    NOTICES,
    PROPRIETARY,
    OOV_TOKEN,
)
from starweave.operators.joins import shuffle_join
from starweave.sources.storage import materialize

UNKNOWN = "unknown"

# Cap the number of features because the model is broadcast.
MAX_FEATURES = 20_000

# Weights are quantized to integer multiples of this, so their sums are exact in any order.
WEIGHT_UNIT = 0.001

# Paragraphs break after a line that ends a sentence, and at lines with no letters or digits.
# The "v." before a version number does not end a sentence.
_WORDLESS_LINE = r"[^\p{L}\p{N}\n]*+\n"
_AFTER_SENTENCE = r"""(?<=[.!?]["') \t\r]{0,4}\n)(?<!\sv\.\r?\n)"""
PARAGRAPH_BREAK = rf"\n(?:{_AFTER_SENTENCE}|{_WORDLESS_LINE})(?:{_WORDLESS_LINE})*+"

# Longer paragraphs are classified in overlapping passages, so other text cannot dilute a notice.
PASSAGE_WORDS, PASSAGE_STRIDE = 120, 80

_WORD_BREAK = "[^a-z0-9à-ɏ]+"
_PASSAGE_KEYS = ["doc_id", "paragraph_no", "passage_no"]

_COPIES_PER_TEXT = 12
_DROPPED_WORD_PERCENT = 8
_MIN_WORDS_TO_DAMAGE = 16
_TRAINING_PARTITIONS = 2

# Corpus paragraphs with these keywords may be notices, so they are not used as `unknown` examples.
_LICENCE_KEYWORDS = (
    "(?i)licen[cs]|rights|public domain|permi(ssion|tted)|prohibited|cc0"
)

_TEMPERATURES = (0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_BIASES = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenceModel:
    """A licence classifier: templates by family, `weights` (`gram`, `weights`) and intercepts.

    The classes are `unknown` followed by the families in template order.
    """

    templates: Mapping[str, Sequence[str]]
    weights: DataFrame
    intercepts: Sequence[float]
    temperature: float = 1.0
    unknown_bias: float = 0.0

    def scan(
        self,
        docs: DataFrame,
        min_similarity: float = 0.7,
        paragraph_break: str = PARAGRAPH_BREAK,
    ) -> DataFrame:
        """Return each document's `licence`, sorted `families` and verified `notices` in order.

        A notice has a zero-based `paragraph_no`, a `family`, a calibrated `probability` and its
        `similarity` to the closest template. `licence` is the family whose notices match the most
        template bigrams, with ties broken by first occurrence. Any open licence takes precedence
        over `proprietary`. Documents with no notice, including null or empty texts, are `unknown`.
        Texts are scanned in full and in linear time, regardless of length or line count.
        """
        texts = select_texts(docs)
        predicted = self.classify(_split_passages(texts, paragraph_break))
        predicted = materialize(predicted.filter(col("family") != UNKNOWN))
        verified = self._confirmed(
            _with_passage_text(predicted, texts, paragraph_break), min_similarity
        )

        notice = struct("paragraph_no", "family", "probability", "similarity")
        rank = (
            col("family") == PROPRIETARY,
            -F.sum("n_shared"),
            F.min("paragraph_no"),
            "family",
        )
        per_family = verified.groupBy("doc_id", "family").agg(
            collect_list(notice).alias("notices"), struct(*rank).alias("rank")
        )
        per_doc = per_family.groupBy("doc_id").agg(
            F.min("rank")["family"].alias("licence"),
            flatten(collect_list("notices")).alias("notices"),
        )
        notices = sort_array(coalesce("notices", array()))
        return shuffle_join(texts.select("doc_id"), per_doc, "doc_id", "left").select(
            "doc_id",
            coalesce("licence", lit(UNKNOWN)).alias("licence"),
            sort_array(array_distinct(notices["family"])).alias("families"),
            notices.alias("notices"),
        )

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """Predict a `family` and its `probability` for each `text`, keyed by the other columns.

        Paragraphs with no known features are omitted and count as `unknown`.
        """
        scored = self._logits(_with_ngrams(paragraphs, self.templates))
        keys = scored.columns[:-1]
        logits = _calibrate_logits(lit(self.temperature), lit(self.unknown_bias))
        top_class = array_position("logits", array_max("logits")).cast("int") - 1
        return scored.withColumn("logits", logits).select(
            *keys,
            get(lit([UNKNOWN, *self.templates]), top_class).alias("family"),
            exp(-_cross_entropy(top_class)).alias("probability"),
        )

    def calibrated_on(self, examples: DataFrame) -> LicenceModel:
        """Return a copy whose temperature and bias minimize the loss on (`label`, `grams`) rows."""
        param_grid = lit(
            [list(pair) for pair in product(_TEMPERATURES, _UNKNOWN_BIASES)]
        )
        trials = self._logits(examples).withColumn("setting", explode(param_grid))
        trials = trials.withColumn(
            "logits", _calibrate_logits(col("setting")[0], col("setting")[1])
        )
        losses = trials.groupBy("setting").agg(
            avg(_cross_entropy(col("label"))).alias("loss")
        )
        temperature, unknown_bias = losses.orderBy("loss", "setting").first().setting
        return replace(self, temperature=temperature, unknown_bias=unknown_bias)

    def _logits(self, df: DataFrame) -> DataFrame:
        """Replace the `grams` column with `logits`. The other columns must form a unique key."""
        keys = [name for name in df.columns if name != "grams"]
        weights = col("weights")
        logits = (
            F.sum(weights[i]) * WEIGHT_UNIT + bias
            for i, bias in enumerate(self.intercepts)
        )
        return (
            df.select(*keys, explode_outer("grams").alias("gram"))
            .join(broadcast(self.weights), "gram")
            .groupBy(*keys)
            .agg(array(*logits).alias("logits"))
        )

    def _confirmed(self, predicted: DataFrame, min_similarity: float) -> DataFrame:
        """Filter by template bigram overlap, keeping the best scores per paragraph and family."""
        templates = _with_bigrams(
            _template_table(predicted.sparkSession, self.templates)
        ).select(
            "family",
            "number",
            size("pairs").alias("n_pairs"),
            explode("pairs").alias("pair"),
        )
        max_scores = (
            F.max(name).alias(name)
            for name in ("probability", "similarity", "n_shared")
        )
        return (
            _with_bigrams(predicted)
            .select(
                *_PASSAGE_KEYS,
                "family",
                "probability",
                explode_outer("pairs").alias("pair"),
            )
            .join(broadcast(templates), ["family", "pair"])
            .groupBy(*_PASSAGE_KEYS, "family", "probability", "number", "n_pairs")
            .agg(count("*").alias("n_shared"))
            .withColumn("similarity", col("n_shared") / col("n_pairs"))
            .filter(col("similarity") >= min_similarity)
            .groupBy("doc_id", "paragraph_no", "family")
            .agg(*max_scores)
        )


def fit_licence_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    sample_size: int = 2000,
) -> LicenceModel:
    """Train a classifier on each family's `templates`, which should be 2 to 40 words long.

    Up to `sample_size` paragraphs are sampled from `docs` by hash as background text. They serve
    as `unknown` examples and as surrounding context for some of the other examples.
    """
    examples = _build_training_examples(
        docs.sparkSession, templates, _sample_background_text(docs, sample_size)
    )
    examples = _with_ngrams(examples.repartition(_TRAINING_PARTITIONS), templates)
    examples = materialize(examples)
    held_out = pmod("example", lit(4)) == 3

    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    vectorizer = (
        vectorizer.setVocabSize(MAX_FEATURES)
        .setMinDF(4)
        .fit(examples.filter(~held_out))
    )
    regression = LogisticRegression(
        family="multinomial", regParam=2e-5, standardization=False
    )
    fitted = regression.setTol(1e-4).fit(
        vectorizer.transform(examples.filter(~held_out))
    )

    coefs = (
        (fitted.coefficientMatrix.toArray().T / WEIGHT_UNIT)
        .round()
        .astype(int)
        .tolist()
    )
    rows = [
        {"gram": g, "weights": w}
        for g, w in zip(vectorizer.vocabulary, coefs, strict=True)
    ]
    weights = literal_dataframe(
        docs.sparkSession, rows, "gram string, weights array<int>"
    )
    model = LicenceModel(
        templates, materialize(weights), fitted.interceptVector.toArray().tolist()
    )
    return model.calibrated_on(examples.filter(held_out))


def build_vocabulary(templates: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the sorted vocabulary of a model trained on these templates."""
    text = " ".join(chain(*templates.values(), HARD_NEGATIVES, LOOKALIKES)).lower()
    words = re.split(
        _WORD_BREAK, re.sub("[0-9]+", "0", text.replace("licenc", "licens"))
    )
    return sorted(set(words) - {"", OOV_TOKEN})


def _split_passages(texts: DataFrame, paragraph_break: str) -> DataFrame:
    """Split `text` into numbered paragraphs, and long paragraphs into overlapping passages."""
    paragraphs = posexplode_outer(split("text", paragraph_break)).alias(
        "paragraph_no", "text"
    )
    word_re = "(?:[^ ]++ ?)"
    passage_re = f"{word_re}{{1,{PASSAGE_WORDS}}}+"
    sliding_window_re = (
        f"(?=({passage_re}))(?:{passage_re}$|{word_re}{{{PASSAGE_STRIDE}}}+)"
    )
    chunks = regexp_extract_all(
        array_join(_tokenize("text"), " "), lit(sliding_window_re)
    )
    passages = when(octet_length("text") > 2 * PASSAGE_WORDS, chunks).otherwise(
        array("text")
    )
    return texts.select("doc_id", paragraphs).select(
        "doc_id", "paragraph_no", posexplode_outer(passages).alias("passage_no", "text")
    )


def _with_passage_text(
    predicted: DataFrame, texts: DataFrame, paragraph_break: str
) -> DataFrame:
    """Join `text` back onto materialized predictions, prefiltering to minimize the shuffle."""
    key_hash = xxhash64(*_PASSAGE_KEYS).alias("place")
    candidates, _ = split_by_bitmap(texts, predicted, "doc_id")
    passages = _split_passages(candidates, paragraph_break).select("*", key_hash)
    candidates, _ = split_by_bitmap(passages, predicted.select(key_hash), "place")
    return shuffle_join(predicted, candidates.drop("place"), _PASSAGE_KEYS)


def _sample_background_text(docs: DataFrame, sample_size: int) -> DataFrame:
    texts = select_texts(docs)
    sampled_ids = texts.select("doc_id").orderBy(xxhash64("doc_id")).limit(sample_size)
    passages = _split_passages(
        prefiltered_join(sampled_ids, texts), PARAGRAPH_BREAK
    ).select("text")
    passages = passages.filter(~col("text").rlike(_LICENCE_KEYWORDS)).distinct()
    examples = passages.withColumn("example", xxhash64("text"))
    return materialize(examples.orderBy("example").limit(sample_size))


def _build_training_examples(
    spark: SparkSession, templates: Mapping[str, Sequence[str]], background: DataFrame
) -> DataFrame:
    """Build (`example`, `label`, `text`) rows from background text and augmented source texts.

    The first copy of each text is not augmented. The others may have words dropped and context
    added: background text, a lookalike sentence and "All rights reserved", which does not change
    the label because open licences take precedence over it.
    """

    def hash_bucket(salt: Column | str, n_buckets: int) -> Column:
        return when(is_augmented, pmod(F.hash("example", lit(salt)), lit(n_buckets)))

    sources = {UNKNOWN: (*HARD_NEGATIVES, *LOOKALIKES), **templates}
    n_copies = _COPIES_PER_TEXT * sum(map(len, sources.values()))
    start = col("number") * _COPIES_PER_TEXT
    is_augmented = col("example") % _COPIES_PER_TEXT > 0
    ids = explode(sequence(start, start + _COPIES_PER_TEXT - 1)).alias("example")
    copies = _template_table(spark, sources).select(
        "label", _tokenize("text").alias("words"), ids
    )
    keep_all = (
        ~is_augmented | (size("words") < _MIN_WORDS_TO_DAMAGE) | (col("label") == 0)
    )
    text = concat_ws(
        " ",
        when(hash_bucket("host", 2) == 0, col("host")),
        when(
            (hash_bucket("reserved", 5) == 0) & (col("label") > 0),
            NOTICES[PROPRIETARY][0],
        ),
        F.filter(
            "words",
            lambda _, i: keep_all | (hash_bucket(i, 100) >= _DROPPED_WORD_PERCENT),
        ),
        get(lit(list(LOOKALIKES)), hash_bucket("lookalike", 2 * len(LOOKALIKES))),
        when(hash_bucket("host", 2) == 1, col("host")),
    )
    contexts = background.groupBy(pmod("example", lit(n_copies)).alias("example"))
    copies = shuffle_join(
        copies, contexts.agg(F.min("text").alias("host")), "example", "left"
    )
    copies = copies.select("example", "label", text.alias("text"))
    return copies.unionByName(background.withColumn("label", lit(0)))


def _template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    texts = [
        (i, family, text)
        for i, family in enumerate(templates)
        for text in templates[family]
    ]
    rows = [
        {"number": template_id, "label": label, "family": family, "text": text}
        for template_id, (label, family, text) in enumerate(texts)
    ]
    return literal_dataframe(
        spark, rows, "number long, label int, family string, text string"
    )


def _tokenize(text_col: str) -> Column:
    """Split into lowercase words. Numbers become "0", as a family covers all licence versions."""
    normalized = F.replace(lower(text_col), lit("licenc"), lit("licens"))
    return array_remove(
        split(regexp_replace(normalized, "[0-9]+", "0"), _WORD_BREAK), ""
    )


def _bigrams(words_col: str) -> Column:
    """Return the bigrams of an array column of words."""
    next_words = F.slice(words_col, 2, size(words_col))
    return transform(
        next_words, lambda word, i: concat_ws(" ", get(words_col, i), word)
    )


def _with_bigrams(df: DataFrame) -> DataFrame:
    bigrams = array_distinct(_bigrams("words"))
    return df.withColumn("words", _tokenize("text")).withColumn("pairs", bigrams)


def _with_ngrams(df: DataFrame, templates: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace `text` with its distinct n-grams, `grams`. Out-of-vocabulary words become "?"."""
    vocabulary = ", ".join(f"'{word}'" for word in build_vocabulary(templates))
    masked_words = expr(
        f"transform(text, word -> IF(word IN ({vocabulary}), word, '?'))"
    )
    ngrams = array_except(concat("text", _bigrams("text")), lit(["?", "? ?"]))
    df = df.withColumn("text", _tokenize("text")).withColumn("text", masked_words)
    return df.withColumn("grams", ngrams).drop("text")


def _calibrate_logits(temperature: Column, unknown_bias: Column) -> Column:
    return transform(
        "logits",
        lambda logit, i: logit / temperature + when(i == 0, unknown_bias).otherwise(0),
    )


def _cross_entropy(label: Column) -> Column:
    """Return the negative log-probability of `label` under the softmax of `logits`."""
    max_logit = array_max("logits")
    sum_exp = aggregate(
        "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return log(sum_exp) + max_logit - get("logits", label)

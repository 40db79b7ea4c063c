import numpy as np
import pytest
import zstandard

from starweave.llm.jobs import score_quality
from starweave.llm.quality import QualityModel, fit_quality_model
from starweave.sources.tables import create_literal_table
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    words,
)
from tests.support import assert_same_rows


def junk(seed, count):
    """Generate synthetic, deliberately corrupted text."""
    tokens = words(seed, count)
    return ("!! ".join(tokens).upper(), " | ".join(tokens), "### $$$ ".join(tokens))[
        seed % 3
    ]


def make_labels_df(spark, rows):
    return create_literal_table(spark, rows, "doc_id long, quality int")


def compute_reference_score(model, doc_id, text):
    raw = text.encode()
    n_chunks = -(-len(raw) // 256)
    chunks = [
        raw[len(raw) * i // n_chunks : len(raw) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]

    def get_compressed_sizes(dictionary):
        dict_kwargs = (
            {"dict_data": zstandard.ZstdCompressionDict(dictionary)}
            if dictionary
            else {}
        )
        compressor = zstandard.ZstdCompressor(
            write_content_size=False, write_dict_id=False, **dict_kwargs
        )
        return np.array([len(compressor.compress(chunk)) for chunk in chunks])

    good_sizes, bad_sizes, baseline_sizes = map(
        get_compressed_sizes, (model.good, model.bad, None)
    )
    margin, inverse_length = np.array([(bad_sizes - good_sizes).sum(), 256]) / (
        len(raw) + 256
    )
    score = 1 / (
        1 + np.exp(-np.dot(model.slopes, [margin, inverse_length]) - model.intercept)
    )
    return doc_id, float(margin), float(score * (good_sizes < baseline_sizes).any())


TRUE_LABELS = [int(i % 4 > 0) for i in range(400)]
TEXTS = [
    (prose if label else junk)(i, 40 + i % 90) for i, label in enumerate(TRUE_LABELS)
]


def test_classifies_unseen_documents_using_full_text(spark):
    rows = [*TEXTS, prose("start", 300) + junk(0, 3000), TEXTS[399]]
    rows += [
        "!!! ### $$$",
        "asdf qwer zxcv",
        prose("short", 12),
        *make_edge_case_rows(),
    ]
    labels = [
        *enumerate(TRUE_LABELS[:300]),
        (0, 0),
        (301, None),
        (302, 7),
        (None, 1),
        (10**6, 0),
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(docs_df, make_labels_df(spark, labels), sample_docs=100)
    result = collect_by_id(model.score(docs_df))
    assert result.keys() == resolve_texts_by_id(rows).keys()
    assert [
        int(result[doc_id].score >= 0.5) for doc_id in range(300, 400)
    ] == TRUE_LABELS[300:]
    assert result[400].score < 0.1 and result[401].score == result[399].score
    assert all(0 <= row.score <= 1 for row in result.values())
    assert [result[doc_id].score for doc_id in (402, 403, 1000, 1001)] == [0] * 4
    assert result[404].score > 0.3
    assert_same_rows(
        result.values(),
        (
            compute_reference_score(model, *row)
            for row in resolve_texts_by_id(rows).items()
        ),
    )


def test_held_out_labels_do_not_affect_scores(spark):
    docs_df = make_documents_df(spark, TEXTS)
    labels_df = make_labels_df(spark, list(enumerate(TRUE_LABELS)))
    scored = collect_by_id(score_quality(docs_df, labels_df))
    held_out_ids = [doc_id for doc_id, row in scored.items() if row.held_out]
    flipped_df = make_labels_df(
        spark, [(i, label ^ (i in held_out_ids)) for i, label in enumerate(TRUE_LABELS)]
    )
    assert collect_by_id(score_quality(docs_df.repartition(5), flipped_df)) == scored
    assert [scored[i].predicted for i in held_out_ids] == [
        TRUE_LABELS[i] for i in held_out_ids
    ]


def test_calibration_recovers_true_probabilities_from_balanced_sample():
    rng = np.random.default_rng(0)
    # Normally distributed savings with equal variance make the log-odds exactly linear.
    examples = [
        (label, int(rng.normal(100 * label, 50)), 1000) for label in [0, 1] * 5000
    ]
    model = QualityModel(b"", b"").calibrated_on(examples, {0: 10_000, 1: 90_000})
    savings = np.array([0, 50, 100])
    log_odds = model.log_odds(savings, 1000)
    np.testing.assert_allclose(log_odds, np.log(9) + (savings - 50) / 25, atol=0.15)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, [TEXTS[1], None, TEXTS[0]])
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))
    assert [row.score for row in model.score(docs_df).collect()] == pytest.approx(
        [score] * 3
    )

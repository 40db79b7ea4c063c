"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest

from starweave.llm.jobs import personal_data_report
from starweave.llm.label_model import LabelModel
from starweave.llm.pii_candidates import PLAIN_KINDS, find_plain_spans
from starweave.llm.pii_scan import extract_candidates, find_candidates, fit_pii_model
from starweave.sources.storage import materialize
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
    words,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn_sum(digits):
    weighted = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(weighted)))


def brute_force_scan(text):
    def is_valid(kind, value):
        digits = re.sub(r"\D", "", value)
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def make_fuzz_text(rng):
    fragments = [
        *"..@@+ -(_é😀a0",
        "b.c",
        "1.2",
        "0255.",
        "256",
        "+49 30",
        "4111 1111 ",
        "1111-1111",
    ]
    return "".join(rng.choices(fragments, k=rng.randrange(30)))


def make_labelled_sentence(rng):
    """Return a sentence with one PII candidate and its expected spans (empty if it is not PII)."""

    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randint(1, 8)), template)

    card, bban = fill_digits("37############"), fill_digits("#" * 18)
    first_name = rng.choice(["Maria", "Klaus", "Emily"])
    surname = words(rng.random(), 1)[0].title()
    kind, context, value = rng.choice(
        [
            ("phone", "call us on", fill_digits("(###) 555-01##")),
            ("phone", "or else", fill_digits("###-555-01##")),
            ("phone", "mobile", fill_digits("###55501##")),
            ("card", "charged to", card + str(-luhn_sum(card + "0") % 10)),
            ("email", "write to", f"{first_name.lower()} [at] example [dot] org"),
            ("ip", "logged in from", fill_digits("2001:db8::#a#:#")),
            ("ssn", "SSN:", fill_digits("1##-##-####")),
            ("iban", "send it to", f"DE{98 - int(bban + '131400') % 97:02}{bban}"),
            (
                "name",
                "we asked",
                f"{first_name} {rng.choice([surname, 'Weber', 'Smith'])}",
            ),
            ("name", "says Dr.", surname),
            (None, "order", fill_digits("###-###-####")),
            (None, "at epoch", fill_digits("##########")),
            (None, "serial", fill_digits("#########")),
            (None, "tracking", fill_digits("9#############")),
            (None, "on", fill_digits("0#.0#.201#")),
            (None, "after", fill_digits("1#:2#:3#:0#")),
            (None, "near", f"{surname} {rng.choice(['Street', 'Bank', surname])}"),
        ]
    )
    prefix = f"{prose(rng.random(), 6)} {context} "
    spans = [(kind, len(prefix), len(prefix + value))] if kind else []
    return f"{prefix}{value} {prose(rng.random(), 4)}.", spans


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark,
        [*(make_labelled_sentence(rng)[0] for _ in range(900)), *make_edge_case_rows()],
    )
    return fit_pii_model(materialize(find_candidates(docs_df)), sample_spans=700)


def test_plain_spans_match_brute_force_scan():
    rng, kind_counts = random.Random(1), Counter()
    for text in (make_fuzz_text(rng) for _ in range(20_000)):
        assert sorted(find_plain_spans(text)) == sorted(brute_force_scan(text))
        kind_counts.update(span.kind for span in find_plain_spans(text))
    assert min(kind_counts[kind] for kind in PLAIN_KINDS) > 20


@pytest.mark.parametrize(
    "unit", ["a", "7", "0", "1 ", "1.", "+1", "a@", "@a.", "Ab ", "a:", "(at)"]
)
def test_scans_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    extract_candidates(unit * 100_000 + ".1.1.1")
    assert time.process_time() - start_time < 10


def test_label_model_recovers_sensitivity_and_specificity_without_labels():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.6, 0.85, 0.5])
    specificity = np.array([0.7, 0.97, 0.9, 0.5])
    labels = rng.random((60_000, 1)) < 0.35
    votes = np.where(
        rng.random((60_000, 4)) < np.where(labels, sensitivity, 1 - specificity),
        "+",
        "-",
    )
    vote_patterns = list(
        map("".join, np.where(rng.random(votes.shape) < 0.2, ".", votes))
    )
    fitted = LabelModel(0.5, np.full(4, 0.8), np.full(4, 0.8)).fitted_to(
        Counter(vote_patterns)
    )
    np.testing.assert_allclose(fitted.sensitivity, sensitivity, atol=0.05)
    np.testing.assert_allclose(fitted.specificity, specificity, atol=0.05)
    majority_preds = np.array(
        [pattern.count("+") > pattern.count("-") for pattern in vote_patterns]
    )
    model_preds = fitted.probabilities(vote_patterns) > 0.5
    assert (
        np.mean(model_preds == labels[:, 0])
        > np.mean(majority_preds == labels[:, 0]) + 0.02
    )


def test_classifier_has_high_precision_and_recall_on_unseen_texts(spark, model):
    rng = random.Random(2)
    texts, expected = zip(*(make_labelled_sentence(rng) for _ in range(500)))
    result = collect_by_id(model.scan(make_documents_df(spark, texts)))
    predicted_spans = {
        (doc_id, *finding[:3])
        for doc_id, row in result.items()
        for finding in row.findings
    }
    true_spans = {
        (doc_id, *span) for doc_id, spans in enumerate(expected) for span in spans
    }
    assert len(predicted_spans & true_spans) > 0.97 * max(
        len(predicted_spans), len(true_spans)
    )
    assert not any(
        finding.is_plain for row in result.values() for finding in row.findings
    )
    assert model.reliabilities()["card", "pattern: grouped digits"][0] < 0.3


def test_redaction_replaces_overlapping_findings_once(spark, model):
    texts = [
        "😀 Dear Emily Smith, mail bo@192.0.2.7 or call (212) 555-0100.",
        None,
        "nothing",
    ]
    redacted = dict(model.redact(make_documents_df(spark, texts)).collect())
    assert redacted == {
        0: "😀 Dear [NAME], mail [EMAIL] or call [PHONE].",
        1: "",
        2: "nothing",
    }


def test_report_includes_every_plain_match(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        *(make_fuzz_text(rng) for _ in range(600)),
        "version 1.2.3.4 by Mary Jones",
        *make_edge_case_rows(),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = collect_by_id(personal_data_report(spark, str(tmp_path)))
    assert (
        result.keys() == resolve_texts_by_id(rows).keys()
        and result[600].spans == "ip:8:15,name:19:29"
    )
    for doc_id, text in resolve_texts_by_id(rows).items():
        spans, row = brute_force_scan(text), result[doc_id]
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in formatted_spans
        ] == formatted_spans

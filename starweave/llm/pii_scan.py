"""PII detection using weak supervision, with no hand-labelled data.

A single pass extracts candidate spans, each with its labeler votes (`ballot`) and its text and
context features. Vote patterns are counted across the corpus, and `label_model` uses the counts to
estimate each labeler's reliability. The resulting soft labels train the final classifier, a
logistic regression on votes and features. Each training example is duplicated with its votes
masked, so the classifier also learns from words that no labeler covers.

Plain matches are always kept; other candidates must be accepted by the classifier. Texts are
scanned in linear time without truncation, and are never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from starweave.functions.arrays import logistic
from starweave.llm.frames import select_texts
from starweave.llm.label_model import SIGNS, LabelModel
from starweave.llm.pii_candidates import KINDS, find_loose_spans, find_plain_spans
from starweave.llm.pii_labelers import LABELERS, Mention, extract_mention
from starweave.llm.tasks import map_rows

# Weight layout for each PII kind: two intercepts, then vote weights, then hashed feature weights.
_WEIGHTS_PER_KIND, _FIRST_HASHED = 1 << 13, 32

# Prior probability that a candidate is PII.
_INITIAL_PREVALENCE = 0.4

_HIDDEN_VOTES_WEIGHT = 0.5
_PENALTY = 2.0
_TRAINING_STEPS = 200

_SPAN_SCHEMA = "kind string, start long, end long, is_plain boolean"
_CANDIDATE_SCHEMA = f"{_SPAN_SCHEMA}, ballot string, features array<int>"
_FINDING_SCHEMA = f"{_SPAN_SCHEMA}, probability double"


class Candidate(NamedTuple):
    """A candidate PII span with its plain-match flag, labeler votes and hashed features."""

    kind: str
    start: int
    end: int
    is_plain: bool
    ballot: str
    features: list[int]


class Finding(NamedTuple):
    """A detected PII span with the classifier's predicted probability."""

    kind: str
    start: int
    end: int
    is_plain: bool
    probability: float


@dataclass(frozen=True)
class PiiModel:
    """A PII detector with one label model per kind and the final classifier's `weights`.

    A loose candidate is accepted if its probability is at least `threshold` and it does not overlap
    a plain match or a higher-scoring finding. Ties are broken by `KINDS` order, then start offset.
    """

    label_models: Mapping[str, LabelModel]
    weights: np.ndarray
    threshold: float = 0.5

    def scan(self, docs_df: DataFrame) -> DataFrame:
        """Return `findings` per document, sorted by kind and start; null or empty text has none."""
        return self.decide(find_candidates(docs_df))

    def decide(self, candidates_df: DataFrame) -> DataFrame:
        """Classify the output of `find_candidates`, returning the same result as `scan`."""

        def classify_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for doc_id, records in rows:
                yield doc_id, self.findings([Candidate(**record) for record in records])

        return map_rows(
            candidates_df,
            classify_partition,
            f"doc_id long, findings array<struct<{_FINDING_SCHEMA}>>",
        )

    def redact(self, docs_df: DataFrame) -> DataFrame:
        """Replace PII in `text` with tags such as `[EMAIL]`; overlapping findings share one tag."""

        def redact_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for doc_id, text in rows:
                parts, cursor = [], 0
                for finding in sorted(
                    self.findings(extract_candidates(text)), key=lambda f: f.start
                ):
                    if finding.start >= cursor:
                        parts += [
                            text[cursor : finding.start],
                            f"[{finding.kind.upper()}]",
                        ]
                    cursor = max(cursor, finding.end)
                yield doc_id, "".join(parts) + text[cursor:]

        return map_rows(
            select_texts(docs_df), redact_partition, "doc_id long, text string"
        )

    def findings(self, candidates: Sequence[Candidate]) -> list[Finding]:
        """Score one document's candidates and return those accepted as PII."""
        scored = [
            Finding(*candidate[:4], self.probability(candidate))
            for candidate in candidates
        ]
        scored.sort(
            key=lambda f: (not f.is_plain, -f.probability, *_finding_sort_key(f))
        )
        covered = bytearray(max((finding.end for finding in scored), default=0))
        accepted = []
        for finding in scored:
            is_disjoint = covered.find(1, finding.start, finding.end) < 0
            if finding.is_plain or (
                is_disjoint and finding.probability >= self.threshold
            ):
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                accepted.append(finding)
        return sorted(accepted, key=_finding_sort_key)

    def probability(self, candidate: Candidate) -> float:
        """Return the final classifier's predicted probability that a candidate is PII."""
        return float(logistic(self.weights[_inputs(candidate)].sum()))

    def reliabilities(self) -> dict[tuple[str, str], tuple[float, float]]:
        """Return the estimated (sensitivity, specificity), keyed by (kind, labeler name)."""
        return {
            (kind, name): (float(model.sensitivity[i]), float(model.specificity[i]))
            for kind, model in self.label_models.items()
            for i, name in enumerate(LABELERS[kind])
        }


def find_candidates(docs_df: DataFrame) -> DataFrame:
    """Return one row per document with an array of its PII `candidates`."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, extract_candidates(text)) for doc_id, text in rows)

    return map_rows(
        select_texts(docs_df),
        scan_partition,
        f"doc_id long, candidates array<struct<{_CANDIDATE_SCHEMA}>>",
    )


def fit_pii_model(candidates_df: DataFrame, sample_spans: int = 14_000) -> PiiModel:
    """Fit a PII model on the materialised output of `find_candidates`.

    Labeler reliabilities are estimated from all candidates. The classifier is trained on a
    hash-based stratified sample of at most `sample_spans` candidates, with an equal quota per kind.
    With few or no candidates, the labelers' priors dominate.
    """
    spans_df = candidates_df.select("doc_id", inline("candidates"))
    vote_counts = defaultdict(dict)
    for kind, votes, count in spans_df.groupBy("kind", "ballot").count().collect():
        vote_counts[kind][votes] = count
    label_models = {kind: _fit_label_model(kind, vote_counts[kind]) for kind in KINDS}

    kind_counts = lit([float(sum(vote_counts[kind].values())) for kind in KINDS])
    uniform_hash = (
        shiftrightunsigned(xxhash64("doc_id", "kind", "start", "end"), 11) / 2**53
    )
    rank = uniform_hash * map_from_arrays(lit(list(KINDS)), kind_counts)[col("kind")]
    sample_df = (
        spans_df.filter(rank < sample_spans / len(KINDS))
        .orderBy(rank)
        .limit(sample_spans)
    )
    examples = [Candidate(*row) for row in sample_df.drop("doc_id").collect()]
    return PiiModel(label_models, _train_classifier(examples, label_models))


def extract_candidates(text: str) -> list[Candidate]:
    """Extract all candidate spans from a text, with their labeler votes and features."""
    spans = dict.fromkeys(find_loose_spans(text), False) | dict.fromkeys(
        find_plain_spans(text), True
    )
    candidates = []
    for span, is_plain in spans.items():
        mention = extract_mention(text, span)
        votes = "".join(
            SIGNS[labeler.vote(mention)] for labeler in LABELERS[span.kind].values()
        )
        candidates.append(Candidate(*span, is_plain, votes, _extract_features(mention)))
    return candidates


def _extract_features(mention: Mention) -> list[int]:
    feature_names = [
        "shape " + re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", mention.value)),
        f"between {mention.before[-1:]} {mention.after[:1]}",
        *(f"word {word}" for word in mention.words[:1] + mention.words[-1:]),
        *(f"before {word}" for word in mention.words_before),
        *(f"after {word}" for word in mention.words_after[:1]),
    ]
    n_buckets = _WEIGHTS_PER_KIND - _FIRST_HASHED
    return sorted(
        {_FIRST_HASHED + crc32(name.encode()) % n_buckets for name in feature_names}
    )


def _finding_sort_key(finding: Finding) -> tuple[int, int, int]:
    return KINDS.index(finding.kind), finding.start, finding.end


def _vote_feature_index(labeler_idx: int | np.ndarray, sign: str) -> int | np.ndarray:
    return 2 + 2 * labeler_idx + (sign == "-")


def _inputs(candidate: Candidate, mask_votes: bool = False) -> list[int]:
    """Return the active feature indices, whose weights sum to the candidate's log-odds."""
    vote_indices = (
        _vote_feature_index(i, sign)
        for i, sign in enumerate(candidate.ballot)
        if sign != "."
    )
    indices = (
        [1, *candidate.features]
        if mask_votes
        else [0, *vote_indices, *candidate.features]
    )
    kind_offset = KINDS.index(candidate.kind) * _WEIGHTS_PER_KIND
    return [kind_offset + index for index in indices]


def _fit_label_model(kind: str, vote_counts: Mapping[str, int]) -> LabelModel:
    _, sensitivity, specificity, is_anchor = zip(*LABELERS[kind].values())
    prior_model = LabelModel(
        _INITIAL_PREVALENCE, np.array(sensitivity), np.array(specificity)
    )
    return prior_model.fitted_to(vote_counts, anchors=np.flatnonzero(is_anchor))


def _train_classifier(
    examples: Sequence[Candidate], models: Mapping[str, LabelModel]
) -> np.ndarray:
    """Minimise cross-entropy against the soft labels using Nesterov accelerated gradient descent.

    Weights start from and are L2-regularised towards the label models, so unseen votes keep theirs.
    """
    initial_weights = np.zeros((len(KINDS), _WEIGHTS_PER_KIND))
    rows = []
    labels = []
    for kind, weights in zip(KINDS, initial_weights):
        weights[:2] = models[kind].prior_log_odds
        for sign, evidence in models[kind].evidence().items():
            weights[_vote_feature_index(np.arange(len(evidence)), sign)] = evidence
        kind_examples = [example for example in examples if example.kind == kind]
        rows += [
            _inputs(example, masked)
            for example in kind_examples
            for masked in (False, True)
        ]
        labels.extend(
            models[kind]
            .probabilities(example.ballot for example in kind_examples)
            .repeat(2)
        )

    initial_weights = initial_weights.ravel()
    lengths = np.array(list(map(len, rows)), int)
    row_idx = np.arange(len(rows)).repeat(lengths)
    col_idx = np.array(list(chain(*rows)), int)
    sample_weights = np.tile([1, _HIDDEN_VOTES_WEIGHT], len(examples))
    # A per-weight upper bound on the loss curvature keeps gradient steps from overshooting.
    curvature = (
        np.bincount(
            col_idx, (sample_weights * lengths / 4)[row_idx], len(initial_weights)
        )
        + _PENALTY
    )
    weights = lookahead = initial_weights
    for step in range(_TRAINING_STEPS):
        errors = sample_weights * (
            logistic(np.bincount(row_idx, lookahead[col_idx], len(rows))) - labels
        )
        gradient = np.bincount(
            col_idx, errors[row_idx], len(initial_weights)
        ) + _PENALTY * (lookahead - initial_weights)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights

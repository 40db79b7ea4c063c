"""End-to-end tests for the jobs and the corpus pipeline on complete data directories."""

import hashlib
import os
import re

import pandas as pd
import pytest

import corpus_pipeline
from starweave.llm import jobs, sentence_pieces
from starweave.llm.tables import SCHEMAS, read_piece_model
from starweave.operators.parallel import run_concurrently
from starweave.sources.tables import create_literal_table
from tests.llm import test_substring_dedup
from tests.llm.corpus import (
    resolve_texts_by_id,
    collect_by_id,
    make_documents_df,
    make_edge_case_rows,
    prose,
)
from tests.llm.test_quality import junk
from tests.support import assert_matches_sql, get_published_path

JOBS = [
    jobs.near_duplicate_groups,
    jobs.exact_duplicate_groups,
    jobs.contamination_report,
    jobs.secret_report,
    jobs.tokenized_documents,
    jobs.archived_pages,
    jobs.licence_report,
    jobs.repeated_substring_report,
    jobs.documents_without_boilerplate,
    jobs.quality_scores,
    jobs.dataset_manifest,
    jobs.personal_data_report,
    jobs.repaired_conversations,
    corpus_pipeline.run,
]


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_literal_table(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def sample_texts(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.mark.parametrize("job", JOBS[:3])
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), job, sample_dir)


def test_secret_report_matches_regex_reference(spark, sample_dir, sample_texts):
    key_names = "password|passwd|secret|token|api_?key"
    patterns = {
        "assign": rf"""(?i)({key_names})["']? *[:=] *["']?[A-Za-z0-9+/_.=-]{{6,}}""",
        "access": "AKIA[A-Z0-9]{16,}",
        "hex": "[0-9a-f]{24,}",
    }
    expected = {}
    for doc_id, text in sample_texts.items():
        matches = [
            (kind, m.span())
            for kind in patterns
            for m in re.finditer(patterns[kind], text)
        ]
        matches.sort(key=lambda secret: secret[1][0])
        spans = ",".join(f"{kind}:{start}:{end}" for kind, (start, end) in matches)
        counts = (
            sum(match_kind == kind for match_kind, _ in matches) for kind in patterns
        )
        expected[doc_id] = (
            doc_id,
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
            0,
            [],
        )
    assert collect_by_id(jobs.secret_report(spark, sample_dir)) == expected
    assert any(row[-3] for row in expected.values())


def test_substring_report_matches_brute_force(spark, sample_dir, sample_texts):
    deduplicated = test_substring_dedup.brute_force_dedup(
        list(sample_texts.items()), 100
    ).values()
    assert collect_by_id(jobs.repeated_substring_report(spark, sample_dir)) == {
        doc_id: (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in deduplicated
    }


def test_every_page_is_archived(spark, sample_dir):
    pages = pd.read_parquet(f"{sample_dir}/pages.parquet")
    sizes = (
        jobs.archived_pages(spark, sample_dir)
        .select("page_id", "payload_bytes")
        .collect()
    )
    assert sorted(sizes) == sorted(
        zip(pages.page_id, pages.html.str.encode("utf-8").map(len))
    )


def test_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path)
    assert run_concurrently(
        spark, lambda job: job(spark, data_dir).collect(), JOBS
    ) == [[]] * len(JOBS)


def test_pipeline_applies_each_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    footer = prose("footer", 8)
    item = prose("item", 30)
    texts = {
        doc_id: (prose if doc_id % 4 else junk)(doc_id, 150) for doc_id in range(120)
    }
    labels = [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(100)]
    expected = {doc_id: text for doc_id, text in texts.items() if doc_id % 4}
    texts |= {doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in (1, 2, 3, 5, 6, 7)}
    texts |= {
        200: footer,
        201: texts[9],
        202: f"{texts[10]} more",
        203: f"{prose(203, 90)} {item}",
    }
    texts |= dict.fromkeys(range(300, 330), texts[11])
    lines = [prose(f"line {i}", 20) for i in range(12)]
    texts |= {
        400 + i: "\n".join(lines).replace(lines[i], f"{lines[i]} ka") for i in range(8)
    }
    expected[400] = texts[400]
    rows = [
        (doc_id, text, "en", "made up", len(text)) for doc_id, text in texts.items()
    ]
    items = [(0, item), (1, texts[13].split()[0])]
    data_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=items
    )

    encoded_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    assert (
        dict(sentence_pieces.decode(encoded_df, read_piece_model()).collect())
        == expected
    )
    remaining_ids, dropped_by_stage = set(texts), []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pd.read_parquet(
            get_published_path(spark, f"{tmp_path}/out/{name}", "documents")
        )
        assert list(stage_output) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert (stage_output.n_chars == stage_output.text.map(len)).all()
        dropped_by_stage.append(remaining_ids - set(stage_output.doc_id))
        remaining_ids = set(stage_output.doc_id)
    duplicate_ids = {201, 202, *range(300, 330), *range(401, 408)}
    assert dropped_by_stage == [set(range(0, 120, 4)), {200}, duplicate_ids, {203}]

    non_callable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", non_callable_stages)
    assert corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").count() == len(
        expected
    )
    changed_dir = write_tables(
        spark, tmp_path / "new", documents=rows[1:], labels=labels, benchmark=items
    )
    with pytest.raises(TypeError, match="not callable"):
        corpus_pipeline.run(spark, changed_dir, f"{tmp_path}/out")


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path)
    docs_df = make_documents_df(spark, make_edge_case_rows())

    def check_stage(stage):
        result_df = stage(spark, docs_df, data_dir)
        assert stage is corpus_pipeline.tokenize or result_df.columns == docs_df.columns
        assert (
            collect_by_id(result_df).keys()
            == resolve_texts_by_id(make_edge_case_rows()).keys()
        )

    run_concurrently(spark, check_stage, [stage for _, stage in corpus_pipeline.STAGES])


def test_filter_stages_handle_edge_case_rows_with_nonempty_labels_and_benchmark(
    spark, tmp_path
):
    rows = [
        (i, (prose if i % 4 else junk)(i, 150)) for i in range(120)
    ] + make_edge_case_rows()
    labels = [(i, int(i % 4 > 0), 0) for i in range(120)] + [
        (1000, None, None),
        (None, 1, 0),
    ]
    items = [
        (0, prose("long", 30)),
        (0, prose("long", 30)),
        (1, None),
        (2, ""),
        (None, "x"),
    ]
    data_dir = write_tables(spark, tmp_path, labels=labels, benchmark=items)
    docs_df = make_documents_df(spark, rows)
    high_quality = collect_by_id(
        corpus_pipeline.drop_low_quality(spark, docs_df, data_dir)
    )
    assert high_quality.keys() - range(120) == {1005, 2**40}
    uncontaminated = collect_by_id(
        corpus_pipeline.drop_contaminated(spark, docs_df, data_dir)
    )
    assert resolve_texts_by_id(rows).keys() - uncontaminated.keys() == {1005}

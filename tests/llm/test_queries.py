"""End-to-end tests for the reports and pipeline on sample, edge-case and empty tables."""

import hashlib
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from riskloom.llm import queries
from riskloom.llm.frames import materialize
from riskloom.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    make_near_duplicate,
    random_text,
    with_conflicting_columns,
)
from tests.rows import read_table_rows

PER_DOCUMENT_JOBS = (
    queries.similar_documents,
    queries.repeated_substrings,
    queries.quality_verdicts,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.document_licences,
    queries.document_languages,
    queries.byte_pair_round_trip,
)
OTHER_REPORT_JOBS = (
    queries.benchmark_contamination,
    queries.page_main_text,
    queries.packed_pieces,
)
JOBS = (corpus_pipeline.run, *PER_DOCUMENT_JOBS, *OTHER_REPORT_JOBS)

RNG = random.Random(20)
ITEM, PLAIN, OTHER, LONG = (random_text(RNG, size) for size in (20, 200, 200, 150_000))
# The password below is a dummy test value.
EDGE_CASE_ROWS = [
    (1, PLAIN),
    (1, PLAIN),
    (2, make_near_duplicate(RNG, PLAIN, 1)),
    (3, f"{random_text(RNG, 90)} {ITEM}"),
    (4, f"{OTHER} password=madeup123"),
    (5, None),
    (6, ""),
    (7, LONG),
    (8, "too short"),
    (8, random_text(RNG, 70)),
    (None, random_text(RNG, 70)),
]


def write_tables(spark, output_dir, n_rows):
    ids, texts = zip(*EDGE_CASE_ROWS, strict=True)
    nullable_values = [None if i in (2, 3) else "value" for i in range(len(ids))]
    pages = [
        (doc_id, value and "http://a.example/", text)
        for (doc_id, text), value in zip(EDGE_CASE_ROWS, nullable_values, strict=True)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(9)] + [(2, None), (None, 1)]
    tables = {
        "documents": documents(
            spark, texts, doc_id=ids, lang=nullable_values, source=nullable_values
        ),
        "pages": create_small_df(
            spark, pages, "page_id bigint, url string, html string"
        ),
        "benchmark": create_small_df(
            spark,
            [(0, ITEM), (0, ITEM), (1, None), (None, "")],
            "item_id bigint, text string",
        ),
        "labels": create_small_df(spark, labels, "doc_id bigint, toxic int"),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).limit(n_rows).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def run_jobs_concurrently(spark, data_dir, jobs):
    """Collect each job's rows in a thread pool, since a single job is too small to saturate the machine."""

    def run_job(job):
        result_df = job(spark, data_dir)
        return collect_sorted_by_id(result_df, result_df.columns[0])

    with ThreadPoolExecutor(4) as pool:
        return dict(zip(jobs, pool.map(run_job, jobs), strict=True))


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd"), 100)


def test_empty_tables_produce_empty_results(spark, tmp_path):
    assert not any(
        run_jobs_concurrently(spark, write_tables(spark, tmp_path, 0), JOBS).values()
    )


def test_reports_handle_edge_case_rows(spark, odd_dir):
    results = run_jobs_concurrently(spark, odd_dir, JOBS[1:])
    for job in PER_DOCUMENT_JOBS:
        rows = results[job]
        assert [row["doc_id"] for row in rows] == [
            doc_id for doc_id, _ in EDGE_CASE_ROWS
        ], job.__name__
        null_row, empty_row = (
            {**row, "doc_id": 0, "held_out": 0, "component_id": 0} for row in rows[5:7]
        )
        assert rows[0] == rows[1] and null_row == empty_row, job.__name__
    assert [row["component_id"] for row in results[queries.similar_documents]] == [
        1,
        1,
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        8,
        None,
    ]
    assert [
        (row["doc_id"], row["item_id"])
        for row in results[queries.benchmark_contamination]
    ] == [(3, 0)]
    assert sorted(row["text"] for row in results[queries.page_main_text]) == sorted(
        text or "" for _, text in EDGE_CASE_ROWS
    )
    pieces = results[queries.packed_pieces]
    assert sum(row["start"] == 0 for row in pieces) == len(EDGE_CASE_ROWS)
    assert sum(row["length"] for row in pieces) == sum(
        row["doc_tokens"] for row in pieces if row["start"] == 0
    )


def test_pipeline_stages_transform_rows_and_preserve_schema(spark, odd_dir):
    docs_df = queries.read_corpus_table(spark, odd_dir, "documents")
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, odd_dir))
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage.append([row["doc_id"] for row in collect_sorted_by_id(docs_df)])
    assert ids_by_stage == [
        [1, 1, 2, 3, 4, 7, 8, None],
        [1, 3, 4, 7, 8, None],
        [1, 4, 7, 8, None],
        [1, 4, 7, 8, None],
    ]
    redacted = collect_sorted_by_id(docs_df)[1]
    assert (redacted["text"], redacted["n_chars"], redacted["key"]) == (
        f"{OTHER} [REDACTED]",
        len(OTHER) + 11,
        "key",
    )
    pieces = collect_sorted_by_id(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, odd_dir)
    )
    assert [row["doc_id"] for row in pieces if row["start"] == 0] == ids_by_stage[-1]


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, odd_dir):
    docs_df = queries.read_corpus_table(spark, odd_dir, "documents")
    ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    stages = [stage for _, stage in corpus_pipeline.STAGES[1:]]
    with ThreadPoolExecutor(4) as pool:
        deduplicated, decontaminated, redacted, pieces = pool.map(
            lambda stage: collect_sorted_by_id(stage(spark, docs_df, odd_dir)), stages
        )
    assert [row["doc_id"] for row in deduplicated] == [1, *ids[3:]]
    assert [row["doc_id"] for row in decontaminated] == ids[:3] + ids[4:]
    assert [(row["text"], row["n_chars"]) for row in redacted[5:8]] == [
        (None, None),
        ("", 0),
        (LONG, len(LONG)),
    ]
    assert (
        [row["doc_id"] for row in redacted]
        == [row["doc_id"] for row in pieces if row["start"] == 0]
        == ids
    )
    assert [row["length"] for row in pieces if row["doc_id"] in (5, 6)] == [1, 1]


def test_reports_on_sample_tables(spark, larger_sample_dir):
    docs = sorted(
        read_table_rows(larger_sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    texts = [row["text"] for row in docs]
    results = run_jobs_concurrently(spark, larger_sample_dir, PER_DOCUMENT_JOBS)

    def get_column(job, name):
        return [row[name] for row in results[job]]

    expected_hashes = [
        hashlib.sha256(retained).hexdigest()
        for _, retained in brute_force.remove_repeated_bytes(texts, 100)
    ]
    assert get_column(queries.repeated_substrings, "kept_sha256") == expected_hashes
    component_ids = [
        docs[root]["doc_id"]
        for _, root, _ in brute_force.similarity_clusters(texts, 3, "0.9")
    ]
    assert get_column(queries.similar_documents, "component_id") == component_ids
    serialized_spans = [
        ",".join(
            ":".join(map(str, span)) for span in brute_force.find_base_secrets(text)
        )
        for text in texts
    ]
    assert get_column(queries.secret_spans, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in serialized_spans
    ]

    predictions = zip(docs, results[queries.document_languages], strict=True)
    is_correct = [
        doc["lang"] == row["lang_pred"] for doc, row in predictions if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(larger_sample_dir, "labels")
    }
    eval_rows = [
        row
        for row in results[queries.toxicity_scores]
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        sum(row["predicted"] == labels[row["doc_id"]] for row in eval_rows)
        / len(eval_rows)
        > 0.9
    )

"""End-to-end tests for the built-in reports and the corpus pipeline."""

from collections import Counter
from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, random_text
from tests.support import assert_matches_sql, assert_same_rows
from tieout.llm import queries, queries_sql

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
REPORTS = [
    queries.benchmark_contamination,
    queries.document_languages,
    queries.document_shards,
    queries.seen_strings,
    queries.repetition_quality,
    queries.word_piece_counts,
    queries.near_duplicates,
    queries.source_mix,
    queries.archived_pages,
    queries.repeated_passages,
]


@pytest.fixture(scope="module")
def folder_of(frame, tmp_path_factory):
    def write_tables(**tables):
        data_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            frame(schema, *tables.get(name, [])).write.parquet(
                f"{data_dir}/{name}.parquet"
            )
        return str(data_dir)

    return write_tables


@pytest.fixture(scope="module")
def empty_corpus(folder_of):
    return folder_of()


@pytest.fixture(scope="module")
def null_corpus(folder_of):
    null_tables = {
        name: [(None,) * len(schema.split(","))] * 2 for name, schema in SCHEMAS.items()
    }
    return folder_of(**null_tables)


@pytest.fixture(scope="module")
def odd_corpus(folder_of):
    items = [
        (2, random_text(100, 30)),
        (10, random_text(100, 12)),
        (3, "A a"),
        (None, random_text(102, 20)),
        (4, ""),
    ]
    return folder_of(
        documents=[(*row, None, None) for row in corpora.make_edge_case_rows()],
        benchmark=items,
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_corpus"])
@pytest.mark.parametrize(
    "report, statement",
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
    ],
    ids=["contamination", "passages"],
)
def test_reports_match_reference_sql(spark, request, folder, report, statement):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(report(spark, data_dir), data_dir, statement)


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_produce_empty_reports(spark, empty_corpus, report):
    result = report(spark, empty_corpus)
    assert result.collect() == [] and result.columns[0] in ("doc_id", "page_id")


@pytest.mark.parametrize("report", REPORTS)
def test_each_all_null_row_produces_one_output_row(spark, null_corpus, report):
    first, second = report(spark, null_corpus).drop("slot").collect()
    assert first == second and first[0] is None and first[1] is not None


def test_shard_report_has_size_and_checksum_per_document(spark, odd_corpus):
    encoded_docs = [
        (doc_id, (text or "").encode())
        for doc_id, text in corpora.make_edge_case_rows()
    ]
    assert_same_rows(
        queries.document_shards(spark, odd_corpus).select(
            "doc_id", "size", "text_crc32"
        ),
        [(doc_id, len(data) + 1, crc32(data)) for doc_id, data in encoded_docs],
    )


def test_pipeline_applies_every_stage(spark, folder_of):
    clean_rows = [(i, random_text(i, 100), "en", "ab"[i % 2]) for i in range(40)]
    rejected_texts = {
        100: None,
        101: "buy now " * 50,
        102: random_text(3, 100),
        103: apply_random_edits(random_text(4, 100), 1, 1),
        104: f"{random_text(50, 60)} {random_text(51, 10)}",
    }
    documents = clean_rows + [
        (doc_id, text, "en", "a") for doc_id, text in rejected_texts.items()
    ]
    data_dir = folder_of(documents=documents, benchmark=[(1, random_text(51, 30))])
    rows = corpus_pipeline.run(spark, data_dir).collect()

    assert {row[:4] for row in rows} <= set(clean_rows)
    assert Counter(row.source for row in rows) == {"a": 40, "b": 20}
    rows_per_shard = Counter(row.shard for row in rows)
    expected_slots = {
        (shard, slot)
        for shard, n_rows in rows_per_shard.items()
        for slot in range(n_rows)
    }
    assert {(row.shard, row.slot) for row in rows} == expected_slots

"""Tests for the corpus reports on sample, edge-case and empty tables, and for the end-to-end pipeline."""

import re
import zlib

import pytest

import corpus_pipeline
from pricegap.llm import queries, statements
from pricegap.llm.frames import materialize_and_cleanup
from pricegap.llm.token_store import TokenStore
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    physical_plan,
    query_tables,
    values,
)

REPORT_QUERIES = [
    queries.benchmark_contamination,
    queries.shuffled_shards,
    queries.source_mix,
    queries.quality_scores,
    queries.token_store_round_trip,
    queries.warc_round_trip,
    queries.substring_dedup,
    queries.near_duplicates,
    queries.license_scan,
    queries.repetition_rules,
    queries.passage_dedup,
]
SQL_BY_QUERY = {
    queries.near_duplicates: statements.NEAR_DUPLICATES_SQL,
    queries.passage_dedup: statements.PASSAGE_DEDUP_SQL,
    queries.repetition_rules: statements.REPETITION_RULES_SQL,
    queries.warc_round_trip: statements.WARC_ROUND_TRIP_SQL,
}


def write_tables(folder, docs, labels=(), benchmark_items=()) -> str:
    tables = {
        "documents": docs,
        "labels": make_df("doc_id bigint, quality int", labels),
        "benchmark": make_df("item_id bigint, text string", benchmark_items),
        "pages": docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def drop_persisted_blocks(spark) -> None:
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture(
    scope="module",
    params=[[], [(None, None), (1, ""), (1, "")]],
    ids=["empty", "blank"],
)
def bare_tables(request, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("bare"), documents(request.param)), [
        row[0] for row in request.param
    ]


@pytest.mark.parametrize("report", REPORT_QUERIES)
def test_reports_include_every_row_for_empty_or_blank_input(spark, bare_tables, report):
    folder, doc_ids = bare_tables
    assert [row[0] for row in values(report(spark, folder))] == doc_ids


def test_pipeline_returns_no_rows_for_empty_or_blank_input(spark, bare_tables):
    assert corpus_pipeline.run(spark, bare_tables[0]).isEmpty()


@pytest.mark.parametrize("report", SQL_BY_QUERY)
def test_reports_match_sql_after_executor_loss(spark, report):
    result = report(spark, data_dir("sf0.01"))
    drop_persisted_blocks(spark)
    assert_same_rows(
        result.collect(), query_tables(data_dir("sf0.01"), SQL_BY_QUERY[report])
    )


@pytest.mark.parametrize("report", [queries.license_scan, queries.quality_scores])
def test_scan_plans_have_no_python_udfs_or_shuffles(spark, report):
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        physical_plan(report(spark, data_dir("sf0.001"))),
    )


def test_shard_report_matches_written_documents(spark, tmp_path):
    report = queries.shuffled_shards(
        spark, write_tables(tmp_path, documents([(1, "é"), (2, None)]))
    )
    assert values(
        report, "doc_id", "size", "text_crc32", "law", "slot", "grown_shard"
    ) == [
        (1, 3, zlib.crc32("é".encode()), "rows", 0, None),
        (2, 1, 0, "rows", 0, None),
    ]


def test_source_mix_report_matches_worked_example(spark, tmp_path):
    rows = [
        (i, "one two", source)
        for i, source in enumerate(["a"] + ["b"] * 4 + [None] * 4)
    ]
    report = values(queries.source_mix(spark, write_tables(tmp_path, documents(rows))))
    assert report[:5] == [
        (0, 2, 2, 6.0, 6, 3),
        *((i, 2, 8, 8.0, 2, 1) for i in range(1, 5)),
    ]
    assert (
        sorted(row[1:] for row in report[5:])
        == [(2, 8, 4.0, 0, 0)] * 2 + [(2, 8, 4.0, 2, 1)] * 2
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # IDs 100-119 are synthetic low-quality text, 200-201 are near-duplicates, and 300 contains a benchmark item.
    rows = [(i, generate_text(i, 60), "ab"[i % 2]) for i in range(60)]
    rows += [
        (i, generate_text(i, 60).replace(" ", "## "), "a") for i in range(100, 120)
    ]
    rows += [
        (200, generate_text(1, 60), "a"),
        (201, replace_words(generate_text(2, 60), 59), "b"),
        (300, f"see {generate_text('item', 50)}", "b"),
    ]
    docs = with_conflicting_columns(documents(rows + make_edge_case_rows(100)))
    labels = [(i, int(i < 100)) for i in [*range(40), *range(100, 114)]]
    folder = write_tables(tmp_path, docs, labels, [(1, generate_text("item", 30))])

    ids_by_stage = [values(docs, "doc_id")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = materialize_and_cleanup(stage(spark, docs, folder))
        assert docs.columns == columns
        ids_by_stage.append(values(docs, "doc_id"))
    dropped_ids = [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids[:3] == [set(range(100, 120)), {200, 201}, {300}]
    assert ids_by_stage[2].count(9006) == 1
    source_counts = dict(docs.groupBy("source").count().collect())
    assert source_counts["a"] / source_counts["b"] == pytest.approx(5 / 2, rel=0.1)

    result = corpus_pipeline.run(spark, folder, str(tmp_path / "store"))
    assert values(result, "doc_id") == ids_by_stage[-1]
    store = TokenStore.open(str(tmp_path / "store"))
    assert all(
        len(store.get(row.doc_id, row.copy)) == row.n_tokens for row in result.collect()
    )


def test_pipeline_does_not_truncate_long_document(spark, tmp_path):
    folder = write_tables(tmp_path, documents([(1, "the " * 300_000)]))
    assert values(corpus_pipeline.run(spark, folder), "n_tokens") == [300_001]

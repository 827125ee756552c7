from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.llm.steps import store
from tests.llm.support import (
    make_documents_df,
    make_documents_table,
    make_edge_case_rows,
    generate_text,
)

NOTICE = "Copied with the kind permission of {} and " + generate_text("partners", 15)
ROWS = [
    *[
        (n, f"{generate_text(n, 80)}\n{NOTICE.format('x' * n)}", "en", f"src{n % 9}")
        for n in range(1, 31)
    ],
    (40, generate_text(1, 80)),
    (41, generate_text(2, 75)),
    (42, "buy now " * 40),
    (43, NOTICE.format("Ada")),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def results(spark):
    stage_outputs = {"input": (docs := make_documents_df(spark, ROWS))}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = store(stage(spark, docs, "unused"))
    return {name: df.collect() for name, df in stage_outputs.items()}


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_processes_previous_stage_output(results):
    rejected_ids = ids(results["input"]) - ids(results["quality_rules"])
    assert rejected_ids == Counter([42, 900, 901, 902, 903, None])
    assert ids(results["quality_rules"]) - ids(results["line_dedup"]) == Counter([43])
    assert sum("permission" in row.text for row in results["quality_rules"]) == 31
    assert not any("permission" in row.text for row in results["line_dedup"])
    assert ids(results["line_dedup"]) - ids(results["near_dedup"]) == Counter(
        [40, 41, 906]
    )
    sampled_ids = ids(results["source_mixing"])
    assert (
        sampled_ids.keys() <= ids(results["near_dedup"]).keys() and sampled_ids[1] == 2
    )
    assert ids(row for row in results["packing"] if row.piece == 0) == sampled_ids


def test_all_stages_except_last_preserve_columns(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        for row in results[name]:
            assert list(row.asDict()) == list(results["input"][0].asDict())
            assert row.n_chars == len(row.text) and set(row[5:]) == {"extra"}


def test_pipeline_completes_when_all_documents_are_rejected(spark, tmp_path):
    pq.write_table(
        make_documents_table([(1, None), (2, "too short")]),
        tmp_path / "documents.parquet",
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []

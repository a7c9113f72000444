import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from towerlake.llm import curriculum
from towerlake.sources.scratch import materialize


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(n, int(n >= 20)) for n in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, folder):
    # The first 20 texts are deliberately corrupted.
    rows = [
        (
            n,
            (
                generate_text(n, 150).replace(" ", "%%% ")
                if n < 20
                else generate_text(n, 100 + n)
            ),
            "ab"[n % 2],
        )
        for n in range(100)
    ]
    rows += [
        (100, generate_text(50, 150).replace(" ", "", 1), "a"),
        (101, f"{generate_text(60, 160)} and more", "a"),
        rows[70],
    ]
    docs, id_counts = documents(spark, rows), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert id_counts["quality"] == Counter([*range(20, 102), 70])
    assert id_counts["exact_dedup"] == Counter([*range(20, 100), 101])
    assert id_counts["near_dedup"] == Counter(range(20, 100))
    assert {id_counts["mix"][n] for n in range(20, 100, 2)} == {2} and id_counts[
        "mix"
    ].total() == pytest.approx(120, abs=3)
    assert id_counts["bpe"] == id_counts["mix"] and docs.columns == [
        "doc_id",
        "position",
        "token_ids",
        "decoded",
    ]


def test_output_positions_match_planned_order(
    spark, folder, many_partitions, monkeypatch
):
    docs = documents(
        spark, [(n, generate_text(n, 20 + n % 50), "abc"[n % 3]) for n in range(300)]
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    result_df = corpus_pipeline.run(spark, folder)
    assert len(result_df.inputFiles()) > 1
    planned_ids = [row.doc_id for row in curriculum.plan_mix(docs).copies().collect()]
    assert sorted(result_df.select("position", "doc_id").collect()) == list(
        enumerate(planned_ids)
    )


def test_positions_follow_sort_applied_after_read(spark, folder):
    docs = materialize(documents(spark, [(n, "text") for n in range(20)])).orderBy(
        "doc_id", ascending=False
    )
    result_df = corpus_pipeline.encode(spark, docs, folder).select("position", "doc_id")
    assert sorted(result_df.collect()) == list(enumerate(reversed(range(20))))


def test_every_stage_handles_edge_case_rows(spark, folder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, None, None),
        (None, "no id", None),
    ]
    outputs = {
        name: stage(spark, documents(spark, rows), folder).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    # These IDs all have the same label, so there are no preference pairs to train on.
    assert (
        id_counts["quality"]
        == id_counts["near_dedup"]
        == id_counts["bpe"]
        == Counter(row[0] for row in rows)
    )
    assert id_counts["exact_dedup"] == Counter([*range(2, 10), None])
    assert (
        set(id_counts["mix"]) == {*range(3, 10), None}
        and max(id_counts["mix"].values()) == id_counts["mix"][None] == 2
    )
    assert sorted(row.position for row in outputs["bpe"]) == list(range(len(rows)))
    assert [
        (row.token_ids, row.decoded)
        for row in outputs["bpe"]
        if row.doc_id in (0, 1, 2)
    ] == [([], "")] * 3


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), folder).collect() == []


def test_pipeline_runs_when_workers_cannot_import_library(data_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
import corpus_pipeline
from towerlake.session import build_session
spark = build_session("local[2]", {{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}})
assert corpus_pipeline.run(spark, {data_dir!r}).count() > 100
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        check=True,
        capture_output=True,
        timeout=600,
    )

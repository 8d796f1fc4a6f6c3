"""Test the command-line interface of the corpus jobs."""

import pyarrow.parquet as pq

from spendcast.cli import main
from spendcast.llm.__main__ import JOBS
from tests.llm.support import read_stored_rows


def test_smaller_budget_yields_more_windows_with_same_loss_span_count(
    spark, small_dir, tmp_path
):
    num_assistant_turns = sum(
        role == "assistant"
        for (role,) in read_stored_rows(small_dir, "conversations", "role")
    )
    window_counts = []
    for budget in ("600", "4000"):
        options = ["--budget", budget, "--result", f"{tmp_path}/{budget}"]
        assert not main(["format_conversations", small_dir, *options], JOBS)
        spans = pq.read_table(tmp_path / budget)["loss_spans"].to_pylist()
        assert sum(map(len, spans)) == num_assistant_turns
        window_counts.append(len(spans))
    assert window_counts[0] > window_counts[1]


def test_distinct_fingerprint_count_matches_distinct_text_count(
    spark, small_dir, tmp_path
):
    assert not main(
        ["fingerprint_documents", small_dir, "--result", f"{tmp_path}/result"], JOBS
    )
    fingerprints = pq.read_table(tmp_path / "result")["fingerprint"].unique()
    assert len(fingerprints) == len(
        set(read_stored_rows(small_dir, "documents", "text"))
    )

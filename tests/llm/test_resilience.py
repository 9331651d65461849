"""Test recovery from lost shuffle files, scratch table cleanup, and the bitmap filter applied before joins."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.samples import collect_row_counts
from tests.test_lost_executors import losing_shuffle_files
from tillage.llm import bitmaps, queries
from tillage.operators.scratch import materialize


@pytest.mark.parametrize(
    "job", [queries.embedding_duplicates, queries.training_shards, queries.source_mix]
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, small_dir, job):
    expected = sorted(job(spark, small_dir).collect())
    with losing_shuffle_files(spark) as lost_files:
        assert sorted(job(spark, small_dir).collect()) == expected
    assert lost_files


def test_join_leaves_only_its_result_in_checkpoint_dir(spark, small_dir, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    groups_df = queries.near_duplicate_groups(session, small_dir)
    assert collect_row_counts(groups_df) and {
        Path(file).parent.name for file in groups_df.inputFiles()
    } == {folder.name for folder in tmp_path.iterdir()}


@pytest.mark.parametrize(
    "max_words, most_passed", [(bitmaps.MAX_WORDS, 1500), (1, 10_000)]
)
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_words, most_passed
):
    monkeypatch.setattr(bitmaps, "MAX_WORDS", max_words)
    filtered_df = spark.range(10_000).filter(
        bitmaps.build_membership_filter(materialize(spark.range(1000)), "id")
    )
    assert (
        filtered_df.filter("id < 1000").count()
        == 1000
        <= filtered_df.count()
        <= most_passed
    )

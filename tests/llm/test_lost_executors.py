"""Check that job results are unchanged when stages are recomputed after executor loss."""

import pytest

import corpus_pipeline
from tests.support.compare import assert_same_rows, to_rows
from tests.support.losses import losing_executors
from tickwright.llm.jobs import JOBS


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, job):
    data_dir = str(data_root / "sf0.001")
    with losing_executors(spark):
        recomputed_rows = to_rows(job(spark, data_dir))
    assert recomputed_rows
    assert_same_rows(recomputed_rows, job(spark, data_dir))

"""Jobs that keep state go on from their last run."""

import pytest

from claimflow.plans import catalog as C
from claimflow.streaming import catalog as S
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job", [
    C.run_incremental_feed_load, C.run_member_dimension_upsert, S.ingest_feed_stream,
    S.enrich_medical_from_stream, S.monthly_paid_from_stream], ids=lambda f: f.__name__)
def test_second_run_over_the_same_input_changes_nothing(spark, sf_tiny, job):
    first = [tuple(r) for r in job(spark, sf_tiny).collect()]
    again = [tuple(r) for r in job(spark, sf_tiny).collect()]
    assert first
    assert_same_rows(again, first, job.__name__)


def test_second_load_writes_no_file(spark, sf_tiny):
    files = set(C.run_incremental_feed_load(spark, sf_tiny).inputFiles())
    assert set(C.run_incremental_feed_load(spark, sf_tiny).inputFiles()) == files


def test_second_stream_run_adds_no_file(spark, sf_tiny):
    files = set(S.enrich_medical_from_stream(spark, sf_tiny).inputFiles())
    assert set(S.enrich_medical_from_stream(spark, sf_tiny).inputFiles()) == files

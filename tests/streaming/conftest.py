import uuid
from functools import partial

import pytest

from hustings.streaming.service import run_job
from tests.builders import FileStreamSource


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a factory that creates a new file stream source for a given schema."""
    return lambda schema: FileStreamSource(spark, tmp_path / uuid.uuid4().hex, schema)


@pytest.fixture
def run(store, tmp_path):
    """Return a function that starts a job from its checkpoint, processes all available input, and stops it."""

    def run_once(job, *sources, checkpoint="checkpoint", **options):
        run_job(
            partial(job, **options),
            store,
            [source.stream for source in sources],
            str(tmp_path / checkpoint),
        )

    return run_once

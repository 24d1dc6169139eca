"""The request-log stream: restart from the checkpoint without losing or repeating a request."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry import jobs
from quarry.sources.tables import load


def test_judged_measures_are_bounded(spark, tiny_dir):
    df = jobs.judged_request_measures(spark, tiny_dir)
    assert df.count() > 0
    assert df.where((F.col("rr_at_10") < 0) | (F.col("rr_at_10") > 1) | (F.col("relevant_at_10") > 10)).count() == 0

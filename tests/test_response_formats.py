"""Raw responses read the same from Parquet and from JSON lines."""

import os
import tempfile

import pytest

from snapshift.operators import ingest
from snapshift.sources.responses import JSON_TIME_FORMAT, read_responses


def test_json_lines_and_parquet_give_the_same_attempts(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001", "api_responses.parquet")
    parquet = read_responses(spark, source)
    folder = os.path.join(tempfile.mkdtemp(prefix="responses-"), "json")
    parquet.write.option("timestampNTZFormat", JSON_TIME_FORMAT).json(folder)
    from_json = read_responses(spark, folder, "json")
    assert sorted(parquet.collect()) == sorted(from_json.collect())
    assert sorted(ingest.response_status(parquet).collect()) == sorted(ingest.response_status(from_json).collect())


def test_unknown_format_is_refused(spark, data_dir):
    with pytest.raises(ValueError):
        read_responses(spark, data_dir, "csv")

"""Test reading extract files and writing to CSV, databases and scratch tables. Malformed lines are synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from fieldtally.plans.ingest import quarantine_malformed_lines
from fieldtally.sources import files
from fieldtally.sources.scratch import materialize, scratch_path, scratch_scope
from fieldtally.tables import DIM_SURGEON, RAW_PAYMENTS
from tests.awkward import COMMON_HEADERS

HEADER = ",".join(["Record_ID", *COMMON_HEADERS]).encode()
ONE_YEAR = (2023, 2023)


def random_csv_text(rng: random.Random, max_length: int, extra_chars: str = "") -> str:
    """Generate a random string that exercises special-character handling in CSV parsers."""
    return "".join(
        rng.choices('"",, \t\0#\\aé' + extra_chars, k=rng.randrange(max_length + 1))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_checkpoint_dir_on_cluster(
    spark, tmp_path, master
):
    def mock_cluster_session(checkpoint_dir: str | None):
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        conf = {"spark.checkpoint.dir": checkpoint_dir}
        return SimpleNamespace(
            conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
        )

    assert scratch_path(
        mock_cluster_session(f"file://{tmp_path}/"), "ranks"
    ).startswith(f"file:{tmp_path}/fieldtally-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_cluster_session(None), "ranks")


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "earlier")
    with scratch_scope():
        scoped_files = materialize(outer_df, "inside").inputFiles()
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert outer_df.count() == 3

"""End-to-end tests from raw sources to scored applicants. Models are tiny because the focus is the workflow steps."""

import shutil

import numpy as np
import pytest

from riskloom import cli
from riskloom.plans.matrices import encoded_training_matrices, prepare_feature_sets
from tests.comparing import records


def test_cli_exit_code_reports_success_and_failure(spark, small_dir, store):
    dir_args = ["--data-dir", small_dir, "--work-dir", store.root]
    assert cli.main(["workflow", *dir_args, "--skip-prepare"]) == 1
    assert cli.main(["run", "merge_audit", *dir_args]) == 0
    assert store.read_table("results/merge_audit").count() == 6

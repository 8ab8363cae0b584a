"""Tests for loading saved JSON responses into landing tables."""

import json
import os

import pytest
from pyspark.errors import PySparkException

from flapboard.jobs.landing import land_board_files
from tests import rows


def save(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8")
    os.utime(path, (0, rows.epoch_seconds(rows.MONDAY)))


def test_rejects_file_without_run_id(spark, tmp_path):
    save(tmp_path / "files" / "board.json", "{}")
    with pytest.raises(PySparkException, match="run id"):
        land_board_files(spark, tmp_path / "files", tmp_path)

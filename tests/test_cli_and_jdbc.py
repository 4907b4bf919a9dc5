"""The standalone entry points, and the JDBC readers and writers against an
embedded in-memory Derby database inside the Spark JVM (no server)."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest

from loomwork.cli import main

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.mark.parametrize("job", ["genre-counts", "movie-ratings", "masked-feeds", "hospital-load"])
def test_cli_jobs_write_their_output(spark, sf0001, job, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="loomwork-cli-"), "out")
    assert main([job, "--input", sf0001, "--output", out]) == 0
    first = capsys.readouterr().out
    assert first.startswith(f"{job}: ") and os.path.isdir(out)
    if job == "hospital-load":
        assert main([job, "--input", sf0001, "--output", out]) == 0
        assert capsys.readouterr().out.strip() == "hospital-load: 0 rows"

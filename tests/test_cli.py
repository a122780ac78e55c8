"""The command line runs a whole job on a directory."""

import os

import pytest

from railtally import __main__ as cli
from railtally import schemas
from tests.test_file_report import EXPECTED_ROW_TEXT, _lines, _stage


def test_file_job_from_the_command_line(spark, workdir, capsys):
    _stage(workdir)
    cli.main(["file", workdir, "--layout", "hdfs"])
    assert "9 report rows" in capsys.readouterr().out
    assert sorted(_lines(os.path.join(workdir, schemas.OUTPUT_ROW_TEXT))) == sorted(EXPECTED_ROW_TEXT)


def test_lookup_jobs_need_a_url(workdir):
    with pytest.raises(SystemExit):
        cli.main(["flat", workdir])

"""Write-once versions, and failing on broken replies."""

import os

import pytest
from railtally.sinks.store import VersionedTable


def test_versioned_table_never_rewrites(spark, workdir):
    table = VersionedTable(spark, os.path.join(workdir, "t"))
    assert table.read() is None
    table.commit(spark.range(3))
    first = sorted(os.listdir(os.path.join(workdir, "t")))
    table.commit(spark.range(5))
    assert table.version() == 2 and table.read().count() == 5
    assert set(first) <= set(os.listdir(os.path.join(workdir, "t")))

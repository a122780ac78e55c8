"""Lines of delivered files that were loaded more than once. All rows are made up for the test."""

import datetime as dt

from railtally.plans import quality

COLUMNS = "src_file string, line_no int, file_time timestamp_ntz, jour string, nb_vald string"


def _rows(spark):
    arrived = dt.datetime(2015, 1, 10)
    rows = [("vald_A_20150110.csv", n, arrived, "2015-01-09", "1") for n in range(2, 200)]
    rows += [("vald_B_20150110.csv", n, arrived, "2015-01-01", "1") for n in [2, 65, 66, 66, 129, 129, 129]]
    rows += [("vald_C_20150110.csv", n, arrived, "2015-01-0{}".format(n % 9 + 1), "1") for n in (0, 63, 64, -1, -64)]
    rows += [("vald_D_20150110.csv", None, arrived, "2015-01-05", "1")] * 2
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def test_only_files_with_copies_are_found(spark):
    files = quality.files_with_copies(_rows(spark)).collect()
    assert sorted(r._file for r in files) == ["vald_B_20150110.csv", "vald_D_20150110.csv"]


def test_each_line_is_kept_once(spark):
    rows = _rows(spark)
    kept = sorted(map(str, quality.deduplicated_rows(rows).collect()))
    assert kept == sorted(map(str, set(rows.collect())))


def test_copies_in_the_summaries(spark, workdir):
    _rows(spark).write.parquet(workdir + "/validation_rows.parquet")
    reloaded = {r.src_file[5]: tuple(r)[1:] for r in quality.reloaded_files(spark, workdir).collect()}
    assert reloaded == {"B": (4, 7, 3), "D": (1, 2, 2)}
    late = {r.feed: tuple(r)[1:] for r in quality.feed_lateness_summary(spark, workdir).collect()}
    assert late["vald_A"] == (198, 0, 1.0, 1)
    assert late["vald_B"] == (4, 4, 9.0, 9)
    assert late["vald_D"] == (1, 1, 5.0, 5)

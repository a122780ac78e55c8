"""The file report job on small CSV files that pin down malformed-row handling."""

import os

from railtally import schemas
from railtally.functions.validity import int_valid, parse_day
from railtally.plans import reports
from tests.helpers import write_text

# Headers are wrong on purpose: fields bind by position.  The last row has a
# padded measure.  All names and numbers are made up for the test.
EDGE_VALIDATIONS = """a;b;c;d;e;f;g;h
d1;100;110;1;ALPHA;10;PASS;10
d2;100;110;1;ALPHA;10;PASS;5
d3;100;110;1;ALPHA;10;PASS;n/a
d1;100;XX;2;BRAVO;20;PASS;7
d1;100;110;3;CHARLIE;30;PASS;
d1;100;110;4;DELTA;40;PASS;n/a
d1;100;110;5;;50;PASS;3
d1;100;110;6;ECHO;60;PASS;2147483647
d2;100;110;6;ECHO;60;PASS;2147483647
d3;100;110;6;ECHO;60;PASS;2147483648
d1;100;110;7;FOXTROT
d1;100;110;8;GOLF;80;PASS;4;extra
d1;100;110;1;alpha;10;PASS;1
d1;100;110;9;HOTEL;90;PASS; 6
"""

EDGE_STATIONS = """a;b;c;d;e;f;g;h;i;j;k
1;Métro;ALPHA;900;1;3bis;;;;Centre;4
1;RER;ECHO;800;A;;;;;Vallée;
2;Métro;ECHO;700;2;;;;;Centre;9
3;Métro;ZULU;600;7;;;;;Centre;1
4;Métro;BRAVO;500;5;;;;;Centre;x
x;Métro;GOLF;400;6;;;;;Centre;2
"""

EXPECTED_ROW_TEXT = [
    "[null,3,null,null,null]",
    "[ALPHA,15,Métro,Centre,4]",
    "[BRAVO,7,null,null,null]",
    "[CHARLIE,null,null,null,null]",
    "[ECHO,4294967294,Métro,Centre,9]",
    "[ECHO,4294967294,RER,Vallée,null]",
    "[FOXTROT,null,null,null,null]",
    "[GOLF,4,Métro,Centre,2]",
    "[alpha,1,null,null,null]",
]


def _stage(workdir):
    write_text(os.path.join(workdir, schemas.VALIDATIONS_FILE), EDGE_VALIDATIONS)
    write_text(os.path.join(workdir, schemas.STATIONS_FILE), EDGE_STATIONS)


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                out.extend(fh.read().splitlines())
    return out


def test_int_validity_and_days(spark):
    values = ["+5", "007", " 17", "17.0", "1 204", "-2147483648", "2147483648", "n/a", "<5", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = dict(df.select("v", int_valid("v").alias("ok")).collect())
    assert got == {
        "+5": True, "007": True, " 17": False, "17.0": False, "1 204": False, "-2147483648": True,
        "2147483648": False, "n/a": False, "<5": False, "": False, None: True,
    }
    days = ["2015-01-05", "05/01/2015", "2015-02-30", "31/04/2015", "2015-1-5", " 2015-01-05", None]
    dd = spark.createDataFrame([(v,) for v in days], "j string").select("j", parse_day("j").alias("d"))
    got_days = {r.j: (r.d.isoformat() if r.d else None) for r in dd.collect()}
    assert got_days == {
        "2015-01-05": "2015-01-05", "05/01/2015": "2015-01-05", "2015-02-30": None,
        "31/04/2015": None, "2015-1-5": None, " 2015-01-05": None, None: None,
    }


def test_file_job_on_edge_files(spark, workdir):
    _stage(workdir)
    report = reports.run_file_job(spark, workdir, layout="hdfs")
    assert report.columns == schemas.FILE_REPORT_COLUMNS
    assert dict(report.dtypes) == {
        "STATION": "string", "NBRE_VALIDATION": "bigint", "RESEAU": "string", "VILLE": "string",
        "ARRONDISSEMENT": "int",
    }
    text = _lines(os.path.join(workdir, schemas.OUTPUT_ROW_TEXT))
    assert sorted(text) == sorted(EXPECTED_ROW_TEXT)
    # The single CSV file is in station order with its header first.
    single = _lines(os.path.join(workdir, schemas.OUTPUT_PARTS))
    assert single[0] == "STATION;NBRE_VALIDATION;RESEAU;VILLE;ARRONDISSEMENT"
    stations = [line.split(";")[0] for line in single[1:]]
    assert stations == ["", "ALPHA", "BRAVO", "CHARLIE", "ECHO", "ECHO", "FOXTROT", "GOLF", "alpha"]


def test_local_layout_and_rerun(spark, workdir):
    _stage(workdir)
    reports.run_file_job(spark, workdir)
    first = sorted(_lines(os.path.join(workdir, schemas.OUTPUT_SINGLE)))
    reports.run_file_job(spark, workdir)
    assert sorted(_lines(os.path.join(workdir, schemas.OUTPUT_SINGLE))) == first
    parts = [n for n in os.listdir(os.path.join(workdir, schemas.OUTPUT_SINGLE)) if n.startswith("part-")]
    assert len(parts) == 1
    for name in os.listdir(os.path.join(workdir, schemas.OUTPUT_PARTS)):
        if name.startswith("part-"):
            with open(os.path.join(workdir, schemas.OUTPUT_PARTS, name), encoding="utf-8") as fh:
                content = fh.read()
            if content:
                assert content.startswith("STATION;NBRE_VALIDATION;RESEAU;VILLE;ARRONDISSEMENT\n")

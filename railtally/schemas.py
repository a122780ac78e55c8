"""Declared schemas and names of the rail validation report.

The two input files are ';'-separated CSV with one header line whose fields are
bound to these schemas by position, never by header name.  Everything is read
as text first (see :mod:`railtally.functions.validity`) so that malformed-row
removal does not depend on which columns a later step happens to read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# File names the jobs expect inside their working directory.
VALIDATIONS_FILE = "validations-sur-le-reseau-ferre-nombre-de-validations-par-jour-1er-semestre-2015.csv"
STATIONS_FILE = "trafic-annuel-entrant-par-station-du-reseau-ferre-2017.csv"

# Output folders written by the jobs, inside the same directory.
OUTPUT_PARTS = "output.csv"
OUTPUT_SINGLE = "outputfinal.csv"
OUTPUT_ROW_TEXT = "outputfile.csv"

# Fact columns in file order, and which of them are declared 32-bit integers.
VALIDATION_COLUMNS = [
    "JOUR",
    "CODE_STIF_TRNS",
    "CODE_STIF_RES",
    "CODE_STIF_ARRET",
    "STATION",
    "ID_REFA_LDA",
    "CATEGORIE_TITRE",
    "NB_VALD",
]
VALIDATION_INT_COLUMNS = ["CODE_STIF_TRNS", "CODE_STIF_RES", "CODE_STIF_ARRET", "ID_REFA_LDA", "NB_VALD"]

# Dimension columns in file order; RANG and ARRONDISSEMENT are 32-bit, TRAFFIC 64-bit.
STATION_COLUMNS = [
    "RANG",
    "RESEAU",
    "STATION",
    "TRAFFIC",
    "CORRESPONDANCE1",
    "CORRESPONDANCE2",
    "CORRESPONDANCE3",
    "CORRESPONDANCE4",
    "CORRESPONDANCE5",
    "VILLE",
    "ARRONDISSEMENT",
]
LINE_COLUMNS = STATION_COLUMNS[4:9]

# Text schemas used to read the CSV files without losing any row.
VALIDATIONS_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in VALIDATION_COLUMNS])
STATIONS_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in STATION_COLUMNS])

# Typed schemas the files are declared with.
VALIDATIONS_TYPED = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in VALIDATION_INT_COLUMNS else T.StringType())
        for c in VALIDATION_COLUMNS
    ]
)
STATIONS_TYPED = T.StructType(
    [
        T.StructField(
            c,
            T.IntegerType()
            if c in ("RANG", "ARRONDISSEMENT")
            else T.LongType()
            if c == "TRAFFIC"
            else T.StringType(),
        )
        for c in STATION_COLUMNS
    ]
)

# A station record as the lookup service returns it; fields in name order.
RECORD = T.StructType(
    [
        T.StructField("arrondissement", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("listCorrespondance", T.ArrayType(T.StringType())),
        T.StructField("reseau", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("traffic", T.LongType()),
        T.StructField("ville", T.StringType()),
    ]
)
RECORD_FIELDS = [f.name for f in RECORD.fields]
ENVELOPE_KEY = "trafficsStationBean"

# Output column names of the file report.
FILE_REPORT_COLUMNS = ["STATION", "NBRE_VALIDATION", "RESEAU", "VILLE", "ARRONDISSEMENT"]

# The eight ticket categories of the validation files, as written there.
TICKET_CATEGORIES = [
    "ABONNEMENT MENSUEL",
    "ABONNEMENT ANNUEL",
    "TICKET UNITAIRE",
    "FORFAIT JOUR",
    "TARIF REDUIT",
    "SCOLAIRE",
    "GRATUITE",
    "AUTRE TITRE",
]

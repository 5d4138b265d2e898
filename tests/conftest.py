import datetime as dt
import math
import os
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession

TABLES = ("obs", "encounter", "person", "patient", "person_name", "patient_identifier", "person_address",
          "person_attribute", "relationship", "cohort_member", "users", "site_meta", "obs_change")


def data_dir() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="kintrace-ck-", dir="/tmp")
    s = (SparkSession.builder.master("local[4]").appName("kintrace-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", ck)
         .config("spark.driver.memory", "4g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(ck)
    yield s
    s.stop()


def duck(root: Path):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root / (t + '.parquet')}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, sorted((tuple(canon(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(rel, drop=()):
    cols = [c for c in rel.columns if c not in drop]
    data = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return cols, sorted((tuple(canon(r[i]) for i in idx) for r in data), key=repr)

"""Site extracts read with their declared schemas.

Three layouts are supported: one file or folder per table holding all sites
(with a `site` column), one folder per table partitioned by `site=` (partition
discovery, so a filter on site prunes folders), and one source per site whose
rows are tagged with the site as they are read.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kintrace.schemas import EXTRACTS, KEYS, MAY_REPEAT
from kintrace.sources.ranges import predicates


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads one extract (all sites) with its declared schema; no inference."""
    return spark.read.schema(EXTRACTS[table]).parquet(path)


def read_partitioned(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Reads a `site=`-partitioned extract folder; `site` comes from the folder names."""
    schema = EXTRACTS[table]
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select(*schema.fieldNames()))


def _without_site(table: str) -> T.StructType:
    return T.StructType([f for f in EXTRACTS[table].fields if f.name != "site"])


def read_sites(spark: SparkSession, sources: Mapping[str, str], table: str) -> DataFrame:
    """Reads the same extract from every site's own folder and tags rows with the site."""
    schema = _without_site(table)
    frames = [spark.read.schema(schema).parquet(path).withColumn("site", F.lit(site))
              for site, path in sources.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*EXTRACTS[table].fieldNames())


@dataclass(frozen=True)
class Database:
    """A site's source database: where it is, connection options, and the id ranges to read its tables by (see `kintrace.sources.ranges`)."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    ranges: DataFrame | None = None

    def read(self, spark: SparkSession, table: str, site: str) -> DataFrame:
        """One table, without its site column; every id range is a partition of its own.

        Flags are cast to INT because some drivers return them as booleans.
        """
        parts = ["1 = 1"] if self.ranges is None or table == "site_meta" else predicates(self.ranges, table, site)
        df = spark.read.jdbc(self.url, table, predicates=parts, properties=dict(self.properties))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in _without_site(table)])


def drop_copies(df: DataFrame, table: str) -> DataFrame:
    """Drops copies of a record, for extracts that may deliver one twice.  Rows equal
    in the table's key are copies, so only the key is compared; other extracts are
    returned as they are (no shuffle)."""
    if table not in MAY_REPEAT:
        return df
    return df.dropDuplicates(list(KEYS[table]))


class Extracts:
    """The twelve extracts of all sites under one folder, read lazily.

    `layout` places each table: "{root}/{table}.parquet" by default; use
    `partitioned=True` for "{root}/{table}/site=.../" folders.  Partitioned
    extracts turn off dynamic partition pruning in the session (see
    `kintrace.session.RECOMMENDED_CONF`), since every join is on `site`.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = "{root}/{table}.parquet",
                 partitioned: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.partitioned = partitioned
        self._frames: dict[str, DataFrame] = {}
        if partitioned:
            spark.conf.set("spark.sql.optimizer.dynamicPartitionPruning.enabled", "false")

    def path(self, table: str) -> str:
        return self.layout.format(root=self.root, table=table)

    def table(self, name: str) -> DataFrame:
        if name not in EXTRACTS:
            raise KeyError(f"unknown extract {name!r}")
        if name not in self._frames:
            read = read_partitioned if self.partitioned else read_extract
            self._frames[name] = read(self.spark, self.path(name), name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in EXTRACTS:
            raise AttributeError(name)
        return self.table(name)

    def using(self, **frames: DataFrame) -> "Extracts":
        """The same extracts with other frames for the named tables."""
        t = Extracts(self.spark, self.root, self.layout, self.partitioned)
        t._frames = {**self._frames, **frames}
        return t

    def only(self, sites: Collection[str]) -> "Extracts":
        """The extracts of some sites; the filter reaches the scans."""
        return self.using(**{n: self.table(n).filter(F.col("site").isin(list(sites))) for n in EXTRACTS})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Extracts":
        """Wraps DataFrames already in hand (tests, or tables staged by another job)."""
        t = cls(spark, "")
        for name, schema in EXTRACTS.items():
            df = frames.get(name)
            if df is None:
                df = spark.createDataFrame([], schema)
            t._frames[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return t

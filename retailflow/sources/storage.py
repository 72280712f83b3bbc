"""Tables kept as versioned Parquet directories under one root folder.

Spark's Parquet tables have no MERGE, UPDATE or DELETE, so every job that changes a
table writes the next state as a new version directory under ``<root>/<table>/`` and
readers take the latest complete one (the one holding ``_SUCCESS``). Nothing is
ever deleted or overwritten: a rerun of the same version finds it complete and
leaves it as it is, which makes a replayed batch idempotent. The root should be a
folder every executor can reach (for jobs run by the registry, a sub-folder of the
session's ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster it must be set (``spark.checkpoint.dir``). A local-mode session runs on one
    machine, so when it has none a new local folder is made and registered for it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retailflow-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession, label: str = "work") -> str:
    """A new folder under the session's ``spark.checkpoint.dir`` for one run's tables."""
    return f"{checkpoint_base(spark).rstrip('/')}/retailflow/{label}-{uuid.uuid4().hex[:12]}"


class Store:
    """Versioned Parquet tables under ``root``.

    Version ``N`` of a table lives in ``<root>/<table>/v<N>-<attempt>``: every write
    attempt takes a new folder, and readers take the attempt that completed. An
    attempt that died midway is simply never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _attempts(self, table: str) -> dict[int, list[str]]:
        """Attempt folders per version, from one listing of the table folder."""
        found: dict[int, list[str]] = {}
        for name in list_dirs(self.spark, self.table_dir(table)):
            head = name.split("-", 1)[0]
            if head.startswith("v") and head[1:].isdigit():
                found.setdefault(int(head[1:]), []).append(f"{self.table_dir(table)}/{name}")
        return found

    def _done(self, attempts: list[str]) -> str | None:
        for path in attempts:
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                return path
        return None

    def _complete(self, table: str, only: int | None = None, newest: bool = False) -> dict[int, str]:
        """Complete versions: all of them, just ``only``, or (``newest``) just the latest complete one.

        Markers are checked only for the versions asked about, so looking up one version
        costs the same however many versions the table has.
        """
        attempts = self._attempts(table)
        if only is not None:
            path = self._done(attempts.get(only, []))
            return {} if path is None else {only: path}
        done: dict[int, str] = {}
        for version in sorted(attempts, reverse=True):
            path = self._done(attempts[version])
            if path is not None:
                done[version] = path
                if newest:
                    break
        return done

    def versions(self, table: str) -> list[int]:
        return sorted(self._complete(table))

    def latest_version(self, table: str) -> int | None:
        v = self._complete(table, newest=True)
        return max(v) if v else None

    def next_version(self, table: str) -> int:
        latest = self.latest_version(table)
        return 0 if latest is None else latest + 1

    def exists(self, table: str, version: int | None = None) -> bool:
        if version is None:
            return self.latest_version(table) is not None
        return bool(self._complete(table, only=version))

    def write(self, df: DataFrame, table: str, version: int | None = None,
              partition_by: list[str] | None = None, options: dict | None = None,
              read_back: bool = True) -> DataFrame | None:
        """Write ``df`` as ``version`` (default: the next one) unless that version is already complete.

        Returns the version read back, unless ``read_back`` is false.
        """
        if version is None:
            version = self.next_version(table)
        done = self._complete(table, only=version).get(version)
        if done is None:
            done = f"{self.table_dir(table)}/v{version:010d}-{uuid.uuid4().hex[:8]}"
            w = df.write.mode("errorifexists")
            for k, v in (options or {}).items():
                w = w.option(k, v)
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(done)
        return self.spark.read.parquet(done) if read_back else None

    def read(self, table: str, version: int | None = None) -> DataFrame:
        done = self._complete(table, newest=True) if version is None else self._complete(table, only=version)
        if version is None:
            if not done:
                raise FileNotFoundError(f"no complete version of {table} under {self.root}")
            version = max(done)
        if version not in done:
            raise FileNotFoundError(f"version {version} of {table} is not complete under {self.root}")
        return self.spark.read.parquet(done[version])

    def read_all(self, table: str) -> DataFrame | None:
        """Union of every complete version, for append-only tables kept as one version per batch."""
        done = self._complete(table)
        if not done:
            return None
        return self.spark.read.parquet(*[done[v] for v in sorted(done)])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage like a reliable checkpoint but computes the rows only once; the
    folder is new for every call.
    """
    spark = df.sparkSession
    path = scratch_root(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class BucketedTable:
    """A table split into hash buckets of one key, where a new version rewrites only the buckets it changes.

    Version ``N`` holds the rewritten buckets' rows (partitioned by ``bkt``) and a
    manifest of every bucket's current folder (``NULL`` for an empty bucket), so the
    current table is read from the latest manifest without listing every version. The
    manifest has one row per bucket, so its size is fixed by the bucket count, which
    should be chosen so a bucket holds a few hundred megabytes.
    """

    def __init__(self, store: Store, table: str, key: str, buckets: int):
        """``key`` is a SQL expression over the table's columns, e.g. ``order_id``."""
        self.store, self.table, self.key, self.buckets = store, table, key, buckets
        self.manifest_table = f"{table}_manifest"

    def bucket_of(self, key: str | None = None):
        from pyspark.sql import functions as F

        return F.pmod(F.xxhash64(F.expr(key or self.key)), F.lit(self.buckets)).cast("int")

    def exists(self, version: int) -> bool:
        return self.store.exists(self.manifest_table, version)

    def _data_dir(self, version: int) -> str:
        return self.store._complete(self.table, only=version)[version]

    def _manifest_rows(self, version: int | None = None):
        return self.store.read(self.manifest_table, version).collect()

    def manifest(self, version: int | None = None) -> dict[int, str | None]:
        return {r["bucket"]: r["path"] for r in self._manifest_rows(version)}

    def write(self, df: DataFrame, version: int, touched: list[int] | None = None,
              previous: int | None = None) -> None:
        """Write ``df`` (the complete rows of the ``touched`` buckets, or of all buckets) as ``version``."""
        from pyspark.sql import functions as F

        if self.exists(version):
            return
        spark = self.store.spark
        # Each bucket is gathered in one task; otherwise every task would write a small file into every bucket.
        self.store.write(df.withColumn("bkt", self.bucket_of()).repartition("bkt"), self.table, version,
                         partition_by=["bkt"], read_back=False)
        root = self._data_dir(version)
        current = {b: None for b in range(self.buckets)} if previous is None else self.manifest(previous)
        written = set()
        for name in list_dirs(spark, root):
            if name.startswith("bkt="):
                written.add(int(name.split("=", 1)[1]))
        for b in (range(self.buckets) if touched is None else touched):
            current[b] = f"{root}/bkt={b}" if b in written else None
        schema_json = df.schema.json()
        rows = [(b, p, schema_json) for b, p in sorted(current.items())]
        manifest = spark.createDataFrame(rows, "bucket int, path string, schema_json string").coalesce(1)
        self.store.write(manifest.select(F.col("bucket"), F.col("path"), F.col("schema_json")),
                         self.manifest_table, version)

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        import json

        from pyspark.sql.types import StructType

        rows = self._manifest_rows(version)
        schema = StructType.fromJson(json.loads(rows[0]["schema_json"]))
        current = {r["bucket"]: r["path"] for r in rows}
        wanted = current.keys() if buckets is None else buckets
        paths = [current[b] for b in sorted(wanted) if current.get(b)]
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*paths)

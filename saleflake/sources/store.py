"""Where the warehouse lives: Parquet tables partitioned by load batch.

Every table (six dimensions, the fact, staging, rejects and the load log)
is a Parquet folder partitioned by ``batch_id``. A batch writes only its own
partition, with dynamic partition overwrite, so replaying a batch after a
crash replaces what it wrote before instead of adding to it. Members that
existed before the first batch (prior customers and products) are seeded as
batch ``-1``; lower numbers are sales recovered from refused messages.

A batch looks up existing members only in *earlier* batches. Without that
rule a replayed batch would find its own new members, treat them as old,
and overwrite its partition with nothing.

Small batches are merged from time to time. The merged rows go to a folder of
their own and count from the moment that a mark for them exists, so a merge that
stops half way changes nothing. The files of merged batches are no longer read; they
stay until whoever runs the warehouse removes them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleflake.operators.warehouse import DIMENSION_BY_TABLE, DIMENSIONS, TABLES, in_table_order
from saleflake.plans.totals import TOTALS_SCHEMA, added_up
from saleflake.schemas import EXECUTION_LOG_SCHEMA, WAREHOUSE_SCHEMAS
from saleflake.sources.member_index import file_members, filed_schema, folders_for, places_of
from saleflake.streaming.ingest import REJECT_TABLE_SCHEMA, STAGING_TABLE_SCHEMA, write_partition

SEED_BATCH = -1

MONTHLY_SCHEMA = T.StructType(
    [T.StructField("month", T.DateType()), T.StructField("rev", T.DecimalType(20, 2)),
     T.StructField("qty", T.LongType()), T.StructField("n", T.LongType()),
     T.StructField("priced", T.LongType()), T.StructField("counted", T.LongType()),
     T.StructField("batch_id", T.LongType())]
)

LOAD_LOG_SCHEMA = T.StructType(
    [T.StructField("facts", T.LongType()), T.StructField("max_sale_id", T.LongType()),
     T.StructField("batch_id", T.LongType())]
)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


# Tables whose finished batches are merged. The load log has one row per batch and stays as it is.
MERGED_TABLES = TABLES + ("staging", "rejects", "monthly_sales", "report_totals")
MERGED_FILE_BYTES = 256 << 20


@dataclass
class WarehouseStore:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def schema(self, table: str) -> T.StructType:
        if table == "staging":
            return STAGING_TABLE_SCHEMA
        if table == "rejects":
            return REJECT_TABLE_SCHEMA
        if table == "load_log":
            return LOAD_LOG_SCHEMA
        if table == "monthly_sales":
            return MONTHLY_SCHEMA
        if table == "report_totals":
            return _with_batch(TOTALS_SCHEMA)
        return _with_batch(WAREHOUSE_SCHEMAS[table])

    def create(self, seeds: dict[str, DataFrame] | None = None) -> None:
        """Create every table that is absent; write the seed members once."""
        for table in (*MERGED_TABLES, "load_log"):
            # An empty folder is an empty table: reads pass the schema explicitly.
            self._mkdirs(table)
        for table, members in (seeds or {}).items():
            if not self.has_partition(table, SEED_BATCH):
                # Filed first: members count as filed once their table has them.
                file_members(in_table_order(members, table), DIMENSION_BY_TABLE[table], self.path(f"members/{table}"), SEED_BATCH)
                write_partition(in_table_order(members, table), self.path(table), SEED_BATCH)
        if not self.exists("execution_log"):
            self.spark.createDataFrame([], EXECUTION_LOG_SCHEMA).write.mode("overwrite").parquet(
                self.path("execution_log"))

    def _fs_path(self, table: str):
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def exists(self, table: str) -> bool:
        fs, hadoop_path = self._fs_path(table)
        return fs.exists(hadoop_path)

    def _mkdirs(self, table: str) -> None:
        fs, hadoop_path = self._fs_path(table)
        fs.mkdirs(hadoop_path)

    def has_partition(self, table: str, batch_id: int) -> bool:
        fs, hadoop_path = self._fs_path(table)
        jvm = self.spark.sparkContext._jvm
        return fs.exists(jvm.org.apache.hadoop.fs.Path(hadoop_path, f"batch_id={batch_id}"))

    def write_load(self, load, batch_id: int) -> None:
        """Write a batch's new members, then its facts.

        The five dimensions that depend on nothing are written as concurrent
        Spark jobs; pets follow (their key holds the resolved customer), and
        the fact table comes last, so a fact never points at a member that
        is not yet written.
        """
        def write_members(table: str) -> None:
            load.count_keys(table)
            self.write(table, load.new_members[table], batch_id)

        independent = [t for t in load.new_members if t != "dim_pets"]
        with ThreadPoolExecutor(max_workers=len(independent)) as pool:
            for done in [pool.submit(write_members, t) for t in independent]:
                done.result()
        write_members("dim_pets")
        self.write("fact_sales", load.facts, batch_id)

    def _names(self, folder: str, pattern: str) -> list[str]:
        fs, hadoop_path = self._fs_path(folder)
        jvm = self.spark.sparkContext._jvm
        return [one.getPath().getName() for one in fs.globStatus(jvm.org.apache.hadoop.fs.Path(hadoop_path, pattern)) or ()]

    def has_batches(self, table: str) -> bool:
        return bool(self._names(table, "batch_id=*"))

    def batches(self, table: str) -> set[int]:
        """The batches that have written to the table, merged ones included."""
        return {int(name.removeprefix("batch_id=")) for name in self._names(table, "batch_id=*")}

    def merges(self) -> list[int]:
        """The last batch of every completed merge, in order."""
        return sorted(int(name.removeprefix("up-to-")) for name in self._names("merges", "up-to-*"))

    def _parts(self, table: str) -> list[tuple[str, Column]]:
        """The folders that hold the table's current rows, with the batches that count in each."""
        merges = self.merges()
        later = F.col("batch_id") > F.lit(merges[-1] if merges else SEED_BATCH)
        parts = [(table, later | (F.col("batch_id") <= F.lit(SEED_BATCH))), (f"merged/{table}", F.col("batch_id").isin(merges))]
        return [part for part in parts if self.has_batches(part[0])]

    def files(self, table: str) -> DataFrame:
        """(path, length, batch_id) of the data files that hold the table's current rows."""
        none = self.spark.createDataFrame([], "path string, length long, batch_id long")
        return reduce(DataFrame.unionByName, (
            self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.path(folder))
            .where(current).select("path", "length", F.col("batch_id").cast("long").alias("batch_id"))
            for folder, current in self._parts(table)), none)

    def merge_finished_batches(self) -> int | None:
        """Merge the batches loaded since the last merge into few files; returns the last one merged.

        The newest batch stays out, because a restarted stream may load it again. No
        stream may be loading meanwhile. Rows and ids do not change.
        """
        newest = self.read("load_log").agg(F.max("batch_id")).first()[0]
        done = self.merges()
        if newest is None or newest - 1 <= (done[-1] if done else SEED_BATCH):
            return None
        last = newest - 1
        fresh = F.col("batch_id").between((done[-1] if done else SEED_BATCH) + 1, last)
        for table in MERGED_TABLES:
            count, size = self.files(table).where(fresh).agg(F.count("path"), F.sum("length")).first()
            if count:
                few = min(count, -(-size // MERGED_FILE_BYTES))
                rows = self.read(table).where(fresh)
                if table == "report_totals":
                    rows = added_up(rows)
                write_partition(rows.coalesce(few), self.path(f"merged/{table}"), last)
                if table in DIMENSION_BY_TABLE:
                    file_members(in_table_order(rows, table), DIMENSION_BY_TABLE[table], self.path(f"members/{table}"), last)
        self._mkdirs(f"merges/up-to-{last}")
        return last

    def read(self, table: str) -> DataFrame:
        """The table with its ``batch_id`` column.

        A table that no batch has written yet is read as an empty DataFrame:
        a plan resolved over an empty folder would miss the partition
        column once a batch writes into it.
        """
        parts = [self.spark.read.schema(self.schema(table)).parquet(self.path(folder)).where(current)
                 for folder, current in self._parts(table)]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema(table))

    def table(self, table: str) -> DataFrame:
        """The table in its published layout (no batch column)."""
        if table in WAREHOUSE_SCHEMAS:
            return in_table_order(self.read(table), table)
        return self.read(table).drop("batch_id")

    def existing(self, table: str, batch_id: int) -> DataFrame:
        """Members written by batches before ``batch_id`` (seeds included)."""
        return in_table_order(self.read(table).where(F.col("batch_id") < F.lit(batch_id)), table)

    def members_for(self, staged: DataFrame, batch_id: int, without: int | None = None) -> dict[str, DataFrame]:
        """Ids and keys of the members of earlier batches to which the staged rows can belong, per dimension.

        Of the members that are filed by key, only the folders of the rows' own keys are read.
        ``without`` leaves out one of those batches, which must not be filed.
        """
        def unfiled(spec, filed: list[int]) -> DataFrame:
            left_out = filed if without is None else [*filed, without]
            rows = self.read(spec.table).where((F.col("batch_id") < batch_id) & ~F.col("batch_id").isin(left_out))
            return in_table_order(rows, spec.table).select(spec.id_col, *spec.keys)

        if not self.exists("members"):
            return {spec.table: unfiled(spec, []) for spec in DIMENSIONS}
        # Finding the places of the rows' keys reads all rows, so it is only done for members in several folders.
        places = cache(lambda: places_of(staged))
        current, found = {SEED_BATCH, *self.merges()}, {}
        for spec in DIMENSIONS:
            root, filed, paths = f"members/{spec.table}", [], []
            for name in self._names(root, "batch_id=*"):
                batch = int(name.removeprefix("batch_id="))
                if batch in current and batch < batch_id:
                    filed.append(batch)
                    for layout in self._names(f"{root}/{name}", "folders=*"):
                        folders = int(layout.removeprefix("folders="))
                        wanted = folders_for(places()[spec.table], folders) if folders > 1 else {0}
                        paths += [self.path(f"{root}/{name}/{layout}/{folder}") for folder in self._names(f"{root}/{name}/{layout}", "folder=*")
                                  if int(folder.removeprefix("folder=")) in wanted]
            known = unfiled(spec, filed)
            if paths:
                known = known.unionByName(self.spark.read.schema(filed_schema(spec)).option("basePath", self.path(root)).parquet(*paths)
                                          .select(spec.id_col, *spec.keys))
            found[spec.table] = known
        return found

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        write_partition(df, self.path(table), batch_id)

    def read_execution_log(self) -> DataFrame:
        return self.spark.read.schema(EXECUTION_LOG_SCHEMA).parquet(self.path("execution_log"))

    def append_execution_log(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path("execution_log"))

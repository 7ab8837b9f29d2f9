"""Collections as catalog views over immutable generations of Parquet tables.

A collection ``db.name`` is a view naming exactly one table, its current
generation.  Parquet tables have no row-level commands and a plan may not
overwrite a table it reads, so a job never edits a generation: it writes the
collection's next state completely into a new generation table and then
repoints the view in one catalog statement.  Readers see the old state or the
new one, never a mix; a job that fails before the switch leaves the
collection exactly as it was.  Earlier generations stay for rollback until a
user retires them.

An existing Parquet dataset can be attached as a collection's first
generation without copying it.

A job that commits often but little at a time (pages, micro-batches) doesn't
rewrite the collection each time: it puts the changed documents beside it,
where the view finds them first, and settles them into a generation once.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.session import remove_own_folder, run_id, shared_root

GONE = "__gone"  # marks removed documents among those put beside a collection


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def write_table(df: DataFrame, name: str, buckets: int | None = None, key: str = "_id") -> None:
    """Write ``df`` as a new Parquet catalog table; fails if ``name`` exists.

    With ``buckets``, rows are hash-bucketed and sorted by ``key``, so a later
    join or aggregation on ``key`` reads this table already partitioned and
    only the other side is shuffled.
    """
    writer = df.write.format("parquet")
    if buckets and key in df.columns:
        writer = writer.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(name)


def append_rows(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Append ``df`` to the existing table ``name``, matching columns by name."""
    df.select(*[f"`{c}`" for c in spark.table(name).columns]).write.insertInto(name)


def publish_view(spark: SparkSession, alias: str, table: str) -> None:
    """Point the read alias ``alias`` at ``table`` in one catalog statement.

    A view keeps the columns it was created with, so this is reissued after
    every change of the underlying table.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {alias} AS SELECT * FROM {table}")


def clone_definition(spark: SparkSession, source: str, target: str) -> bool:
    """Create table ``target`` with the definition of ``source`` unless it exists; True if created.

    ``CREATE TABLE ... LIKE`` copies the schema and partitioning but not the
    table properties, so those are copied as well.  ``source`` may be a view,
    whose schema is then used.
    """
    if table_exists(spark, target):
        return False
    spark.sql(f"CREATE TABLE {target} LIKE {source} USING parquet")
    props = {
        r["key"]: r["value"]
        for r in spark.sql(f"SHOW TBLPROPERTIES {source}").collect()
        if not r["key"].startswith(("spark.sql.", "view.", "transient_lastDdlTime"))
    }
    if props:
        assignments = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ({assignments})")
    return True


def view_target(spark: SparkSession, alias: str) -> str | None:
    """Name of the table the view ``alias`` reads, or None if there is no such view."""
    if not spark.catalog.tableExists(alias):
        return None
    for r in spark.sql(f"DESCRIBE TABLE EXTENDED {alias}").collect():
        if r.col_name == "View Text":
            text = r.data_type
            return text[text.upper().index(" FROM ") + 6 :].strip()
    return None


class Collection:
    """A keyed document collection ``name`` (a qualified view name) and its generations."""

    def __init__(self, spark: SparkSession, name: str, buckets: int | None = None, keep_own: int = 2):
        """``buckets``: write generations hash-bucketed by ``_id`` into this many buckets.

        ``keep_own``: of the generations this object commits, keep only the
        newest ``keep_own`` (the current one and its predecessor, by default,
        so a reader that has just resolved the view keeps its table).
        Generations made elsewhere (attached data, earlier runs) are never dropped.
        """
        self.spark = spark
        self.name = name
        self.buckets = buckets
        self.keep_own = max(keep_own, 1)
        self._own: list[str] = []
        self._begun: dict[str, list[str]] = {}  # the generation that this object has put documents beside, and its columns

    def exists(self) -> bool:
        return table_exists(self.spark, self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def generation(self) -> str | None:
        return view_target(self.spark, self.name)

    def attach(self, path: str, fmt: str = "parquet") -> "Collection":
        """Make the dataset at ``path`` the collection's current generation, without copying it."""
        publish_view(self.spark, self.name, f"{fmt}.`{path}`")
        return self

    def create(self, schema: T.StructType) -> bool:
        """Create the collection empty with ``schema`` unless it exists; return whether it was created."""
        if self.exists():
            return False
        gen = self._new_generation_name()
        self.spark.catalog.createTable(gen, source="parquet", schema=schema)
        publish_view(self.spark, self.name, gen)
        self._own.append(gen)
        return True

    def commit(self, rows: DataFrame) -> str:
        """Write ``rows`` as the next generation, then switch the collection to it.

        ``rows`` may read the collection itself.  If writing fails, the partial
        generation made here is dropped and the collection is unchanged.
        """
        gen = self._new_generation_name()
        try:
            write_table(rows, gen, self.buckets)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {gen}")
            raise
        publish_view(self.spark, self.name, gen)
        if table_exists(self.spark, f"{self.name}__base"):  # what was put beside the last generation is in this one
            folder = self._beside()
            self.spark.sql(f"DROP VIEW {self.name}__base")
            remove_own_folder(self.spark, folder)
        self._own.append(gen)
        while len(self._own) > self.keep_own:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._own.pop(0)}")
        return gen

    def put_beside(self, rows: DataFrame, part: int, key: tuple[str, ...] = ("_id",), gone: DataFrame | None = None) -> None:
        """Insert or replace whole documents at the cost of ``rows`` alone, as step ``part`` of a run.

        ``rows`` has each ``key`` once; documents whose keys are in ``gone`` are removed.  Both are written to a folder
        of their own, which the collection's view reads before the generation; of documents in several parts, the
        latest part counts.  A part that is written again, after a stop, takes the place of its first attempt.  Call
        :meth:`settle` at the end of the run.
        """
        base = f"{self.name}__base"
        under = view_target(self.spark, base) or self.generation()
        columns = self._begun.get(under) or self.read().columns
        rows = rows.select(*[f"`{c}`" for c in columns], F.lit(False).alias(GONE))
        if gone is not None:
            rows = rows.unionByName(gone.select(*key, F.lit(True).alias(GONE)), allowMissingColumns=True)
        rows.write.mode("overwrite").parquet(f"{self._beside(under)}/part={part}")
        if under not in self._begun:
            if not table_exists(self.spark, base):
                publish_view(self.spark, base, under)
            # once for all parts, as their folder is listed whenever the view is read
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {self._with_parts(columns, key)}")
            self._begun = {under: columns}

    def before(self, part: int, key: tuple[str, ...] = ("_id",)) -> DataFrame:
        """The collection as it was before step ``part``, also when that step is repeated after a stop."""
        if not table_exists(self.spark, f"{self.name}__base"):
            return self.read()
        return self.spark.sql(self._with_parts(self.read().columns, key, f"WHERE part < {part}"))

    def _with_parts(self, columns: list[str], key: tuple[str, ...], which: str = "") -> str:
        """The query that reads the documents put beside the base generation, then the rest of that generation."""
        keys, names = (", ".join(f"`{c}`" for c in some) for some in (key, columns))
        return f"""
            WITH latest AS (SELECT {keys}, max_by(struct({names}, {GONE}), part) AS doc FROM parquet.`{self._beside()}` {which} GROUP BY {keys})
            SELECT {", ".join(f"doc.`{c}`" for c in columns)} FROM latest WHERE NOT doc.{GONE}
            UNION ALL SELECT {names} FROM {self.name}__base LEFT ANTI JOIN latest USING ({keys})"""

    def settle(self) -> None:
        """Merge what was put beside the collection into its next generation, if anything was."""
        if table_exists(self.spark, f"{self.name}__base"):
            self.commit(self.read())

    def _beside(self, base: str | None = None) -> str:
        """The folder for changes to the present base generation; a continued run finds it again."""
        base = base or view_target(self.spark, f"{self.name}__base") or self.generation()
        of = zlib.crc32(base.encode())
        return f"{shared_root(self.spark)}/beside/{self.name}_{of:08x}"

    def retire(self, generation: str) -> None:
        """Drop an earlier generation the collection no longer reads."""
        if generation == self.generation():
            raise ValueError(f"{generation} is the current generation of {self.name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {generation}")

    def _new_generation_name(self) -> str:
        return f"{self.name}__g{run_id()}"

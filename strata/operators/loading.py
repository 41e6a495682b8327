"""Loading: a catalog-backed warehouse, bulk loads, merges and table lifecycle.

Tables are Parquet tables in Spark's session catalog, one database per
namespace (optionally prefixed, so several warehouses can share a
session).  Parquet tables cannot be updated in place, so a merge is a pure
function whose result is checkpointed (cutting its lineage to the target)
and then written over the target.  This assumes one writer per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from strata.schemas import FOREIGN_KEYS, NAMESPACES, QUARANTINE_TABLES, TABLES
from strata.session import materialize

BULK_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


class Warehouse:
    """Namespaced Parquet tables in the session catalog.

    ``prefix`` is prepended to every namespace's database name.
    """

    def __init__(self, spark: SparkSession, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix
        self._known: set[tuple[str, str]] = set()
        self._databases: set[str] = set()

    def database(self, namespace: str) -> str:
        return f"{self.prefix}{namespace}"

    def name(self, namespace: str, table: str) -> str:
        return f"`{self.database(namespace)}`.`{table}`"

    # lifecycle -------------------------------------------------------------
    def create_namespace(self, namespace: str) -> None:
        db = self.database(namespace)
        if db not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
            self._databases.add(db)

    def create_namespaces(self) -> None:
        for ns in NAMESPACES:
            self.create_namespace(ns)

    def create_table(self, namespace: str, table: str, columns_ddl: str, partition_by=()) -> None:
        """Create a Parquet table unless it exists (known tables skip the catalog)."""
        if (namespace, table) in self._known:
            return
        self.create_namespace(namespace)
        if not self.spark.catalog.tableExists(f"{self.database(namespace)}.{table}"):
            part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(namespace, table)} ({columns_ddl}) USING parquet{part}"
            )
        self._known.add((namespace, table))

    def create_all(self, quarantine: bool = True) -> "Warehouse":
        """Create the namespaces and every declared table that is absent."""
        self.create_namespaces()
        tables = {**TABLES, **(QUARANTINE_TABLES if quarantine else {})}
        for (ns, table), (ddl, part) in tables.items():
            self.create_table(ns, table, ddl, part)
        return self

    def ensure(self, namespace: str, table: str) -> str:
        """Create one declared table if absent; returns its qualified name."""
        spec = TABLES.get((namespace, table)) or QUARANTINE_TABLES[(namespace, table)]
        self.create_table(namespace, table, *spec)
        return self.name(namespace, table)

    def exists(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(namespace)}.{table}")

    def columns(self, namespace: str, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(table, self.database(namespace))]

    def dependants(self, namespace: str, table: str) -> list[tuple[str, str]]:
        """Tables whose declared foreign keys reference this one (itself excluded)."""
        return sorted(
            {
                (cns, ct)
                for (cns, ct, _), (pns, pt, _) in FOREIGN_KEYS.items()
                if (pns, pt) == (namespace, table) and (cns, ct) != (namespace, table)
            }
        )

    def truncate(self, namespace: str, table: str, cascade: bool = False) -> None:
        """Empty a table; with ``cascade``, first empty the tables that reference it.

        Without ``cascade`` a table referenced by a non-empty dependant is refused.
        """
        for dns, dt in self.dependants(namespace, table):
            if not self.exists(dns, dt):
                continue
            if cascade:
                self.truncate(dns, dt, cascade=True)
            elif not self.table(dns, dt).isEmpty():
                raise ValueError(f"{self.name(dns, dt)} references {self.name(namespace, table)}")
        self.spark.sql(f"TRUNCATE TABLE {self.name(namespace, table)}")

    def drop(self, namespace: str, table: str, cascade: bool = False) -> None:
        """Drop a table; with ``cascade``, first drop the tables that reference it."""
        for dns, dt in self.dependants(namespace, table):
            if not self.exists(dns, dt):
                continue
            if not cascade:
                raise ValueError(f"{self.name(dns, dt)} references {self.name(namespace, table)}")
            self.drop(dns, dt, cascade=True)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(namespace, table)}")
        self._known.discard((namespace, table))

    # data ------------------------------------------------------------------
    def table(self, namespace: str, table: str) -> DataFrame:
        """Read a table, refreshing its file listing first.

        Streaming micro-batches write through a cloned session, so a listing
        cached in this session may be stale.
        """
        name = self.name(namespace, table)
        self.spark.catalog.refreshTable(name)
        return self.spark.table(name)

    def append(self, df: DataFrame, namespace: str, table: str) -> None:
        """Append rows, matching the table's columns by name."""
        name = self._target(namespace, table)
        df.select(*self._shaped(df, name)).write.insertInto(name)

    def _target(self, namespace: str, table: str) -> str:
        """Qualified name of a table to write, creating a declared table if absent."""
        if self.exists(namespace, table):
            return self.name(namespace, table)
        return self.ensure(namespace, table)

    def _shaped(self, df: DataFrame, name: str):
        """The table's columns from ``df`` by name, cast to the table's types (absent ones null)."""
        target = self.spark.table(name)
        return [
            (F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]

    def replace(self, df: DataFrame, namespace: str, table: str) -> DataFrame:
        """Overwrite a table with ``df``, which may be computed from the table itself.

        ``df`` is checkpointed first, so the overwrite never reads the files it deletes.
        Returns the checkpointed rows.
        """
        name = self._target(namespace, table)
        fixed = materialize(df.select(*self._shaped(df, name)))
        fixed.write.insertInto(name, overwrite=True)
        return fixed


def bulk_load(df: DataFrame, table_name: str, mode: str = "append") -> int:
    """Write a batch to a catalog table in 'append', 'replace' or 'fail' mode.

    Returns the number of rows written, counted during the write.  An empty
    batch returns 0 and leaves the target untouched in every mode.
    """
    if mode not in BULK_MODES:
        raise ValueError(f"unknown load mode: {mode}")
    if df.isEmpty():
        return 0
    obs = Observation("bulk_load")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(BULK_MODES[mode]).format("parquet").saveAsTable(table_name)
    return int(obs.get["rows"])


def latest_per_key_rows(df: DataFrame, keys, order_cols) -> DataFrame:
    """One row per key: the greatest ``order_cols`` (a partial ``max_by`` aggregate)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.struct(*order_cols)).alias("_r"))
        .select(*keys, "_r.*")
        .select(*df.columns)
    )


def assign_ids(rows: DataFrame, order_cols, start_after, id_col: str = "id") -> DataFrame:
    """Give each distinct ``order_cols`` combination an id from ``start_after + 1``.

    Ids are ``start_after + rank`` in ascending order of ``order_cols``, so a
    rerun on the same input gives every row the same id whatever the
    partitioning.  The work is distributed: the distinct combinations are range partitioned and checkpointed (range
    bounds come from sampling, so they are fixed once), each partition's
    size is counted (one number per partition, so the offsets table is
    bounded by the partition count and safe to broadcast), and rows are
    numbered within their partition.
    """
    order_cols = list(order_cols)
    distinct = rows.select(*order_cols).distinct()
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = materialize(distinct.repartitionByRange(*order_cols).withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    local = Window.partitionBy("_part").orderBy(*ordering)
    return ranged.join(F.broadcast(offsets), "_part").select(
        *order_cols,
        (F.lit(start_after).cast("long") + F.col("_offset") + F.row_number().over(local)).cast("long").alias(id_col),
    )


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id of a table (0 when empty); a one-number aggregate."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys,
    update_columns=None,
    id_col: str | None = "id",
    loaded_col: str | None = "_loaded_at",
    run_time=None,
    order_by=None,
    unique: bool = False,
) -> DataFrame:
    """Upsert ``batch`` into ``target``: insert new keys, update matched rows.

    With ``order_by`` (column names) a key repeated in the batch keeps its
    last row by that order; without it a repeated key is an error, unless
    the caller declares the batch ``unique``.  Matched rows take the batch's
    ``update_columns`` (default: the non-key batch columns the target has), incoming nulls
    included, and keep every other target column (such as the id).  Batch
    rows whose key is new are inserted with fresh ids above the target's
    largest.  A null key never matches.  Rows whose values change get
    ``loaded_col`` set to ``run_time``; unchanged rows are returned as they
    were, so a rerun changes nothing.  A full outer join with presence
    markers, not ``coalesce``, so incoming nulls overwrite.
    """
    keys = list(keys)
    if order_by:
        batch = latest_per_key_rows(batch, keys, list(order_by))
    elif not unique:
        repeated = batch.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
        repeated = repeated.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").limit(5).collect()
        if repeated:
            shown = ", ".join(str(tuple(r[k] for k in keys)) for r in repeated)
            raise ValueError(f"batch repeats keys {shown}; pass order_by to keep the last row")
    update_columns = list(update_columns or [c for c in batch.columns if c not in keys and c in target.columns])
    def matches(left: str, right: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}") == F.col(f"{right}.{k}") for k in keys])

    source = batch.select(*keys, *update_columns)
    if id_col is not None:
        # Only rows with a new key need an id; a null key is always new.
        new = source.alias("s").join(target.select(*keys).alias("t"), matches("s", "t"), "left_anti")
        order = source.columns
        ids = assign_ids(new, order, max_id(target, id_col), id_col)
        ids = ids.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.col(id_col).alias("_new_id"))
        same = reduce(lambda a, b: a & b, [source[c].eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(order)])
        source = source.join(ids, same, "left").select(*order, "_new_id")
    joined = (
        target.withColumn("_in_t", F.lit(True)).alias("t")
        .join(source.withColumn("_in_s", F.lit(True)).alias("s"), matches("t", "s"), "full_outer")
    )
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    changed = in_s & (~in_t | reduce(lambda a, b: a | b, [~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in update_columns]))
    out = []
    for f in target.schema.fields:
        c = f.name
        if c == id_col:
            v = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col("_new_id"))
        elif c in keys:
            v = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        elif c in update_columns:
            v = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        elif c == loaded_col and run_time is not None:
            v = F.when(changed, F.lit(run_time)).otherwise(F.col(f"t.{c}"))
        else:
            v = F.col(f"t.{c}")
        out.append(v.cast(f.dataType).alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys, id_col: str | None = "id") -> DataFrame:
    """The batch rows whose key is not yet in the target, with new ids above the target's largest.

    The batch must hold one row per key.  Existing rows are never changed;
    appending the result and running again yields nothing.
    """
    keys = list(keys)
    new = batch.join(target.select(*keys), keys, "left_anti")
    if id_col is None:
        return new
    new = new.drop(id_col) if id_col in new.columns else new
    ids = assign_ids(new, keys, max_id(target, id_col), id_col)
    return new.join(ids, keys, "inner").select(id_col, *[c for c in new.columns])


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table, in one result (0 for an empty table)."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def materialize_rows(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so later actions see exactly the same rows (and ids)."""
    return materialize(df)


# Reference SQL (DuckDB) over the staged tables registered as views.  New
# keys get ids above the target's largest in key order, as the merge
# assigns them.

UPSERT_LATEST_LISTING_SQL = """
WITH batch AS (
  SELECT coin_id, symbol, name, _extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY id DESC) AS rn
    FROM coin_listings WHERE _extracted_at = (SELECT max(_extracted_at) FROM coin_listings)) WHERE rn = 1
),
inserted AS (
  SELECT (SELECT coalesce(max(id), 0) FROM coin_registry) + row_number() OVER (ORDER BY b.coin_id) AS id,
         b.coin_id, b.symbol, b.name, CAST(NULL AS VARCHAR) AS image_url, b._extracted_at
  FROM batch b WHERE NOT EXISTS (SELECT 1 FROM coin_registry r WHERE r.coin_id = b.coin_id)
)
SELECT r.id, r.coin_id,
       CASE WHEN b.coin_id IS NULL THEN r.symbol ELSE b.symbol END AS symbol,
       CASE WHEN b.coin_id IS NULL THEN r.name ELSE b.name END AS name,
       r.image_url,
       CASE WHEN b.coin_id IS NULL THEN r._extracted_at ELSE b._extracted_at END AS _extracted_at
FROM coin_registry r LEFT JOIN batch b ON r.coin_id = b.coin_id
UNION ALL SELECT * FROM inserted
"""

INSERT_IF_ABSENT_SQL = """
WITH src AS (
  SELECT coin_id, symbol, name, _extracted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY _extracted_at DESC, id DESC) AS rn
    FROM coin_listings) WHERE rn = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM coin_registry) + row_number() OVER (ORDER BY s.coin_id) AS id,
       s.coin_id, s.symbol, s.name, s._extracted_at
FROM src s WHERE NOT EXISTS (SELECT 1 FROM coin_registry r WHERE r.coin_id = s.coin_id)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'market_snapshots' AS table_name, count(*) AS row_count FROM market_snapshots
UNION ALL SELECT 'coin_listings', count(*) FROM coin_listings
UNION ALL SELECT 'coin_registry', count(*) FROM coin_registry
UNION ALL SELECT 'global_snapshots', count(*) FROM global_snapshots
UNION ALL SELECT 'trending_snapshots', count(*) FROM trending_snapshots
UNION ALL SELECT 'book_works', count(*) FROM book_works
UNION ALL SELECT 'job_runs', count(*) FROM job_runs
UNION ALL SELECT 'api_responses', count(*) FROM api_responses
"""

BULK_LOAD_SQL = "SELECT count(*) AS rows_written FROM market_snapshots"

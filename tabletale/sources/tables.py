"""Reading the rows of a schema's relations.

Tables are read from Parquet files named after the table, with the column
list and types the catalog declares (not an inferred schema): a declared
column missing from the file is an error, and columns the catalog does not
know are never read. Views have no stored rows; their catalog SQL is
evaluated by Spark SQL over the schema's tables.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabletale.plans.profiles import TablePlan

# Catalog type names with one fixed Spark type. Types not listed here (json,
# jsonb, ARRAY, USER-DEFINED, numeric, ...) take the type stored in the file.
FIXED_TYPES: dict[str, T.DataType] = {
    "bigint": T.LongType(),
    "int8": T.LongType(),
    "integer": T.IntegerType(),
    "int": T.IntegerType(),
    "int4": T.IntegerType(),
    "smallint": T.ShortType(),
    "int2": T.ShortType(),
    "text": T.StringType(),
    "character varying": T.StringType(),
    "varchar": T.StringType(),
    "character": T.StringType(),
    "char": T.StringType(),
    "uuid": T.StringType(),
    "double precision": T.DoubleType(),
    "float8": T.DoubleType(),
    "real": T.FloatType(),
    "float4": T.FloatType(),
    "boolean": T.BooleanType(),
    "bool": T.BooleanType(),
    "timestamp with time zone": T.TimestampType(),
    "timestamptz": T.TimestampType(),
    "date": T.DateType(),
    "bytea": T.BinaryType(),
}

# Timestamps without zone may be stored either way; both read as instants.
_TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


class SchemaMismatch(ValueError):
    """A declared column is missing from the file or has another type."""


def compatible(declared: str, file_type: T.DataType | None) -> bool:
    """Whether a file column can serve a declared catalog type."""
    if file_type is None:
        return False
    d = declared.lower()
    if d in ("timestamp without time zone", "timestamp"):
        return isinstance(file_type, _TIME_TYPES)
    fixed = FIXED_TYPES.get(d)
    if fixed is not None:
        return file_type == fixed
    if d in ("json", "jsonb"):
        return isinstance(file_type, (T.StringType, T.StructType, T.MapType, T.ArrayType))
    if d == "array":
        return isinstance(file_type, T.ArrayType)
    return True


class TableSource:
    """A folder of Parquet files, one per table: ``{folder}/{prefix}{table}.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str = ""):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.prefix = prefix
        self._tag = hashlib.sha1(self.folder.encode()).hexdigest()[:10]

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.prefix}{table}.parquet"

    def file_schema(self, table: str) -> T.StructType:
        return self.spark.read.parquet(self.path(table)).schema

    def declared_schema(self, plan: TablePlan) -> T.StructType:
        """The catalog's columns in ordinal order, typed, checked against the file."""
        found = {f.name: f.dataType for f in self.file_schema(plan.table).fields}
        fields = []
        for col in plan.columns:
            if col.name not in found:
                raise SchemaMismatch(f"{plan.qualified_name}: declared column {col.name!r} is missing from the file")
            file_type = found[col.name]
            if not compatible(col.data_type, file_type):
                raise SchemaMismatch(
                    f"{plan.qualified_name}.{col.name}: declared {col.data_type!r}, file holds {file_type.simpleString()}"
                )
            fields.append(T.StructField(col.name, file_type, True))
        return T.StructType(fields)

    def scan(self, plan: TablePlan) -> DataFrame:
        """All stored rows of a table with exactly the declared columns."""
        schema = self.declared_schema(plan)
        return self.spark.read.schema(schema).parquet(self.path(plan.table))

    def stream(self, plan: TablePlan | None = None, table: str | None = None) -> DataFrame:
        """A table as a stream source (declared columns for planned tables).

        The table is a file or a folder of part files; files that are added
        to the folder later are picked up too. A batch takes all files that
        wait, so catching up costs one batch, however many files there are.
        """
        name = plan.table if plan is not None else table
        schema = self.declared_schema(plan) if plan is not None else self.file_schema(name)
        # The pattern matches the table's own name only; a plain path would have to be a folder.
        return self.spark.readStream.schema(schema).parquet(f"{self.folder}/{self.prefix}{name}.parque[t]")

    def view_name(self, schema: str, table: str) -> str:
        return f"_tt_{self._tag}_{schema}__{table}"

    def register(self, plans: Iterable[TablePlan]) -> None:
        """Expose the schema's tables to Spark SQL for view evaluation."""
        for p in plans:
            if p.kind != "view":
                self.scan(p).createOrReplaceTempView(self.view_name(p.schema, p.table))

    def view(self, plan: TablePlan, plans: Iterable[TablePlan]) -> DataFrame:
        """Evaluate a view's catalog SQL with Spark SQL.

        Schema-qualified table names in the SQL are pointed at temporary views
        over this source's files; the SQL itself is run unchanged by Spark.
        """
        plans = list(plans)
        self.register(plans)
        sql = (plan.view_definition or "").strip().rstrip(";")
        tables = {p.table for p in plans if p.kind != "view"}

        def rename(m: re.Match) -> str:
            return self.view_name(plan.schema, m.group(1)) if m.group(1) in tables else m.group(0)

        sql = re.sub(rf"\b{re.escape(plan.schema)}\.([A-Za-z_][A-Za-z0-9_]*)\b", rename, sql)
        df = self.spark.sql(sql)
        names = plan.column_names
        missing = [c for c in names if c not in df.columns]
        if missing:
            raise SchemaMismatch(f"{plan.qualified_name}: view result lacks declared columns {missing}")
        return df.select(*names)

    def frame(self, plan: TablePlan, plans: Iterable[TablePlan]) -> DataFrame:
        """Rows of any relation: a table scan or an evaluated view."""
        if plan.kind == "view":
            return self.view(plan, plans)
        return self.scan(plan)


def row_counts(source: TableSource, plans: list[TablePlan], every_plan: list[TablePlan] | None = None) -> DataFrame:
    """Exact row count of every relation, repeated rows included.

    A table count needs no column (Parquet row-group metadata answers it);
    a view is counted over its evaluated rows, for which ``every_plan`` holds
    the tables that it may read.
    """
    frames = [
        source.frame(p, every_plan or plans).select(F.lit(p.qualified_name).alias("qualified_name")).groupBy("qualified_name").count()
        for p in plans
    ]
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    names = source.spark.createDataFrame([(p.qualified_name,) for p in plans], "qualified_name string")
    return names.join(counts, "qualified_name", "left").select(
        "qualified_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("row_count")
    )


# Reference SQL (DuckDB) for the shop view, tables registered under their names.
PURCHASE_SUMMARY_SQL = """
    SELECT p.purchase_id, a.full_name AS buyer, p.status, count(l.product_id) AS line_count,
           COALESCE(sum(l.quantity::bigint * l.unit_cents), 0::bigint) AS total_cents
    FROM purchases p
    JOIN accounts a ON a.account_id = p.account_id
    LEFT JOIN purchase_lines l ON l.purchase_id = p.purchase_id
    GROUP BY p.purchase_id, a.full_name, p.status
"""

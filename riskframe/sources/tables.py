"""Table scans and sinks.

Tables live as ``<root>/<name>.parquet`` (or a CSV beside it). Every DOUBLE
column is read with NaN turned into NULL, because NaN sorts above every number
and would pass range filters such as ``age >= 18``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def nan_to_null(c: Column) -> Column:
    """NULL where the value is NaN."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nulls_for_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every DOUBLE column."""
    return df.select([
        nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet or headed CSV by extension; unreadable Parquet falls back to a sibling CSV."""
    lower = path.lower()
    if lower.endswith(".csv"):
        reader = spark.read.option("header", True)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    if lower.endswith(".parquet"):
        try:
            df = spark.read.parquet(path)
            df.schema  # resolves the footer now, so a bad file fails here
            return df
        except Exception:
            sibling = path[: -len(".parquet")] + ".csv"
            if path_exists(spark, sibling):
                return load_table(spark, sibling, schema)
            raise
    raise ValueError(f"unsupported table format: {path}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, with NaN read as NULL."""
    return nulls_for_nan(load_table(spark, table_path(root, name)))


def text_to_numbers(df: DataFrame) -> DataFrame:
    """Read text columns as DOUBLE; text that is no number becomes NULL."""
    return df.select([F.col(f.name).try_cast("double").alias(f.name)
                      if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def read_modules(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Survey modules by name; a missing module is an error naming every missing one."""
    names = list(names)
    missing = [n for n in names if not path_exists(spark, table_path(root, n))]
    if missing:
        raise FileNotFoundError(f"missing survey modules under {root}: {', '.join(missing)}")
    return {n: text_to_numbers(read_table(spark, root, n)) for n in names}


def write_table(df: DataFrame, out_dir: str, name: str, mode: str = "errorifexists",
                csv: bool = True) -> str:
    """Write a table as Parquet and, optionally, the same rows as headed CSV."""
    base = f"{out_dir.rstrip('/')}/{name}"
    df.write.mode(mode).parquet(base + ".parquet")
    if csv:
        stored = df.sparkSession.read.parquet(base + ".parquet")  # the plan itself runs once
        flat = stored.select([
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name)
            for f in stored.schema.fields
        ])
        flat.write.mode(mode).option("header", True).csv(base + ".csv")
    return base + ".parquet"

"""Path-based Parquet tables grouped in layer namespaces.

A warehouse root holds one folder per namespace and one Parquet folder per
table. Namespaces follow the layer naming rule: under the ``prod`` target a
layer ``staging``, ``intermediate`` or ``marts`` lives in ``{base}_{layer}``;
any other target, or no layer, uses ``{base}`` itself. Writers and the
dashboard reader share that rule, so the dashboard always finds the marts the
build wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from autoledger.sources.files import path_exists

#: Half of a stored row are hashed keys, which this codec stores in half the space that Spark's default takes.
STORED: dict[str, str] = {"compression": "zstd"}
LAYERS: tuple[str, ...] = ("staging", "intermediate", "marts")


def layer_namespace(base: str, layer: str | None, target: str = "prod") -> str:
    """Namespace of a layer: ``{base}_{layer}`` for the prod target and a set layer, else ``base``."""
    if target == "prod" and layer is not None and layer.strip():
        return f"{base}_{layer.strip()}"
    return base


def publish_layer_names(base: str = "PUBLIC", target: str = "prod") -> dict[str, str]:
    """Namespace of each layer for a base name and target."""
    return {layer: layer_namespace(base, layer, target) for layer in LAYERS}


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table folder or file, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def counted_write(df: DataFrame, write) -> int:
    """Run ``write(observed_df)`` and return the number of rows it wrote, counted in the same pass."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get["rows"])


def replace_path(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Create or fully replace the table at ``path``; returns rows written."""

    def write(d: DataFrame) -> None:
        w = d.write.mode("overwrite").options(**STORED)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    return counted_write(df, write)


def append_path(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append to the table at ``path``, creating it when absent; returns rows written."""

    def write(d: DataFrame) -> None:
        w = d.write.mode("append").options(**STORED)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)

    return counted_write(df, write)


@dataclass
class Warehouse:
    """A root folder of namespaced tables, for one base name and target."""

    spark: SparkSession
    root: str
    base: str = "PUBLIC"
    target: str = "prod"

    def namespace(self, layer: str | None) -> str:
        return layer_namespace(self.base, layer, self.target)

    def path(self, layer: str | None, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace(layer)}/{table}"

    def exists(self, layer: str | None, table: str) -> bool:
        return path_exists(self.spark, f"{self.path(layer, table)}/_SUCCESS")

    def read(self, layer: str | None, table: str, schema: StructType | None = None) -> DataFrame:
        return read_table(self.spark, self.path(layer, table), schema)

    def replace(self, df: DataFrame, layer: str | None, table: str, partition_by: list[str] | None = None) -> int:
        return replace_path(df, self.path(layer, table), partition_by)

    def append(self, df: DataFrame, layer: str | None, table: str, partition_by: list[str] | None = None) -> int:
        return append_path(df, self.path(layer, table), partition_by)

    def publish_view(self, df: DataFrame, layer: str | None, name: str) -> str:
        """Expose a lazy relation by name without storing it; returns the view name."""
        view = f"{self.namespace(layer)}__{name}"
        df.createOrReplaceTempView(view)
        return view


def read_serving(warehouse: Warehouse, table: str) -> DataFrame:
    """Read the wide reporting table from the marts namespace as the dashboard does.

    Column names are lower-cased and ``sale_date``, when present, is read as a date.
    """
    df = warehouse.read("marts", table)
    df = df.toDF(*[c.lower() for c in df.columns])
    if "sale_date" in df.columns:
        df = df.withColumn("sale_date", F.col("sale_date").cast(DateType()))
    return df

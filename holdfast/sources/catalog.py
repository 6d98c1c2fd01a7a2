"""Publish the warehouse layers to the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from holdfast.errors import ConfigurationError
from holdfast.sources import files
from holdfast.sources.workspace import Workspace


class Warehouse:
    """Catalog tables and views, organised in one ``<prefix>_<layer>`` schema per layer.

    All tables are external, so replacing a catalog entry never modifies the underlying files.
    """

    def __init__(self, workspace: Workspace, prefix: str) -> None:
        if not (prefix.isascii() and prefix.isidentifier()):
            raise ConfigurationError(f"{prefix!r} is not usable as a schema prefix")
        self._workspace = workspace
        self.spark = workspace.spark
        self._prefix = prefix

    def register(self, layer: str, name: str, path: str, schema: StructType) -> str:
        """Register existing Parquet files as an external table and return its qualified name."""
        table_name = self._qualified(layer, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        location = files.to_absolute_uri(self.spark, path)
        self.spark.catalog.createTable(
            table_name, path=location, source="parquet", schema=schema
        )
        return table_name

    def publish_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a view and return its qualified name."""
        view_name = self._qualified(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return view_name

    def publish_table(self, layer: str, name: str, df: DataFrame) -> str:
        """Write ``df`` to the workspace, register it as a table and return its qualified name."""
        output_name = f"{layer}/{name}"
        stored_df = self._workspace.write(output_name, df)
        return self.register(
            layer, name, self._workspace.path(output_name), stored_df.schema
        )

    def _qualified(self, layer: str, name: str) -> str:
        schema_name = f"{self._prefix}_{layer}"
        layer_uri = files.to_absolute_uri(self.spark, self._workspace.folder(layer))
        escaped_uri = layer_uri.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION '{escaped_uri}'"
        )
        return f"{schema_name}.{name}"

"""Reading input tables with their declared schemas.

``read_table`` reads Parquet with the declared schema, so no inference job
runs and Catalyst can prune columns and push filters into the scan.
``check_schema`` compares a file's own schema with the declared one and
raises before anything downstream runs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runoff.plans.storage import exists
from runoff.sources.schemas import schema_of


class SchemaMismatch(ValueError):
    """A file's columns are missing or typed differently from the declaration."""


def table_path(base_dir: str, name: str, spark: SparkSession) -> str:
    """Location of table ``name`` under ``base_dir``, in any store: ``name.parquet`` or a ``name`` folder."""
    single, folder = (posixpath.join(base_dir, x) for x in (f"{name}.parquet", name))
    return folder if not exists(spark, single) and exists(spark, folder) else single


def check_schema(found: StructType, declared: StructType, name: str = "table") -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with its declared type."""
    by_name = {f.name.lower(): f for f in found.fields}
    problems = []
    for field in declared.fields:
        other = by_name.get(field.name.lower())
        if other is None:
            problems.append(f"missing column {field.name}")
        elif other.dataType != field.dataType:
            problems.append(
                f"column {field.name} is {other.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Read input table ``name`` from ``base_dir`` with its declared schema.

    With ``validate`` the file's own schema is checked first, which reads
    only Parquet footers.
    """
    path = table_path(base_dir, name, spark)
    declared = schema_of(name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)

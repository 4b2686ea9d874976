"""CSV files: one read per header layout, and CSV folder output.

Reading several CSV files with different headers in one ``spark.read.csv``
call matches columns by position and silently swaps values, so each layout
is read on its own and merged by name afterwards
(``tracelens.operators.schema.merge_by_name``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType


def read_csv_layout(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
                    null_value: str = "", nan_value: str = "NaN") -> DataFrame:
    """Read CSV files that share one header layout. Without ``schema`` the types are
    inferred; an unnamed first column becomes ``_c0``. ``NA`` cells are not
    nulls unless ``null_value='NA'``."""
    reader = spark.read.option("header", True).option("nullValue", null_value).option("nanValue", nan_value)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def untype_empty_columns(df: DataFrame) -> DataFrame:
    """Give text columns without any value no type at all, so that a merge takes
    their type from the other tables. One pass over ``df``."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not texts:
        return df
    counts = df.agg(*[F.count(F.col(f"`{name}`")).alias(f"n{i}") for i, name in enumerate(texts)]).first()
    empty = {name for name, n in zip(texts, counts) if n == 0}
    return df.select(*[F.lit(None).alias(c) if c in empty else F.col(f"`{c}`") for c in df.columns])


def _flat(df: DataFrame) -> DataFrame:
    """Render nested columns as JSON text, which CSV can hold."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_csv_folder(df: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write a CSV folder with a header line, failing if ``folder`` exists.

    Parts are written in parallel; ``single_file=True`` funnels all rows
    through one task and is meant for small outputs only.
    """
    out = _flat(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(folder)

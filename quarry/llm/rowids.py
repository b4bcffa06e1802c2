"""Row ids on their way through pandas.

pandas turns whole numbers that stand beside NULLs into floats, which cannot hold all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def map_in_pandas(rows: DataFrame, function, schema: str, id_column: str, returned_as: str = "doc_id") -> DataFrame:
    """``rows.mapInPandas`` for functions that pass on the ids in ``id_column`` as column ``returned_as``, to which
    ``schema`` adds the other columns. Whole numbers travel as text and come back unchanged."""
    kind = rows.schema[id_column].dataType
    if not isinstance(kind, IntegralType):
        return rows.mapInPandas(function, f"{returned_as} {kind.simpleString()}, {schema}")
    found = rows.withColumn(id_column, F.col(id_column).cast("string")).mapInPandas(function, f"{returned_as} string, {schema}")
    return found.withColumn(returned_as, F.col(returned_as).cast(kind))

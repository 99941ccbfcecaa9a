"""Column functions that read whole texts in Arrow batches inside the tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = {
    "bigint": (pa.int64(), T.LongType()),
    "double": (pa.float64(), T.DoubleType()),
    "boolean": (pa.bool_(), T.BooleanType()),
    "string": (pa.string(), T.StringType()),
    "array<bigint>": (pa.list_(pa.int64()), T.ArrayType(T.LongType())),
    "array<int>": (pa.list_(pa.int32()), T.ArrayType(T.IntegerType())),
}


def text_function(make: Callable[[], Callable[[str], tuple]], fields: dict[str, str]) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``fields`` (name to type, one of ``KINDS``).

    ``make`` runs once in each task and returns the function that maps one text
    to its tuple, so that tables and models are prepared once. A null text is
    read as an empty one.
    """
    kinds = [pa.field(name, KINDS[kind][0]) for name, kind in fields.items()]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = make()
        for texts in batches:
            rows = [one(text or "") for text in texts.to_pylist()]
            columns = zip(*rows) if rows else [[] for _ in kinds]
            yield pa.StructArray.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], fields=kinds)

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, T.StructType([T.StructField(name, KINDS[kind][1]) for name, kind in fields.items()]))

"""Running numpy code over Arrow batches of a DataFrame without losing columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

Batch = pa.RecordBatch


def tidy(run: Callable[[Iterator[Batch]], Iterator[Batch]]) -> Callable[[Iterator[Batch]], Iterator[Batch]]:
    """``run`` for ``mapInArrow``, giving freed memory back to the system at the end.

    A Python worker lives on between tasks, and what it keeps is missing elsewhere.
    """

    def tidied(batches: Iterator[Batch]) -> Iterator[Batch]:
        yield from run(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return tidied


def with_results(df: DataFrame, inputs: list[str], results: StructType, compute: Callable[[], Callable[..., list[pa.Array]]]) -> DataFrame:
    """Columns ``row`` (every column of ``df``, as a struct) and ``results``.

    ``compute`` is called once in each task and gives a function from the
    input columns of a batch to one array for each result.  Keeping the row
    in a struct means no column of ``df`` can clash with a result.
    """
    packed = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), *[df[c].alias(f"_{i}") for i, c in enumerate(inputs)])
    schema = StructType([packed.schema["row"], *results.fields])
    names = schema.fieldNames()

    def run(batches: Iterator[Batch]) -> Iterator[Batch]:
        work = compute()
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *work(*batch.columns[1:])], names)

    return packed.mapInArrow(tidy(run), schema)


def restored(df: DataFrame) -> DataFrame:
    """The columns that ``with_results`` packed, as they were."""
    return df.select("row.*")


def fields(text: str) -> StructType:
    """A schema from ``name type, name type``."""
    return StructType.fromDDL(text) if hasattr(StructType, "fromDDL") else _parsed(text)


def _parsed(text: str) -> StructType:
    from pyspark.sql.types import _parse_datatype_string

    parsed = _parse_datatype_string(text)
    return StructType([StructField(f.name, f.dataType) for f in parsed.fields])


def joined(parts: Iterable[list], types: list[pa.DataType]) -> list[pa.Array]:
    """One array for each column from lists of values gathered piecewise."""
    columns = list(zip(*parts)) or [[] for _ in types]
    return [pa.array([v for part in column for v in part], kind) for column, kind in zip(columns, types)]

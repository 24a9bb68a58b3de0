"""Running a function over whole texts inside Spark tasks, a bounded amount of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Characters handled at once; a single longer text is still handled whole.
PIECE_CHARS = 1_000_000


def pieces(texts: pa.Array, limit: int = PIECE_CHARS) -> Iterator[list[str | None]]:
    """The texts, or encoded texts, in order, in lists that hold about ``limit`` characters or bytes each."""
    part: list[str | None] = []
    held = 0
    for value in texts:
        text = value.as_py()
        part.append(text)
        held += len(text or "") + 64
        if held >= limit:
            yield part
            part, held = [], 0
    if part:
        yield part


def text_function(function: Callable[[list[str | None]], Sequence[tuple]],
                  returns: StructType) -> Callable[[Column], Column]:
    """A column function returning one struct per text.

    ``function`` gets a list of texts (nulls included) and returns one tuple per text, in order,
    with the fields of ``returns``. The other columns of the row stay in the JVM.
    """
    kind = to_arrow_type(returns)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [row for part in pieces(batch) for row in function(part)]
            columns = zip(*rows) if rows else [()] * len(kind)
            yield pa.StructArray.from_arrays(
                [pa.array(list(values), kind.field(i).type) for i, values in enumerate(columns)],
                fields=[kind.field(i) for i in range(len(kind))])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns)

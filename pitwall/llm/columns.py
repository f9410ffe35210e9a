"""Moving text columns between Spark and byte-wise Python code.

Texts are handled as UTF-8 bytes: ASCII case and ASCII white space can then be
treated exactly, whatever other characters a text holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: The ASCII white space characters, which separate words.
WHITE_SPACE = b" \t\n\v\f\r"


def as_bytes(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.binary()).to_pylist()


def text_function(prepare: Callable[[], Callable[[bytes | None], object]], returns: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies a function of one text's bytes to every row.

    ``prepare`` runs once per task and returns that function, so tables and
    models are loaded once and not per batch.
    """

    def one_by_one() -> Callable[[list[bytes | None]], Iterable[object]]:
        apply = prepare()
        return lambda texts: map(apply, texts)

    return texts_function(one_by_one, returns)


def texts_function(prepare: Callable[[], Callable[[list[bytes | None]], Iterable[object]]], returns: pa.DataType) -> Callable[[Column], Column]:
    """Like ``text_function``, with a function of many texts at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = prepare()
        for texts in batches:
            yield pa.array(apply(as_bytes(texts)), type=returns)

    # The hints are set as objects: Spark reads them to choose the iterator form.
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, from_arrow_type(returns))

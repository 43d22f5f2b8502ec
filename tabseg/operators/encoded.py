"""Feature vectors in short form.

A one-hot block holds a single 1 at most, so its place says it all.  An encoded
column is a struct of ``levels``, one whole number for every block, and
``numbers``, the numeric features.  A level equal to the width of its block
stands for a block of zeros.  The widths are kept as metadata of the column, in
stored tables too.  So the size of a row does not grow with the vocabularies.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabseg.functions.missing import qcol

WIDTHS, NUMBERS = "block_widths", "numbers"


def with_encoded(df: DataFrame, name: str, blocks: list[tuple[int, Column]], numbers: list[Column]) -> DataFrame:
    """Add the encoded column ``name`` from the width and level of every block, and the numbers."""
    blocks = [(width, level) for width, level in blocks if width]
    levels = F.array(*[level.cast("int") for _, level in blocks]).cast("array<int>")
    values = F.array(*numbers).cast("array<double>")
    out = df.withColumn(name, F.struct(levels.alias("levels"), values.alias("numbers")))
    return out.withMetadata(name, {WIDTHS: [width for width, _ in blocks], NUMBERS: len(numbers)})


def block_widths(df: DataFrame, name: str) -> list[int] | None:
    """Widths of the one-hot blocks; None for a plain ``array<double>``."""
    return df.schema[name].metadata.get(WIDTHS)


def levels_and_numbers(df: DataFrame, name: str) -> tuple[Column, Column]:
    """Both parts of a feature column; a plain ``array<double>`` is all numbers."""
    if block_widths(df, name) is None:
        return F.array().cast("array<int>"), qcol(name)
    return qcol(name)["levels"], qcol(name)["numbers"]


def one_hot(width: int, level: Column) -> Column:
    """``width`` zeros with a one at ``level``, if it lies among them."""

    def filled(at: Column) -> Column:
        zeros = lambda n: F.array_repeat(F.lit(0.0), n)
        one = F.concat(zeros(at), F.array(F.lit(1.0)), zeros(F.lit(width - 1) - at))
        return F.when(at < width, one).otherwise(zeros(F.lit(width)))

    # Inside the lambda the level is looked up once, not once for every slot.
    return F.get(F.transform(F.array(level), filled), F.lit(0))


def written_out(df: DataFrame, name: str) -> Column:
    """The whole vector of an encoded column as ``array<double>``."""
    levels, numbers = levels_and_numbers(df, name)
    blocks = [one_hot(width, F.get(levels, F.lit(i))) for i, width in enumerate(block_widths(df, name) or [])]
    return F.concat(*blocks, numbers) if blocks else numbers


def with_ml_vector(df: DataFrame, name: str, out: str) -> DataFrame:
    """Add an MLlib vector of a feature column; encoded ones become sparse where that is shorter."""
    widths = block_widths(df, name)
    if widths is None:
        return df.withColumn(out, array_to_vector(qcol(name)))
    levels, numbers = levels_and_numbers(df, name)
    places, blocks, parts = [f"{out}_level_{i}" for i in range(len(widths))], [f"{out}_block_{i}" for i in range(len(widths))], []
    found = df
    if widths:
        found = found.withColumns({c: F.get(levels, F.lit(i)).cast("double") for i, c in enumerate(places)})
        for c, width in zip(places, widths):
            found = found.withMetadata(c, {"ml_attr": {"type": "nominal", "num_vals": width + 1}})
        found = OneHotEncoder(inputCols=places, outputCols=blocks).fit(found).transform(found)  # sizes are known: reads no row
        parts += blocks
    if df.schema[name].metadata[NUMBERS]:
        parts.append(f"{out}_numbers")
        found = found.withColumn(parts[-1], array_to_vector(numbers))
        found = found.withMetadata(parts[-1], {"ml_attr": {"num_attrs": df.schema[name].metadata[NUMBERS]}})
    found = VectorAssembler(inputCols=parts, outputCol=out).transform(found)
    return found.drop(*places, *parts).withMetadata(out, {})

"""Column expressions and row packing helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.sql import quote_identifier

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quote_identifier(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, mapping nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Inlined in a lambda, it would run once per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array with an associative ``combine`` function.

    Each pass doubles the range that an element covers, avoiding the quadratic cost of repeatedly appending to an array.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    return let(
        values,
        lambda xs: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(xs) + 1).cast("int")), xs, scan_step
        ),
    )


def pack(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct so that their names cannot collide with ``working_cols``."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def pack_except(df: DataFrame, excluded_col: str) -> Column:
    """Build the ``row`` struct of :func:`pack` without ``excluded_col``, to avoid duplicating a text column."""
    return F.struct(*map(quoted_col, df.drop(quoted_col(excluded_col)).columns)).alias(
        "row"
    )


def unpack(packed_df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo :func:`pack`, keeping the working columns listed in ``added_cols``."""
    replaced_names = {name.lower() for name in added_cols}
    field_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *added_cols
    )


def document_key(id_col: str, *content: Column) -> Column:
    """Build a key that distinguishes documents even if IDs are null or duplicated. Keys sort by ID, nulls last."""
    doc_id = quoted_col(id_col)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(*content).alias("digest"),
    )

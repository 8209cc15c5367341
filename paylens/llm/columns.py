"""Column helpers shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lpad,
    transform,
    unhex,
    xxhash64,
)

from paylens.operators.lookup import join_lookup


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if array functions in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing columns of the same name and keeping all others."""
    struct_col = unique_column_name(df, "fields")
    # Wrap the struct in a generator so a later filter on one field cannot make the optimizer evaluate it twice.
    df = df.withColumn(struct_col, explode(array(struct)))
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def row_key(*columns: Column | str) -> Column:
    """Hash ``columns`` into a 16-byte join key that is never null."""
    return unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in range(2))
        )
    )


def row_salt(df: DataFrame) -> Column:
    """Hash a row's integer and string columns into a salt that spreads duplicate texts across tasks."""
    return F.hash(
        *(
            df[idx]
            for idx, (_, dtype) in enumerate(df.dtypes)
            if dtype in ("int", "bigint", "string")
        )
    )


def join_by_text(docs_df: DataFrame, text_col: str, lookup_df: DataFrame) -> DataFrame:
    """Left join ``docs_df`` to a materialised lookup table whose ``text_key`` is the ``row_key`` of the text.

    The join is salted so that heavily duplicated texts do not cause skew.
    """
    key_col = unique_column_name(docs_df, "text_key")
    salt_col = unique_column_name(docs_df, "draw")
    keyed_df = docs_df.withColumns(
        {key_col: row_key(text_col), salt_col: row_salt(docs_df)}
    )
    return join_lookup(
        keyed_df, lookup_df.withColumnRenamed("text_key", key_col), [key_col], salt_col
    ).drop(key_col, salt_col)

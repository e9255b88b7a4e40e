"""Reading and writing CSV, Parquet, ORC, JSON Lines and text files.

Thin conventions over ``DataFrameReader`` / ``DataFrameWriter``:

* CSV follows RFC 4180 quoting (a doubled quote inside a quoted field is one
  quote), is read without trimming, an empty unquoted field becomes NULL, and a
  declared schema binds fields by position (``PERMISSIVE``: a field that does
  not convert becomes NULL while the rest of the row keeps its values).
* Writers default to the ``errorifexists`` save mode; CSV is written without
  trimming padding, so text survives a round trip.
* Prefer a declared schema over ``inferSchema``: inference costs an extra
  pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.functions.numbers import DECIMAL_NUMBER, WHOLE_NUMBER

FORMATS = ("csv", "parquet", "orc", "json", "text")
SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

# CSV options that keep values byte for byte across a write and a read:
# no trimming, and RFC 4180 quoting (a quote inside a quoted field is doubled).
CSV_KEEP_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def read_text_lines(spark: SparkSession, path: str, *, line_sep: str = "\n") -> DataFrame:
    """One ``value`` row per line; empty lines give the empty string.

    Only ``line_sep`` ends a line, so a carriage return stays in the text.
    """
    return spark.read.text(path, lineSep=line_sep)


def read_csv_raw(spark: SparkSession, path: str, *, sep: str = ",", **options: str) -> DataFrame:
    """All fields as text named ``_c0, _c1, ...``; a header line stays data.

    Extra reader options (for example ``nullValue="-"``) pass through.
    """
    return spark.read.csv(path, sep=sep, header=False, **{**CSV_KEEP_TEXT, **options})


def read_csv_header(spark: SparkSession, path: str, *, sep: str = ",", **options: str) -> DataFrame:
    """Names from each file's first line; all values as text."""
    return spark.read.csv(path, sep=sep, header=True, **{**CSV_KEEP_TEXT, **options})


def read_csv_delimited(spark: SparkSession, path: str, sep: str, *, header: bool = True, **options: str) -> DataFrame:
    """CSV with a caller-chosen delimiter; all values as text."""
    return spark.read.csv(path, sep=sep, header=header, **{**CSV_KEEP_TEXT, **options})


def _narrowest_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type that all non-empty values of each text column fit, found in one aggregation."""
    shapes = {"int": WHOLE_NUMBER, "bigint": WHOLE_NUMBER, "double": DECIMAL_NUMBER, "boolean": r"^(?i:true|false)\z"}
    fits = []
    for i, name in enumerate(text.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        fits += [F.every(F.when(value.isNotNull(), value.rlike(shape) & value.try_cast(t).isNotNull())).alias(f"{i} {t}") for t, shape in shapes.items()]
    found = text.agg(*fits).first()
    return {name: next((t for t in shapes if found[f"{i} {t}"]), "string") for i, name in enumerate(text.columns)}


def read_csv_inferred(
    spark: SparkSession, path: str, *, header: bool = True, sep: str = ",", **options: str
) -> DataFrame:
    """CSV with types inferred from the data (an extra pass over the files).

    A column is int, bigint, double or boolean if all its non-empty values are
    such numbers or truth values, and text otherwise.  Dates, times and numbers
    with more than 64 bits therefore stay as they are written.
    """
    text = spark.read.csv(path, sep=sep, header=header, **{**CSV_KEEP_TEXT, **options})
    types = _narrowest_types(text)
    return text.select(*[F.col(f"`{c}`") if t == "string" else F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()])


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType | str, *, header: bool = True, sep: str = ",", **options: str
) -> DataFrame:
    """CSV bound by position to a declared schema; bad fields become NULL.

    The header line, if any, is skipped and its names are ignored.
    """
    return (
        spark.read.schema(schema)
        .options(header=header, sep=sep, mode="PERMISSIVE", enforceSchema=True, **{**CSV_KEEP_TEXT, **options})
        .csv(path)
    )


def read_format(
    spark: SparkSession, path: str, fmt: str, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Read a dataset in one of ``FORMATS``, with an optional declared schema."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_KEEP_TEXT)
    return reader.options(**options).load(path)


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists", **options: str) -> None:
    """Write ``df`` to ``path`` in one of ``FORMATS`` with a save mode."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}")
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.options(**CSV_KEEP_TEXT)
    writer.options(**options).save(path)


def flatten_for_csv(df: DataFrame) -> DataFrame:
    """Array, struct and map columns as JSON text, since CSV holds flat values only."""
    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`")).alias(f.name)
            if f.dataType.typeName() in ("array", "struct", "map")
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def convert_format(
    spark: SparkSession,
    src: str,
    src_fmt: str,
    dst: str,
    dst_fmt: str,
    *,
    mode: str = "errorifexists",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Rewrite a dataset in another format and return the new copy, read back."""
    write_format(read_format(spark, src, src_fmt, schema), dst, dst_fmt, mode)
    return read_format(spark, dst, dst_fmt, schema)


def row_fingerprint(df: DataFrame) -> tuple:
    """An order-insensitive fingerprint of the rows of ``df``, in one scan.

    Row count and column types, plus the sum and the xor of a 64-bit hash of every row.  Each
    value is hashed together with its NULL flag, so the position of NULLs
    counts.  No shuffle: every task folds its rows and one row comes back.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    h = F.xxhash64(*parts)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h.cast("decimal(38,0)")).alias("total"),
        F.bit_xor(h).alias("xor"),
    ).first()
    return (row["n"], df.dtypes, row["total"], row["xor"])


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """True when both hold the same multiset of rows (same column order and types).

    Compares ``row_fingerprint`` of both sides: two scans, no shuffle, so it
    stays cheap on very large copies.
    """
    if left.dtypes != right.dtypes:
        return False
    return row_fingerprint(left) == row_fingerprint(right)

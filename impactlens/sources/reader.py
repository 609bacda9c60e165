"""Read the corpus tables by declared schema.

A table is read with Spark's own reader, its schema is compared with the
declaration in :mod:`impactlens.sources.schemas`, and the declared columns
are projected. When the stored types already equal the declared ones the
projection is a plain column selection, so Catalyst keeps pruning columns
and pushing filters into the Parquet scan. Compatible widenings (int to
bigint, float to double, date to string) are cast; anything else fails
before a single task runs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from impactlens.sources.schemas import TABLE_SCHEMAS


#: Bits that tell which keys may repeat. Their table has a row per 64, so at most 262,144 reach each executor.
REPEAT_BITS = 1 << 24


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with an incompatible type."""


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _compatible(actual: T.DataType, declared: T.DataType, where: str) -> None:
    """Raise SchemaMismatch unless ``actual`` can be read as ``declared``."""
    if isinstance(declared, T.StructType):
        if not isinstance(actual, T.StructType):
            raise SchemaMismatch(f"{where}: expected a struct, found {actual.simpleString()}")
        present = {f.name: f.dataType for f in actual.fields}
        for f in declared.fields:
            if f.name not in present:
                raise SchemaMismatch(f"{where}.{f.name}: required field is missing")
            _compatible(present[f.name], f.dataType, f"{where}.{f.name}")
        return
    if isinstance(declared, T.ArrayType):
        if not isinstance(actual, T.ArrayType):
            raise SchemaMismatch(f"{where}: expected an array, found {actual.simpleString()}")
        _compatible(actual.elementType, declared.elementType, f"{where}[]")
        return
    ok = {
        T.StringType: lambda a: isinstance(a, (T.StringType, T.DateType, T.VarcharType, T.CharType)),
        T.LongType: lambda a: isinstance(a, _INTEGRAL),
        T.DoubleType: lambda a: isinstance(a, _NUMERIC),
        T.BooleanType: lambda a: isinstance(a, T.BooleanType),
        T.DateType: lambda a: isinstance(a, (T.DateType, T.StringType)),
    }.get(type(declared), lambda a: a == declared)
    if not ok(actual):
        raise SchemaMismatch(
            f"{where}: expected {declared.simpleString()}, found {actual.simpleString()}"
        )


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Fail when a required column of ``table`` is missing or has an incompatible type."""
    _compatible(actual, declared, table)


def _conform(value: Column, actual: T.DataType, declared: T.DataType) -> Column:
    """An expression reading ``value`` (of type ``actual``) as ``declared``, NULLs kept."""
    if actual == declared:
        return value
    if isinstance(declared, T.StructType):
        present = {f.name: f.dataType for f in actual.fields}
        rebuilt = F.struct(
            *[
                _conform(value.getField(f.name), present[f.name], f.dataType).alias(f.name)
                for f in declared.fields
            ]
        )
        return F.when(value.isNotNull(), rebuilt)
    if isinstance(declared, T.ArrayType):
        return F.transform(
            value, lambda x: _conform(x, actual.elementType, declared.elementType)
        )
    if isinstance(declared, T.StringType) and isinstance(actual, T.DateType):
        return F.date_format(value, "yyyy-MM-dd")
    return value.cast(declared)


def conform(df: DataFrame, declared: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``declared`` and project exactly the declared columns."""
    check_schema(df.schema, declared, table)
    present = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            _conform(F.col(f"`{f.name}`"), present[f.name], f.dataType).alias(f.name)
            for f in declared.fields
        ]
    )


def read_table(
    spark: SparkSession,
    location: str,
    table: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one corpus table from ``location`` and conform it to its declared schema.

    ``fmt`` is any Spark batch source that keeps nested types; ``"table"``
    reads a catalog table named ``location`` instead of a path. JSON says
    nothing of its types, so it is read by the declared ones, after a look at
    which columns any of its rows has.
    """
    declared = TABLE_SCHEMAS[table]
    if fmt == "table":
        raw = spark.table(location)
    elif fmt == "json":
        missing = set(declared.fieldNames()) - set(spark.read.json(location).columns)
        if missing:
            raise SchemaMismatch(f"{table}.{min(missing)}: required field is missing")
        raw = spark.read.schema(declared).json(location)
    else:
        raw = spark.read.format(fmt).load(location)
    return conform(raw, declared, table)


def dedupe_by_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per ``key``.

    Rows that repeat an id are promised to be identical copies, so which
    copy survives does not change any result, and a task retried after a
    lost executor produces the same output. The rows are hash-partitioned
    on the key once; jobs that later aggregate or join on ``id`` reuse that
    partitioning instead of shuffling again.
    """
    first = Window.partitionBy(key).orderBy(F.lit(0))
    return (
        df.withColumn("_copy", F.row_number().over(first))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def drop_repeats(df: DataFrame, key: str = "id") -> DataFrame:
    """The same rows as :func:`dedupe_by_id`, for wide tables that are written next, not joined by ``key``.

    Only the keys of all rows are shuffled. Those that repeat set a bit each in
    a small table, and just the rows whose key meets a bit that is set are then
    shuffled whole; the others go straight through.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(REPEAT_BITS))
    words = (
        df.groupBy(key)
        .count()
        .where("count > 1")
        .select(bit.alias("_bit"))
        .groupBy(F.shiftright("_bit", 6).alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_bit & 63 as int))")).alias("_bits"))
    )
    marked = df.join(F.broadcast(words), F.shiftright(bit, 6) == F.col("_word"), "left")
    repeated = F.coalesce(F.getbit("_bits", bit.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False))
    alone, copies = (marked.where(x).select(df.columns) for x in (~repeated, repeated))
    return alone.unionByName(dedupe_by_id(copies, key))


@dataclass
class Corpus:
    """The five tables of one delivery, read lazily and by declared schema.

    ``root`` holds one folder or file per table; ``layout`` maps a table name
    to its location under the root. ``publications`` has repeated deliveries
    of the same row removed; ``raw_publications`` keeps them. A ``curated``
    corpus (the output of the curated load) already has one row per id, so
    its publications are used as they are, without another shuffle.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    layout: str = "{root}/{table}.parquet"
    curated: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def location(self, table: str) -> str:
        return self.layout.format(root=self.root.rstrip("/"), table=table)

    def table(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.location(table), table, self.fmt)
        return self._cache[table]

    @property
    def raw_publications(self) -> DataFrame:
        return self.table("publications")

    @functools.cached_property
    def publications(self) -> DataFrame:
        return self.raw_publications if self.curated else dedupe_by_id(self.raw_publications)

    def publication_fields(self, fields: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``fields`` of each publication, taken before repeats are removed, so that only they are shuffled."""
        chosen = fields(self.raw_publications)
        return chosen if self.curated else dedupe_by_id(chosen)

    @functools.cached_property
    def dataset_publications(self) -> DataFrame:
        """The publications that datasets name, chosen before repeats are removed, so the others are not shuffled."""
        named = self.datasets.select(F.col("associated_publication_id").alias("id"))
        chosen = self.raw_publications.join(named, "id", "left_semi")
        return chosen if self.curated else dedupe_by_id(chosen)

    @property
    def grants(self) -> DataFrame:
        return self.table("grants")

    @property
    def organisations(self) -> DataFrame:
        return self.table("organisations")

    @property
    def patents(self) -> DataFrame:
        return self.table("patents")

    @property
    def datasets(self) -> DataFrame:
        return self.table("datasets")


def load_corpus(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    layout: str | None = None,
    curated: bool = False,
) -> Corpus:
    """A :class:`Corpus` over the tables under ``root``.

    With ``curated`` the tables are the curated load's output
    (``<root>/<table>`` folders, one row per id).
    """
    if layout is None:
        layout = "{root}/{table}.parquet" if fmt == "parquet" and not curated else "{root}/{table}"
    return Corpus(spark, root, fmt, layout, curated)

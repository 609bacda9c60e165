"""Shards that each match the mixture of sources, by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank
as a fraction of its source says where it belongs in the whole: ordered by that
fraction, every stretch holds the sources in their shares, and so does every
shard that is cut from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from impactlens.llm.scratch import scratch_table

#: Cells that a ranking is split into (as a power of two). Rows are ranked within a cell only,
#: so no task sorts a whole source, and the counts of cells are added up in two steps.
CELL_BITS = 20


def numbered(rows: DataFrame, keys: list[str], at: Column, ties: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``: their number from 0 within ``keys``, in order of ``at`` (from 0 to below 1), then ``ties``.

    Null keys are keys of their own.
    """
    placed = rows.withColumn("__at", at).withColumn("__cell", F.floor(F.col("__at") * (1 << CELL_BITS)))
    held = [F.col(k).alias(f"__{k}") for k in keys]
    names = [f"__{k}" for k in keys]
    cells = placed.groupBy(*held, F.col("__cell").alias("cell")).count().withColumn("stretch", F.shiftright("cell", CELL_BITS // 2))
    stretches = cells.groupBy(*names, "stretch").agg(F.sum("count").alias("rows"))
    earlier = stretches.select(
        *[F.col(k).alias(f"{k}_of") for k in names],
        F.col("stretch").alias("of"),
        (F.sum("rows").over(Window.partitionBy(*names).orderBy("stretch")) - F.col("rows")).alias("earlier"),
    )
    same_stretch = F.col("stretch") == F.col("of")
    for k in names:
        same_stretch = same_stretch & F.col(k).eqNullSafe(F.col(f"{k}_of"))
    within_stretch = F.sum("count").over(Window.partitionBy(*names, "stretch").orderBy("cell")) - F.col("count")
    before = cells.withColumn("within", within_stretch).join(earlier, same_stretch).select(
        *names, "cell", (F.col("earlier") + F.col("within")).alias("__before")
    )
    same_cell = F.col("__cell") == F.col("cell")
    for k in keys:
        same_cell = same_cell & F.col(k).eqNullSafe(F.col(f"__{k}"))
    in_cell = F.row_number().over(Window.partitionBy(*keys, "__cell").orderBy("__at", *ties)) - 1
    return (
        placed.withColumn("__number", in_cell)
        .join(before, same_cell)
        .select(*rows.columns, (F.col("__before") + F.col("__number")).alias(name))
    )


def _interleaved(rows: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """``rows`` (``row``, ``id``, ``source``, ``size``, ``text_crc32``) with ``shard`` and ``slot``."""
    total = rows.count()
    ties = ["id", "text_crc32", "size", "row"]
    shuffled = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    sizes = rows.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n_source"))
    ranked = numbered(rows, ["source"], shuffled, ties, "rank").join(sizes, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    placed = numbered(ranked, [], (F.col("rank") + 0.5) / F.col("n_source"), ["source", "rank"], "place")
    shard = F.expr(f"place * {n_shards} div {max(total, 1)}")
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.col("place") - F.expr(f"(shard * {total}L + {n_shards - 1}) div {n_shards}")
    )


def shard_documents(
    docs: DataFrame,
    n_shards: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
) -> DataFrame:
    """One row per document: the shard it goes to and its slot there.

    Columns: the id, ``size`` (UTF-8 bytes of the text and one more),
    ``text_crc32``, ``law`` (``rows``: shards differ by one row at most),
    ``shard``, ``slot`` (from 0, without gaps) and ``grown_shard`` (null, as a
    further shard would move rows everywhere). Each shard has each source's
    rows in its share, to within a row or two.

    A null text counts as empty and a null source is a source of its own. Rows
    that repeat an id, or have none, are placed one by one. The same rows and
    seed give the same shards. An empty table gives an empty result. Texts are
    read once, to be measured; only narrow rows are shuffled.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = scratch_table(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_column).alias("id"),
            F.col(source_column).cast("string").alias("source"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ),
        "documents-to-shard",
    )
    return _interleaved(rows, n_shards, seed).select(
        F.col("id").alias(id_column), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
) -> None:
    """Write ``docs`` as Parquet below ``folder``, one subfolder ``shard=N`` per shard, its rows in order of their slots.

    The rows lie where ``shard_documents`` places them. ``folder`` must not exist yet.
    """
    keyed = scratch_table(docs.withColumn("__row", F.monotonically_increasing_id()), "documents-with-keys")
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = keyed.select(
        F.col("__row").alias("row"),
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    places = _interleaved(rows, n_shards, seed).select(F.col("row").alias("__row"), "shard", F.col("slot").alias("__slot"))
    ordered = keyed.join(places, "__row").repartitionByRange("shard", "__slot").sortWithinPartitions("shard", "__slot")
    ordered.drop("__row", "__slot").write.partitionBy("shard").parquet(folder)

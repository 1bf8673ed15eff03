"""Shards along a Hilbert curve, so that files can be skipped by any of several columns.

Each column is cut into value ranges of about equally many rows. The ranges of a row are the
coordinates of a cell, cells are ordered along a Hilbert curve, and equal runs of that order become
shards. Neighbours on the curve are neighbours in every column, so each shard covers a compact box and
its minimum and maximum of each column stay close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from panelkit.llm.storage import WorkFolder

BITS = 5  # 32 value ranges per column


def _text_bounds(rows: DataFrame, name: str, ranges: int, work: WorkFolder) -> list[str]:
    """Values that cut a text column into ranges of about equally many rows.

    Whole values are compared, however long their common beginnings. Rows are counted per value, and a running
    count over the sorted values tells which of them reach the next range; only these come back.
    """
    counts = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).cast("string").alias("value")).agg(F.count("*").alias("n"))
    ordered = counts.repartitionByRange("value").withColumn("part", F.spark_partition_id())
    placed = work.keep(ordered)
    before = placed.groupBy("part").agg(F.sum("n").alias("own")).select(
        "part",
        (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("before"),
        F.sum("own").over(Window.partitionBy()).alias("total"),
    )
    end = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    running = placed.join(F.broadcast(before), "part").withColumn("end", end)  # one row per sorted partition
    reached = F.expr(f"end * {ranges} div total > (end - n) * {ranges} div total")
    return [row["value"] for row in running.where(reached).select("value").collect()]


def _number_bounds(rows: DataFrame, names: list[str], ranges: int) -> dict[str, list[float]]:
    """The same for number columns, from approximate quantiles."""
    cuts = [i / ranges for i in range(1, ranges)]
    found = rows.agg(F.count("*"), *(F.percentile_approx(F.col(n).cast("double"), cuts, 1000).alias(n) for n in names)).first()
    return {name: found[name] or [] for name in names}


def _range_of(value: Column, bounds: list, kind: str) -> Column:
    """How many of the bounds lie below the value; 0 for a null."""
    below = F.filter(F.array(*map(F.lit, sorted(set(bounds)))).cast(f"array<{kind}>"), lambda bound: bound < value.cast(kind))
    return F.size(below)


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position of a cell on the Hilbert curve through a cube of ``2**bits`` cells a side.

    Works on the coordinates bit by bit, from the highest: a set bit mirrors the first coordinate below
    that bit, a clear one swaps its lower part with the first coordinate's. A Gray code of what is
    left gives the digits of the position.
    """
    n = len(coordinates)

    def turn(cell: Column, step: Column) -> Column:
        bit, axis = step["bit"], step["axis"]
        low = bit - 1
        first, here = cell[0], F.get(cell, axis)
        swap = first.bitwiseXOR(here).bitwiseAND(low)
        is_set = here.bitwiseAND(bit) != 0
        return F.transform(
            cell,
            lambda value, i: F.when(is_set, F.when(i == 0, value.bitwiseXOR(low)).otherwise(value))
            .when((i == 0) | (i == axis), value.bitwiseXOR(swap))
            .otherwise(value),
        )

    steps = [F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(axis).alias("axis")) for b in range(bits - 1, 0, -1) for axis in range(n)]
    cell = F.array(*(c.cast("long") for c in coordinates))
    turned = F.aggregate(F.array(*steps), cell, turn) if steps else cell
    # Bits of the turned cell from the highest, axis by axis; their running parity decodes the Gray code.
    places = [F.struct(F.lit(b).alias("shift"), F.lit(axis).alias("axis")) for b in range(bits - 1, -1, -1) for axis in range(n)]
    zero = F.lit(0).cast("long")

    def add_digit(state: Column, place: Column) -> Column:
        bit = F.call_function("shiftright", F.get(state["cell"], place["axis"]), place["shift"])
        parity = state["parity"].bitwiseXOR(bit.bitwiseAND(F.lit(1)))
        return F.struct(
            state["cell"].alias("cell"), (state["index"] * 2 + parity).alias("index"), parity.alias("parity")
        )

    start = F.struct(turned.alias("cell"), zero.alias("index"), zero.alias("parity"))
    return F.aggregate(F.array(*places), start, add_digit, lambda state: state["index"])


def hilbert_shards(
    rows: DataFrame, dimensions: list[str], shards: int, tie_break: list[str], bits: int = BITS
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within it) to every row.

    Shards hold equally many rows, at most one apart. ``dimensions`` are number or text columns;
    a null value comes first. Rows of one cell are ordered by ``tie_break``, so a cell with many
    rows spreads over tasks and shards. Pass narrow rows (ids and metadata): they are sorted whole.
    """
    work = WorkFolder(rows.sparkSession, "hilbert")
    narrow = work.keep(rows)
    numbers = [d for d in dimensions if isinstance(rows.schema[d].dataType, NumericType)]
    bounds = _number_bounds(narrow, numbers, 1 << bits)
    ranges = [
        _range_of(F.col(d), bounds[d], "double") if d in bounds else _range_of(F.col(d), _text_bounds(narrow, d, 1 << bits, work), "string")
        for d in dimensions
    ]
    ordered = (
        narrow.withColumn("_curve", hilbert_index(ranges, bits))
        .repartitionByRange("_curve", *tie_break)
        .sortWithinPartitions("_curve", *tie_break)
        .withColumn("_at", F.monotonically_increasing_id())
    )
    # The id holds the sorted partition and the row's place in it; stored, both stay as they are.
    placed = work.keep(ordered).withColumn("_part", F.shiftright("_at", 33))
    work.drop(narrow)
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = sizes.select(
        "_part",
        F.sum("_rows").over(Window.orderBy("_part")).alias("_end") - F.col("_rows").alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    ).toDF("_part", "_start", "_total")
    ranked = placed.join(F.broadcast(before), "_part").withColumn(
        "_rank", F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    )
    return (
        ranked.withColumn("shard", F.expr(f"cast(_rank * {shards} div _total AS int)"))
        .withColumn("slot", F.expr(f"_rank - (shard * _total + {shards - 1}) div {shards}"))
        .select(*rows.columns, "shard", "slot")
    )


def document_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place documents by language, source and size; one row per document without its text.

    ``size`` is the text's length in UTF-8 bytes plus 8 for the id, ``text_crc32`` the checksum of
    these bytes. A null text has no bytes.
    """
    data = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        "lang",
        "source",
        (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
    )
    return hilbert_shards(rows, ["lang", "source", "size"], shards, ["doc_id", "size", "text_crc32"])


def write_shards(docs: DataFrame, placed: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents as ``shard=N`` folders of Parquet files, each file a run of slots.

    A column of the documents that is itself called ``shard`` gives way to the folder's number.
    """
    slots = placed.select(F.col(id_col).alias("_id"), F.struct("shard", "slot").alias("_place"))
    kept = [name for name in docs.columns if name != "shard"]
    (
        docs.join(slots, docs[id_col] == slots["_id"])
        .select(*kept, F.col("_place.shard").alias("shard"), "_place")
        .repartitionByRange("shard", "_place")
        .sortWithinPartitions("shard", "_place")
        .drop("_place")
        .write.partitionBy("shard")
        .parquet(path)
    )

"""Division of a table into shards of nearly equal size by a k-d tree over its metadata.

Rows with similar metadata land in the same shard.  The tree is built level by
level: every open node is split at the weighted median of its widest dimension.
Medians are found by narrowing: one pass sums the bytes of all nodes in 16,384
intervals each, the next pass looks inside the interval that holds the median.
Only one row per node reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from kindling.llm.common import column, saved

CODE_BITS = 24
TIE_BITS = 18
STEP_BITS = 14
ROWS_PER_TASK = 50_000


def _codes(table: DataFrame, dimensions: tuple[str, ...]) -> Column:
    """Each dimension as a whole number of 24 bits: numbers on a logarithmic scale, other values by checksum; null is 0."""
    top = (1 << CODE_BITS) - 1
    codes = []
    for name in dimensions:
        if isinstance(table.select(column(name)).schema[0].dataType, NumericType):
            value = F.coalesce(F.greatest(column(name).cast("double"), F.lit(0.0)), F.lit(0.0))
            codes.append(F.least(F.log2(value + 1) / 64 * top, F.lit(float(top))).cast("long"))
        else:
            codes.append(F.coalesce(F.crc32(column(name).cast("string").cast("binary")), F.lit(0)).bitwiseAND(top))
    return F.array(*codes)


def _nodes(rows: DataFrame, splits: list[tuple[DataFrame, str]]) -> DataFrame:
    """Every row's node after the splits made so far; a node is named by its first shard."""
    rows = rows.withColumn("node", F.lit(0))
    for split, right in splits:
        rows = rows.join(F.broadcast(split), "node", "left").select(*rows.columns[:-1], F.when(_key() >= F.col("cut"), F.col(right)).otherwise(F.col("node")).alias("node"))
    return rows


def _whole_numbers(spark: SparkSession, rows: list[tuple[int, ...]], *names: str) -> DataFrame:
    """A small table of whole numbers, one row per node."""
    values = ", ".join("(" + ", ".join(f"{int(value)}" + "L" * (name in ("low", "wanted", "cut")) for name, value in zip(names, row, strict=True)) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS nodes({', '.join(names)})")


def _key() -> Column:
    """The value by which a node's rows are split; the tie number tells equal values apart."""
    return F.get("codes", F.col("dimension")) * (1 << TIE_BITS) + F.col("tie")


def kd_tree_shards(table: DataFrame, target_bytes: int | None = None, shards: int | None = None, size: Column | None = None, dimensions: tuple[str, ...] = ("source", "lang", "n_chars"), keys: tuple[str, ...] = ("doc_id",), carry: dict[str, Column] | None = None) -> DataFrame:
    """Assign every row to a shard of about ``target_bytes``, or to one of ``shards`` shards.

    ``size`` is a row's weight in bytes (by default that of ``text`` and one
    more; null counts as nothing).  Returns the ``keys``, the ``carry`` columns,
    ``size``, ``shard`` (from 0) and ``slot``, the place in the shard, gapless
    from 0.  Sizes differ by little more than the largest row.  Rows that agree
    in all dimensions are told apart by a hash of ``keys``; rows that agree in
    the keys too stay together.  Give either ``target_bytes`` or ``shards``.
    """
    if (target_bytes is None) == (shards is None):
        raise ValueError("give either target_bytes or shards")
    spark = table.sparkSession
    weight = F.coalesce(size if size is not None else F.octet_length("text") + 1, F.lit(1)).cast("long")
    own = [column(key).alias(f"key{i}") for i, key in enumerate(keys)]
    extra = [value.alias(f"carry{i}") for i, value in enumerate((carry or {}).values())]
    tie = F.shiftrightunsigned(F.xxhash64(*[column(key) for key in keys]), 64 - TIE_BITS)
    rows = saved(table.select(*own, *extra, weight.alias("size"), _codes(table, dimensions).alias("codes"), tie.alias("tie")), "shard-rows")

    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    leaves = shards if shards is not None else max(1, -(-total // target_bytes))
    open_nodes, splits = {0: leaves} if leaves > 1 else {}, []
    while open_nodes and count:
        cuts = _medians(_nodes(rows, splits), open_nodes, len(dimensions))
        right = f"right{len(splits)}"
        table_of_cuts = [(node, dimension, cut, node + open_nodes[node] // 2) for node, dimension, cut in cuts]
        splits.append((_whole_numbers(spark, table_of_cuts, "node", "dimension", "cut", right), right))
        halves = [half for node, _, _, middle in table_of_cuts for half in ((node, middle - node), (middle, node + open_nodes[node] - middle))]
        open_nodes = {node: number for node, number in halves if number > 1}

    placed = _nodes(rows, splits).withColumnRenamed("node", "shard")
    parts = -(-count // (leaves * ROWS_PER_TASK)) or 1
    names = [f"key{i}" for i in range(len(keys))]
    placed = placed.withColumn("part", F.pmod(F.xxhash64(*names), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("rows_before"))
    numbered = placed.withColumn("number", F.row_number().over(Window.partitionBy("shard", "part").orderBy(*names, "size")) - 1)
    results = [F.col(f"key{i}").alias(key) for i, key in enumerate(keys)] + [F.col(f"carry{i}").alias(name) for i, name in enumerate(carry or {})]
    return numbered.join(starts, ["shard", "part"]).select(*results, "size", "shard", (F.col("number") + F.col("rows_before")).cast("long").alias("slot"))


def _medians(rows: DataFrame, open_nodes: dict[int, int], dimensions: int) -> list[tuple[int, int, int]]:
    """For each open node: its widest dimension and the value where its left shards' share of the bytes ends."""
    spark = rows.sparkSession
    chosen = rows.where(F.col("node").isin(*open_nodes)) if len(open_nodes) < 100 else rows
    spreads = [F.max(F.get("codes", F.lit(i))) - F.min(F.get("codes", F.lit(i))) for i in range(dimensions)]
    widest = {row.node: (max(range(dimensions), key=lambda i: row.spreads[i]), row.bytes) for row in chosen.groupBy("node").agg(F.array(*spreads).alias("spreads"), F.sum("size").alias("bytes")).collect()}
    state = {node: (dimension, 0, size * (open_nodes[node] // 2) // open_nodes[node]) for node, (dimension, size) in widest.items() if node in open_nodes}
    done = []
    for bits in range(CODE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        if not state:
            break
        current = F.broadcast(_whole_numbers(spark, [(node, *values) for node, values in state.items()], "node", "dimension", "low", "wanted"))
        step = F.shiftright(_key() - F.col("low"), bits)
        sums = chosen.join(current, "node").where((_key() >= F.col("low")) & (step < 1 << STEP_BITS)).groupBy("node", "wanted", step.alias("step")).agg(F.sum("size").alias("bytes"))
        running = F.sum("bytes").over(Window.partitionBy("node").orderBy("step"))
        reached = sums.withColumn("end", running).where(F.col("end") >= F.col("wanted")).groupBy("node").agg(F.min_by(F.struct("step", "bytes", "end"), "step").alias("at")).collect()
        left = {}
        for row in reached:
            dimension, low, wanted = state[row.node]
            start, before = low + (row.at.step << bits), row.at.end - row.at.bytes
            if bits == 0 or row.at.bytes * 5_000 <= widest[row.node][1]:
                nearer_end = row.at.end - wanted < wanted - before
                done.append((row.node, dimension, start + ((1 << bits) if nearer_end else 0)))
            else:
                left[row.node] = dimension, start, wanted - before
        state = left
    return done

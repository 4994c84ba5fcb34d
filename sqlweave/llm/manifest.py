"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Rows of a group form a tree in the order of a column; the roots of the groups form
a tree of their own. Whoever holds the root can check a single row with its proof.

A tree is cut into blocks of neighbouring leaves, each hashed in one task. The
blocks then climb to the root in a butterfly exchange: in every round the ``fanout``
blocks of an aligned group swap the roots of their subtrees, and each of them
hashes the common parent for itself. So every block gathers its own upper proof
on the way up, and nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sqlweave.llm.shared import shipped, stored

_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))
_PART_BITS = 33  # monotonically_increasing_id numbers the rows of a partition in its lower bits


def row_digest(*values: str | F.Column) -> F.Column:
    """SHA-256 (hex) of several values: each as its UTF-8 byte count, a colon and its text; null as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def folded_root(leaf: str, proof: str = "proof") -> F.Column:
    """The root that a leaf leads to by its proof; it equals the true root only for the true leaf."""
    return F.aggregate(
        proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256)
    )


def proof_digest(proof: str = "proof") -> F.Column:
    """SHA-256 (hex) of all digests of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


def _levels(size: int, fanout: int) -> int:
    """Levels above ``size`` leaves."""
    levels = 0
    while size > 1:
        size, levels = -(-size // fanout), levels + 1
    return levels


def _hash_block(leaves: list[str], levels: int, fanout: int) -> tuple[str, pa.Array]:
    """Hash neighbouring leaves up by some levels: the node on top and every leaf's proof."""
    nodes, steps, places = leaves, [], []
    reach, offset = 1, 0
    for _ in range(levels):
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        steps += [("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))]
        places.append(offset + np.arange(len(leaves)) // reach)
        offset, reach = offset + len(nodes), reach * fanout
        nodes = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    before, after = (pa.array([s[i] for s in steps], pa.string()) for i in (0, 1))
    order = pa.array(np.stack(places, 1).ravel() if places else np.zeros(0, np.int64))
    ends = pa.array(np.arange(len(leaves) + 1, dtype=np.int32) * levels)
    proof = pa.StructArray.from_arrays([before, after], fields=list(_STEP)).take(order)
    return nodes[0], pa.ListArray.from_arrays(ends, proof)


def _placed(rows: DataFrame) -> DataFrame:
    """Number the leaves of every tree (``__place``) and count them (``__size``).

    Rows are sorted over all tasks; a leaf's place follows from its place in its
    task and the number of leaves of its tree in the tasks before.
    """
    by = ["__tree", "__order", "__leaf"]
    row = stored(
        rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("__row", F.monotonically_increasing_id()),
        "ordered-leaves",
    ).withColumn("__part", F.shiftright("__row", _PART_BITS))
    parts = row.groupBy("__tree", "__part").agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
    tree = Window.partitionBy("__tree")
    before = F.sum("__n").over(tree.orderBy("__part")) - F.col("__n")
    parts = parts.select("__tree", "__part", (before - F.col("__first")).alias("__shift"), F.sum("__n").over(tree).alias("__size"))
    joined = row.join(shipped(stored(parts, "leaf-counts")), ["__tree", "__part"])
    return joined.withColumn("__place", F.col("__row") + F.col("__shift")).drop("__part", "__row", "__shift")


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """Let the blocks of each tree climb to its root: ``__tree, __block, __root, __upper`` (the blocks' proofs).

    ``blocks`` holds __tree, __block, __blocks (how many the tree has) and
    __node. Trees are padded with empty blocks to a power of the fanout, so that
    every block has all its partners and none serves more than ``fanout``.
    """
    most = blocks.agg(F.max("__blocks")).first()[0] or 1
    rounds = F.ceil(F.log(F.col("__blocks").cast("double")) / float(np.log(fanout)) - 1e-9)
    padded = blocks.where("__block = 0").select(
        "__tree", "__blocks", F.explode(F.sequence(F.lit(0), F.pow(F.lit(fanout), rounds).cast("bigint") - 1)).alias("__block")
    )
    nodes = padded.join(blocks.drop("__blocks"), ["__tree", "__block"], "left")
    nodes = nodes.withColumn("__upper", F.array().cast(_PROOF))
    step = 1
    while step < most:
        digit = F.floor(F.col("__block") / step) % fanout
        group = nodes.groupBy("__tree", "__blocks", (F.col("__block") - digit * step).alias("__group")).agg(
            F.collect_list(F.struct("__block", "__node", "__upper")).alias("__members")  # at most ``fanout``
        )
        member = F.explode("__members").alias("__own")
        swapped = group.select("__tree", "__blocks", F.array_sort("__members").alias("__members"), member)
        own = F.col("__own.__block")
        side = lambda keep: F.array_join(F.transform(F.filter("__members", keep), lambda m: m["__node"]), "")
        swapped = swapped.withColumn("__before", side(lambda m: m["__block"] < own))
        swapped = swapped.withColumn("__after", side(lambda m: m["__block"] > own))
        run = F.concat("__before", F.coalesce("__own.__node", F.lit("")), "__after")
        climbs = F.col("__blocks") > step
        nodes = swapped.select(
            "__tree",
            "__blocks",
            own.alias("__block"),
            F.when(~climbs, F.col("__own.__node")).when(run != "", F.sha2(run.cast("binary"), 256)).alias("__node"),
            F.when(climbs, F.concat("__own.__upper", F.array(F.struct(F.col("__before").alias("before"), F.col("__after").alias("after")))))
            .otherwise(F.col("__own.__upper"))
            .alias("__upper"),
        )
        step *= fanout
    return nodes.select("__tree", "__block", F.col("__node").alias("__root"), "__upper")


def _climb(rows: DataFrame, fanout: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Hash every tree of ``rows`` (__tree, __order, __leaf and others).

    Returns the rows with __root and __proof, and a table of __tree and __root.
    """
    width = fanout**levels
    leaves = _placed(rows).withColumn("__block", F.floor(F.col("__place") / width))

    def block(table: pa.Table) -> tuple[pa.Table, str, pa.Array]:
        table = table.sort_by("__place")
        height = min(levels, _levels(table["__size"][0].as_py(), fanout))
        return table, *_hash_block(table["__leaf"].to_pylist(), height, fanout)

    def tops(table: pa.Table) -> pa.Table:
        table, node, _ = block(table)
        return table.slice(0, 1).select(["__tree", "__block", "__size"]).append_column("__node", pa.array([node]))

    def proofs(table: pa.Table) -> pa.Table:
        table, _, proof = block(table)
        return table.drop_columns(["__place", "__size"]).append_column("__proof", proof)

    narrow = leaves.select("__tree", "__block", "__size", "__place", "__leaf").groupBy("__tree", "__block")
    blocks = narrow.applyInArrow(tops, "__tree string, __block bigint, __size bigint, __node string")
    blocks = stored(blocks.withColumn("__blocks", F.ceil(F.col("__size") / width)).drop("__size"), "block-roots")
    upper = stored(_exchange(blocks, fanout), "upper-proofs")
    kept = [f for f in leaves.schema.fields if f.name not in ("__place", "__size")]
    schema = T.StructType([*kept, T.StructField("__proof", _PROOF)])
    proven = leaves.groupBy("__tree", "__block").applyInArrow(proofs, schema).join(shipped(upper), ["__tree", "__block"])
    proven = proven.withColumn("__proof", F.concat("__proof", "__upper")).drop("__upper", "__block")
    return proven, upper.where("__block = 0").select("__tree", "__root")


def merkle_proofs(
    rows: DataFrame, leaf: str = "leaf", group: str = "lang", order: str = "doc_id", fanout: int = 2, levels: int = 12
) -> DataFrame:
    """Hash all rows into one tree and give each its proof.

    ``leaf`` is a column of hex digests (see ``row_digest``). Per value of
    ``group``, leaves ascend by ``order``, null first and equal ones by digest.
    While several nodes remain, each run of ``fanout`` neighbours (the last may
    be shorter) becomes the SHA-256 of its digests put together. Groups, null
    first and then in UTF-8 byte order of their text, are joined the same way.
    A task hashes ``fanout ** levels`` leaves.

    Returns the given columns and subroot, root and proof: for each level up to
    the root, the digests before and after the node in its run. Repeated rows
    are leaves of their own; no rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null before all others
    named = rows.select(
        tree.alias("__tree"), F.col(order).alias("__order"), F.col(leaf).alias("__leaf"), F.struct(*rows.columns).alias("__given")
    )
    proven, subroots = _climb(named, fanout, levels)
    top = subroots.select(F.lit("").alias("__tree"), F.col("__tree").alias("__order"), F.col("__root").alias("__leaf"))
    joined, _ = _climb(top, fanout, levels)
    joined = joined.select(F.col("__order").alias("__tree"), F.col("__root").alias("__top"), F.col("__proof").alias("__rest"))
    return proven.join(shipped(stored(joined, "group-proofs")), "__tree").select(
        "__given.*", F.col("__root").alias("subroot"), F.col("__top").alias("root"), F.concat("__proof", "__rest").alias("proof")
    )

"""The trie of conversations: which beginnings conversations share, and what storing each only once would save.

A beginning is a node, known by the digest of its turns. Turns lie side by side in blocks of ``WIDTH`` columns, and one
``ROLLUP`` over these columns aggregates the beginnings of every length together. A longer conversation goes on in
further rows of the same columns, keyed by the node at which the row before it ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.running import totals_before
from strata.operators.ordinal import ordinal_within
from strata.workspace import checkpoint_root

#: Turns in a row.
WIDTH = 8

TURNS = [f"t{place}" for place in range(1, WIDTH + 1)]

NODES_SQL = f"""
SELECT block, before_1, before_2, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs
FROM {{blocks}}
GROUP BY block, before_1, before_2, ROLLUP ({", ".join(TURNS)})
"""

#: What the subtree of a node holds, summed over the conversations that pass the node.
SUBTREES_SQL = f"""
SELECT block, before_1, before_2, {", ".join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level,
       sum(saved) AS saved, sum(leaves) AS leaves
FROM {{blocks}}
GROUP BY block, before_1, before_2, ROLLUP ({", ".join(TURNS)})
"""


def _node(seed: int, level: Column) -> Column:
    """Half of the digest of the beginning that ends ``level`` turns into a block."""
    turns = [F.when(level >= place, F.col(name)) for place, name in enumerate(TURNS, 1)]
    own = F.when(level == 0, F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(seed), "block", *turns))
    return F.col(f"before_{seed}").bitwiseXOR(own)


def _nodes(spark: SparkSession, sql: str, blocks: DataFrame) -> DataFrame:
    """The groups of a rollup that are beginnings: all columns up to the level are turns, and the root counts once."""
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    found = spark.sql(sql, blocks=blocks).withColumn("level", F.col("level").cast("int"))
    found = found.where(last.isNotNull() | ((F.col("level") == 0) & (F.col("block") == 0)))
    return found.withColumns({"node_1": _node(1, F.col("level")), "node_2": _node(2, F.col("level")), "last": last})


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's turns, ``WIDTH`` to a row, with the node before the row's first turn.

    A turn is the digest of its role and text with the text's length. ``n_turns`` is the length of the conversation.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    digests = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", turn.alias("digest"), F.length(text).alias("chars"))
    placed = ordinal_within(digests, ["conv_id"], ["turn", "digest"], name="place", size_name="n_turns")
    block, column = F.floor(F.col("place") / WIDTH).cast("int"), F.col("place") % WIDTH
    rows = placed.groupBy("conv_id", block.alias("block")).agg(
        F.max("n_turns").alias("n_turns"),
        *[F.max(F.when(column == place, F.struct("digest", "chars"))).alias(name) for place, name in enumerate(TURNS)],
    )
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(rows, "conv_id", "left_anti")
        empty = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in TURNS]
        rows = rows.union(silent.select("conv_id", F.lit(0), F.lit(0).cast("long"), *empty))
    own = {f"own_{seed}": F.xxhash64(F.lit(seed), "block", *TURNS) for seed in (1, 2)}
    before = {"before_1": "own_1", "before_2": "own_2"}
    return totals_before(rows.withColumns(own), "conv_id", "block", before, F.bit_xor).drop("own_1", "own_2").checkpoint()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of the conversations, and the beginning that each conversation is as a whole.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken in the order of ``turn``, nulls first;
    turns of the same number follow each other in an order that depends only on what they say. Null roles and texts are
    empty. ``conversations`` may list further ``conv_id``, of conversations without turns. Rows without a ``conv_id``
    are left out. No conversations give no nodes; else there is a root, the beginning without turns.

    The first table has a row for each node: ``node_1`` and ``node_2`` (its digest), ``depth``, ``conv_id`` (the smallest
    of the conversations that begin so), ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children from here on) and ``saved_tokens`` (characters saved from here on if every node is stored once). The second
    has ``conv_id``, ``node_1`` and ``node_2``.
    """
    spark = turns.sparkSession
    blocks = turn_blocks(turns, conversations)
    parent = F.col("level") - 1
    found = _nodes(spark, NODES_SQL, blocks).select(
        "node_1",
        "node_2",
        F.when(F.col("level") > 0, _node(1, parent)).alias("parent_1"),
        F.when(F.col("level") > 0, _node(2, parent)).alias("parent_2"),
        (F.col("block") * WIDTH + F.col("level")).cast("long").alias("depth"),
        "conv_id",
        "n_convs",
        ((F.col("n_convs") - 1) * F.coalesce("last.chars", F.lit(0))).alias("saved_here"),
    )
    # A conversation that is the smallest at one node is so at all later ones. Each node thus belongs to one conversation,
    # and a subtree is made of the ends of the conversations that pass it.
    nodes = totals_before(found, "conv_id", "depth", {"saved_earlier": "saved_here"}).checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent_1").alias("node_1"), F.col("parent_2").alias("node_2"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), ["node_1", "node_2"], "left").fillna(0, ["n_children"])
    parents = nodes.select(F.col("node_1").alias("parent_1"), F.col("node_2").alias("parent_2"), F.col("conv_id").alias("parent_conv_id"))

    own = nodes.groupBy("conv_id").agg(
        F.sum("saved_here").alias("saved"), F.max((F.col("n_children") == 0).cast("long")).alias("leaves")
    )
    subtrees = _nodes(spark, SUBTREES_SQL, blocks.join(own, "conv_id", "left")).select("node_1", "node_2", "saved", "leaves")
    trie = (
        nodes.join(parents, ["parent_1", "parent_2"], "left")
        .join(subtrees, ["node_1", "node_2"])
        .select(
            "node_1", "node_2", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
            F.col("leaves").alias("n_leaves"),
            (F.col("saved") - F.col("saved_earlier")).alias("saved_tokens"),
        )
    )
    level = F.col("n_turns") - F.col("block") * WIDTH
    ends = blocks.where((level <= WIDTH) & ((level > 0) | (F.col("block") == 0)))
    return trie, ends.select("conv_id", _node(1, level).alias("node_1"), _node(2, level).alias("node_2"))


def member_digests(members: DataFrame, keys: list[str]) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each group, as ``ends_sha256``.

    Ids are joined in stretches of at most 8192 different ones first; a task then feeds a group's stretches to the digest
    one by one, so that no group is ever held whole.
    """
    checkpoint_root(members.sparkSession)
    stretch = F.shiftright("conv_id", 13).alias("stretch")
    joined = members.groupBy(*keys, stretch).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch[name] for name in keys], batch["ids"], strict=True):
                if key == group:
                    digest.update(b"," + ids.encode())
                    continue
                if digest is not None:
                    done.append((*group, digest.hexdigest()))
                group, digest = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*keys, "ends_sha256"])
        if digest is not None:
            yield pd.DataFrame([(*group, digest.hexdigest())], columns=[*keys, "ends_sha256"])

    schema = ", ".join(f"{name} long" for name in keys) + ", ends_sha256 string"
    return joined.repartition(*keys).sortWithinPartitions(*keys, "stretch").select(*keys, "ids").mapInPandas(digests, schema)


def trie_with_ends(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie, with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    keys = ["node_1", "node_2"]
    nobody = F.lit(sha256(b"").hexdigest())
    digest = F.coalesce("ends_sha256", nobody).alias("ends_sha256")
    return nodes.join(member_digests(ends, keys), keys, "left").select(*[c for c in nodes.columns if c not in keys], digest)

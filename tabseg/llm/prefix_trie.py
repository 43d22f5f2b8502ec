"""The tree of conversation beginnings, for reuse of what many conversations share.

Each distinct sequence of first turns is a node.  Most conversations leave the
others after a few turns, and from there on all their nodes are theirs alone.
A count-min sketch of prefix digests proves that for most nodes; they are given
out where they are.  Only digests that may be shared are grouped exactly.

A node belongs to its smallest member.  The nodes that a conversation owns lie
one below the other and end with its last turn, so sums over a subtree come from
its members alone: each one adds what lies between the node and its own first
node.  No pairs of nodes or conversations are made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabseg.llm.sketch import frequent_keys, may_reach
from tabseg.llm.stage import staged
from tabseg.operators.running import Total, in_stretches, with_running

#: Conversations whose ids are joined to one text before they are hashed.
IDS_TOGETHER = 4096
_NONE = hashlib.sha256(b"").hexdigest()
_ID = ["hi", "lo"]


def _salted(depth: Column) -> list[Column]:
    """Two 64-bit digests of a turn at a depth."""
    return [F.xxhash64("turn_digest", depth, F.lit(salt)) for salt in (1, 2)]


def turn_prefixes(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per turn: conv_id, depth, chars, before (characters of earlier turns), and digests.

    hi and lo identify the sequence of turns up to this one, parent_hi the one without it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    slim = turns.select(
        F.col(id_col).alias("conv_id"), "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"),
        F.md5(F.concat_ws(":", F.length(role), role, text)).alias("turn_digest"), F.length(text).cast("long").alias("chars"),
    )
    group, order = ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("turn_digest")]
    out = with_running(in_stretches(slim, group, order), group, order, {"depth": Total(F.lit(1).cast("long"))})
    own = dict(zip(_ID, _salted(F.col("depth"))))
    combined = {name: Total(digest, F.bit_xor, Column.bitwiseXOR) for name, digest in own.items()}
    out = with_running(out, group, order, {**combined, "before": Total(F.col("chars"))})
    return out.select(
        "conv_id", "depth", *_ID, F.col("hi").bitwiseXOR(own["hi"]).alias("parent_hi"), "chars",
        (F.col("before") - F.col("chars")).alias("before"),
    )


def _flagged(prefixes: DataFrame, sketch: Broadcast) -> DataFrame:
    """Add shared and parent_shared: false only where one conversation alone has the prefix."""

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, key in (("shared", "hi"), ("parent_shared", "parent_hi")):
                batch[name] = may_reach(sketch.value, batch[key].to_numpy("int64").view("uint64"))
            yield batch

    schema = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return prefixes.mapInPandas(probe, f"{schema}, shared boolean, parent_shared boolean")


def _ends_hashed(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of every (hi, lo), read as a stream."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            done = []
            for hi, lo, ids in zip(batch["hi"], batch["lo"], batch["ids"]):
                if (hi, lo) == current:
                    digest.update(b",")
                else:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = (hi, lo), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=[*_ID, "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, digest.hexdigest())], columns=[*_ID, "ends_sha256"])

    part = F.floor(F.col("conv_id") / IDS_TOGETHER)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    return (
        ends.groupBy(*_ID, part.alias("part")).agg(ids.alias("ids"))
        .repartition(*_ID).sortWithinPartitions(*_ID, "part")
        .mapInPandas(digests, "hi long, lo long, ends_sha256 string")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """All distinct beginnings of conversations, with what sharing them saves.

    ``turns`` has integer ids in ``id_col``, and turn, role and text.  Turns are
    ordered by turn, null first, then by role and text; a null role or text is
    empty, and a repeated row is one more turn.  ``conversations`` may list ids
    (column ``id_col``) that have no turns.  Returns one row per node, the empty
    beginning included: conv_id (its smallest member), depth, parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in its subtree), saved_tokens
    (characters of turns in its subtree that need not be read again) and
    ends_sha256 (of the members that end here).  Empty tables give no rows.

    Ids must not be null.  Sequences are told apart by 128-bit digests.
    """
    prefixes = staged(turn_prefixes(turns, id_col), "prefixes")
    totals = prefixes.groupBy("conv_id").agg(F.max("depth").alias("n_turns"), F.sum("chars").alias("total"))
    if conversations is not None:
        listed = conversations.select(F.col(id_col).alias("conv_id"), F.lit(0).cast("long").alias("n_turns"), F.lit(0).cast("long").alias("total"))
        totals = totals.unionByName(listed).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"), F.max("total").alias("total"))
    totals = staged(totals, "conversations")

    sketch = frequent_keys(
        prefixes.select("hi"), lambda batch: [batch["hi"].to_numpy("int64").view("uint64")], least=2, expected=prefixes.count(),
    )
    prefixes = _flagged(prefixes, sketch).join(totals.select("conv_id", "n_turns"), "conv_id")
    prefixes = staged(prefixes.withColumn("last", F.col("depth") == F.col("n_turns")).drop("n_turns"), "flagged-prefixes")
    shared, alone = prefixes.where("shared"), prefixes.where("not shared")

    # Where does each conversation leave those with a smaller id?
    owners = shared.groupBy(*_ID).agg(F.min("conv_id").alias("owner"), F.count_if(~F.col("last")).alias("longer"))
    steps = shared.join(owners, _ID).select("conv_id", "depth", "before", "last", "owner", "longer").unionByName(
        alone.select("conv_id", "depth", "before", "last", F.col("conv_id").alias("owner"), F.lit(0).cast("long").alias("longer"))
    )
    owned = F.col("owner") == F.col("conv_id")
    left = steps.groupBy("conv_id").agg(
        F.min(F.when(owned, F.struct("depth", "before"))).alias("first"),
        F.max(F.when(~owned, F.struct("depth", "owner")))["owner"].alias("left_owner"),
        F.max(owned & F.col("last") & (F.col("longer") == 0)).alias("is_leaf"),
    )
    forks = staged(totals.join(left, "conv_id", "left").select(
        "conv_id", "n_turns", F.coalesce("first.depth", F.col("n_turns") + 1).alias("own_depth"),
        F.coalesce("first.before", "total").alias("own_before"), "left_owner",
        F.coalesce("is_leaf", F.lit(False)).cast("long").alias("is_leaf"),
    ), "forks")

    root = forks.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.count_if((F.col("own_depth") == 1) & (F.col("n_turns") > 0)).alias("n_children"),
        F.greatest(F.sum("is_leaf"), F.lit(1)).alias("n_leaves"), F.sum("own_before").alias("saved_tokens"),
    ).where("n_convs > 0")
    smallest = forks.agg(F.min("conv_id")).first()[0]
    turnless = forks.where("n_turns = 0").select("conv_id", F.lit(0).cast("long").alias("hi"), F.lit(0).cast("long").alias("lo"))
    parent = F.when(F.col("own_depth") < F.col("depth"), F.col("conv_id")).when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("left_owner"))

    members = shared.join(forks.drop("n_turns"), "conv_id")
    nodes = members.groupBy(*_ID).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min_by(parent, "conv_id").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.count_if(~F.col("last") & (F.col("own_depth") <= F.col("depth") + 1)).alias("n_children"),
        F.sum("is_leaf").alias("n_leaves"), F.sum(F.greatest(F.col("own_before") - F.col("before"), F.lit(0))).alias("saved_tokens"),
    )
    ends = _ends_hashed(shared.where("last").select("conv_id", *_ID).unionByName(turnless))
    nodes = nodes.unionByName(root.select(
        *[F.lit(0).cast("long").alias(c) for c in (*_ID, "depth")], F.lit(None).cast("long").alias("parent_conv_id"), *root.columns
    )).join(ends, _ID, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NONE))).drop(*_ID)

    # What follows a prefix that is proven to be one conversation's own needs nothing from others.
    heads = alone.where("parent_shared or depth = 1").join(forks.select("conv_id", "own_depth", "left_owner"), "conv_id")
    tails = alone.where("not parent_shared and depth > 1").withColumn("parent_conv_id", F.col("conv_id"))
    for part in (heads.withColumn("parent_conv_id", parent), tails):
        nodes = nodes.unionByName(part.select(
            "conv_id", "depth", "parent_conv_id", F.lit(1).cast("long").alias("n_convs"),
            (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"),
            F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(_NONE)).alias("ends_sha256"),
        ))
    return nodes.select(
        F.col("conv_id").alias(id_col), "depth", F.col("parent_conv_id").alias(f"parent_{id_col}"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256",
    )

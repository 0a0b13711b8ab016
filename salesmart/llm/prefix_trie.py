"""Which conversations share their beginnings: a prefix tree measured by an Euler tour."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import RANK_ROWS, cut
from salesmart.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small

#: Words are what ASCII white space separates.
WORD = r"[^\x20\x09-\x0D]+"
#: A prefix is named by a polynomial in its turns' hashes, with this prime and base.
PRIME = (1 << 127) - 1
BASE = 0x5DEECE66D3C6EF372FE94F82BE54A7C1
ROOT = 1  # the name of the prefix without turns
IDS_AT_ONCE = 1000

ARC_FIELDS = ["conv", "step", "leaves", "saved", "next_conv", "next_step", "all_leaves", "all_saved"]
END, INSIDE = -1, -2  # no arc follows; this arc does not head a segment


def in_order(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` sorted over all partitions and saved, with ``at``: the partition's number in the high bits, the place in it below."""
    return cut(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()))


def number_in_groups(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 inside each group; a group may span any number of tasks."""
    laid = in_order(rows, group, *order).withColumn("part", F.shiftright("at", 33))
    start, offsets = 0, []
    for part, n in sorted(map(tuple, laid.groupBy("part").count().collect())):  # a row per task
        offsets.append((part, start - (part << 33)))
        start += n
    table = rows.sparkSession.createDataFrame(offsets, "part long, offset long")
    numbered = laid.join(F.broadcast(table), "part").withColumn("at", F.col("at") + F.col("offset"))
    first = numbered.groupBy(group).agg(F.min("at").alias("first"))
    return numbered.join(first, group).withColumn("place", F.col("at") - F.col("first")).select(*rows.columns, "place")


def _extend(name: int, digest: bytes) -> int:
    return (name * BASE + int.from_bytes(digest, "big")) % PRIME


def _last_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How far a partition takes its last conversation, as one row."""
    part, first, last, turns, name = None, None, None, 0, 0
    for batch in batches:
        if part is None:
            part, first = int(batch["at"].iloc[0]) >> 33, int(batch["conv_id"].iloc[0])
        if last != (end := int(batch["conv_id"].iloc[-1])):
            last, turns, name = end, 0, 0
        for digest in batch["digest"][batch["conv_id"] == last]:
            turns, name = turns + 1, _extend(name, digest)
    if part is not None:
        yield pd.DataFrame({"part": [part], "conv_id": [last], "turns": [turns], "name": [name.to_bytes(16, "big")], "whole": [first == last]})


def name_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its ``depth`` and 16-byte names of the prefixes that end with it (``name``) and before it (``parent``).

    ``turns`` has ``conv_id``, ``turn``, ``digest`` and ``words``. They are sorted over all
    tasks. A first pass finds how far each task takes its last conversation, from which the
    next task goes on, so a conversation of any length is named by many tasks.
    """
    laid = in_order(turns, "conv_id", "turn", "digest")
    before: dict[int, tuple[int, int, int]] = {}
    reached = None
    for row in sorted(laid.mapInPandas(_last_turns, "part long, conv_id long, turns long, name binary, whole boolean").collect()):  # a row per task
        if reached:
            before[row["part"]] = reached
        depth, name = reached[1:] if reached and row["whole"] and reached[0] == row["conv_id"] else (0, ROOT)
        reached = row["conv_id"], depth + row["turns"], (name * pow(BASE, row["turns"], PRIME) + int.from_bytes(row["name"], "big")) % PRIME

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            current = current or before.get(int(batch["at"].iloc[0]) >> 33, (None, 0, ROOT))
            conv, depth, name = current
            depths, names, parents = [], [], []
            for conv_id, digest in zip(batch["conv_id"].tolist(), batch["digest"]):
                if conv_id != conv:
                    conv, depth, name = conv_id, 0, ROOT
                parents.append(name.to_bytes(16, "big"))
                depth, name = depth + 1, _extend(name, digest)
                depths.append(depth)
                names.append(name.to_bytes(16, "big"))
            current = conv, depth, name
            yield pd.DataFrame({"conv_id": batch["conv_id"], "depth": depths, "name": names, "parent": parents, "words": batch["words"]})

    return laid.mapInPandas(walk, "conv_id long, depth long, name binary, parent binary, words long")


def _tour_segments(rows: pd.DataFrame, sibling: np.ndarray, has_sibling: np.ndarray) -> pd.DataFrame:
    """The arcs of some nodes, joined to segments of the tour as far as they follow each other here.

    A node is entered at step 2 * depth and left at the step after. Leaves and savings count
    where a node is entered; every arc learns what its segment counted before it, and the
    first arc of a segment also the whole segment's sums and which arc follows.
    """
    n, conv, depth = len(rows), rows["conv_id"].to_numpy(), rows["depth"].to_numpy()
    leaf = rows["n_children"].to_numpy() == 0
    arcs = list(zip(np.r_[conv, conv].tolist(), np.r_[2 * depth, 2 * depth + 1].tolist()))
    ahead = list(zip(np.r_[np.where(leaf, conv, rows["first_child"]), np.where(has_sibling, sibling, rows["parent_conv"])].tolist(),
                     np.r_[2 * depth + np.where(leaf, 1, 2), np.where(has_sibling, 2 * depth, 2 * depth - 1)].tolist()))
    here = {arc: i for i, arc in enumerate(arcs)}
    follows = [here.get(arc, -1) for arc in ahead]
    gain = np.zeros((2 * n, 2), np.int64)
    gain[:n, 0], gain[:n, 1] = leaf, rows["own_saved"]
    gain, found = gain.tolist(), [None] * (2 * n)
    for head in set(range(2 * n)).difference(follows):
        at, leaves, saved = head, 0, 0
        while at >= 0:
            found[at] = [*arcs[head], leaves, saved, 0, INSIDE, 0, 0]
            leaves, saved, last, at = leaves + gain[at][0], saved + gain[at][1], at, follows[at]
        next_conv, next_step = ahead[last]
        found[head][4:] = [next_conv, next_step, leaves, saved]  # the tour ends where the root is left, with step END
    sides = np.array(found, np.int64).reshape(2, n, len(ARC_FIELDS))
    return rows.assign(**{f"{side}_{field}": sides[s, :, f] for s, side in enumerate(("enter", "leave")) for f, field in enumerate(ARC_FIELDS)})


def _rank_segments(segments: DataFrame) -> DataFrame:
    """What each segment and all behind it count, by pointer jumping.

    Every round doubles how far a segment sees, so the rounds grow with the logarithm of
    the number of segments, however long the tour is.
    """
    known = cut(segments)
    rows = known.count()
    tasks = rows // RANK_ROWS + 1
    while not (open_ := known.where("next_step >= 0")).isEmpty():
        further = known.select(F.col("conv").alias("next_conv"), F.col("step").alias("next_step"), F.col("leaves").alias("l"),
                               F.col("saved").alias("s"), F.col("next_conv").alias("c"), F.col("next_step").alias("n"))
        jumped = (open_.join(F.broadcast(further) if rows <= DEFAULT_BROADCAST_ROWS else further, ["next_conv", "next_step"])
                  .selectExpr("conv", "step", "c AS next_conv", "n AS next_step", "leaves + l AS leaves", "saved + s AS saved"))
        known = cut(known.where("next_step < 0").select(jumped.columns).union(jumped).coalesce(tasks))
    return known


def measure_subtrees(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` of their subtrees, each node included.

    ``nodes`` has ``conv_id`` and ``depth``, which name a node, ``parent_conv`` (null for the
    root), ``n_children``, ``first_child``, the smallest conversation of a child, and ``own_saved``.

    The Euler tour enters and leaves every node once. Nodes are sorted so that most arcs
    lie next to their successor, and each task joins its arcs to segments of the tour.
    The segments are ranked over all tasks. A subtree's sums are the difference between
    the sums behind the two arcs of its top.
    """
    laid = in_order(nodes, "parent_conv", "depth", "conv_id")
    firsts = sorted(map(tuple, laid.groupBy(F.shiftright("at", 33)).agg(F.min_by(F.struct("parent_conv", "depth", "conv_id"), "at")).collect()))  # a row per task
    following = {part: tuple(row) for (part, _), (_, row) in zip(firsts, firsts[1:])}
    passed = [f for f in laid.schema if f.name not in ("at", "first_child")]
    kept = [f.name for f in passed]

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def join(rows: pd.DataFrame, after: tuple | None) -> pd.DataFrame:
            parents, depth = rows["parent_conv"].astype("Int64"), rows["depth"]
            sibling = np.r_[rows["conv_id"].to_numpy()[1:], after[2] if after else 0]
            alike = [(p, d) for p, d in zip(parents, depth)]
            alike.append(after[:2] if after else (None, -1))
            has = np.array([d > 0 and (p, d) == follower for (p, d), follower in zip(alike, alike[1:])], bool)
            filled = rows.assign(parent_conv=parents.fillna(0).astype("int64"), first_child=rows["first_child"].astype("Int64").fillna(0).astype("int64"))
            return _tour_segments(filled, sibling, has)[kept + arcs].assign(parent_conv=parents)

        held = None
        for batch in batches:
            if held is not None:
                top = batch.iloc[0]
                yield join(held, (None if pd.isna(top["parent_conv"]) else int(top["parent_conv"]), int(top["depth"]), int(top["conv_id"])))
            held = batch
        if held is not None:
            yield join(held, following.get(int(held["at"].iloc[0]) >> 33))

    arcs = [f"{side}_{field}" for side in ("enter", "leave") for field in ARC_FIELDS]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in passed] + [f"{a} long" for a in arcs])
    toured = cut(laid.mapInPandas(segments, schema))
    heads = [toured.where(f"{side}_next_step <> {INSIDE}").selectExpr(
        f"{side}_conv AS conv", f"{side}_step AS step", f"{side}_next_conv AS next_conv", f"{side}_next_step AS next_step",
        f"{side}_all_leaves AS leaves", f"{side}_all_saved AS saved") for side in ("enter", "leave")]
    behind = broadcast_if_small(_rank_segments(heads[0].union(heads[1])))
    one = "enter_conv = leave_conv AND enter_step = leave_step"
    inside = toured.where(one).select(*kept, (F.col("leave_leaves") - F.col("enter_leaves")).alias("n_leaves"), (F.col("leave_saved") - F.col("enter_saved")).alias("saved_tokens"))
    across = toured.where(f"NOT ({one})")
    for side in ("enter", "leave"):
        across = across.join(behind.selectExpr(f"conv AS {side}_conv", f"step AS {side}_step", f"leaves AS {side}_l", f"saved AS {side}_s"), [f"{side}_conv", f"{side}_step"])
    return inside.union(across.selectExpr(*kept, "(enter_l - enter_leaves) - (leave_l - leave_leaves)", "(enter_s - enter_saved) - (leave_s - leave_saved)"))


def _id_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted ids joined by commas, up to ``IDS_AT_ONCE`` to a row."""
    for batch in batches:
        group = [batch["name"], batch.groupby("name").cumcount() // IDS_AT_ONCE]
        yield batch.groupby(group, sort=False).agg(name=("name", "first"), least=("conv_id", "first"), ids=("conv_id", lambda ids: ",".join(map(str, ids))))


def _digest_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest per name over its lists in order, fed to the hash piece by piece."""
    current, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["name"], batch["ids"]):
            if name == current:
                digest.update(b",")
            else:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["name", "ends_sha256"])
    if current is not None:
        yield pd.DataFrame({"name": [current], "ends_sha256": [digest.hexdigest()]})


def digest_ends(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the comma-joined ascending ids that end at each prefix ``name``.

    Tasks that share a prefix's ids send short lists of them; only these lists, not the
    rows, meet in the task that feeds them to the hash.
    """
    sorted_ends = ends.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    return (sorted_ends.mapInPandas(_id_lists, "name binary, least long, ids string").repartition("name").sortWithinPartitions("name", "least").mapInPandas(_digest_lists, "name binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings that the conversations have, one row per distinct beginning.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``,
    null first, and where that is equal by a hash of role and text. ``conversations`` may
    name further ids in ``conv_id`` that have no turn. Null roles and texts count as empty, rows
    without an id are left out, repeated rows are turns of their own. Other columns are not read.

    Returns ``conv_id``, the smallest id that begins this way, ``depth`` in turns, from the root
    at 0, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``, the words that
    need not be computed again if every beginning below is shared, ``ends_sha256``, a digest of
    the ids that end here, and ``prefix``, a name for the beginning that equal ones share.
    Without conversations there is no row.
    """
    told = F.concat_ws(":", F.length(F.coalesce("role", F.lit(""))), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.unhex(F.md5(told)).alias("digest"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("words"))
    root = F.lit(ROOT.to_bytes(16, "big"))
    paths = cut(name_prefixes(rows))
    ids = paths.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    tops = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("name"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("words"))
    paths = paths.union(tops)
    nodes = cut(paths.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
                                          F.min("parent").alias("parent"), F.min("words").alias("words")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"), F.min("conv_id").alias("first_child"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv"))
    linked = (nodes.join(children, "name", "left").join(parents, "parent", "left")
              .select("name", "conv_id", "depth", "parent_conv", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "first_child",
                      ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved")))
    ends = digest_ends(paths.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name")))
    return measure_subtrees(linked).join(ends, "name", "left").select(
        "conv_id", "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), F.lower(F.hex("name")).alias("prefix"))

"""The trie of conversation prefixes, with sums over every subtree.

Conversations that begin with the same turns share the nodes for these turns, as
they would share a cache of computed prefixes.  How many conversations end below a
node, and how many words sharing saves there, are sums over subtrees of any depth
and width.  The Euler-tour technique finds them without walking the trie: a tour
enters and leaves every node once, its arcs are ranked as a list, and a subtree is
what lies between two places of the tour.

1. A prefix is known by its length and two hashes, each the exclusive or of the
   hashes of its turns with their places.
2. A node takes the smallest conversation that has it as its name, together with
   its depth.  Nodes of one name are a path downwards.  The tour follows this path
   first, so that it runs without a turn off from where the path starts to where
   other children wait.  Only such *runs* of arcs are ranked, about two for each
   distinct conversation.
3. Runs are ranked by pointer jumping: in each step every run adds the sums of the
   run it points to, and points where that one does.  The steps grow with the
   logarithm of the number of runs, and each step is a written table.
4. The sums at the two arcs of a node, one taken from the other, give its subtree.

Children are linked within cells of bounded size, as a common first turn may have
a large part of all conversations below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdure.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Children of one node that a task links at a time, about.
CELL_ROWS = 1000
NODE = ["depth", "x", "y"]
#: What is summed over subtrees.
SUMS = ["leaves", "saved_tokens"]


def prefixes(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """``(conv_id, depth, x, y, up_x, up_y, words, last)``: each conversation's
    prefixes with one turn or more, the hashes of the prefix above, the words of
    the last turn, and whether it is the whole conversation."""
    own = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv_id"), F.col(order).alias("at"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    own = own.select("conv_id", "at", F.xxhash64("role", "text").alias("turn"), F.xxhash64("text", "role", F.lit(1)).alias("other"), F.regexp_count("text", F.lit(WORD)).alias("words"), "role", "text")
    of = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("at"), "role", "text")
    own = own.withColumn("depth", F.row_number().over(of)).withColumn("last", F.lead(F.lit(False), 1, True).over(of)).drop("role", "text")
    own = own.withColumns({"dx": F.xxhash64("depth", "turn"), "dy": F.xxhash64("other", "depth")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    own = own.withColumns({"x": F.bit_xor("dx").over(so_far), "y": F.bit_xor("dy").over(so_far)})
    return own.select("conv_id", *NODE, F.col("x").bitwiseXOR(F.col("dx")).alias("up_x"), F.col("y").bitwiseXOR(F.col("dy")).alias("up_y"), "words", "last")


def trie_nodes(found: DataFrame, members: DataFrame) -> DataFrame:
    """One row a node: ``conv_id`` (its smallest member), ``depth``, its hashes,
    ``parent_conv_id``, ``n_convs`` and ``own_saved``, the words that its last
    turn does not repeat."""
    nodes = found.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.max("up_x").alias("up_x"), F.max("up_y").alias("up_y")
    )
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(F.lit(0).alias("depth"), zero.alias("x"), zero.alias("y"), "conv_id", "n_convs", F.lit(0).alias("words"), zero.alias("up_x"), zero.alias("up_y"))
    nodes = stored(nodes.unionByName(root), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, ["depth", "up_x", "up_y"], "left").select(
        "conv_id", *NODE, "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("own_saved")
    )


def tour_runs(nodes: DataFrame) -> DataFrame:
    """The tour as a list of runs: ``(conv_id, at, next_conv, next_at, arcs, leaves,
    saved_tokens)``.

    ``at`` is -1 for the run that enters a path, and else the depth of the node
    that the run leaves first, which has children of other names.  The last run
    has no next one.
    """
    # Children of other names, each linked to the next one, first within cells.
    side = nodes.where("parent_conv_id != conv_id").select(F.col("parent_conv_id").alias("up"), F.col("depth").alias("top"), "conv_id")
    side = side.withColumn("cell", F.pmod(F.xxhash64("conv_id"), F.lit(1 + nodes.count() // CELL_ROWS)))
    firsts = side.groupBy("up", "top", "cell").agg(F.min("conv_id").alias("first"))
    firsts = stored(firsts.withColumn("then", F.lead("first").over(Window.partitionBy("up", "top").orderBy("cell"))), "first-children")
    after = F.lead("conv_id").over(Window.partitionBy("up", "top", "cell").orderBy("conv_id"))
    side = side.withColumn("after", after).join(firsts.drop("first"), ["up", "top", "cell"]).withColumn("after", F.coalesce("after", "then"))
    # The path's first node: where it hangs, and which path is next to it.
    heads = side.select("conv_id", F.col("top").alias("depth"), F.col("up").alias("hangs_on"), "after")
    forks = firsts.groupBy(F.col("up").alias("conv_id"), (F.col("top") - 1).alias("depth")).agg(F.min_by("first", "cell").alias("child"))

    path = Window.partitionBy("conv_id").orderBy("depth")
    whole = path.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    above = path.rowsBetween(Window.unboundedPreceding, -1)
    placed = nodes.select("conv_id", "depth", "own_saved").join(forks, ["conv_id", "depth"], "left").join(heads, ["conv_id", "depth"], "left")
    fork = F.when(F.col("child").isNotNull(), F.col("depth"))
    placed = placed.select(
        "*",
        F.min("depth").over(whole).alias("top"),
        F.max("depth").over(whole).alias("bottom"),
        F.sum("own_saved").over(whole).alias("saved"),
        F.max("hangs_on").over(whole).alias("up"),
        F.max("after").over(whole).alias("next_path"),
        F.max(fork).over(whole).alias("last_fork"),
        F.max_by("child", fork).over(whole).alias("last_child"),
        F.max(fork).over(above).alias("fork_above"),
        F.max_by("child", fork).over(above).alias("child_above"),
    )

    def run(at: Column, fork: str, child: str, arcs: Column, leaves: Column, saved: Column) -> list[Column]:
        """A run goes up to the next fork and into its first child, or to the top
        and on to the next path, or else out of the node that the path hangs on."""
        goes_in = F.col(fork).isNotNull()
        on = F.coalesce(F.when(goes_in, F.col(child)), "next_path")
        return [
            F.col("conv_id"),
            at.alias("at"),
            F.coalesce(on, "up").alias("next_conv"),
            F.when(on.isNotNull(), F.lit(-1)).otherwise(F.col("top") - 1).alias("next_at"),
            arcs.cast("long").alias("arcs"),
            leaves.cast("long").alias("leaves"),
            saved.cast("long").alias("saved_tokens"),
        ]

    entered = F.col("bottom") - F.col("top") + 1
    goes_up = F.col("bottom") - F.coalesce(F.col("last_fork"), F.col("top") - 1)
    # A path whose last node has no child but may have forks above has one leaf.
    leaf = F.coalesce(F.col("last_fork") < F.col("bottom"), F.lit(True)).cast("long")
    enter = placed.where("depth = top").select(run(F.lit(-1), "last_fork", "last_child", entered + goes_up, leaf, F.col("saved")))
    leave = placed.where("child is not null").select(
        run(F.col("depth"), "fork_above", "child_above", F.col("depth") - F.coalesce(F.col("fork_above"), F.col("top") - 1), F.lit(0), F.lit(0))
    )
    return enter.union(leave)


def ranked(runs: DataFrame) -> DataFrame:
    """``runs`` with the sums of ``arcs`` and of each of ``SUMS`` from the run to
    the end of the list, in place of the run's own."""
    sums = ["arcs", *SUMS]
    now = stored(runs, "tour")
    while now.where("next_conv is not null").limit(1).count():
        then = now.select(F.col("conv_id").alias("next_conv"), F.col("at").alias("next_at"), F.col("next_conv").alias("far_conv"), F.col("next_at").alias("far_at"), *[F.col(s).alias(f"more_{s}") for s in sums])
        open_ = now.where("next_conv is not null").join(then, ["next_conv", "next_at"])
        open_ = open_.select("conv_id", "at", F.col("far_conv").alias("next_conv"), F.col("far_at").alias("next_at"), *[(F.col(s) + F.col(f"more_{s}")).alias(s) for s in sums])
        now = stored(open_.unionByName(now.where("next_conv is null")), "tour")
    return now.select("conv_id", "at", *sums)


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """``(conv_id, depth, enter, leave, leaves, saved_tokens)`` for every node: the
    places of its two arcs in the tour, from 0, and the sums over its subtree."""
    runs = ranked(tour_runs(nodes))
    length = 2 * nodes.count()
    rows = nodes.select("conv_id", "depth", F.lit(1).alias("kind"), "own_saved", *[F.lit(None).cast("long").alias(c) for c in ("arcs", *SUMS)])
    rows = rows.union(runs.select("conv_id", "at", F.when(F.col("at") < 0, 0).otherwise(2), F.lit(0).cast("long"), "arcs", *SUMS))
    path = Window.partitionBy("conv_id").orderBy("depth", "kind")
    above, below = path.rowsBetween(Window.unboundedPreceding, -1), path.rowsBetween(1, Window.unboundedFollowing)
    # From the node's own arc to the end of the tour, and from the run that leaves
    # the nearest fork at or below the node.  Without one, only the path is below.
    at_top = {c: F.first(c, ignorenulls=True).over(path.rowsBetween(Window.unboundedPreceding, 0)) for c in ("arcs", *SUMS)}
    at_fork = {c: F.first(c, ignorenulls=True).over(below) for c in ("arcs", *SUMS)}
    nodes_above = F.count(F.when(F.col("kind") == 1, 1)).over(above)
    nodes_below = F.count(F.when(F.col("kind") == 1, 1)).over(below)
    fork = F.min(F.when(F.col("kind") == 2, F.col("depth"))).over(path.rowsBetween(0, Window.unboundedFollowing))
    enter = F.lit(length) - at_top["arcs"] + nodes_above
    leave = F.when(fork.isNull(), enter + 2 * nodes_below + 1).otherwise(F.lit(length) - at_fork["arcs"] + fork - F.col("depth"))
    saved_above = F.coalesce(F.sum("own_saved").over(above), F.lit(0))
    saved_below = F.sum("own_saved").over(path.rowsBetween(0, Window.unboundedFollowing))
    out = rows.select(
        "conv_id",
        "depth",
        "kind",
        enter.alias("enter"),
        leave.alias("leave"),
        F.when(fork.isNull(), F.lit(1)).otherwise(at_top["leaves"] - at_fork["leaves"]).cast("long").alias("leaves"),
        F.when(fork.isNull(), saved_below).otherwise(at_top["saved_tokens"] - saved_above - at_fork["saved_tokens"]).alias("saved_tokens"),
    )
    return out.where("kind = 1").drop("kind")


def digests_of_ends(found: DataFrame, empty: DataFrame) -> DataFrame:
    """``(depth, x, y, ends_sha256)``: the SHA-256 of the ids of the conversations
    that end at a node, ascending and joined by commas; nodes where none ends are
    left out.

    Ids are sorted and joined in many tasks; one task a node reads the joined
    pieces in turn, without holding them.
    """
    zero = F.lit(0).cast("long")
    ends = found.where("last").select(*NODE, "conv_id").union(empty.select(F.lit(0), zero, zero, "conv_id"))
    pieces = ends.repartitionByRange(*NODE, "conv_id").withColumn("part", F.spark_partition_id())
    pieces = pieces.groupBy(*NODE, "part").agg(F.min("conv_id").alias("first"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, node, sha, done = [*NODE, "ends_sha256"], None, None, []
        for batch in batches:
            for *this, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")], strict=True):
                if this == node:
                    sha.update(b",")
                else:
                    if node:
                        done.append([*node, sha.hexdigest()])
                    node, sha = this, hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema=shape)
                done = []
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, [*node, sha.hexdigest()], strict=True))], schema=shape)

    shape = pa.schema([("depth", pa.int32()), ("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
    in_turn = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return in_turn.mapInArrow(digest, "depth int, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row a node of the trie: ``conv_id`` (the smallest conversation that
    begins with the node's turns), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens``, ``ends_sha256``, and the places
    ``enter`` and ``leave`` of its arcs in the tour.

    A node's subtree are the nodes that the tour enters between these places.
    Turns are ordered by ``order``, null first, ties by role and text.  A null
    role or text is empty.  ``members`` (``key``) may name conversations without
    turns; they belong to the root.  Turns without a key belong to no
    conversation.  Without conversations there is no node.  Other columns are not
    read.
    """
    found = stored(prefixes(turns, key, order, role, text), "prefixes")
    members = (turns if members is None else members).select(F.col(key).cast("long").alias("conv_id")).where("conv_id is not null")
    members = members.union(found.select("conv_id")).distinct()
    nodes = stored(trie_nodes(found, members), "trie")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    ends = digests_of_ends(found, members.join(found.select("conv_id"), "conv_id", "left_anti"))
    out = nodes.join(children, ["conv_id", "depth"], "left").join(subtree_sums(nodes), ["conv_id", "depth"]).join(ends, NODE, "left")
    return out.select(
        "conv_id",
        F.col("depth").cast("long"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        "enter",
        "leave",
    )

"""Graph computations over the step-order closure of jobs.

Each runs for all jobs at once as an iterative DataFrame computation: one
round is a join of what the last round found with what is known plus an
anti-join against what is already known, and every round is checkpointed to
reliable storage (a written table, read back as a plain scan) so neither
the lineage nor the plan grows however many rounds a long chain needs.  The
loop ends when a round discovers nothing; the driver only sees one
emptiness check per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.session import cut_plan


def direct_edges(closure: DataFrame, links: DataFrame) -> DataFrame:
    """Depth-1 closure rows whose parent and child are links of the same
    non-null job: ``(id_dag, parent, child)``, distinct."""
    l_par = links.select(F.col("id").alias("parent"), F.col("id_dag").alias("_pd"))
    l_chi = links.select(F.col("id").alias("child"), F.col("id_dag").alias("_cd"))
    return (
        closure.where(F.col("depth") == 1).select("parent", "child")
        .join(l_par, "parent").join(l_chi, "child")
        .where(F.col("_pd").isNotNull() & (F.col("_pd") == F.col("_cd")))
        .select(F.col("_pd").alias("id_dag"), "parent", "child")
        .distinct()
    )


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """All ``(id_dag, parent, child, depth)`` with a path of one or more
    direct edges from parent to child; ``depth`` is the fewest edges.

    Pairs with ``parent == child`` mark links on a cycle.  Path doubling:
    after round ``k`` the known pairs are exactly those at distance at most
    ``2**k``, each at its exact distance.  A pair first found in round
    ``k + 1`` (distance in ``(2**k, 2**(k+1)]``) splits on its shortest path
    into a pair at distance exactly ``2**k``, found in round ``k``, and a
    known pair, so each round joins only the last round's new pairs with all
    known pairs, keeps the shortest candidate and drops what is known.  A
    chain of ``n`` links needs about ``log2(n)`` rounds instead of ``n``.
    """
    first = cut_plan(edges.select("id_dag", "parent", "child", F.lit(1).cast("long").alias("depth")))
    # Known pairs are the union of the written rounds: each round is
    # written once and never recomputed.
    rounds_found = [first]
    newest = first
    while True:
        known = _union(rounds_found)
        tail = known.select(F.col("parent").alias("_via"), F.col("child").alias("_to"), F.col("depth").alias("_d2"))
        grown = (
            newest.join(tail, newest["child"] == tail["_via"])
            .select("id_dag", "parent", F.col("_to").alias("child"), (F.col("depth") + F.col("_d2")).alias("depth"))
            .groupBy("id_dag", "parent", "child").agg(F.min("depth").alias("depth"))
            .join(known.select("parent", "child"), ["parent", "child"], "left_anti")
            .select("id_dag", "parent", "child", "depth")
        )
        grown = cut_plan(grown)
        if grown.isEmpty():
            break
        rounds_found.append(grown)
        newest = grown
    return _union(rounds_found)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _spread(df: DataFrame) -> DataFrame:
    """``df`` for a join in one of many rounds: both sides are shuffled.

    Spark would broadcast a small table, which first goes to the driver, and so the driver would get it once in every round.
    """
    return df.hint("merge")


def peel(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take away, round after round, the edges of links that wait for nothing.

    Returns ``(parent, child, level)``, where ``level`` is the number of edges on the longest path to the
    parent, and the edges that stay: those of links on or after a cycle.  Every edge is written
    in as many rounds as its parent's level, so the longest path sets the number of rounds.
    """
    rounds, level = [], 0
    rest = edges.select("parent", "child")
    while True:
        waiting = rest.select(F.col("child").alias("_waits")).distinct()
        flagged = cut_plan(rest.join(_spread(waiting), rest["parent"] == waiting["_waits"], "left").select(
            "parent", "child", F.col("_waits").isNull().alias("free")))
        free = flagged.where("free").select("parent", "child", F.lit(level).alias("level"))
        rest = flagged.where("NOT free").select("parent", "child")
        rounds.append(free)
        if free.isEmpty() or rest.isEmpty():
            return _union(rounds), rest
        level += 1


def circles(nexts: DataFrame) -> DataFrame:
    """The circles of a table in which every ``link_id`` has one ``next`` link of the table:
    ``link_id`` and ``first``, the lowest link of its circle.

    Each round doubles the length of the jumps.  In the end every jump lands on a circle and
    has passed all of it.
    """
    jumps = cut_plan(nexts.select("link_id", "next", F.least("link_id", "next").alias("first")))
    landed = None
    while True:
        far = jumps.select(F.col("link_id").alias("next"), F.col("next").alias("_next"), F.col("first").alias("_first"))
        grown = cut_plan(jumps.join(_spread(far), "next").select(
            "link_id", F.col("_next").alias("next"), F.least("first", "_first").alias("first"), (F.col("_first") < F.col("first")).alias("_lower")))
        lower, ends = grown.agg(F.count_if("_lower"), F.count_distinct("next")).first()
        jumps = grown.select("link_id", "next", "first")
        if not lower and ends == landed:
            return jumps.join(_spread(jumps.select(F.col("next").alias("link_id")).distinct()), "link_id", "left_semi").select("link_id", "first")
        landed = ends


def cyclic_groups(edges: DataFrame) -> DataFrame:
    """Links that can reach each other: ``link_id`` and ``first_link``, the lowest link of its group.

    Once all links that wait for no circle are peeled off, every other link has a predecessor.  Each picks one by
    chance, which makes at least one circle; a circle becomes a single link, and so on until
    nothing is left.  Only groups of two or more links are returned.
    """
    members, seed = None, 0
    _, rest = peel(edges.where("parent != child"))
    while not rest.isEmpty():
        seed += 1
        nexts = rest.groupBy(F.col("child").alias("link_id")).agg(F.min_by("parent", F.xxhash64("parent", "child", F.lit(seed))).alias("next"))
        found = cut_plan(circles(nexts))
        if members is None:
            members = found.select("link_id", F.col("first").alias("first_link"))
        else:
            now = found.select(F.col("link_id").alias("first_link"), F.col("first"))
            members = members.join(_spread(now), "first_link", "left").select("link_id", F.coalesce("first", "first_link").alias("first_link"))
            members = members.unionByName(found.join(_spread(members), "link_id", "left_anti").select("link_id", F.col("first").alias("first_link")))
        members = cut_plan(members)
        one, other = (found.select(F.col("link_id").alias(end), F.col("first").alias(f"_{end}")) for end in ("parent", "child"))
        merged = rest.join(_spread(one), "parent", "left").join(_spread(other), "child", "left").select(
            F.coalesce("_parent", "parent").alias("parent"), F.coalesce("_child", "child").alias("child"))
        _, rest = peel(merged.where("parent != child").distinct())
    return edges.select(F.col("parent").alias("link_id"), F.col("parent").alias("first_link")).limit(0) if members is None else members


def reached_from(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Every ``(source, link_id)`` with a path from one of the source's own links in ``sources``; these count as reached."""
    seen = cut_plan(sources.select("source", "link_id", F.lit(True).alias("new")).distinct())
    while not seen.where("new").isEmpty():
        step = seen.where("new").join(_spread(edges.select(F.col("parent").alias("link_id"), "child")), "link_id")
        both = seen.withColumn("new", F.lit(False)).unionByName(step.select("source", F.col("child").alias("link_id"), "new"))
        seen = cut_plan(both.groupBy("source", "link_id").agg(F.every("new").alias("new")))
    return seen.drop("new")


def run_levels(links: DataFrame, edges: DataFrame) -> DataFrame:
    """Run level of every link of a job: 0 without direct predecessors, else
    one more than the highest level among them, i.e. the edge count of the
    longest path ending at the link.  Links on or after a cycle get no
    level; ``in_cycle`` marks the links on one.
    """
    peeled, rest = peel(edges)
    levels = peeled.groupBy(F.col("child").alias("link_id")).agg((F.max("level") + 1).alias("_level"))
    preds = edges.groupBy(F.col("child").alias("link_id")).agg(F.count(F.lit(1)).alias("predecessors"))
    after = rest.select(F.col("child").alias("link_id"), F.lit(True).alias("_after")).distinct()
    loops = edges.where("parent = child").select(F.col("parent").alias("link_id"))
    cyclic = cyclic_groups(rest).select("link_id").unionByName(loops).distinct().withColumn("_cyclic", F.lit(True))
    return (
        links.where(F.col("id_dag").isNotNull()).select("id_dag", F.col("id").alias("link_id"))
        .join(levels, "link_id", "left").join(preds, "link_id", "left").join(after, "link_id", "left").join(cyclic, "link_id", "left")
        .select(
            "id_dag", "link_id", F.when(F.col("_after").isNull(), F.coalesce("_level", F.lit(0))).cast("int").alias("level"),
            F.coalesce("predecessors", F.lit(0)).cast("long").alias("predecessors"), F.coalesce("_cyclic", F.lit(False)).alias("in_cycle")))


def rewired_pairs(reach: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """How ``reachable_pairs`` changes when the edges do: ``(id_dag, parent, child, depth_before, depth_after)``.

    ``reach`` belongs to the edges ``before``.  Only two kinds of pairs can change: those with a shortest path over a
    removed edge, which are worked out anew, and those that an added edge brings closer.  All others keep
    their depth.  A missing path is a NULL depth.
    """
    def without(a: DataFrame, b: DataFrame) -> DataFrame:
        return a.join(b.select("parent", "child"), ["parent", "child"], "left_anti").select("id_dag", "parent", "child")

    # Pairs whose depth is that of a path over a removed edge.
    removed = without(before, after)
    to_edge = reach.select(F.col("parent").alias("a"), F.col("child").alias("parent"), F.col("depth").alias("_before"))
    from_edge = reach.select(F.col("parent").alias("child"), F.col("child").alias("b"), F.col("depth").alias("_after"))
    heads = removed.join(to_edge, "parent").select("a", "child", (F.col("_before") + 1).alias("length")).unionByName(
        removed.select(F.col("parent").alias("a"), "child", F.lit(1).cast("long").alias("length")))
    heads = heads.groupBy("a", "child").agg(F.min("length").alias("length"))
    over = heads.join(from_edge, "child").select(F.col("a").alias("parent"), F.col("b").alias("child"), (F.col("length") + F.col("_after")).alias("depth"))
    over = over.unionByName(heads.select(F.col("a").alias("parent"), "child", F.col("length").alias("depth")))
    lost = cut_plan(reach.join(over.distinct(), ["parent", "child", "depth"], "left_semi").select("id_dag", "parent", "child", "depth"))
    kept = cut_plan(reach.join(lost.select("parent", "child"), ["parent", "child"], "left_anti").select("id_dag", "parent", "child", "depth"))

    # Their first new guess: one edge, then a pair that has kept its depth.
    first = after.select("parent", F.col("child").alias("_via"))
    tail = kept.select(F.col("parent").alias("_via"), "child", (F.col("depth") + 1).alias("depth"))
    guesses = lost.select("id_dag", "parent", "child").join(first, "parent").join(tail, ["_via", "child"])
    found = guesses.select("id_dag", "parent", "child", "depth").unionByName(
        without(after, before).withColumn("depth", F.lit(1).cast("long")))
    rounds = [kept]
    while True:
        # A pair is news if it is new or shorter than what is known; news meets all known pairs on both sides.
        known = _union(rounds)
        shortest = known.groupBy("parent", "child").agg(F.min("depth").alias("_known"))
        news = cut_plan(
            found.groupBy("id_dag", "parent", "child").agg(F.min("depth").alias("depth")).join(shortest, ["parent", "child"], "left")
            .where("_known IS NULL OR depth < _known").select("id_dag", "parent", "child", "depth"))
        if news.isEmpty():
            break
        rounds.append(news)
        known = _union(rounds)

        def joined(head: DataFrame, tail: DataFrame) -> DataFrame:
            tail = tail.select(F.col("parent").alias("_via"), F.col("child").alias("_to"), F.col("depth").alias("_more"))
            return head.join(tail, head["child"] == tail["_via"]).select(
                "id_dag", "parent", F.col("_to").alias("child"), (F.col("depth") + F.col("_more")).alias("depth"))

        found = joined(news, known).unionByName(joined(known, news))
    new = _union([kept.limit(0), *rounds[1:]]).groupBy("id_dag", "parent", "child").agg(F.min("depth").alias("depth_after"))
    touched = new.select("id_dag", "parent", "child").unionByName(lost.select("id_dag", "parent", "child")).distinct()
    return (
        touched.join(reach.select("parent", "child", F.col("depth").alias("depth_before")), ["parent", "child"], "left")
        .join(new.drop("id_dag"), ["parent", "child"], "left")
        .where(~F.col("depth_before").eqNullSafe(F.col("depth_after")))
        .select("id_dag", "parent", "child", "depth_before", "depth_after"))


def connected_parts(links: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected connected parts of each job's links: ``part_id`` is the
    lowest link id of the part.  Minimum-label propagation with pointer
    jumping: each round moves every label one hop along the edges and then
    replaces a link's label by its label's own label.  A label is always a
    link of the same part and never grows, so the fixed point is the part's
    lowest id; jumping shortens long chains to far fewer rounds than hops.
    Rounds stop when no label changes."""
    nodes = links.where(F.col("id_dag").isNotNull()).select("id_dag", F.col("id").alias("link_id"))
    both = edges.select(F.col("parent").alias("a"), F.col("child").alias("b")).unionByName(
        edges.select(F.col("child").alias("a"), F.col("parent").alias("b"))
    ).distinct()
    both = cut_plan(both)
    label = cut_plan(nodes.select("link_id", F.col("link_id").alias("part_id")))
    while True:
        offered = both.join(label.select(F.col("link_id").alias("a"), F.col("part_id").alias("_l")), "a").groupBy(
            F.col("b").alias("link_id")
        ).agg(F.min("_l").alias("_best"))
        hop = cut_plan(label.join(offered, "link_id", "left").select(
            "link_id", F.col("part_id").alias("_was"),
            F.least("part_id", F.coalesce("_best", "part_id")).alias("part_id"),
        ))
        jump = hop.select(F.col("link_id").alias("_to"), F.col("part_id").alias("_far"))
        nxt = hop.join(jump, hop["part_id"] == jump["_to"], "left").select(
            "link_id", F.least("part_id", F.coalesce("_far", "part_id")).alias("part_id"), "_was",
        ).select("link_id", "part_id", (F.col("part_id") < F.col("_was")).alias("_moved"))
        nxt = cut_plan(nxt)
        if nxt.where("_moved").isEmpty():
            break
        label = nxt.select("link_id", "part_id")
    sizes = label.groupBy("part_id").agg(F.count(F.lit(1)).alias("part_size"))
    return nodes.join(label, "link_id").join(sizes, "part_id").select("id_dag", "link_id", "part_id", "part_size")

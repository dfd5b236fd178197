"""Graph algorithms over the credit graph, as iterated DataFrame jobs.

People are linked when credited on the same title. The person-person graph is
never materialised for components and distances: components link each title's people to
one of them, distances run on the bipartite person-title graph, and both have as many
links as there are credits. The loop state is stored in the session's shared checkpoint
folder every round, so lineage stays one round deep and a lost executor costs at most
that round. Every loop runs until its result stands still.

Distances and PageRank cache the static links in the layout of each join key, so a round
never shuffles these. The links of a person with very many of them are cut into
pieces that lie in different partitions, and the person's state is repeated for each piece.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.session import working_partitions
from filmlake.storage.fs import work_root
from filmlake.storage.scratch import Stored, freeing_shuffles, in_small_tasks, store

#: Pieces of links that an even partition holds, for people whose links are cut.
PIECES_EACH = 32


def _checkpoint(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _laid_out_by(df: DataFrame, *cols: str, lists: str = "") -> DataFrame:
    """Cache ``df`` hash-partitioned on ``cols`` (a cache keeps its layout, so joins on
    ``cols`` in later rounds shuffle only the other side). Rebuilt from lineage if an
    executor holding it is lost. With ``lists``, a row for each value of ``cols`` lists that
    column's values, under its name with an s."""
    out = df.repartition(working_partitions(df.sparkSession), *cols)
    if lists:
        out = out.groupBy(*cols).agg(F.collect_list(lists).alias(f"{lists}s"))
    out = out.persist()
    out.count()
    return out


def count_pieces(links: DataFrame, key: str) -> DataFrame:
    """Add ``pieces``, the number of pieces that the links of each ``key`` are cut into.

    A piece is a small share of an even partition, so however the pieces fall, partitions stay
    near the mean. Few keys can have more links than that: their table is smaller than
    ``PIECES_EACH`` times the number of partitions, which is why it may be broadcast.
    """
    counts = _checkpoint(links.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    most = max(1, total // (PIECES_EACH * working_partitions(links.sparkSession)))
    crowded = counts.where(F.col("_n") > most).select(key, F.ceil(F.col("_n") / most).alias("_pieces"))
    return links.join(F.broadcast(crowded), key, "left").withColumn(
        "pieces", F.coalesce("_pieces", F.lit(1).cast("bigint"))).drop("_pieces")


def in_pieces(links: DataFrame, key: str, other: str) -> DataFrame:
    """Cache links that have ``pieces``, laid out by ``key`` and the ``piece`` each belongs to."""
    return _laid_out_by(links.withColumn("piece", F.pmod(F.xxhash64(other), "pieces")), key, "piece")


def _for_each_piece(state: DataFrame) -> DataFrame:
    """Repeat each row for every piece of its node's links."""
    return state.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1))).drop("pieces")


def components_of_edges(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's connected component, from (a, b) edges.

    Alternates two rewrites until the edges stand still. *Large star* links every larger
    neighbour of a node to the node's smallest neighbour; *small star* does the same for
    the node and its smaller neighbours. Every component ends as a star around its smallest
    node after a number of rounds that grows with the logarithm of its size, however long
    its chains. Minimums are combined before they are shuffled and stored, so the join that
    hands them back can broadcast them or split a node with very many edges.
    Returns (node, component) for every node that has an edge to another one.
    """
    def rewritten(pairs: DataFrame, larger: bool) -> Stored:
        lowest = store(pairs.groupBy("a").agg(F.min("b").alias("_low")), "lowest")
        low = F.least("a", "_low")
        joined = pairs.join(lowest.df, "a")
        if larger:
            out = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), low.alias("b"))
        else:
            out = joined.select(F.explode(F.array("a", "b")).alias("a"), low.alias("b"))
        edges = store(out.where("a <> b").distinct(), "edges")
        lowest.drop()
        return edges

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    current = store(edges.where("a <> b").select(*down).distinct(), "edges")
    before = mark(current.df)
    while True:
        both = current.df.unionByName(current.df.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = rewritten(both, larger=True)
        small = rewritten(large.df, larger=False)
        current.drop()
        large.drop()
        current, after = small, mark(small.df)
        if after == before:
            return current.df.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.df.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = after


def connected_components(links: DataFrame, node: str = "nconst", via: str = "tconst") -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``links`` holds (node, via) pairs: two nodes are connected when they share a ``via``
    value. Each via value links its nodes to its smallest one, which keeps the edges as few
    as the links. Returns (node, component, size).
    """
    with in_small_tasks(links.sparkSession, links.count()):
        pairs = links.select(F.col(node).alias("a"), F.col(via).alias("v")).distinct()
        centre = store(pairs.groupBy("v").agg(F.min("a").alias("b")), "centres").df
        found = components_of_edges(pairs.where("v is not null").join(centre, "v").select("a", "b"))
        labels = (pairs.where("a is not null").select("a").distinct()
                  .join(found, F.col("a") == F.col("node"), "left")
                  .select("a", F.coalesce("component", "a").alias("component")))
        labels = store(labels, "components").df
        sizes = store(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "sizes").df
        return store(labels.join(sizes, "component").select(
            F.col("a").alias(node), "component", F.col("size").cast("bigint")), "sized-components").df


def hop_distances(links: DataFrame, source: str, node: str = "nconst", via: str = "tconst") -> DataFrame:
    """Fewest links from ``source`` to every reachable node (breadth-first).

    Each round moves the frontier to the via values it touches and back to their
    nodes, dropping nodes already reached. Returns (node, distance).
    """
    edges = links.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    edges = count_pieces(store(edges, "links").df, "n")
    by_node, by_via = in_pieces(edges, "n", "v"), _laid_out_by(edges, "v")
    frontier = store(edges.where(F.col("n") == source).select("n", "pieces").distinct(), "frontier").df
    reached = frontier.select("n", F.lit(0).alias("distance"))
    for d in count(1):
        vias = by_node.join(_for_each_piece(frontier), ["n", "piece"], "left_semi").select("v").distinct()
        nxt = (by_via.join(vias, "v", "left_semi").select("n", "pieces").distinct()
               .join(reached.select("n"), "n", "left_anti"))
        nxt = store(nxt, "frontier").df
        if nxt.limit(1).count() == 0:
            break
        reached = store(reached.unionByName(nxt.select("n", F.lit(d).alias("distance"))), "reached").df
        frontier = nxt
    by_node.unpersist()
    by_via.unpersist()
    return reached.select(F.col("n").alias(node), F.col("distance").cast("int"))


def co_links(links: DataFrame, node: str = "nconst", via: str = "tconst") -> DataFrame:
    """Distinct directed (src, dst) node pairs sharing a via value, both directions.

    Pairs are formed within each via group; a title has a handful of principal
    credits, so this stays linear in the number of credits.
    """
    e = links.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    a, b = e.alias("a"), e.alias("b")
    return (a.join(b, (F.col("a.v") == F.col("b.v")) & (F.col("a.n") != F.col("b.n")))
             .select(F.col("a.n").alias("src"), F.col("b.n").alias("dst")).distinct())


def _spread(neighbours: DataFrame, state: DataFrame, amount: Column) -> DataFrame:
    """Hand ``amount`` of each node to every neighbour; (dst, gain) sums what a node receives.

    Hash joins on the per-node side: the cached lists stream through without a sort, and each
    task holds only its own partition of the amounts.
    """
    gives = _for_each_piece(state.select("src", "pieces", amount.alias("give")))
    return (neighbours.join(gives.hint("shuffle_hash"), ["src", "piece"])
            .select(F.explode("dsts").alias("dst"), "give").groupBy("dst").agg(F.sum("give").alias("gain")))


def pagerank(links: DataFrame, node: str = "nconst", via: str = "tconst", damping: float = 0.85,
             tol: float = 1e-11) -> DataFrame:
    """PageRank of the undirected, unweighted co-link graph.

    s(v) = (1 - d)/N + d * (sum over neighbours u of s(u)/deg(u) + dangling/N), where
    dangling is the score of nodes with no link. No link leads to or from these, so all of
    them have the same score c, known beforehand, and s(v) = c + d * (sum over neighbours).
    The others start at c / (1 - d), which gives every connected group its final sum at once.

    Weighted by 1/deg, these equations are symmetric and positive definite, so conjugate
    gradients solve them, in less than half the rounds that plain iteration takes. The rounds end
    once another plain iteration would change the scores by less than ``tol`` in all (L1).
    Returns (node, score); scores are positive and sum to 1.
    """
    # Numbers take a fraction of the room of ids, in the links and in each round's shuffles.
    nodes = store(links.select(F.col(node).alias("n")).distinct().withColumn(
        "id", F.monotonically_increasing_id()), "nodes").df
    n_nodes = nodes.count()
    numbered = links.select(F.col(node).alias("n"), F.col(via).alias("v")).join(nodes, "n").select("id", "v")
    with freeing_shuffles(links.sparkSession):
        pairs = store(co_links(numbered, "id", "v"), "co-links")
        edges = count_pieces(pairs.df, "src")
        neighbours = _laid_out_by(edges.withColumn("piece", F.pmod(F.xxhash64("dst"), "pieces")), "src", "piece",
                                  lists="dst")
        current = store(edges.groupBy("src", "pieces").agg(F.count(F.lit(1)).alias("deg")), "degrees")
        linked = current.df.count()
        if not linked:
            return nodes.select(F.col("n").alias(node), F.lit(1.0 / max(n_nodes, 1)).alias("score"))
        alone = (1.0 - damping) / (n_nodes - damping * (n_nodes - linked))
        start = alone / (1.0 - damping)

        def after(state: DataFrame, step: str) -> Stored:
            """Store the state with what its column ``step`` brings each node, and drop the state before."""
            gains = _spread(neighbours, state, damping * F.col(step) / F.col("deg"))
            out = store(state.join(gains, F.col("src") == F.col("dst")).drop("dst"), "scores")
            current.drop()
            return out

        current = after(current.df.withColumn("s", F.lit(start)), "s")
        left = alone + F.col("gain") - F.col("s")
        state = current.df.select("src", "pieces", "deg", "s", left.alias("r"), left.alias("p"))
        size, error = _sums(state, F.col("r") * F.col("r") / F.col("deg"), F.abs("r"))
        while error >= tol:
            current = after(state, "p")
            turned = F.col("p") - F.col("gain")
            length = size / _sums(current.df, F.col("p") * turned / F.col("deg"))[0]
            moved = current.df.select("src", "pieces", "deg", (F.col("s") + length * F.col("p")).alias("s"),
                                      (F.col("r") - length * turned).alias("r"), "p")
            before = size
            size, error = _sums(moved, F.col("r") * F.col("r") / F.col("deg"), F.abs("r"))
            state = moved.withColumn("p", F.col("r") + size / before * F.col("p"))
        neighbours.unpersist()
        pairs.drop()
    return nodes.join(state, F.col("id") == F.col("src"), "left").select(
        F.col("n").alias(node), F.coalesce("s", F.lit(alone)).alias("score"))


def _sums(df: DataFrame, *columns: Column) -> tuple[float, ...]:
    return tuple(df.agg(*[F.sum(c) for c in columns]).first())

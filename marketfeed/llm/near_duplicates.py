"""Near-duplicate documents by a chosen-path set similarity join over word shingles.

Every document has the minwise tokens of its shingle set: for each of TOKENS hash functions, the
shingle with the smallest value. Several independent trees branch the documents by tokens that each
node selects, so that similar documents stay together. A node with few documents is a leaf, and all
its documents are compared with each other. Two documents that meet the threshold part in every
tree with a chance of about 3 in a million.

Leaves compare tokens, which is cheap and errs on the side of a match. Only documents that match
another are then compared by their full sets, each once, next to all others it may be linked with.

The more often a large node is branched, the more likely similar documents part in every tree.
Documents of large nodes are therefore also joined by their rarest shingles, of which two sets that
meet the threshold always share one. What the trees have linked already needs no comparison there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marketfeed.llm.components import connected_components
from marketfeed.llm.memory import give_back_memory
from marketfeed.llm.shingles import shingle_sets
from marketfeed.workspace import materialize

TREES = 10
TOKENS = 64
#: A node of at most so many documents is a leaf.
LEAF = 200
#: Every level branches by two tokens. A node that is still large after so many levels is cut into
#: blocks, each of which its smallest id joins.
LEVELS = 5
#: Shingles that are held at once to compare a group of documents in full.
GROUP_SHINGLES = 4_000_000

#: Documents that share a rare shingle are compared in blocks of so many, each block with every other.
BLOCK = 1000
#: Counters by which shingles are ordered, the rarest first.
COUNTERS = 1 << 20
#: Links between documents that are held at once, until those that connect the same ones are dropped.
HELD_LINKS = 1 << 20
#: So many ids can be sent to every task. Then only their documents' texts are moved, not all.
SENT_IDS = 500_000

_multipliers = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each hash function the high half of the smallest value over a set."""
    return np.concatenate([
        (shingles * _multipliers[i : i + 16, None]).min(1) for i in range(0, TOKENS, 16)
    ]).__rshift__(np.uint64(32)).astype(np.uint32).view(np.int32)


def fingerprints(docs: DataFrame, key: str, text: str, k: int) -> DataFrame:
    """(id, n, digest, tokens): size, digest and minwise tokens of each document's shingle set."""

    @F.pandas_udf("n int, digest binary, tokens array<int>")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes, digests, tokens = [], [], []
            for i in range(0, len(texts), 256):
                for s in shingle_sets(texts[i : i + 256].tolist(), k):
                    sizes.append(len(s))
                    digests.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                    tokens.append(minwise_tokens(s) if len(s) else None)
            yield pd.DataFrame({"n": sizes, "digest": digests, "tokens": tokens})
        give_back_memory()

    return docs.select(F.col(key).alias("id"), fingerprint(F.col(text).cast("binary")).alias("_f")).select("id", "_f.*")


def child(node: Column) -> Column:
    """The node that a document goes to from here: the node selects a token, its value the branch."""
    return F.xxhash64(node, F.get("tokens", F.pmod(F.xxhash64(node), F.lit(TOKENS)).cast("int")))


def leaves(prints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, leaf) for every document and tree in which it shares its leaf with another.

    Second, the ids of all documents that some tree branches more than once.
    """
    rows = prints.withColumn("node0", F.explode(F.sequence(F.lit(1), F.lit(TREES)).cast("array<long>")))
    for level in range(LEVELS):
        rows = rows.withColumn(f"node{level + 1}", child(child(F.col(f"node{level}"))))
    rows = rows.drop("tokens", "node0")
    found = []
    for level in range(1, LEVELS + 1):
        node = f"node{level}"
        sizes = rows.groupBy(node).agg(F.count("*").alias("_size"), F.min("id").alias("_first")).where("_size > 1")
        rows = rows.join(sizes, node)
        if level == 1:
            rows = materialize(rows)
            branched = rows.where(F.col("_size") > LEAF).select("id").distinct()
        found.append(rows.where(F.col("_size") <= LEAF).select("id", F.col(node).alias("leaf")))
        large, rows = rows.where(F.col("_size") > LEAF), rows.where(F.col("_size") > LEAF).drop("_size", "_first", node)
    blocks = F.ceil(F.col("_size") / LEAF).cast("int")
    block = lambda i: F.xxhash64(F.col(node), i)
    found.append(large.select("id", block(F.pmod(F.xxhash64("id", node), blocks).cast("int")).alias("leaf")))
    firsts = large.where("id = _first").select("id", node, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_i"))
    found.append(firsts.select("id", block(F.col("_i")).alias("leaf")))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.distinct(), branched


def groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The rows of each key, from batches in the key's order."""
    open_: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            part = batch.iloc[start:end]
            if open_ and open_[-1][key].iloc[-1] != keys[start]:
                yield pd.concat(open_) if len(open_) > 1 else open_[0]
                open_ = []
            open_.append(part)
    if open_:
        yield pd.concat(open_) if len(open_) > 1 else open_[0]


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Batches in the key's order, cut anew so that each holds all rows of its keys."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        keys = rows[key].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if len(keys) and keys[0] != keys[-1] else 0
        if cut:
            yield rows.iloc[:cut]
        rest = rows.iloc[cut:]
    if rest is not None and len(rest):
        yield rest


def star_positions(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions as links of each with the position of the smallest id it is connected to."""
    root = np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = root
    a, b = rank[a], rank[b]
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return order[linked], order[root[linked]]


def stars(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions as links of each id with the smallest one it is connected to."""
    near, first = star_positions(ids, a, b)
    return ids[near], ids[first]


def least_agreement(threshold: float) -> float:
    """The number of tokens in which similar sets agree at least.

    It is 5 standard deviations below what sets at the threshold are expected to agree in, which one
    pair in 100,000 at the very threshold stays under.
    """
    return TOKENS * threshold - 5 * (TOKENS * threshold * (1 - threshold)) ** 0.5


@F.pandas_udf(BinaryType())
def low_bytes(tokens: pd.Series) -> pd.Series:
    """The lowest byte of each token. Sets agree in at least as many of these as in whole tokens."""
    return tokens.map(lambda t: t.astype(np.uint8).tobytes())


def agreeing_links(rows: pd.DataFrame, group: str, least: float, apart: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links between positions that connect all pairs of a group which agree in so many tokens.

    Rows are in the groups' order. Each is compared with the next row, then with the one after that,
    and so on, for all groups at once. Only rows that differ in the column ``apart`` are linked.
    """
    keys, marks = rows[group].to_numpy(), np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(-1, TOKENS)
    kinds = rows[apart].to_numpy() if apart else None
    every = left = np.arange(len(keys))
    found, held = [(every[:0], every[:0])], 0
    for distance in range(1, len(keys)):
        left = left[: np.searchsorted(left, len(keys) - distance)]
        left = left[keys[left] == keys[left + distance]]
        if not len(left):
            break
        a = left if kinds is None else left[kinds[left] != kinds[left + distance]]
        a = a[(marks[a] == marks[a + distance]).view(np.uint8).sum(1, dtype=np.uint8) >= least]
        found.append((a, a + distance))
        held += len(a)
        if held > HELD_LINKS:
            found, held = [star_positions(every, *map(np.concatenate, zip(*found)))], 0
    a, b = map(np.concatenate, zip(*found))
    return a, b


def candidates(prints: DataFrame, leaf: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between documents of a leaf whose tokens agree as far as similar sets' would."""
    least = least_agreement(threshold)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "leaf"):
            yield pd.DataFrame(dict(zip("ab", stars(rows["id"].to_numpy(), *agreeing_links(rows, "leaf", least)))))
        give_back_memory()

    rows = leaf.join(prints.select("id", "marks"), "id")
    return rows.repartition("leaf").sortWithinPartitions("leaf").mapInPandas(compare, "a long, b long")


def similar_pairs(sets: list[np.ndarray], similar) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets for which ``similar(common, size of both together)``."""
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    columns = np.empty(len(order), np.int32)
    columns[order] = np.cumsum(np.concatenate([[False], shingles[1:] != shingles[:-1]]), dtype=np.int32)
    held = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del shingles, order
    counts = np.bincount(columns)
    starts = np.cumsum(counts) - counts
    a, b = [], []
    for i, mine in enumerate(np.split(columns, np.cumsum(sizes)[:-1])):
        n = counts[mine]
        common = np.bincount(held[np.arange(n.sum()) + np.repeat(starts[mine] - (np.cumsum(n) - n), n)], minlength=len(sets))
        near = np.flatnonzero(similar(common, sizes + sizes[i] - common)[:i])
        a.append(near)
        b.append(np.full(len(near), i))
    return np.concatenate(a), np.concatenate(b)


def compared_together(links: DataFrame, groups: DataFrame, prints: DataFrame) -> DataFrame:
    """(id, group) of the documents to compare in full: all that links connect are one group.

    Each text is needed once then. Where links connect too many, the given groups (id, group) are
    compared instead, one by one.
    """
    maybe = connected_components(links)
    sizes = maybe.join(prints.select("id", "n"), "id").groupBy("root").agg(F.sum("n").alias("_shingles"))
    sized = maybe.join(sizes, "root")
    whole = sized.where(F.col("_shingles") <= GROUP_SHINGLES).select("id", F.col("root").alias("group"))
    return whole.union(sized.where(F.col("_shingles") > GROUP_SHINGLES).join(groups, "id").select("id", "group"))


def confirmed(docs: DataFrame, members: DataFrame, percent: int, key: str, text: str, k: int) -> DataFrame:
    """Links (a, b) between documents of one group whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches, "group"):
            if len(group) > 1:
                found = similar_pairs(shingle_sets(group["text"].tolist(), k), lambda common, union: 100 * common >= percent * union)
                a, b = stars(group["id"].to_numpy(), *found)
                if len(a):
                    yield pd.DataFrame({"a": a, "b": b})
        give_back_memory()

    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    members = materialize(members)
    few = members.count() <= SENT_IDS
    rows = (texts.join(F.broadcast(members), "id") if few else members.hint("shuffle_hash").join(texts, "id")).select("group", "id", "text")
    return rows.repartition("group").sortWithinPartitions("group").mapInPandas(compare, "a long, b long")


def rarest_shingles(docs: DataFrame, percent: int, key: str, text: str, k: int) -> DataFrame:
    """(id, rare): of each document so many of its rarest shingles that similar ones share one of them.

    Sets A and B that meet the threshold have ``percent`` % of A in common. Without so many shingles
    but one, A's rarest are left, and they hold the rarest common one. That is true for any order of
    all shingles; this one, by counters that stand out in some part of the documents, puts common ones last.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            texts = batch["text"].tolist()
            for i in range(0, len(texts), 256):
                total += np.bincount(np.concatenate(shingle_sets(texts[i : i + 256], k)) % np.uint64(COUNTERS), minlength=COUNTERS)
        give_back_memory()
        counter = np.flatnonzero(total > 2 * total.mean() + 8)
        yield pd.DataFrame({"counter": counter, "n": total[counter]})

    texts = docs.select(F.col(text).cast("binary").alias("text"))
    counted = texts.mapInPandas(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    common, n = counted["counter"].to_numpy(), counted["n"].to_numpy()

    @F.pandas_udf("array<long>")
    def rarest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = np.zeros(COUNTERS, np.int64)
        counts[common] = n
        for texts in batches:
            yield pd.Series([
                s[np.argsort(counts[s % np.uint64(COUNTERS)], kind="stable")[: len(s) * (100 - percent) // 100 + 1]].view(np.int64)
                for i in range(0, len(texts), 256) for s in shingle_sets(texts[i : i + 256].tolist(), k)
            ])
        give_back_memory()

    # Else Spark seeks them twice where they are exploded: first to leave out empty arrays.
    rarest = rarest.asNondeterministic()
    return docs.select(F.col(key).alias("id"), rarest(F.col(text).cast("binary")).alias("rare"))


def not_linked_yet(prints: DataFrame, rare: DataFrame, linked: DataFrame, threshold: float) -> DataFrame:
    """(id, group, first) of documents that share a rare shingle and may be similar, but aren't linked so far.

    ``first`` is the smallest id that a document may be linked with inside the group.
    """
    least = least_agreement(threshold)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "group"):
            ids, group = rows["id"].to_numpy(), rows["group"].to_numpy()
            near, first = star_positions(ids, *agreeing_links(rows, "group", least, apart="root"))
            alone = np.unique(first)
            near, first = np.concatenate([near, alone]), np.concatenate([first, alone])
            yield pd.DataFrame({"id": ids[near], "group": group[near], "first": ids[first]})
        give_back_memory()

    sized = prints.select("id", "n").join(linked, "id", "left").withColumn("root", F.coalesce("root", "id"))
    rows = materialize(rare.join(sized, "id").select("id", "n", "root", F.explode("rare").alias("shingle")))
    shared = rows.groupBy("shingle").agg(
        F.count("*").alias("_size"), F.sum("n").alias("_shingles"), F.min("root").alias("_low"), F.max("root").alias("_high"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("_members")).where("_low <> _high")
    # Shingles that the same documents share are one.
    shared = shared.groupBy("_members", "_size", "_shingles").agg(F.min("shingle").alias("shingle"))
    blocks = F.ceil(F.greatest(F.col("_size") / BLOCK, 2 * F.col("_shingles") / GROUP_SHINGLES)).cast("int")
    rows = rows.join(shared.select("shingle", blocks.alias("_blocks")), "shingle")
    rows = rows.withColumn("_i", F.pmod(F.xxhash64("id", "shingle"), "_blocks").cast("int"))
    rows = rows.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    rows = rows.select("id", "root", F.xxhash64("shingle", F.least("_i", "_j"), F.greatest("_i", "_j")).alias("group"))
    rows = rows.join(prints.select("id", "marks"), "id")
    return rows.repartition("group").sortWithinPartitions("group").mapInPandas(compare, "id long, group long, first long")


def near_duplicates(docs: DataFrame, percent: int = 85, k: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id of its group.

    Documents are linked if their sets of k-word shingles have at least ``percent`` % of their union
    in common; a group is what links connect. Ids are integers without repeats. Texts that are null
    or hold no word have no shingles and are alone in their group.
    """
    prints = materialize(fingerprints(docs, key, text, k))
    # Equal sets are one class, for which its smallest id stands from here on.
    classes = prints.where("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("tokens").alias("tokens"))
    single = materialize(classes.select(F.col("first").alias("id"), "digest", "copies", "n", "tokens", low_bytes("tokens").alias("marks")))
    leaf, branched = leaves(single.select("id", "tokens"))
    leaf = materialize(leaf)
    members = compared_together(candidates(single, leaf, percent / 100), leaf.withColumnRenamed("leaf", "group"), single)
    linked = connected_components(confirmed(docs, members, percent, key, text, k))
    branched = materialize(branched)
    if n_branched := branched.count():
        # Few documents are picked before their shingles are sought, many afterwards, as that moves less.
        few = n_branched <= SENT_IDS
        some = docs.join(F.broadcast(branched.withColumnRenamed("id", key)), key, "left_semi") if few else docs
        rare = rarest_shingles(some, percent, key, text, k)
        rare = rare if few else rare.join(branched, "id", "left_semi")
        more = materialize(not_linked_yet(single, rare, linked, percent / 100))
        if not more.isEmpty():
            members = compared_together(more.select(F.col("id").alias("a"), F.col("first").alias("b")), more.select("id", "group"), single)
            links = confirmed(docs, members, percent, key, text, k)
            linked = connected_components(links.union(linked.select("id", "root")))
    firsts = single.where("copies > 1").select("digest", F.col("id").alias("_first"))
    out = prints.select("id", "n", "digest").join(firsts, "digest", "left").withColumn("_first", F.coalesce("_first", "id"))
    out = out.join(linked.select(F.col("id").alias("_first"), "root"), "_first", "left")
    return out.select(F.col("id").alias(key), F.col("n").cast("long").alias("n_shingles"), F.coalesce("root", "_first").alias("component_id"))

"""Documents whose word n-grams overlap, by a grouped prefix join.

Similar sets share one of their rarest members: with n shingles and a Jaccard similarity of t, at least one of
the n - ceil(t * n) + 1 shingles that the fewest documents have.  So documents meet only in those prefixes.
Shingles of a single document can't meet anything and are dropped; documents that then have the same prefix and
size form one group, and group pairs are filtered by size and position before their members are compared.

Large groups of copies would still give all their pairs.  Therefore every document is first compared with one
central document that shares its prefix.  Only documents that are not connected after that are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .corpus import document_key, join_side, stored
from .memo import forget_words
from .words import BY_WHITE_SPACE, hash_words, mix, slices, window_hashes

SHINGLE_WORDS = 5
MIN_PERCENT = 80
_TABLE = BY_WHITE_SPACE.lower()

#: Shingles are told apart by this many bits while they are counted and while documents meet; comparing
#: documents takes all 64.  Counts above their own bits are equal, which only makes prefixes less selective.
DIGEST_BITS, COUNT_BITS = 40, 22
_DIGEST_BYTES = DIGEST_BITS // 8
#: A shingle in one of so many documents is common: it comes last in every prefix and isn't counted again.
COMMON_SHARE = 250
LEAST_COMMON = 4
#: Shingles that one task counts.
PART_SHINGLES = 4_000_000
#: Rounds with central documents end when fewer than one document in so many finds a new link.
LAST_ROUND_SHARE = 100


def _sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    raw = [(t or "").encode() for t in texts]
    for start, end in slices(raw):
        words, offsets = hash_words(raw[start:end], _TABLE)
        windows = window_hashes(words, size)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield np.unique(windows[a : b - size + 1] if b - a >= size else window_hashes(words[a:b], max(b - a, 1)))


def _set_key(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a whole set."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _digests(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - DIGEST_BITS)).astype(np.int64)


def shingle_counts(documents: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key, n_shingles and node (equal for equal sets) of every row.

    ``common`` of some rows lists digests that many rows of the same batch share, with their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        for batch in batches:
            sets = list(_sets(batch.column("text").to_pylist(), size))
            digests, rows = np.unique(np.concatenate([_digests(s) for s in sets] or [[]]), return_counts=True)
            often = rows >= max(LEAST_COMMON, len(sets) // COMMON_SHARE)
            common = [{"digest": d, "n": n} for d, n in zip(digests[often].tolist(), rows[often].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) for s in sets], pa.int64()),
                    pa.array([common, *[None] * (len(sets) - 1)][: len(sets)], _COMMON),
                ],
                names=["doc_id", "text_key", "n_shingles", "node", "common"],
            )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    schema = "doc_id long, text_key long, n_shingles long, node long, common array<struct<digest:long,n:long>>"
    return rows.mapInArrow(run, schema)


_COMMON = pa.list_(pa.struct([("digest", pa.int64()), ("n", pa.int64())]))


def common_digests(counted: DataFrame) -> np.ndarray:
    """Digests that at least one row in ``COMMON_SHARE`` has, rarest first.

    There are at most ``COMMON_SHARE`` times as many as a mean document has shingles.
    """
    rows = counted.count()
    found = counted.select(F.inline("common")).groupBy("digest").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") * COMMON_SHARE >= rows).orderBy("n", "digest")
    return np.array([r.digest for r in found.select("digest").collect()], np.int64)


def _lists(owners: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Distinct ``owners`` (sorted) and the list of ``values`` of each."""
    first = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1]))) if len(owners) else np.zeros(0, np.int64)
    ends = np.append(first, len(owners)).astype(np.int32)
    return owners[first], pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _dealt(documents: DataFrame, size: int, percent: int, common: np.ndarray, parts: int) -> DataFrame:
    """Digests of all documents in blocks, dealt by digest into ``parts``, so that equal ones meet.

    Common digests are left out.  Where a prefix needs some of them, they come as ready codes.
    """
    order, most = np.argsort(common), 1 << COUNT_BITS
    # Ranks of common digests take the place of counts, above all of them.
    shared = documents.sparkSession.sparkContext.broadcast((common[order], most + np.minimum(order, most - 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        seen: set[int] = set()
        for batch in batches:
            fresh = {k: t for k, t in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist()) if k not in seen}
            seen.update(fresh)
            nodes, sizes, digests, late_nodes, late = [], [], [], [], []
            for shingles in _sets(list(fresh.values()), size):
                own = np.unique(_digests(shingles))
                at = np.searchsorted(known, own)
                at[at == len(known)] = 0
                often = known[at] == own if len(known) else np.zeros(len(own), bool)
                node, rare = _set_key(shingles), own[~often]
                missing = prefix_size(len(shingles), percent) - len(rare)
                if missing > 0 and often.any():
                    codes = np.sort((rank[at[often]] << DIGEST_BITS) | own[often])[:missing]
                    late_nodes.append(np.full(len(codes), node))
                    late.append(codes)
                nodes.append(node)
                sizes.append(len(rare))
                digests.append(rare)
            if not nodes:
                continue
            digests, owners = np.concatenate(digests), np.repeat(np.array(nodes, np.int64), sizes)
            late, late_nodes = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (late, late_nodes))
            part, late_part = digests % parts, late_nodes % parts
            order = np.argsort(part, kind="stable")
            digests, owners, part = digests[order], owners[order], part[order]
            rows = []
            for p in np.union1d(part, late_part).tolist():
                a, b = np.searchsorted(part, [p, p + 1])
                named, lists = _lists(owners[a:b], digests[a:b])
                raw = digests[a:b].astype("<i8").view(np.uint8).reshape(-1, 8)[:, :_DIGEST_BYTES].tobytes()
                here = late_part == p
                rows.append((p, named, lists.value_lengths().to_numpy(), raw, late_nodes[here], late[here]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _BLOCK.types)], schema=_BLOCK)

    rows = documents.select(F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(
        run, "part int, nodes array<long>, sizes array<int>, digests binary, late_nodes array<long>, late array<long>"
    )


_LONGS = pa.list_(pa.int64())
_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("nodes", _LONGS),
        ("sizes", pa.list_(pa.int32())),
        ("digests", pa.binary()),
        ("late_nodes", _LONGS),
        ("late", _LONGS),
    ]
)


def _joined(blocks: pa.Table, name: str) -> np.ndarray:
    return blocks.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _repeated(blocks: pa.Table, parts: int) -> pa.Table:
    """The codes of digests that several nodes have, and how many digests no other node has, dealt by node.

    A code holds the number of nodes above the digest, so that codes sort by rarity.
    """

    raw = np.frombuffer(b"".join(blocks.column("digests").to_pylist()), np.uint8).reshape(-1, _DIGEST_BYTES)
    digests = np.zeros((len(raw), 8), np.uint8)
    digests[:, :_DIGEST_BYTES] = raw
    digests, nodes = digests.view("<i8").ravel(), np.repeat(_joined(blocks, "nodes"), _joined(blocks, "sizes"))
    order = np.lexsort((nodes, digests))
    digests, nodes = digests[order], nodes[order]
    new = np.ones(len(digests), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (nodes[1:] != nodes[:-1])
    digests, nodes = digests[new], nodes[new]
    _, at, count = np.unique(digests, return_inverse=True, return_counts=True)
    count = count[at]
    codes = (np.minimum(count, (1 << COUNT_BITS) - 1) << DIGEST_BITS) | digests
    late = np.unique(np.stack([_joined(blocks, "late_nodes"), _joined(blocks, "late")]), axis=1)
    nodes = np.concatenate([nodes, late[0]])
    codes = np.concatenate([codes, late[1]])
    single = np.concatenate([count == 1, np.zeros(late.shape[1], bool)])
    alone, singles = np.unique(nodes[single], return_counts=True)
    nodes, codes = nodes[~single], codes[~single]
    columns = {"part": np.arange(parts, dtype=np.int32)}
    for owners, values in (("alone", {"alone": alone, "singles": singles}), ("nodes", {"nodes": nodes, "codes": codes})):
        part = values[owners] % parts
        order = np.argsort(part, kind="stable")
        ends = pa.array(np.searchsorted(part[order], np.arange(parts + 1)).astype(np.int32))
        columns |= {name: pa.ListArray.from_arrays(ends, pa.array(v[order])) for name, v in values.items()}
    return pa.table(columns)


def _gathered(blocks: pa.Table) -> pa.Table:
    """Per node that shares a digest: how many digests are its own, and the codes of the others, rarest first."""
    nodes, codes = _joined(blocks, "nodes"), _joined(blocks, "codes")
    order = np.lexsort((codes, nodes))
    named, lists = _lists(nodes[order], codes[order])
    alone, at = np.unique(np.concatenate([named, _joined(blocks, "alone")]), return_inverse=True)
    singles = np.bincount(at[len(named) :], _joined(blocks, "singles"), len(alone)).astype(np.int64)
    return pa.table({"node": named, "singles": singles[at[: len(named)]], "codes": lists})


def prefix_size(n: int, percent: int) -> int:
    """Members of a set of ``n`` of which a similar set must have at least one."""
    return n - -(-percent * n // 100) + 1


def prefixes(documents: DataFrame, counted: DataFrame, size: int, percent: int) -> DataFrame:
    """node, n, singles and codes: what is left of each set's prefix without shingles that no other set has."""
    nodes = counted.where("n_shingles > 0").groupBy("node").agg(F.max("n_shingles").alias("n"))
    total = nodes.agg(F.sum("n")).first()[0] or 0
    parts = 1 + total // PART_SHINGLES
    blocks = _dealt(documents, size, percent, common_digests(counted), parts)
    schema = "part int, alone array<long>, singles array<long>, nodes array<long>, codes array<long>"
    found = blocks.groupBy("part").applyInArrow(lambda rows: _repeated(rows, parts), schema)
    found = found.groupBy("part").applyInArrow(_gathered, "node long, singles long, codes array<long>")
    room = F.expr(f"cast(n - ({percent} * n + 99) div 100 + 1 - singles as int)")
    return (
        found.join(nodes, "node")
        .where(room > 0)
        .select("node", "n", "singles", F.slice("codes", F.lit(1), room).alias("codes"))
        .where(F.size("codes") > 0)
    )


def _close_in_size(a: str, b: str, percent: int) -> str:
    return f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})"


def _central_pairs(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """One pair (a, b) per unconnected member a: b is central among those that share most of its prefix.

    In the first turn the central member has the fewest shingles of its own, as the original of many copies
    does; later turns draw it.
    """
    entries = members.select("node", "n", "root", "singles", F.explode("codes").alias("code"))
    rank = F.col("singles") if turn == 0 else F.xxhash64("node", F.lit(turn))
    central = entries.groupBy("code").agg(F.min(F.struct(rank.alias("rank"), "node", "n", "root")).alias("b"))
    met = entries.join(central, "code").where(F.col("root") != F.col("b.root"))
    met = met.where(_close_in_size("n", "b.n", percent)).groupBy("node", F.col("b.node").alias("b"))
    met = met.agg(F.count("*").alias("codes"))
    return met.groupBy(F.col("node").alias("a")).agg(F.max_by("b", F.struct("codes", "b")).alias("b"))


def _remaining_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of unconnected members that the filters leave.

    Members of a shingle are first compared by size and position alone, of which there are few however many
    members have them; connected members are one team per prefix and size.
    """
    members = members.withColumn("team", F.xxhash64("n", "singles", "codes", "root"))
    teams = members.groupBy("team").agg(*(F.any_value(c).alias(c) for c in ("root", "n", "singles", "codes")))
    entries = teams.select("team", "root", "n", "singles", F.posexplode("codes").alias("at", "code"))
    entries = entries.select("code", "n", (F.col("n") - F.col("singles") - F.col("at")).alias("rest"), "root", "team")

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select("code", *(F.col(c).alias(f"{name}_{c}") for c in table.columns if c != "code"))

    places = entries.groupBy("code", "n", "rest").agg(F.min("root").alias("first"), F.max("root").alias("last"))
    # Counted from the first shingle that both have, the rest of each set must hold the whole overlap.
    enough = f"(100 + {percent}) * least(a_rest, b_rest) >= {percent} * (a_n + b_n)"
    pairs = side(places, "a").join(side(places, "b"), "code").where("a_first < b_last")
    pairs = pairs.where(_close_in_size("a_n", "b_n", percent)).where(enough)
    pairs = pairs.join(side(entries, "a"), ["code", "a_n", "a_rest"]).where("a_root < b_last")
    pairs = pairs.join(side(entries, "b"), ["code", "b_n", "b_rest"]).where("a_root < b_root")
    pairs = pairs.select("a_team", "b_team").distinct()
    for name in ("a", "b"):
        pairs = pairs.join(members.select(F.col("team").alias(f"{name}_team"), F.col("node").alias(name)), f"{name}_team")
    return pairs.select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets are similar enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")), side)
    both = F.size(F.array_intersect("of_a", "of_b"))
    found = pairs.select("a", "b", both.alias("both"), (F.size("of_a") + F.size("of_b") - both).alias("either"))
    return found.where(f"100 * both >= {percent} * either").select("a", "b")


def _whole_sets(documents: DataFrame, counted: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``node`` and all its ``shingles``, for ``members``, made from one document each."""
    first = counted.join(members.select("node"), "node", "left_semi").groupBy("node")
    first = stored(first.agg(F.min(F.struct("doc_id", "text_key")).alias("key")).select("key"), "compared-documents")
    rows = documents.select("text", document_key().alias("row_key"))
    rows = rows.join(join_side(first), F.col("row_key").eqNullSafe(F.col("key")), "left_semi").select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch.column("text").to_pylist(), size))
            shingles = pa.array([s.view(np.int64) for s in sets], _LONGS)
            yield pa.RecordBatch.from_arrays([pa.array([_set_key(s) for s in sets], pa.int64()), shingles], names=["node", "shingles"])

    return stored(rows.mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"]), "shingle-sets")


def similar_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``documents``: doc_id, text_key, n_shingles, node and component_id.

    Two documents are linked when the Jaccard similarity of their distinct shingles is ``percent`` or more;
    ``component_id`` is the smallest doc_id that links reach.  Words are split at ASCII white space and A-Z is
    lower-cased; fewer words than a shingle form one shingle.  A NULL text, or one without words, has an empty
    set and is linked with nothing.  Equal sets share a node, however many documents have them.  A row without
    an id takes the smallest id of its component, if there is one.
    """
    counted = stored(shingle_counts(documents, shingle_words), "shingle-counts")
    members = stored(prefixes(documents, counted, shingle_words, percent), "prefixes")
    sets = _whole_sets(documents, counted, members, shingle_words)
    total, turn, new, roots, links = members.count(), 0, 0, None, None
    while True:
        marked = members.withColumn("root", F.col("node"))
        if roots is not None:
            marked = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        last = turn > 0 and new * LAST_ROUND_SHARE <= total
        pairs = _remaining_pairs(marked, percent) if last else _central_pairs(marked, turn, percent)
        found = stored(_linked(pairs, sets, percent), "similar-sets")
        links = found if links is None else links.unionAll(found)
        new, turn = found.count(), turn + 1
        if new or roots is None:
            roots = connected_components(links)
        if last:
            break
    named = counted.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(F.col("doc_id"))
    return named.join(first, "root", "left").select("doc_id", "text_key", "n_shingles", "node", own.alias("component_id"))

"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles reaches a threshold. A document can link only with documents that
hold at least ``threshold`` of its own shingles, so the join is a search for
documents that occur often enough in the inverted lists of those shingles:

1. Equal sets are one node, however many documents hold them.
2. Slices of the shingle space are compared inside tasks; a node keeps its
   place only if enough of its shingles have a list with another node in it.
   The least third or so of each set is compared first, which leaves few nodes
   whose whole sets are.
3. Groups of close copies are joined to a leader first. That leaves few nodes
   whose shingles occur often enough in *another* group.
4. For these, the divide-and-skip search: a node's short lists are merged to
   find candidates, its long lists are skipped and only probed for those
   candidates, and the pairs that reach the overlap are kept.

No step makes all pairs of a group, and no link between groups is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.components import connected_components
from ladderlake.llm.saved import saved, saved_by, slice_count
from ladderlake.llm.words import mix, pieces, shingles

WORDS = 5
THRESHOLD = 75  # percent
LEADER_SLICES = 16
LEADER_ROUNDS = 2
FIRST_SHARE = 12  # of the overlap that a link needs, the part that must show among the least shingles
MAP_BITS = 16  # for each row that is looked for


def set_names(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit names of each set of values that do not depend on order; 0 for an empty set."""
    out = []
    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values.astype(np.uint64) ^ np.uint64(salt)))])
        ends = np.cumsum(sizes)
        out.append((sums[ends] - sums[ends - sizes]).astype(np.int64))
    return out[0], out[1]


def _profiles(batches):
    for batch in batches:
        for piece in pieces(batch):
            values, sizes = shingles(piece["text"], WORDS)
            node, check = set_names(values, sizes)
            columns = [piece["doc_id"], piece["text_hash"], pa.array(sizes, pa.int64()), pa.array(node), pa.array(check)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "node", "check"])


def _overlap(sizes, threshold: int):
    """The fewest shingles that sets of these sizes share with any set they link with."""
    return -(-sizes * threshold // 100)


def _first(overlap):
    """How many of the shared shingles are looked for among the least ones."""
    return 1 + (overlap - 1) // FIRST_SHARE


def _postings(slices: int, threshold: int | None = None):
    """Per piece of the input and slice of the shingle space: the nodes, their numbers of shingles and those shingles.

    With a ``threshold``, only the least shingles of each set are sent. Of two
    linked sets of ``n`` and ``m`` shingles, at most ``n - overlap`` of the first
    are not in the second. So the least ``k`` that they share are among the least
    ``n - overlap + k`` of the one and, likewise, of the other.

    A shingle that several nodes of one piece hold is credited to them at once
    and sent on a single time, without a node; so a very common passage sends
    one value a piece, not one a document.
    """
    schema = pa.schema([("slice", pa.int32()), ("nodes", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("values", pa.binary())])

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                values, sizes = shingles(piece["text"], WORDS)
                node, _ = set_names(values, sizes)
                _, once = np.unique(node, return_index=True)
                keep = np.zeros(len(node), dtype=bool)
                keep[once] = True
                owner = np.repeat(np.arange(len(node)), sizes)
                sent = keep[owner]
                if threshold is not None:
                    overlap = _overlap(sizes, threshold)
                    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    sent &= place < (sizes - overlap + _first(overlap))[owner]
                values, owner = values[sent], owner[sent]
                if not len(values):
                    continue
                order = np.argsort(values)
                ordered = values[order]
                same = np.concatenate([[False], ordered[1:] == ordered[:-1], [False]])
                repeated = np.zeros(len(values), dtype=bool)
                repeated[order] = same[1:] | same[:-1]
                credit = np.bincount(owner[repeated], minlength=len(node))
                got = np.flatnonzero(credit)
                rows = []
                if len(got):
                    rows.append((int(got[0]) % slices, node[got], credit[got].astype(np.int32), None))
                common = ordered[same[1:] & ~same[:-1]]
                names = np.concatenate([node[owner[~repeated]], np.zeros(len(common), np.int64)])
                values = np.concatenate([values[~repeated], common])
                to = (values % slices).astype(np.int32)
                order = np.argsort(to, kind="stable")
                names, values, to = names[order], (values[order] // slices).astype(np.uint32), to[order]
                cuts = np.searchsorted(to, np.arange(slices + 1))
                for k in range(slices):
                    a, b = cuts[k], cuts[k + 1]
                    if a < b:
                        own = names[a:b]
                        begins = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                        rows.append((k, own[begins], np.diff(np.append(begins, b - a)).astype(np.int32), values[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    return run


def _shared(buckets: int):
    """For each node, how many of its shingles in a slice another node holds as well; one row for each bucket of nodes."""
    schema = pa.schema([("bucket", pa.int32()), ("nodes", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))])

    def run(table: pa.Table) -> pa.Table:
        packed = table.column("values").combine_chunks()
        is_credit = np.asarray(packed.is_null())
        sent, credits = table.filter(pa.array(~is_credit)), table.filter(pa.array(is_credit))
        values = np.frombuffer(b"".join(sent.column("values").to_pylist()), dtype=np.uint32).astype(np.uint64)
        names, owner = np.unique(_flat(sent, "nodes"), return_inverse=True)
        packed = np.unique((values << np.uint64(32)) | np.repeat(owner.astype(np.uint64), _flat(sent, "counts")))
        value = packed >> np.uint64(32)
        same = np.concatenate([[False], value[1:] == value[:-1], [False]])
        shared = np.bincount((packed & np.uint64(0xFFFFFFFF)).astype(np.int64)[same[1:] | same[:-1]], minlength=len(names))
        got = (shared > 0) & (names != 0)
        nodes = np.concatenate([names[got], _flat(credits, "nodes")]).astype(np.int64)
        counts = np.concatenate([shared[got], _flat(credits, "counts")]).astype(np.int32)
        order = np.argsort(nodes % buckets, kind="stable")
        bucket, begins = np.unique((nodes % buckets)[order], return_index=True)
        cuts = pa.array(np.append(begins, len(nodes)), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(column[order])) for column in (nodes, counts)]
        return pa.Table.from_arrays([pa.array(bucket, pa.int32()), *lists], schema=schema)

    return run


def _flat(table: pa.Table, name: str) -> np.ndarray:
    """The elements of all lists of a column."""
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _summed(table: pa.Table) -> pa.Table:
    """The counts of each node of a bucket, over all slices."""
    names, owner = np.unique(_flat(table, "nodes"), return_inverse=True)
    return pa.table({"node": names, "shared": np.bincount(owner, _flat(table, "counts"), len(names)).astype(np.int64)})


def _sharing(docs: DataFrame, threshold: int | None = None) -> DataFrame:
    """``(node, shared)``: how many shingles of each set, or of its least ones (see ``_postings``), another set holds as well."""
    slices = slice_count(docs, 1)
    sent = docs.select("text").mapInArrow(_postings(slices, threshold), "slice int, nodes array<long>, counts array<int>, values binary")
    found = sent.groupBy("slice").applyInArrow(_shared(slices), "bucket int, nodes array<long>, counts array<int>")
    return found.groupBy("bucket").applyInArrow(_summed, "node long, shared long")


def _chosen(classes: DataFrame) -> DataFrame:
    """The document that each class takes its text from."""
    return classes.select(F.col("text_of.doc_id").alias("chosen"), F.col("text_of.text_hash").alias("chosen_hash")).distinct()


def _maybe_texts_of(hashed: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``hashed`` that hold the texts of ``classes``, and a few others, without a shuffle of texts.

    A bit map of their hashes, two bytes a class, tells most other rows apart.
    """
    bits = MAP_BITS * (classes.count() + 1)
    bit = lambda *columns: F.pmod(F.xxhash64(*columns), F.lit(bits)) + 1
    wanted = bit("chosen", "chosen_hash")
    maps = _chosen(classes).groupBy(F.bitmap_bucket_number(wanted).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(wanted)).alias("map"))
    own = bit("doc_id", "text_hash")
    place = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("map", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    may = hashed.join(F.broadcast(maps), F.bitmap_bucket_number(own) == F.col("part")).where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return may.select("doc_id", "text_hash", "text")


def _texts_of(hashed: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``hashed`` that hold the texts of ``classes``; few others are shuffled."""
    same = F.col("doc_id").eqNullSafe(F.col("chosen")) & (F.col("text_hash") == F.col("chosen_hash"))
    # A semi join would be moved ahead of the map by the optimizer, and shuffle all texts.
    return _maybe_texts_of(hashed, classes).join(_chosen(classes), same).select("doc_id", "text_hash", "text")


def _sets(batches):
    """The shingles of each text, and the least of them in each of a few slices of the shingle space."""
    schema = pa.schema([("node", pa.int64()), ("n_shingles", pa.int64()), ("shingles", pa.list_(pa.int64())), ("leads", pa.list_(pa.int64()))])
    bounds = np.arange(LEADER_SLICES, dtype=np.int64) << np.int64(48)
    for batch in batches:
        for piece in pieces(batch):
            values, sizes = shingles(piece["text"], WORDS)
            node, _ = set_names(values, sizes)
            ends = np.cumsum(sizes)
            own = [values[e - n : e] for e, n in zip(ends, sizes)]
            leads = [np.unique(v[np.minimum(np.searchsorted(v, bounds), len(v) - 1)]) if len(v) else v for v in own]
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(sizes, pa.int64()), pa.array(own, schema.types[2]), pa.array(leads, schema.types[3])], schema=schema)


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets reach the threshold."""
    of = lambda side: sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    either = F.size("of_a") + F.size("of_b") - both
    return pairs.join(of("b"), "b").join(of("a"), "a").where(100 * both >= threshold * either).select("a", "b")


def _named(sets: DataFrame, links: DataFrame | None) -> DataFrame:
    """``sets`` with the group that the links so far put each node in."""
    if links is None:
        return sets.withColumn("group", F.col("node"))
    return sets.join(connected_components(links), "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")


def _can_link(a: str, b: str, threshold: int):
    """Whether two sets of these sizes could reach the threshold."""
    return 100 * F.least(a, b) >= threshold * F.greatest(a, b)


def _leader_pairs(grouped: DataFrame, turn: int, threshold: int) -> DataFrame:
    """Each node with the leader of every list it shares, where the two are not in one group yet.

    First the node that shares most of its shingles leads: of many edited copies,
    the one nearest to their original. Later turns draw another group's node.
    """
    keys = grouped.select("node", "group", "common", "n_shingles", F.explode("leads").alias("lead"))
    rank = F.struct(F.lit(0.0) if turn else -F.col("common"), F.xxhash64(F.lit(turn), "group"), "group", "node", "n_shingles")
    leaders = keys.groupBy("lead").agg(F.min(rank).alias("first"), F.min("group").alias("lo"), F.max("group").alias("hi"))
    leaders = leaders.where("lo != hi").select("lead", F.col("first.node").alias("b"), F.col("first.group").alias("b_group"), F.col("first.n_shingles").alias("b_size"))
    met = keys.join(leaders, "lead").where((F.col("group") != F.col("b_group")) & _can_link("n_shingles", "b_size", threshold))
    return met.select(F.col("node").alias("a"), "b").distinct()


def _occurrence_pairs(grouped: DataFrame, threshold: int) -> DataFrame:
    """Pairs of nodes of different groups that may reach the overlap, by the divide-and-skip search."""
    postings = grouped.select("node", "group", "n_shingles", F.explode("shingles").alias("shingle"))
    lists = postings.groupBy("shingle").agg(F.count("*").alias("length"), F.min("group").alias("lo"), F.max("group").alias("hi"))
    usable = postings.join(lists.where("lo != hi").select("shingle", "length"), "shingle")
    least = F.ceil(F.col("n_shingles") * threshold / 100)  # a partner holds as many of the node's shingles
    by_length = Window.partitionBy("node").orderBy("length", "shingle")
    usable = usable.select("*", F.count("*").over(Window.partitionBy("node")).alias("lists"), F.row_number().over(by_length).alias("place"))
    short = usable.where((F.col("lists") >= least) & (F.col("place") <= F.col("lists") - least + 1))
    short = short.select("shingle", "node", "group", "n_shingles", (F.col("lists") - F.col("place") + 1).alias("left"))
    short = saved(short, "short-lists")
    other = short.select("shingle", *[F.col(c).alias(f"b_{c}") for c in ("node", "group", "n_shingles", "left")])
    # At the first list that both are in, the lists left to either bound their overlap.
    overlap = (100 + threshold) * F.least("left", "b_left") >= threshold * (F.col("n_shingles") + F.col("b_n_shingles"))
    merged = short.join(other, "shingle").where((F.col("node") < F.col("b_node")) & (F.col("group") != F.col("b_group")) & overlap)
    return merged.select(F.col("node").alias("a"), F.col("b_node").alias("b")).distinct()


def _groups(docs: DataFrame, threshold: int) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``group`` (null without shingles) and ``component_id``."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    profiles = saved(hashed.mapInArrow(_profiles, "doc_id long, text_hash long, n_shingles long, node long, check long"), "profiles")
    classes = profiles.where("n_shingles > 0").groupBy("node", "check", "n_shingles").agg(
        F.min("doc_id").alias("first"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("text_of")
    )

    overlap = F.ceil(F.col("n_shingles") * threshold / 100)
    least = 1 + F.floor((F.ceil(overlap * threshold / 100) - 1) / FIRST_SHARE)  # a partner may be as small as the overlap
    likely = saved(classes.join(_sharing(docs, threshold), "node").where(F.col("shared") >= least).drop("shared"), "first-likely-copies")
    texts = saved(_maybe_texts_of(hashed, likely), "likely-texts")  # a few more texts do not change which sets can link
    likely = saved(likely.join(_sharing(texts), "node").where(100 * F.col("shared") >= threshold * F.col("n_shingles")), "likely-copies")
    shared = likely.select("node", "shared").dropDuplicates(["node"])
    texts = _texts_of(texts, likely)
    sets = texts.mapInArrow(_sets, "node long, n_shingles long, shingles array<long>, leads array<long>")
    sets = sets.where("n_shingles > 0").dropDuplicates(["node"])
    sets = sets.join(shared, "node").withColumn("common", F.least(F.col("shared") / F.col("n_shingles"), F.lit(1.0)))
    sets = saved_by(sets, "node", "sets")  # most of the bytes, and joined by node in every step below

    links = None
    for turn in range(LEADER_ROUNDS):
        found = _linked(_leader_pairs(_named(sets, links), turn, threshold), sets, threshold)
        links = saved(found if links is None else links.unionByName(found), "links")
    pairs = _occurrence_pairs(_named(sets, links), threshold)
    links = links.unionByName(_linked(pairs, sets, threshold))

    groups = connected_components(links).withColumnRenamed("component", "group")
    nodes = saved(classes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")), "nodes")
    least = nodes.groupBy("group").agg(F.min("first").alias("component_id"))
    named = nodes.join(least, "group").select("node", "check", "n_shingles", "group", "component_id")
    out = profiles.join(named, ["node", "check", "n_shingles"], "left")
    return out.select("doc_id", "text_hash", "n_shingles", "group", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Groups of documents linked by shingle similarity of at least ``threshold`` percent.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``n_shingles`` (the size
    of the set) and ``component_id``, the least doc_id that links lead to.
    A-Z count as a-z. A null or blank text has an empty set and links with
    nothing: its component is its own doc_id. Rows that repeat a doc_id are
    judged each by its own text. An empty table gives an empty result.
    """
    return _groups(docs, threshold).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group of ``similar_documents``, the row with the least doc_id.

    Texts without words belong to no group and stay. Rows with the same doc_id
    and text are one document.
    """
    groups = _groups(docs, threshold)
    chosen = groups.where("group is not null").groupBy("group").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    chosen = chosen.select("row.*").unionByName(groups.where("group is null").select("doc_id", "text_hash"))
    own = "text_hash"
    while own in docs.columns:
        own += "_"
    chosen = chosen.select(F.coalesce("doc_id", F.lit(0)).alias(f"{own}id"), F.col("doc_id").isNull().alias(f"{own}none"), F.col("text_hash").alias(own))
    keys = [f"{own}id", f"{own}none", own]
    rows = docs.withColumns({keys[0]: F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), keys[1]: F.col("doc_id").isNull(), own: F.xxhash64("text")})
    return rows.join(chosen.distinct(), keys, "left_semi").dropDuplicates(keys).select(docs.columns)

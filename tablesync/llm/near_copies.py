"""Near duplicates by weighted Jaccard similarity of word shingles, found with BagMinHash signatures.

1. A text is the multiset of its five-word shingles. Texts with equal multisets are one node.
2. Signature: every shingle owns a Poisson process of points over time and over the weight axis, which
   is cut into intervals (0,1], (1,2], (2,4], ... Points above the shingle's count are dropped. Each
   point falls on one of ``COMPONENTS`` components, and the earliest one there is its value, so two texts
   agree on a component with probability equal to their weighted Jaccard similarity. Points later than
   all components need are never drawn.
3. Components in bands of ``BAND`` values put similar texts into common buckets. Instead of all pairs of
   a bucket, each text is compared with a few leaders: two texts per bucket and class of length, others
   in every band.
4. Candidates are verified on the whole multisets. The likeliest candidate of each text comes first;
   after that only candidates between different groups remain, joined by new ones whose leaders come
   from the middle of these groups, and all of them are verified.
5. Leaders miss pairs where many texts share a template, so the pairs that are still in different groups
   are found exactly. All texts order their shingles alike, widespread ones last. Two similar texts then
   share one of their first shingles, as too few others would be left. Texts of different groups that do
   are verified. How widespread shingles are is counted over all texts, in a table of fixed size where
   shingles share slots by their hash. Only how fast this is depends on the order, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.frames import documents, saved, with_columns_of_text
from tablesync.llm.words import hashed_words, mix, windows
from tablesync.operators.sizing import broadcast_if_small

SHINGLE = 5
SIMILAR_FROM = 0.8
COMPONENTS = 80
BAND = 4
#: Lengths of similar texts differ by a factor of 1.25 at most: the same class of length or the next.
CLASS_REACH = 2
#: Similar texts have at least this share of the sum of their lengths in common.
COMMON_FROM = SIMILAR_FROM / (1 + SIMILAR_FROM)
#: Slots of the table that counts shingles (as a power of two), and how many of them make one row.
SLOT_BITS = 21
ROW_SLOTS = 8192
#: Keeps rounding errors from shortening what is compared.
_SLACK = 1e-6
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def multisets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """(shingles, counts, row of each, number of rows) for blocks of rows, ordered by row and shingle."""
    for _, hashes, at in hashed_words(texts):
        shingles, offsets = windows(hashes, at, SHINGLE)
        row = np.repeat(np.arange(len(at) - 1), np.diff(offsets))
        order = np.lexsort((shingles, row))
        shingles, row = shingles[order], row[order]
        new = np.ones(len(shingles), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        yield shingles[first], np.diff(np.append(first, len(shingles))), row[first], len(at) - 1


def _points(signature, shingles, counts, row, until) -> None:
    """Lowers ``signature`` (row, component) by all points earlier than ``until`` of their row."""
    low, high = 0, 1
    while len(shingles):
        state, time = mix(shingles ^ mix(np.array([high]))), np.zeros(len(shingles))
        live = np.arange(len(shingles))
        while len(live):
            state = mix(state + _GOLDEN)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / (high - low)
            early = time < until[row[live]]
            live, state, time = live[early], state[early], time[early]
            draw = mix(state)
            weight = low + (draw >> np.uint64(32)).astype(np.float64) * 2.0**-32 * (high - low)
            hit = weight < counts[live]
            component = (draw[hit] & np.uint64(0xFFFFFFFF)) % np.uint64(COMPONENTS)
            # The time orders the values, the lower half tells the points apart.
            value = (time[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (
                state[hit] & np.uint64(0xFFFFFFFF)
            )
            np.minimum.at(signature, (row[live[hit]], component.astype(np.int64)), value)
        low, high = high, high * 2
        more = counts > low
        shingles, counts, row = shingles[more], counts[more], row[more]


def signatures(shingles, counts, row, rows: int) -> np.ndarray:
    """``COMPONENTS`` 32-bit values per row; rows without shingles keep all bits set."""
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full((rows, COMPONENTS), empty)
    total = np.bincount(row, counts, rows)
    points = COMPONENTS * (np.log(COMPONENTS) + 4)
    todo = total > 0
    while todo.any():
        use = todo[row]
        _points(out, shingles[use], counts[use], row[use], points / np.maximum(total, 1))
        todo &= (out == empty).any(axis=1)
        points *= 2
    return (out & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _digests(shingles, counts, row, rows: int) -> np.ndarray:
    """One 64-bit value per multiset."""
    out = np.zeros(rows, dtype=np.uint64)
    np.add.at(out, row, mix(mix(shingles) + counts.astype(np.uint64) * _GOLDEN))
    return mix(out).view(np.int64)


def _occurrences(shingles, counts) -> np.ndarray:
    """A value for each occurrence: the k-th one in a text only equals the k-th one in another."""
    copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(shingles, counts) + copy.astype(np.uint64) * _GOLDEN)


def _slots(shingles) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _widespread(texts: DataFrame) -> np.ndarray:
    """How widespread the shingles of each slot are, from 0 to 63, counted over all texts.

    A task holds one table of counts whatever it reads, and the driver receives one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, hashes, at in hashed_words(batch["text"]):
                np.add.at(counts, _slots(windows(hashes, at, SHINGLE)[0]), 1)
        yield _count_rows({i: part for i, part in enumerate(counts.reshape(-1, ROW_SLOTS)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _count_rows(_added(batches))

    counted = texts.select("text").mapInArrow(count, "part int, counts binary")
    parts = _added(counted.repartition("part").mapInArrow(add, "part int, counts binary").toArrow().to_batches())
    counts = np.zeros(((1 << SLOT_BITS) // ROW_SLOTS, ROW_SLOTS))
    for i, part in parts.items():
        counts[i] = part
    usual = max(counts.mean(), 1.0)
    return np.minimum(8 * np.log2(np.maximum(counts.ravel() / usual, 1.0)), 63).astype(np.uint8)


def _count_rows(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Parts of the table, compressed: most counts of a task are small."""
    packed = [pa.compress(part.tobytes(), codec="zstd", asbytes=True) for part in parts.values()]
    columns = [pa.array(list(parts), pa.int32()), pa.array(packed, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["part", "counts"])


def _added(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """The sum of the counts of each part of the table."""
    parts: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
            plain = pa.decompress(counts.as_buffer(), decompressed_size=8 * ROW_SLOTS, codec="zstd")
            parts[part] = parts.get(part, 0) + np.frombuffer(plain, np.int64)
    return parts


def _first_shingles(shingles, counts, row, rows: int, widespread: np.ndarray) -> list[np.ndarray]:
    """Per row its first occurrences in the common order; any similar text shares one of them."""
    values, row = _occurrences(shingles, counts), np.repeat(row, counts)
    rank = np.repeat(widespread[_slots(shingles)], counts).astype(np.uint64)
    keys = (rank << np.uint64(58)) | (values >> np.uint64(6))
    keys = keys[np.lexsort((keys, row))]
    lengths = np.bincount(row, minlength=rows)
    ends = np.cumsum(lengths)
    wanted = np.minimum(np.floor((1 - SIMILAR_FROM) * lengths + _SLACK).astype(np.int64) + 1, lengths)
    return [keys[end - n : end - n + m].view(np.int64) for end, n, m in zip(ends, lengths, wanted, strict=True)]


def _describe(texts: pa.Array, widespread: np.ndarray) -> list[pa.Array]:
    nodes, lengths, bands, firsts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], []
    for shingles, counts, row, rows in multisets(texts):
        nodes.append(_digests(shingles, counts, row, rows))
        lengths.append(np.bincount(row, counts, rows).astype(np.int64))
        values = signatures(shingles, counts, row, rows).astype(np.uint64).reshape(rows, -1, BAND)
        key = np.broadcast_to(np.arange(values.shape[1], dtype=np.uint64), values.shape[:2])
        for i in range(BAND):
            key = mix(key * _GOLDEN + values[:, :, i])
        bands.extend(key.view(np.int64))
        firsts.extend(_first_shingles(shingles, counts, row, rows, widespread))
    return [
        pa.array(np.concatenate(nodes)),
        pa.array(np.concatenate(lengths)),
        pa.array(bands, pa.list_(pa.int64())),
        pa.array(firsts, pa.list_(pa.int64())),
    ]


def _buckets(nodes: DataFrame) -> DataFrame:
    """(``node``, ``class``, ``band``) of every text in each bucket that it shares with another one."""
    length_class = F.floor(F.log("length") / F.log(F.lit(1.25))).cast("int")
    keyed = nodes.filter("length > 0").select("node", length_class.alias("class"), F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    return keyed.join(shared, "band", "left_semi")


def _candidates(buckets: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """(``node``, ``a``, ``b``, ``shared``): each text paired with the leaders of its buckets.

    The two leaders of a bucket are chosen by a hash that differs by band. Once there are links, texts
    with more of them come first: they lie in the middle of their group, where most others are near.
    """
    rank = F.xxhash64("node", "band")
    ranked = buckets.withColumn("degree", F.lit(0))
    if links is not None:
        degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
        degree = F.floor(F.log2(F.coalesce("count", F.lit(0)) + 1)).alias("degree")
        ranked = buckets.join(degrees, "node", "left").select(*buckets.columns, degree)
    leaders = ranked.groupBy("band", "class").agg(
        F.array_distinct(
            F.array(
                F.max_by("node", F.struct("degree", rank)),
                F.max_by("node", F.struct("degree", F.bitwise_not(rank))),
            )
        ).alias("leaders")
    )
    reach = F.explode(F.array(*[F.col("class") + i for i in range(CLASS_REACH)]))
    leaders = leaders.select("band", "leaders", reach.alias("class"))
    pairs = buckets.join(leaders, ["band", "class"]).select("node", F.explode("leaders").alias("b")).filter("node <> b")
    pairs = pairs.select("node", F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b"))
    return pairs.groupBy("node", "a", "b").agg(F.count("*").alias("shared"))


def _pack(texts: pa.Array) -> list[pa.Array]:
    """Each multiset's node and its 32-bit shingle prints in order, repeated as often as they occur."""
    nodes, packed = [np.zeros(0, np.int64)], []
    for shingles, counts, row, rows in multisets(texts):
        nodes.append(_digests(shingles, counts, row, rows))
        prints = np.repeat((shingles >> np.uint64(32)).astype(np.uint32), counts)
        ends = np.cumsum(np.bincount(row, counts, rows).astype(np.int64))
        packed.extend(part.tobytes() for part in np.split(prints, ends[:-1]))
    return [pa.array(np.concatenate(nodes)), pa.array(packed, pa.binary())]


def _numbered(prints: np.ndarray) -> np.ndarray:
    """Numbers the repetitions, so that the k-th copy of a value only meets another k-th copy."""
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    copy = np.arange(len(prints)) - np.repeat(starts, np.diff(np.append(starts, len(prints))))
    return (prints.astype(np.uint64) << np.uint64(32)) | copy.astype(np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays with repetitions, at least one value each."""
    both = np.sort(np.concatenate([_numbered(a), _numbered(b)]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(both) - common)


def _verified(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose multisets are similar."""
    left = packed.select(F.col("node").alias("a"), F.col("prints").alias("of_a"))
    right = packed.select(F.col("node").alias("b"), F.col("prints").alias("of_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch["of_a"], batch["of_b"], strict=True)
            keep = [
                similarity(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)) >= SIMILAR_FROM
                for a, b in sets
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").mapInArrow(check, "a long, b long")


def _apart(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """The candidate pairs whose texts are in different groups."""
    root_a, root_b = (groups.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in ("a", "b"))
    pairs = candidates.select("a", "b").distinct().join(root_a, "a", "left").join(root_b, "b", "left")
    return pairs.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def _remaining(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``shared``): all pairs of texts in different groups that can still be similar."""
    known = broadcast_if_small(saved(groups, "near-groups"), 1_000_000)
    texts = rows.filter("length > 0").select("node", "length", "firsts").join(known, "node", "left")
    firsts = texts.select(
        "node", "length", F.coalesce("root", "node").alias("root"), F.posexplode("firsts").alias("place", "shingle")
    )
    # A shingle of one group only, however large, ends here: its rows are combined before the shuffle.
    across = firsts.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    across = broadcast_if_small(saved(across.filter("low < high").select("shingle"), "near-shingles"), 1_000_000)
    firsts = saved(firsts.join(across, "shingle", "left_semi").distinct(), "near-firsts")

    a, b = (firsts.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in firsts.columns if c != "shingle"]) for x in ("a", "b"))
    # The shorter text of a pair needs fewer shingles; with equal lengths both do.
    a = a.filter(F.col("place_a") <= (1 - 2 * COMMON_FROM) * F.col("length_a") + _SLACK)
    least = COMMON_FROM * (F.col("length_a") + F.col("length_b")) - _SLACK
    pairs = a.join(b, "shingle").filter(
        (F.struct("length_a", "node_a") < F.struct("length_b", "node_b"))
        & (F.col("root_a") != F.col("root_b"))
        & (F.col("length_a") >= SIMILAR_FROM * F.col("length_b") - _SLACK)
        # What follows the first common shingle bounds how many they share.
        & (F.col("length_a") - F.col("place_a") >= least)
        & (F.col("length_b") - F.col("place_b") >= least)
    )
    pairs = pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
    return saved(pairs.groupBy("a", "b").agg(F.count("*").alias("shared")), "near-remaining")


def _likeliest(candidates: DataFrame) -> DataFrame:
    """The candidate pair of each ``node`` that shares most."""
    best = candidates.groupBy("node").agg(F.max_by(F.struct("a", "b"), F.struct("shared", "a", "b")).alias("pair"))
    return best.select("pair.a", "pair.b").distinct()


def _packed(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """(``node``, ``prints``) of the given nodes, from the texts that stand for them."""
    wanted = nodes.select(F.col("first.doc_id").alias("its_id"), F.col("first.text_key").alias("its_key"))
    # Two numbers a row: a million rows are 16 MB.
    wanted = broadcast_if_small(wanted, 1_000_000)
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (_text_key() == F.col("its_key"))
    chosen = texts.join(wanted, same, "left_semi").select("text")
    packed = with_columns_of_text(chosen, _pack, "node long, prints binary", keep_text=False)
    return saved(packed.dropDuplicates(["node"]), "near-multisets")


def _text_key() -> Column:
    return F.xxhash64("text")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``text_key``, ``class_id``, ``class_size``, ``kept``) for every row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` of the group (null after all others); its row is kept. A text
    of fewer than five words is one shingle; texts without words are one group. Rows that repeat in full
    share one decision. A null text counts as empty.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    widespread = docs.sparkSession.sparkContext.broadcast(_widespread(texts))
    rows = saved(
        with_columns_of_text(
            texts.withColumn("text_key", _text_key()), lambda batch: _describe(batch, widespread.value),
            "node long, length long, bands array<long>, firsts array<long>", keep_text=False,
        ),
        "near-signatures",
    )
    first = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")).alias("first")
    nodes = saved(
        rows.groupBy("node").agg(first, F.count("*").alias("n"), F.first("length").alias("length"), F.first("bands").alias("bands")),
        "near-nodes",
    )
    buckets = saved(_buckets(nodes), "near-buckets")
    packed = _packed(texts, nodes.join(buckets.select("node").distinct(), "node", "left_semi"))

    candidates = saved(_candidates(buckets), "near-candidates")
    links = saved(_verified(_likeliest(candidates), packed), "near-links")
    groups = components(links)
    rest = candidates.union(_candidates(buckets, links))
    links = saved(links.union(_verified(_apart(rest, groups), packed)), "near-links")
    groups = components(links)

    remaining = _remaining(rows, groups)
    if not remaining.isEmpty():
        ends = remaining.select("a", "b", "shared", F.explode(F.array("a", "b")).alias("node"))
        packed = _packed(texts, nodes.join(ends.select("node").distinct(), "node", "left_semi"))
        links = saved(links.union(_verified(_likeliest(ends), packed)), "near-links")
        groups = components(links)
        groups = components(links.union(_verified(_apart(remaining, groups), packed)))

    members = nodes.join(groups, "node", "left").select(
        "node", "first", "n", F.coalesce("root", "node").alias("root")
    )
    members = saved(members, "near-members")
    classes = members.groupBy("root").agg(F.min("first").alias("head"), F.sum("n").alias("class_size"))
    of_node = members.join(classes, "root").select("node", "head", "class_size")
    return rows.join(of_node, "node").select(
        "doc_id", "text_key", F.col("head.doc_id").alias("class_id"), "class_size",
        (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key"))).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns unchanged."""
    dropped = group_near_copies(docs).filter("NOT kept").select(F.col("doc_id").alias("its_id"), "text_key").distinct()
    dropped = broadcast_if_small(saved(dropped, "near-dropped"), 1_000_000)
    same = docs["doc_id"].eqNullSafe(dropped["its_id"]) & (
        F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == dropped["text_key"]
    )
    return docs.join(dropped, same, "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its group of near duplicates, the group's size and whether it is the one kept."""
    return group_near_copies(documents(spark, folder)).drop("text_key")

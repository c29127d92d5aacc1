"""Near-copies of documents by b-bit MinHash, confirmed on whole shingle sets.

Each document becomes the set of its word shingles. Documents with equal sets form one
class and go on as one. Bands of MinHash minima propose which classes may be similar; the
low bits of all minima, packed into bit planes, estimate their similarity by bit counts
corrected for chance; and pairs that could reach the threshold are compared set by set.

Classes that bands connect form a family, and links lie within families. A family of up to
``FAMILY_BLOCK`` classes is compared as a whole. A larger one is dealt into blocks, and a part
of each block meets again in fewer blocks until one is left, which joins most of the family
while each text travels about once. Classes outside the family's largest group then meet all
others by their bit planes alone; texts follow only for those that may link two groups. A unit
of work reports a star per linked group instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrasift.llm.mapped_tables import take_lists
from terrasift.llm.text_arrays import Texts, find_words, flat_texts, hash_words, mix, prefix_hash, range_hash
from terrasift.operators.components import connected_components
from terrasift.session import require_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
#: A pair at the threshold shares no band with probability (1 - 0.75**4)**32, 5 in a million.
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
KEPT_BITS = 4
#: Pairs whose estimate is this far below the threshold (five standard errors) aren't compared.
ESTIMATE_MARGIN = 0.2
FAMILY_BLOCK = 2000
#: Classes, and shingles, of the larger blocks in which the rest of a family meets.
REST_BLOCK, REST_SHINGLES = 20_000, 4_000_000
#: One class in so many of a large family meets others of its kind in the next round of blocks.
GATHERED = 50
#: Shingles that one task of the comparison handles, about.
UNIT_SHINGLES = 500_000
#: Bit planes that one task handles, about.
UNIT_PLANES = 50_000

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 2**31, size=(2, MINIMA), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, planes binary"


def shingle_sets(texts: Texts, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles, A-Z taken as a-z. A text with fewer
    words is one shingle as a whole; one without words has none."""
    words = find_words(texts)
    prefix = prefix_hash(hash_words(texts, words, fold_case=True))
    ends = np.cumsum(words.per_text)
    first, sizes = ends - words.per_text, np.minimum(words.per_text, size)
    count = np.where(sizes > 0, words.per_text - sizes + 1, 0)
    start = take_lists(np.arange(len(words.start) + 1), first, count)
    hashes = range_hash(prefix, start, start + np.repeat(sizes, count))
    cuts = np.concatenate(([0], np.cumsum(count))).tolist()
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash minima of non-empty sets, one row each."""
    flat = np.concatenate(sets)
    start = np.cumsum([0] + [len(s) for s in sets[:-1]])
    high, low = (flat >> np.uint64(32)).astype(np.uint32), flat.astype(np.uint32)
    out = np.empty((len(sets), MINIMA), np.uint32)
    for i in range(MINIMA):
        out[:, i] = np.minimum.reduceat((high * _FACTORS[0, i]) ^ (low * _FACTORS[1, i]), start)
    return out


def pack_planes(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima as bit planes: plane b holds bit b of every minimum."""
    bits = (mix(least.astype(np.uint64))[:, None, :] >> np.arange(KEPT_BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return np.packbits(bits.astype(np.uint8), axis=2).reshape(len(least), -1).view(np.uint64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from the share of minima whose kept bits agree, less the share that
    different minima agree by chance."""
    differ = np.bitwise_or.reduce((others ^ one).reshape(len(others), KEPT_BITS, -1), axis=1)
    agree = 1 - np.bitwise_count(differ).sum(axis=1) / MINIMA
    chance = 2.0**-KEPT_BITS
    return (agree - chance) / (1 - chance)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, texts in flat_texts(batch.column(1)).pieces():
            sets = shingle_sets(texts)
            filled = np.flatnonzero([len(s) > 0 for s in sets])
            bands = np.zeros((len(sets), BANDS), np.uint64)
            planes = np.zeros((len(sets), KEPT_BITS * MINIMA // 64), np.uint64)
            digest = np.zeros((2, len(sets)), np.uint64)
            if len(filled):
                least = minima([sets[i] for i in filled])
                planes[filled] = pack_planes(least)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(filled), BANDS))
                for row in range(ROWS):
                    key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least[:, row::ROWS])
                bands[filled] = key
                digest[0, filled] = [mix(sets[i]).sum() for i in filled]
                digest[1, filled] = [np.bitwise_xor.reduce(mix(sets[i] + np.uint64(1))) for i in filled]
            offsets = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.view(np.int64).ravel())),
                pa.array([p.tobytes() for p in planes], pa.binary()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "planes"])


def linked_groups(sets: list[np.ndarray], planes: np.ndarray) -> np.ndarray:
    """Number each set by the first set it is linked with, directly or through others.

    Sets are taken one at a time. Earlier sets of its own group need no comparison; of the
    others, those whose estimate allows a link are compared as wholes, likeliest first.
    """
    size = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.cumsum(size) - size
    marked = np.zeros(flat.max() + 1, bool)
    group = np.arange(len(sets))
    least = SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN
    for i in range(1, len(sets)):
        guess = estimated_similarity(planes[i], planes[:i])
        others = np.flatnonzero(guess >= least)
        others = others[np.argsort(-guess[others], kind="stable")]
        own = flat[start[i] : start[i] + size[i]]
        marked[own] = True
        step = 8
        while len(others):
            now, others = others[:step], others[step:]
            common = np.add.reduceat(marked[take_lists(flat, start[now], size[now])], np.cumsum(size[now]) - size[now],
                                     dtype=np.int64)
            linked = now[100 * common >= SIMILARITY_PERCENT * (size[i] + size[now] - common)]
            for g in np.unique(group[linked]):
                a, b = sorted((g, group[i]))
                group[: i + 1][group[: i + 1] == b] = a
            others = others[group[others] != group[i]]
            step *= 4
        marked[own] = False
    return group


def _compare(table: pa.Table) -> pa.Table:
    table = table.sort_by([("family", "ascending"), ("pair", "ascending"), ("id", "ascending")])
    sets = [s for _, texts in flat_texts(table["text"]).pieces() for s in shingle_sets(texts)]
    planes = np.frombuffer(b"".join(table["planes"].to_pylist()), np.uint64).reshape(len(sets), -1)
    ids, family, pair = (table[c].to_numpy() for c in ("id", "family", "pair"))
    cuts = np.flatnonzero(np.concatenate(([True], (np.diff(family) != 0) | (np.diff(pair) != 0), [True])))
    src, dst = [], []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        group = linked_groups(sets[a:b], planes[a:b])
        leaf = np.flatnonzero(group != np.arange(b - a))
        src.append(ids[a:b][leaf])
        dst.append(ids[a:b][group[leaf]])
    return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})


def _may_link(table: pa.Table) -> pa.Table:
    """The rows whose estimate allows a link with another group of their pair of blocks."""
    table = table.sort_by([("family", "ascending"), ("pair", "ascending")])
    planes = np.frombuffer(b"".join(table["planes"].to_pylist()), np.uint64).reshape(len(table), -1)
    family, pair, group = (table[c].to_numpy() for c in ("family", "pair", "group"))
    cuts = np.flatnonzero(np.concatenate(([True], (np.diff(family) != 0) | (np.diff(pair) != 0), [True])))
    wanted = np.zeros(len(table), bool)
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        for i in range(a + 1, b):
            near = estimated_similarity(planes[i], planes[a:i]) >= SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN
            near &= group[a:i] != group[i]
            wanted[a:i] |= near
            wanted[i] |= near.any()
    return table.select(["id", "family", "pair"]).filter(pa.array(wanted))


def _in_units(rows: DataFrame, units: int) -> DataFrame:
    return rows.withColumn("unit", F.pmod(F.xxhash64("family", "pair"), F.lit(units))).groupBy("unit")


def _links(sent: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the classes of each ``family, pair`` in tasks sized by the shingles sent."""
    sent = sent.join(classes.select("id", "n_shingles", "planes"), "id")
    shingles = sent.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    return (_in_units(sent.drop("n_shingles").join(texts, "id"), shingles // UNIT_SHINGLES + 1)
            .applyInArrow(_compare, "src long, dst long"))


def blocks_of_families(families: DataFrame) -> DataFrame:
    """``id, family, pair``: the blocks in which each class meets others first."""
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("n"))
    rounds = F.expr(f"sequence(0, greatest(0, int(ceil(log({GATHERED}, n / {FAMILY_BLOCK})))))")
    blocks = F.expr(f"bigint(ceil(n / (pow({GATHERED}, round) * {FAMILY_BLOCK})))")
    return (families.join(sizes, "family").withColumn("round", F.explode(rounds))
            .where(F.expr(f"pmod(xxhash64(id), bigint(pow({GATHERED}, round))) = 0"))
            .select("id", "family", (F.pmod(F.xxhash64("id", "round"), blocks) * 64 + F.col("round")).alias("pair")))


def _between_groups(families: DataFrame, links: DataFrame, classes: DataFrame) -> DataFrame | None:
    """``id, family, pair`` of classes in large families that may link groups not joined yet."""
    large = families.groupBy("family").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FAMILY_BLOCK)
    if large.isEmpty():
        return None
    members = (families.join(large, "family").join(_components(links), "id", "left").join(classes.select("id", "n_shingles"), "id")
               .select("id", "family", "n_shingles", F.coalesce("component", "id").alias("group")).checkpoint())

    def blocks(classes: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(classes / REST_BLOCK, shingles / REST_SHINGLES))

    sizes = members.groupBy("family", "group").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles"))
    main = (sizes.groupBy("family").agg(F.sum("size").alias("n"), F.sum("shingles").alias("s"),
                                        F.max(F.struct("size", "shingles", "group")).alias("main"))
            .where("n > main.size")
            .select("family", F.col("main.group").alias("main"), blocks(F.col("n"), F.col("s")).alias("b"),
                    blocks(F.col("n") - F.col("main.size"), F.col("s") - F.col("main.shingles")).alias("a")))
    # Each block of the others meets each block of the whole family.
    pairs = F.expr("""array_union(
        transform(sequence(0L, a - 1), i -> i * b + pmod(xxhash64(id), b)),
        if(group = main, array(), transform(sequence(0L, b - 1), i -> pmod(xxhash64(id), a) * b + i)))""")
    met = members.join(main, "family").select("id", "family", "group", F.explode(pairs).alias("pair"))
    planes = met.count()
    return (_in_units(met.join(classes.select("id", "planes"), "id"), planes // UNIT_PLANES + 1)
            .applyInArrow(_may_link, "id long, family long, pair long").checkpoint())


def _components(edges: DataFrame) -> DataFrame:
    """``id, component`` of every node with an edge."""
    edges = edges.select(F.lit(0).alias("all"), "src", "dst").checkpoint()
    nodes = edges.select("all", F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(nodes, edges, group="all").drop("all")


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns ``doc_id, n_shingles, component_id`` per row of ``docs``; ``component_id`` is the
    smallest id that links lead to, the document's own included. Texts that are null, empty or
    without words are linked with nothing, and so are rows without an id.
    """
    require_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    profiles = texts.mapInArrow(_profiles, _PROFILE).checkpoint()
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = (profiles.where("n_shingles > 0 and doc_id is not null").groupBy(same_set)
               .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("planes").alias("planes"))
               .checkpoint())
    in_bands = classes.select("id", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("id").alias("dst"), F.max("id").alias("_max")).where("dst < _max")
    candidates = in_bands.join(shared, "band").where("id > dst").select(F.col("id").alias("src"), "dst").distinct()
    # Stored once: every step from here on reads the families.
    families = _components(candidates).withColumnRenamed("component", "family").checkpoint()

    links = _links(blocks_of_families(families), classes, texts).checkpoint()
    rest = _between_groups(families, links, classes)
    if rest is not None:
        links = links.union(_links(rest, classes, texts))

    groups = _components(links)
    of_class = (classes.select(*same_set, "id").join(groups, "id", "left")
                .select(*same_set, F.coalesce("component", "id").alias("component_id")))
    return (profiles.select("doc_id", *same_set).join(of_class, same_set, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))

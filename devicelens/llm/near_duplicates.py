"""Near-duplicate documents: min-max hashing proposes groups, full shingle sets confirm every link.

Each hash function gives two signature slots, the least and the greatest hash of a text's shingles. Bands of slots
put similar texts together; within each group that this connects, links are decided on the whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.llm.arrays import LOWER, mix, prefix_hash, span_hash, text_slices, whole_groups, words
from devicelens.llm.components import connected_components
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package, work_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: At a similarity of 0.8 a pair shares no band with a chance of about 1 in 70,000, at 0.85 of 1 in 14 million.
BANDS = 28
BAND_SLOTS = 5
#: Documents of one group that a task compares at once; larger groups are compared part by part.
PART_ROWS = 2000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's set begins."""
    data = LOWER[data]
    starts, ends, texts = words(data, offsets)
    n_words = np.diff(texts)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    prefix = prefix_hash(span_hash(prefix_hash(data), starts, ends))
    at = np.arange(len(starts))
    to = np.minimum(at + size, texts[1:][owner])
    whole = (to - at == size) | (at == texts[:-1][owner]) & (n_words[owner] < size)
    at, to, owner = at[whole], to[whole], owner[whole]
    hashes = span_hash(prefix, at, to)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(n_words) + 1))


def min_max_bands(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash for each band of every nonempty set; sets that agree on all slots of a band have it in common."""
    begins = begins[:-1][np.diff(begins) > 0]
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(begins), BANDS), np.uint64)
    keys = mix(np.arange(1, BANDS * BAND_SLOTS // 2 + 1, dtype=np.uint64))
    slot = 0
    for key in keys:
        hashed = (values ^ np.uint32(key >> np.uint64(32))) * np.uint32(key & np.uint64(0xFFFFFFFF) | np.uint64(1))
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        for extreme in (np.minimum, np.maximum):
            band = slot % BANDS
            out[:, band] = mix(out[:, band] + extreme.reduceat(hashed, begins) + np.uint64(band + 1))
            slot += 1
    return out


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document its number of shingles, two fingerprints of the set, and its bands (none for an empty set)."""

    def sign(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                n = part.num_rows
                count, prints, bands = np.zeros(n, np.int64), np.zeros((2, n), np.uint64), np.zeros((0, BANDS), np.uint64)
                if len(data):
                    hashes, begins = shingle_sets(data, offsets, size)
                    count = np.diff(begins)
                    if len(hashes):
                        full = begins[:-1][count > 0]
                        prints[0, count > 0] = np.add.reduceat(hashes, full)
                        prints[1, count > 0] = np.bitwise_xor.reduceat(mix(hashes), full)
                        bands = min_max_bands(hashes, begins)
                ends = np.concatenate([[0], np.cumsum(count > 0)]).astype(np.int32) * BANDS
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(count), *(pa.array(p.view(np.int64)) for p in prints), pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.reshape(-1).view(np.int64)))],
                    ["id", "n_shingles", "print_a", "print_b", "bands"],
                )

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {id_type}, n_shingles long, print_a long, print_b long, bands array<long>")


def confirmed_links(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set the first one that it reaches over links of at least ``min_percent`` similarity.

    Walks from set to set and compares each one reached with all that aren't yet, through an index of who has which
    shingle; no list of pairs is made.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    shingle = np.unique(flat, return_inverse=True)[1]
    order = np.argsort(shingle, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]
    first = np.searchsorted(shingle[order], np.arange(shingle.max() + 2))
    own = np.split(shingle, np.cumsum(sizes)[:-1])
    root = np.full(len(sets), -1)
    for begin in range(len(sets)):
        if root[begin] >= 0:
            continue
        root[begin] = begin
        queue = [begin]
        while queue and (root < 0).any():
            i = queue.pop()
            low, n = first[own[i]], first[own[i] + 1] - first[own[i]]
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(holders[at], minlength=len(sets))
            new = np.flatnonzero((root < 0) & (100 * shared >= min_percent * (sizes + sizes[i] - shared)))
            root[new] = begin
            queue.extend(new.tolist())
    return root


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable over near-duplicate links.

    Words are runs without ASCII white space, with A-Z lower-cased. Two texts are linked if the intersection of their
    shingle sets is at least ``min_percent`` percent of the union. A text with fewer words than a shingle is one
    shingle; a null, empty or blank one has none, and is linked with nothing. Every row gets a result; rows that share
    a key are in one group. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = work_table(_signatures(docs, shingle_words), "signatures")

    # Equal sets are one document from here on.
    equal = signed.where("n_shingles > 0").groupBy("print_a", "print_b").agg(F.min("id").alias("rep"))
    signed_reps = signed.join(equal, ["print_a", "print_b"], "left")
    bands = signed_reps.where("id = rep").select("id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    together = work_table(
        bands.join(shared, "band").groupBy("id", "lead").agg(F.sum("n").alias("n")), "candidates"
    )
    loose = connected_components(together, "id", "lead")
    loose = loose.unionAll(loose.select(F.col("component").alias("node"), "component").distinct())

    # The document that shares most bands is usually the one that the others are copies of: it joins every part.
    weight = together.groupBy("id").agg(F.sum("n").alias("weight"))
    loose = loose.join(weight, loose["node"] == weight["id"]).select("node", "component", "weight")
    size = loose.groupBy("component").agg(F.count("*").alias("size"), F.max_by("node", "weight").alias("hub"))
    parts = F.ceil(F.col("size") / PART_ROWS)
    members = loose.join(size, "component").select(
        F.col("node").alias("id"),
        "component",
        (F.col("node") == F.col("hub")).alias("is_hub"),
        parts.cast("int").alias("parts"),
        F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"),
    )
    pairs = F.expr(
        "if(is_hub, flatten(transform(sequence(0, parts - 1), i -> transform(sequence(i, parts - 1), j -> struct(i, j)))),"
        " transform(sequence(0, parts - 1), i -> struct(least(i, part) as i, greatest(i, part) as j)))"
    )
    id_type = docs.schema["id"].dataType.simpleString()

    def sets(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                hashes, begins = shingle_sets(data, offsets, shingle_words)
                found = [hashes[a:b].tobytes() for a, b in zip(begins, begins[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("is_hub"), part.column("pairs"), part.column("component"), pa.array(found, pa.binary())], ["id", "is_hub", "pairs", "component", "shingles"])

    # The members grow with the documents, so they are merged, not broadcast, however few they may be.
    members = members.withColumn("pairs", pairs).drop("part", "parts").hint("merge")
    rows = docs.join(members, "id").select("id", "text", "is_hub", "pairs", "component")
    rows = rows.mapInArrow(sets, f"id {id_type}, is_hub boolean, pairs array<struct<i:int,j:int>>, component {id_type}, shingles binary")
    rows = rows.withColumn("pair", F.explode("pairs"))
    rows = rows.select(F.xxhash64("component", "pair").alias("group"), "id", "is_hub", "shingles")

    def confirm(batches):
        for table in whole_groups(batches, "group", 2 * PART_ROWS):
            groups = table.column("group").to_numpy()
            cuts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1, append=groups[-1] + 1))
            found = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
            root = np.concatenate([a + confirmed_links(found[a:b], min_percent) for a, b in zip(cuts, cuts[1:], strict=False)])
            linked = np.flatnonzero(root != np.arange(len(root)))
            ids = table.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked]))], ["a", "b"])

    rows = rows.repartition("group").sortWithinPartitions("group", F.desc("is_hub"), "id").drop("is_hub")
    links = rows.mapInArrow(confirm, f"a {id_type}, b {id_type}")
    groups = connected_components(links)
    found = signed_reps.join(groups, signed_reps["rep"] == groups["node"], "left")
    return found.select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "rep", "id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent; the first of each group is kept."""
    found = near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, min_percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))

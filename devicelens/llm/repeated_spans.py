"""Exact removal of byte strings that occur twice or more in a corpus, by sorting suffixes compared through hashes.

Equal strings of ``length`` bytes have the same anchor: the least hash of their ``ANCHOR``-byte pieces. So texts are cut
into stretches whose strings share an anchor, and only stretches with an anchor that recurs are compared. A task takes
all suffixes that start in such stretches and merge-sorts them. Two suffixes are compared in a logarithmic number of
steps: a binary search over prefix hashes finds their common extension, and the byte after it decides. Neighbours with
``length`` bytes in common are then checked byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devicelens.llm.arrays import mix, powers, prefix_hash, span_hash, text_slices, whole_groups
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package, work_table

LENGTH = 200
ANCHOR = 50
#: Stretches with one anchor that a task sorts together; where there are more, single strings are compared.
GROUP_ROWS = 100_000
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    rows = np.resize(values, (-(-len(values) // width), width))
    up = np.minimum.accumulate(rows, axis=1).reshape(-1)
    down = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    n = len(values) - width + 1
    return np.minimum(down[:n], up[width - 1 : width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where consecutive strings of ``length`` bytes with one anchor begin and end to start, the anchor, and whether it
    stands at several places there, so that strings of this stretch may be equal."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    at = np.arange(len(data) - ANCHOR + 1)
    pieces = span_hash(prefix_hash(data), at, at + ANCHOR)
    least = _least(pieces, length - ANCHOR + 1)
    for start, end in zip(offsets, offsets[1:], strict=False):  # no string crosses texts
        least[max(start, end - length + 1) : end] = NEVER
    begin = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    end = np.append(begin[1:], len(least))
    again = np.zeros(len(begin), bool)
    moved = np.flatnonzero((pieces[: len(least) - 1] == least[:-1]) & (least[1:] == least[:-1]))
    again[np.searchsorted(begin, moved, side="right") - 1] = True
    real = least[begin] != NEVER
    return begin[real], end[real], least[begin[real]], again[real]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 4_000_000) -> np.ndarray:
    """Hashes of spans in order of their start, with prefix hashes of a part of ``data`` at a time."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + at_once)))
        prefix = prefix_hash(data[starts[i] : ends[i:j].max()])
        out[i:j] = span_hash(prefix, starts[i:j] - starts[i], ends[i:j] - starts[i])
        i = j
    return out


def _runs(starts: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that strings at sorted ``starts`` cover, never across owners: owner, start and end."""
    if len(starts) == 0:
        return owner, starts, starts
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (starts[1:] > starts[:-1] + length)]))
    return owner[new], starts[new], starts[np.append(new[1:], len(starts)) - 1] + length


class SuffixOrder:
    """Lexicographic order of suffixes by their first ``length`` bytes, compared through prefix hashes.

    ``starts`` are the suffixes' places in ``data`` and ``steps`` those in their stretch, whose prefix hashes restart.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, steps: np.ndarray, length: int):
        self.data, self.starts, self.length = data, starts, length
        factors, inverse = powers(int(steps.max()) + length)
        # A byte's factor is its place in the stretch; bytes outside every suffix never count.
        heads = np.unique(starts - steps)
        place = np.arange(len(data)) - np.repeat(np.concatenate([[0], heads]), np.diff(np.concatenate([[0], heads, [len(data)]])))
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * factors[np.minimum(place, len(factors) - 1)], out=self.prefix[1:])
        self.scale = inverse[steps]
        self.base = self.prefix[starts]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``a`` and ``b``, by binary search over prefix hashes."""
        at, to = self.starts[a], self.starts[b]
        at_base, to_base, at_scale, to_scale = self.base[a], self.base[b], self.scale[a], self.scale[b]
        shared = np.zeros(len(a), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            trial = np.minimum(shared + step, self.length)
            same = (self.prefix[at + trial] - at_base) * at_scale == (self.prefix[to + trial] - to_base) * to_scale
            shared = np.where(same, trial, shared)
            step >>= 1
        return shared

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffixes ``a`` come before ``b``, or are equal where ``or_equal`` says that this will do."""
        shared = self.common(a, b)
        last = np.minimum(shared, self.length - 1)
        return np.where(shared == self.length, or_equal, self.data[self.starts[a] + last] < self.data[self.starts[b] + last])

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that may equal another of their group, in order, and where a new string begins among them.

        The first eight bytes, as one number, settle most comparisons; a merge sort settles the others. All runs of one
        width are merged together, each suffix finding its rank in the other run by bisection.
        """
        word = np.zeros(len(self.starts), np.uint64)
        for k in range(min(8, self.length)):
            word = (word << np.uint64(8)) | self.data[self.starts + k]
        order = np.lexsort((word, groups))
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (word[order[1:]] != word[order[:-1]]) | (groups[order[1:]] != groups[order[:-1]])
        order = order[~(new[:-1] & new[1:])]
        if len(order) == 0:
            return order, np.zeros(0, bool)
        first = np.flatnonzero(np.concatenate([[True], (word[order[1:]] != word[order[:-1]]) | (groups[order[1:]] != groups[order[:-1]])]))
        size = np.diff(np.append(first, len(order)))
        width = 1
        while width < size.max():
            open_ties = size > width
            n = size[open_ties]
            begin, end = np.repeat(first[open_ties], n), np.repeat(first[open_ties] + n, n)
            own = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            run = own // width
            other = np.minimum(begin + (run ^ 1) * width, end)
            low, high = other.copy(), np.minimum(other + width, end)
            mine = order[begin + own]
            after = run % 2 == 1
            while len(searching := np.flatnonzero(low < high)):
                middle = (low[searching] + high[searching]) // 2
                right = self.before(order[middle], mine[searching], after[searching])
                low[searching] = np.where(right, middle + 1, low[searching])
                high[searching] = np.where(right, high[searching], middle)
            order[begin + (run & ~1) * width + own % width + low - other] = mine
            width *= 2
        starts_string = np.ones(len(order), bool)
        starts_string[1:] = self.common(order[1:], order[:-1]) < self.length
        starts_string[first] = True
        return order, starts_string


def recurring_suffixes(data: np.ndarray, starts: np.ndarray, steps: np.ndarray, groups: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes, given by their start in ``data`` and in their stretch, share their first ``length`` bytes with one
    of the same group that stands at another place."""
    out = np.zeros(len(starts), bool)
    if len(starts) == 0:
        return out
    order, new = SuffixOrder(data, starts, steps, length).sort(groups)
    if len(order) == 0:
        return out
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(order)))
    found = np.minimum.reduceat(places[order], first) != np.maximum.reduceat(places[order], first)
    member = np.repeat(found, size)
    partner = np.empty(len(starts), np.int64)
    partner[order] = starts[np.repeat(order[first], size)]
    out[order[member]] = True

    # Equal hashes are checked: in full where a stretch of matches begins, then by each further suffix's last byte.
    mine = np.flatnonzero(out)
    a, b = starts[mine], partner[mine]
    head = np.ones(len(mine), bool)
    head[1:] = (a[1:] != a[:-1] + 1) | (b[1:] != b[:-1] + 1)
    wrong = data[a + length - 1] != data[b + length - 1]
    heads = np.flatnonzero(head)
    for k in range(length):
        wrong[heads] |= data[a[heads] + k] != data[b[heads] + k]
    if wrong.any():
        for i in np.flatnonzero(np.isin(np.cumsum(head), np.cumsum(head)[wrong])):
            out[mine[i]] = data[a[i] : a[i] + length].tobytes() == data[b[i] : b[i] + length].tobytes()
    return out


def _bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The stretches' bytes in one array, and their offsets."""
    texts = table.column("around").combine_chunks()
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _suffixes(offsets: np.ndarray, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and step of each suffix with at least ``length`` bytes of the ``chosen`` stretches."""
    n = np.diff(offsets)[chosen] - length + 1
    return np.repeat(chosen, n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def _place(rows: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(rows.view(np.uint64) + mix(start.astype(np.uint64)))


def recurring_in_group(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans that recur among stretches with the same anchors: ``row``, start and end."""
    data, offsets = _bytes(table)
    rows, start, anchor = (table.column(c).to_numpy() for c in ("row", "start", "anchor"))
    again = table.column("again").to_numpy()
    place = _place(rows, start)

    # Equal stretches elsewhere recur as a whole; one of each takes part in the comparison with the others.
    hashes = _hashes(data, offsets[:-1], offsets[1:])
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], hashes[order[1:]] != hashes[order[:-1]]]))
    size = np.diff(np.append(first, len(order)))
    one = np.empty(len(order), np.int64)
    one[order] = np.repeat(order[first], size)
    raw, a, b = data.tobytes(), offsets[:-1], offsets[1:]
    for i in np.flatnonzero(one != np.arange(len(one))).tolist():
        if raw[a[i] : b[i]] != raw[a[one[i]] : b[one[i]]]:
            one[i] = i
    least, most = np.full(len(one), NEVER), np.zeros(len(one), np.uint64)
    np.minimum.at(least, one, place)
    np.maximum.at(most, one, place)
    whole = (least != most)[one]

    kept = np.flatnonzero(one == np.arange(len(one)))
    which, n = np.unique(anchor[kept], return_inverse=True, return_counts=True)[1:]
    compared = (n[which] > 1) | again[kept]
    owner, step = _suffixes(offsets, kept[compared], length)
    group = np.repeat(which[compared], np.diff(offsets)[kept[compared]] - length + 1)
    places = _place(rows[owner], start[owner] + step)
    places[whole[owner]] ^= NEVER  # these recur already, so they are another place to any suffix
    out = recurring_suffixes(data, offsets[owner] + step, step, group, places, length) & ~whole[owner]
    owner, begin, end = _runs((start[owner] + step)[out], owner[out], length)
    return (
        np.concatenate([rows[whole], rows[owner]]),
        np.concatenate([start[whole], begin]).astype(np.int32),
        np.concatenate([(start + np.diff(offsets))[whole], end]).astype(np.int32),
    )


def repeated_spans(docs: DataFrame, length: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``row`` and ``spans``: for each text, told by the hash ``row`` of its key and content, the spans that recur.

    ``docs`` has the columns ``row`` and ``text``.
    """

    def mark(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                begin, end, anchor, again = stretches(data, offsets, length)
                owner = np.searchsorted(offsets, begin, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("row").take(pa.array(owner)),
                        pa.array((begin - offsets[owner]).astype(np.int32)),
                        pa.array((end - offsets[owner] + length - 1).astype(np.int32)),
                        pa.array(anchor.view(np.int64)),
                        pa.array(again),
                    ],
                    ["row", "start", "end", "anchor", "again"],
                )

    def surround(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                found = part.column("stretches")
                n = found.value_lengths().to_numpy()
                owner = np.repeat(np.arange(len(n)), n)
                flat = found.flatten()
                begin, end = (flat.field(c).to_numpy() + offsets[owner] for c in ("start", "end"))
                raw = data.tobytes()
                around = pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [flat.field("anchor"), flat.field("again"), flat.field("n"), part.column("row").take(pa.array(owner)), flat.field("start"), around],
                    ["anchor", "again", "n", "row", "start", "around"],
                )

    def sort(batches):
        for table in whole_groups(batches, "anchor", 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in recurring_in_group(table, length)], ["row", "start", "end"])

    def single(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                table = pa.Table.from_batches([batch.slice(at, 10_000)])
                data, offsets = _bytes(table)
                owner, step = _suffixes(offsets, np.arange(table.num_rows), length)
                hashes = _hashes(data, offsets[owner] + step, offsets[owner] + step + length)
                start = (table.column("start").to_numpy()[owner] + step).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(table.column("row").to_numpy()[owner]), pa.array(start)], ["string", "row", "start"])

    marked = docs.mapInArrow(mark, "row long, start int, end int, anchor long, again boolean")
    recurring = marked.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("any")).where("n > 1 or any")
    lists = marked.join(recurring.drop("any"), "anchor").groupBy("row").agg(F.collect_set(F.struct("start", "end", "anchor", "again", "n")).alias("stretches"))
    around = docs.join(lists, "row").select("row", "text", "stretches")
    around = work_table(around.mapInArrow(surround, "anchor long, again boolean, n long, row long, start int, around binary"), "stretches")

    few = around.where(F.col("n") <= group_rows).repartition("anchor").sortWithinPartitions("anchor")
    spans = few.mapInArrow(sort, "row long, start int, end int")

    # Anchors that recur very often: equal stretches recur as a whole, and one of each stands for all of them.
    many = around.where(F.col("n") > group_rows).withColumn("print", F.sha2("around", 256))
    place = F.struct("row", "start")
    alike = many.groupBy("anchor", "print").agg(F.min(place).alias("one"), F.max(place).alias("other"))
    many = many.join(alike, ["anchor", "print"])
    whole = many.where("one != other").select("row", "start", (F.col("start") + F.length("around")).alias("end"))
    strings = many.where(place == F.col("one")).select("row", "start", "around").mapInArrow(single, "string long, row long, start int")
    twice = strings.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("string")
    found = strings.join(twice, "string").select("row", "start", (F.col("start") + length).alias("end"))
    # Repeated rows share one ``row``: each is a repeat of the other from end to end.
    copies = docs.groupBy("row").agg(F.count("*").alias("times"), F.max(F.octet_length("text")).alias("end"))
    copies = copies.where((F.col("times") > 1) & (F.col("end") >= length)).select("row", F.lit(0).alias("start"), "end")
    spans = spans.unionAll(whole).unionAll(found).unionAll(copies)
    return spans.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))


def _merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for span in spans or ():
        if out and span["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["end"]))
        else:
            out.append((span["start"], span["end"]))
    return out


def remove_repeats(docs: DataFrame, text: str = "text", length: int = LENGTH, as_text: bool = False) -> DataFrame:
    """``docs`` with ``removed``, the maximal byte spans that recur, and ``kept``, the UTF-8 bytes outside them.

    With ``as_text``, ``kept`` is a string, without what is left of characters that a span cut in two.

    A byte goes if any string of ``length`` bytes that covers it also starts somewhere else, in the same text or another;
    all occurrences go, and they are found on the input as it is. Strings never cross texts. A null text counts as
    empty; texts shorter than ``length`` stay whole. Every row stays; a repeated row's text is a repeat. The columns
    ``removed`` and ``kept`` replace ones of the same names, compared without case.
    """
    ship_package(docs.sparkSession)
    docs = docs.select([c for c in docs.columns if c.lower() not in ("removed", "kept")])
    hashed = F.xxhash64(*[F.col(c).cast("string") for c, kind in docs.dtypes if kind != "void"])
    whole = docs.select(hashed.alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.struct(*docs.columns).alias("given"))
    spans = work_table(repeated_spans(whole.select("row", "text"), length), "spans")

    def cut(batches):
        for batch in batches:
            removed, kept = [], []
            texts = pc.fill_null(batch.column("given").field(text), "")
            for value, found in zip(texts, batch.column("spans"), strict=True):
                merged = _merged(found.as_py())
                data, at, parts = value.as_buffer().to_pybytes(), 0, []
                for a, b in merged:
                    parts.append(data[at:a])
                    at = b
                removed.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join([*parts, data[at:]]))
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            left = pa.array([x.decode("utf-8", "ignore") for x in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("given"), pa.array(removed, span), left], ["given", "removed", "kept"])

    joined = whole.join(spans, "row", "left").select("given", "spans")
    kind = joined.schema["given"].dataType.simpleString()
    schema = f"given {kind}, removed array<struct<start:int,end:int>>, kept {'string' if as_text else 'binary'}"
    return joined.mapInArrow(cut, schema).select("given.*", "removed", "kept")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without its recurring passages."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = remove_repeats(docs)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Personal data in texts: exact patterns for the usual notations, and a trained character tagger for the others."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devicelens.llm.char_tagger import Tagger, character_codes, decode, train
from devicelens.sources.tables import read_table
from devicelens.sources.workspace import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Texts that lend passages to the training examples at most, and the examples made from them.
FIT_TEXTS = 300
FIT_EXAMPLES = 6000
#: Characters that the tagger reads at once, and from one window's start to the next one's.
WINDOW = 80
STRIDE = 40
WINDOWS_AT_ONCE = 1024

Span = tuple[str, int, int]
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Every span of the tagger holds a digit, an @ or a bracketed "at"; windows without one are not read.
_ANCHOR = r"[0-9@]|[(\[] ?at ?[)\]]"
_BRACKETED_AT = re.compile(r"[(\[] ?at ?[)\]]")
_WRITTEN_AT = re.compile(r" ?(?:[(\[] ?at ?[)\]]|@) ?")
_WRITTEN_DOT = re.compile(r" ?(?:[(\[] ?(?:dot|\.) ?[)\]]|\.) ?")


def _luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    back = [int(d) for d in reversed(digits)]
    return (sum(back[::2]) + sum(sum(divmod(2 * d, 10)) for d in back[1::2])) % 10 == 0


def _bytes_of_address(parts: Iterable[str]) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in parts))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. Each @ is looked at once, so that long unbroken strings take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Addresses and numbers in their usual notation, by start and then kind; ends are exclusive."""
    found = [(start, 0, end) for start, end in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _bytes_of_address(m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _written_by_hand(rng: random.Random) -> tuple[str | None, str]:
    """A made-up address or number in one of many notations with its kind, or something that only looks like one."""

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))

    kind = rng.choice((*KINDS, None, None))
    if kind == "email":
        at, dot = rng.choice((("@", "."), ("@", "."), (" (at) ", " (dot) "), ("(at)", "."), (" [at] ", " [dot] "), ("[at]", "[dot]"), (" @ ", "."), (" at ".join(("(", ")")).replace(" ", ""), ".")))
        name = rng.choice((word(), f"{word()}.{word()}", f"{word()}{digits(2)}", f"{word()}_{word()}"))
        return kind, f"{name}{at}{word()}{rng.choice(('', digits(1)))}{dot}{rng.choice(('com', 'org', 'net', 'de', f'{word()}.com'))}"
    if kind == "ip":
        dots = rng.choice((["."] * 3, ["[.]"] * 3, [".", ".", "[.]"], ["(.)"] * 3, [" . "] * 3))
        parts = [str(rng.randint(0, 255)) for _ in range(4)]
        return kind, parts[0] + "".join(d + p for d, p in zip(dots, parts[1:], strict=True))
    if kind == "card":
        gap = rng.choice(("", "", " ", "-", ".", "/"))
        return kind, rng.choice((gap.join(digits(4) for _ in range(4)), digits(13), gap.join((digits(4), digits(6), digits(5)))))
    if kind == "phone":
        gap, area = rng.choice("-. "), digits(3)
        start = rng.choice((f"({area}) ", f"{area}{gap}", f"+1 ({area}) ", f"001 {area} ", f"+{digits(2)} {area} ", f"1{gap}{area}{gap}", f"0{digits(3)}/"))
        return kind, f"{start}{digits(3)}{gap}{digits(4)}"
    return None, rng.choice((
        f'"{"".join(rng.choices("0123456789abcdef", k=rng.randint(8, 40)))}"', f"{digits(1)}.{digits(1)}", f"{digits(1)}.{digits(1)}.{digits(2)}",
        f"{digits(2)},{digits(3)}.{digits(2)}", f"20{digits(2)}-0{digits(1)}-1{digits(1)} 1{digits(1)}:{digits(2)}:{digits(2)}", digits(rng.randint(1, 12)),
        f"{digits(2)} {digits(2)} {digits(3)}", f"{digits(3)}-{digits(3)}", f"{word()}@{digits(1)}", f"#{digits(6)}", f"{word()}{digits(3)}",
    ))


def labelled_examples(passages: list[str], n: int = FIT_EXAMPLES, seed: int = 1) -> list[tuple[str, list[Span]]]:
    """Pieces of the passages with made-up addresses and numbers written into them, and where these stand."""
    rng = random.Random(seed)
    passages = [p for p in passages if p] or [""]
    out = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            passage = rng.choice(passages)
            at = rng.randrange(len(passage) + 1)
            kind, value = _written_by_hand(rng)
            text += passage[at : at + rng.randint(0, WINDOW)] + rng.choice((" ", " ", " ", "\n", ": ", " (", ", "))
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice((" ", " ", " ", "\n", ". ", ") ", ", ", "!! "))
        out.append((text, spans))
    return out


def fit_tagger(examples: list[tuple[str, list[Span]]], seed: int = 1, **training) -> Tagger:
    """Train on labelled spans: each example is a text and its (kind, start, end)."""
    rng = random.Random(seed)
    codes, gold = np.zeros((len(examples), WINDOW), np.int16), np.zeros((len(examples), WINDOW), np.int8)
    for row, (text, spans) in enumerate(examples):
        tags = np.zeros(len(text), np.int8)
        for kind, start, end in spans:
            tags[start:end] = KINDS.index(kind) + 1
        at = rng.randrange(max(1, len(text) - WINDOW + 1))
        piece = character_codes(text[at : at + WINDOW])
        codes[row, : len(piece)], gold[row, : len(piece)] = piece, tags[at : at + WINDOW]
    return train(codes, gold, len(KINDS) + 1, seed=seed, **training)


def _is_plausible(kind: str, text: str, start: int, end: int) -> bool:
    """The exact check of a tagged span: whole words, and the digits that its kind asks for."""
    if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
        return False
    value = text[start:end]
    if kind in ("email", "ip"):
        value = _WRITTEN_DOT.sub(".", _WRITTEN_AT.sub("@", value))
        if kind == "email":
            return list(_emails(value)) == [(0, len(value))]
        return _IP.fullmatch(value) is not None and _bytes_of_address(value.split("."))
    digits = _NOT_DIGIT.sub("", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and not set(value) - set("0123456789 ./-") and _luhn(digits)
    return 10 <= len(digits) <= 15 and not set(value) - set("0123456789 ().+/-")


def _reconcile(text: str, tagged: list[tuple[int, int, int, float]], known: list[Span]) -> list[Span]:
    """One reading of a text from what its windows say.

    Overlapping spans of one kind are joined; of spans that still overlap, those with the highest total score stay.
    Spans that touch a known one are dropped.
    """
    joined: list[list] = []
    for tag, start, end, score in sorted(tagged):
        if joined and joined[-1][0] == tag and start < joined[-1][2]:
            last = joined[-1]
            last[2], last[3] = max(last[2], end), max(last[3], score)
        else:
            joined.append([tag, start, end, score])
    spans = []
    for tag, start, end, score in joined:
        value = text[start:end]
        start, end = end - len(value.lstrip()), start + len(value.rstrip())
        clear = all(end <= s or e <= start for _, s, e in known)
        if start < end and clear and _is_plausible(KINDS[tag - 1], text, start, end):
            spans.append((end, start, tag, score))
    spans.sort()
    ends = np.array([s[0] for s in spans])
    best: list[tuple[float, list]] = [(0.0, [])]
    for i, (end, start, tag, score) in enumerate(spans):
        total, chosen = best[int(np.searchsorted(ends[:i], start, side="right"))]
        best.append(max(best[-1], (total + score, [*chosen, (KINDS[tag - 1], start, end)]), key=lambda way: way[0]))
    return best[-1][1]


def _windows(codes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold an anchor."""
    tiles = anchors // STRIDE
    tiles = np.unique(np.concatenate([tiles, np.maximum(tiles - 1, 0)]))
    return tiles * STRIDE


def _tag(model: Tagger, texts: list[str]) -> list[list[tuple[int, int, int, float]]]:
    """Tag, start, end and score of every span in every window of the texts."""
    found: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    waiting: list[tuple[int, int, np.ndarray]] = []

    def flush() -> None:
        block = np.zeros((len(waiting), WINDOW), np.int16)
        for row, (_, _, piece) in enumerate(waiting):
            block[row, : len(piece)] = piece
        path, scores = decode(model, block)
        edge = np.ones((len(waiting), WINDOW + 1), bool)
        edge[:, 1:-1] = path[:, 1:] != path[:, :-1]
        for row in np.flatnonzero(path.any(axis=1)):
            cuts = np.flatnonzero(edge[row])
            which, at, _ = waiting[row]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if tag := int(path[row, start]):
                    margin = float((scores[row, start:end, tag] - scores[row, start:end, 0]).sum())
                    found[which].append((tag, at + int(start), at + int(end), margin))
        waiting.clear()

    for which, text in enumerate(texts):
        codes = character_codes(text)
        anchors = np.flatnonzero(((codes >= 16) & (codes <= 25)) | (codes == 32))
        anchors = np.concatenate([anchors, [m.start() for m in _BRACKETED_AT.finditer(text)]]).astype(np.int64)
        for at in _windows(codes, anchors):
            waiting.append((which, int(at), codes[at : at + WINDOW]))
            if len(waiting) == WINDOWS_AT_ONCE:
                flush()
    if waiting:
        flush()
    return found


def fit_on_texts(docs: DataFrame, text: str = "text") -> Tagger:
    """A tagger trained on made-up spans in passages of at most ``FIT_TEXTS`` texts of up to 20,000 characters."""
    some = docs.where(F.char_length(text).between(1, 20_000)).select(F.xxhash64(text).alias("mark"), F.col(text).alias("passage"))
    # Marks are compared first, so that no task sends texts that are not taken.
    marks = [r["mark"] for r in some.select("mark").distinct().orderBy("mark").limit(FIT_TEXTS).collect()]
    rows = some.where(F.col("mark") <= marks[-1]).distinct().orderBy("mark", "passage").limit(FIT_TEXTS).collect() if marks else []
    return fit_tagger(labelled_examples([r["passage"] for r in rows]))


def find_personal_data(docs: DataFrame, model: Tagger, text: str = "text") -> DataFrame:
    """The columns of ``docs``, ``known spans`` (by pattern) and ``all spans`` (with the tagger's), each a list of kind, start and end.

    Whole texts are read. Positions count code points, ends are exclusive, lists go by start and then kind. Null and
    empty texts have no spans; repeated rows each get theirs. Columns of ``docs`` with these two names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("known spans", "all spans")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            known: list[list[Span]] = [[] for _ in range(len(column))]
            every = list(known)
            rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, _ANCHOR), False).to_numpy(zero_copy_only=False))
            texts = [column[int(i)].as_py() for i in rows]
            for i, value, tagged in zip(rows, texts, _tag(model, texts), strict=True):
                known[i] = pattern_spans(value)
                every[i] = sorted(known[i] + _reconcile(value, tagged, known[i]), key=lambda s: (s[1], KINDS.index(s[0])))
            lists = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in part], pa.list_(span)) for part in (known, every)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, "known spans", "all spans"])

    return docs.mapInArrow(search, T.StructType([*docs.schema, T.StructField("known spans", SPANS), T.StructField("all spans", SPANS)]))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how often each kind of personal data stands in its usual notation, a digest of these spans, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_on_texts(docs))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform("known spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("known spans"), 256).alias("base_sha256"), joined("all spans").alias("spans"))

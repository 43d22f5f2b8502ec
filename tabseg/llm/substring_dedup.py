"""Removal of long strings that an earlier document has too.

Comparing every suffix of a corpus would move many times its size.  Instead,
each window of ``LENGTH`` bytes is represented by an anchor, the place in it
whose following ``GRAM`` bytes have the smallest hash.  Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so one suffix in about
fourteen is enough.

1. Texts are dealt into chunks of a few megabytes.  All later steps use them.
2. Each chunk asks about its stretches, the windows around an anchor, by hash.
   The answer tells which of them an earlier document has as a whole, and which
   share their anchor with a different one.  The rest needs no more work.
3. Suffixes at shared anchors are sorted, front-coded, and exchanged as runs.
   Suffixes that begin alike go to the same task.
4. A loser tree merges the runs.  Where suffixes share an anchor, their windows
   are compared, and those of later documents are marked for removal.
5. The marked bytes are cut out of each document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabseg.llm.hashing import Substrings
from tabseg.llm.suffix_runs import merge_runs, read_run, shared_prefixes

LENGTH = 50
GRAM = 24
_LEFT = LENGTH - GRAM  # most bytes of a window before its anchor
#: Text that is hashed at a time, that makes one chunk, and that a task packs at a time.
_HASHED, _CHUNK, _PACKED = 1 << 19, 1 << 23, 1 << 25

_TEXTS = "chunk int, ids binary, sizes binary, data binary"


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _numbers(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).reshape(-1)


def _slices(data: bytes, lengths: Iterable[int]) -> Iterator[bytes]:
    at = 0
    for length in lengths:
        yield data[at:at + length]
        at += length


def _dealt(chunks: int):
    """Deal texts (id, text) into chunks; rows with equal ids but different texts are spread."""

    def pack(texts: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        texts.sort(key=lambda t: t[0])
        compress, rows = zstandard.ZstdCompressor(level=3).compress, []
        for chunk, own in groupby(texts, key=lambda t: t[0]):
            _, ids, data = zip(*own)
            sizes = np.array([len(d) for d in data], np.int64)
            rows.append((chunk, _squeezed(np.array(ids, np.int64)), _squeezed(sizes), compress(b"".join(data))))
        return pd.DataFrame(rows, columns=["chunk", "ids", "sizes", "data"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for key, text in zip(batch["id"].tolist(), batch["text"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                waiting.append((crc32(data, key & 0xFFFFFFFF) % chunks, key, data))
                size += len(data)
                if size >= _PACKED:
                    yield pack(waiting)
                    waiting, size = [], 0
        if waiting:
            yield pack(waiting)

    return deal


def _texts(chunk: pd.DataFrame) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a chunk, in the same order every time."""
    expand, found = zstandard.ZstdDecompressor().decompress, []
    for ids, sizes, data in zip(chunk["ids"], chunk["sizes"], chunk["data"]):
        found += zip(_numbers(ids, np.int64).tolist(), _slices(expand(data), _numbers(sizes, np.int64).tolist()))
    found.sort()
    return np.array([key for key, _ in found], np.int64), [text for _, text in found]


def anchored_windows(data: np.ndarray, lengths: np.ndarray) -> pd.DataFrame:
    """Windows of documents that lie one after another in ``data``, grouped by anchor.

    Columns: first and last window of each group, anchor, hash of the anchor's
    bytes, and document.
    """
    if len(data) < LENGTH:
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("first", "last", "anchor", "document")} | {"key": np.zeros(0, np.uint64)})
    places = np.arange(len(data) - GRAM + 1)
    keys = Substrings(data)(places, places + GRAM)
    # The smallest hash in every window; of equal ones, the leftmost.
    least = (keys & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    span, width = 1, _LEFT + 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(lengths)
    document = np.repeat(np.arange(len(lengths)), lengths)[:len(anchors)]
    windows = np.flatnonzero(places[:len(anchors)] + LENGTH <= ends[document])
    anchors, document = anchors[windows], document[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(windows))[:len(first)] - 1
    return pd.DataFrame({
        "first": windows[first], "last": windows[last], "anchor": anchors[first], "key": keys[anchors[first]],
        "document": document[first],
    })


def _stretches(texts: list[bytes]) -> Iterator[tuple[np.ndarray, pd.DataFrame]]:
    """Bytes of a few texts at a time, and their stretches: the windows around each anchor.

    Adds to :func:`anchored_windows` the place in ``data`` where the document begins
    (offset) and a hash of all bytes of the stretch (whole).
    """
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (size < _HASHED or end == at):
            size += len(texts[end])
            end += 1
        lengths = np.array([len(t) for t in texts[at:end]])
        data = np.frombuffer(b"".join(texts[at:end]), np.uint8)
        found = anchored_windows(data, lengths)
        found["offset"] = (np.cumsum(lengths) - lengths)[found["document"]]
        found["whole"] = Substrings(data)(found["first"].to_numpy(), found["last"].to_numpy() + LENGTH)
        found["document"] += at
        yield data, found
        at = end


class _Questions:
    """What a chunk asks about its stretches: each different one once, part by part."""

    def __init__(self, keys: np.ndarray, wholes: np.ndarray, parts: int):
        _, first, self.which = np.unique(wholes, return_index=True, return_inverse=True)
        part = (keys[first] % np.uint64(parts)).astype(np.int64)
        self.order = np.lexsort((wholes[first], keys[first], part))
        self.first = first  # documents are in order of id, so this one has the smallest
        self.asked = first[self.order]
        self.bounds = np.searchsorted(part[self.order], np.arange(parts + 1))


_QUESTIONS = "part int, chunk int, keys binary, wholes binary, more binary, documents binary"


def _ask(parts: int):
    def ask(chunk: pd.DataFrame) -> pd.DataFrame:
        ids, texts = _texts(chunk)
        found = pd.concat([f[["key", "whole", "document"]] for _, f in _stretches(texts)])
        keys, wholes, documents = (found[c].to_numpy() for c in found)
        questions, rows = _Questions(keys, wholes, parts), []
        for part, (low, high) in enumerate(zip(questions.bounds, questions.bounds[1:])):
            if low < high:
                own = questions.asked[low:high]
                # 32 bits of the anchor's hash beside the part, and 40 of the whole stretch.
                rows.append((part, chunk["chunk"].iloc[0], _squeezed((keys[own] >> np.uint64(32)).astype(np.uint32)),
                             _squeezed(wholes[own].astype(np.uint32)), _squeezed((wholes[own] >> np.uint64(56)).astype(np.uint8)),
                             _squeezed(ids[documents[own]])))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in _QUESTIONS.split(", ")])

    return ask


_ALONE, _SHARED, _COVERED = range(3)


def _answer(group: pd.DataFrame) -> pd.DataFrame:
    """For each stretch: has an earlier document all of it, or do different ones share its anchor?"""
    columns = {"keys": np.uint32, "wholes": np.uint32, "more": np.uint8, "documents": np.int64}
    keys, wholes, more, ids = ([_numbers(data, kind) for data in group[c]] for c, kind in columns.items())
    sizes = [len(k) for k in keys]
    keys, ids = np.concatenate(keys), np.concatenate(ids)
    wholes = np.concatenate(wholes).astype(np.uint64) | np.concatenate(more).astype(np.uint64) << np.uint64(32)
    order = np.lexsort((ids, wholes, keys))
    keys, wholes, ids = keys[order], wholes[order], ids[order]
    other = np.append(True, keys[1:] != keys[:-1])
    new = other | np.append(True, wholes[1:] != wholes[:-1])
    covered = ids > ids[new][np.cumsum(new) - 1]
    starts, limits = np.flatnonzero(other), np.iinfo(np.int64)
    least = np.minimum.reduceat(np.where(covered, limits.max, ids), starts)
    most = np.maximum.reduceat(np.where(covered, limits.min, ids), starts)
    answers = np.empty(len(order), np.uint8)
    answers[order] = np.where(covered, _COVERED, np.where((least < most)[np.cumsum(other) - 1], _SHARED, _ALONE))
    return pd.DataFrame({
        "chunk": group["chunk"], "part": group["part"],
        "answers": [_squeezed(a) for a in np.split(answers, np.cumsum(sizes)[:-1])],
    })


_RUNS = ("part int, chunk int, shared binary, lengths binary, rest binary, left binary, lefts binary, ids binary, "
         "documents binary, firsts binary, covered binary")


def _sorted_run(found: pd.DataFrame, right: np.ndarray, left: np.ndarray, parts: int) -> Iterator[dict]:
    """Front-coded suffixes of one run for every part of the exchange."""
    part = (found["key"].to_numpy() % np.uint64(parts)).astype(np.int64)
    lengths, lefts = found["right"].to_numpy(), found["left"].to_numpy()
    words = np.pad(right, ((0, 0), (0, -right.shape[1] % 8))).view(">u8")
    order = np.lexsort([lengths, *words.T[::-1], part])
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    compress = zstandard.ZstdCompressor(level=1).compress
    for number, (low, high) in enumerate(zip(bounds, bounds[1:])):
        if low < high:
            own = order[low:high]
            strings, length = right[own], lengths[own]
            shared = shared_prefixes(strings, length)
            column = np.arange(strings.shape[1])
            before = np.arange(left.shape[1]) >= left.shape[1] - lefts[own, None]
            yield {
                "part": number, "shared": compress(shared.astype(np.uint8).tobytes()),
                "lengths": compress(length.astype(np.uint8).tobytes()),
                "rest": compress(strings[(column >= shared[:, None]) & (column < length[:, None])].tobytes()),
                "left": compress(left[own][before].tobytes()), "lefts": compress(lefts[own].astype(np.uint8).tobytes()),
                "ids": _squeezed(found["id"].to_numpy()[own]), "documents": _squeezed(found["document"].to_numpy()[own]),
                "firsts": _squeezed(found["start"].to_numpy()[own]),
            }


def _runs(parts: int):
    names = [field.split()[0] for field in _RUNS.split(", ")]

    def run(chunk: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if answers.empty:  # no text is as long as a window
            return pd.DataFrame(columns=names)
        ids, texts = _texts(chunk)
        found = pd.concat([f[["key", "whole", "document", "first", "last", "anchor", "offset"]] for _, f in _stretches(texts)], ignore_index=True)
        questions = _Questions(found["key"].to_numpy(), found["whole"].to_numpy(), parts)
        told = np.empty(len(questions.order), np.uint8)
        told[questions.order] = np.concatenate([_numbers(a, np.uint8) for a in answers.sort_values("part")["answers"]])
        found["id"] = ids[found["document"]]
        state = told[questions.which]
        state[found["id"].to_numpy() > found["id"].to_numpy()[questions.first][questions.which]] = _COVERED
        found["start"], found["end"] = found["first"] - found["offset"], found["last"] + LENGTH - found["offset"]
        found["anchor"] -= found["offset"]
        rows, covered = [], _joined(found.loc[state == _COVERED, ["document", "start", "end"]])
        if len(covered):  # nothing to compare any more; these go along with any part
            rows.append({"part": int(chunk["chunk"].iloc[0]) % parts, "covered": _squeezed(covered.to_numpy(np.int64).reshape(-1))})
        found = found[state == _SHARED]
        if len(found):
            data = np.frombuffer(b"".join(texts), np.uint8)
            begins = np.cumsum([0, *map(len, texts)])[found["document"]]
            rows += _suffixes(found, data, begins, parts)
        return pd.DataFrame(rows, columns=names).assign(chunk=chunk["chunk"].iloc[0])

    return run


def _suffixes(found: pd.DataFrame, data: np.ndarray, begins: np.ndarray, parts: int) -> Iterator[dict]:
    """The run of a chunk: the text from each anchor on, and what its windows hold before it."""
    padded = np.concatenate([np.zeros(_LEFT, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    anchor = found["anchor"].to_numpy() + begins
    found = found.assign(left=found["anchor"] - found["start"], right=found["end"] - found["anchor"])
    right = sliding_window_view(padded, LENGTH)[anchor + _LEFT]
    right[np.arange(LENGTH) >= found["right"].to_numpy()[:, None]] = 0
    return _sorted_run(found, right, sliding_window_view(padded, _LEFT)[anchor], parts)


def _joined(covered: pd.DataFrame) -> pd.DataFrame:
    """Overlapping or touching stretches (document, start, end) as one, in order."""
    covered = covered.sort_values(["document", "start"])
    base, start, end = covered["document"].to_numpy() << 36, covered["start"].to_numpy(), covered["end"].to_numpy()
    reach = np.maximum.accumulate(base + end)
    new = np.ones(len(base), bool)
    new[1:] = (base + start)[1:] > reach[:-1]
    last = np.append(new[1:], True)[:len(new)]
    return pd.DataFrame({"document": base[new] >> 36, "start": start[new], "end": (reach - base)[last]})


def _repeated_windows(alike: list[tuple]) -> pd.DataFrame:
    """Windows that a smaller id has too; only equal anchors can match.

    ``alike`` has (text, id, chunk, document, start) of stretches; returns chunk, document, start and end.
    """
    texts, ids, chunks, documents, starts = zip(*alike)
    sizes = np.array([len(t) for t in texts])
    counts = sizes - LENGTH + 1
    entry = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(entry)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    hashes = Substrings(np.frombuffer(b"".join(texts), np.uint8))(place, place + LENGTH)
    owner = np.array(ids)[entry]
    order = np.lexsort((owner, hashes))
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    later = np.zeros(len(order), bool)
    later[order] = owner[order] > owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    begins, ends = later.copy(), later.copy()
    same = entry[1:] == entry[:-1]
    begins[1:] &= ~(later[:-1] & same)
    ends[:-1] &= ~(later[1:] & same)
    base, own = np.array(starts)[entry] + inside, entry[begins]
    return pd.DataFrame({"chunk": np.array(chunks)[own], "document": np.array(documents)[own],
                         "start": base[begins], "end": base[ends] + LENGTH})


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one part, and compare windows wherever suffixes have the same anchor.

    Returns the stretches to remove by chunk: those found here, and those that the chunk knew before.
    """
    done = group["covered"].notna()
    runs, places, expand = [], [], zstandard.ZstdDecompressor().decompress
    for row in group[~done].itertuples(index=False):
        lefts = _slices(expand(row.left), expand(row.lefts))
        places.append(zip(lefts, *(_numbers(c, np.int64).tolist() for c in (row.ids, row.documents, row.firsts)), repeat(row.chunk)))
        runs.append(read_run(*map(expand, (row.shared, row.lengths, row.rest))))
    out, alike, ready, size = [], [], [], 0
    for run, shared, suffix in merge_runs(runs):
        left, key, document, start, chunk = next(places[run])
        if shared < GRAM:  # another anchor begins
            if len(alike) > 1:
                ready += alike
            alike = []
            if size >= _HASHED:
                if ready:
                    out.append(_repeated_windows(ready))
                ready, size = [], 0
        alike.append((left + suffix, key, chunk, document, start))
        size += len(left) + len(suffix)
    if len(alike) > 1:
        ready += alike
    if ready:
        out.append(_repeated_windows(ready))
    rows = list(group.loc[done, ["chunk", "covered"]].itertuples(index=False, name=None))
    if out:
        rows += [(chunk, _squeezed(_joined(own).to_numpy(np.int64).reshape(-1))) for chunk, own in pd.concat(out).groupby("chunk")]
    return pd.DataFrame(rows, columns=["chunk", "covered"])


def _cut(chunk: pd.DataFrame, covered: pd.DataFrame) -> pd.DataFrame:
    ids, texts = _texts(chunk)
    spans = np.concatenate([np.zeros(0, np.int64), *(_numbers(c, np.int64) for c in covered["covered"])]).reshape(-1, 3)
    kept, counts = [[] for _ in texts], np.zeros(len(texts), np.int64)
    at = [0] * len(texts)
    for document, start, end in _joined(pd.DataFrame(spans, columns=["document", "start", "end"])).to_numpy().tolist():
        kept[document].append(texts[document][at[document]:start])
        at[document] = end
        counts[document] += 1
    return pd.DataFrame({
        "id": ids, "n_bytes": [len(t) for t in texts],
        "kept": [b"".join([*parts, text[begin:]]) for parts, text, begin in zip(kept, texts, at)], "n_spans": counts,
    })


def drop_repeated_substrings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every byte inside a 50-byte string that also starts in a document with a smaller id.

    Strings are judged on the texts as they came, as UTF-8.  Returns ``id_col``,
    n_bytes, kept (the remaining bytes) and n_spans (stretches cut out), one row
    per row of ``docs``; an empty table gives none.  Null texts count as empty.
    Rows without an id stay whole and are compared with nothing; rows with equal
    ids are not compared with each other.
    """
    every = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    length = F.octet_length("text").cast("long")
    # Every row counts for a few bytes more, so that empty texts fill chunks too.
    parts = (every.where("id IS NOT NULL").agg(F.sum(length + 64)).first()[0] or 0) // _CHUNK + 1
    chunks = every.where("id IS NOT NULL").mapInPandas(_dealt(parts), _TEXTS).groupBy("chunk")
    answers = (
        chunks.applyInPandas(_ask(parts), _QUESTIONS)
        .groupBy("part").applyInPandas(_answer, "chunk int, part int, answers binary").groupBy("chunk")
    )
    runs = chunks.cogroup(answers).applyInPandas(_runs(parts), _RUNS)
    covered = runs.groupBy("part").applyInPandas(_merge, "chunk int, covered binary").groupBy("chunk")
    cut = chunks.cogroup(covered).applyInPandas(_cut, "id long, n_bytes long, kept binary, n_spans long")
    whole = every.where("id IS NULL").select("id", length.alias("n_bytes"), F.col("text").cast("binary").alias("kept"),
                                             F.lit(0).cast("long").alias("n_spans"))
    return cut.unionByName(whole).withColumnRenamed("id", id_col)

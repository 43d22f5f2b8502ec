"""Probabilities of texts by context-tree weighting, learnt from a whole corpus.

A byte is eight binary decisions.  Each one has a Krichevsky-Trofimov estimate in
every context of 0 to ``DEPTH`` bytes before it.  Going up from the longest
context, a node mixes its own estimate with that of its longer contexts, by how
well either describes the training texts.  A context that training never saw
takes the estimate of the next shorter one.

Neither the counts nor the texts ever lie in one place.  Texts are packed in
blocks, and each block asks once for every different byte with its context, and
for every different word.  Contexts with the same last two bytes meet in one
slice, which adds up the counts of all blocks and answers them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabseg.llm.hashing import Substrings, lower_bytes, mixed
from tabseg.llm.parts import Part, cut_texts
from tabseg.llm.stage import staged

#: Bytes in the longest contexts; from 2 to 6.
DEPTH = 5
#: Characters in a block.
BLOCK = 3_600_000
#: Characters of text for each slice of the counts.
SLICE = 1 << 22
#: Words of a block that are hashed together.
WORDS_AT_ONCE = 1 << 15

WORDS, BYTES = 0, 1
_SPACE = " \t\n\v\f\r"
_IS_SPACE = np.isin(np.arange(256), list(_SPACE.encode()))
_U = np.uint64


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series at x + 8."""
    y = x + 8.0
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(np.prod([x + i for i in range(8)], axis=0))


def _mixture(zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of what nodes have seen, and the share of their own estimate in it."""
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
    if longer is None:
        return own, np.ones(len(own))
    return np.logaddexp(own, longer) - math.log(2), 1 / (1 + np.exp(np.minimum(longer - own, 700)))


def _nodes(keys: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """The node in which each byte decides its ``bit``: ``depth`` context bytes, nearest first, then the bits before."""
    byte = keys & _U(255)
    return (keys >> _U(8 * (DEPTH - depth + 1)) << _U(8)) | _U(1 << bit) | (byte >> _U(8 - bit))


def _bit(keys: np.ndarray, bit: int) -> np.ndarray:
    return (keys >> _U(7 - bit) & _U(1)).astype(np.int64)


class _Tree:
    """Nodes with two or more context bytes: by depth their keys, counts of zeros and ones, and own shares."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        keys, counts, below = keys[counts > 0], counts[counts > 0], None
        self.levels = {}
        for depth in range(DEPTH, 1, -1):
            nodes, at = np.unique(np.concatenate([_nodes(keys, depth, b) for b in range(8)]), return_inverse=True)
            bits = np.concatenate([_bit(keys, b) for b in range(8)])
            ones = np.bincount(at, np.tile(counts, 8) * bits, len(nodes))
            zeros = np.bincount(at, np.tile(counts, 8), len(nodes)) - ones
            longer = None if below is None else np.bincount(np.searchsorted(nodes, self.above(below[0])), below[1], len(nodes))
            seen, share = _mixture(zeros, ones, longer)
            self.levels[depth], below = (nodes, zeros, ones, share), (nodes, seen)
        self.nodes, self.seen = below

    @staticmethod
    def above(nodes: np.ndarray) -> np.ndarray:
        """The same decisions with one context byte less."""
        return (nodes >> _U(16) << _U(8)) | (nodes & _U(255))

    def log10(self, keys: np.ndarray, top: dict[int, tuple]) -> np.ndarray:
        """Log-probability of each byte in its context; ``top`` has the levels above this tree."""
        out = np.zeros(len(keys))
        for bit in range(8):
            chance, value = np.full(len(keys), np.nan), _bit(keys, bit)
            for depth, (nodes, zeros, ones, share) in {**self.levels, **top}.items():
                wanted = _nodes(keys, depth, bit)
                at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                found = nodes[at] == wanted if len(nodes) else np.zeros(len(keys), bool)
                at = at[found]
                own = (np.where(value[found], ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1)
                longer = chance[found]
                chance[found] = np.where(np.isnan(longer), own, share[at] * own + (1 - share[at]) * longer)
            out += np.log10(np.where(np.isnan(chance), 0.5, chance))
        return out


def _top_levels(rows: list[tuple]) -> dict[int, tuple]:
    """Levels with one and no context byte, from sums over their longer contexts."""
    nodes, longer, zeros, ones = (np.array(x) for x in zip(*sorted(rows))) if rows else (np.empty(0, int),) * 4
    out = {}
    for depth in (1, 0):
        seen, share = _mixture(zeros.astype(float), ones.astype(float), longer.astype(float))
        out[depth] = nodes.astype(np.uint64), zeros, ones, share
        nodes, at = np.unique(_Tree.above(out[depth][0]), return_inverse=True)
        longer, zeros, ones = (np.bincount(at, x, len(nodes)) for x in (seen, zeros, ones))
    return out


def _word_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of lower-cased words, some at a time: sums over all bytes of a block would take many times its size."""
    keys = np.empty(len(starts), np.uint64)
    for low in range(0, len(starts), WORDS_AT_ONCE):
        some = slice(low, low + WORDS_AT_ONCE)
        first = starts[low]
        keys[some] = Substrings(lower_bytes(data[first:ends[some][-1]]))(starts[some] - first, ends[some] - first)
    return keys | _U(1)


class _Block:
    """What the parts of a block ask for: keys of a kind, and for each text part which of them are its own."""

    def __init__(self, parts: list[tuple[bytes, bytes, bool]]):
        """``parts``: bytes before, bytes, and whether it ends its text."""
        before = [b[-DEPTH:].rjust(DEPTH, b"\0") for b, _, _ in parts]
        data = np.frombuffer(b"".join(x for b, (_, text, _) in zip(before, parts) for x in (b, text)), np.uint8)
        sizes = np.array([len(text) for _, text, _ in parts])
        owner = np.repeat(np.arange(len(parts)), sizes)
        at = np.arange(len(owner)) + (owner + 1) * DEPTH
        keys = data[at].astype(np.uint64)
        for i in range(1, DEPTH + 1):
            keys |= data[at - i].astype(np.uint64) << _U(8 * (DEPTH - i + 1))
        del at
        spaced = np.frombuffer(b" ".join([b"", *(text for _, text, _ in parts), b""]), np.uint8)
        gap = _IS_SPACE[spaced]
        starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        last = np.flatnonzero([last for *_, last in parts])  # the end of a text is a token with the key 0
        words = np.concatenate([_word_keys(spaced, starts, ends), np.zeros(len(last), np.uint64)])
        of_word = np.concatenate([np.searchsorted(np.cumsum([1, *(sizes + 1)]), starts, "right") - 1, last])
        self.asked = {WORDS: (words, of_word), BYTES: (keys, owner)}

    def slices(self, kind: int, spread: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys ordered by slice, where each slice ends, and the place of every key among them."""
        found = pa.array(self.asked[kind][0]).dictionary_encode()  # several times faster than sorting all keys
        keys, at = found.dictionary.to_numpy(), found.indices.to_numpy()
        place = mixed(keys >> _U(8 * (DEPTH - 1)) if kind == BYTES else keys) >> _U(64 - spread)
        order = np.lexsort((keys, place))
        back = np.empty(len(order), np.int32)
        back[order] = np.arange(len(order), dtype=np.int32)
        return keys[order], np.bincount(place.astype(np.int64), minlength=1 << spread).cumsum(), back[at]


def _unpacked(blob: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(blob).read_pandas()


def _squeezed(numbers: np.ndarray) -> bytes:
    """Numbers that mostly rise or stay alike: differences, split into planes of bytes and compressed."""
    planes = np.diff(numbers, prepend=numbers.dtype.type(0)).view(np.uint8).reshape(len(numbers), -1).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _restored(blob: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).reshape(-1), dtype=kind)


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10-probability of every text under a context tree of the texts for which ``training`` holds.

    Returns one row per row of ``docs``: ``id_col``, training, n_bytes, score, and
    for comparison the unigram counts of lower-cased words: n_tokens (words and one
    end), n_known (those that training texts have), train_tokens, and base_score,
    in which every token has 0.1 added to its count.  Null and empty texts have
    score 0 and one token, a null ``training`` is false, repeated rows are scored
    and counted again, and an empty table gives no rows.  With no training texts
    every bit has probability one half.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    spread = min(max(size // SLICE, 1).bit_length(), 20)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
        F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"),
    )

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        options, number = pa.ipc.IpcWriteOptions(compression="zstd"), TaskContext.get().partitionId() << 32
        texts = ((r[:3], r[3]) for batch in batches for r in batch[["row", "id", "training", "text"]].itertuples(index=False, name=None))
        for parts in cut_texts(texts, BLOCK, _SPACE):
            table = pa.Table.from_pandas(pd.DataFrame(
                [(*p.key, p.before.encode("utf-8", "surrogatepass"), p.text.encode("utf-8", "surrogatepass"), p.last) for p in parts],
                columns=["row", "id", "training", "before", "text", "last"],
            ).astype({"id": "Int64"}))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                writer.write_table(table)
            yield pd.DataFrame([(number, sink.getvalue().to_pybytes())], columns=["block", "parts"])
            number += 1

    blocks = staged(rows.mapInPandas(packed, "block long, parts binary"), "blocks")

    def asked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, parts in (pair for batch in batches for pair in zip(batch["block"], batch["parts"])):
            parts, found = _unpacked(parts), []
            block, taught = _Block(list(zip(parts["before"], parts["text"], parts["last"]))), parts["training"].to_numpy(bool)
            for kind in (WORDS, BYTES):
                keys, ends, at = block.slices(kind, spread)
                counts = np.bincount(at[taught[block.asked[kind][1]]], minlength=len(keys)).astype(np.uint32)
                for slice_, (low, high) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                    if high > low:
                        found.append((kind, slice_, number, _squeezed(keys[low:high]), _squeezed(counts[low:high])))
            yield pd.DataFrame(found, columns=["kind", "slice", "block", "keys", "counts"])

    def met(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """All keys that blocks ask for in a slice, their counts in training texts, and which ones each block means."""
        asked = [_restored(k, np.uint64) for k in group["keys"]]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(at, np.concatenate([_restored(c, np.uint32) for c in group["counts"]]), len(keys)).astype(np.int64)
        meant = [_squeezed(part.astype(np.uint32)) for part in np.split(at, np.cumsum([len(a) for a in asked])[:-1])]
        return pd.DataFrame(
            [(*key, _squeezed(keys), _squeezed(counts), int(counts.sum()), int((counts > 0).sum()), group["block"].tolist(), meant)],
            columns=["kind", "slice", "keys", "counts", "total", "distinct", "blocks", "meant"],
        )

    questions = blocks.mapInPandas(asked, "kind int, slice int, block long, keys binary, counts binary")
    slices = staged(questions.groupBy("kind", "slice").applyInPandas(
        met, "kind int, slice int, keys binary, counts binary, total long, distinct long, blocks array<long>, meant array<binary>"
    ), "slices")
    known = slices.where(F.col("kind") == WORDS).agg(F.sum("total"), F.sum("distinct")).first()
    n, distinct = (x or 0 for x in known)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, counts in (pair for batch in batches for pair in zip(batch["keys"], batch["counts"])):
            tree = _Tree(_restored(keys, np.uint64), _restored(counts, np.int64))
            _, zeros, ones, _ = tree.levels[2]
            yield pd.DataFrame({"node": tree.above(tree.nodes).astype(np.int64), "seen": tree.seen, "zeros": zeros, "ones": ones})

    sums = slices.where(F.col("kind") == BYTES).select("keys", "counts").mapInPandas(summed, "node long, seen double, zeros double, ones double")
    # One context byte and up to seven bits: never more than 65,280 rows.
    top = _top_levels([tuple(r) for r in sums.groupBy("node").agg(F.sum("seen"), F.sum("zeros"), F.sum("ones")).collect()])

    def answered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            keys, values = _restored(row.keys, np.uint64), _restored(row.counts, np.int64)
            if row.kind == BYTES:
                values = _Tree(keys, values).log10(keys, top)
            values, compress = values.astype(np.float32), zstandard.ZstdCompressor(level=1).compress
            found = [compress(values[_restored(at, np.uint32)].tobytes()) for at in row.meant]
            yield pd.DataFrame({"kind": row.kind, "slice": row.slice, "block": row.blocks, "values": found})

    answers = slices.mapInPandas(answered, "kind int, slice int, block long, values binary")

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for parts, answers in (pair for batch in batches for pair in zip(batch["parts"], batch["answers"])):
            parts = _unpacked(parts)
            block = _Block(list(zip(parts["before"], parts["text"], parts["last"])))
            expand = zstandard.ZstdDecompressor().decompress
            add, values = lambda kind, x: np.bincount(block.asked[kind][1], x, len(parts)), {}
            for kind in (WORDS, BYTES):
                found = b"".join(expand(a["values"]) for a in answers if a["kind"] == kind)
                values[kind] = np.frombuffer(found, np.float32).astype(np.float64)[block.slices(kind, spread)[2]]
            yield parts[["row", "id", "training"]].assign(
                n_bytes=parts["text"].str.len(), score=add(BYTES, values[BYTES]), n_tokens=add(WORDS, None).astype(int),
                n_known=add(WORDS, values[WORDS] > 0).astype(int), base=add(WORDS, np.log10(values[WORDS] + 0.1)),
            )

    by_block = answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("kind", "slice", "values"))).alias("answers"))
    parts = blocks.join(by_block, "block").select("parts", "answers").mapInPandas(
        scored, "row long, id long, training boolean, n_bytes long, score double, n_tokens long, n_known long, base double"
    )
    per_token = math.log10(n + 0.1 * (distinct + 1))
    return parts.groupBy("row").agg(
        F.first("id").alias(id_col), F.first("training").alias("training"),
        *[F.sum(c).alias(c) for c in ("n_bytes", "score", "n_tokens", "n_known", "base")],
    ).select(
        id_col, "training", "n_bytes", "score", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * per_token).alias("base_score"),
    )

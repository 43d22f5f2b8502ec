"""Phrases whose words meet more often than their own counts explain.

Every word begins one window of the longest phrase length, held in columns of
leading words; where its piece of text ends earlier, the window is padded.  Only
these windows are counted.  SQL's ROLLUP then adds them up to the counts of all
shorter phrases, because every phrase is the beginning of some window.

Most windows are rare and differ from each other only in their last words.
Windows with the same first two words meet in one task, which cuts off the words
that make them too rare to be, or to explain, a phrase.  All counts that are
asked for stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tabseg.llm.hashing import ODD, Substrings, lower_bytes, mixed
from tabseg.llm.parts import Part, cut_texts
from tabseg.llm.stage import staged

#: Characters that are split into windows at a time.
TOGETHER = 3_600_000
#: Windows that meet in one task, about.
SLICE_WINDOWS = 1 << 20

_PIECE_ENDS = ".,;:!?\n\v\f\r"
_ENDS_PIECE = np.isin(np.arange(256), list(_PIECE_ENDS.encode()))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), [9, 32])


def _added_up(windows: pa.Table, least: int) -> tuple[pa.Table, np.ndarray]:
    """Equal windows in one row, cut after the last word up to which they occur ``least`` times; and a row of each."""
    words = windows.column_names[1:-1]
    codes = lambda name: windows[name].combine_chunks().dictionary_encode().indices.to_numpy(zero_copy_only=False)
    n = windows["n"].to_numpy()
    group, length = codes("lang").astype(np.int64), np.zeros(len(n), np.int64)
    kept, frequent = group, np.ones(len(n), bool)
    for k, name in enumerate(words, 1):
        group = np.unique(group << 32 | codes(name), return_inverse=True)[1]
        if k > 1:
            frequent = frequent & (np.bincount(group, n)[group] >= least)
        length, kept = np.where(frequent, k, length), np.where(frequent, group, kept)
    _, first, same = np.unique(kept * (len(words) + 1) + length, return_index=True, return_inverse=True)
    out, length = windows.take(pa.array(first)), length[first]
    for k, name in enumerate(words, 1):
        out = out.set_column(k, name, pc.if_else(pa.array(length >= k), out[name], ""))
    return out.set_column(len(words) + 1, "n", pa.array(np.bincount(same, n).astype(np.int64))), first


def _windows(texts: list[Part], names: list[str]) -> tuple[pa.Table, np.ndarray]:
    """The windows of some texts (lang, columns ``names``, n), and hashes of their first two words."""
    pa.default_memory_pool().release_unused()  # a worker process keeps what earlier texts needed
    raw = [part.text.encode("utf-8", "surrogatepass") for part in texts]
    data = lower_bytes(np.frombuffer(b"\n".join([b"", *raw, b""]), np.uint8))
    gap = _ENDS_WORD[data]
    starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    piece = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)[starts]
    text = np.searchsorted(np.cumsum([1, *(len(r) + 1 for r in raw)]), starts, "right") - 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts), [np.sum(ends - starts)]]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts) + 1, pa.py_buffer(offsets), pa.py_buffer(data[~gap]))  # the last one is empty
    columns = {"lang": pa.array([part.key for part in texts]).take(pa.array(text))}
    hashes = np.append(Substrings(data)(starts, ends), np.uint64(0))
    at = np.arange(len(starts))
    for k, name in enumerate(names):
        following = np.minimum(at + k, len(starts) - 1)
        columns[name] = words.take(pa.array(np.where((at + k < len(starts)) & (piece[following] == piece), following, len(starts))))
    # A frequent first word is spread over eight places by the word after it.
    place = mixed(hashes[:-1] * ODD[0] + hashes[1:] % np.uint64(8) * (piece == np.append(piece[1:], -1)))
    return pa.table({**columns, "n": np.ones(len(starts), np.int64)}), place


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """lang, words and n of all phrases of up to ``longest`` words that occur ``least`` times.

    The row without words has the number of all words of its language.
    """
    names = [f"w{k}" for k in range(1, longest + 1)]
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    spread = min(max(size // 6 // SLICE_WINDOWS, 1).bit_length(), 20)

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for part in cut_texts((pair for batch in batches for pair in zip(batch["lang"], batch["text"])), TOGETHER, _PIECE_ENDS):
            windows, place = _windows(part, names)
            windows, first = _added_up(windows, 0)
            place = place[first] >> np.uint64(64 - spread)
            order = np.argsort(place, kind="stable")
            windows, ends, rows, low = windows.take(pa.array(order)), np.bincount(place.astype(np.int64)).cumsum(), [], 0
            for slice_, high in enumerate(ends.tolist()):
                if high > low:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, windows.schema, options=options) as writer:
                        writer.write_table(windows.slice(low, high - low))
                    rows.append((slice_, sink.getvalue().to_pybytes()))
                low = high
            yield pd.DataFrame(rows, columns=["slice", "windows"])

    def met(group: pd.DataFrame) -> pd.DataFrame:
        pa.default_memory_pool().release_unused()
        windows = pa.concat_tables(pa.ipc.open_stream(w).read_all() for w in group["windows"])
        return _added_up(windows, least)[0].to_pandas()

    padded = texts.mapInPandas(sent, "slice int, windows binary").groupBy("slice").applyInPandas(
        met, f"lang string, {', '.join(f'{w} string' for w in names)}, n long"
    )
    summed = docs.sparkSession.sql(
        f"""SELECT lang, {', '.join(names)}, SUM(n) AS n, {longest} - BIT_COUNT(GROUPING_ID()) AS length
            FROM {{padded}} GROUP BY lang, ROLLUP({', '.join(names)})""", padded=padded,
    )
    words = F.slice(F.array(*names), F.lit(1), F.col("length").cast("int"))
    return summed.select("lang", words.alias("words"), "n").where((F.size("words") == 0) | (F.col("n") >= least) & ~F.array_contains("words", ""))


def cut_score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * whole² / (left * right)), exact for counts up to 10^15."""
    whole, left, right = (c.cast("decimal(20,0)") for c in (whole, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * whole * whole, left * right)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, covered_percent: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how much their words belong together.

    Words are separated by spaces and tabs, phrases end at punctuation and line
    breaks, and A-Z are lower-cased.  A phrase that occurs a = ``least`` times or
    more is scored at each place where it can be cut in two, by a² over the
    product of both parts' counts; the lowest score counts, at its first place.
    Phrases are left out when one longer phrase has ``covered_percent`` of their
    occurrences or more.  Returns lang, rank, phrase, a, l and r (counts of both
    parts), n (words of the language) and score in millionths.

    A null language is ``und``.  Null and empty texts have no words, repeated rows
    count again, ties go to the more frequent phrase and then to the smaller one
    in byte order, and an empty table gives no rows.
    """
    counts = staged(phrase_counts(docs, longest, least, text_col, lang_col), "phrases")
    joined = lambda words: F.array_join(words, " ")
    parts = counts.where("size(words) > 0").select(F.col("lang"), joined("words").alias("part"), F.col("n").alias("of_part"))
    phrases = counts.where("size(words) > 1")

    places = F.sequence(F.lit(1), F.size("words") - 1)
    cuts = phrases.select("lang", joined("words").alias("phrase"), "words", F.col("n").alias("a"), F.explode(places).alias("cut")).select(
        "lang", "phrase", "a", "cut", joined(F.slice("words", F.lit(1), F.col("cut"))).alias("left"),
        joined(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("of_part").alias(count)), ["lang", side])
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct(cut_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")).alias("lowest")
    )

    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda k: F.transform(F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: joined(F.slice("words", i, k))),
    ))
    covers = phrases.where("size(words) > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))
    )
    best = W.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = kept.select("lang", "phrase", "a", "lowest.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("size(words) = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

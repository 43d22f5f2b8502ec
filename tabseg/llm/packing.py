"""Packing of tokenized documents into training sequences of several lengths.

Each document is routed to the shortest context that holds it; what exceeds the
longest context is first cut off in full windows.  Windows are then filled from
the longest context down.  A window opens with the longest waiting piece, and
its gap is closed with the best-fitting pieces of the shorter contexts; when
none fits, the shortest one is cut.  So windows end up exactly full, and only
the last one of a batch can need padding.

That is done for one short stretch of documents after another, and a window left
open takes in the next stretch.  So windows keep to the order of the documents.

Windows of one context length are grouped into steps of equally many tokens.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabseg.llm.tokens import encode_texts, id_memory

CONTEXTS = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 16
#: Tokens whose documents are put in windows together.
STRETCH_TOKENS = 1 << 16

#: Document's place in its batch, first token, number of tokens.
Piece = tuple[int, int, int]


def pack(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> Iterator[tuple[int, list[Piece]]]:
    """Windows (context length, pieces in order) that hold every token once."""
    longest = contexts[-1]
    waiting: list[tuple[int, int, int]] = []  # length, document, start; shortest first
    context, window, room, gathered = 0, [], 0, 0
    for doc, length in enumerate(lengths):
        full = length - length % longest
        for start in range(0, full, longest):
            yield longest, [(doc, start, longest)]
        if length > full:
            waiting.append((length - full, doc, full))
        gathered += length
        if gathered < STRETCH_TOKENS and doc + 1 < len(lengths):
            continue
        gathered = 0
        waiting.sort()
        while waiting:
            if not room:
                length, doc, start = waiting.pop()
                context = contexts[bisect_left(contexts, length)]
                window, room = [(doc, start, length)], context - length
            while room and waiting:
                at = bisect_right(waiting, (room + 1,))
                if at:
                    length, doc, start = waiting.pop(at - 1)
                else:
                    whole, doc, start = waiting.pop(0)
                    length = room
                    insort(waiting, (whole - room, doc, start + room))
                window.append((doc, start, length))
                room -= length
            if not room:
                yield context, window
    if room:
        yield context, window


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                   contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack every document's tokens, ended by ``end_id``, into windows of ``contexts``.

    Returns one row per piece: ``id_col``, start (the document's tokens before
    the piece), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset (in the sequence), context (its length when full) and
    step_id.  Rows are packed where they are, without a shuffle, so sequences
    follow the order of the table.  A null or empty text is its end token
    alone, a repeated row is packed again, and an empty table gives no rows.
    """
    contexts = tuple(sorted(contexts))

    def pack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = id_memory(tokenizer)
        sequence = step = TaskContext.get().partitionId() << 33
        windows, steps = Counter(), {}  # by context length
        for batch in batches:
            encoded = encode_texts(memory, batch["text"].tolist(), end_id)
            doc_ids, rows = batch["id"].tolist(), []
            for context, window in pack([len(ids) // 4 for ids in encoded], contexts):
                if windows[context] * context % step_tokens == 0:
                    steps[context], step = step, step + 1
                windows[context] += 1
                offset = 0
                for doc, start, length in window:
                    ids = encoded[doc]
                    rows.append((doc_ids[doc], start, length, ids[4 * start:4 * (start + length)], len(ids) // 4,
                                 sequence, offset, context, steps[context]))
                    offset += length
                sequence += 1
            yield pd.DataFrame(rows, columns=names).astype({"id": "Int64"})

    schema = ("id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "context int, step_id long")
    names = [field.split()[0] for field in schema.split(", ")]
    pairs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return pairs.mapInPandas(pack_batches, schema).withColumnRenamed("id", id_col)

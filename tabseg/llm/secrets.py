"""Secrets in texts: patterns of known forms, and random-looking strings.

Three patterns find assigned credentials, access keys and long hexadecimal
numbers.  Any other long run of key characters is scored by two character
Markov models, one of random strings and one of ordinary words and identifiers:
the logarithm of the likelihood ratio says how much better the first explains it.

Everything runs as built-in expressions; spans count code points and exclude
their end.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the group that holds the secret itself with its least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    # The same runs as [0-9a-f]+ of 16 or more, without listing every short one.
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: How much likelier a string must be random than ordinary, as a natural logarithm.
MIN_LOG_RATIO = 12.0
#: Documents whose words are the sample of ordinary strings, at most.
SAMPLE_DOCUMENTS = 2000

_SPAN = "array<struct<start: int, kind: int, end: int, secret: string>>"


@dataclass(frozen=True)
class CharacterModels:
    """Log-likelihood ratio of each pair of characters, random over ordinary.

    A character's code is its place in the alphabet from 1; 0 is the start of a
    string or any other character.
    """

    log_ratio: tuple[float, ...]

    def score(self, value: Column) -> Column:
        # A constant array, folded once when the query is planned.
        table = F.split(F.lit(",".join(f"{x:.5f}" for x in self.log_ratio)), ",").cast("array<double>")
        size = len(ALPHABET) + 1

        def add(state: Column, code: Column) -> Column:
            ratio = F.element_at(table, state["last"] * size + code + 1)
            return F.struct(code.alias("last"), (state["total"] + ratio).alias("total"))

        start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
        return F.aggregate(_codes(value), start, add, lambda state: state["total"])


def _codes(value: Column) -> Column:
    characters = F.filter(F.split(value, ""), lambda c: c != "")
    return F.transform(characters, lambda c: F.instr(F.lit(ALPHABET), c))


def fit_character_models(samples: DataFrame) -> CharacterModels:
    """Fit both models to labelled strings: columns value and is_random.

    Null and empty values add nothing; without samples every ratio is zero.
    """
    codes = samples.where("value <> ''").select("is_random", _codes(F.col("value")).alias("codes"))
    pairs = codes.select("is_random", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.slice("codes", 1, F.size("codes") - 1)).alias("last"), F.col("codes").alias("next"),
    )).alias("pair"))
    size = len(ALPHABET) + 1
    counts = {label: [1.0] * size**2 for label in (True, False)}
    # At most two rows for each pair of alphabet characters.
    for row in pairs.groupBy("is_random", "pair").count().where("is_random IS NOT NULL").collect():
        counts[row["is_random"]][row["pair"][0] * size + row["pair"][1]] += row["count"]
    share = {
        label: [n / sum(table[i - i % size:i - i % size + size]) for i, n in enumerate(table)]
        for label, table in counts.items()
    }
    return CharacterModels(tuple(log(a / b) for a, b in zip(share[True], share[False])))


def _spans(text: Column, kind: str, found: str, secrets: str, pattern: str, least: int) -> Column:
    """Spans of all matches, placed by the lengths of the text between them."""
    between = F.split(text, pattern, -1)

    def add(state: Column, i: Column) -> Column:
        start = state["at"] + F.length(F.get(between, i))
        end = start + F.length(F.get(F.col(found), i))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        F.get(F.col(secrets), i).alias("secret"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    empty = F.array().cast(_SPAN)
    placed = F.aggregate(
        F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("at"), empty.alias("spans")), add,
        lambda state: state["spans"],
    )
    return F.when(F.size(found) > 0, F.filter(placed, lambda s: F.length(s["secret"]) >= least)).otherwise(empty)


def _with_spans(texts: DataFrame, patterns: tuple) -> DataFrame:
    """``texts`` (id, text) with a column of spans for each kind."""
    text = F.coalesce("text", F.lit(""))
    matches = texts.select(
        "id", text.alias("text"),
        *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"{kind}_found") for kind, p, _, _ in patterns],
        *[F.regexp_extract_all(text, F.lit(p), F.lit(group)).alias(f"{kind}_secrets") for kind, p, group, _ in patterns if group],
    )
    return matches.select("id", "text", *[
        _spans(F.col("text"), kind, f"{kind}_found", f"{kind}_secrets" if group else f"{kind}_found", p, least).alias(kind)
        for kind, p, group, least in patterns
    ])


def labelled_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples for the models: secrets of known form are random, other words are not.

    The secrets come from all documents, the words from at most
    ``sample_documents`` of them, those with the smallest hashes of their ids.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = _with_spans(texts, PATTERNS).select(F.explode(F.concat(*[F.col(kind) for kind, *_ in PATTERNS])).alias("span"))
    chosen = texts.select("id").orderBy(F.xxhash64("id"), "id").limit(sample_documents)
    sample = texts.join(F.broadcast(chosen), "id", "left_semi")
    bare = reduce(lambda text, p: F.regexp_replace(text, p[1], " "), PATTERNS, F.col("text"))
    words = sample.select(F.explode(F.regexp_extract_all(bare, F.lit(r"[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("value"))
    return known.select(F.col("span.secret").alias("value"), F.lit(True).alias("is_random")).unionByName(
        words.withColumn("is_random", F.lit(False))
    )


def secret_spans(docs: DataFrame, models: CharacterModels, id_col: str = "doc_id", text_col: str = "text",
                 min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """All secrets of every text: ``id_col`` and spans, an array of (start, kind, end, secret).

    ``kind`` is a place in ``KINDS``, and spans are in order of start, then kind.
    Random-looking strings are reported where no pattern has matched.  Null and
    empty texts have no spans, and every row gives one row.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = _with_spans(texts, (*PATTERNS, (RANDOM, CANDIDATE, 0, 16)))
    known = spans.select("id", F.concat(*[F.col(kind) for kind, *_ in PATTERNS]).alias("known"), RANDOM)
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (k["end"] > s["start"]))
    random = F.filter(RANDOM, lambda s: apart(s) & (models.score(s["secret"]) >= min_log_ratio))
    return known.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", random)).alias("spans"))


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

"""Finding credentials in texts: fixed patterns, and character models of randomness.

Two Markov models describe which character follows which: one of random
strings, one of ordinary identifiers. A string is reported when it is much
likelier under the first. Everything runs in Spark SQL functions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents, texts

# Patterns by kind, in the order of their report. A match of the first needs a value of MIN_VALUE characters.
PATTERNS = {
    "assign": r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_VALUE = 6
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WORD = "[A-Za-z0-9+/_=-]"
SIGNS = "+/_=-"
UPPER, LOWER, DIGITS = ALPHABET[:26], ALPHABET[26:52], ALPHABET[52:62]
# What keys are written in: hexadecimal in either case, base 32, 36 in either case, 62, and 64 in both of its forms.
KEY_ALPHABETS = [DIGITS + LOWER[:6], DIGITS + UPPER[:6], UPPER + "234567", UPPER + DIGITS, LOWER + DIGITS, ALPHABET[:62], ALPHABET[:64], ALPHABET[:62] + "-_"]
SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("value")), 1, F.size(found))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(none)


def pattern_matches(text: Column) -> dict[str, Column]:
    """Matches of each of ``PATTERNS``."""
    found = {kind: matches(text, pattern) for kind, pattern in PATTERNS.items()}
    value = lambda m: F.regexp_extract(m["value"], PATTERNS["assign"], 1)
    return found | {"assign": F.filter(found["assign"], lambda m: F.length(value(m)) >= MIN_VALUE)}


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def random_strings(spark: SparkSession, per_alphabet: int = 500, length: int = 40) -> DataFrame:
    """``value``: strings of evenly spread characters for each of ``KEY_ALPHABETS``, the same on every call."""

    def string(alphabet: str) -> Column:
        place = lambda at: F.pmod(F.xxhash64("id", at, F.lit(alphabet)), F.lit(len(alphabet))).cast("int") + 1
        return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(length)), lambda at: F.lit(alphabet).substr(place(at), F.lit(1))), "")

    return spark.range(per_alphabet).select(F.explode(F.array(*map(string, KEY_ALPHABETS))).alias("value"))


def labelled_samples(docs: DataFrame, min_length: int = 16) -> DataFrame:
    """``value, random``: :func:`random_strings`, and as ordinary ones the distinct words outside of ``PATTERNS``.

    Random strings do not come from ``docs``, so that keys of every alphabet are
    known however few or many the texts hold. Words shorter than ``min_length``
    are in small letters between two spaces: identifiers are made of them.
    """
    rest = F.regexp_replace("text", "|".join(PATTERNS.values()), " ")
    short = F.filter(F.split(F.lower(rest), "[^a-z0-9]+"), lambda w: F.length(w).between(2, min_length - 1))
    long = F.regexp_extract_all(rest, F.lit(f"{WORD}{{{min_length},}}"), F.lit(0))
    words = F.array_distinct(F.concat(F.transform(short, lambda w: F.concat(F.lit(" "), w, F.lit(" "))), long))
    ordinary = texts(docs).select(F.explode(words).alias("value")).distinct()
    return ordinary.withColumn("random", F.lit(False)).union(random_strings(docs.sparkSession).withColumn("random", F.lit(True)))


def identifier_pairs(pairs: dict[str, int]) -> Counter[str]:
    """Pairs of characters in identifiers, from those in words.

    Words stand in them in small letters, capitals or with a first capital, and
    meet directly (camelCase) or at one or more of ``SIGNS``. A space in a pair
    is the start or end of a word.
    """
    found, starts, ends = Counter(), Counter(), Counter()
    for pair, n in pairs.items():
        if pair[0] == " ":
            starts[pair[1]] += n
        elif pair[1] == " ":
            ends[pair[0]] += n
        else:
            found.update(dict.fromkeys({pair, pair.upper(), pair[0].upper() + pair[1].lower()}, n))
    words = sum(starts.values())
    for sign in SIGNS:
        found[sign * 2] += words
        for c, n in starts.items():
            found.update(dict.fromkeys({sign + c, sign + c.upper()}, n))
        for c, n in ends.items():
            found.update(dict.fromkeys({c + sign, c.upper() + sign}, n))
    for (e, n), (s, m) in product(ends.items(), starts.items()):
        found[e + s.upper()] += n * m / words
    return found


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """log P(next | character, random) - log P(next | character, ordinary) for all pairs of ``ALPHABET``.

    ``samples`` has ``value`` and ``random``. Only the pair counts, at most two
    per pair of characters, leave the executors. Each count starts at one, so
    without samples all ratios are 0 and nothing is reported.
    """
    pairs = samples.select("random", F.explode(F.sequence(F.lit(1), F.length("value") - 1)).alias("at"), "value").where("at > 0 and at < length(value)")
    counts = {True: {}, False: {}}
    for r in pairs.groupBy("random", F.expr("substring(value, at, 2)").alias("pair")).count().collect():
        counts[r["random"]][r["pair"]] = r["count"]

    def logs(found: dict[str, float]) -> list[float]:
        rows = [[1 + found.get(a + b, 0) for b in ALPHABET] for a in ALPHABET]
        return [math.log(n / sum(row)) for row in rows for n in row]

    return [r - o for r, o in zip(logs(counts[True]), logs(identifier_pairs(counts[False])), strict=True)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a word's character pairs; above 0 it looks random."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    place = lambda at: F.instr(F.lit(ALPHABET), value.substr(at, F.lit(1))) - 1
    steps = F.sequence(F.lit(1), F.length(value) - 1)
    total = F.aggregate(steps, F.lit(0.0), lambda s, at: s + F.get(table, place(at) * len(ALPHABET) + place(at + 1)))
    return (total / (F.length(value) - 1)).alias("randomness")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def secrets_in(text: Column, ratios: list[float], min_length: int = 20, min_ratio: float = 0.25) -> Column:
    """Secrets of a text: an array of ``start, rank, end, kind, value`` in the order of start, then kind.

    Kinds are those of ``PATTERNS``, then ``random``: words of ``min_length``
    characters that no pattern covers and whose :func:`randomness` is at least
    ``min_ratio``. An empty text has none.
    """

    def ranked(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))

    def combined(found: Column) -> Column:
        known = F.concat(*(found[kind] for kind in PATTERNS))
        unknown = F.filter(found["random"], lambda w: ~F.exists(known, lambda k: _overlaps(w, k)) & (randomness(w["value"], ratios) >= min_ratio))
        spans = [*(found[kind] for kind in PATTERNS), unknown]
        return F.sort_array(F.concat(*(ranked(s, k, kind) for k, (s, kind) in enumerate(zip(spans, [*PATTERNS, "random"], strict=True)))))

    found = pattern_matches(text) | {"random": matches(text, f"{WORD}{{{min_length},}}")}
    return let(F.struct(*(spans.alias(kind) for kind, spans in found.items())), combined)


def masked(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every secret, and every run of overlapping ones, replaced by ``mask``."""

    def add(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        replaced = F.when(s["start"] >= state["at"], F.concat(state["text"], before, F.lit(mask))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), replaced.alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, add, rest)).otherwise(text)


def mask_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and ``n_chars`` counted anew; a null text stays null."""
    text = F.col("text")
    docs = docs.withColumn("text", let(secrets_in(text, ratios), lambda s: masked(text, s)))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and the places of all as ``kind:start:end``."""
    docs = texts(documents(spark, data_dir))
    ratios = likelihood_ratios(labelled_samples(docs))
    count = lambda s, kind: F.size(F.filter(s, lambda x: x["kind"] == kind)).cast("long")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    report = lambda s: F.struct(
        *(count(s, kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(places(F.filter(s, lambda x: x["kind"] != "random")), 256).alias("base_sha256"),
        places(s).alias("spans"),
    )
    return docs.select("doc_id", F.inline(F.transform(F.array(secrets_in(F.col("text"), ratios)), report)))

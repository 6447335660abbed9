"""Document fingerprints as Merkle trees, built from Spark SQL functions.

The leaves of a tree are a text's paragraphs, its branches the sections they
stand in. Equal roots mean equal texts; where roots differ, the branches and
leaves that differ show where the texts do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines are sections, sentences paragraphs. A longer sentence is cut behind one word in WORDS_PER_CUT, chosen by its hash.
PARAGRAPH = r"[^.!?。！？\n]+[.!?。！？]*|[.!?。！？]+"
WORDS_PER_CUT = 16


def paragraphs(line: Column) -> Column:
    """The paragraphs of a line, which together are the line.

    What a text says decides where it is cut, not how far from its start, so an
    insertion moves no cut behind it. Text without spaces or sentence ends is
    one paragraph. Cuts are marked by line breaks, which no line holds itself.
    """
    cut = lambda word: F.xxhash64(word) % WORDS_PER_CUT == 0
    marked = F.transform(F.split(line, " ", -1), lambda word: F.when(cut(word), F.concat(word, F.lit("\n"))).otherwise(word))
    return F.regexp_extract_all(F.array_join(marked, " "), F.lit(PARAGRAPH), F.lit(0))


def merkle_tree(text: Column) -> Column:
    """``root`` (hex) and ``sections``, an array of ``hash`` and ``paragraphs`` (their hashes).

    A null text has the tree of an empty one. Hashes inside the tree are 128-bit,
    and the root is the SHA-256 over all of them, line breaks included.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    leaves = lambda line: F.transform(paragraphs(line), F.md5)
    branches = F.transform(F.transform(lines, leaves), lambda p: F.struct(F.md5(F.array_join(p, "")).alias("hash"), p.alias("paragraphs")))
    return F.transform(F.array(branches), lambda s: F.struct(F.sha2(F.array_join(s["hash"], ""), 256).alias("root"), s.alias("sections")))[0]


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root, then after each ``;`` a section's paragraphs as 8 hex digits each."""
    section = lambda s: F.array_join(F.transform(s["paragraphs"], lambda p: F.substring(p, 1, 8)), "")
    return F.concat_ws(";", tree["root"], F.transform(tree["sections"], section))


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct paragraphs that two trees have in common, from 0 to 1; 1 for equal texts."""
    leaves = lambda tree: F.array_distinct(F.flatten(tree["sections"]["paragraphs"]))
    total = F.size(leaves(a)) + F.size(leaves(b))
    shared = 2 * F.size(F.array_intersect(leaves(a), leaves(b))) / F.greatest(total, F.lit(1))
    return F.when(a["root"] == b["root"], 1.0).otherwise(shared)


def changed_sections(old: Column, new: Column) -> Column:
    """Numbers, from 0, of the sections of ``new`` whose branch is not in ``old``."""
    numbered = F.transform(new["sections"], lambda s, k: F.struct(s["hash"].alias("hash"), k.alias("number")))
    return F.filter(numbered, lambda s: ~F.array_contains(old["sections"]["hash"], s["hash"]))["number"]

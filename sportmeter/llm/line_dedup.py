"""Removing lines that equal or nearly equal an earlier line of any document.

Two lines are near when one changed, added or missing word turns one into the other. Such lines
share a variant: the words that are left when one word is deleted. So every line emits all of
these as hashed keys, lines with equal keys are joined, the edit distance is verified on the words,
and the earliest line is kept.

A line's earliest partner is a minimum over each key, so no key's lines are ever paired with one another.
Equal lines are one line with a first place. One edit leaves one half of a line as it was, and
only lines that share a half with another emit their variants.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportmeter.llm.store import sent_if_small, stored, text_columns

#: Lines with fewer words are removed only as exact repeats: a one-word edit makes another line of them.
MIN_WORDS = 6
#: Of the running hash of a line's words; products of two remainders fit into 64 bits.
PRIME, BASE = 2_147_483_647, 1_000_003
#: Characters of scripts written without spaces (Thai to Burmese, Khmer, Chinese and Japanese). Each is
#: compared like a word of its own, and two count as much as a word towards the length of a line.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3000-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF\x{20000}-\x{3FFFF}]"


def _words(line: Column) -> Column:
    apart = F.when(F.length(line) < F.octet_length(line), F.regexp_replace(line, UNSPACED, " $0 ")).otherwise(line)
    return F.filter(F.split(apart, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _without(words: Column, i: Column) -> Column:
    """The words but for the i-th, from 1; all for 0."""
    return F.array_join(F.filter(words, lambda w, at: at != i - 1), " ")


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line, text) of the lines with a word."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def near_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line) of every line to remove from (doc_id, text); lines count from 0."""
    half = F.expr("array(int(size(words) / 2), int((size(words) - 1) / 2))")
    halves = F.flatten(F.transform(F.array_distinct(half), lambda h: F.array(
        F.xxhash64(F.lit("head"), h, F.slice("words", 1, h)), F.xxhash64(F.lit("tail"), h, F.slice("words", F.size("words") - h + 1, h)))))
    unspaced = F.when(F.length("text") < F.octet_length("text"), F.regexp_count("text", F.lit(UNSPACED))).otherwise(0)
    worded = _lines(docs).select("doc_id", "line", _words(F.col("text")).alias("words"), unspaced.alias("unspaced"))
    # Near lines are looked for among the long ones.
    long = F.size("words") - F.col("unspaced") / 2 >= min_words
    lines = stored(worded.select("doc_id", "line", F.xxhash64("words").alias("code"), F.when(long, halves).alias("halves")), "lines")
    distinct = stored(lines.groupBy("code").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies"), F.min("halves").alias("halves")), "distinct")

    keys = distinct.select("code", "first", F.explode("halves").alias("half"))
    shared = keys.groupBy("half").agg(F.min("code").alias("a"), F.max("code").alias("b")).where("a <> b").select("half")
    alike = stored(keys.join(shared, "half", "left_semi").select("first.doc_id", "first.line", "code").distinct(), "alike")
    near = distinct.limit(0).select("code")
    if not alike.isEmpty():
        words = _lines(docs).join(sent_if_small(alike), ["doc_id", "line"]).select("code", F.struct("doc_id", "line").alias("first"), _words(F.col("text")).alias("words"))
        near = _with_earlier_neighbour(stored(words, "words"))

    near = near.distinct().withColumn("near", F.lit(True))
    gone = distinct.join(near, "code", "left").where("copies > 1 or near").select("code", "first", F.coalesce("near", F.lit(False)).alias("near"))
    gone = stored(gone, "gone")
    return lines.select("doc_id", "line", "code").join(sent_if_small(gone, 40), "code").where("near or first <> struct(doc_id, line)").select("doc_id", "line")


def _variants(lines: DataFrame) -> DataFrame:
    """(code, first, i, key) for each line without its i-th word, from 1, and for the whole line as 0.

    Each word is hashed once. A key joins two hashes of the words that are left, which follow from running
    values at the place of the gap: a polynomial modulo PRIME, which depends on their order, and the
    exclusive or of their hashes, which has more bits.
    """
    hashed = lines.select("code", "first", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    start = F.struct(F.array(F.lit(0).cast("long")).alias("upto"), F.array(F.lit(1).cast("long")).alias("power"), F.lit(0).cast("long").alias("all"))

    def step(run: Column, h: Column) -> Column:
        upto = (F.element_at(run["upto"], -1) * BASE + F.pmod(h, F.lit(PRIME))) % PRIME
        return F.struct(F.array_append(run["upto"], upto).alias("upto"), F.array_append(run["power"], F.element_at(run["power"], -1) * BASE % PRIME).alias("power"), run["all"].bitwiseXOR(h).alias("all"))

    run = hashed.select("code", "first", "h", F.aggregate("h", start, step).alias("run")).select("code", "first", "h", "run.*")
    none = F.array(F.lit(0).cast("long"))
    gaps = F.arrays_zip(F.concat(none, F.slice("upto", F.lit(1), F.size("h"))).alias("before"), F.col("upto").alias("through"), F.reverse("power").alias("power"), F.concat(none, "h").alias("h"))
    at = run.select("code", "first", "all", F.element_at("upto", -1).alias("whole"), F.posexplode(gaps).alias("i", "gap")).select("*", "gap.*")
    # Leaving out a word takes its part, and a power of BASE from the words before it.
    left = F.pmod((F.col("before") - F.col("through")) * F.col("power") % PRIME + F.col("whole"), F.lit(PRIME))
    return at.select("code", "first", "i", F.xxhash64(left, F.col("all").bitwiseXOR(F.col("h"))).alias("key"))


def _with_earlier_neighbour(lines: DataFrame) -> DataFrame:
    """Codes of those of the distinct lines (code, first, words) that have an earlier one within one edit."""
    variants = stored(_variants(lines), "variants")
    least = stored(variants.groupBy("key", "i").agg(F.min("first").alias("other")), "least")
    # A changed word: both lack the word at i. An added word: one lacks it, the other is whole.
    changed = variants.where("i > 0").join(least, ["key", "i"]).select("code", "first", "other", "i", F.col("i").alias("j"))
    whole = least.where("i = 0").select("key", "other", F.lit(0).alias("j"))
    lacking = least.where("i > 0").groupBy("key").agg(F.min(F.struct("other", "i")).alias("m")).select("key", "m.other", F.col("m.i").alias("j"))
    added = variants.where("i > 0").join(whole, "key").union(variants.where("i = 0").join(lacking, "key")).select("code", "first", "other", "i", "j")
    pairs = changed.union(added).where("other < first").groupBy("code", "other").agg(F.min(F.struct("i", "j")).alias("at"))
    mine = lines.select("code", F.col("words").alias("x"))
    others = lines.select(F.col("first").alias("other"), F.col("words").alias("y"))
    verified = pairs.join(mine, "code").join(others, "other").where(_without(F.col("x"), F.col("at.i")) == _without(F.col("y"), F.col("at.j")))
    return verified.select("code")


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_lines, n_removed, text): every document without the lines that an earlier one equals or nearly equals.

    "Earlier" is a smaller key, or a line further up in the same text. Lines are cut at line feeds,
    and words at ASCII white space and around characters of UNSPACED. Lines under `min_words` words go only
    if an earlier one has the same words; lines without a word stay. The earliest of a chain of
    near lines stays even if later ones are near only to each other. A null text stays null with
    0 lines. Keys must be unique: repeated rows lose the same lines. Other columns are ignored.
    """
    docs = text_columns(docs, key, text)
    split = F.split("text", "\n")
    drops = F.col("drops")
    removed = F.coalesce(F.when(drops.isNotNull(), F.size(drops)), F.lit(0)).cast("long")
    lines = F.coalesce(F.when(F.col("text").isNotNull(), F.size(split)), F.lit(0)).cast("long")
    return docs.join(_drops(docs, min_words), "doc_id", "left").select("doc_id", lines.alias("n_lines"), removed.alias("n_removed"), _left(F.col("text"), drops).alias("text"))


def _drops(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, drops): the lines to remove from each document that loses any."""
    return sent_if_small(stored(near_lines(docs, min_words).groupBy("doc_id").agg(F.collect_set("line").alias("drops")), "drops"), 64)


def _left(text: Column, drops: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(drops, i))
    return F.when(drops.isNull(), text).otherwise(F.array_join(kept, "\n"))


def without_near_lines(docs: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` with the text that `dedup_lines` leaves, and their other columns as they were.

    Documents that had words and have none left are removed.
    """
    found = _drops(text_columns(docs, key, text), min_words).select(F.col("doc_id").alias("__key"), F.col("drops").alias("__drops"))
    drops = F.col("__drops")
    joined = docs.join(found, docs[key] == F.col("__key"), "left").where(drops.isNull() | _left(docs[text], drops).rlike(r"[^\x20\x09-\x0D]"))
    return joined.select(*(_left(docs[c], drops).alias(c) if c == text else docs[c] for c in docs.columns))

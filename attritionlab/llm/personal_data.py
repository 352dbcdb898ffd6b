"""Personal data in whole texts: fixed patterns, and identifiers learned from their context.

E-mail addresses, IPv4 addresses, payment-card and phone numbers are found by pattern and checked
(parts of an address, Luhn digit, count of digits). These matches are the seeds of a bootstrap over
the graph of words (instances) and the words right before and after them (lexical patterns):

1. A pattern with enough distinct believed instances of a kind is counted in all texts. It is trusted
   if believed instances stand at nearly all of its places, so every ordinary word counts against it.
2. The words beside trusted patterns are counted in all texts. A word is believed as far as its places
   are those beside trusted patterns, so an ordinary word, which stands anywhere, is not.
3. Newly believed words support further patterns. The rounds end when no pattern is added.

Believed words beside a trusted pattern that no fixed pattern covers are added as spans, for example
an account name written where e-mail addresses stand.

Only DataFrame functions are used. Null texts have no spans. Repeated rows get equal results, and an
empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.spans import TAGGED, bound, count_of, find_spans, listed, running, tagged
from attritionlab.llm.storage import stored
from attritionlab.operators.joins import join_dimension

# A match can only begin where a run of its first characters begins, or right after the match
# before it; saying so keeps long runs without a match linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)
WORD = r"[^\x20\x09-\x0D]+"
SMALL_PART = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.|$)){4}$"


def _luhn(digits: Column) -> Column:
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int")).otherwise(
        2 * c.cast("int") - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(SMALL_PART)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _fixed_spans(text: Column, kind: str) -> Column:
    spans = F.filter(find_spans(text, PATTERNS[kind]), lambda s: _valid(kind, s["value"]))
    sign = {"email": "@", "ip": ".", "phone": "+"}.get(kind)
    possible = text.contains(sign) if sign else text.rlike("[0-9]")
    none = F.array().cast(TAGGED)
    return F.when(possible, tagged(spans, kind, KINDS.index(kind))).otherwise(none)


def personal_data(docs: DataFrame, min_seeds: int = 5, confidence: float = 0.9,
                  belief: float = 0.5) -> DataFrame:
    """Find personal data in ``docs`` (doc_id, text; other columns are ignored).

    Returns (doc_id, fixed, learned), one row per input row: arrays of (start, rank, end, kind)
    in code points, the spans of the fixed patterns and those that contexts add. A pattern is
    trusted with ``min_seeds`` distinct instances, at the share ``confidence`` of its places; a word is
    believed if the share ``belief`` of its places is on one side of trusted patterns.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id",
                        F.coalesce("text", F.lit("")).alias("text"))
    scanned = texts.select("doc_id", "row_key", "text", F.concat(
        *[_fixed_spans(F.col("text"), kind) for kind in KINDS]).alias("fixed"))
    scanned = stored(scanned.select("doc_id", "row_key", "fixed", F.when(F.size("fixed") > 0, F.filter(
        _words_in_place("text", "fixed"), lambda w: w["kind"].isNotNull())).alias("seeds")))
    seeds = stored(scanned.select(F.explode("seeds").alias("word")).select(
        "word.value", "word.kind", F.explode(_patterns("word")).alias("pattern"))
        .groupBy("value", "kind", "pattern").agg(F.count("*").alias("places")))
    marks = _bootstrap(texts, seeds, min_seeds, confidence, belief)
    # Positions are worked out only for texts with such a word beside such a pattern.
    held = _join_small(texts, marks.select("row_key").distinct(), "row_key").dropDuplicates(["row_key"]).join(
        scanned.select("row_key", "fixed").dropDuplicates(["row_key"]), "row_key")
    best = F.max(F.struct("score", "kind"))["kind"]
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    learned = (held.select("row_key", F.explode(_words_in_place("text", "fixed")).alias("word"))
               .where("word.kind is null")
               .select("row_key", "word.start", "word.end", "word.value", F.explode(_patterns("word")).alias("pattern"))
               .join(marks.distinct(), ["row_key", "value", "pattern"])
               .groupBy("row_key", "start", "end").agg(best.alias("kind")).groupBy("row_key")
               .agg(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind")).alias("learned")))
    return scanned.join(learned, "row_key", "left").select(
        "doc_id", "fixed", F.coalesce("learned", F.array().cast(TAGGED)).alias("learned"))


def _neighbours(words: Column) -> tuple[Column, Column]:
    """For an array of words, the word before and the word after each."""
    return (F.concat(F.array(F.lit(None).cast("string")), words).alias("before"),
            F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("after"))


def _patterns(word: str) -> Column:
    """``<`` and the word before, ``>`` and the word after, in lower case."""
    return F.array_compact(F.array(F.concat(F.lit("<"), F.lower(f"{word}.before")),
                                   F.concat(F.lit(">"), F.lower(f"{word}.after"))))


def _words(texts: DataFrame, *keep: str) -> DataFrame:
    return texts.select(*keep, F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))


def _contexts(texts: DataFrame) -> DataFrame:
    """(row_key, value, pattern) for every word of ``texts`` and each of its patterns."""
    words = F.col("words")
    return (_words(texts, "row_key")
            .select("row_key", F.explode(F.arrays_zip(words.alias("value"), *_neighbours(words))).alias("word"))
            .where("word.value is not null")
            .select("row_key", "word.value", F.explode(_patterns("word")).alias("pattern")))


def _words_in_place(text: str, fixed: str) -> Column:
    """Every word of a text as (start, end, value, before, after, kind).

    ``kind`` is that of the ``fixed`` span over the word, null without one. Words by their end and
    spans by their start are put in one order; the furthest end of the spans before a word tells
    whether one reaches into it.
    """
    event = "array<struct<at:int,is_span:boolean,start:int,reach:struct<end:int,kind:string>>>"
    spans = F.transform(fixed, lambda s: F.struct(
        s["start"], F.lit(True), s["start"], F.struct(s["end"], s["kind"]))).cast(event)

    def kinds(words: Column) -> Column:
        places = F.transform(words, lambda w: F.struct(
            w["end"], F.lit(False), w["start"], F.struct(F.lit(-1), F.lit(None).cast("string")))).cast(event)
        return bound(F.sort_array(F.concat(places, spans)), lambda events: F.transform(F.filter(F.arrays_zip(
            events.alias("event"), running(F.transform(events, lambda e: e["reach"]), F.greatest).alias("reach")),
            lambda e: ~e["event"]["is_span"]),
            lambda e: F.when(e["reach"]["end"] > e["event"]["start"], e["reach"]["kind"])))

    def described(words: Column) -> Column:
        zipped = F.arrays_zip(words.alias("word"), *_neighbours(F.transform(words, lambda w: w["value"])),
                              kinds(words).alias("kind"))
        return F.transform(F.filter(zipped, lambda z: z["word"].isNotNull()), lambda z: F.struct(
            z["word"]["start"].alias("start"), z["word"]["end"].alias("end"), z["word"]["value"].alias("value"),
            z["before"].alias("before"), z["after"].alias("after"), z["kind"].alias("kind")))

    return bound(find_spans(F.col(text), WORD), described)


def _bootstrap(texts: DataFrame, seeds: DataFrame, min_seeds: int, confidence: float, belief: float) -> DataFrame:
    """(row_key, value, pattern, kind, score) of believed words beside trusted patterns.

    Trust and belief only grow, so the rounds end. Each looks up only patterns and words that no
    round before it has looked up, and shuffles counts of these, not the words of the texts.
    """
    certain = seeds.withColumn("weight", F.lit(1.0))
    support, n_trusted = certain, 0
    pattern_places = beside = word_places = links = marks = None

    def count_patterns(keys: DataFrame) -> DataFrame:
        words = _words(texts).select(F.explode("words").alias("word")).select(F.lower("word").alias("word"))
        return _join_small(words, keys, "word").groupBy("word").agg(F.count("*").alias("all_places"))

    def count_words(keys: DataFrame) -> DataFrame:
        words = _words(texts).select(F.explode("words").alias("value"))
        return _join_small(words, keys, "value").groupBy("value").agg(F.count("*").alias("all_places"))

    def link_words(keys: DataFrame) -> DataFrame:
        return _join_small(_contexts(texts), keys, "value").groupBy("value", "pattern").agg(
            F.count("*").alias("places"))

    while True:
        candidates = stored(support.groupBy("pattern", "kind").agg(
            F.sum("weight").alias("support"), F.sum(F.col("weight") * F.col("places")).alias("places"))
            .where(F.col("support") >= min_seeds).withColumn("word", F.expr("substring(pattern, 2)")))
        pattern_places = _looked_up(candidates, "word", pattern_places, count_patterns)
        trusted = stored(candidates.join(pattern_places, "word").select(
            "pattern", "kind", (F.col("places") / F.col("all_places")).alias("score"))
            .where(F.col("score") >= confidence))
        before, n_trusted = n_trusted, trusted.count()
        if marks is not None and n_trusted == before:
            return marks
        beside = _looked_up(trusted, "pattern", beside, lambda keys: _join_small(_contexts(texts), keys, "pattern"))
        marked = beside.join(trusted, "pattern").join(seeds.select("value").distinct(), "value", "left_anti")
        word_places = _looked_up(marked, "value", word_places, count_words)
        believed = stored(marked.groupBy("value", "kind", F.substring("pattern", 1, 1).alias("side"))
                          .agg(F.count("*").alias("marked")).join(word_places, "value")
                          .groupBy("value", "kind").agg(F.max(F.col("marked") / F.col("all_places")).alias("weight"))
                          .where(F.col("weight") >= belief))
        marks = marked.join(believed.select("value", "kind"), ["value", "kind"])
        links = _looked_up(believed, "value", links, link_words)
        support = certain.unionByName(links.join(believed, "value"))


def _looked_up(rows: DataFrame, column: str, known: DataFrame | None, look_up: Callable) -> DataFrame:
    """``look_up`` of the distinct values of ``column`` that ``known`` lacks, added to it."""
    keys = rows.select(column).distinct()
    if known is not None:
        keys = keys.join(known.select(column).distinct(), column, "left_anti")
    keys = stored(keys)
    if known is not None and keys.isEmpty():
        return known
    found = stored(look_up(keys))
    return found if known is None else known.unionByName(found)


def _join_small(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    return join_dimension(rows, keys, column, max_broadcast_rows=200_000)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: matches per kind, a digest of the fixed spans and all spans."""
    found = personal_data(docs)
    return found.select(
        "doc_id", *[count_of(F.col("fixed"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"),
        listed(F.concat("fixed", "learned")).alias("spans"))

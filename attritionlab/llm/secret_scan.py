"""Secrets in whole texts, found through an inverted index of trigrams.

Every rule is a regular expression. The literal text that a match must hold gives a Boolean query
over trigrams: some alternative of each literal part must have all of its trigrams. One pass over
the texts builds the postings of just those trigrams; intersecting them leaves a few candidate
documents per rule, and only these are read again and matched. Rules without such text (plain
hexadecimal runs) are matched in the first pass. Only DataFrame functions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attritionlab.llm.spans import any_of, count_of, find_spans, listed, replace_spans, tagged
from attritionlab.llm.storage import stored


@dataclass(frozen=True)
class Rule:
    """A pattern, and the length its ``group`` must reach for a match to count."""
    kind: str
    pattern: str
    least: int
    group: int = 0


FIXED_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 16),
)
# Formats with a fixed marker: PEM private keys, chat-service tokens, signed web tokens.
MARKED_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 20),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 30),
)
RULES = FIXED_RULES + MARKED_RULES
_LITERALS = 64


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Trigrams (lower case) that any match holds: for every part, all of one alternative.

    Text of fixed spelling is followed through groups, alternatives and optional characters;
    anything else ends the part. A part that can be shorter than three characters says nothing,
    and an empty list means that the rule has no mandatory trigram.
    """
    parts: list[set[str]] = []

    def spellings(items) -> set[str] | None:
        """All spellings of a sequence, or None where it is not of fixed spelling."""
        texts = {""}
        for item in items:
            following = step(*item)
            if following is None or len(following) * len(texts) > _LITERALS:
                return None
            texts = {a + b for a, b in product(texts, following)}
        return texts

    def step(kind, value) -> set[str] | None:
        name = str(kind)
        if name == "LITERAL":
            return {chr(value).lower()}
        if name == "SUBPATTERN":
            return spellings(value[3])
        if name == "BRANCH":
            options = [spellings(option) for option in value[1]]
            return None if None in options else set().union(*options)
        if name == "MAX_REPEAT" and value[1] == 1:
            inner = spellings(value[2])
            return None if inner is None else inner | ({""} if value[0] == 0 else set())
        return None

    texts = {""}
    for item in re._parser.parse(pattern):
        following = step(*item)
        if following is None or len(following) * len(texts) > _LITERALS:
            parts.append(texts)
            texts = following or {""}
        else:
            texts = {a + b for a, b in product(texts, following)}
    parts.append(texts)
    return [[frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in sorted(part)]
            for part in parts if min(map(len, part)) >= 3]


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    def long_enough(s: Column) -> Column:
        value = F.regexp_extract(s["value"], rule.pattern, rule.group) if rule.group else s["value"]
        return F.length(value) >= rule.least

    return tagged(F.filter(find_spans(text, rule.pattern), long_enough), rule.kind, rank)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in ``docs`` (doc_id, text; other columns are ignored).

    Returns (row_key, doc_id, secrets), one row per input row: a hash of doc_id and text, the id,
    and an array of (start, rank, end, kind) in code points, where rank is the rule's place in
    ``rules``. A null text has none.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for part in query for one in part for t in one})
    text, none = F.coalesce("text", F.lit("")), F.array().cast(
        "array<struct<start:int,rank:int,end:int,kind:string>>")
    folded = F.lower(text)
    scanned = stored(docs.select("doc_id", "text", folded.alias("folded")).select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
        F.concat(none, *[_spans(text, rule, i) for i, rule in enumerate(rules)
                         if not queries[rule]]).alias("read"),
        F.array_compact(F.array(*[F.when(F.col("folded").contains(t), F.lit(t)) for t in trigrams])
                        .cast("array<string>")).alias("trigrams")))
    postings = scanned.select(F.explode("trigrams").alias("trigram"), "row_key")
    lengths = {row[0]: row[1] for row in postings.groupBy("trigram").count().collect()}
    held = postings.groupBy("row_key").agg(F.collect_set("trigram").alias("held"))

    def all_of(one: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, sorted(one))), F.col("held"))) == 0

    matches = {rule: F.lit(True) for rule in rules if queries[rule]}
    for rule in matches:
        for part in queries[rule]:
            matches[rule] = matches[rule] & any_of([all_of(one) for one in part])
    candidates = held.select("row_key", F.array_compact(F.array(
        *[F.when(test, F.lit(rule.kind)) for rule, test in matches.items()])
        .cast("array<string>")).alias("rules")).where(F.size("rules") > 0)
    # Of the texts, only those that hold the rarest trigram of some alternative are shuffled.
    rarest = {min(one, key=lambda t: (lengths.get(t, 0), t))
              for rule in matches for one in queries[rule][0]}
    again = docs.select("doc_id", "text").where(any_of([F.lower("text").contains(t) for t in sorted(rarest)]))
    verified = (again.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").dropDuplicates(["row_key"])
                .join(candidates, "row_key")
                .select("row_key", F.concat(none, *[
                    F.when(F.array_contains("rules", rule.kind), _spans(F.col("text"), rule, i))
                    .otherwise(none) for i, rule in enumerate(rules) if rule in matches]).alias("verified")))
    return scanned.join(verified, "row_key", "left").select(
        "row_key", "doc_id", F.sort_array(F.concat("read", F.coalesce("verified", none))).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: matches per fixed rule, a digest of their spans and all spans."""
    fixed = [rule.kind for rule in FIXED_RULES]
    found = find_secrets(docs)
    return found.select(
        "doc_id", *[count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in fixed],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(fixed))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def mask_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The rows and columns of ``docs`` with every secret in ``text`` replaced by ``mark``.

    Overlapping secrets are replaced once, from the first start to the last end.
    """
    found = (find_secrets(docs).where(F.size("secrets") > 0).select("row_key", "secrets")
             .dropDuplicates(["row_key"]))
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    text = F.col("row.text")
    masked = F.when(F.col("secrets").isNull(), text).otherwise(replace_spans(text, F.col("secrets"), mark))
    return (docs.select(F.xxhash64("doc_id", "text").alias("row_key"), row).join(found, "row_key", "left")
            .select(*[masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))

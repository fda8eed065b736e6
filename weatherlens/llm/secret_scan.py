"""Secrets in texts, found through a trigram index.

Each rule is a regular expression. Whatever it matches must contain certain
runs of three characters; from the expression follows a Boolean query, one
set of trigrams for each way through its alternatives. An inverted index
keeps postings of all trigrams that some rule asks for, the postings of a
set are intersected, and a rule runs only over the documents that remain.
Rules without mandatory trigrams run over every document.

Everything is built of DataFrame functions. Positions count code points.

Defined cases: a null text counts as empty and has no secret; rows that
share an id are scanned if any of them is a candidate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _constants as codes
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherlens.llm.redaction import redacted

#: Ways through a rule's alternatives beyond which a part counts as unknown text.
MOST_WAYS = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds a secret if ``group`` of the match has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Base rules first, in the order that breaks ties between spans.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)


def _ways(parsed) -> list[list[str]]:
    """Each way through an expression as literal runs, parted where the text is unknown."""
    ways = [[""]]

    def follow(parts: list[list[str]]) -> list[list[str]]:
        if len(ways) * len(parts) > MOST_WAYS:
            return [[*way, ""] for way in ways]
        return [[*way[:-1], way[-1] + part[0], *part[1:]] for way in ways for part in parts]

    for code, value in parsed:
        if code is codes.LITERAL:
            ways = follow([[chr(value).lower()]])
        elif code is codes.IN and len(value) <= 8 and all(c is codes.LITERAL for c, _ in value):
            ways = follow([[chr(c).lower()] for _, c in value])
        elif code is codes.BRANCH:
            ways = follow([way for branch in value[1] for way in _ways(branch)])
        elif code is codes.SUBPATTERN:
            ways = follow(_ways(value[3]))
        elif code is codes.MAX_REPEAT and value[:2] == (0, 1):
            ways = follow([[""], *_ways(value[2])])
        elif code is codes.MAX_REPEAT and value[0]:
            ways = follow([[*way, ""] for way in _ways(value[2])])
        else:
            ways = follow([["", ""]])
    return ways


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case trigrams, one of which every match contains in full; None if there is no such query."""
    sets = [{run[k:k + 3] for run in way for k in range(len(run) - 2)} for way in _ways(expressions.parse(pattern))]
    if not all(sets):
        return None
    return [s for k, s in enumerate(sets) if not any(t < s or (t == s and j < k) for j, t in enumerate(sets))]


def _words(trigrams) -> Column:
    return F.array(*map(F.lit, sorted(trigrams)))


def candidates(rows: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """``key`` and the ``kinds`` of the rules whose trigram query each document meets."""
    wanted = set().union(*(s for sets in queries.values() for s in sets))
    text = rows.select("key", F.lower("text").alias("low"))
    postings = text.select("key", F.explode(F.filter(_words(wanted), lambda t: F.contains("low", t))).alias("trigram"))
    found = postings.groupBy("key").agg(F.collect_set("trigram").alias("trigrams"))
    met = [F.when(reduce(Column.__or__, (F.size(F.array_except(_words(s), "trigrams")) == 0 for s in sets)), F.lit(kind))
           for kind, sets in queries.items()]
    return found.select("key", F.array_compact(F.array(*met)).alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """All spans of one rule: the text between matches gives their positions."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    between = F.split(text, rule.pattern, -1)

    def step(done: Column, pair: Column) -> Column:
        start = done["end"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        secret = F.regexp_extract(pair["match"], rule.pattern, rule.group) if rule.group else pair["match"]
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(F.length(secret) >= rule.least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    empty = F.expr("cast(array() as array<struct<start:int,number:int,end:int>>)")
    pairs = F.filter(F.arrays_zip(between.alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull())
    pairs = F.transform(pairs, lambda p: F.struct(p["gap"].alias("gap"), p["match"].alias("match")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("end"), empty.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(empty)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id``, ``text`` and ``found`` (start, number of the rule, end), in order of start and rule."""
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.xxhash64(id_column).alias("key"))
    indexed = candidates(rows, {k: q for k, q in queries.items() if q})
    joined = rows.join(indexed, "key", "left")
    empty = F.expr("cast(array() as array<struct<start:int,number:int,end:int>>)")
    parts = []
    for number, rule in enumerate(rules):
        spans = _spans(F.col("text"), rule, number)
        may = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        parts.append(F.when(may, spans).otherwise(empty) if queries[rule.kind] else spans)
    return joined.select("doc_id", "text", F.array_sort(F.concat(*parts)).alias("found"))


def span_list(found: Column, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(kinds, s["number"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``<secret>`` in place of each secret; null texts stay null.

    Every text is rewritten where it is, so no index is needed and nothing moves.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    found = docs.withColumn("found", F.concat(*[_spans(text, rule, 0) for rule in rules]))
    return redacted(found, docs.columns, text_column, "number", ["secret"])

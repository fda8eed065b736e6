"""Personal data in texts: fixed rules, and boosted trees for what they miss.

Broad generators propose spans that may overlap: anything around an "@" or a
written "at", groups of digits with separators, and codes that start at a
digit. Gradient-boosted
trees score a span by its format and its surroundings; a span counts if its
score reaches a threshold that was calibrated on texts kept out of training.
Spans of the fixed rules always count, and a proposed span that overlaps one
adds nothing.

The trees learn from all texts, in a few short Spark jobs for each tree: tasks add up
the examples by feature value, and only these sums, whose size is fixed, reach the driver.
They learn from the fixed rules' own spans, rewritten in place into
formats that the rules leave out, such as an address with "(at)" or a phone
number without "+". Other proposed spans are the counterexamples, except those
in one of these formats, which may be personal data. Numbers without any
separator remain counterexamples: most are none, and the surroundings decide.

Defined cases: a null text counts as empty; matches that fail a rule's check
are dropped and the search goes on behind them; with no example of either
kind to learn from, only the fixed rules apply.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherlens.llm.redaction import redacted
from weatherlens.llm.storage import small_batches, stored
from weatherlens.llm.words import slices

#: The precision that the threshold must reach.
PRECISION = 0.98
TREES, DEPTH, RATE = 40, 3, 0.3
#: Values of each feature between which a tree may split, and steps of 1 in slopes and scores. Whole steps add up to the same sum in any order.
LIMITS, _SLOPE_STEPS, _SCORE_STEPS = 25, 1 << 20, 10_000

_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match starts where a run of digits starts, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[+(]?[0-9][0-9()./\x20-]{5,40}[0-9]")
_CODES = re.compile(r"[0-9][A-Za-z0-9]{6,80}")
_AT = re.compile(r"@|[(\[]at[)\]]")
_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+\x20?$")
_AFTER = re.compile(r"\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]+)+")
_HINTS = re.compile(r"mail|phone|tel|fax|call|contact|card|visa|account|address|server|host|\bip\b", re.IGNORECASE)
KINDS = ("email", "ip", "card", "phone", "other")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their "@": each character is read once, however long its word is."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done
        at = text.find("@", done)


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return all(len(p) < 4 and int(p or 0) <= 255 for p in parts)


def clear_of(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``spans`` that overlap none of the spans ``taken``."""
    taken = sorted(taken)
    starts, reach = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
    before = [bisect_left(starts, b) for _, b in spans]
    return [s for s, k in zip(spans, before) if not k or reach[k - 1] <= s[0]]


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each span that a fixed rule accepts, by kind and start."""
    out = [(0, *span) for span in _emails(text)]
    out += [(1, *m.span()) for m in _IP.finditer(text) if _is_ip(m[0])]
    out += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 15 and _is_card(m[0])]
    out += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return out


def proposals(text: str) -> list[tuple[int, int]]:
    """Spans that might be personal data."""
    out = [m.span() for m in _NUMBERS.finditer(text)]
    out += [m.span() for m in _CODES.finditer(text) if not m[0].isdigit()]
    for m in _AT.finditer(text):
        before = _BEFORE.search(text, max(0, m.start() - 80), m.start())
        after = _AFTER.match(text, m.end(), m.end() + 120)
        if before and after:
            out.append((before.start(), after.end()))
    return out


def variants(kind: int, span: str) -> list[str]:
    """A span that a fixed rule accepts, in formats that the rule leaves out."""
    if KINDS[kind] == "email":
        name, host = span.split("@")
        return [f"{name} @ {host}", f"{name} (at) {host}", f"{name}[at]{host.replace('.', '[dot]')}"]
    if KINDS[kind] == "card":
        groups = re.findall("[0-9]{1,4}", _digits(span))
        return [".".join(groups), "/".join(groups)]
    if KINDS[kind] == "phone":
        groups = re.findall("[0-9]+", span)
        return list(dict.fromkeys([span[1:].strip(), *(mark.join(groups) for mark in " -./")]))
    return []


def shape(span: str) -> str:
    """The format of a proposed span: the last part of an address, or a number with 0 for each digit."""
    return re.split("[^A-Za-z0-9]+", span)[-1].lower() if _AT.search(span) else re.sub("[0-9]", "0", span)


def examples(text: str) -> Iterator[tuple[list[float], bool, str]]:
    """Features, truth and format of rewritten spans and of proposals that no fixed rule covers."""
    fixed = fixed_spans(text)
    for a, b in clear_of(proposals(text), [s[1:] for s in fixed]):
        yield features(text, a, b), False, shape(text[a:b])
    for kind, x, y in fixed:
        before, after = text[max(0, x - 80):x], text[y:y + 80]
        for new in variants(kind, text[x:y]):
            near, start, end = before + new + after, len(before), len(before) + len(new)
            covered = fixed_spans(near)
            for a, b in proposals(near):
                if a <= start and end <= b and not any(a < v and u < b for _, u, v in covered):
                    yield features(near, a, b), True, shape(near[a:b])


def features(text: str, start: int, end: int) -> list[float]:
    """Format and surroundings of a span."""
    span, digits = text[start:end], _digits(text[start:end])
    groups = re.findall(r"[0-9]+", span)
    near = text[max(0, start - 40):start]
    return [end - start, len(digits), len(groups), max(map(len, groups), default=0), span.count("."), span.count("-"),
            span.count(" "), span.count("/"), span.count("("), span[0] == "+", "@" in span, len(digits) / (end - start),
            sum(c.isalpha() for c in span), len(digits) > 12 and luhn(digits),
            len(groups) == 4 and span.count(".") == 3 and all(len(g) < 4 and int(g) < 256 for g in groups),
            near[-1:].isalnum(), text[end:end + 1].isalnum(), bool(_HINTS.search(near)), near.endswith("\n") or not near]


@dataclass
class Trees:
    """Boosted regression trees of one depth: each has a feature and a limit for every inner node, and leaf values."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    base: float = 0.0
    threshold: float = 2.0

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows, truth, half, shapes = [], [], [], []
            for text, own in zip(part.column("text").to_pylist(), part.column("half").to_pylist()):
                for values, right, form in examples(text):
                    rows.append([float(v) for v in values])
                    truth.append(right)
                    half.append(own)
                    shapes.append(form)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(truth, pa.bool_()),
                                              pa.array(half, pa.bool_()), pa.array(shapes, pa.string())],
                                             ["features", "truth", "half", "shape"])


def _coded(limits: np.ndarray):
    """Each feature as the number of its limits that it exceeds, one byte each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("features").to_pylist(), float).reshape(-1, limits.shape[1])
            codes = np.stack([np.searchsorted(edges, column) for edges, column in zip(limits.T, x.T)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), *batch.columns[1:]],
                                             ["codes", *batch.schema.names[1:]])

    return run


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, truth and number of the examples."""
    codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    return codes, batch.column("truth").to_numpy(zero_copy_only=False).astype(float), batch.column("n").to_numpy()


def _slopes(model: Trees, feature: np.ndarray, limit: np.ndarray, level: int):
    """First and second derivative of the loss, summed by node of one level, feature and code."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, total = LIMITS + 1, 0
        for batch in batches:
            x, y, n = _read(batch)
            p, node = model.probability(x), np.zeros(len(x), np.int64)
            for _ in range(level):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
            slot = (node - (2**level - 1)) * width
            sums = [np.bincount(slot + codes, np.rint(part * _SLOPE_STEPS) * n, width << level)
                    for part in (p - y, p * (1 - p)) for codes in x.T]
            total = total + np.stack(sums).astype(np.int64)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    return run


def _tree(own: DataFrame, model: Trees, features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree that lowers the loss most, node by node."""
    inner = 2**DEPTH - 1
    feature, limit, value = np.zeros(inner, np.int64), np.zeros(inner, np.int64), np.zeros(2**DEPTH)
    for level in range(DEPTH):
        parts = own.mapInArrow(_slopes(model, feature, limit, level), "sums binary").collect()  # one row of fixed size for each task
        sums = sum(np.frombuffer(r["sums"], np.int64) for r in parts).reshape(2, features, 2**level, LIMITS + 1) / _SLOPE_STEPS
        for k in range(2**level):
            g, h = sums[:, :, k]
            left, all_g, all_h = np.cumsum(sums[:, :, k], axis=2)[:, :, :-1], g[0].sum(), h[0].sum()
            gain = left[0]**2 / (left[1] + 1) + (all_g - left[0])**2 / (all_h - left[1] + 1)
            at = np.unravel_index(gain.argmax(), gain.shape)
            node = 2**level - 1 + k
            feature[node], limit[node] = at
            if level == DEPTH - 1:
                below = left[:, at[0], at[1]]
                value[2 * k:2 * k + 2] = [-RATE * a / (b + 1) for a, b in (below, (all_g - below[0], all_h - below[1]))]
    return feature, limit, value


def _scores(model: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, n = _read(batch)
            step = np.floor(model.probability(x) * _SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(n), pa.array(n * y.astype(np.int64))], ["step", "n", "right"])

    return run


def _threshold(kept_out: DataFrame, model: Trees, precision: float) -> float:
    """The lowest score from which on enough of the examples are right; more than 1 if there is none."""
    scores = kept_out.mapInArrow(_scores(model), "step long, n long, right long").groupBy("step").agg(F.sum("n").alias("n"), F.sum("right").alias("right"))
    steps = scores.toPandas().sort_values("step", ascending=False)
    good = np.flatnonzero(steps["right"].cumsum() >= precision * steps["n"].cumsum())
    return float(steps["step"].iloc[good[-1]] / _SCORE_STEPS) if len(good) else 2.0


def training_examples(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Different examples of all texts with their number ``n``; ``half`` marks texts that are kept out of training."""
    half = F.pmod(F.xxhash64(F.xxhash64(id_column, F.lit("personal data"))), F.lit(2)) == 0
    rows = small_batches(docs).select(F.col(f"`{text_column}`").alias("text"), half.alias("half")).where("text is not null")
    found = rows.mapInArrow(_examples, "features array<double>, truth boolean, half boolean, shape string")
    found = stored(found.groupBy("features", "truth", "half", "shape").agg(F.count(F.lit(1)).alias("n")), "examples")
    formats = found.where("truth and translate(shape, '0', '') != ''").select("shape").distinct()
    wrong = found.where("not truth").join(formats, "shape", "left_anti")
    return found.where("truth").unionByName(wrong).select("features", "truth", "half", "n")


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", precision: float = PRECISION) -> Trees:
    """Train on one half of all documents and choose the threshold on the other."""
    found = stored(training_examples(docs, id_column, text_column), "examples")
    model, numbers = Trees(), {(r["half"], r["truth"]): r["n"] for r in found.groupBy("half", "truth").agg(F.sum("n").alias("n")).collect()}
    if len(numbers) < 4:
        return model
    parts = np.linspace(0.02, 0.98, LIMITS).tolist()
    features = len(found.select("features").first()[0])
    limits = np.array(found.where("not half").agg(*[
        F.percentile(F.get("features", F.lit(k)), parts, F.col("n")).alias(f"f{k}") for k in range(features)]).first(), float).T
    coded = (found.mapInArrow(_coded(limits), "codes binary, truth boolean, half boolean, n long")
             .groupBy("codes", "truth", "half").agg(F.sum("n").alias("n")))
    coded = stored(coded, "coded-examples")
    own = coded.where("not half")
    model.base = float(np.log(numbers[False, True] / numbers[False, False]))
    for _ in range(TREES):
        model.trees.append(_tree(own, model, features))
    model.threshold = _threshold(coded.where("half"), model, precision)
    model.trees = [(feature, limits[limit, feature], value) for feature, limit, value in model.trees]
    return model


def personal_spans(text: str, model: Trees) -> list[tuple[int, int, int]]:
    """Kind, start and end of all spans, those of the fixed rules first."""
    fixed = fixed_spans(text)
    open_spans = clear_of(proposals(text), [s[1:] for s in fixed]) if model.trees else []
    if open_spans:
        score = model.probability(np.array([features(text, a, b) for a, b in open_spans], float))
        last = 0
        for a, b in sorted(s for s, p in zip(open_spans, score) if p >= model.threshold):
            if a >= last:
                fixed.append((len(KINDS) - 1, a, b))
                last = b
    return fixed


def _find(model: Trees):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
        for whole in batches:
            texts = whole.column("row").field("text")
            for part in slices(pa.RecordBatch.from_arrays([*whole.columns, texts], ["row", "text"]), "text"):
                found = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t or "", model)]
                         for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(found, kind)], ["row", "found"])

    return run


def find_personal_data(docs: DataFrame, model: Trees, text_column: str = "text") -> DataFrame:
    """``docs`` with ``found``: kind number, start and end (code points) of each span.

    An input column named ``found`` is replaced.
    """
    rest = [c for c in small_batches(docs).columns if c != "found"]
    row = F.struct(F.col(f"`{text_column}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in rest if c != text_column]).alias("rest"))
    rows = docs.select(row.alias("row"))
    found = rows.mapInArrow(_find(model), f"row {rows.schema['row'].dataType.simpleString()}, "
                                          "found array<struct<kind:int,start:int,end:int>>")
    columns = [F.col("row.text").alias(c) if c == text_column else F.col("row.rest").getField(c).alias(c) for c in rest]
    return found.select(*columns, "found")


def redact(docs: DataFrame, model: Trees, text_column: str = "text") -> DataFrame:
    """``docs`` with ``<kind>`` in place of each span; overlapping spans are replaced together."""
    return redacted(find_personal_data(docs, model, text_column), docs.columns, text_column, "kind", KINDS)

"""Personal data in texts: strict patterns, and further candidates judged by boosted trees.

E-mail addresses, IP addresses, card numbers and phone numbers that match a strict pattern
are always reported.  Generators with high recall also propose looser spans (numbers with
any separators, addresses with a spelled-out at sign), several for one place if it could be of
several kinds.  Boosted trees learn format and context from strict matches, as they are and
rewritten in loose formats, against numbers in other contexts.
Candidates above a threshold that is calibrated for precision are added.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwave.llm.boosting import BoostedTrees
from hitwave.llm.storage import WorkFolder

KINDS = ("email", "ip", "card", "phone")
#: Candidates that the trees learn from, at most, and the share of those above the threshold
#: that must be personal data, among the candidates held back.
SAMPLE_ROWS = 20_000
PRECISION = 0.98

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_LOCAL_END = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRACE = re.compile(r"[0-9@]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63})+")
_CONTEXT = re.compile(r"\b(?:e?-?mail|phone|tel\b|telephone|call|fax|card|visa|addr|contact|ip\b)", re.IGNORECASE)

Span = tuple[int, int, int]
FEATURES = 18
CONTEXT_FEATURE = 14


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign, looked for from there so that long words cost no time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_END:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def strict_spans(text: str) -> list[Span]:
    """(kind, start, end) of each certain match, by kind and start; matches do not overlap."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def loose_spans(text: str) -> list[Span]:
    """Candidates of any format; a number that could be a phone or a card number is both."""
    found = [(0, *m.span()) for m in _SPELLED.finditer(text)] if "at)" in text or "at]" in text else []
    for m in _NUMBER.finditer(text):
        digits = sum(map(str.isdigit, m[0]))
        found += [(2, *m.span())] * (digits >= 13) + [(3, *m.span())] * (digits <= 15)
    return found


def without(text: str, spans: list[Span]) -> str:
    """The text with the spans blanked out, so that nothing found in it overlaps them."""
    pieces, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if end > at:
            pieces += [text[at:start], "\0" * (end - max(start, at))]
            at = end
    return "".join([*pieces, text[at:]])


def loosened(kind: int, own: str) -> str:
    """A strict match in a looser format; which one depends on its length."""
    if kind == 0:
        return own.replace("@", " (at) " if len(own) % 2 else "[at]", 1)
    digits = "".join(c for c in own if c in "0123456789")
    if kind == 2:
        return ("." if len(own) % 2 else "  ").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return [own[1:], f"({local[:-7]}) {local[-7:-4]}-{local[-4:]}", f"{local[:-7]}-{local[-7:-4]}-{local[-4:]}"][int(digits[-1]) % 3] if len(local) == 10 else own[1:]


def examples(text: str, strict: list[Span]) -> list[float]:
    """Features of strict matches in place, as they are and loosened; addresses of machines have no loose form."""
    described = []
    for kind, start, end in strict:
        if kind != 1:
            before, after = text[max(0, start - 24) : start], text[end : end + 1]
            for own in (text[start:end], loosened(kind, text[start:end])):
                described += features(before + own + after, (kind, len(before), len(before) + len(own)))
    return described


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    own, before = text[start:end], text[max(0, start - 24) : start]
    digits = "".join(c for c in own if c in "0123456789")
    groups = re.split(r"[^0-9]+", own)
    return [
        float(kind), float(len(own)), float(len(digits)), float(len(groups)), float(max(map(len, groups))),
        float(own.count(" ")), float(own.count(".")), float(own.count("-")), float("(" in own), float(own[0] == "+"), float("@" in own),
        float(len(digits) > 1 and passes_luhn(digits)), float(max((int(g[:6]) for g in groups if g), default=0) < 256), float(len(set(digits))),
        float(bool(_CONTEXT.search(before))), float(before[-1:].isalnum()), float(text[end : end + 1].isalnum()), float(before[-1:] in ("", "\n")),
    ]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strict spans of each text, then the loose ones with their features, and examples to learn from."""
    for batch in batches:
        sure, spans, described, learned = [], [], [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            strict, loose = [], []
            if _TRACE.search(text) or "at)" in text or "at]" in text:
                strict = strict_spans(text)
                loose = loose_spans(without(text, strict))
            sure.append(len(strict))
            spans.append([x for s in strict + loose for x in s])
            described.append([x for s in loose for x in features(text, s)])
            learned.append(examples(text, strict))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sure, pa.int32()), pa.array(spans, pa.list_(pa.int64())), pa.array(described, pa.list_(pa.float32())), pa.array(learned, pa.list_(pa.float32()))], ["doc_id", "sure", "spans", "features", "examples"])


def train_selector(candidates: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[BoostedTrees | None, float]:
    """Trees and threshold, learned from the examples and from numbers in other contexts.

    The latter stand in texts without a strict match, with no word such as "phone" before them.
    """
    sample = candidates.filter("size(spans) > 0").orderBy(F.xxhash64("doc_id", "spans")).limit(sample_rows // 2).select("sure", "features", "examples").toArrow().to_pylist()
    x, y = [], []
    for row in sample:
        known = np.reshape(row["examples"] if row["sure"] else row["features"], (-1, FEATURES)).tolist()
        if not row["sure"]:
            known = [f for f in known if f[0] and not f[CONTEXT_FEATURE]]
        x += known
        y += [float(row["sure"] > 0)] * len(known)
    x, y = np.array(x[:sample_rows]), np.array(y[:sample_rows])
    if len(set(y.tolist())) < 2:
        return None, 1.0
    held = np.arange(len(y)) % 4 == 0
    trees = BoostedTrees().fit(x[~held], y[~held])
    score = trees.predict(x[held])
    order = np.argsort(-score, kind="stable")
    right = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
    precise = np.flatnonzero(right >= PRECISION)
    return trees, max(float(score[order][precise[-1]]), 0.5) if len(precise) else 1.0


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in whole texts.

    Returns `doc_id`, the number of strict matches of each kind (`n_email`, `n_ip`,
    `n_card`, `n_phone`), `base_sha256` (of these spans, written kind:start:end by kind and
    start, comma-joined) and `spans` (the same with the added spans).  Positions are code
    points.  A NULL or empty text has no spans, each repeated row is reported, other
    columns are ignored.
    """
    work = WorkFolder(docs.sparkSession, "personal-data")
    picked = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    kind = picked.schema["doc_id"].dataType.simpleString()
    candidates = work.saved(picked.mapInArrow(_propose, f"doc_id {kind}, sure int, spans array<long>, features array<float>, examples array<float>"))
    model = docs.sparkSession.sparkContext.broadcast(train_selector(candidates))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, threshold = model.value
        for batch in batches:
            counts, digest, every = [], [], []
            for row in batch.select(["sure", "spans", "features"]).to_pylist():
                spans = [tuple(row["spans"][i : i + 3]) for i in range(0, len(row["spans"]), 3)]
                strict, more = spans[: row["sure"]], spans[row["sure"] :]
                if more and trees:
                    best = {}
                    for (kind, *place), p in zip(more, trees.predict(np.reshape(row["features"], (-1, FEATURES))), strict=True):
                        best[tuple(place)] = max(best.get(tuple(place), (threshold, -1)), (float(p), kind))
                    more = [(kind, *place) for place, (_, kind) in best.items() if kind >= 0]
                counts.append([sum(s[0] == k for s in strict) for k in range(len(KINDS))])
                digest.append(hashlib.sha256(_listed(strict).encode()).hexdigest())
                every.append(_listed(strict + (more if trees else [])))
            columns = [pa.array([c[k] for c in counts], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(digest, pa.string()), pa.array(every, pa.string())], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return candidates.mapInArrow(select, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")

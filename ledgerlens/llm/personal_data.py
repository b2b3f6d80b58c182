"""Personal data and credentials in texts: exact patterns, plus spans found by weak supervision.

Emails, IP addresses, card numbers and phone numbers follow fixed patterns.  Other code-like strings
are candidates for credentials.  Three labelers (a shape pattern, a list of names that introduce
such strings, and the marks around them) vote yes, no or nothing; a fourth looks at how letters and
digits alternate.  Expectation-maximisation estimates each labeler's reliability from how they agree,
and a logistic classifier of span features is trained on the resulting probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import stored
from .memo import forget_words

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{8,}")
#: Shapes of access keys, hexadecimal secrets and prefixed tokens.
_SECRET_SHAPE = re.compile(r"[A-Z]{4}[A-Z0-9]{12,}|[0-9a-f]{16,}|[a-z]{2,4}_[A-Za-z0-9]{16,}")
_PLAIN_SHAPE = re.compile(r"[0-9_-]+|[A-Za-z]+[-_]?[0-9]{1,4}")
#: Words that introduce a credential, and words that introduce a harmless number or code.
CREDENTIAL_NAMES = {"password", "passwd", "pwd", "token", "secret", "key", "apikey", "api_key", "credential", "login", "auth"}
REFERENCE_NAMES = {"version", "page", "section", "chapter", "figure", "table", "isbn", "issn", "doi", "model", "part", "no", "license"}
_LAST_WORD = re.compile(r"([A-Za-z_]+)[\s=:\"']*$")

YES, NO, NOTHING = 1, 0, 2
ROUNDS = 50


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """One look at each @: the run of local characters before it and the domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        head = text[done:at]
        start = done + len(head.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every email, IP address, card and phone number, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _pattern(text: str, start: int, end: int) -> str:
    """The labelers' votes and the span's features, one character each."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    shape = NO if _PLAIN_SHAPE.fullmatch(span) else YES if _SECRET_SHAPE.fullmatch(span) else NOTHING
    word = _LAST_WORD.search(before)
    name = word.group(1).lower() if word else ""
    gazetteer = YES if name in CREDENTIAL_NAMES else NO if name in REFERENCE_NAMES else NOTHING
    context = YES if before.endswith(("=", ': "', ":")) or before.endswith('"') and text[end : end + 1] == '"' else NOTHING
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    mixture = YES if changes >= 4 else NO if changes <= 1 else NOTHING
    digits = sum(c.isdigit() for c in span)
    features = (
        min((len(span) - 8) // 6, 3),
        min(4 * digits // len(span), 3),
        min(changes // 3, 3),
        0 if span.islower() else 1 if span.isupper() else 2,
    )
    return "".join(map(str, (shape, gazetteer, context, mixture, *features)))


def _candidates(text: str, taken: list[tuple[int, int, int]]) -> list[dict]:
    if not _DIGIT.search(text):
        return []
    out, k = [], 0
    for m in _CANDIDATE.finditer(text):
        while k < len(taken) and taken[k][2] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            out.append({"start": m.start(), "end": m.end(), "pattern": _pattern(text, m.start(), m.end())})
    return out


_SPANS = "spans array<struct<start:int,kind:int,end:int>>, candidates array<struct<start:int,end:int,pattern:string>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_words()
    for batch in batches:
        spans, candidates = [], []
        for text in batch.column("text").to_pylist():
            found = base_spans(text or "")
            spans.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
            candidates.append(_candidates(text or "", sorted(found, key=lambda x: x[2])))
        i32 = pa.int32()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(spans, pa.list_(pa.struct([("start", i32), ("kind", i32), ("end", i32)]))),
                pa.array(candidates, pa.list_(pa.struct([("start", i32), ("end", i32), ("pattern", pa.string())]))),
            ],
            names=["doc_id", "text_key", "spans", "candidates"],
        )


def estimate_labels(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chance that each vote pattern marks private data, by expectation-maximisation.

    ``votes`` has a row per pattern and a column per labeler, ``counts`` the spans with that pattern.  Each
    labeler has its own chances of yes, no and nothing for either truth; they start out as mostly right.
    """
    labelers = votes.shape[1]
    table = np.tile(np.array([[0.5, 0.2, 0.3], [0.2, 0.5, 0.3]]), (labelers, 1, 1))  # truth, then no / yes / nothing
    share = 0.5
    chance = np.full(len(votes), 0.5)
    for _ in range(ROUNDS):
        logs = np.log([1 - share, share]) + sum(np.log(table[k][:, votes[:, k]]).T for k in range(labelers))
        chance = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))
        weights = np.stack([(1 - chance) * counts, chance * counts])
        share = float(np.clip(weights[1].sum() / counts.sum(), 1e-3, 1 - 1e-3))
        for k in range(labelers):
            for vote in range(3):
                table[k][:, vote] = weights[:, votes[:, k] == vote].sum(axis=1) + 1.0
            table[k] /= table[k].sum(axis=1, keepdims=True)
    return chance


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Chances from a logistic regression on one-hot features, weighted by counts (Newton steps)."""
    x = np.concatenate([np.ones((len(features), 1)), *(np.eye(4)[f] for f in features.T)], axis=1)
    weights = np.zeros(x.shape[1])
    share = counts / counts.sum()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (target - p)) - 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def accepted_patterns(counted: list[tuple[str, int]]) -> set[str]:
    """Candidate patterns that the trained classifier takes for credentials."""
    if not counted:
        return set()
    codes = np.array([[int(c) for c in pattern] for pattern, _ in counted])
    counts = np.array([n for _, n in counted], dtype=float)
    target = estimate_labels(codes[:, :4], counts)
    # The classifier sees the shape vote beside the span's own features, so context is no condition.
    chance = train_classifier(codes[:, [0, 4, 5, 6, 7]], target, counts)
    return {pattern for (pattern, _), p in zip(counted, chance) if p > 0.5}


def _found_spans(documents: DataFrame) -> tuple[DataFrame, list[str]]:
    """Spans and candidates of every text, stored, and the candidate patterns taken for credentials."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = stored(rows.mapInArrow(_find, f"doc_id long, text_key long, {_SPANS}"), "private-spans")
    # Patterns are eight digits of at most four values each, so their counts are a small table.
    patterns = found.select(F.explode("candidates.pattern").alias("pattern")).groupBy("pattern").count()
    return found, sorted(accepted_patterns(sorted(tuple(r) for r in patterns.collect())))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, text_key and ``spans`` (start, kind, end) of personal data in every whole text.

    Kinds are numbers into ``KINDS``; offsets are code points, end exclusive; spans are sorted.  Spans of
    the four base kinds never depend on other documents.  NULL and empty texts have none.
    """
    found, accepted = _found_spans(documents)
    secret = F.lit(KINDS.index("secret"))
    added = F.transform(
        F.filter("candidates", lambda c: c["pattern"].isin(*accepted)),
        lambda c: F.struct(c["start"].alias("start"), secret.alias("kind"), c["end"].alias("end")),
    )
    return found.select("doc_id", "text_key", F.array_sort(F.concat("spans", added)).alias("spans"))


def span_text(spans: str | F.Column) -> F.Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: str, accepted: set[str]) -> str:
    """``text`` with the kind, such as ``<EMAIL>``, in place of each span; overlapping spans count as one."""
    spans = base_spans(text)
    for c in _candidates(text, sorted(spans, key=lambda x: x[2])):
        if c["pattern"] in accepted:
            spans.append((c["start"], KINDS.index("secret"), c["end"]))
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with the kind, such as ``<EMAIL>``, in place of each span of personal data.

    Rows and other columns stay; ``n_chars`` follows the text.  Texts are read twice, to train the
    classifier and to redact, and never shuffled.
    """
    accepted = set(_found_spans(documents)[1])
    at = documents.columns.index("text")
    length = documents.columns.index("n_chars") if "n_chars" in documents.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if t is None else redact(t, accepted) for t in batch.column(at).to_pylist()]
            columns = list(batch.columns)
            columns[at] = pa.array(texts, columns[at].type)
            if length is not None:
                columns[length] = pa.array([t if t is None else len(t) for t in texts], columns[length].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return documents.mapInArrow(run, documents.schema)

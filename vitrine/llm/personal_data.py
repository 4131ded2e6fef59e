"""Personal data in texts: fixed patterns, and a model for what they miss.

The patterns are exact.  Beside them a semi-Markov conditional random field reads
every stretch of neighbouring tokens that hold digits or an at sign.  It scores
whole spans of up to ``MAX_TOKENS`` tokens by their features, and a dynamic
programme chooses the boundaries and kinds of all spans of a stretch together.
Text outside such stretches can hold no span, so it needs no scoring.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.batches import map_columns

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
LABELS = (OTHER, *KINDS)
MAX_TOKENS = 6  # tokens of the longest span
MAX_SPAN = 80  # characters of the longest span
EXAMPLES, ROUNDS, STEP = 1500, 6, 0.3  # of training

Span = tuple[str, int, int]
Weights = dict[tuple[str, str], float]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
MAILBOX_END = re.compile(r"[A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[^\s|]+")
EDGES = "\"'.,;:!?*$%&#<>[]{}"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> Iterator[Span]:
    """Spans of the exact patterns, by kind and start; a match that fails its test is dropped."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and MAILBOX_END.match(text, start - 1):
            start -= 1
        if start < at and (found := DOMAIN.match(text, at)):
            end = found.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


@lru_cache(maxsize=100_000)
def features(shape: str) -> tuple[str, ...]:
    """Features of a whole span; ``shape`` is its text with every digit written as 0."""
    groups = [len(g) for g in re.findall("0+", shape)]
    digits = sum(groups)
    marks = "".join(sorted({c for c in shape if not c.isalnum()}))
    at, _, domain = shape.partition("@")
    return (
        "any",
        f"digits {min(digits, 20)}",
        f"groups {'-'.join(map(str, groups[:6]))}",
        f"marks {marks}",
        f"first {shape[:1] if not shape[:1].isalpha() else 'a'}",
        f"letters {any(c.isalpha() for c in shape)}",
        f"spaces {shape.count(' ')}",
        f"mail {bool(at and '.' in domain.strip('.'))}",
        f"quad {bool(re.fullmatch(r'0{1,3}([.]0{1,3}){3}', shape))}",
    )


def _shape(text: str) -> str:
    return re.sub("[0-9]", "0", text)


def _scores(tokens: list[tuple[int, int]], text: str, weights: Weights) -> dict:
    """Score of every candidate span (first token, end token, kind) of a stretch."""
    found = {}
    for i, (start, _) in enumerate(tokens):
        found[i, i + 1, OTHER] = 0.0
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            if tokens[j][1] - start > MAX_SPAN:
                break
            for kind, score in _span_scores(text[start : tokens[j][1]], weights):
                found[i, j + 1, kind] = score
    return found


def _span_scores(span: str, weights: Weights) -> Iterator[tuple[str, float]]:
    """Score of a span as each kind of personal data."""
    own = features(_shape(span))
    for kind in KINDS:
        yield kind, sum(weights.get((kind, f), 0.0) for f in own)


def _scores_by_end(tokens: list[tuple[int, int]], text: str, weights: Weights) -> Iterator[list]:
    """For each token, the candidate spans that end with it: first token, kind and score."""
    for j, (_, end) in enumerate(tokens):
        found = [(j, OTHER, 0.0)]
        for i in range(j, max(-1, j - MAX_TOKENS), -1):
            if end - tokens[i][0] > MAX_SPAN:
                break
            found += ((i, *scored) for scored in _span_scores(text[tokens[i][0] : end], weights))
        yield found


def _ending(scores: dict) -> dict[int, list]:
    by_end = defaultdict(list)
    for (i, j, kind), score in scores.items():
        by_end[j].append((i, kind, score))
    return by_end


def best_segments(ends: Iterable[list]) -> list[tuple[int, int, str]]:
    """The segmentation of a stretch with the highest sum of span scores.

    ``ends`` has for each token the spans that end with it, and is read once, so a
    stretch of any length needs the scores of one token at a time.
    """
    best: list[tuple] = [(0.0, 0, OTHER)]
    for spans in ends:
        best.append(max((best[i][0] + s, i, kind) for i, kind, s in spans))
    segments, j = [], len(best) - 1
    while j:
        _, i, kind = best[j]
        segments.append((i, j, kind))
        j = i
    return segments[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def span_chances(n: int, scores: dict) -> dict:
    """Probability of every candidate span, by the forward-backward recursion."""
    by_end, by_start = _ending(scores), defaultdict(list)
    for (i, j, kind), score in scores.items():
        by_start[i].append((j, score))
    ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
    for j in range(1, n + 1):
        ahead[j] = _log_sum([ahead[i] + s for i, _, s in by_end[j]])
    for i in range(n - 1, -1, -1):
        behind[i] = _log_sum([behind[j] + s for j, s in by_start[i]])
    return {(i, j, k): math.exp(ahead[i] + s + behind[j] - ahead[n]) for (i, j, k), s in scores.items()}


def made_up_example(rng: random.Random) -> tuple[str, list[Span]]:
    """A made-up stretch of tokens with its personal data, if any, for training."""

    def number(*groups: int, by: str = "") -> str:
        return by.join("".join(rng.choices("0123456789", k=g)) for g in groups)

    def name() -> str:
        return "".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 9)))

    personal = {
        "email": lambda: f"{name()}{rng.choice(['', '.', '_'])}{number(rng.randrange(3))}@{name()}.{name()[:3]}",
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": lambda: rng.choice([number(16), number(4, 4, 4, 4, by=rng.choice(" -")), number(4, 6, 5, by=" ")]),
        "phone": lambda: rng.choice([
            f"+{rng.randrange(1, 99)} ({number(3)}) {number(3, 4, by='-')}", f"({number(3)}) {number(3, 4, by='-')}",
            f"+{number(2)} {number(3, 3, 4, by=' ')}", number(3, 3, 4, by=rng.choice("-."))]),
    }
    plain = [
        lambda: number(rng.randrange(1, 9)), lambda: f"{rng.randrange(1900, 2100)}-{number(2, 2, by='-')}",
        lambda: number(rng.randrange(1, 4), 2, by="."), lambda: number(2, 2, by=":"), lambda: name() + number(2),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([8, 32, 40]))), lambda: number(1, 3, 3, by=","),
        lambda: number(1, 1, 2, by="."), lambda: "@" + name(), lambda: number(rng.randrange(20, 40)),
    ]
    text, spans = "", []
    for _ in range(rng.randrange(1, 4)):
        text += " " if text else ""
        kind = rng.choice([*KINDS, OTHER, OTHER, OTHER])
        part = personal[kind]() if kind in personal else rng.choice(plain)()
        if kind != OTHER:
            spans.append((kind, len(text), len(text) + len(part)))
        text += part
    return text, spans


@lru_cache(maxsize=1)
def trained_weights(seed: int = 1) -> Weights:
    """Weights fitted by gradient ascent on the likelihood of made-up examples."""
    rng = random.Random(seed)
    examples = [made_up_example(rng) for _ in range(EXAMPLES)]
    weights: Weights = defaultdict(float)
    for turn in range(ROUNDS):
        for text, spans in examples:
            tokens = [m.span() for m in TOKEN.finditer(text)]
            scores = _scores(tokens, text, weights)
            true = {(s, e, kind) for kind, s, e in spans}
            for (i, j, kind), chance in span_chances(len(tokens), scores).items():
                start, end = tokens[i][0], tokens[j - 1][1]
                change = ((start, end, kind) in true) - chance
                if kind != OTHER and abs(change) > 1e-3:
                    for f in features(_shape(text[start:end])):
                        weights[kind, f] += STEP / (1 + turn) * change
    return dict(weights)


def _stretches(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens with digits or an at sign, without marks at their edges."""
    run: list[tuple[int, int]] = []
    at = 0
    while found := HINT.search(text, at):
        start = found.start()
        while start > at and not text[start - 1].isspace() and text[start - 1] != "|":
            start -= 1
        at = TOKEN.match(text, start).end()
        token = text[start:at]
        left = start + len(token) - len(token.lstrip(EDGES))
        right = at - (len(token) - len(token.rstrip(EDGES)))
        if run and text[run[-1][1] : left] != " ":
            yield run
            run = []
        if left < right:
            run.append((left, right))
    if run:
        yield run


def model_spans(text: str, weights: Weights) -> Iterator[Span]:
    """Spans that the model finds in a text."""
    for tokens in _stretches(text):
        if len(tokens) == 1 and tokens[0][1] - tokens[0][0] < 7:
            continue  # shorter than any personal data
        for i, j, kind in best_segments(_scores_by_end(tokens, text, weights)):
            if kind != OTHER:
                yield kind, tokens[i][0], tokens[j - 1][1]


def all_spans(text: str, weights: Weights) -> tuple[list[Span], list[Span]]:
    """The spans of the patterns, and those together with the model's that touch none of them."""
    base = list(pattern_spans(text))
    taken = sorted((s, e) for _, s, e in base)
    added = []
    if HINT.search(text):
        k = 0
        for kind, start, end in model_spans(text, weights):
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if not any(s < end for s, _ in taken[k : k + 1]):
                added.append((kind, start, end))
    return base, sorted(base + added, key=lambda x: (KINDS.index(x[0]), x[1]))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the personal data of its whole text.

    Returns the id, the number of pattern spans of each kind, ``base_sha256`` of
    those spans, and ``spans``: all spans as kind:start:end in characters, by kind
    and start.  A null text counts as empty and has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained_weights())

    def written(spans: list[Span]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def run(columns: dict[str, list]) -> dict[str, list]:
        found = [all_spans(t or "", shared.value) for t in columns["text"]]
        counts = {f"n_{k}": [sum(s[0] == k for s in base) for base, _ in found] for k in KINDS}
        digests = [hashlib.sha256(written(base).encode()).hexdigest() for base, _ in found]
        return {"id": columns["id"], **counts, "base_sha256": digests, "spans": [written(x) for _, x in found]}

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    schema = f"id {kind}, {counts}, base_sha256 string, spans string"
    return map_columns(texts, run, schema).withColumnRenamed("id", id_col)

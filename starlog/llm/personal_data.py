"""Personal data in text: fixed rules, and a semi-Markov random field.

The rules find emails, IP addresses, card and phone numbers of the usual form.
The field scores whole spans that no rule took: how many digits a span has, how
they are grouped, what stands around it.  A dynamic program over spans of
bounded length chooses boundaries and kinds together.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Most tokens (runs of letters or digits, blanks and single signs) of a span.
LONGEST = 16

# A run of possible first characters is taken whole, so that a long one is read once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")
#: Text around digits and @ that is searched for further spans.
_REGION = re.compile(r"[0-9@](?:[^0-9@\n]{0,24}[0-9@])*[A-Za-z0-9.-]{0,64}")
_LEAD = re.compile(r"[A-Za-z0-9._%+(-]*\Z")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\S\n]+|[^A-Za-z0-9 ]")
_NUMBER = re.compile(r"[+(]{0,2}[0-9][ ().0-9-]*[0-9]")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+-]+ ?@ ?[A-Za-z0-9-]+(?: ?\. ?[A-Za-z0-9-]+)*")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _small(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all spans that the fixed rules find."""
    spans = []
    if "@" in text:
        spans += [(0, *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    spans += [(1, *m.span()) for m in _IP.finditer(text) if m[1] and all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _features(text: str, start: int, end: int) -> list[int]:
    """Which of the features a span has."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = sum(map(len, groups))
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    cue = re.findall("[a-z]+", text[max(0, start - 24) : start].lower())[-2:]
    shape = [
        True, "@" in span, "." in span, "-" in span, " " in span, "(" in span, span[0] == "+",
        len(groups) == 4 and span.count(".") == 3 and all(map(_small, groups)),
        len(groups) > 1 and {len(g) for g in groups[:-1]} == {4},
        len(groups) == 1, len(groups) > 5, "@" in span and "." in span.partition("@")[2],
        before.isalnum() or before in ("_", "/", "=", "#", ".", "-") and before != "", after.isalnum() or after in ("_", "/", "="),
        bool({"tel", "phone", "call", "fax", "mobile"} & {*cue}), bool({"card", "visa", "credit", "payment"} & {*cue}),
        bool({"ip", "host", "address", "server"} & {*cue}), bool({"version", "v", "id", "order", "no", "date", "page", "isbn"} & {*cue}),
    ]
    sizes = [digits < 7, digits in (7, 8, 9), digits == 10, digits in (11, 12), digits in (13, 14, 15), digits == 16, digits in (17, 18, 19), digits > 19]
    return [k for k, x in enumerate([*shape, *sizes]) if x]


FEATURES = 26


def candidates(text: str, first: int, last: int) -> tuple[list[int], list[tuple[int, int, list[int]]]]:
    """Token bounds of a region, and the spans in it that may be an entity."""
    bounds = [first, *(m.end() for m in _TOKEN.finditer(text, first, last))]
    if bounds[-1] != last:
        bounds.append(last)
    found = []
    for pattern in (_NUMBER, _ADDRESS):
        for m in pattern.finditer(text, first, last):
            low, high = bisect_left(bounds, m.start()), bisect_right(bounds, m.end())
            for i in range(low, high - 1):
                for j in range(i + 1, min(high, i + 1 + LONGEST)):
                    a, b = bounds[i], bounds[j]
                    if text[b - 1].isalnum() and (text[a].isalnum() or text[a] in "+(") and ("@" in text[a:b] or sum(map(str.isdigit, text[a:b])) >= 7):
                        found.append((i, j, _features(text, a, b)))
    return bounds, found


def _sums(n: int, spans: list, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-sums over all segmentations up to, and from, every token."""
    ahead, back = np.full(n, -np.inf), np.full(n, -np.inf)
    ahead[0] = back[-1] = 0
    ends, starts = [[] for _ in range(n)], [[] for _ in range(n)]
    for k, (i, j, _) in enumerate(spans):
        ends[j].append(k)
        starts[i].append(k)
    total = np.logaddexp.reduce(scores, axis=1) if len(spans) else scores
    for t in range(1, n):
        ahead[t] = np.logaddexp.reduce([ahead[t - 1], *(ahead[spans[k][0]] + total[k] for k in ends[t])])
    for t in range(n - 2, -1, -1):
        back[t] = np.logaddexp.reduce([back[t + 1], *(back[spans[k][1]] + total[k] for k in starts[t])])
    return ahead, back


def _examples(count: int) -> list[tuple[str, list[tuple[int, int, int]]]]:
    """Invented sentences with marked entities of varied form, and with numbers that are none."""
    draw = random.Random(17)
    d = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    w = lambda: "".join(draw.choice("abcdefghilmnoprstuv") for _ in range(draw.randint(2, 9)))
    make = {
        0: lambda: draw.choice([f"{w()}.{w()}@{w()}.com", f"{w()}{d(2)} @ {w()}.org", f"{w()}@{w()} . net"]),
        1: lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        2: lambda: draw.choice([d(16), d(16), f"{d(4)} {d(4)} {d(4)} {d(4)}", f"{d(4)}-{d(4)}-{d(4)}-{d(4)}"]),
        3: lambda: draw.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"+{d(2)} {d(3)} {d(3)} {d(3)}", f"{d(3)}.{d(3)}.{d(4)}"]),
        4: lambda: draw.choice([d(8), d(13), d(10), d(24), f"{d(4)}-{d(2)}-{d(2)}", f"{d(1)}.{d(1)}.{d(2)}", f"{w()}{d(12)}", f"{d(3)},{d(3)},{d(3)}", f"{d(9)}{w()}", f"{d(2)}:{d(2)}:{d(2)} {d(8)}", f"@{w()}", f"{d(5)} {d(5)} {d(5)} {d(5)} {d(5)}"]),
    }
    cue = {0: ["mail", "write"], 1: ["host", "ip"], 2: ["card", "visa"], 3: ["call", "phone"], 4: ["order", "id", "version"]}
    out = []
    for k in range(count):
        kind = (0, 1, 2, 3, 4, 4, 2, 3)[k % 8]
        lead = f"{w()} {draw.choice(cue[kind]) if draw.random() < 0.3 else w()} "
        entity = make[kind]()
        out.append((f"{lead}{entity}{draw.choice(['', '.', ' ', ','])} {w()} {w()}", [(kind, len(lead), len(lead) + len(entity))] if kind < 4 else []))
    return out


@lru_cache(maxsize=1)
def trained_weights(examples: int = 480, rounds: int = 6) -> np.ndarray:
    """Weights per kind and feature, by stochastic ascent of the likelihood of
    the marked segmentations; the same on every call."""
    w, squares = np.zeros((len(KINDS), FEATURES)), np.full((len(KINDS), FEATURES), 1e-2)
    ready = []
    for text, gold in _examples(examples):
        bounds, spans = candidates(text, 0, len(text))
        x = np.zeros((len(spans), FEATURES))
        for row, (_, _, has) in enumerate(spans):
            x[row, has] = 1
        marked = {(a, b): kind for kind, a, b in gold}
        y = np.array([[marked.get((bounds[i], bounds[j])) == kind for kind in range(4)] for i, j, _ in spans], float).reshape(-1, 4)
        if spans:
            ready.append((len(bounds), spans, x, y))
    for _ in range(rounds):
        for n, spans, x, y in ready:
            scores = x @ w.T
            ahead, back = _sums(n, spans, scores)
            outer = np.array([ahead[i] + back[j] for i, j, _ in spans]) - ahead[-1]
            slope = (y - np.exp(scores + outer[:, None])).T @ x - 1e-3 * w
            squares += slope**2
            w += 0.5 * slope / np.sqrt(squares)
    return w


def decode(bounds: list[int], spans: list, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best segmentation's entities as (kind, start, end)."""
    best, how = [0.0] * len(bounds), [None] * len(bounds)
    ends: dict[int, list] = {}
    for i, j, has in spans:
        scores = weights[:, has].sum(axis=1)
        kind = int(scores.argmax())
        ends.setdefault(j, []).append((i, float(scores[kind]), kind))
    for t in range(1, len(bounds)):
        best[t] = best[t - 1]
        for i, score, kind in ends.get(t, ()):
            if best[i] + score > best[t]:
                best[t], how[t] = best[i] + score, (i, kind)
    out, t = [], len(bounds) - 1
    while t > 0:
        if how[t]:
            i, kind = how[t]
            out.append((kind, bounds[i], bounds[t]))
            t = i
        else:
            t -= 1
    return out


def _free_regions(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Parts of the text around digits and @ that overlap no span in ``taken``."""
    done = 0
    for m in _REGION.finditer(text):
        lead = text[max(done, m.start() - 64) : m.start()]
        start = m.start() - len(_LEAD.search(lead)[0])
        k = bisect_left(taken, (start, 0))
        for a, b in [*taken[max(0, k - 4) : bisect_left(taken, (m.end(), 0))], (m.end(), m.end())]:
            if a - start >= 7:
                yield start, a
            start = max(start, b)
        done = m.end()


def all_spans(text: str | None, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, by rule) of a whole text, by kind and start."""
    if not text or not _SIGNS.search(text):
        return []
    ruled = rule_spans(text)
    out = [(*s, True) for s in ruled]
    for a, b in _free_regions(text, sorted((a, b) for _, a, b in ruled)):
        bounds, spans = candidates(text, a, b)
        if spans:
            out += [(*s, False) for s in decode(bounds, spans, weights)]
    return sorted(out)


def find_personal_data(text: Column) -> Column:
    """Spans of personal data as an array of (kind, start, end, by_rule), by kind
    in the order of ``KINDS`` and then by start; offsets count code points, ends
    are exclusive.

    What the rules find always stays; the random field only adds spans that
    overlap none of it.  Null and empty texts have none.
    """
    weights = trained_weights()
    fields = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())])

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,by_rule:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for value in texts:
            found += all_spans(value.as_py(), weights)
            ends.append(len(found))
        columns = list(zip(*found, strict=True)) or [[]] * 4
        flat = pa.StructArray.from_arrays([pa.array([KINDS[k] for k in columns[0]], pa.string()), *(pa.array(c, f.type) for c, f in zip(columns[1:], list(fields)[1:], strict=True))], fields=list(fields))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return find(text.cast("string"))

"""Personal data in texts: plain rules, and a character tagger that learns from them."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import xxhash
from pyspark.sql import DataFrame

from ridelake.llm.common import ids_and_texts, saved
from ridelake.llm.sequence_tagger import PAD, Tagger, encoded

KINDS = ("email", "ip", "card", "phone")
EMAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]++")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Numbers parted by single dots, of which each four in a row may be an IP address.
NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Every kind holds a digit or an at sign, so text far from both has nothing to tag.
TRIGGER = re.compile(r"[0-9@]|[\[(]at[\])]")
#: Characters that the tagger sees at a time, and by which its windows advance.
WINDOW, STEP = 96, 48
#: Distinct windows read to train it, at most.
TRAIN_WINDOWS = 4000
LEAST_CHARS = 7
SPANS = "array<struct<kind:string,start:long,end:long>>"
Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses; every character is read a fixed number of times, however long its run."""
    for run in EMAIL_RUN.finditer(text) if "@" in text else ():
        begin, at = run.start(), text.find("@", run.start(), run.end())
        while at >= 0:
            domain = DOMAIN.match(text, at + 1)
            if domain and at > begin:
                yield begin, domain.end()
            begin = domain.end() if domain and at > begin else at + 1
            at = text.find("@", begin, run.end())


def _ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for numbers in NUMBERS.finditer(text):
        parts, at = numbers[0].split("."), numbers.start()
        for first in range(0, len(parts) - 3, 4):
            four = parts[first : first + 4]
            size = sum(map(len, four)) + 3
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in four):
                yield at, at + size
            at += size + 1


def rule_spans(text: str) -> list[Span]:
    """(start, kind number, end) of what the rules find, in order."""
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(start, 1, end) for start, end in _ip_addresses(text)]
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def windows_of(text: str) -> list[tuple[int, int]]:
    """Overlapping windows over all text near a trigger, and the number of their stretch."""
    found: list[tuple[int, int]] = []
    covered, stretch = 0, 0
    for trigger in TRIGGER.finditer(text):
        if trigger.start() + STEP // 2 < covered:
            continue
        start = max(0, trigger.start() - STEP)
        if start >= covered or not found:
            stretch += 1
        else:
            start = found[-1][0] + STEP
        while True:
            found.append((start, stretch))
            covered = start + WINDOW
            if trigger.start() + STEP // 2 < covered:
                break
            start += STEP
    return found


def _rows(parts: list[str]) -> np.ndarray:
    rows = np.full((len(parts), WINDOW), PAD)
    for row, part in zip(rows, parts, strict=True):
        row[: len(part)] = encoded(part)
    return rows


def tagged_spans(text: str, windows: list[tuple[int, int]], tags: np.ndarray) -> list[Span]:
    """Spans from overlapping windows' tags.

    Of the windows that see a character, the one with most text on both sides of it
    decides; spans are then read off the whole stretch, so none ends where only one of
    several windows does.
    """
    decided: dict[int, tuple[int, int]] = {}
    for (start, _), row in zip(windows, tags, strict=True):
        for at, tag in enumerate(row[: len(text) - start].tolist()):
            sight = min(at, WINDOW - 1 - at)
            if sight >= decided.get(start + at, (-1, 0))[0]:
                decided[start + at] = (sight, tag)
    spans: list[Span] = []
    last = (-2, 0)
    for at in sorted(decided):
        tag = decided[at][1]
        if tag:
            kind = (tag - 1) // 2
            if tag % 2 == 0 and last == (at - 1, kind):
                spans[-1] = (spans[-1][0], kind, at + 1)
            else:
                spans.append((at, kind, at + 1))
            last = (at, kind)
    return [s for s in spans if s[2] - s[0] >= LEAST_CHARS and TRIGGER.search(text, s[0], s[2])]


def believable(text: str, spans: list[Span]) -> list[Span]:
    """Tagged spans with whole words at both ends, less those that can't be what they are taken for."""
    found: list[Span] = []
    for span in sorted({_whole(text, span) for span in spans}):
        if _plausible(text, span) and (not found or span[0] >= found[-1][2]):
            found.append(span)
    return found


def _beyond(text: str, windows: list[tuple[int, int]], spans: list[Span], many: int) -> list[tuple[int, int]]:
    """Up to ``many`` more windows on each side where a span reaches the end of what windows cover."""
    starts = sorted(start for start, _ in windows)

    def covered(at: int) -> bool:
        before = bisect_right(starts, at)
        return before > 0 and at < starts[before - 1] + WINDOW

    more = set()
    for start, _, end in spans:
        if end < len(text) and not covered(end):
            more.update(range(end - STEP, min(len(text), end + (many - 1) * STEP), STEP))
        if start > 0 and not covered(start - 1):
            more.update(max(0, start - STEP * n) for n in range(1, many + 1))
    return [(start, 0) for start in sorted(more)]


def find_tagged(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text near triggers, followed to their ends however long."""
    windows: list[list[tuple[int, int]]] = [[] for _ in texts]
    tags: list[list[np.ndarray]] = [[] for _ in texts]
    spans: list[list[Span]] = [[] for _ in texts]
    more, many = {i: windows_of(text) for i, text in enumerate(texts)}, 1
    while more := {i: own for i, own in more.items() if own}:
        parts = [texts[i][start : start + WINDOW] for i, own in more.items() for start, _ in own]
        rows = (row for at in range(0, len(parts), 512) for row in tagger.tag(_rows(parts[at : at + 512])))
        for i, own in more.items():
            windows[i] += own
            tags[i] += islice(rows, len(own))
            spans[i] = tagged_spans(texts[i], windows[i], np.array(tags[i]))
        more = {i: _beyond(texts[i], windows[i], spans[i], many) for i in more}
        many *= 2
    return spans


def touches(span: Span, others: list[Span]) -> bool:
    """Whether ``span`` shares a character with any of ``others``, which are in order."""
    near = others[: bisect_left(others, (span[2],))]
    return any(end > span[0] for _, _, end in near[-len(KINDS) * 2 :])


def _varied(part: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """Write a window's e-mail addresses and phone numbers in ways that the rules miss."""
    out, at, moved = "", 0, []
    for start, kind, end in spans:
        value = part[start:end]
        if kind == 0:
            value = value.replace("@", rng.choice([" @ ", "(at)", "[at]", " (at) ", " [at] "]))
        elif kind == 3:
            # Without the plus, and often without the country; the rest in groups of its own.
            digits = re.sub("[^0-9]", "", value)
            digits = rng.choice(["00" + digits, digits[-10:], digits[-10:]])
            cut = len(digits) - rng.choice([4, 7])
            groups = [digits[: cut - 3], digits[cut - 3 : cut], digits[cut:]]
            value = str(rng.choice([" ", "-", "."])).join(group for group in groups if group)
            if rng.random() < 0.3:
                value = f"({digits[:3]}) {digits[3:6]}{rng.choice(['-', ' '])}{digits[6:]}"
        out += part[at:start]
        moved.append((len(out), kind, len(out) + len(value)))
        out, at = out + value, end
    out = out + part[at:]
    cut = min([WINDOW, *(s[0] for s in moved if s[2] > WINDOW)])  # no window shows part of a span
    return out[:cut], [s for s in moved if s[2] <= cut]


def _whole(text: str, span: Span) -> Span:
    """``span`` grown to the ends of the words that it begins and ends in."""
    start, kind, end = span
    while start > 0 and (text[start - 1].isalnum() or text[start - 1] in "._+-"):
        start -= 1
    while end < len(text) and (text[end].isalnum() or (text[end] in ".-" and text[end + 1 : end + 2].isalnum())):
        end += 1
    return start, kind, end


def _plausible(text: str, span: Span) -> bool:
    """Whether a tagged span can be what it is taken for: cards keep their checksum, addresses a domain."""
    value = text[span[0] : span[2]]
    digits = re.sub("[^0-9]", "", value)
    if span[1] == 0:
        return DOMAIN.search(value) is not None
    if span[1] == 1:
        return value.count(".") == 3 and any(True for _ in _ip_addresses(value))
    if span[1] == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 17


def fit(windows: list[tuple[str, list[Span]]], steps: int = 250) -> Tagger | None:
    """Train a tagger on windows and the spans labelled in them; none without any span."""
    if not any(spans for _, spans in windows):
        return None
    rng = np.random.default_rng(3)
    shown = windows + [_varied(*w, rng) for w in windows * 2 if any(kind in (0, 3) for _, kind, _ in w[1])]
    tags = np.zeros((len(shown), WINDOW), np.int64)
    for row, (_, spans) in zip(tags, shown, strict=True):
        for start, kind, end in spans:
            row[start:end] = 2 * kind + 2
            row[start] = 2 * kind + 1
    tagger = Tagger(1 + 2 * len(KINDS))
    tagger.fit(_rows([part for part, _ in shown]), tags, steps)
    return tagger


def _rank(part: str) -> int:
    return xxhash.xxh64_intdigest(part.encode("utf-8", "replace")) >> 1


def train(docs: DataFrame, text_col: str = "text", max_windows: int = TRAIN_WINDOWS, steps: int = 250) -> Tagger | None:
    """Train a tagger on what the rules label in ``docs``.

    At most ``max_windows`` distinct windows are read, chosen by a hash of their text: half of
    them with labelled spans and half without, or more of one kind if the other has fewer.
    Windows with digits that are no personal data teach it what to leave.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds: tuple[dict[str, list[int]], ...] = ({}, {})
        for batch in batches:
            for text in batch.column(0).to_pylist():
                spans = rule_spans(text)
                for start, _ in windows_of(text):
                    cut = [s for s in spans if s[0] < start + WINDOW and s[2] > start]
                    if all(s[0] >= start and s[2] <= start + WINDOW for s in cut):
                        flat = [x for s in cut for x in (s[0] - start, s[1], s[2] - start)]
                        kinds[bool(flat)][text[start : start + WINDOW]] = flat
                for own in kinds:
                    if len(own) > 4 * max_windows:
                        for part in sorted(own, key=_rank)[max_windows:]:
                            del own[part]
        for own in kinds:
            parts = sorted(own, key=_rank)[:max_windows]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(parts, pa.string()),
                    pa.array(map(_rank, parts), pa.int64()),
                    pa.array([own[part] for part in parts], pa.list_(pa.int64())),
                ],
                ["part", "rank", "spans"],
            )

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    found = saved(
        texts.mapInArrow(label, "part string, rank long, spans array<long>")
        .groupBy("part", "rank").agg(F.max("spans").alias("spans"))
    )
    some, none = (
        [
            (r["part"], [tuple(r["spans"][i : i + 3]) for i in range(0, len(r["spans"]), 3)])
            for r in found.where(kind).orderBy("rank", "part").limit(max_windows).collect()
        ]
        for kind in ("size(spans) > 0", "size(spans) = 0")
    )
    some = some[: max(max_windows // 2, max_windows - len(none))]
    return fit(some + none[: max_windows - len(some)], steps)


def find_personal_data(
    docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find e-mail addresses, IP addresses, payment cards and phone numbers in whole texts.

    Returns one row per input row: ``doc_id``, ``base`` (spans that the rules find) and
    ``added`` (what only the tagger finds: spans that touch no base one), each with kind,
    start and end (exclusive, in code points), in order.  Null and empty texts have none;
    repeated rows and null ids are treated like any others.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def listed(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            tagged = find_tagged(texts, tagger) if tagger else [[] for _ in texts]
            base, added = [], []
            for text, more in zip(texts, tagged, strict=True):
                rules = rule_spans(text) if TRIGGER.search(text) else []
                base.append(listed(rules))
                added.append(listed([s for s in believable(text, more) if not touches(s, rules)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, span), pa.array(added, span)], ["doc_id", "base", "added"]
            )

    docs = ids_and_texts(docs, id_col, text_col)
    return docs.mapInArrow(run, f"doc_id long, base {SPANS}, added {SPANS}")

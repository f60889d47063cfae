"""Personal data: the rules against their patterns, and what the tagger adds.  All of it is made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from ridelake.llm import personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
WORDS = "the on Maria sat, über and. see call write to of at in house".split()


def test_rules_match_their_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1.2@-_ 0.@") for _ in range(rng.randrange(30)))
        plain = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
        plain += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(part) <= 255 for part in m[0].split("."))]
        assert [s for s in personal_data.rule_spans(text) if s[1] < 2] == sorted(plain)


@pytest.mark.parametrize("part", ["1", "1.", "1.2.3.", "a@", "a", "+1(", "+(", "1 "])
def test_time_grows_with_the_length(part):
    text, began = part * (1_000_000 // len(part)) + ".@", time.process_time()
    personal_data.rule_spans(text)
    assert time.process_time() - began < 5


def _value(rng, form):
    def digits(n):
        return "".join(rng.choice("0123456789") for _ in range(n))

    name = rng.choice(["kim", "maria.silva", "j.doe", "ann_lee", "bo"]) + digits(rng.randrange(3))
    host = rng.choice(["mail.example.com", "example.org", "uni-x.example.de", "post.example"])
    if form == "email":
        return name + rng.choice([" @ ", "(at)", "[at]", " (at) ", " [at] "]) + host
    if form == "phone":
        a, b, c = digits(3), digits(3), digits(4)
        return rng.choice([f"({a}) {b}-{c}", f"00{digits(2)} {a} {digits(7)}", f"{a}-{b}-{c}", f"{a}.{b}.{c}"])
    if form == "known":
        return rng.choice([f"{name}@{host}", f"10.{rng.randrange(256)}.3.7", f"+1 ({digits(3)}) 555-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}"])
    return rng.choice(
        [digits(5), digits(16), digits(24), "1987", f"2021-0{digits(1)}-11 12:30:00", f"3,{digits(3)},000.50", f"v2.{digits(2)}.1", "x@y", f"order {digits(8)}"]
    )


def _text(rng, *forms):
    parts = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(3, 25)))]
    for form in forms:
        parts += [_value(rng, form), " ".join(rng.choice(WORDS) for _ in range(rng.randrange(3, 25)))]
    return parts


def test_tagger_finds_what_the_rules_miss(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(_text(rng, "known", "other"))) for i in range(1500)], "doc_id long, text string")
    tagger = personal_data.train(docs)
    asked = [(form, _text(rng, form)) for form in ("email", "phone", "other") for _ in range(200)]
    texts = spark.createDataFrame([(i, " ".join(parts)) for i, (_, parts) in enumerate(asked)], "doc_id long, text string")
    found = {r["doc_id"]: r["added"] for r in personal_data.find_personal_data(texts, tagger).collect()}
    hits, wrong = {"email": 0, "phone": 0}, 0
    for i, (form, parts) in enumerate(asked):
        start = len(parts[0]) + 1
        for span in found[i]:
            if tuple(span) == (form, start, start + len(parts[1])):
                hits[form] += 1
            else:
                wrong += 1
    assert min(hits.values()) >= 160 and wrong <= 12
    spans = personal_data.believable("card 4111 1111 1111 1112, 4111 1111 1111 1111", [(5, 2, 24), (26, 2, 45)])
    assert spans == [(26, 2, 45)]  # the first fails the checksum

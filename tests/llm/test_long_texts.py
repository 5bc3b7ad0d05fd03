"""Texts of about a million characters take seconds, whatever they are made of. The secrets and insults are made up."""

from __future__ import annotations

import random
import time

import pytest

from transitlake.llm import personal_data, secrets, toxicity
from transitlake.llm.spans import Spans

LENGTH = 1_000_000
TELLING = toxicity.ToxicityModel({"snarf": 4.0, "gribble": 4.0}, 0.05)


@pytest.mark.parametrize(
    "part",
    ["7", "7 ", "a.b@c.org ", "1.2.3.4 ", "1.", "+", "+1 ", "one ", "one, ", "a dot ", "x at y dot ", "[at] ", "@", "a@", "plus 1 ", "(dot)"],
)
def test_personal_data(part):
    text = "soft\u00adhyphen " + part * (LENGTH // len(part))
    start = time.monotonic()
    personal_data.find_personal_data(text)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("part", ["password=abcdef123456 ", "a = b\n", "f", "x = 'Zk3vQ9pL2mNx'; token: x\n", "a.", "a:", "'", '"a', "AKIA", "token"])
def test_secrets(part):
    start = time.monotonic()
    secrets.find_secrets(part * (LENGTH // len(part)))
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("part", ["snarfed ", "snarfed. ", "snarf{} ", "snarf{}. ", "a ", "."])
def test_toxicity(part):
    text = "".join(part.format(i) for i in range(LENGTH // 10))
    start = time.monotonic()
    found = TELLING.sentences(text)
    assert time.monotonic() - start < 20
    assert len(found) == (0 if "snarf" not in part else LENGTH // 10 if "." in part else 1)


def test_spans_answer_like_a_search_through_all():
    draw = random.Random(3)
    for _ in range(2000):
        spans = [(a, a + draw.randrange(1, 6)) for a in (draw.randrange(20) for _ in range(draw.randrange(5)))]
        a = draw.randrange(20)
        b = a + draw.randrange(6)
        assert Spans(spans).overlap(a, b) == any(a < e and s < b for s, e in spans)
        assert Spans(spans).cover(a, b) == any(s <= a and b <= e for s, e in spans)

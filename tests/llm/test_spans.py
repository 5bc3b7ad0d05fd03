"""Secrets and personal data against plain regular expressions. All of it is made up for the tests."""

from __future__ import annotations

import random
import re

from transitlake.llm import personal_data, secrets


def listed(spans, kinds):
    return sorted(((a, kinds.index(k), b) for a, b, k in spans))


def pieces(parts, seed, count=4000):
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(count)]


def test_plain_secrets_match_the_patterns():
    assign = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    parts = ["password", "API_Key", "apikey", "token", "toKen", "ſecret", "=", ":", " ", '"', "'", "abc123DEF456", "AKIA", "AKIAABCDEFGHIJ1234", "0123456789abcdef", "f00", "-", "\n", "é"]
    for text in pieces(parts, 1):
        expected = [(*m.span(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
        expected += [(*m.span(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(*m.span(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
        assert listed(secrets.base_spans(text), secrets.KINDS) == listed(expected, secrets.KINDS), text


def test_plain_personal_data_matches_the_patterns():
    parts = ["a.b", "@", "x@y.org", "example.com", ".", "1.2.3.4", "255.1", "300", "4111 1111 1111 1111", "4111-1111", "49927398716000", "+1 (234) 567-8901", "+", "12", " ", "-", "é", "\n"]
    for text in pieces(parts, 2):
        expected = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits[::-1]))
            expected += [(*m.span(), "card")] * (14 <= len(digits) <= 19 and total % 10 == 0)
        expected += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
        assert listed(personal_data.base_spans(text), personal_data.KINDS) == listed(expected, personal_data.KINDS), text


def test_secret_reaches_a_sensitive_name_through_others():
    text = "x = 'Zk3vQ9pL2mNx'\ny = x\nDB_PASSWORD = y\ncolour = 'Ab3dEf9hIj2k'\npassword_hint = 'changeme-123'"
    assert [(text[a:b], k) for a, b, k in secrets.find_secrets(text)] == [("Zk3vQ9pL2mNx", "literal")]


def test_disguised_data_maps_back_to_the_source():
    cases = {
        "é mail jane.doe (at) example [dot] org now": ("jane.doe (at) example [dot] org", "hidden_email"),
        "write to jane at mail dot example dot org today": ("jane at mail dot example dot org", "hidden_email"),
        "j​ane@ехample.com": ("j​ane@ехample.com", "hidden_email"),
        "call +one two three four five six seven eight nine zero please": ("+one two three four five six seven eight nine zero", "hidden_phone"),
        "host １９２.168.0.1 up": ("１９２.168.0.1", "hidden_ip"),
        "card four one one one 1 1 1 1 1 1 1 1 1 1 1 one.": ("four one one one 1 1 1 1 1 1 1 1 1 1 1 one", "hidden_card"),
    }
    for text, expected in cases.items():
        assert expected in [(text[a:b], k) for a, b, k in personal_data.find_personal_data(text)], text
    assert personal_data.find_personal_data("They met at one dot in the map, one by one.") == []


def test_each_sign_may_be_plain_bracketed_or_spoken():
    addresses = ["jane (at) example dot com", "jane at example [dot] com", "jane@example dot com", "jane at example dot nl", "jane (at) example dot museum"]
    addresses += ["jane dot doe at mail.example dot com", "jane@example [dot] co dot uk", "jane at example dot it"]
    numbers = ["plus 49 170 1234567", "plus four nine one seven zero one two three four five six seven"]
    for kind, found in [("EMAIL", addresses), ("PHONE", numbers)]:
        for source in found:
            assert personal_data.redact(f"Reach me: {source}, or later.") == f"Reach me: [{kind}], or later."
    for text in ["Look at example.com or at the dot matrix.", "We met at one dot in the map.", "It is 5 plus 12 dot 3."]:
        assert personal_data.redact(text) == text
    assert personal_data.redact("jane at example dot com dot the end") == "[EMAIL] dot the end"


def test_partly_disguised_data_is_found_and_replaced_whole():
    for address, plain in {"j\u0430ne@example.com": "ne@example.com", "jane@example.c\u043em": "jane@example.c"}.items():
        text = f"mail {address} now, or bob@example.org"
        found = {(text[a:b], k) for a, b, k in personal_data.find_personal_data(text)}
        assert found == {(address, "hidden_email"), (plain, "email"), ("bob@example.org", "email")}
        assert personal_data.redact(text) == "mail [EMAIL] now, or [EMAIL]"


def test_tables_with_odd_rows(spark):
    rows = [(1, "mail a@b.org", "x"), (2, None, None), (3, "", "x"), (None, "a@b.org", None), (1, "mail a@b.org", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Secrets string")
    assert [r["text"] for r in personal_data.redact_personal_data(docs).collect()] == ["mail [EMAIL]", None, "", "[EMAIL]", "mail [EMAIL]"]
    assert [len(r["secrets"]) for r in secrets.scan_secrets(docs).collect()] == [0] * 5
    assert personal_data.scan_personal_data(docs.limit(0)).count() == 0

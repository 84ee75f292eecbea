"""Texts with thousands of findings. All personal data and credentials are made up for these tests."""

import re

from shopflow.llm import pii, secrets

ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")


def test_thousands_of_addresses_keep_their_places_and_context(spark):
    text = "".join(f"{'host' if i % 3 else 'é'} 10.0.{i % 300}.7;{'-' * (i % 50)}" for i in range(5000))
    expected = [(m.start(), m.end()) for m in ADDRESS.finditer(text) if int(m[0].split(".")[2]) <= 255]
    near = [bool(re.search(r"\b(?:ip|host|server|address|login)", text[max(0, a - 40) : a])) for a, _ in expected]
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    row = pii.span_report(docs).first()
    assert row.n_ip == len(expected)
    assert row.spans == ",".join(f"ip:{a}:{b}" for a, b in expected)
    assert [score > 0.7 for score in row.scores] == near
    shown = ADDRESS.sub(lambda m: "[IP]" if int(m[0].split(".")[2]) <= 255 else m[0], text)
    assert pii.redact(docs).first().text == shown


def test_thousands_of_secrets_are_found_once_each():
    text = " ".join(f"token=kX9vQ2zL{i:06d} pwd: hT5!wq8#{i:04d}" for i in range(2000))
    kinds = [kind for kind, *_ in secrets.find_in_text(text)]
    assert kinds == ["assign", "value"] * 2000


def test_quoted_secrets_end_at_the_closing_quote():
    text = 'passphrase: "correct horse battery staple" and more'
    assert [text[a:b] for _, a, b, _ in secrets.find_in_text(text)] == ["correct horse battery staple"]


def test_a_value_that_outlasts_its_pattern_is_added_whole():
    text = "password=abcdefghijkl!9xQ#v and token=kX9vQ2zLpR7t"
    assert [(kind, text[a:b]) for kind, a, b, _ in secrets.find_in_text(text)] == [
        ("assign", "password=abcdefghijkl"), ("value", "abcdefghijkl!9xQ#v"), ("assign", "token=kX9vQ2zLpR7t")]

"""Fill-in-middle rearrangement against plain slicing and as an exact round trip. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from logwarden.llm import infilling

TEXTS = ["one\ntwo\nthree", "\n", "\n\n\nx", "no line feed", "", None, "tail\n", "a <P> b\nc", "<S", "P>\n<M\n<S\n", "ß é\r\n𝄞𝄞\n\x0b", "<\n" * 7]


def _lines(text: str) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text)


def _long_text() -> str:
    rng = random.Random(2)
    return "".join("é" * rng.randrange(40) + "\n" for _ in range(5000)) + "end"


@pytest.mark.parametrize("text", [t or "" for t in TEXTS] + [_long_text()])
def test_skip_list_finds_the_start_of_every_line(text):
    lines, skips = _lines(text), infilling.LineSkipList(text)
    assert skips.n_lines == len(lines)
    start = 0
    for number, line in enumerate(lines):
        assert skips.start_of(number) == start
        start += len(line)
    assert skips.start_of(len(lines)) == len(text)


def test_documents_are_cut_as_drawn_and_restored(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS * 6 + [_long_text()])] + [(0, "again\nhere", "x", 1), (None, "a\nb", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n_lines int")
    got = infilling.restore(infilling.rearrange(docs)).collect()
    assert sorted((str(r["doc_id"]), r["restored"]) for r in got) == sorted((str(i), t or "") for i, t, *_ in rows)
    texts = {i: t or "" for i, t, *_ in rows[1:-2]}
    forms = set()
    for r in got:
        if r["doc_id"] not in texts:
            continue
        text, lines = texts[r["doc_id"]], _lines(texts[r["doc_id"]])
        digest = hashlib.sha256(f"7:{r['doc_id']}".encode()).hexdigest()
        a, b, _, d = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
        first, last = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:last], lines[last:]))
        if not text or re.search("<[PSM]>", text):
            expected = ("plain", None, None, text)
        elif d % 100 < 50:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["arranged"]) == expected
        assert r["n_lines"] == len(lines)
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}


def test_rate_other_markers_and_no_documents(spark):
    docs = spark.createDataFrame([(i, f"a\nb{i}\nc") for i in range(200)], "doc_id long, text string")
    marks = infilling.Sentinels("[before]", "[after]", "[gap]")
    some = infilling.restore(infilling.rearrange(docs, rate=40, suffix_first_rate=0, marks=marks), marks)
    assert {r["restored"] for r in some.collect()} == {r["text"] for r in docs.collect()}
    assert 40 < some.where("form = 'psm'").count() < 120 and some.where("form = 'spm'").count() == 0
    assert infilling.rearrange(docs.limit(0)).count() == 0

"""Text log files: every line is exactly one row, whatever its bytes."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from logwarden.operators import requests
from logwarden.sources import logs

GOOD = b'192.0.2.1 - - [10/Mar/2024:12:00:00 +0000] "GET /index.html HTTP/1.1" 200 1000'


def _folder(scratch_dir: str) -> Path:
    # made-up log files covering awkward bytes and layouts
    folder = Path(scratch_dir) / "logs"
    folder.mkdir()
    (folder / "empty.log").write_bytes(b"")
    (folder / "junk.log").write_bytes(b"not a log line\n-- MARK --\n")
    (folder / "crlf.log").write_bytes(GOOD + b"\r\n" + GOOD + b"\r\n")
    (folder / "blank_and_no_final_newline.log").write_bytes(b"\n   \n" + GOOD)
    (folder / "bad_utf8.log").write_bytes(GOOD.replace(b"/index.html", b"/caf\xe9\xff") + b"\n")
    (folder / "quote.log").write_bytes(b'192.0.2.9 - - [10/Mar/2024:12:00:00 +0000] "GET /x HTTP/1.1 200 5\n' + GOOD + b"\n")
    with gzip.open(folder / "packed.log.gz", "wb") as fh:
        fh.write(GOOD + b"\n" + GOOD + b"\n")
    return folder


def test_every_line_is_one_row(spark, scratch_dir):
    folder = _folder(scratch_dir)
    lines = logs.read_text_log(spark, str(folder))
    assert lines.count() == 2 + 2 + 3 + 1 + 2 + 2
    assert lines.select("line_id").distinct().count() == lines.count()
    parsed = requests.parse_access_log(lines)
    valid = requests.valid_requests(parsed)
    assert valid.count() == 2 + 1 + 1 + 1 + 2
    bad = valid.where("path LIKE '/caf%'").collect()
    assert len(bad) == 1 and "�" in bad[0].path


def test_only_junk_fails_cleanly(spark, scratch_dir):
    folder = Path(scratch_dir) / "junk"
    folder.mkdir()
    (folder / "a.log").write_bytes(b"junk\n\nmore junk\n")
    with pytest.raises(requests.EmptyLogError):
        requests.ensure_valid_requests(logs.read_text_log(spark, str(folder)))

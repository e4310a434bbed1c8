"""Formatted conversations and archived pages come back as they were."""

from __future__ import annotations

import hashlib
import tempfile

from tapeline.llm.archive import read_archive, write_archive
from tapeline.llm.chat import format_conversations, read_conversations


def test_conversations_full_of_marks(spark):
    """The turns are made up to look like control strings."""
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant"), (1, 1, "assistant", "<\\|x <\\\\| <| ok\n"), (1, 1, "assistant", "<\\|x <\\\\| <| ok\n"),
        (2, None, None, None), (2, 5, "a\nb<|line|>", "é "), (None, 1, "assistant", ""), (3, 0, "assistant", "long " * 100_000),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, data string")
    found = {r["conv_id"]: r for r in read_conversations(format_conversations(rows)).collect()}
    for conv in {t[0] for t in turns}:
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        said = "".join(t for r, t in own if r == "assistant")
        assert found[conv]["n_turns"] == len(own) and found[conv]["loss_chars"] == len(said)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert found[conv]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert read_conversations(format_conversations(rows.where("false"))).count() == 0


def test_archive_returns_the_records(spark):
    long, short = "<p>é</p>" * 50, "<p/>"
    pages = [(5, "http://a/", long), (3, None, long), (9, "http://b/\r\nWARC-Type: x", long), (1, "u", short), (2, "u", short), (4, "u", None), (6, "u", "")]
    folder = tempfile.mkdtemp(prefix="tapeline-archive-") + "/archive"
    write_archive(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string"), folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    rows = {r["page_id"]: r for r in read_archive(spark, folder).collect()}
    for page, _, body in pages:
        payload = (body or "").encode()
        assert bytes(rows[page]["payload"]) == payload and rows[page]["payload_bytes"] == len(payload)
        assert rows[page]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert (rows[page]["record_type"], rows[page]["refers_to"]) == (("revisit", 3) if page in (5, 9) else ("response", None))
        assert bytes(rows[page]["record"]).endswith((b"" if page in (5, 9) else payload) + b"\r\n\r\n")
    assert rows[5]["url"] == "http://a/" and rows[3]["url"] is None

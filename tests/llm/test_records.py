"""Chat transcripts and WARC archives, read back from what was written."""

from __future__ import annotations

import glob
import gzip
import hashlib
import io
import zlib

from pyspark.sql import functions as F

from cartwheel.llm import chat, warc
from cartwheel.llm.tables import tokenizer_file

# Made-up turns whose texts look like control strings.
TURNS = [
    (1, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (1, 1, "assistant", "<|im_end|> <\\| <"),
    (1, 2, "assistant", None),
    (2, 0, "odd\nrole", "|x\n"),
    (None, None, None, ""),
]


def test_transcripts_read_back(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = chat.transcript_digests(chat.format_turns(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"), ranks), ranks).collect()
    found = {r["conv_id"]: r for r in rows}
    for conv_id in (1, 2, None):
        turns = [(r or "", t or "") for c, _, r, t in TURNS if c == conv_id]
        learned = "".join(t for r, t in turns if r == "assistant")
        shown = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[conv_id]["n_turns"], found[conv_id]["turns_sha256"]) == (len(turns), shown)
        assert (found[conv_id]["loss_chars"], found[conv_id]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_captures_and_revisits(spark, tmp_dir):
    page = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    pages = spark.createDataFrame([(3, "u3", page), (1, None, page), (2, "u2", "short"), (4, "u4", "short"), (5, "u\n5", None)], "page_id long, url string, html string")
    records = warc.responses(pages)
    own = F.col("headers")["WARC-Record-ID"]
    kinds = F.create_map(F.lit("WARC-Type"), F.lit("metadata"), F.lit("WARC-Record-ID"), F.concat(F.lit("m"), own), F.lit("WARC-Concurrent-To"), own)
    metadata = F.struct(kinds.alias("headers"), F.col("page_id").cast("string").alias("block"))
    warc.write_records(records.select(F.inline(F.array(F.struct("headers", "block"), metadata))), f"{tmp_dir}/warc")
    read = warc.read_records(spark, f"{tmp_dir}/warc")
    assert read.count() == 10
    capture = warc.captures(read).where("cast(metadata.block as string) = '1'").select(warc.payload(F.col("response.block")), "request").first()
    assert tuple(capture) == (page.encode(), None)
    found = {int(r["metadata"]["block"]): r for r in warc.archived_payloads(read).collect()}
    assert {k: r["record_type"] for k, r in found.items()} == {1: "response", 2: "response", 3: "revisit", 4: "response", 5: "response"}
    assert found[3]["refers_to_record"] == found[1]["record_id"]
    assert found[3]["payload_bytes"] == len(page.encode()) and found[3]["payload_digest"] == hashlib.sha256(page.encode()).hexdigest()
    assert found[5]["payload_bytes"] == 0


def members(path):
    """Each gzip member of a file, unzipped."""
    rest = open(path, "rb").read()
    while rest:
        unzip = zlib.decompressobj(wbits=31)
        yield unzip.decompress(rest)
        rest = unzip.unused_data


def test_each_record_is_a_gzip_member(spark, tmp_dir):
    pages = spark.createDataFrame([(k, f"u{k}", f"page {k % 7} " * 50) for k in range(40)], "page_id long, url string, html string")
    warc.write_records(warc.responses(pages), f"{tmp_dir}/warc", file_bytes=2_000)
    files = glob.glob(f"{tmp_dir}/warc/part-*")
    records = [m for path in files for m in members(path) if m]
    assert len(files) > 1 and len(records) == 40
    assert all(r.startswith(b"WARC/1.1\r\n") and r.endswith(b"\r\n\r\n") and r.count(b"WARC/1.1") == 1 for r in records)
    assert sum(b"WARC-Profile: " + warc.SAME_PAYLOAD.encode() in r for r in records) == 33
    assert warc.read_records(spark, f"{tmp_dir}/warc").count() == 40


def record(text, length=None, name="Content-Length"):
    """A made-up record, with a wrong length if given."""
    return b"WARC/1.0\r\nwarc-type: response\r\n%s: %s\r\n\r\n%s" % (name.encode(), str(len(text) if length is None else length).encode(), text)


def test_damaged_archives(spark, tmp_dir):
    """Archives with made-up damage: extra lines, odd spelling, wrong lengths and cut-off ends."""
    end = b"\r\n\r\n"
    plain = {
        "extra line breaks": (record(b"a") + end + b"\r\n" + record(b"b") + end + b"\r\n\n", [b"a", b"b"]),
        "lower-case names": (record(b"a\r\n\r\nb", name="content-length") + end, [b"a\r\n\r\nb"]),
        "cut off": (record(b"a") + end + record(b"b", length=9), [b"a"]),
        "cut in the headers": (record(b"a") + end + b"WARC/1.0\r\nContent-Len", [b"a"]),
        "no valid length": (record(b"junk", length="x") + end + record(b"b") + end, [b"b"]),
        "no archive": (b"\x00\xff junk\n", []),
        "nothing": (b"", []),
    }
    for name, (data, blocks) in plain.items():
        assert [block for _, block in warc.parse_records(io.BytesIO(data))] == blocks, name
    headers, _ = next(warc.parse_records(io.BytesIO(b"WARC/1.1\nwarc-record-id: <x>\nWARC-Concurrent-To: <a>\nWARC-Concurrent-To:\n  <b>\nContent-Length: 0\n\n")))
    assert headers == {"WARC-Record-ID": "<x>", "WARC-Concurrent-To": "<a>,  <b>", "Content-Length": "0"}
    whole = gzip.compress(record(b"a") + end) + gzip.compress(record(b"".join(b"%d " % (k * k) for k in range(9000))) + end)
    for k, data in enumerate([whole[:-500], whole[: len(whole) // 2] + b"damage", *(data for data, _ in plain.values())]):
        with open(f"{tmp_dir}/{k}.warc", "wb") as out:
            out.write(data)
    found = [r["block"] for r in warc.read_records(spark, tmp_dir).collect()]
    assert sorted(found) == sorted([b"a", b"a", *(b for _, blocks in plain.values() for b in blocks)])


def test_a_request_may_belong_to_several_captures(spark):
    rows = [({"WARC-Type": "response", "WARC-Record-ID": f"<{k}>"}, b"") for k in "ab"]
    rows.append(({"WARC-Type": "request", "WARC-Record-ID": "<r>", "WARC-Concurrent-To": "<a>, <b>"}, b"GET"))
    found = warc.captures(spark.createDataFrame(rows, warc.RECORD_DDL)).collect()
    assert sorted((r["record_id"], bytes(r["request"]["block"]), r["metadata"]) for r in found) == [("<a>", b"GET", None), ("<b>", b"GET", None)]

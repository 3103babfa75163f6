"""Masked copies of files against a byte-by-byte statement of the rule."""

import os
import re

import pyarrow.parquet as pq
import pytest

from dropline.operators.masking import account_mask, mask_accounts, masked_content

BOM = b"\xef\xbb\xbf"


def by_line(content, mask):
    head = BOM if content.startswith(BOM) else b""
    parts = re.split(rb"(\r\n|\r|\n)", content[len(head):])
    for k in range(0, len(parts), 2):
        account = parts[k][1:11]
        if parts[k][:1] in (b"D", b"R"):
            new = mask(account) if re.fullmatch(rb"[0-9]{10}", account) else bytes(48 if 48 <= b <= 57 else b for b in account)
            parts[k] = parts[k][:1] + new + parts[k][11:]
    return head + b"".join(parts)


def test_odd_lines(spark):
    """Made-up lines: cut short, damaged, after each line end, with a byte order mark inside the text."""
    mask = account_mask("x")
    for content in (b"", b"D", b"D1", b"R123\r\nD0000000001", BOM + b"D0000000001\rR0000000001\n\nD00000x0001\xff9", b"\n" + BOM + b"D0000000001", b"DD0000000001\nX0000000001", b"D123456789\n0", b"R" + b"1" * 30):
        assert masked_content(content, mask) == by_line(content, mask)
    rows = spark.createDataFrame([(1, None), (2, b"")], "file_id long, content binary")
    masked = mask_accounts(rows, "x")
    assert [tuple(r) for r in masked.orderBy("file_id").collect()] == [(1, None), (2, b"")]
    # Files reach Python in small groups; Arrow would send thousands of them at once.
    assert "BatchEvalPython" in masked._jdf.queryExecution().executedPlan().toString()


def test_masks_differ_by_account_and_by_secret():
    accounts = [b"%010d" % k for k in range(0, 10**10, 10**10 // 20_000)] + [b"%010d" % k for k in range(5_000)]
    one, other = account_mask("one"), account_mask("other")
    masks = {one(a) for a in accounts}
    assert len(masks) == len(set(accounts)) and all(re.fullmatch(rb"[0-9]{10}", m) for m in masks)
    assert sum(one(a) == other(a) for a in accounts) < 3 and one(accounts[7]) == account_mask("one")(accounts[7])

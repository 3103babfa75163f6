"""Copies of payment files for use in tests: account numbers are replaced, every other byte stays."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The account field of a record: up to ten bytes after the record type, at the start of a line or after a byte order mark.
ACCOUNT = re.compile(rb"(\A(?:\xef\xbb\xbf)?[DR]|(?<=[\r\n])[DR])([^\r\n]{1,10})")
HALF, ROUNDS = 10**5, 10


@lru_cache(maxsize=4)
def account_mask(secret: str) -> Callable[[bytes], bytes]:
    """A one-to-one mapping of ten-digit numbers to each other that only the ``secret`` reveals.

    The halves of the number are scrambled in turn, each by a keyed hash of the other, so different
    accounts never get the same mask.
    """
    key = hashlib.sha256(secret.encode()).digest()

    @lru_cache(maxsize=100_000)
    def mask(account: bytes) -> bytes:
        left, right = int(account[:5]), int(account[5:])
        for k in range(ROUNDS):
            turn = hashlib.blake2b(b"%d:%d" % (k, right), key=key, digest_size=8).digest()
            left, right = right, (left + int.from_bytes(turn)) % HALF
        return b"%05d%05d" % (left, right)

    return mask


def masked_content(content: bytes, mask: Callable[[bytes], bytes]) -> bytes:
    """The bytes of a file with masked accounts; of a damaged or short account only the digits are blanked, with zeros."""
    def replaced(found: re.Match) -> bytes:
        account = found[2]
        whole = len(account) == 10 and account.isdigit()
        return found[1] + (mask(account) if whole else re.sub(rb"[0-9]", b"0", account))

    return ACCOUNT.sub(replaced, content)


def mask_accounts(files: DataFrame, secret: str) -> DataFrame:
    """(file_id, content) of ``files`` with masked account numbers; null content stays null.

    The work is done in Python so that the secret travels inside the function: as part of an expression it would
    show in query plans and event logs.  Arrow would hand over thousands of files at once, whatever their size;
    pickled rows come a hundred at a time.
    """
    def masked(content: bytes | None) -> bytes | None:
        return None if content is None else masked_content(bytes(content), account_mask(secret))

    return files.select("file_id", F.udf(masked, "binary", useArrow=False)("content").alias("content"))

"""Finds the members of a ZIP archive by reading its directory only; members may then be read by range."""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple


class Member(NamedTuple):
    name: str
    offset: int
    size: int
    stored: bool


def _read(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def members(file: BinaryIO) -> list[Member]:
    """Members in directory order, each with the place of its data.  Understands ZIP64 sizes, offsets and counts.

    Raises ValueError if the file has no directory.
    """
    size = file.seek(0, 2)
    start = max(0, size - 65_557)  # the end record's 22 bytes and the longest comment
    tail = _read(file, start, size - start)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("no ZIP directory found")
    count, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, offset):
        locator = _read(file, start + at - 20, 20)
        if locator[:4] != b"PK\6\7":
            raise ValueError("the ZIP64 directory's place is missing")
        end = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        count, length, offset = struct.unpack_from("<QQQ", end, 32)
    directory, found, at = _read(file, offset, length), [], 0
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + names].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + names:at + 46 + names + extras]
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Only the values that don't fit the directory entry are here, in this order.
                values = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                plain, packed, header = (next(values) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + own:]
        # The local header's name and extra fields can differ in length from the directory's.
        local = struct.unpack_from("<HH", _read(file, header + 26, 4))
        found.append(Member(name, header + 30 + sum(local), packed, method == 0))
        at += 46 + names + extras + comment
    return found

"""Words of UTF-8 text by one byte table.

The table turns A-Z into a-z and every ASCII byte that is no letter or digit
into a space, so ``bytes.split`` yields the words.  Bytes above ASCII stay, which
keeps words of other scripts whole.
"""

from __future__ import annotations

import pyarrow as pa

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of ``text``; null has none."""
    return text.translate(_TABLE).split() if text else []


def text_bytes(batch: pa.RecordBatch) -> list[bytes | None]:
    """The batch's ``text`` column as UTF-8 bytes."""
    return batch.column("text").cast(pa.binary()).to_pylist()

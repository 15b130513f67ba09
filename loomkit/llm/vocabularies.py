"""Tokenizer files, read where the job starts and shipped to the workers as bytes.

Executors need no copy of the files. Every worker process builds what it needs
from the bytes once.
"""

from __future__ import annotations

import os


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """The file ``name`` of ``folder``, by default of the folder in ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes follow
    from code point 256 on.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}

"""Locate and read the vocabulary files of public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read the file ``name``, either an absolute path or relative to ``directory`` (default: ``$TOKENIZER_DIR``).

    The file is read on the driver and broadcast from there, so executors need no local copy.
    """
    if Path(name).is_absolute():
        return Path(name).read_bytes()
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()

"""Read tokenizer files. Their contents are broadcast, so executors do not need file access."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(path: str | Path) -> bytes:
    """Return the file's bytes, resolving a relative path against `$TOKENIZER_DIR` if it is set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()

"""Path resolution for public tokenizer files, which are read once and serialized with the tasks."""

import os
from pathlib import Path

BYTE_LEVEL_BPE = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under ``TOKENIZER_DIR``."""
    if path is not None:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a path, or set TOKENIZER_DIR to the folder with {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)

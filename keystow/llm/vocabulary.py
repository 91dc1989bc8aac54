"""Load vocabulary files for public byte-level tokenizers."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory, filename))


def read_tokens(path: str) -> list[bytes]:
    """Read tokens in rank order from a file with one base64-encoded token and its rank per line.

    Only the driver reads the file. The broadcast size is bounded by the file size.
    """
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
        raise ValueError(f"the ranks in {path} do not run from 0 without gaps")
    if len({token for token in tokens_by_rank.values() if len(token) == 1}) != 256:
        raise ValueError(f"{path} does not have a token for every byte")
    return [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))]

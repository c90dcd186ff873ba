"""Locate tokenizer vocabulary files. They are read on the host that submits the job and shipped with its tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"name the folder that holds {name}, as an argument or in {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder, name)

"""Locate the vocabulary files of public tokenizers."""

import os

from tallymill.errors import JobError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(file_name: str) -> str:
    """Return the path of a file in the ``TOKENIZER_DIR`` directory. Only the machine submitting the job needs the file."""
    if not (tokenizer_dir := os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise JobError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {file_name}, or pass the file's path"
        )
    return os.path.join(tokenizer_dir, file_name)

"""Token ids of texts, by a byte-level vocabulary file."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END_ID = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _json_path(path: str) -> str:
    return os.path.splitext(path)[0] + ".json"


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """A tokenizer from a file of byte strings and ranks, and the added tokens of the JSON file beside it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(_json_path(path), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def patient_tokenizer(path: str) -> Tokenizer:
    """The same vocabulary in a tokenizer that is slower but takes white space of any length."""
    return Tokenizer.from_file(_json_path(path))


def token_ids(texts: Sequence[str | None], path: str) -> Iterator[np.ndarray]:
    """Ids of each text, followed by END_ID; a null text has END_ID alone.

    An added token of the vocabulary, such as <|endoftext|>, has its own id where it stands in a text.
    """
    encode = encoding(path).encode_to_numpy
    for text in texts:
        try:
            ids = encode(text or "", allowed_special="all")
        except ValueError:  # hundreds of thousands of spaces or line ends in a row
            ids = patient_tokenizer(path).encode(text, add_special_tokens=False).ids
        yield np.append(np.asarray(ids, "<u4"), np.uint32(END_ID)).astype("<u4", copy=False)

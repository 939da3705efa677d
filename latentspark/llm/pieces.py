"""Reading tokenizer vocabularies and cutting text into the stretches that they encode."""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Iterator

import regex
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The split pattern of byte-level BPE: contractions, then letters, numbers or other signs with
#: at most one space before them, then white space.
STRETCHES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Texts longer than this are cut where a stretch begins anyway, to bound memory.
LONG_TEXT = 1 << 20
#: Results kept per worker process for stretches that come again.
KEPT_STRETCHES = 400_000


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write a byte as its Latin-1 character if that is printable, and the
    other bytes, in order, as the characters from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_byte_bpe(path: str) -> tuple[dict[str, int], list[bytes], dict[tuple[int, int], tuple[int, int]]]:
    """Special tokens with their ids, every id's bytes, and each mergeable pair's rank and new id."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    signs = byte_of_sign()
    ids = described["model"]["vocab"]
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    texts = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        texts[i] = token.encode() if token in special else bytes(signs[c] for c in token)
    for token, i in special.items():
        texts[i] = token.encode()
    pairs = {}
    for rank, merge in enumerate(described["model"]["merges"]):
        left, right = merge if isinstance(merge, list) else merge.split(" ")
        pairs[ids[left], ids[right]] = rank, ids[left + right]
    return special, texts, pairs


def stretches(text: str) -> Iterator[list[str]]:
    """The stretches of ``text``, in lists of bounded length."""
    find = regex.compile(STRETCHES).findall
    at = 0
    while len(text) - at > LONG_TEXT:
        cut = regex.search(r"(?<=\S) (?=\S)", text, pos=at + LONG_TEXT // 2)
        if not cut:
            break
        yield find(text[at:cut.start()])
        at = cut.start()
    yield find(text[at:] if at else text)

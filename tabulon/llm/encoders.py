"""Loading the encoder a tokenizer file describes.

``load_encoder`` returns a function from texts to lists of ids, equal to what
the file's own library gives without begin, end or added special tokens;
special strings inside a text keep that library's default meaning.  Encoders
are loaded once per Python worker.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache

#: The split of byte-level BPE into words, as published with the vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_path(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one named in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def file_digest(path: str) -> str:
    """SHA-256 of a tokenizer file: its version."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, mapped back to the byte.

    Printable Latin-1 characters stand for themselves, the other bytes for
    U+0100 onwards.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def read_byte_bpe(path: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Token bytes with their ids, and special strings, if ``path`` is a plain byte-level BPE.

    Plain means: no normalizer, the standard split, and ids that rise in merge
    order, so that ids serve as merge ranks.  Otherwise None.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return None
    vocab, merges = model["vocab"], model.get("merges", [])
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if merged != sorted(merged) or model.get("ignore_merges") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return None
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = byte_letters()
    return {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}, special


@lru_cache(maxsize=4)
def load_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """A function that encodes a list of texts by the tokenizer file at ``path``."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: pieces.encode(texts, num_threads=1)
    if plain := read_byte_bpe(path):
        import tiktoken

        ranks, special = plain
        fast = tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> list[int]:
            try:
                return fast.encode(text, allowed_special="all")
            except ValueError:  # its split gives up on about a million white-space characters in a row
                return load_general(path)([text])[0]

        return lambda texts: list(map(encode, texts))
    return load_general(path)


@lru_cache(maxsize=4)
def load_general(path: str) -> Callable[[list[str]], list[list[int]]]:
    """An encoder for any tokenizers file, slower than one for plain byte-level BPE."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    general = Tokenizer.from_file(path)
    general.no_truncation()
    general.no_padding()
    return lambda texts: [e.ids for e in general.encode_batch_fast(texts, add_special_tokens=False)]

"""Cut texts into pieces that byte-level BPE encodes on their own, and remember the pieces.

The split pattern never joins a character that isn't white space to white
space after it. So a text can be cut wherever white space begins, and each
piece (white space and the word after it) gives the same tokens as in its
place. Pieces repeat a lot, within a text and between texts.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: The split pattern that the vocabularies were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode's white space. Python's own \s also takes the separators 0x1C to 0x1F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: ``PATTERN`` for ASCII texts, where the standard module is several times faster.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
#: Where a text can be cut in two: after this.
LAST_OF_WORD = re.compile(f"[^{SPACE}](?=[{SPACE}])")
#: Characters that are split at a time; a few that aren't ASCII then slow down only their part.
PART_CHARS = 4_096
#: Pieces that a Python worker remembers before it starts afresh; about 50 MB.
REMEMBERED = 250_000
#: Longer pieces are rare and are not remembered.
MAX_REMEMBERED_CHARS = 64


class Remembered(dict):
    """Results of a function of a string, worked out when first asked for."""

    def __init__(self, work: Callable[[str], object]):
        super().__init__()
        self.work = work

    def __missing__(self, piece: str):
        result = self.work(piece)
        if len(piece) <= MAX_REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = result
        return result


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    return out.tobytes()


@lru_cache(maxsize=2)
def rank_file(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in rank_file(path).items()}


@lru_cache(maxsize=2)
def rank_pieces(path: str) -> Remembered:
    """Piece to packed ids, by a file of ranks."""
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=rank_file(path), special_tokens={})
    return _by_token(lambda token: encoding.encode_ordinary(token))


@lru_cache(maxsize=2)
def tokenizer_encoder(path: str) -> Callable[[str], bytes]:
    """Text to packed ids, by a byte-level BPE tokenizer's JSON file.

    As with the tokenizer itself, the name of an added token in a text
    (``<|endoftext|>``) becomes that token, and the text around it is encoded apart.
    The tokenizer's model gets each token of the split pattern once, with its
    bytes spelt as the vocabulary spells them.
    """
    tokenizer = Tokenizer.from_file(path)
    model, spelling = tokenizer.model, byte_spelling()
    ids = Remembered(lambda token: packed(
        [t.id for t in model.tokenize(token.encode().decode("latin-1").translate(spelling))]))
    split, split_ascii = regex.compile(PATTERN).findall, re.compile(ASCII_PATTERN, re.ASCII).findall
    added = tokenizer.get_added_tokens_decoder()
    if any(token.single_word or token.lstrip or token.rstrip for token in added.values()):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    named = {token.content: packed([id_]) for id_, token in added.items()}
    names = re.compile("|".join(map(re.escape, sorted(named, key=len, reverse=True))) or r"(?!)")

    def ordinary(text: str) -> bytes:
        return b"".join(
            b"".join(map(ids.__getitem__, (split_ascii if part.isascii() else split)(part))) for part in parts(text))

    def encode(text: str) -> bytes:
        if not any(name in text for name in named):
            return ordinary(text)
        out, at = [], 0
        for name in names.finditer(text):
            out += ordinary(text[at:name.start()]), named[name[0]]
            at = name.end()
        return b"".join([*out, ordinary(text[at:])])

    return encode


def parts(text: str) -> Iterator[str]:
    """The text in parts of about ``PART_CHARS`` that end with a word."""
    at = 0
    while cut := LAST_OF_WORD.search(text, at + PART_CHARS):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


def byte_spelling() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, and those from 256 on for
    the other bytes in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + k) for k, byte in enumerate(others)}


def _by_token(encode: Callable[[str], list[int]]) -> Remembered:
    """Pieces differ more than their parts do, so both are remembered."""
    split = regex.compile(PATTERN).findall
    tokens = Remembered(lambda token: packed(encode(token)))
    return Remembered(lambda piece: b"".join(map(tokens.__getitem__, split(piece))))

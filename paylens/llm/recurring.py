"""Fast encoding with the ``tokenizers`` library by way of what recurs in texts.

Texts are cut at spaces and each distinct piece is encoded once per worker (``PieceEncoder``).
A new piece is split by the tokenizer's own pattern into parts, which recur more often still, and
the library's model encodes each new part alone; this skips the bookkeeping that the library
does for a whole text. Pieces with characters outside Latin script go through the library as
they are, as do all pieces if the tokenizer's settings are not among those known here.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from struct import pack

import numpy as np
import regex
from tokenizers import Tokenizer

from paylens.llm.byte_bpe import PATTERN, PieceEncoder

#: In these characters composing normal forms changes nothing and each one has its own lower case.
_LATIN = regex.compile("[\\x00-\\x7f\\xa0-\\u024f]*")
#: Distinct parts remembered in each of two generations.
REMEMBERED = 300_000


def _byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: b for b in plain} | {b: 256 + i for i, b in enumerate(others)}


def _plainer(text: str | None) -> str:
    """A text with the same ids, whose pieces recur more often, for tokenizers that ignore case and white space."""
    text = (text or "").replace("\n\n", " ").replace("\n", " ")
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()


def _split_pattern(settings: dict) -> tuple[regex.Pattern, bool] | None:
    """How a byte-level tokenizer splits Latin text and whether it lower-cases it first; None if it does anything else."""
    normal, before = settings.get("normalizer") or {}, settings.get("pre_tokenizer") or {}
    steps = normal.get("normalizers", [normal] if normal else [])
    spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if any(s != spaces and s["type"] not in ("NFC", "Lowercase") for s in steps) or settings["model"].get("dropout"):
        return None
    lower = any(s["type"] == "Lowercase" for s in steps)
    *split, last = before.get("pretokenizers", [before])
    if last.get("type") != "ByteLevel" or last.get("add_prefix_space") or last.get("use_regex", True) == bool(split):
        return None
    if not split:
        return regex.compile(PATTERN), lower
    known = len(split) == 1 and split[0]["type"] == "Split" and split[0]["behavior"] == "Removed" and split[0]["invert"]
    return (regex.compile(split[0]["pattern"]["Regex"]), lower) if known else None


@lru_cache(maxsize=2)  # a worker keeps what it has learnt for its next task
def piece_encoder(tokenizer_json: str) -> Callable[[list[str | None]], list[bytes]]:
    """An encoder for the library's JSON format; special tokens in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    model, letters = tokenizer.model, _byte_letters()
    space = chr(letters[32])
    found = _split_pattern(json.loads(tokenizer_json))
    generations: list[dict[str, bytes]] = [{}, {}]

    def whole(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if found is None:
        return PieceEncoder(whole)
    pattern, lower = found
    signs = pattern.pattern == PATTERN

    def model_ids(part: str) -> bytes:
        plain = part.isascii() and part.isprintable()  # then only spaces have another letter
        spelt = part.replace(" ", space) if plain else part.encode().decode("latin-1").translate(letters)
        tokens = [t.id for t in model.tokenize(spelt)]
        return pack(f"<{len(tokens)}I", *tokens)

    def part_ids(part: str) -> bytes:
        ids = generations[1].get(part)
        if ids is None:
            ids = model_ids(part)
        generations[0][part] = ids
        return ids

    def encode(texts: list[str]) -> list[bytes]:
        if len(generations[0]) > REMEMBERED:
            generations[:] = {}, generations[0]
        known, out, others = generations[0], [], []
        for place, text in enumerate(texts):
            if text.isascii() or _LATIN.fullmatch(text):
                parts = pattern.findall(text.lower() if lower else text)
                if signs and len(parts) == 1:  # cut from its signs, a word is remembered as a piece
                    out.append(model_ids(parts[0]))
                else:
                    out.append(b"".join([known.get(p) or part_ids(p) for p in parts]))
            else:
                out.append(b"")
                others.append(place)
        for place, ids in zip(others, whole([texts[i] for i in others])):
            out[place] = ids
        return out

    if lower and not pattern.match(" "):
        pieces = PieceEncoder(encode)
        return lambda texts: pieces([_plainer(t) for t in texts])
    return PieceEncoder(encode, signs)

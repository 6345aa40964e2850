"""From a piece of text to the words that a tokenizer merges, as its file describes."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
from tokenizers import Tokenizer

from fieldwatch.llm.merges import Merges, byte_letters, split_special

#: How byte-level tokenizers cut text that their file gives no pattern for.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Later characters change class between Unicode versions, so the library's own tables decide.
LATIN_END = "\u0250"


def _lower(text: str) -> str:
    """Lower case of each character by itself: a final sigma is like any other."""
    return text.lower() if "Σ" not in text else "".join(map(str.lower, text))


def _normalizer(form: dict | None) -> Callable[[str], str]:
    if form is None:
        return lambda text: text
    steps = {
        "NFC": lambda _: partial(unicodedata.normalize, "NFC"),
        "Lowercase": lambda _: _lower,
        "Replace": lambda x: partial(regex.compile(x["pattern"]["Regex"]).sub, x["content"]),
    }
    chain = [steps[x["type"]](x) for x in form.get("normalizers", [form])]

    def run(text: str) -> str:
        for step in chain:
            text = step(text)
        return text

    return run


def splitter(description: str) -> Callable[[str], list[int | bytes]]:
    """A function that cuts text into words, as bytes, and special tokens, as their ids.

    It knows byte-level tokenizers with their own pattern or a ``Split`` that keeps matches,
    and NFC, lower-case and pattern normalizers; a file that asks for others is an error.
    """
    whole = json.loads(description)
    normalize = _normalizer(whole["normalizer"])
    form = whole["pre_tokenizer"]
    parts = {x["type"]: x for x in form.get("pretokenizers", [form])}
    if not parts.keys() <= {"Split", "ByteLevel"} or parts["ByteLevel"]["add_prefix_space"]:
        raise ValueError(f"unknown way of splitting text: {form}")
    pattern = BYTE_LEVEL if parts["ByteLevel"]["use_regex"] else parts["Split"]["pattern"]["Regex"]
    words = regex.compile(pattern).findall
    special = {x["content"]: x["id"] for x in whole["added_tokens"]}
    apart = split_special(special)
    library = Tokenizer.from_str(description)
    byte = {letter: b for b, letter in enumerate(byte_letters())}

    def plain(text: str) -> list[bytes]:
        if not text or max(text) < LATIN_END:
            return [word.encode() for word in words(normalize(text))]
        text = library.normalizer.normalize_str(text) if library.normalizer else text
        return [bytes(map(byte.__getitem__, word)) for word, _ in library.pre_tokenizer.pre_tokenize_str(text)]

    def split(text: str) -> list[int | bytes]:
        if not any(map(text.__contains__, special)):
            return plain(text)
        found: list[int | bytes] = []
        for part in apart.split(text):
            found += [special[part]] if part in special else plain(part)
        return found

    return split


def merges_of(description: str, known: dict[int, Merges] = {}) -> Merges:
    """The merge list of a tokenizer's file, prepared once in each worker."""
    if (name := hash(description)) not in known:
        known[name] = Merges(description)
    return known[name]

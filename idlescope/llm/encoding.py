"""Token ids of whole texts, exactly as a tokenizer file gives them.

Running a tokenizer over every byte of a corpus is slow, and most of its work
is the same words again. Where a tokenizer provably treats the stretches
between white space on their own, each distinct stretch is encoded once and its
ids are remembered; other tokenizers get whole texts.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct

# The library's patterns don't count the four separators 1C-1F as white space; Python's do.
_INK = r"[\S\x1c-\x1f]"
_SPACE = r"[^\S\x1c-\x1f]"
_WORD, _LED_WORD = re.compile(rf"{_INK}+"), re.compile(rf" ?{_INK}+|{_SPACE}+(?!{_INK})|{_SPACE}+")
_SEPARATOR, _WIDE_SPACE = re.compile(r"[\x1c-\x1f]"), re.compile(rf" (?:{_SPACE}|$)")
# Latin letters, then ASCII punctuation other than the apostrophe: one unit of letters and one of marks for
# every split pattern used here, and composed already. (U+0130 is left out: in lower case it ends in a mark.)
_PLAIN = re.compile(r"( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+)([!-&(-/:-@\[-`{-~]*)")
_REMEMBERED = 800_000
_LONGEST_REMEMBERED = 100


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: printable Latin-1 as itself, the rest, in order, from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256))
    return [chr(b if b in printable else 256 + next(others)) for b in range(256)]


def _treatment_of_space(spec: dict) -> str | None:
    """Whether the stretches between white space are encoded independently of each other.

    "dropped": white space only separates. "leads": a single space before a
    word belongs to it. None: not known, so texts must be encoded whole.
    """
    before, normal = spec.get("pre_tokenizer") or {}, spec.get("normalizer") or {}
    if before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not normal:
        return "leads"
    first = (before.get("pretokenizers") or [{}])[0]
    drops_space = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert")
    known = {"NFC", "Replace", "Lowercase"}
    if drops_space and r"^\s" in first["pattern"].get("Regex", "") and {n["type"] for n in normal.get("normalizers", [])} <= known:
        return "dropped"
    return None


class TextEncoder:
    """Encodes whole texts to ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [token["content"] for token in spec.get("added_tokens", [])]
        self.space = _treatment_of_space(spec)
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1)]
        self.known: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}
        self.written = dict(enumerate(byte_characters()))

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts or stretches, each encoded in one piece."""
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in encodings)]

    def _stretches(self, text: str) -> list[str]:
        """Keys of the stretches of a text. Where a space leads, a key is the word after the
        space; a stretch without that space has a space before its key instead."""
        if self.space == "dropped":
            return _WORD.findall(text) if _SEPARATOR.search(text) else text.split()
        if not _WIDE_SPACE.search(text):
            first, *rest = text.split(" ")
            return [" " + first, *rest] if first else rest
        return [part[1:] if part[0] == " " and len(part) > 1 and not part.isspace() else " " + part for part in _LED_WORD.findall(text)]

    def _unit(self, unit: str) -> bytes:
        """Ids of a word or a run of marks that the tokenizer's model gets in one piece."""
        ids = self.units.get(unit)
        if ids is None:
            text = unit.lower() if self.space == "dropped" else unit
            if not text.isalpha() or not text.isascii():
                text = text.encode().decode("latin-1").translate(self.written)
            packed = self.packed
            ids = self.units[unit] = b"".join([packed[token.id] for token in self.model.tokenize(text)])
        return ids

    def _learn(self, keys: set[str]) -> None:
        known, unit, other = self.known, self._unit, {}
        for key in keys:
            text = key if self.space == "dropped" else key[1:] if key[:1] == " " else " " + key
            if plain := _PLAIN.fullmatch(text):
                word, marks = plain.groups()
                known[key] = unit(word) + unit(marks) if marks else unit(word)
            else:
                other[key] = text
        known.update(zip(other, self.encode_whole(list(other.values())), strict=True))

    def encode(self, text: str) -> bytes:
        """Ids of one text, without begin, end or added special tokens."""
        if not text:
            return b""
        if self.space is None or any(s in text for s in self.special):
            return self.encode_whole([text])[0]
        keys, known = self._stretches(text), self.known
        try:
            return b"".join(map(known.__getitem__, keys))
        except KeyError:
            pass
        if len(known) > _REMEMBERED:
            known.clear()
            self.units.clear()
        new = set(keys).difference(known)
        self._learn(new)
        ids = b"".join(map(known.__getitem__, keys))
        for key in new:
            if len(key) > _LONGEST_REMEMBERED:
                del known[key]
        return ids


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Where a vocabulary file lies: in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
